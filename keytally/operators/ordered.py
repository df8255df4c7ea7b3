"""Running sums and previous rows within groups, with no group bound to one task.

Rows are range-partitioned and sorted, so a group of any size is cut over many
parts. What a part has to know of the ones before it, the sums or the last row
of a group that goes on, is found from one row per part and group and joins
the part as a row of its own ahead of the others.

Groups that fit a task need no parts: given their ``order``, the functions
below take each as a whole. :func:`large_groups` tells which ones do not fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytally.sinks.work import materialize

PART = "part"  # number of the part that a row lies in
PLACE = "place"  # grows with the order of all rows
CARRIED = -1  # the place of a row that brings a group's past into a part


def sorted_parts(df: DataFrame, keys: Sequence[str | Column], partitions: int | None = None) -> DataFrame:
    """Sort the rows by ``keys`` (NULLs first), store them, and number them by ``part`` and ``place``.

    ``partitions`` sets the number of parts; by default it is the session's
    number of shuffle partitions. Only rows that are equal in all keys are
    sure to share a part.
    """
    ranges = df.repartitionByRange(*([] if partitions is None else [partitions]), *keys)
    placed = ranges.sortWithinPartitions(*keys).withColumns(
        {PART: F.spark_partition_id(), PLACE: F.monotonically_increasing_id()}
    )
    return materialize(placed, "sorted")


def large_groups(df: DataFrame, group: str, partitions: int | None = None) -> DataFrame:
    """The values of ``group`` that have more rows than an even share of all, stored as a table.

    ``partitions`` is the number of shares, as in :func:`sorted_parts`. There
    are fewer such values than shares, so they can be broadcast at any size.
    """
    shares = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = df.groupBy(group).agg(F.count("*").alias("size"))
    total = sizes.agg(F.sum("size")).scalar()
    return materialize(sizes.where(F.col("size") * shares > total).select(group), "large")


def running_sums(
    rows: DataFrame, group: Sequence[str], sums: dict[str, str | Column], order: Sequence[str] | None = None
) -> DataFrame:
    """Add to every row the sums, up to and with it, of its group.

    ``rows`` come from :func:`sorted_parts`, sorted by the ``group`` columns
    first; an empty ``group`` sums over all rows. ``sums`` maps new columns to
    the 64-bit values that they add up. NULLs add nothing. With ``order``, any
    rows do, and a task takes each group as a whole in that order.
    """
    rows = rows.withColumns({name: F.coalesce(_col(v).cast("bigint"), F.lit(0)) for name, v in sums.items()})
    upto = _within(group, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = {name: F.sum(name).over(upto) for name in sums}
    if order is not None:
        return rows.withColumns(values)
    totals = rows.groupBy(PART, *group).agg(*[F.sum(name).alias(name) for name in sums])
    before = Window.partitionBy(*group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(PART, *group, *[F.sum(name).over(before).alias(name) for name in sums])
    return _after_carried(rows, carried.where(F.col(next(iter(sums))).isNotNull()), values)


def previous_values(
    rows: DataFrame, group: Sequence[str], columns: dict[str, str], order: Sequence[str] | None = None
) -> DataFrame:
    """Add values of the row just before, in the same group; NULL for a group's first row.

    ``rows`` come from :func:`sorted_parts`, sorted by the ``group`` columns
    first. ``columns`` maps new columns to those whose previous value they take.
    ``order`` is as in :func:`running_sums`.
    """
    values = {name: F.lag(c).over(_within(group, order)) for name, c in columns.items()}
    if order is not None:
        return rows.withColumns(values)
    taken = list(columns.values())
    last = rows.groupBy(PART, *group).agg(F.max_by(F.struct(*taken), PLACE).alias("last"))
    before = F.lag("last").over(Window.partitionBy(*group).orderBy(PART))
    carried = last.select(PART, *group, before.alias("last")).where("last IS NOT NULL").select(PART, *group, "last.*")
    return _after_carried(rows, carried, values)


def _within(group: Sequence[str], order: Sequence[str] | None) -> Window:
    return Window.partitionBy(PART, *group).orderBy(PLACE) if order is None else Window.partitionBy(*group).orderBy(*order)


def _after_carried(rows: DataFrame, carried: DataFrame, values: dict[str, Column]) -> DataFrame:
    ahead = carried.withColumn(PLACE, F.lit(CARRIED).cast("bigint"))
    return rows.unionByName(ahead, allowMissingColumns=True).withColumns(values).where(F.col(PLACE) != CARRIED)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
