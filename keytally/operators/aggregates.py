"""Per-key aggregates.

All are plain ``groupBy().agg()`` plans, so Spark runs a partial aggregate
in every map task before the shuffle: a hot key sends one partial row per
task, not its raw rows. NULL keys form a group of their own, as in SQL, and
aggregates skip NULL values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]


def _keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by_key(df: DataFrame, keys: Keys, alias: str = "record_count") -> DataFrame:
    """Rows per key, repeated rows included."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(alias))


def distinct_pairs(df: DataFrame, key: str, item: str) -> DataFrame:
    """One row per distinct (key, item); other columns are ignored, NULLs compare equal."""
    return df.select(key, item).distinct()


def collect_set_by_key(df: DataFrame, keys: Keys, item: str, alias: str = "items") -> DataFrame:
    """Sorted array of the distinct non-NULL items of each key; empty when there are none.

    Pairs are deduplicated first, which spreads a hot key over the
    ``(key, item)`` shuffle and trims its rows before they are gathered.
    """
    ks = _keys(keys)
    pairs = df.select(*ks, item).distinct()
    return pairs.groupBy(*ks).agg(F.array_sort(F.collect_list(item)).alias(alias))


def count_distinct_by_key(df: DataFrame, keys: Keys, item: str, alias: str = "distinct_count") -> DataFrame:
    """Exact number of distinct non-NULL items per key; 0 when the key has none.

    Spark plans this as an aggregate on (key, item) and then on key, two
    shuffles with map-side deduplication in both; the first one spreads a
    hot key over many partitions.
    """
    return df.groupBy(*_keys(keys)).agg(F.count_distinct(item).alias(alias))


def sum_by_key(df: DataFrame, keys: Keys, value: str | Column, alias: str = "total") -> DataFrame:
    """64-bit sum of non-NULL values per key; NULL when all are NULL."""
    return df.groupBy(*_keys(keys)).agg(F.sum(_col(value).cast("bigint")).alias(alias))


def argmax_struct(label: str | Column, value: str | Column) -> Column:
    """Aggregate whose minimum is the row with the greatest value, then the smallest label.

    ``bitwise_not`` reverses the order of the value without the overflow that
    negation would hit at the type's minimum. NULL labels sort after the
    others, so a NULL label wins only when every tied label is NULL.
    """
    v = _col(value)
    lab = _col(label)
    return F.min(F.struct(F.bitwise_not(v).alias("k"), lab.isNull().alias("n"), lab.alias("label"), v.alias("value")))


def argmax_by_key(
    df: DataFrame,
    keys: Keys,
    label: str,
    value: str,
    label_alias: str | None = None,
    value_alias: str | None = None,
) -> DataFrame:
    """Exactly one row per key: its greatest value and the smallest label holding it.

    Rows with a NULL value take no part; a key whose values are all NULL is
    absent. One shuffle, with a partial arg-max in every map task.
    """
    ks = _keys(keys)
    best = df.where(F.col(value).isNotNull()).groupBy(*ks).agg(argmax_struct(label, value).alias("_best"))
    return best.select(
        *ks,
        F.col("_best.label").alias(label_alias or label),
        F.col("_best.value").alias(value_alias or value),
    )


def count_above_by_key(
    df: DataFrame, keys: Keys, value: str | Column, threshold: int, alias: str = "count_above"
) -> DataFrame:
    """Rows strictly above ``threshold`` per key; keys with none get 0.

    The predicate is inside the aggregate: filtering first would lose the
    zero rows.
    """
    return df.groupBy(*_keys(keys)).agg(F.count_if(_col(value) > threshold).cast("bigint").alias(alias))


def count_rows(df: DataFrame, alias: str = "row_count") -> DataFrame:
    """Row count as a one-row table; 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_distinct_keys(df: DataFrame, key: str, alias: str = "key_count") -> DataFrame:
    """Exact number of distinct non-NULL keys as a one-row table."""
    return df.agg(F.count_distinct(key).alias(alias))


def merge_sets_by_key(
    sets: DataFrame | Sequence[DataFrame],
    keys: Keys,
    items: str,
    alias: str | None = None,
    count_alias: str | None = None,
) -> DataFrame:
    """Union of the per-key item sets of several batches, each item once, sorted.

    Sets are exploded to (key, item) pairs and deduplicated before they are
    gathered again, so overlapping batches shrink map-side. With
    ``count_alias`` the number of merged rows per key is added: each row is
    counted at its first item. Keys with empty or NULL sets only keep an
    empty set, and NULL keys form one group.
    """
    ks = _keys(keys)
    frames = [sets] if isinstance(sets, DataFrame) else list(sets)
    rows = frames[0].select(*ks, items)
    for other in frames[1:]:
        rows = rows.unionByName(other.select(*ks, items))
    exploded = rows.select(*ks, F.posexplode_outer(items).alias("_at", "_item"))
    first = F.when(F.coalesce("_at", F.lit(0)) == 0, 1)
    pairs = exploded.groupBy(*ks, "_item").agg(F.count(first).alias("_rows"))
    merged = [F.array_sort(F.collect_list("_item")).alias(alias or items)]
    if count_alias is not None:
        merged.append(F.sum("_rows").alias(count_alias))
    return pairs.groupBy(*ks).agg(*merged)


def distinct_records(df: DataFrame, key: str, copies_identical: bool = True) -> DataFrame:
    """One row per key value.

    When rows sharing a key are whole copies of each other (redelivered
    records), deduplicating whole rows gives the same result with a hash
    aggregate and no sort. Otherwise ``copies_identical=False`` keeps an
    arbitrary row per key with ``dropDuplicates``, which sorts.
    """
    return df.distinct() if copies_identical else df.dropDuplicates([key])
