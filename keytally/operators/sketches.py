"""Approximate aggregates with stated error bounds and bounded memory.

* Distinct counts use Spark's HyperLogLog sketch (``hll_sketch_agg``):
  exact-like for small groups, a few KiB per group at most, mergeable, and
  blind to repeated rows.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``): a
  fixed number of keys in memory whatever the data, each estimate too high by
  at most ``3.5 / keys`` of the rows.
* Approximate leaders screen every key with a sketch and count exactly only
  the keys that can still lead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally.operators.aggregates import count_distinct_by_key
from keytally.operators.ranking import top_with_ties

# The sketch skips empty strings; a constant prefix keeps "" as a value of
# its own without merging any two distinct values.
_TEXT_PREFIX = "\u0001"

# A frequent-items sketch of n keys is off by at most 3.5 / n of the rows.
SUMMARY_ERROR = 3.5
MAX_TRACKED = 1_000_000


def _sketch_input(df: DataFrame, item: str) -> Column:
    c = F.col(item)
    if isinstance(df.schema[item].dataType, T.StringType):
        return F.concat(F.lit(_TEXT_PREFIX), c)
    return c


def lg_k_for(relative_error: float, sigmas: float = 5.0) -> int:
    """Smallest sketch size (log2 of buckets) whose standard error is ``sigmas`` times below the bound."""
    buckets = (1.04 * sigmas / relative_error) ** 2
    size = max(4, math.ceil(math.log2(buckets)))
    if size > 21:
        raise ValueError(f"no sketch is large enough for a relative error of {relative_error}")
    return size


def approx_distinct_by_key(
    df: DataFrame, keys: str | Sequence[str], item: str, alias: str, relative_error: float = 0.10
) -> DataFrame:
    """Estimated distinct non-NULL items per key; 0 for a key with none."""
    ks = [keys] if isinstance(keys, str) else list(keys)
    sketch = F.hll_sketch_agg(_sketch_input(df, item), lg_k_for(relative_error))
    return df.groupBy(*ks).agg(F.hll_sketch_estimate(sketch).alias(alias))


def approx_distinct_total(df: DataFrame, item: str, alias: str, relative_error: float = 0.02) -> DataFrame:
    """Estimated distinct non-NULL values of ``item`` as a one-row table."""
    sketch = F.hll_sketch_agg(_sketch_input(df, item), lg_k_for(relative_error))
    return df.agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias(alias))


def heavy_hitters(df: DataFrame, key: str, share: float, max_error: float, alias: str) -> DataFrame:
    """Keys holding at least ``share`` of the rows with a non-NULL key, with estimated counts.

    Every key at or above ``share`` is reported, none below
    ``share - max_error``, and each estimate is too high by at most
    ``max_error`` of all rows. Memory per task is bounded by the number of
    tracked keys, and the table is read once.
    """
    if not 0 < max_error < share:
        raise ValueError("max_error must lie between 0 and share")
    tracked = math.ceil(SUMMARY_ERROR / max_error)
    if tracked > MAX_TRACKED:
        raise ValueError(f"no summary is large enough for an error of {max_error}")
    most = min(tracked, math.ceil(1 / (share - max_error)))  # so many keys can reach the share
    summary = df.where(F.col(key).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(key), F.lit(most), F.lit(tracked)).alias("_top"),
        F.count(F.lit(1)).alias("_rows"),
    )
    found = summary.select("_rows", F.explode("_top").alias("_top"))
    return found.where(F.col("_top.count") >= F.lit(share) * F.col("_rows")).select(
        F.col("_top.item").alias(key), F.col("_top.count").alias(alias)
    )


def approx_leaders(df: DataFrame, key: str, item: str, alias: str, relative_error: float = 0.05) -> DataFrame:
    """Keys tied for the most distinct items, found by sketch screening and exact recount.

    Every key's distinct count is estimated with a sketch sized so that an
    estimate is off by more than ``relative_error`` only at five standard
    errors. Keys whose estimate is within that error band of the largest
    estimate are candidates; only their rows are counted exactly. The
    result is the exact leaders with exact counts.
    """
    usable = df.where(F.col(key).isNotNull() & F.col(item).isNotNull()).select(key, item)
    est = approx_distinct_by_key(usable, key, item, "_est", relative_error)
    top = est.agg(F.max("_est")).scalar()
    band = (1.0 - relative_error) / (1.0 + relative_error)
    candidates = est.where(F.col("_est") >= top * F.lit(band)).select(key)
    exact = count_distinct_by_key(usable.join(candidates, key, "left_semi"), key, item, alias)
    return top_with_ties(exact, alias)
