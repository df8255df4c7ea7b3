"""Leaders with ties kept, and deterministic ordering.

``orderBy().limit(1)`` would drop ties. The global maximum is a one-row table,
so the rows holding it are found by a broadcast of a proven single row. Within
groups, rows are ranked by score and those of rank 1 kept: every task passes on
only its own leaders of a group, so a group with very many rows shuffles few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(df: DataFrame, score: str) -> DataFrame:
    """Every row whose ``score`` equals the global maximum; NULL scores never lead.

    An empty input gives no rows.
    """
    best = df.agg(F.max(score).alias("_top"))
    return df.join(F.broadcast(best), F.col(score) == F.col("_top"), "left_semi")


def top_with_ties_by_group(df: DataFrame, groups: str | Sequence[str], score: str) -> DataFrame:
    """Every row whose ``score`` equals the maximum of its group, all ties kept; NULL groups count as one."""
    gs = [groups] if isinstance(groups, str) else list(groups)
    rank = F.rank().over(Window.partitionBy(*gs).orderBy(F.col(score).desc()))
    return df.where(F.col(score).isNotNull()).withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def sort_by_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows in ascending byte order of ``keys`` (Spark's default string order), NULLs last."""
    ks = [keys] if isinstance(keys, str) else list(keys)
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in ks])
