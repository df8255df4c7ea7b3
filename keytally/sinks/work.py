"""Intermediate results kept as tables in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keytally.session import fresh_work_dir


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    Later steps read the stored rows whatever executors are lost meanwhile,
    and the planner knows their size, so it broadcasts only what is small.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
