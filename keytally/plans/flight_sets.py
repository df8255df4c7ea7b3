"""Jobs over per-batch flight sets (``set_id, batch_id, passenger_id, flight_ids``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators.aggregates import merge_sets_by_key
from keytally.operators.ranking import top_with_ties_by_group
from keytally.sources.tables import read_table


def flyer_leaders_by_batch(sets: DataFrame) -> DataFrame:
    """Per batch, every passenger tied for the largest flight set of that batch."""
    sized = sets.select(
        "batch_id", "passenger_id", F.size(F.array_distinct("flight_ids")).cast("bigint").alias("flight_count")
    )
    return top_with_ties_by_group(sized, "batch_id", "flight_count")


def merge_flight_sets(sets: DataFrame) -> DataFrame:
    """One sorted union of flights per passenger, with the number of rows merged."""
    return merge_sets_by_key(sets, "passenger_id", "flight_ids", "flight_ids", "batch_count")


def run_flyer_leaders_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flyer_leaders_by_batch(read_table(spark, tables_dir, "flight_sets"))


def run_merge_flight_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_flight_sets(read_table(spark, tables_dir, "flight_sets"))


FLYER_LEADERS_BY_BATCH_SQL = """
WITH s AS (SELECT batch_id, passenger_id, CAST(len(list_distinct(flight_ids)) AS BIGINT) AS flight_count FROM flight_sets)
SELECT * FROM s QUALIFY flight_count = max(flight_count) OVER (PARTITION BY batch_id)
"""

MERGE_FLIGHT_SETS_SQL = """
SELECT passenger_id, list_sort(list_distinct(flatten(list(flight_ids)))) AS flight_ids,
       CAST(count(*) AS BIGINT) AS batch_count
FROM flight_sets GROUP BY 1
"""
