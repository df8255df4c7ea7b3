"""Comparison of the landed flight files with the typed flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.sources.flights import passenger_flights
from keytally.sources.tables import read_table


def reconcile_flight_feeds(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Distinct (passenger, flight) pairs that only one feed has, and which one lacks them.

    ``missing_from`` is ``records`` for pairs found in the landed lines only,
    and ``files`` for those found in the records only. Ids are exact text.
    Both feeds go into one aggregate, whose tasks merge repeated pairs before
    the shuffle.
    """
    landed = passenger_flights(lines).withColumn("in_files", F.lit(True))
    stored = records.select("passenger_id", "flight_id").dropna().withColumn("in_files", F.lit(False))
    sides = landed.unionByName(stored).groupBy("passenger_id", "flight_id").agg(
        F.bool_or("in_files").alias("in_files"), F.bool_or(~F.col("in_files")).alias("in_records")
    )
    missing = F.when(F.col("in_files"), "records").otherwise("files")
    return sides.where("in_files != in_records").select("passenger_id", "flight_id", missing.alias("missing_from"))


def run_reconcile_flight_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_flight_feeds(read_table(spark, tables_dir, "flight_lines"), read_table(spark, tables_dir, "flight_records"))


RECONCILE_FLIGHT_FEEDS_SQL = """
WITH landed AS (
  SELECT DISTINCT string_split(value, ',')[1] AS passenger_id, string_split(value, ',')[2] AS flight_id
  FROM flight_lines WHERE contains(rtrim(value, ','), ',')),
stored AS (
  SELECT DISTINCT passenger_id, flight_id FROM flight_records WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL)
SELECT *, 'records' AS missing_from FROM (SELECT * FROM landed EXCEPT SELECT * FROM stored)
UNION ALL
SELECT *, 'files' AS missing_from FROM (SELECT * FROM stored EXCEPT SELECT * FROM landed)
"""
