"""Approximate answers over typed flight records, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keytally.operators.sketches import (
    approx_distinct_by_key,
    approx_distinct_total,
    approx_leaders,
    heavy_hitters,
)
from keytally.sources.tables import read_table

HEAVY_FLYER_SHARE = 0.01  # report passengers with at least 1% of all records
HEAVY_FLYER_ERROR = 0.001  # estimates within 0.1% of all records


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_records")


def run_approx_distinct_flights_per_passenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flights per passenger, each within 10%."""
    return approx_distinct_by_key(_records(spark, tables_dir), "passenger_id", "flight_id", "flight_count_estimate", 0.10)


def run_approx_passengers_per_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct passengers per flight, each within 10%."""
    return approx_distinct_by_key(
        _records(spark, tables_dir), "flight_id", "passenger_id", "passenger_count_estimate", 0.10
    )


def run_approx_passenger_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct passengers overall, within 2%."""
    return approx_distinct_total(_records(spark, tables_dir), "passenger_id", "key_count_estimate", 0.02)


def run_approx_heavy_flyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers with at least 1% of the records, counts within 0.1% of all records."""
    return heavy_hitters(
        _records(spark, tables_dir), "passenger_id", HEAVY_FLYER_SHARE, HEAVY_FLYER_ERROR, "record_count_estimate"
    )


def run_approx_frequent_flyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers tied for the most distinct flights, screened by sketch and recounted exactly."""
    return approx_leaders(_records(spark, tables_dir), "passenger_id", "flight_id", "flight_count_estimate", 0.05)
