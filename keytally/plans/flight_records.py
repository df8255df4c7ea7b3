"""Jobs over typed flight records.

``record_id, passenger_id, flight_id, origin, destination, departure_epoch,
duration_min, load_id, arrived_at``. Ids are exact text: case, spaces and
the empty string make different ids. Rows with a NULL key form one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators.aggregates import (
    collect_set_by_key,
    count_by_key,
    count_distinct_by_key,
    count_distinct_keys,
    count_rows,
    distinct_pairs,
    distinct_records,
    sum_by_key,
)
from keytally.operators.ranking import top_with_ties, top_with_ties_by_group
from keytally.sources.tables import read_table

LONG_FLIGHT_MINUTES = 600  # flights strictly longer than this count as long


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_records")


def long_flights(records: DataFrame, threshold: int = LONG_FLIGHT_MINUTES) -> DataFrame:
    """``passenger_id, long_flights``: rows longer than ``threshold`` minutes, 0 included."""
    return records.groupBy("passenger_id").agg(
        F.count_if(F.col("duration_min") > threshold).cast("bigint").alias("long_flights")
    )


def passenger_summary(records: DataFrame, threshold: int = LONG_FLIGHT_MINUTES) -> DataFrame:
    """Records, distinct flights, minutes and long flights per passenger.

    Aggregating on (passenger, flight) first gives the distinct count for
    free in the second step and spreads a hot passenger over its flights.
    """
    per_pair = records.groupBy("passenger_id", "flight_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("duration_min").cast("bigint")).alias("_minutes"),
        F.count_if(F.col("duration_min") > threshold).alias("_long"),
    )
    return per_pair.groupBy("passenger_id").agg(
        F.sum("_rows").alias("record_count"),
        F.count("flight_id").alias("flight_count"),
        F.sum("_minutes").alias("total_minutes"),
        F.sum("_long").cast("bigint").alias("long_flights"),
    )


def records_per_route(records: DataFrame) -> DataFrame:
    """Rows and distinct passengers per (origin, destination), NULLs as values."""
    per_passenger = records.groupBy("origin", "destination", "passenger_id").agg(F.count(F.lit(1)).alias("_rows"))
    return per_passenger.groupBy("origin", "destination").agg(
        F.sum("_rows").alias("record_count"),
        F.count("passenger_id").alias("passenger_count"),
    )


def flight_detail_conflicts(records: DataFrame) -> DataFrame:
    """Flight ids whose rows disagree on origin, destination, departure or duration.

    Rows are first reduced to the distinct details of each flight, as counting
    distinct values of four columns at once handles every row several times.
    """
    details = ["origin", "destination", "departure_epoch", "duration_min"]
    versions = records.where(F.col("flight_id").isNotNull()).groupBy("flight_id", *details)
    counts = (
        versions.agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("flight_id")
        .agg(
            F.count_distinct("origin").alias("origin_values"),
            F.count_distinct("destination").alias("destination_values"),
            F.count_distinct("departure_epoch").alias("departure_values"),
            F.count_distinct("duration_min").alias("duration_values"),
            F.sum("_rows").alias("record_count"),
        )
    )
    return counts.where(
        (F.col("origin_values") > 1)
        | (F.col("destination_values") > 1)
        | (F.col("departure_values") > 1)
        | (F.col("duration_values") > 1)
    )


def flyer_leaders_by_origin(records: DataFrame) -> DataFrame:
    """Per origin, every passenger tied for the most distinct flights from it."""
    usable = records.where(
        F.col("origin").isNotNull() & F.col("passenger_id").isNotNull() & F.col("flight_id").isNotNull()
    )
    counts = count_distinct_by_key(usable, ["origin", "passenger_id"], "flight_id", "flight_count")
    return top_with_ties_by_group(counts, "origin", "flight_count")


def most_frequent_flyers_records(records: DataFrame) -> DataFrame:
    """Every passenger (NULL as one group) tied for the most distinct non-NULL flights."""
    counts = count_distinct_by_key(records, "passenger_id", "flight_id", "flight_count")
    return top_with_ties(counts, "flight_count")


def run_passenger_flight_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_pairs(_records(spark, tables_dir), "passenger_id", "flight_id")


def run_flight_sets_per_passenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collect_set_by_key(_records(spark, tables_dir), "passenger_id", "flight_id", "flight_ids")


def run_distinct_flights_per_passenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_distinct_by_key(_records(spark, tables_dir), "passenger_id", "flight_id", "flight_count")


def run_minutes_per_passenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sum_by_key(_records(spark, tables_dir), "passenger_id", "duration_min", "total_minutes")


def run_long_flights_per_passenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return long_flights(_records(spark, tables_dir))


def run_records_per_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by_key(_records(spark, tables_dir), "flight_id", "record_count")


def run_passengers_per_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_distinct_by_key(_records(spark, tables_dir), "flight_id", "passenger_id", "passenger_count")


def run_flight_record_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_rows(_records(spark, tables_dir), "row_count")


def run_passenger_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_distinct_keys(_records(spark, tables_dir), "passenger_id", "key_count")


def run_most_frequent_flyers_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_frequent_flyers_records(_records(spark, tables_dir))


def run_records_per_passenger_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by_key(_records(spark, tables_dir), "passenger_id", "record_count")


def run_passenger_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passenger_summary(_records(spark, tables_dir))


def run_records_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records_per_route(_records(spark, tables_dir))


def run_flyer_leaders_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flyer_leaders_by_origin(_records(spark, tables_dir))


def run_flight_detail_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_detail_conflicts(_records(spark, tables_dir))


def run_distinct_flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(_records(spark, tables_dir), "record_id")


PASSENGER_FLIGHT_PAIRS_SQL = "SELECT DISTINCT passenger_id, flight_id FROM flight_records"

FLIGHT_SETS_PER_PASSENGER_SQL = """
SELECT passenger_id, coalesce(list_sort(list_distinct(list(flight_id))), []) AS flight_ids
FROM flight_records GROUP BY 1
"""

DISTINCT_FLIGHTS_PER_PASSENGER_SQL = """
SELECT passenger_id, CAST(count(DISTINCT flight_id) AS BIGINT) AS flight_count FROM flight_records GROUP BY 1
"""

MINUTES_PER_PASSENGER_SQL = """
SELECT passenger_id, CAST(sum(duration_min) AS BIGINT) AS total_minutes FROM flight_records GROUP BY 1
"""

LONG_FLIGHTS_PER_PASSENGER_SQL = """
SELECT passenger_id, count(*) FILTER (WHERE duration_min > 600) AS long_flights FROM flight_records GROUP BY 1
"""

RECORDS_PER_FLIGHT_SQL = """
SELECT flight_id, CAST(count(*) AS BIGINT) AS record_count FROM flight_records GROUP BY 1
"""

PASSENGERS_PER_FLIGHT_SQL = """
SELECT flight_id, CAST(count(DISTINCT passenger_id) AS BIGINT) AS passenger_count FROM flight_records GROUP BY 1
"""

FLIGHT_RECORD_TOTAL_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM flight_records"

PASSENGER_TOTAL_SQL = "SELECT CAST(count(DISTINCT passenger_id) AS BIGINT) AS key_count FROM flight_records"

MOST_FREQUENT_FLYERS_RECORDS_SQL = """
WITH c AS (SELECT passenger_id, CAST(count(DISTINCT flight_id) AS BIGINT) AS flight_count FROM flight_records GROUP BY 1)
SELECT * FROM c WHERE flight_count = (SELECT max(flight_count) FROM c)
"""

RECORDS_PER_PASSENGER_RECORDS_SQL = """
SELECT passenger_id, CAST(count(*) AS BIGINT) AS record_count FROM flight_records GROUP BY 1
"""

PASSENGER_SUMMARY_SQL = """
SELECT passenger_id, CAST(count(*) AS BIGINT) AS record_count,
       CAST(count(DISTINCT flight_id) AS BIGINT) AS flight_count,
       CAST(sum(duration_min) AS BIGINT) AS total_minutes,
       count(*) FILTER (WHERE duration_min > 600) AS long_flights
FROM flight_records GROUP BY 1
"""

RECORDS_PER_ROUTE_SQL = """
SELECT origin, destination, CAST(count(*) AS BIGINT) AS record_count,
       CAST(count(DISTINCT passenger_id) AS BIGINT) AS passenger_count
FROM flight_records GROUP BY 1, 2
"""

FLIGHT_DETAIL_CONFLICTS_SQL = """
SELECT flight_id,
       CAST(count(DISTINCT origin) AS BIGINT) AS origin_values,
       CAST(count(DISTINCT destination) AS BIGINT) AS destination_values,
       CAST(count(DISTINCT departure_epoch) AS BIGINT) AS departure_values,
       CAST(count(DISTINCT duration_min) AS BIGINT) AS duration_values,
       CAST(count(*) AS BIGINT) AS record_count
FROM flight_records WHERE flight_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT origin) > 1 OR count(DISTINCT destination) > 1
    OR count(DISTINCT departure_epoch) > 1 OR count(DISTINCT duration_min) > 1
"""

FLYER_LEADERS_BY_ORIGIN_SQL = """
WITH c AS (SELECT origin, passenger_id, CAST(count(DISTINCT flight_id) AS BIGINT) AS flight_count
           FROM flight_records
           WHERE origin IS NOT NULL AND passenger_id IS NOT NULL AND flight_id IS NOT NULL GROUP BY 1, 2)
SELECT * FROM c QUALIFY flight_count = max(flight_count) OVER (PARTITION BY origin)
"""

DISTINCT_FLIGHT_RECORDS_SQL = "SELECT DISTINCT * FROM flight_records"
