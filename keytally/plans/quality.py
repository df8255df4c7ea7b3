"""Data-quality reports over the landed and typed tables.

* repeated bookings: the same passenger, flight and details booked under
  several record ids (redelivered copies share a record id and are not
  repeats);
* late flight lines: lines whose file landed days after the first landed
  line with the same departure time;
* city name collisions: city names used by more than one valid country;
* passenger travel spans: first and last departure of every passenger;
* busiest routes by month: per departure month, the routes tied for the
  most distinct passengers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators.aggregates import collect_set_by_key, count_distinct_by_key
from keytally.operators.ranking import top_with_ties_by_group
from keytally.sources.cities import valid_city_records
from keytally.sources.flights import parse_flight_lines
from keytally.sources.tables import read_table

BOOKING_COLUMNS = ["passenger_id", "flight_id", "origin", "destination", "departure_epoch", "duration_min"]
LATE_AFTER_DAYS = 3  # a line is late when its file lands this many days after the first one


def repeated_bookings(records: DataFrame) -> DataFrame:
    """Bookings (passenger, flight and details; NULLs equal) held by two record ids or more.

    ``record_ids`` counts the distinct record ids of the booking.
    """
    booked = records.where(F.col("passenger_id").isNotNull() & F.col("flight_id").isNotNull())
    per_record = booked.select(*BOOKING_COLUMNS, "record_id").distinct()
    return (
        per_record.groupBy(*BOOKING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("record_ids"))
        .where(F.col("record_ids") >= 2)
    )


def late_lines(lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Parsed lines whose file arrived ``late_after_days`` or more after the first line of the same departure.

    ``delay_days`` is the whole number of days between the first arrival of
    that departure time and this line's arrival.
    """
    typed = parse_flight_lines(lines, extra=("arrived_at",)).where(F.col("departure_epoch").isNotNull())
    first = typed.groupBy("departure_epoch").agg(F.min("arrived_at").alias("first_arrived_at"))
    delay = F.floor((F.col("arrived_at").cast("long") - F.col("first_arrived_at").cast("long")) / 86400)
    return (
        typed.join(first, "departure_epoch")
        .select(
            "line_id",
            "source_file",
            "passenger_id",
            "flight_id",
            "departure_epoch",
            "arrived_at",
            "first_arrived_at",
            delay.cast("bigint").alias("delay_days"),
        )
        .where(F.col("delay_days") >= late_after_days)
    )


def city_name_collisions(cities: DataFrame) -> DataFrame:
    """City names (non-NULL) of valid rows found in two countries or more, with the sorted countries."""
    named = valid_city_records(cities).where(F.col("city").isNotNull())
    sets = collect_set_by_key(named, "city", "country", "countries")
    return sets.select(
        "city", F.size("countries").cast("bigint").alias("country_count"), "countries"
    ).where(F.col("country_count") >= 2)


def passenger_travel_spans(records: DataFrame) -> DataFrame:
    """First and last departure (epoch seconds) per non-NULL passenger, and the whole days between."""
    dated = records.where(F.col("passenger_id").isNotNull() & F.col("departure_epoch").isNotNull())
    spans = dated.groupBy("passenger_id").agg(
        F.min("departure_epoch").alias("first_departure"),
        F.max("departure_epoch").alias("last_departure"),
    )
    return spans.withColumn(
        "span_days", F.floor((F.col("last_departure") - F.col("first_departure")) / 86400).cast("bigint")
    )


def busiest_routes_by_month(records: DataFrame) -> DataFrame:
    """Per UTC month of departure, every (origin, destination) tied for the most distinct passengers."""
    usable = records.where(
        F.col("origin").isNotNull()
        & F.col("destination").isNotNull()
        & F.col("passenger_id").isNotNull()
        & F.col("departure_epoch").isNotNull()
    )
    # Whole days since the epoch give a DATE, whose month does not depend on
    # the session time zone.
    day = F.date_from_unix_date(F.floor(F.col("departure_epoch") / 86400).cast("int"))
    month = F.date_format(day, "yyyy-MM")
    monthly = usable.select(month.alias("month"), "origin", "destination", "passenger_id")
    counts = count_distinct_by_key(monthly, ["month", "origin", "destination"], "passenger_id", "passenger_count")
    return top_with_ties_by_group(counts, "month", "passenger_count")


def run_repeated_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_bookings(read_table(spark, tables_dir, "flight_records"))


def run_late_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_lines(read_table(spark, tables_dir, "flight_lines"))


def run_city_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_name_collisions(read_table(spark, tables_dir, "city_records"))


def run_passenger_travel_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passenger_travel_spans(read_table(spark, tables_dir, "flight_records"))


def run_busiest_routes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_routes_by_month(read_table(spark, tables_dir, "flight_records"))


PASSENGER_TRAVEL_SPANS_SQL = """
SELECT passenger_id, min(departure_epoch) AS first_departure, max(departure_epoch) AS last_departure,
       CAST(floor((max(departure_epoch) - min(departure_epoch)) / 86400) AS BIGINT) AS span_days
FROM flight_records WHERE passenger_id IS NOT NULL AND departure_epoch IS NOT NULL GROUP BY 1
"""

BUSIEST_ROUTES_BY_MONTH_SQL = """
WITH c AS (
  SELECT strftime(to_timestamp(departure_epoch) AT TIME ZONE 'UTC', '%Y-%m') AS month, origin, destination,
         CAST(count(DISTINCT passenger_id) AS BIGINT) AS passenger_count
  FROM flight_records
  WHERE origin IS NOT NULL AND destination IS NOT NULL AND passenger_id IS NOT NULL AND departure_epoch IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT * FROM c QUALIFY passenger_count = max(passenger_count) OVER (PARTITION BY month)
"""

REPEATED_BOOKINGS_SQL = """
SELECT passenger_id, flight_id, origin, destination, departure_epoch, duration_min,
       CAST(count(DISTINCT record_id) AS BIGINT) AS record_ids
FROM flight_records WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT record_id) >= 2
"""

LATE_FLIGHT_LINES_SQL = """
WITH f AS (
  SELECT line_id, source_file, arrived_at, string_split(rtrim(value, ','), ',') AS p,
         CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN 0
              ELSE len(string_split(rtrim(value, ','), ',')) END AS n
  FROM flight_lines),
t AS (
  SELECT line_id, source_file, p[1] AS passenger_id, p[2] AS flight_id, arrived_at,
         CASE WHEN regexp_full_match(p[5], '-?[0-9]+') THEN TRY_CAST(p[5] AS BIGINT) END AS departure_epoch
  FROM f WHERE n >= 2),
d AS (
  SELECT *, min(arrived_at) OVER (PARTITION BY departure_epoch) AS first_arrived_at
  FROM t WHERE departure_epoch IS NOT NULL)
SELECT line_id, source_file, passenger_id, flight_id, departure_epoch, arrived_at, first_arrived_at,
       CAST(floor((epoch(arrived_at) - epoch(first_arrived_at)) / 86400) AS BIGINT) AS delay_days
FROM d WHERE floor((epoch(arrived_at) - epoch(first_arrived_at)) / 86400) >= 3
"""

CITY_NAME_COLLISIONS_SQL = """
WITH v AS (
  SELECT DISTINCT city, country FROM city_records
  WHERE city IS NOT NULL AND country IS NOT NULL AND regexp_full_match(country, '[A-Za-z0-9_-]+')
    AND population IS NOT NULL AND population BETWEEN 0 AND 999999999)
SELECT city, CAST(count(*) AS BIGINT) AS country_count, list_sort(list(country)) AS countries
FROM v GROUP BY city HAVING count(*) >= 2
"""
