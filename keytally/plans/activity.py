"""When passengers fly again: retention by first month, and active passengers per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.sources.tables import read_table

ACTIVE_DAYS = 30


def _flight_dates(records: DataFrame) -> DataFrame:
    """``passenger_id`` and the UTC date of every departure that has both."""
    day = F.date_from_unix_date(F.floor(F.col("departure_epoch") / 86400).cast("int"))
    return records.select("passenger_id", day.alias("flight_date")).dropna()


def passenger_retention(records: DataFrame) -> DataFrame:
    """Of the passengers who first flew in a month, how many fly in each month from then on.

    A passenger's months, no more than the calendar has, are gathered in one
    aggregate that also gives the first one.
    """
    months = _flight_dates(records).select("passenger_id", F.trunc("flight_date", "month").alias("month"))
    flown = months.groupBy("passenger_id").agg(F.min("month").alias("first_month"), F.collect_set("month").alias("months"))
    later = flown.select("first_month", F.explode("months").alias("month"))
    counts = later.groupBy("first_month", F.months_between("month", "first_month").cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("passenger_count")
    )
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("passenger_count"))).over(Window.partitionBy("first_month"))
    return counts.withColumn("share", F.col("passenger_count") / everyone)


def active_passengers(records: DataFrame, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """Per date with a flight, the passengers of that date and of the ``active_days`` that end with it.

    A passenger turns active on a flight's date and stays so until
    ``active_days`` later, or until the next flight starts the count anew.
    Adding up who turns active and inactive per date leaves one row per date.
    """
    dates = _flight_dates(records).distinct()
    following = F.lead("flight_date").over(Window.partitionBy("passenger_id").orderBy("flight_date"))
    until = F.least(F.date_add("flight_date", active_days), following)
    changes = F.array(
        F.struct(F.col("flight_date").alias("date"), F.lit(1).alias("change"), F.lit(1).alias("flies")),
        F.struct(F.col("until").alias("date"), F.lit(-1).alias("change"), F.lit(0).alias("flies")),
    )
    daily = dates.withColumn("until", until).select(F.inline(changes)).groupBy("date").agg(
        F.sum("change").alias("change"), F.sum("flies").alias("day_passengers")
    )
    # One row per calendar date is left, so one task can add them up.
    active = F.sum("change").over(Window.orderBy("date"))
    return daily.select(F.col("date").alias("flight_date"), "day_passengers", active.alias("active_passengers")).where("day_passengers > 0")


def run_passenger_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passenger_retention(read_table(spark, tables_dir, "flight_records"))


def run_active_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_passengers(read_table(spark, tables_dir, "flight_records"))


PASSENGER_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT passenger_id, date_trunc('month', CAST(to_timestamp(departure_epoch) AT TIME ZONE 'UTC' AS DATE)) AS month
  FROM flight_records WHERE passenger_id IS NOT NULL AND departure_epoch IS NOT NULL),
f AS (SELECT month, min(month) OVER (PARTITION BY passenger_id) AS first_month FROM m),
c AS (
  SELECT CAST(first_month AS DATE) AS first_month, CAST(date_diff('month', first_month, month) AS INTEGER) AS months_later,
         CAST(count(*) AS BIGINT) AS passenger_count
  FROM f GROUP BY ALL)
SELECT *, passenger_count / first_value(passenger_count) OVER (PARTITION BY first_month ORDER BY months_later) AS share FROM c
"""

ACTIVE_PASSENGERS_SQL = """
WITH d AS (
  SELECT DISTINCT passenger_id, CAST(to_timestamp(departure_epoch) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM flight_records WHERE passenger_id IS NOT NULL AND departure_epoch IS NOT NULL),
days AS (SELECT DISTINCT day FROM d)
SELECT days.day AS flight_date, CAST(count(DISTINCT passenger_id) FILTER (d.day = days.day) AS BIGINT) AS day_passengers,
       CAST(count(DISTINCT passenger_id) AS BIGINT) AS active_passengers
FROM days JOIN d ON d.day BETWEEN days.day - 29 AND days.day GROUP BY 1
"""
