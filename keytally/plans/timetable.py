"""A timetable settled from records that disagree, and the traffic in the air that it implies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators.ordered import running_sums, sorted_parts
from keytally.session import fresh_work_dir
from keytally.sinks.work import materialize
from keytally.sources.tables import read_table

DETAILS = ["departure_epoch", "duration_min", "origin", "destination"]
DAY = 86400


def settled_details(details: DataFrame) -> DataFrame:
    """Each flight's details as most of its complete records have them: ``flight_id, settled``.

    ``details`` has one row per flight and combination with its number of
    ``records``. Ties go to the earliest departure, then the shortest
    duration, then the smallest origin and destination.
    """
    complete = details.dropna(subset=DETAILS)
    best = F.min(F.struct((-F.col("records")).alias("votes"), *DETAILS))
    return complete.groupBy("flight_id").agg(best.alias("settled"))


def count_details(records: DataFrame) -> DataFrame:
    """Distinct record ids per flight and combination of details; copies of a record count once."""
    distinct = records.where("flight_id IS NOT NULL").select("record_id", "flight_id", *DETAILS).distinct()
    return distinct.groupBy("flight_id", *DETAILS).agg(F.count(F.lit(1)).alias("records"))


def _conflicts() -> Column:
    """Whether a detail is known and differs from the settled one."""
    differs = [F.coalesce(F.col(c) != F.col(f"settled.{c}"), F.lit(False)) for c in DETAILS]
    return differs[0] | differs[1] | differs[2] | differs[3]


def flight_timetable_job(records: DataFrame, timetable: str, conflicts: str) -> DataFrame:
    """Write one row per flight to ``timetable`` and each record that disagrees with it once to ``conflicts``.

    Both folders must be new. A flight needs a record with all four details.
    ``agreeing_records`` have exactly the settled details, and
    ``conflicting_records`` at least one that differs; missing ones do not.
    Returns the timetable.
    """
    spark = records.sparkSession
    details = materialize(count_details(records), "details")
    settled = settled_details(details)
    judged = details.join(settled, "flight_id").groupBy("flight_id", "settled").agg(
        F.sum(F.when(_conflicts(), F.col("records")).otherwise(0)).alias("conflicting_records")
    )
    departs, minutes = F.col("settled.departure_epoch"), F.col("settled.duration_min")
    judged.select(
        "flight_id", "settled.origin", "settled.destination", "settled.departure_epoch", "settled.duration_min",
        (departs + F.lit(60).cast("bigint") * minutes).alias("arrival_epoch"),
        (-F.col("settled.votes")).alias("agreeing_records"),
        "conflicting_records",
    ).write.parquet(timetable)
    settled = spark.read.parquet(timetable).select("flight_id", F.struct(*DETAILS).alias("settled"))
    disputed = records.join(settled, "flight_id").where(_conflicts()).select(*records.columns)
    disputed.dropDuplicates(["record_id"]).write.parquet(conflicts)
    return spark.read.parquet(timetable)


def peak_flights_in_air(records: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per UTC date with a departure, the most flights in the air at once and the first second with that many.

    Each flight flies once, with its settled details. Departures add one and
    arrivals take one away; the running sum over all time is cut into parts
    like any other, so no task sees all flights.
    """
    settled = settled_details(count_details(records)).select("settled.*").where("duration_min > 0")
    departs = F.col("departure_epoch")
    arrives = departs + F.lit(60).cast("bigint") * F.col("duration_min")
    midnight = F.floor(departs / DAY) * DAY
    changes = F.array(
        *(F.struct(at.alias("at"), F.lit(c).alias("change"), F.lit(d).alias("departures")) for at, c, d in [(departs, 1, 1), (arrives, -1, 0), (midnight, 0, 0)])
    )
    moments = settled.select(F.inline(changes)).groupBy("at").agg(F.sum("change").alias("change"), F.sum("departures").alias("departures"))
    level = running_sums(sorted_parts(moments, ["at"], partitions), [], {"in_air": "change"})
    day = F.date_from_unix_date(F.floor(F.col("at") / DAY).cast("int"))
    peak = F.min(F.struct((-F.col("in_air")).alias("below"), "at"))
    days = level.groupBy(day.alias("flight_date")).agg(peak.alias("peak"), F.sum("departures").alias("departures"))
    return days.where("departures > 0").select("flight_date", (-F.col("peak.below")).alias("peak_flights"), F.col("peak.at").alias("peak_epoch"))


def run_flight_timetable(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = fresh_work_dir(spark, "timetable")
    return flight_timetable_job(read_table(spark, tables_dir, "flight_records"), f"{folder}/timetable", f"{folder}/conflicts")


def run_peak_flights_in_air(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_flights_in_air(read_table(spark, tables_dir, "flight_records"))


_SETTLED_SQL = """
WITH r AS (
  SELECT DISTINCT record_id, flight_id, origin, destination, departure_epoch, duration_min
  FROM flight_records WHERE flight_id IS NOT NULL),
v AS (
  SELECT flight_id, origin, destination, departure_epoch, duration_min, CAST(count(*) AS BIGINT) AS agreeing_records
  FROM r WHERE origin IS NOT NULL AND destination IS NOT NULL AND departure_epoch IS NOT NULL AND duration_min IS NOT NULL
  GROUP BY ALL),
s AS (
  SELECT * FROM v QUALIFY row_number() OVER (
    PARTITION BY flight_id ORDER BY agreeing_records DESC, departure_epoch, duration_min, origin, destination) = 1)
"""

FLIGHT_TIMETABLE_SQL = _SETTLED_SQL + """
SELECT s.flight_id, s.origin, s.destination, s.departure_epoch, s.duration_min,
       s.departure_epoch + 60 * s.duration_min AS arrival_epoch, s.agreeing_records,
       CAST(count(*) FILTER (r.origin <> s.origin OR r.destination <> s.destination
         OR r.departure_epoch <> s.departure_epoch OR r.duration_min <> s.duration_min) AS BIGINT) AS conflicting_records
FROM s JOIN r ON r.flight_id = s.flight_id GROUP BY ALL
"""

PEAK_FLIGHTS_IN_AIR_SQL = _SETTLED_SQL + """,
f AS (SELECT departure_epoch AS d, departure_epoch + 60 * duration_min AS a FROM s WHERE duration_min > 0),
days AS (SELECT DISTINCT CAST(floor(d / 86400) AS BIGINT) AS day FROM f),
moments AS (SELECT day, day * 86400 AS second FROM days UNION SELECT CAST(floor(d / 86400) AS BIGINT), d FROM f),
air AS (SELECT day, second, (SELECT count(*) FROM f WHERE d <= second) - (SELECT count(*) FROM f WHERE a <= second) AS n FROM moments)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS flight_date, CAST(max(n) AS BIGINT) AS peak_flights,
       CAST(arg_min(second, (-n, second)) AS BIGINT) AS peak_epoch
FROM air GROUP BY 1
"""
