"""Each passenger's flights in order of time: impossible bookings, and journeys of connecting flights.

Both look at neighbouring flights of a passenger. Rows are cut into parts by
passenger and time, so even a passenger with a large share of all flights is
handled by many tasks. Journeys cut only such passengers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.operators.ordered import PLACE, large_groups, previous_values, running_sums, sorted_parts
from keytally.sources.tables import read_table

BOOKING = ["passenger_id", "flight_id", "departure_epoch", "duration_min"]
LEG = ["passenger_id", "flight_id", "origin", "destination", "departure_epoch", "duration_min"]
LONGEST_STOP = 86400  # seconds between two flights of one journey


def overlapping_bookings(records: DataFrame, partitions: int | None = None) -> DataFrame:
    """Bookings that another of the passenger's flights overlaps, with the number of those.

    A booking is a distinct combination of :data:`BOOKING` without NULLs and
    with a positive duration. Two overlap when each departs before the other
    arrives. Of the flights that depart before a booking arrives, all but
    those that have arrived when it departs overlap it, so two running counts
    replace the comparison of pairs.
    """
    bookings = records.select(*BOOKING).dropna().where("duration_min > 0").distinct()
    moments = F.array(
        F.struct(F.col("departure_epoch").alias("at"), F.lit(1).alias("departs")),
        F.struct(_arrival().alias("at"), F.lit(0).alias("departs")),
    )
    # At the same second, arrivals come first: they end before a departure begins.
    events = bookings.select(*BOOKING, F.inline(moments))
    order = ["passenger_id", "at", "departs", "flight_id", "departure_epoch", "duration_min"]
    counted = running_sums(
        sorted_parts(events, order, partitions), ["passenger_id"], {"departed": F.col("departs"), "arrived": 1 - F.col("departs")}
    )
    others = F.sum(F.when(F.col("departs") == 1, -F.col("arrived")).otherwise(F.col("departed"))) - 1
    return counted.groupBy(*BOOKING).agg(others.alias("overlap_count")).where("overlap_count > 0")


def passenger_journeys(records: DataFrame, longest_stop: int = LONGEST_STOP, partitions: int | None = None) -> DataFrame:
    """Each passenger's flights joined into journeys, numbered from 1.

    A leg is a distinct combination of :data:`LEG` without NULLs. Legs are in
    order of departure, arrival, flight, origin and destination. One goes on
    with the journey of the leg before it when it leaves from there within
    ``longest_stop`` seconds of its arrival.

    Passengers with more than an even share of all legs, of ``partitions``
    shares, are cut into parts. The others are each handled by one task.
    """
    legs = records.select(*LEG).dropna()
    order = ["departure_epoch", "arrival_epoch", "flight_id", "origin", "destination"]
    busy = F.broadcast(large_groups(legs, "passenger_id", partitions))
    cut = legs.join(busy, "passenger_id", "left_semi").distinct().withColumn("arrival_epoch", _arrival())
    parts = sorted_parts(cut, ["passenger_id", *order], partitions)
    # One shuffle by passenger and one sort serve all steps for the others.
    usual = legs.join(busy, "passenger_id", "left_anti").repartition("passenger_id").withColumn("arrival_epoch", _arrival())
    copy = F.row_number().over(Window.partitionBy("passenger_id", *order).orderBy("duration_min"))
    placed = running_sums(usual.withColumn("copy", copy).where("copy = 1"), ["passenger_id"], {PLACE: F.lit(1)}, order)
    return _joined(placed, longest_stop, order).unionByName(_joined(parts, longest_stop))


def _joined(legs: DataFrame, longest_stop: int, order: list[str] | None = None) -> DataFrame:
    rows = previous_values(legs, ["passenger_id"], {"came_to": "destination", "came_at": "arrival_epoch"}, order)
    goes_on = (F.col("origin") == F.col("came_to")) & (F.col("departure_epoch") - F.col("came_at")).between(0, longest_stop)
    starts = F.when(goes_on, 0).otherwise(1)
    numbered = running_sums(rows, ["passenger_id"], {"journey_number": starts}, order)
    journeys = numbered.groupBy("passenger_id", "journey_number").agg(
        F.min_by(F.struct("origin", "departure_epoch"), PLACE).alias("first"),
        F.max_by(F.struct("destination", "arrival_epoch"), PLACE).alias("last"),
        F.array_sort(F.collect_list(F.struct(PLACE, "flight_id"))).alias("legs"),
    )
    return journeys.select(
        "passenger_id", "journey_number", "first.origin", "last.destination",
        "first.departure_epoch", "last.arrival_epoch", F.col("legs.flight_id").alias("flight_ids"),
    )


def _arrival() -> Column:
    return F.col("departure_epoch") + F.lit(60).cast("bigint") * F.col("duration_min")


def run_overlapping_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlapping_bookings(read_table(spark, tables_dir, "flight_records"))


def run_passenger_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passenger_journeys(read_table(spark, tables_dir, "flight_records"))


OVERLAPPING_BOOKINGS_SQL = """
WITH b AS (
  SELECT DISTINCT passenger_id, flight_id, departure_epoch, duration_min, departure_epoch + 60 * duration_min AS arrival
  FROM flight_records
  WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL AND departure_epoch IS NOT NULL AND duration_min > 0)
SELECT a.passenger_id, a.flight_id, a.departure_epoch, a.duration_min, CAST(count(*) AS BIGINT) AS overlap_count
FROM b a JOIN b o ON a.passenger_id = o.passenger_id AND a.departure_epoch < o.arrival AND o.departure_epoch < a.arrival
 AND (a.flight_id, a.departure_epoch, a.duration_min) <> (o.flight_id, o.departure_epoch, o.duration_min)
GROUP BY ALL
"""

PASSENGER_JOURNEYS_SQL = """
WITH l AS (
  SELECT DISTINCT passenger_id, flight_id, origin, destination, departure_epoch, departure_epoch + 60 * duration_min AS arrival_epoch
  FROM flight_records
  WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
    AND departure_epoch IS NOT NULL AND duration_min IS NOT NULL),
s AS (
  SELECT *, row_number() OVER w AS leg,
         CASE WHEN origin = lag(destination) OVER w AND departure_epoch - lag(arrival_epoch) OVER w BETWEEN 0 AND 86400
              THEN 0 ELSE 1 END AS starts
  FROM l WINDOW w AS (PARTITION BY passenger_id ORDER BY departure_epoch, arrival_epoch, flight_id, origin, destination)),
j AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY passenger_id ORDER BY leg) AS BIGINT) AS journey_number FROM s)
SELECT passenger_id, journey_number, arg_min(origin, leg) AS origin, arg_max(destination, leg) AS destination,
       min(departure_epoch) AS departure_epoch, arg_max(arrival_epoch, leg) AS arrival_epoch,
       list(flight_id ORDER BY leg) AS flight_ids
FROM j GROUP BY 1, 2
"""
