"""Fastest ways between airports, changing flights where that helps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.plans.timetable import count_details, settled_details
from keytally.session import fresh_work_dir
from keytally.sinks.work import materialize
from keytally.sources.tables import read_table

_REACHED = "start string, leg bigint, airport string, arrives bigint, left bigint, flight_count int"


def fastest_connections(records: DataFrame) -> DataFrame:
    """The fastest connection of every two airports that flights link, in that direction.

    Each flight flies once, with its settled details. A connection is a chain
    of flights, each leaving from where the one before arrived, at its arrival
    or any time after. ``travel_seconds`` runs from the first departure to the
    last arrival; of equally fast connections those with the fewest flights
    count, and of these the earliest ``departure_epoch``.

    For every flight and airport ``start`` the search keeps the latest time at
    which one can leave ``start`` and still arrive with that flight. Round
    ``n`` finds what ``n`` flights improve, so a round only follows up the
    improvements of the one before, and the search ends when there are none.
    Rows are dealt by start and airport together, so that the flights of a busy
    airport are spread over as many groups as there are starts.
    """
    spark = records.sparkSession
    legs = materialize(_legs(records), "legs")
    folder = fresh_work_dir(spark, "connections")
    first = legs.select(
        F.col("origin").alias("start"), "leg", F.col("destination").alias("airport"), "arrives", F.col("departs").alias("left")
    )
    first.write.parquet(f"{folder}/flight_count=1")
    count = 1
    while not (improved := _reached(spark, folder).where(F.col("flight_count") == count)).isEmpty():
        known = _reached(spark, folder).groupBy("start", "leg").agg(F.max("left").alias("known"))
        longer = _one_flight_more(improved, legs).join(known, ["start", "leg"], "left")
        better = longer.where("known IS NULL OR left > known").drop("known")
        count += 1
        better.write.parquet(f"{folder}/flight_count={count}")
    travel = (F.col("arrives") - F.col("left")).alias("travel_seconds")
    fastest = F.min(F.struct(travel, F.col("flight_count").cast("bigint").alias("flight_count"), F.col("left").alias("departure_epoch")))
    best = _reached(spark, folder).groupBy(F.col("start").alias("origin"), F.col("airport").alias("destination")).agg(fastest.alias("best"))
    return best.select("origin", "destination", "best.*")


def _reached(spark: SparkSession, folder: str) -> DataFrame:
    """What all rounds so far have stored; the folder names give the number of flights."""
    return spark.read.schema(_REACHED).parquet(folder)


def _legs(records: DataFrame) -> DataFrame:
    """Flights that lead somewhere else, those with equal times and airports once."""
    flights = settled_details(count_details(records)).select("settled.*").where("duration_min > 0 AND origin != destination")
    arrives = F.col("departure_epoch") + F.lit(60).cast("bigint") * F.col("duration_min")
    legs = flights.select("origin", "destination", F.col("departure_epoch").alias("departs"), arrives.alias("arrives")).distinct()
    return legs.withColumn("leg", F.monotonically_increasing_id())


def _one_flight_more(reached: DataFrame, legs: DataFrame) -> DataFrame:
    """For each flight that leaves a reached airport in time, the latest start that catches it."""
    places = reached.groupBy("start", "airport").agg(F.min("arrives").alias("since"))
    leaving = places.join(legs, F.col("airport") == F.col("origin")).where("departs >= since AND destination != start")
    moments = reached.select("start", "airport", F.col("arrives").alias("at"), "left").unionByName(
        leaving.select("start", "airport", F.col("departs").alias("at"), "leg", "destination", "arrives"), allowMissingColumns=True
    )
    # Of equal moments all arrivals count: the frame takes in every row of the same second.
    upto = Window.partitionBy("start", "airport").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    caught = moments.withColumn("latest", F.max("left").over(upto)).where("leg IS NOT NULL")
    return caught.select("start", "leg", F.col("destination").alias("airport"), "arrives", F.col("latest").alias("left"))


def run_fastest_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fastest_connections(read_table(spark, tables_dir, "flight_records"))
