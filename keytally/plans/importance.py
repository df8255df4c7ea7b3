"""How central each airport is, where flights from central airports count for more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators.aggregates import count_distinct_by_key
from keytally.sinks.work import materialize
from keytally.sources.tables import read_table

FOLLOW = 0.85  # share of an airport's score that its flights carry on
PRECISION = 1e-7  # relative error of every score
ROUNDS = 5  # planned together and stored once


def airport_importance(records: DataFrame, follow: float = FOLLOW, precision: float = PRECISION) -> DataFrame:
    """``airport, score`` of every airport with a flight from or to another one; the scores sum to 1.

    An airport hands the share ``follow`` of its score to the airports that it
    has flights to, in proportion to their distinct flight ids. The rest, and
    what airports without departures hold, goes to all airports alike (PageRank
    with weights). Repeated records change nothing; incomplete ones are ignored.

    What all airports get alike only scales the scores, so the rounds leave it
    out and the sum is set to 1 at the end. Records are reduced to one row per
    route before the first round. A round leaves at most ``follow`` of the
    distance to the solution, and rounds go on until that distance is less than
    ``precision`` of the smallest score.
    """
    flights = records.where("flight_id IS NOT NULL AND origin != destination")
    routes = count_distinct_by_key(flights, ["origin", "destination"], "flight_id", "flights")
    total = routes.groupBy("origin").agg(F.sum("flights").alias("total"))
    share = (F.lit(follow) * F.col("flights") / F.col("total")).alias("share")
    shares = materialize(routes.join(total, "origin").select("origin", "destination", share), "shares")
    airports = shares.select(F.explode(F.array("origin", "destination")).alias("airport")).distinct()
    alike = materialize(airports.select("airport", F.lit(1.0).alias("score")), "airports")
    # Without airports that nothing leaves, this is the mean of the solution.
    scores = alike.select("airport", F.lit(1 / (1 - follow)).alias("score"))
    left = follow**ROUNDS
    far = True
    while far:
        before = scores
        for _ in range(ROUNDS):
            handed = shares.join(scores, F.col("origin") == F.col("airport"))
            handed = handed.select(F.col("destination").alias("airport"), (F.col("score") * F.col("share")).alias("score"))
            scores = alike.unionByName(handed).groupBy("airport").agg(F.sum("score").alias("score"))
        scores = materialize(scores, "scores")
        moved = F.abs(F.col("score") - F.col("before"))
        both = scores.join(before.select("airport", F.col("score").alias("before")), "airport")
        total, least, moved = both.agg(F.sum("score"), F.min("score"), F.sum(moved)).first()
        far = total is not None and moved * left / (1 - left) > precision * least
    return scores.select("airport", (F.col("score") / F.lit(total)).alias("score"))


def run_airport_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_importance(read_table(spark, tables_dir, "flight_records"))
