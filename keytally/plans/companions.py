"""Passengers who keep travelling together: an exact count of shared flights, block by block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.sinks.work import materialize
from keytally.sources.tables import read_table

MIN_FLIGHTS = 5
LEAST_BLOCKS = 10  # their 55 pairs keep a small cluster busy
BLOCK_FLIGHTS = 8_000_000  # flights of all passengers in a block: 64 MB
MEETINGS = 1 << 22  # counted at once


def travel_companions(
    records: DataFrame, min_flights: int = MIN_FLIGHTS, least_blocks: int = LEAST_BLOCKS, block_flights: int = BLOCK_FLIGHTS
) -> DataFrame:
    """Pairs of passengers who share ``min_flights`` distinct flights or more, and how many they share.

    Two passengers meet on every flight they share, and there are far more
    meetings than records. So they are counted where they arise: passengers
    are dealt into blocks, each task gets the flight sets of two blocks, and
    only pairs that share enough leave it. A flight set is sent once per
    block. More passengers make more blocks, not larger ones.
    """
    sets = materialize(_flight_sets(records, min_flights), "flight-sets")
    taken = sets.agg(F.sum(F.size("flights"))).first()[0] or 0
    blocks = max(least_blocks, -(-taken // block_flights))
    block = F.pmod(F.xxhash64("passenger_id"), F.lit(blocks)).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    sent = sets.select("passenger_id", "flights", block.alias("block"), met.alias("met"))
    sent = sent.select("passenger_id", "flights", "block", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"))
    # The number of tasks is fixed, as their work is far larger than the bytes they read.
    dealt = sent.repartition(blocks * (blocks + 1) // 2, "low", "high")
    shared = dealt.groupBy("low", "high").applyInArrow(_shared_flights(min_flights), "one string, other string, shared_flights bigint")
    return shared.select(F.least("one", "other").alias("passenger_id"), F.greatest("one", "other").alias("companion_id"), "shared_flights")


def _flight_sets(records: DataFrame, min_flights: int) -> DataFrame:
    """The distinct flights, as numbers, of each passenger who has enough of them."""
    taken = records.select("passenger_id", "flight_id").dropna().distinct()
    flights = taken.select("flight_id").distinct().withColumn("flight", F.monotonically_increasing_id())
    numbered = taken.join(materialize(flights, "flights"), "flight_id")
    sets = numbered.groupBy("passenger_id").agg(F.collect_list("flight").alias("flights"))
    return sets.where(F.size("flights") >= min_flights)


def _shared_flights(min_flights: int):
    """Count the flights that passengers of one block share with those of another, or among themselves."""

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = (k.as_py() for k in key)
        rows = pa.Table.from_batches(batches)
        blocks = rows.column("block").to_numpy()
        a, b = (rows.filter(pa.array(blocks == block)) for block in (low, high))
        names_a, names_b = (side.column("passenger_id").combine_chunks() for side in (a, b))
        for one, other, n in _meetings(*_taken(a), *_taken(b), len(names_b)):
            enough = n >= min_flights
            if low == high:
                enough &= one < other
            shared = [names_a.take(pa.array(one[enough])), names_b.take(pa.array(other[enough])), pa.array(n[enough])]
            yield pa.RecordBatch.from_arrays(shared, names=["one", "other", "shared_flights"])

    return count


def _taken(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row number and flight of each flight taken, in order of the rows."""
    flights = rows.column("flights").combine_chunks()
    return np.repeat(np.arange(len(flights)), flights.value_lengths().to_numpy()), flights.flatten().to_numpy()


def _meetings(
    one: np.ndarray, flight: np.ndarray, other: np.ndarray, other_flight: np.ndarray, others: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs that meet and how often, for some passengers of the first side at a time."""
    order = np.argsort(other_flight)
    other, other_flight = other[order], other_flight[order]
    begin = np.searchsorted(other_flight, flight, "left")
    met = np.searchsorted(other_flight, flight, "right") - begin
    upto = np.concatenate([[0], np.cumsum(met)])
    ends = np.flatnonzero(np.diff(one, append=-1)) + 1  # of each passenger's flights
    at = 0
    while at < len(one):
        end = ends[max(np.searchsorted(upto[ends], upto[at] + MEETINGS, "right") - 1, np.searchsorted(ends, at, "right"))]
        size = met[at:end]
        place = np.arange(upto[end] - upto[at]) + np.repeat(begin[at:end] - upto[at:end] + upto[at], size)
        pairs = np.repeat(one[at:end] * others, size) + other[place]
        pairs.sort()
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        yield pairs[first] // others, pairs[first] % others, np.diff(first, append=len(pairs))
        at = end


def run_travel_companions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return travel_companions(read_table(spark, tables_dir, "flight_records"))


TRAVEL_COMPANIONS_SQL = """
WITH p AS (SELECT DISTINCT passenger_id, flight_id FROM flight_records WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL)
SELECT a.passenger_id, b.passenger_id AS companion_id, CAST(count(*) AS BIGINT) AS shared_flights
FROM p a JOIN p b ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
GROUP BY 1, 2 HAVING count(*) >= 5
"""
