"""Connections against a plain scan of all flights in time order."""

import random
from collections import Counter, defaultdict

from keytally.plans.connections import fastest_connections
from keytally.sources.tables import read_table

RECORDS = "record_id bigint, flight_id string, origin string, destination string, departure_epoch bigint, duration_min int"
DETAILS = ["departure_epoch", "duration_min", "origin", "destination"]


def scanned(records):
    """Follow every start through the flights in order of departure."""
    votes = defaultdict(Counter)
    for _, flight, *details in {tuple(r) for r in records}:
        if flight is not None and None not in details:
            origin, destination, departs, minutes = details
            votes[flight][departs, minutes, origin, destination] += 1
    flights = sorted(min(v, key=lambda d: (-v[d], d)) for v in votes.values())
    best = {}
    for start in {f[2] for f in flights}:
        arrived = defaultdict(list)  # airport: (arrival, time of leaving the start, flights)
        for departs, minutes, origin, destination in flights:
            if minutes <= 0:
                continue
            ways = [(left, -n) for at, left, n in arrived[origin] if at <= departs]
            if origin == start:
                ways.append((departs, 0))
            if ways:
                left, n = max(ways)
                at = departs + 60 * minutes
                arrived[destination].append((at, left, 1 - n))
                if destination != start:
                    found = (at - left, 1 - n, left)
                    best[start, destination] = min(found, best.get((start, destination), found))
    return sorted(pair + way for pair, way in best.items())


def found(records):
    return sorted(map(tuple, fastest_connections(records).collect()))


def test_changes_waits_and_ties(spark):
    flights = [
        (1, "slow", "A", "C", 0, 100), (2, "in", "A", "B", 600, 10), (3, "out", "B", "C", 1200, 10),
        (4, "back", "C", "A", 1800, 10), (5, "missed", "B", "D", 1199, 1), (6, "loop", "A", "A", 0, 5), (7, "void", "A", "D", 0, 0),
        (8, "direct", "A", "C", 9000, 20), (9, None, "A", "D", 0, 1), (10, "unknown", "A", None, 0, 1),
    ]
    rows = found(spark.createDataFrame(flights, RECORDS))
    # Leaving at the second of arrival works; the direct flight has fewer flights, though it leaves later.
    assert ("A", "C", 1200, 1, 9000) in rows
    assert ("B", "A", 1200, 2, 1200) in rows
    assert ("A", "D") not in {r[:2] for r in rows}
    assert rows == scanned(flights)
    assert found(spark.createDataFrame([], RECORDS)) == []


def test_random_networks_with_cycles_equal_a_plain_scan(spark):
    rng = random.Random(5)
    flights = [
        (k, f"F{rng.randrange(60)}", rng.choice("ABCDEFG"), rng.choice("ABCDEFG"), 60 * rng.randrange(90), rng.randrange(-1, 12))
        for k in range(110)
    ]
    assert found(spark.createDataFrame(flights * 2, RECORDS)) == scanned(flights)


def test_stored_records_equal_a_plain_scan(spark, sf01):
    records = read_table(spark, sf01, "flight_records").select("record_id", "flight_id", "origin", "destination", "departure_epoch", "duration_min")
    assert found(records) == scanned(records.collect())
