"""Stored traffic under stopped, repeated and late loads; votes, conflicts, cohorts and companions by hand."""

import datetime
import random

import numpy as np

from keytally.plans import companions
from keytally.plans.activity import active_passengers, passenger_retention
from keytally.plans.companions import travel_companions
from keytally.plans.timetable import flight_timetable_job

LOADED = "record_id bigint, passenger_id string, origin string, destination string, departure_epoch bigint, load_id bigint"
DETAILED = "record_id bigint, flight_id string, origin string, destination string, departure_epoch bigint, duration_min int"
DAY = 86400


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_timetable_ties_and_conflicts(spark, scratch):
    records = [
        (1, "dep", "A", "B", 20, 5), (2, "dep", "Z", "Z", 10, 9),
        (3, "dur", "A", "B", 10, 9), (4, "dur", "Z", "Z", 10, 5),
        (5, "org", "B", "A", 10, 5), (6, "org", "A", "Z", 10, 5),
        (7, "dst", "A", "C", 10, 5), (8, "dst", "A", "B", 10, 5), (8, "dst", "A", "B", 10, 5), (9, "dst", None, "B", 10, 5), (10, "dst", None, "X", None, None),
        (11, "none", "A", None, 10, 5),
    ]
    found = flight_timetable_job(spark.createDataFrame(records, DETAILED), f"{scratch}/table", f"{scratch}/conflicts")
    assert rows(found) == [
        ("dep", "Z", "Z", 10, 9, 550, 1, 1), ("dst", "A", "B", 10, 5, 310, 1, 2),
        ("dur", "Z", "Z", 10, 5, 310, 1, 1), ("org", "A", "Z", 10, 5, 310, 1, 1),
    ]
    assert [r[0] for r in rows(spark.read.parquet(f"{scratch}/conflicts").select("record_id"))] == [1, 10, 3, 5, 7]


def test_retention_and_activity_across_a_new_year(spark):
    december, january = 17865 * DAY, 17900 * DAY  # 2018-11-30 and 2019-01-04
    flights = [("p", december), ("p", january), ("q", december), ("r", january), ("r", january), (None, january)]
    records = spark.createDataFrame(flights, "passenger_id string, departure_epoch bigint")
    november = datetime.date(2018, 11, 1)
    assert rows(passenger_retention(records)) == [(november, 0, 2, 1.0), (november, 2, 1, 0.5), (datetime.date(2019, 1, 1), 0, 1, 1.0)]
    assert [r[1:] for r in rows(active_passengers(records))] == [(2, 2), (2, 2)]
    assert [r[1:] for r in rows(active_passengers(records, 36))] == [(2, 2), (2, 3)]


def test_companions_on_busy_flights_only(spark):
    # Everybody takes the same six busy flights but for a few, so no pair meets on a rare one.
    rng = random.Random(2)
    taken = {f"p{k}": set(rng.sample(range(8), rng.randint(3, 8))) for k in range(40)}
    flights = [(p, f"F{f}") for p, fs in taken.items() for f in fs]
    found = travel_companions(spark.createDataFrame(flights * 2, "passenger_id string, flight_id string"))
    pairs = [(a, b, len(taken[a] & taken[b])) for a in taken for b in taken if a < b]
    assert rows(found) == sorted((x for x in pairs if x[2] >= 5), key=repr)


def test_companions_are_the_same_for_any_number_of_blocks(spark):
    rng = random.Random(4)
    taken = {f"p{k}": set(rng.sample(range(30), rng.choice([4, 8, 12, 30]))) for k in range(60)}
    flights = [(p, f"F{f}") for p, fs in taken.items() for f in fs] + [(None, "F1"), ("p1", None)]
    records = spark.createDataFrame(flights, "passenger_id string, flight_id string")
    expected = sorted((a, b, n) for a in taken for b in taken if a < b and (n := len(taken[a] & taken[b])) >= 5)
    for blocks, block_flights in ((1, 10**6), (2, 100)):
        assert rows(travel_companions(records, least_blocks=blocks, block_flights=block_flights)) == sorted(expected, key=repr)
    assert rows(travel_companions(records.limit(0))) == []


def test_meetings_are_counted_a_few_passengers_at_a_time(monkeypatch):
    monkeypatch.setattr(companions, "MEETINGS", 100)
    passenger, flight = np.repeat(np.arange(50), 10), np.tile(np.arange(10), 50)
    parts = list(companions._meetings(passenger, flight, passenger, flight, 50))
    assert len(parts) == 50
    assert all((n == 10).all() for *_, n in parts)
    assert sum(len(n) for *_, n in parts) == 2500
