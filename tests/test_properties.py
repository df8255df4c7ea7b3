"""Laws the jobs must obey, checked on the stored small tables."""

import math

import pytest
from pyspark.sql import functions as F

from keytally.operators.aggregates import merge_sets_by_key
from keytally.plans import city_lines, estimates, flight_records, flight_sets
from keytally.sources.tables import read_table

from .conftest import duck, rows_of


def same(a, b):
    return rows_of(a.toPandas()) == rows_of(b.toPandas())


@pytest.fixture(scope="module")
def flight_lines_t(spark, data_root):
    return read_table(spark, str(data_root / "odd"), "flight_lines").cache()


@pytest.fixture(scope="module")
def city_lines_t(spark, data_root):
    return read_table(spark, str(data_root / "odd"), "city_lines").cache()


def test_merge_of_any_split_equals_whole(spark, data_root):
    sets = read_table(spark, str(data_root / "sf0.001"), "flight_sets")
    whole = merge_sets_by_key(sets, "passenger_id", "flight_ids")
    a = sets.where(F.col("batch_id") % 2 == 0)
    b = sets.where(F.col("batch_id") % 2 == 1)
    parts = [merge_sets_by_key(a, "passenger_id", "flight_ids"), merge_sets_by_key(b, "passenger_id", "flight_ids")]
    assert same(merge_sets_by_key(parts, "passenger_id", "flight_ids"), whole)


def test_distinct_records_is_idempotent(spark, data_root):
    records = read_table(spark, str(data_root / "odd"), "flight_records")
    once = records.dropDuplicates(["record_id"])
    assert once.count() == records.select("record_id").distinct().count()
    assert same(once.dropDuplicates(["record_id"]), once)


def test_summary_counts_sum_to_rows(spark, data_root):
    tables = str(data_root / "odd")
    summary = flight_records.run_passenger_summary(spark, tables)
    total = read_table(spark, tables, "flight_records").count()
    assert summary.agg(F.sum("record_count")).collect()[0][0] == total
    leaders = flight_sets.run_flyer_leaders_by_batch(spark, tables)
    batches = read_table(spark, tables, "flight_sets").select("batch_id").distinct().count()
    assert leaders.select("batch_id").distinct().count() == batches


@pytest.mark.parametrize("tables", ["sf0.001", "odd", "sf0.01"])
def test_estimates_within_bounds(spark, data_root, tables):
    d = str(data_root / tables)
    con = duck(d)
    exact = dict(con.execute("SELECT passenger_id, count(DISTINCT flight_id) FROM flight_records GROUP BY 1").fetchall())
    got = dict(rows_of(estimates.run_approx_distinct_flights_per_passenger(spark, d).toPandas()))
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= math.ceil(0.1 * v) for k, v in exact.items())
    exact = dict(con.execute("SELECT flight_id, count(DISTINCT passenger_id) FROM flight_records GROUP BY 1").fetchall())
    got = dict(rows_of(estimates.run_approx_passengers_per_flight(spark, d).toPandas()))
    assert set(got) == set(exact) and all(abs(got[k] - v) <= math.ceil(0.1 * v) for k, v in exact.items())
    total = con.execute("SELECT count(DISTINCT passenger_id) FROM flight_records").fetchone()[0]
    est = estimates.run_approx_passenger_total(spark, d).collect()[0][0]
    assert abs(est - total) <= math.ceil(0.02 * total)
    n = con.execute("SELECT count(*) FROM flight_records WHERE passenger_id IS NOT NULL").fetchone()[0]
    counts = dict(con.execute(
        "SELECT passenger_id, count(*) FROM flight_records WHERE passenger_id IS NOT NULL GROUP BY 1").fetchall())
    heavy = dict(rows_of(estimates.run_approx_heavy_flyers(spark, d).toPandas()))
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(heavy)
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n for k, v in heavy.items())
    distinct = dict(con.execute(
        "SELECT passenger_id, count(DISTINCT flight_id) FROM flight_records "
        "WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL GROUP BY 1").fetchall())
    m = max(distinct.values())
    leaders = dict(rows_of(estimates.run_approx_frequent_flyers(spark, d).toPandas()))
    assert {k for k, v in distinct.items() if v == m} <= set(leaders)
    assert all(distinct[k] >= 0.9 * m and abs(v - distinct[k]) <= math.ceil(0.05 * distinct[k]) for k, v in leaders.items())


def test_heavy_hitters_bound_with_tiny_summaries(spark):
    from keytally.operators.sketches import heavy_hitters

    # Made-up keys: one key holds a third of the rows, the rest are spread thin.
    rows = [("hot",)] * 3000 + [(f"k{i % 4000}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string").repartition(7)
    got = dict((r.k, r.n) for r in heavy_hitters(df, "k", 0.05, 0.01, "n").collect())
    assert set(got) == {"hot"} and abs(got["hot"] - 3000) <= 0.01 * 9000
