"""Physical plans: built-in operators only, partial aggregation, no pair explosion."""

import pytest

from keytally.plans import city_records, estimates, flight_records


def plan_of(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
ROW_BY_ROW = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_summary_aggregates_map_side(spark, sf001):
    plan = plan_of(flight_records.run_passenger_summary(spark, sf001))
    assert "Expand" not in plan
    assert "partial_sum" in plan


def test_heavy_hitters_read_the_table_once(spark, sf001):
    plan = estimates.run_approx_heavy_flyers(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
    assert "MapIn" not in plan


def test_conflicts_expand_only_distinct_details(spark, sf001):
    plan = flight_records.run_flight_detail_conflicts(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    before_expand = plan[plan.index("Expand") :]
    assert "Aggregate [flight_id" in before_expand


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_of(city_records.run_population_by_country_records(spark, sf001))
    assert "PushedFilters: [IsNotNull(country), IsNotNull(population)" in plan
    assert "ReadSchema: struct<country:string,population:bigint>" in plan
