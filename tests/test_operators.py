"""Operator rules on small made-up rows: NULL groups, empty sets, zero counts."""

from keytally.operators.aggregates import (
    collect_set_by_key,
    count_by_key,
    count_distinct_by_key,
    distinct_pairs,
    merge_sets_by_key,
    sum_by_key,
)
from keytally.operators.ranking import sort_by_key

ROWS = [
    ("p", "f1", 10), ("p", "f1", None), ("p", "f2", 5),
    ("q", None, None), ("q", None, 7),
    (None, "f1", 1), (None, None, 2),
    ("", "f3", 0),
]


def records(spark):
    return spark.createDataFrame(ROWS, "passenger_id string, flight_id string, minutes int")


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_sets_are_sorted_and_empty_for_null_only_groups(spark):
    got = {r.passenger_id: list(r.items) for r in collect_set_by_key(records(spark), "passenger_id", "flight_id").collect()}
    assert got == {"p": ["f1", "f2"], "q": [], None: ["f1"], "": ["f3"]}


def test_distinct_counts_skip_nulls_and_keep_zero(spark):
    got = as_dict(count_distinct_by_key(records(spark), "passenger_id", "flight_id", "n"))
    assert got == {"p": 2, "q": 0, None: 1, "": 1}


def test_counts_and_sums(spark):
    assert as_dict(count_by_key(records(spark), "passenger_id", "n")) == {"p": 3, "q": 2, None: 2, "": 1}
    assert as_dict(sum_by_key(records(spark), "passenger_id", "minutes", "t")) == {"p": 15, "q": 7, None: 3, "": 0}
    nulls = spark.createDataFrame([("z", None)], "passenger_id string, minutes int")
    assert as_dict(sum_by_key(nulls, "passenger_id", "minutes", "t")) == {"z": None}


def test_distinct_pairs_treat_nulls_as_equal(spark):
    pairs = sorted((tuple(r) for r in distinct_pairs(records(spark), "passenger_id", "flight_id").collect()), key=repr)
    assert len(pairs) == 6 and ("q", None) in pairs and (None, None) in pairs


def test_merge_sets_counts_rows_and_dedups(spark):
    batch1 = spark.createDataFrame([("p", ["b", "a"]), ("q", ["x"])], "passenger_id string, flight_ids array<string>")
    batch2 = spark.createDataFrame([("p", ["a", "c"])], "passenger_id string, flight_ids array<string>")
    got = {
        r.passenger_id: (list(r.flight_ids), r.batch_count)
        for r in merge_sets_by_key([batch1, batch2], "passenger_id", "flight_ids", count_alias="batch_count").collect()
    }
    assert got == {"p": (["a", "b", "c"], 2), "q": (["x"], 1)}


def test_sort_is_byte_order_with_nulls_last(spark):
    # Made-up names: upper case sorts before lower case, accents after ASCII.
    df = spark.createDataFrame([("b",), ("B",), ("é",), (None,), ("a",), ("",)], "k string")
    assert [r.k for r in sort_by_key(df, "k").collect()] == ["", "B", "a", "b", "é", None]


def test_merge_sets_keeps_keys_without_items(spark):
    sets = spark.createDataFrame(
        [("p", ["a"]), ("p", []), ("q", []), (None, ["b"]), (None, None)], "k string, items array<string>"
    )
    merged = merge_sets_by_key(sets, "k", "items", count_alias="n")
    assert {(r.k, tuple(r["items"]), r.n) for r in merged.collect()} == {("p", ("a",), 2), ("q", (), 1), (None, ("b",), 2)}
    assert {(r.k, tuple(r["items"])) for r in merge_sets_by_key(sets, "k", "items").collect()} == {
        ("p", ("a",)), ("q", ()), (None, ("b",))
    }
