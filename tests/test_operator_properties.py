"""General operators against plain-Python versions on random rows."""

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from keytally.operators.aggregates import argmax_by_key
from keytally.operators.ranking import top_with_ties_by_group
from keytally.operators.sketches import heavy_hitters

GROUPS = st.sampled_from(["a", "b", "B", "", None])
LABELS = st.sampled_from(["x", "y", "Y", "", "é", None])
VALUES = st.one_of(st.none(), st.sampled_from([0, 1, 5, -3, 2**63 - 1, -(2**63)]))
ROWS = st.lists(st.tuples(GROUPS, LABELS, VALUES), max_size=30)


def _label_key(label):
    return (label is None, label or "")


@settings(max_examples=12, deadline=None)
@given(ROWS)
def test_argmax_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "g string, label string, v bigint")
    expected = {}
    for g, label, v in rows:
        if v is None:
            continue
        best = expected.get(g)
        if best is None or v > best[1] or (v == best[1] and _label_key(label) < _label_key(best[0])):
            expected[g] = (label, v)
    got = {r.g: (r.label, r.v) for r in argmax_by_key(df, "g", "label", "v").collect()}
    assert got == expected


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), GROUPS, st.one_of(st.none(), st.integers(0, 3))), max_size=30))
def test_group_leaders_match_python(spark, rows):
    df = spark.createDataFrame(rows, "id int, g string, s int")
    top = defaultdict(lambda: None)
    for _, g, s in rows:
        if s is not None and (top[g] is None or s > top[g]):
            top[g] = s
    expected = sorted(i for i, g, s in rows if s is not None and s == top[g])
    got = sorted(r.id for r in top_with_ties_by_group(df, "g", "s").collect())
    assert got == expected


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 60), min_size=1, max_size=400), st.integers(0, 300), st.integers(1, 6))
def test_heavy_hitters_bounds(spark, keys, hot, parts):
    # Made-up keys: up to 61 distinct ones plus one hot key, against 9
    # counters per task, so the summaries must drop and decrement keys.
    values = [f"k{k}" for k in keys] + ["hot"] * hot
    df = spark.createDataFrame([(v,) for v in values], "k string").repartition(parts)
    share, error = 0.25, 0.2
    counts, n = Counter(values), len(values)
    got = {r.k: r.c for r in heavy_hitters(df, "k", share, error, "c").collect()}
    assert {k for k, c in counts.items() if c >= share * n} <= set(got)
    assert all(counts[k] >= (share - error) * n and abs(c - counts[k]) <= error * n for k, c in got.items())
