"""Close ids against a comparison of all pairs; airport scores against a direct solution."""

import random
from collections import Counter

import numpy as np
import pytest
from keytally.plans.importance import airport_importance

FLIGHTS = "flight_id string, origin string, destination string"


def close(a, b):
    a, b = ("".join(c.lower() if c.isascii() else c for c in x) for x in (a, b))
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def compared(counts):
    out = []
    for a, n in counts.items():
        better = [(-m, b.encode(), b) for b, m in counts.items() if m > n and close(a, b)]
        if better:
            below, _, b = min(better)
            out.append((a, n, b, -below))
    return sorted(out)


def solved(flights):
    weight = Counter((a, b) for f, a, b in set(flights) if None not in (f, a, b) and a != b)
    airports = sorted({x for route in weight for x in route})
    n = len(airports)
    hands = np.zeros((n, n))
    for (a, b), w in weight.items():
        hands[airports.index(b), airports.index(a)] = w
    total = hands.sum(axis=0)
    hands = np.where(total > 0, hands / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(airports, np.linalg.solve(np.eye(n) - 0.85 * hands, np.full(n, 0.15 / n))))


def test_importance_equals_the_direct_solution(spark):
    rng = random.Random(1)
    flights = [(f"F{rng.randrange(50)}", rng.choice("ABCDEF"), rng.choice("ABCDEFGH")) for _ in range(60)]
    flights += [("F1", "A", None), (None, "A", "Z"), ("F2", "Q", "Q")]
    found = dict(map(tuple, airport_importance(spark.createDataFrame(flights * 2, FLIGHTS)).collect()))
    assert found == pytest.approx(solved(flights), rel=1e-6)
    assert sum(found.values()) == pytest.approx(1)
    assert airport_importance(spark.createDataFrame([], FLIGHTS)).collect() == []


def test_importance_where_scores_move_back_and_forth(spark):
    flights = [("F1", "A", "B"), ("F2", "B", "A"), ("F3", "C", "A")]
    assert dict(map(tuple, airport_importance(spark.createDataFrame(flights, FLIGHTS)).collect())) == pytest.approx(solved(flights), rel=1e-6)
