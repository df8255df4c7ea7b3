import itertools
import random

import pytest

from corpus_pipeline import mix
from keytally.llm.mixing import fill, mix_sources, repeating_weights, share_out


def test_shares_stop_at_the_limit_and_the_excess_goes_to_others():
    assert share_out(100, [1, 1], [50, 50], 3) == [50, 50]
    targets = share_out(110, [1, 10, 1], [100, 5, 5], 3)
    assert targets == pytest.approx([80, 15, 15])
    assert share_out(0, [1, 2], [0, 0], 3) == [0, 0]


def test_fill_finds_the_closest_total_from_below():
    rng = random.Random(3)
    for _ in range(60):
        lengths = [(k, rng.randrange(1, 30), rng.randrange(1, 4)) for k in range(4)]
        budget = rng.randrange(80)
        counts = itertools.product(*(range(n + 1) for _, _, n in lengths))
        totals = (sum(c * s for c, (_, s, _) in zip(x, lengths, strict=True)) for x in counts)
        chosen = fill(budget, lengths)
        used = {k: sum(n for key, n in chosen if key == k) for k in range(4)}
        assert all(used[k] <= n for k, _, n in lengths)
        assert sum(used[k] * s for k, s, _ in lengths) == max(t for t in totals if t <= budget)


def test_mixture_meets_its_targets_and_repeats(documents):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 40), "en", rng.choice(["a", "b", None])) for i in range(300)]
    rows += [(300, None, "en", "a"), (301, "", "en", "b"), (302, " x  y ", "en", "z"), (302, " x  y ", "en", "z")]
    docs = documents(rows)
    first, again = (
        sorted(map(tuple, mix_sources(docs, repeating_weights(1, 2, 3)).collect())) for _ in range(2)
    )
    assert first == again and len(first) == len(rows)
    taken = {}
    for _, size, source_size, target, own in first:
        assert own % max(size, 1) == 0 and own <= 3 * size
        taken.setdefault((source_size, target), []).append(own)
    assert all(abs(sum(x) - target) <= 1 for (_, target), x in taken.items())
    assert mix_sources(documents([]), repeating_weights(1)).count() == 0


def test_documents_without_an_id_stay_in_the_mixture(spark, documents):
    rows = [(i if i % 2 else None, f"w{i} " * (i % 7 + 1), "en", "ab"[i % 4 // 2]) for i in range(200)]
    found = mix(spark, documents(rows), "").collect()
    assert {r.doc_id is None for r in found} == {True, False}
    words = sum(len(text.split()) for _, text, *_ in rows)
    assert abs(sum(len(r.text.split()) * r.repeats for r in found) - words) <= 2
