"""The next document of each one, against a sorted list."""

import random

import pytest

from keytally.llm.successors import with_next


@pytest.mark.parametrize("widest", [2, 10**15])
def test_next_rows_match_a_sorted_list(documents, widest):
    rng = random.Random(widest)
    ids = [-5]
    while len(ids) < 5000:
        ids.append(ids[-1] + rng.randrange(1, widest + 1))
    rows = [(i, f"text {i}") for i in ids]
    rng.shuffle(rows)
    found = {r.doc_id: r.next_text for r in with_next(documents(rows), ["text"]).collect()}
    assert found == {i: f"text {following}" for i, following in zip(ids, [*ids[1:], ids[0]], strict=True)}


def test_null_ids_repeated_ids_and_small_tables(documents):
    rows = [(None, "x"), (None, None), (3, "b"), (3, "a"), (4, None)]
    found = with_next(documents(rows), ["text"]).collect()
    expected = [(None, "x", None), (None, None, None), (3, "a", "b"), (3, "b", None), (4, None, "a")]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert [tuple(r) for r in with_next(documents([(1, "only")]), ["text"]).collect()] == [(1, "only", "only")]
    assert with_next(documents([]), ["text"]).count() == 0
