"""Near duplicates against a brute-force comparison of all pairs."""

import random

from keytally.llm import near_duplicates as nd
from keytally.llm.components import connected_components


def by_brute_force(rows, size=4, percent=80):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        runs = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
        sets[i] = runs or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                linked = common and 100 * common >= percent * len(sets[a] | sets[b])
                if linked and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(sets[i]), root[i]) for i in sets}


def made_up_rows():
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "Two words"), (4, "two WORDS"), (5, "a b c"), (6, "a b c d")]
    for group in range(12):
        words = rng.choices(vocabulary, k=rng.choice([8, 60, 200]))
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    rows.append((len(rows), "long " * 50_000))
    return rows


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_matches_brute_force(documents):
    rows = made_up_rows()
    assert result(nd.near_duplicates(documents(rows), shingle_words=4)) == by_brute_force(rows)


def test_groups_cut_into_blocks_lose_no_link(documents, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_ROWS", 3)
    rows = made_up_rows()[:40]
    assert result(nd.near_duplicates(documents(rows), shingle_words=4)) == by_brute_force(rows)


def test_large_and_small_classes_get_their_component(documents, monkeypatch):
    monkeypatch.setattr(nd, "LARGE_CLASSES", 5)
    rows = made_up_rows()[:40]
    rows += [(len(rows) + k, rows[30][1] if k % 2 else "the same few words") for k in range(60)]
    assert result(nd.near_duplicates(documents(rows), shingle_words=4)) == by_brute_force(rows)


def test_null_ids_repeated_rows_and_empty_tables(documents):
    found = nd.near_duplicates(documents([(None, "x y z"), (7, "x y z"), (7, "x y z"), (9, "x y z")])).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in found), key=repr) == [
        (7, 7, True), (7, 7, True), (9, 7, False), (None, None, True)
    ]
    assert nd.near_duplicates(documents([])).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 60), (60, 55), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {found[k] for k in range(2, 41)} == {1}
    assert found[55] == found[60] == 50
