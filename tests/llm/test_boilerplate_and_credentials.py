"""Both operators on small texts; all credentials here are made up."""

import random
import re
from collections import Counter

from keytally.llm.boilerplate import drop_boilerplate_lines
from keytally.llm.credentials import find_credentials, span_list


def test_lines_above_the_ratio_go(documents):
    rows = [(i, f"menu\n\nown {i}\n" + ("rare\n" if i < 4 else ""), "en", "site") for i in range(50)]
    rows += [(50, None, "en", "site"), (51, "menu\nx", "en", None), (52, "", "en", "tiny"), (53, "menu", "en", "tiny")]
    pages = documents(rows).selectExpr("*", "1 AS n_lines", "2 AS host")
    found = {r.doc_id: (r.text, r.n_dropped) for r in drop_boilerplate_lines(pages).collect()}
    assert found[0] == ("\nown 0\nrare\n", 1) and found[9] == ("\nown 9\n", 1)
    assert [found[i] for i in (50, 51, 52, 53)] == [(None, 0), ("menu\nx", 0), ("", 0), ("menu", 0)]
    assert drop_boilerplate_lines(documents([])).count() == 0


def test_lines_on_few_pages_of_a_large_site_go(documents):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"own {i}" + f"\n{passage}" * (i < 6) + "\nshared by four" * (i < 4), "en", "site") for i in range(600)]
    found = {r.doc_id: (r.text, r.n_dropped) for r in drop_boilerplate_lines(documents(rows)).collect()}
    assert found == {i: (f"own {i}" + "\nshared by four" * (i < 4), int(i < 6)) for i in range(600)}


def test_dropped_lines_match_plain_counts(documents):
    rng = random.Random(8)
    pool = [f"line {k}" for k in range(40)] + ["", "  ", "\t"]
    rows = [
        (i, rng.choice([None, ""]) if i % 50 == 0 else "\n".join(rng.choices(pool, k=rng.randrange(1, 9))), "en", rng.choice(["a", "a", "b", None]))
        for i in range(400)
    ]
    rows += [(400 + i, rows[7][1], "en", "a") for i in range(30)]
    pages = Counter(r[3] for r in rows)
    held = Counter((r[3], line) for r in rows for line in set((r[1] or "").split("\n")) if line.strip(" "))
    common = {key for key, n in held.items() if n >= 5 and n > 0.12 * pages[key[0]]}
    assert 0 < len(common) < len(held)
    expected = {}
    for i, text, _, source in rows:
        lines = [] if text is None else text.split("\n")
        kept = [line for line in lines if (source, line) not in common]
        expected[i] = (None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    found = drop_boilerplate_lines(documents(rows), ratio=0.12, least_pages=5).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == expected


def spans_by_regex(text):
    kinds = (
        (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "assign"),
        ("AKIA[A-Z0-9]+", "access"),
        ("[0-9a-f]+", "hex"),
    )
    found = []
    for rank, (pattern, kind) in enumerate(kinds):
        for m in re.finditer(pattern, text, re.ASCII):
            if len(m[2] if kind == "assign" else m[0]) >= (6, 20, 24)[rank]:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(found))


def test_base_spans_match_plain_search(documents):
    rng = random.Random(6)
    pieces = ["password=", "Token: ", 'api_key = "', "é𝄞", " ", "\n", "abc", "abcdef12", "secret", "AKIA", "Z9" * 8, "0a" * 13, "="]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randrange(1, 30)))) for i in range(300)] + [(300, None), (301, "")]
    found = find_credentials(documents(rows)).select("doc_id", span_list("spans").alias("spans")).collect()
    for row in found:
        base = ",".join(s for s in row.spans.split(",") if not s.startswith(("key", "endpoint")))
        assert base == spans_by_regex(dict(rows)[row.doc_id] or "")


def test_weak_parts_need_their_complement(documents):
    key = "Ab3" * 14
    access = "AKIA" + "Q7" * 8
    far = "." * 900
    rows = [(1, f"{access} {key}"), (2, key), (3, f"{access}{far}{key}"), (4, "token=abcdef123 at https://db.example.com/x")]
    rows += [(5, "see https://db.example.com/x")]
    kinds = {r.doc_id: [s["kind"] for s in r.spans] for r in find_credentials(documents(rows)).collect()}
    assert kinds == {1: ["access", "key"], 2: [], 3: ["access"], 4: ["assign", "endpoint"], 5: []}


def test_a_key_and_an_address_complete_each_other(documents):
    key, url, far = "Ab3" * 14, "https://db.example.com/x", "." * 900
    rows = [(1, f"{key} {url}"), (2, f"{url} {key}"), (3, f"{key}{far} {url}"), (4, f"token=abcdef123 {far} {key} 10.0.0.1")]
    kinds = {r.doc_id: [s["kind"] for s in r.spans] for r in find_credentials(documents(rows)).collect()}
    assert kinds == {1: ["key", "endpoint"], 2: ["endpoint", "key"], 3: [], 4: ["assign", "key", "endpoint"]}


def test_the_path_of_an_address_completes_none(documents):
    link = "https://example.com/Blog/2024/05/How/To/Write/Better/Articles/Now"
    rows = [(1, link), (2, f"see {link} or {link}"), (3, f"{link} AKIA{'Q7' * 8}")]
    kinds = {r.doc_id: [s["kind"] for s in r.spans] for r in find_credentials(documents(rows)).collect()}
    assert kinds == {1: [], 2: [], 3: ["endpoint", "key", "access"]}


def test_many_spans_in_one_text(documents):
    text = " é ".join(["0a" * 12, "token=abcdef1"] * 1000)
    (row,) = find_credentials(documents([(1, text)])).select(span_list("spans").alias("spans")).collect()
    assert row.spans == spans_by_regex(text)
