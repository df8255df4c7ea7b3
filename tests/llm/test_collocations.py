import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from keytally.llm import collocations as module
from keytally.llm.collocations import _uncounted_keys, collocations


def expected(rows, least=30, first=2000):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + m]) for m in range(1, 5) for i in range(len(words) - m + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    best = {}
    for p in found:
        for m in range(2, len(p) - 1):
            for i in range(1, len(p) - m + 1):
                part = (p[0], *p[i : i + m])
                best[part] = max(best.get(part, 0), found[p])
    scored = []
    for p, a in found.items():
        if 100 * best.get(p, 0) >= 80 * a:
            continue
        cuts = [(counts[p[: k + 1]], counts[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
        score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
        scored.append((p[0], -score, -a, " ".join(p[1:]).encode(), *cuts[k]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(scored):
        rank[lang] += 1
        if rank[lang] <= first:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def found(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def rows(data_root, spark):
    stored = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text", "lang").collect()
    return [tuple(r) for r in stored]


@pytest.mark.parametrize("sample,filter_bits", [(0.1, 20), (0.0, 20), (1.0, 12)])
def test_matches_counting_every_phrase(spark, rows, sample, filter_bits):
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert found(collocations(docs, sample=sample, filter_bits=filter_bits)) == expected(rows)


def test_pieces_spaces_overlaps_and_order(spark):
    text = "New  York\tnew YORK. new, york Éa\x0bb " + "ha " * 40 + "."
    rows = [(text, "en")] * 20 + [("new york Éa b", None)] * 31 + [(None, "en"), ("", None), (" .", "fr")]
    docs = spark.createDataFrame([(t, lang, 1, 1, "x") for t, lang in rows], "text string, lang string, a int, n int, phrase string")
    assert found(collocations(docs)) == expected(rows)
    assert found(collocations(docs, first=1)) == expected(rows, first=1)


def test_phrases_missed_by_the_sample_take_one_more_pass(spark, rows, monkeypatch):
    passes = []
    count = module._uncounted_keys
    monkeypatch.setattr(module, "_uncounted_keys", lambda *given: passes.append(given[-1]) or count(*given))
    docs = spark.createDataFrame([("a b c d e", "x")] * 40 + rows, "text string, lang string")
    assert found(collocations(docs, sample=0.0)) == expected([("a b c d e", "x")] * 40 + rows)
    assert passes == [True, False]
    assert spark.conf.get(module.FREE_SHUFFLES) == "false"


def test_no_documents(spark):
    assert found(collocations(spark.createDataFrame([], "text string, lang string"))) == []


def test_proposed_phrases_are_first_counted_by_number():
    batch = pa.RecordBatch.from_pydict({"text": ["a b a b", None, "c. d"], "lang": ["x", "x", "y"]})
    none, every = np.zeros(1 << 6, np.uint64), np.full(1 << 6, 2**64 - 1, np.uint64)

    def taken(known, new, first_pass):
        filters = SimpleNamespace(value=[zlib.compress(known), zlib.compress(new)])
        return [len(keys) for keys in _uncounted_keys(filters, 4, first_pass)(batch)]

    assert taken(none, every, True) == [6, 3, 2, 1]
    assert taken(none, none, True) == [6, 0, 0, 0]
    assert taken(every, none, False) == taken(none, every, False) == [0, 0, 0, 0]
