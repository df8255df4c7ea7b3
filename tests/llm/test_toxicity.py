"""Toxicity on made-up sentences with invented mild insults."""

import random

import numpy as np

from keytally.llm.toxicity import fit_toxicity, score_toxicity

INSULTS = ["numbskull", "blockhead", "dunderhead"]


def made_up_sentences(rng, n):
    plain = ["river", "garden", "morning", "letter", "window", "walking", "number", "skill", "header", "blocks", "under"]
    for i in range(n):
        words = rng.choices(plain, k=rng.randrange(5, 30))
        toxic = i % 3 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        yield i, " ".join(words), int(toxic)


def test_held_out_and_disguised_insults(spark, documents):
    rows = list(made_up_sentences(random.Random(2), 600))
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 400] + [(401, None)], "doc_id long, toxic int")
    model = fit_toxicity(documents([r[:2] for r in rows]), labels)
    found = {r.doc_id: r for r in score_toxicity(documents([r[:2] for r in rows]), model).collect()}
    assert np.mean([found[i].predicted == y for i, _, y in rows[400:]]) > 0.97
    odd = [
        (1, "you dunder-head"), (2, "you d.u.n.d.e.r.h.e.a.d"), (3, "you b l o c k h e a d"), (4, "you numbxskull"),
        (5, "a garden letter"), (6, ""), (7, None), (8, "river " * 40_000 + "blockhead"),
    ]
    odd = {r.doc_id: r.predicted for r in score_toxicity(documents(odd), model).collect()}
    assert odd == {1: 1, 2: 1, 3: 1, 4: 1, 5: 0, 6: 0, 7: 0, 8: 1}


def test_without_examples_nothing_is_toxic(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents([(1, "blockhead"), (None, None)])
    assert [r.predicted for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()] == [0, 0]


def test_blank_toxic_examples_mark_nothing(spark, documents):
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "doc_id long, toxic int")
    docs = documents([(1, ""), (2, None), (3, "a garden letter")])
    assert [r.predicted for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()] == [0, 0, 0]
