import itertools
import random

import numpy as np

from keytally.llm import language

WORDS = {
    "en": "the house and with water thing which over after morning".split(),
    "de": "das haus und mit wasser ding welches über nach morgen".split(),
}


def test_messages_give_the_sums_over_all_label_sequences():
    rng = np.random.default_rng(0)
    votes, transitions = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    expected = np.zeros((5, 3))
    for labels in itertools.product(range(3), repeat=5):
        moves = sum(transitions[a, b] for a, b in itertools.pairwise(labels))
        for at, label in enumerate(labels):
            expected[at, label] += np.exp(moves + sum(votes[k, x] for k, x in enumerate(labels)))
    # The first word also gets a step from an even start, so give it one that changes nothing.
    expected = expected / expected.sum(axis=1, keepdims=True)
    start = np.log(np.exp(transitions).sum(axis=0))
    padded = np.zeros((3, 2, 3))
    padded.reshape(6, 3)[:5] = votes
    padded[0, 0] -= start
    mask = np.array([[True, True], [True, True], [True, False]])
    forward, backward, _ = language._messages(padded, mask, transitions, np.zeros(3, int))
    found = (forward * backward).reshape(6, 3)[:5]
    np.testing.assert_allclose(found / found.sum(axis=1, keepdims=True), expected, rtol=1e-6)


def test_languages_of_held_out_switched_and_odd_texts(documents):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(WORDS[x], k=30)), x, "a") for i, x in enumerate(["en", "de"] * 60)]
    model = language.fit_languages(documents(rows))
    assert model.transitions[0, 0] > model.transitions[0, 1]
    text = " ".join(rng.choices(WORDS["en"], k=40) + rng.choices(WORDS["de"], k=25))
    odd = [(1, text), (2, None), (3, ""), (4, "12 | 34 !"), (5, "→ …"), (6, "über"), (7, "das haus " * 20_000)]
    found = {r.doc_id: r for r in language.identify_languages(documents(odd), model).collect()}
    assert {i: r.lang_pred for i, r in found.items()} == {
        1: "en", 2: "und", 3: "und", 4: "und", 5: "und", 6: "de", 7: "de"
    }
    assert found[1].switches == 1 and 0.5 < found[1].score < 0.75 and found[2].score == 0


def test_nothing_to_learn_from(documents):
    model = language.fit_languages(documents([(1, "text", None, "a")]))
    assert language.identify_languages(documents([(1, "text")]), model).first().lang_pred == "und"


def test_blank_texts_name_no_language(spark, documents):
    some = [(1, " ".join(WORDS["en"]), "en", "a"), (2, " ".join(WORDS["de"]), "de", "a")]
    blank = [(3, "", "fr", "a"), (4, " \n", "it", "a")]
    assert language.fit_languages(documents(some + blank)).languages == ("de", "en")
    assert language.fit_languages(documents(blank)).languages == (language.UNKNOWN,)
