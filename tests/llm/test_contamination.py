import math
import random
import re
from collections import Counter

from keytally.llm.contamination import find_contamination, questions_and_answers


def test_finds_planted_items_only(spark, documents):
    rng = random.Random(8)
    vocabulary = [f"{a}{b}" for a in "the on ha er in".split() for b in "st re nd ou ly ti ea wh".split()]

    def text(n):
        return " ".join(rng.choices(vocabulary, k=n))

    items = [(k, f"{text(rng.randrange(10, 40))}. {text(rng.randrange(1, 12))}.") for k in range(60)]
    items += [(60, None), (61, ""), (62, "?!")]
    docs, planted = [(0, None), (1, ""), (2, "short")], set()
    for i in range(3, 80):
        body = text(rng.choice([5, 100, 3000]))
        if i % 4 == 0:
            item = rng.randrange(60)
            body += " " + items[item][1].upper().replace(" ", "  ") + " " + text(70)
            planted.add((i, item))
        docs.append((i, body))
    questions = questions_and_answers(spark.createDataFrame(items, "item_id long, text string"))
    found = find_contamination(documents(docs + docs[-1:]), questions)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == planted
    assert find_contamination(documents([]), questions).count() == 0
    assert find_contamination(documents(docs), questions.limit(0)).count() == 0


def plain(text):
    return re.sub(r"[!-/:-@\[-`{-~]", " ", (text or "").lower()).split()


def searched_one_by_one(docs, items):
    """Every item's BM25 weights against every passage of every document."""
    split = {k: (plain(q), plain(a)) for k, q, a in items if plain(q) + plain(a)}
    terms = {k: Counter(q + a) for k, (q, a) in split.items()}
    found_in = Counter(t for own in terms.values() for t in own)
    mean = sum(x.total() for x in terms.values()) / len(terms)
    out = set()
    for k, own in terms.items():
        length = own.total()
        weight = {
            t: math.log(1 + (len(terms) - found_in[t] + 0.5) / (found_in[t] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * length / mean))
            for t, n in own.items()
        }
        step = max(16, 2 ** math.ceil(math.log2(length)))
        for i, text in docs:
            body = plain(text)
            for at in range(0, len(body), step):
                passage = body[at : at + 2 * step]
                runs = {tuple(passage[j : j + m]) for m in (1, 3) for j in range(len(passage))}
                score = sum(weight[t] for t in set(passage) & set(weight)) / sum(weight.values())
                shares = []
                for part in split[k]:
                    wanted = {tuple(part[j : j + 3]) for j in range(len(part) - 2)} or {(t,) for t in part}
                    shares.append(sum(x in runs for x in wanted) / len(wanted) if wanted else 1)
                if score >= 0.6 and min(shares) >= 0.5:
                    out.add((i, k))
    return out


def test_matches_searching_one_by_one_whatever_else_is_sought(spark, documents):
    rng = random.Random(4)
    vocabulary = [f"{a}{b}" for a in "the on ha er in".split() for b in "st re nd ou".split()]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(3, 40))) + "?", rng.choice(vocabulary)) for k in range(25)]
    docs = []
    for i in range(60):
        _, question, answer = rng.choice(items)
        held = [w for w in f"{question} {answer}".split() if rng.random() < 0.9]
        docs.append((i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 90)) + held + rng.choices(vocabulary, k=60))))
    long = (99, " ".join(rng.choices(vocabulary, k=2500)), "end")

    def found(sought, **options):
        table = spark.createDataFrame(sought, "item_id long, question string, answer string")
        return {(r.doc_id, r.item_id) for r in find_contamination(documents(docs), table, **options).collect()}

    expected = searched_one_by_one(docs, items)
    assert found(items) == found(items, items_per_pass=6) == expected and len(expected) > 30
    assert found([*items, long]) == searched_one_by_one(docs, [*items, long])
