import hashlib
import itertools
import random
import re

import pytest

from keytally.llm.conversation_repair import Repairer, learn_grammar, repair_conversations, turn_letter

TURNS = "conv_id bigint, turn bigint, role string, text string, gaps int"
INITIALS = {"system": "s", "user": "u", "assistant": "a"}


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
        out.append(fault)
        seen.add((role, text))
    return out


def cheapest(rows):
    """Try all edits of each turn with all insertions of up to two turns around them."""
    inserts = [("", ()), ("I", ("user",)), ("I", ("assistant",)), ("II", ("user", "assistant")), ("II", ("assistant", "user"))]
    choices = [inserts]
    for (role, text), fault in zip(rows, faults(rows), strict=True):
        edits = [("D", 3, ())]
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            edits += [("K", extra, ((role, text),))] + [("R", 2 + extra, ((r, text),)) for r in ("user", "assistant")]
        choices += [edits, inserts]
    best = None
    for way in itertools.product(*choices):
        cost, audit, kept = 0, "", []
        for step in way:
            audit += step[0]
            cost += 2 * len(step[0]) if len(step) == 2 else step[1]
            kept += [(r, "") for r in step[1]] if len(step) == 2 else step[2]
        if (best is None or (cost, audit) < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join(INITIALS.get(r, "x") for r, _ in kept)):
            best = cost, audit, "\n".join(f"{r}:{t}" for r, t in kept)
    return best


def expected(conv_id, rows, gaps=0):
    cost, audit, text = cheapest(rows)
    f = faults(rows)
    initials = [r[:1] for r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    sha = hashlib.sha256(text.encode()).hexdigest()
    return conv_id, gaps, f.count("blank"), f.count("duplicate"), f.count("truncated"), illegal, cost, audit, sha


def found(df):
    return sorted(map(tuple, df.collect()))


def test_repairs_are_the_cheapest_of_all(spark):
    # Made-up turns, many of them faulty.
    rng = random.Random(7)
    texts = ["One.", "Two?", "cut off", "", " \t", "Three! \n"]
    cases = [[(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(texts)) for _ in range(rng.randint(1, 3))] for _ in range(60)]
    rows = [(c, t, *turn, 1) for c, case in enumerate(cases) for t, turn in enumerate(case)]
    assert found(repair_conversations(spark.createDataFrame(rows, TURNS))) == [expected(c, case) for c, case in enumerate(cases)]


def test_grammar_changes_no_repair(spark):
    rng = random.Random(3)
    sequences = ["".join(rng.choice("AEEEIIIHLPBF") for _ in range(rng.randint(0, 400))) for _ in range(80)]
    grammar = learn_grammar(spark.createDataFrame([(s,) for s in sequences], "letters string"), 40)
    assert len(grammar) == 40
    plain, compressed = Repairer({}), Repairer(grammar)
    for s in sequences:
        short = s
        for name, pair in grammar.items():
            short = short.replace(pair, name)
        assert len(short) < len(s) or len(s) < 20
        assert compressed(short) == plain(s)


@pytest.mark.parametrize("turn", range(16))
def test_no_edits_begin_other_edits(turn):
    ways = turn_letter(*divmod(turn, 4)).ways
    for (start, end), (other, other_end) in itertools.combinations(ways, 2):
        if start == other:
            a, b = ways[start, end].edits, ways[other, other_end].edits
            assert not a.startswith(b) and not b.startswith(a)


def test_a_long_conversation_takes_several_pieces(spark):
    # Made-up turns in the right order, but for one.
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.", 1) for t in range(10_000)] + [(2, 0, "user", "Hi.", 1)]
    rows[5001] = (1, 5001, "tool", "Turn.", 1)
    (long, short) = found(repair_conversations(spark.createDataFrame(rows, TURNS)))
    assert long[:8] == (1, 0, 0, 0, 0, 2, 2, "K" * 5001 + "R" + "K" * 4998)
    assert short == expected(2, [("user", "Hi.")])


def test_nulls_ties_and_missing_turns(spark):
    rows = [(1, None, None, "Hm.", 1), (1, 3, "user", None, 1), (1, 7, "user", "A.", 1), (1, 7, "user", "A.", 1), (None, 1, "user", "B.", 1)]
    named = spark.createDataFrame([(1,), (5,), (None,)], "conv_id bigint")
    first = expected(1, [(" ", "Hm."), ("user", " "), ("user", "A."), ("user", "A.")], gaps=3)
    nothing = (5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found(repair_conversations(spark.createDataFrame(rows, TURNS), named)) == [first, nothing]
    assert found(repair_conversations(spark.createDataFrame([], TURNS))) == []
