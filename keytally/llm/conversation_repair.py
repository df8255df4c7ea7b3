"""Repair the order of roles in conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Each turn becomes one letter for its role and
fault. What a repair costs, from any state of a conversation to any other, is
a small table per letter; two tables joined by the least sum give the table of
the two letters in a row.

Conversations repeat the same few patterns, so their letters are compressed
by a grammar (Re-Pair: frequent pairs become letters of their own). The table
of each grammar rule is made once from the tables of its two parts, and every
conversation is evaluated over its few remaining letters. Tables keep the way
through them instead of the edits; the edits are spelled out at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.llm.storage import materialize
from keytally.operators.ordered import PLACE, sorted_parts

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1  # for every truncated turn that stays

SPACE = " \t\n\x0b\x0c\r"
ROLES = ("system", "user", "assistant")  # told apart by their initials; any other role is a fourth kind
OK, BLANK, DUPLICATE, TRUNCATED = range(4)
FAULTS = 4
FIRST_LETTER = ord("A")  # letters of turns: kind of role, then fault
FIRST_RULE = 0x100  # letters of grammar rules
MAX_RULES = 64
PIECE_TURNS = 4096  # turns that are compressed together

# States of a repaired conversation: empty, then after a system, user and assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(EMPTY, 0): SYSTEM, (EMPTY, 1): USER, (SYSTEM, 1): USER, (USER, 2): ASSISTANT, (ASSISTANT, 1): USER}
ENDINGS = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
NEXT_ROLE = {EMPTY: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}

COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]
RESULT = "conv_id {id}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


class Way(NamedTuple):
    """The cheapest edits from one state to another.

    ``rank`` orders the ways from the same state by their edits. ``edits`` is
    their text for a single turn, and for a rule the state between its parts.
    """

    cost: int
    rank: int
    edits: str | int


class Letter(NamedTuple):
    """A turn or grammar rule: its ways by (from, to) state, fault counts, and role kinds at both ends."""

    ways: dict[tuple[int, int], Way]
    faults: tuple[int, int, int]
    illegal: int
    first: int
    last: int
    parts: str


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``: its faults and cheapest repair.

    Turns are taken in the order of ``turn`` (NULLs first), then role, then
    the SHA-256 of the text. A NULL role or text counts as one space. A turn is ``blank``
    without anything but white space, else ``duplicate`` when an earlier turn
    has its role and text, else ``truncated`` when it does not end in ``.``,
    ``!`` or ``?``. ``gaps`` counts the turn numbers missing between the first
    and the last, and ``illegal`` the neighbours that are not system-user,
    user-assistant or assistant-user.

    ``audit`` spells the cheapest edits in order: Keep, Rerole, Delete, Insert;
    of equally cheap ones the first in ASCII order. ``repaired_sha256`` is the
    digest of the repaired ``role:text`` turns, joined by line feeds.

    Rows with a NULL ``conv_id`` belong to no conversation and are left out.
    ``conversations`` names further ``conv_id`` to report, with zeros when
    they have no turns. Other columns are ignored.

    The audit of a conversation and the digest of its text are single values,
    so the turns of one conversation pass through one task for them, streamed.
    """
    text = F.coalesce("text", F.lit(" "))
    turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
        F.sha2(text, 256).alias("digest"),
    )
    order = ["conv_id", "turn", "role", "digest"]
    placed = sorted_parts(turns.select(*order, _fault("text").alias("fault")), order)
    pieces = materialize(_pieces(placed), "pieces")
    grammar = learn_grammar(pieces.select("letters"))

    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", compress("letters", grammar).alias("s")))), lambda p: p.s), "")
    letters = pieces.groupBy("conv_id").agg(whole.alias("letters"))
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = placed.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).alias("gaps"))
    repaired = gaps.join(letters, "conv_id").select("conv_id", "gaps", _repairs(grammar)("letters").alias("found"))
    headers = repaired.select("conv_id", "gaps", "found.*", F.lit(True).alias("header"))
    result = _with_digest(turns.withColumn("header", F.lit(False)), headers)
    if conversations is None:
        return result
    named = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(result, "conv_id", "left")
    return named.fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest(), **dict.fromkeys(["gaps", *COUNTS], 0)})


def _fault(text: str) -> Column:
    """The fault that a turn shows by itself."""
    end = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    return F.when(end == "", BLANK).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(OK)


def _pieces(placed: DataFrame) -> DataFrame:
    """The letters of each conversation, in pieces of bounded length."""
    firsts = placed.groupBy("conv_id", "role", "digest").agg(F.min(PLACE).alias(PLACE))
    marked = placed.join(firsts.select(PLACE, F.lit(True).alias("is_first")), PLACE, "left")
    fault = F.when((F.col("fault") != BLANK) & F.col("is_first").isNull(), DUPLICATE).otherwise(F.col("fault"))
    initial = F.substring("role", 1, 1)
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    letter = F.char(F.lit(FIRST_LETTER) + kind * FAULTS + fault)
    piece = F.expr(f"{PLACE} div {PIECE_TURNS}")
    listed = F.array_sort(F.collect_list(F.struct(PLACE, letter.alias("letter"))))
    return marked.groupBy("conv_id", piece.alias("piece")).agg(F.array_join(F.transform(listed, lambda x: x.letter), "").alias("letters"))


def learn_grammar(sequences: DataFrame, max_rules: int = MAX_RULES) -> dict[str, str]:
    """Rules ``{letter: pair}`` for the pairs that recur in ``sequences(letters)``, most frequent first.

    Every round counts all neighbouring letters over all sequences and makes
    rules of the most frequent pairs that share no letter, so that none takes
    another's occurrences. It ends when no pair recurs. Fewer rules only
    compress less.
    """
    shapes = materialize(sequences.groupBy("letters").agg(F.count(F.lit(1)).alias("copies")), "shapes")
    grammar: dict[str, str] = {}
    while len(grammar) < max_rules:
        now = shapes.select(compress("letters", grammar).alias("s"), "copies").where(F.length("s") > 1)
        at = now.select("s", "copies", F.explode(F.sequence(F.lit(1), F.length("s") - 1)).alias("at"))
        pairs = at.groupBy(F.substring("s", F.col("at"), F.lit(2)).alias("pair")).agg(F.sum("copies").alias("n"))
        used: set[str] = set()
        for (pair,) in pairs.where("n > 1").orderBy(F.desc("n"), "pair").select("pair").limit(64).collect():
            if used.isdisjoint(pair) and len(grammar) < max_rules:
                grammar[chr(FIRST_RULE + len(grammar))] = pair
                used.update(pair)
        if not used:
            break
    return grammar


def compress(letters: str, grammar: dict[str, str]) -> Column:
    """The letters with every rule's pair replaced, in the order of the rules."""
    out = F.col(letters)
    for name, pair in grammar.items():
        out = F.replace(out, F.lit(pair), F.lit(name))
    return out


def turn_letter(kind: int, fault: int) -> Letter:
    """The table of one turn: insert up to two turns, then keep, rerole or delete it."""
    ways: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state = start
        for inserts in range(3):
            edits = {DELETE: state}
            if fault not in (BLANK, DUPLICATE):
                edits[REROLE] = AFTER[state, 2 if state == USER else 1]
                if (state, kind) in AFTER:
                    edits[KEEP] = AFTER[state, kind]
            for edit, end in edits.items():
                stays = fault == TRUNCATED and edit != DELETE
                way = COSTS[INSERT] * inserts + COSTS[edit] + TRUNCATED_COST * stays, INSERT * inserts + edit
                ways[start, end] = min(way, ways.get((start, end), way))
            state = AFTER[state, 2 if state == USER else 1]
    # Edits end with that of the turn, so none of the ways from a state begins another.
    by_edits = {key: rank for rank, key in enumerate(sorted(ways, key=lambda key: ways[key][1]))}
    counts = tuple(int(fault == f) for f in (BLANK, DUPLICATE, TRUNCATED))
    return Letter({k: Way(cost, by_edits[k], edits) for k, (cost, edits) in ways.items()}, counts, 0, kind, kind, "")


def pair_letter(name_of_parts: str, x: Letter, y: Letter) -> Letter:
    """The table of two letters in a row, joined by the least cost, then the first edits."""
    best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
    for (start, middle), a in x.ways.items():
        for end in range(4):
            if (b := y.ways.get((middle, end))) is not None:
                way = a.cost + b.cost, a.rank, b.rank, middle
                best[start, end] = min(way, best.get((start, end), way))
    by_edits = {key: rank for rank, key in enumerate(sorted(best, key=lambda key: best[key][1:3]))}
    ways = {key: Way(cost, by_edits[key], middle) for key, (cost, _, _, middle) in best.items()}
    faults = tuple(a + b for a, b in zip(x.faults, y.faults, strict=True))
    return Letter(ways, faults, x.illegal + y.illegal + _illegal(x.last, y.first), x.first, y.last, name_of_parts)


def _illegal(kind: int, following: int) -> int:
    return int((kind, following) not in {(0, 1), (1, 2), (2, 1)})


class Repairer:
    """Evaluates compressed conversations over the tables of a grammar."""

    def __init__(self, grammar: dict[str, str]):
        self.letters = {chr(FIRST_LETTER + k * FAULTS + f): turn_letter(k, f) for k in range(4) for f in range(FAULTS)}
        for name, pair in grammar.items():
            self.letters[name] = pair_letter(pair, self.letters[pair[0]], self.letters[pair[1]])

    def __call__(self, compressed: str) -> tuple:
        """Counts of blank, duplicate, truncated and illegal places, the cost, and the edits."""
        row = [self.letters[c] for c in compressed]
        left = [[len(ENDINGS[s]) * COSTS[INSERT] for s in range(4)]]
        for x in reversed(row):
            rest = left[-1]
            left.append([min(w.cost + rest[end] for (start, end), w in x.ways.items() if start == s) for s in range(4)])
        left.reverse()
        state, edits = EMPTY, []
        for x, name, rest in zip(row, compressed, left[1:], strict=True):
            end = min((w.cost + rest[end], w.rank, end) for (start, end), w in x.ways.items() if start == state)[2]
            edits.append(self.spell(name, state, end))
            state = end
        counts = [sum(x.faults[k] for x in row) for k in range(3)]
        illegal = sum(x.illegal for x in row) + sum(_illegal(x.last, y.first) for x, y in zip(row, row[1:], strict=False))
        return *counts, illegal, left[0][EMPTY], "".join(edits) + ENDINGS[state]

    def spell(self, name: str, start: int, end: int) -> str:
        """The edits of a way, put together from those of the rule's parts."""
        x = self.letters[name]
        edits = x.ways[start, end].edits
        if isinstance(edits, str):
            return edits
        return self.spell(x.parts[0], start, edits) + self.spell(x.parts[1], edits, end)


def _repairs(grammar: dict[str, str]):
    kinds = ", ".join(f"{c} bigint" for c in COUNTS)

    @F.pandas_udf(f"{kinds}, audit string")
    def repairs(letters: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        repair = Repairer(grammar)
        for batch in letters:
            known = {s: repair(s) for s in batch.unique()}
            yield pd.DataFrame([known[s] for s in batch], columns=[*COUNTS, "audit"])

    return repairs


def _with_digest(turns: DataFrame, headers: DataFrame) -> DataFrame:
    """The headers with the digest of the repaired text.

    Every conversation's header, which holds its edits, comes first and its
    turns stream after it.
    """
    rows = turns.unionByName(headers, allowMissingColumns=True).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.desc("header"), "turn", "role", "digest").drop("digest", "turn")
    names = ["conv_id", "gaps", *COUNTS, "audit"]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        values, repaired = (), None
        for batch in batches:
            fields = [*(batch.schema.field(name) for name in names), pa.field("repaired_sha256", pa.string())]
            role, text = batch.column("role"), batch.column("text")
            for k, starts in enumerate(batch.column("header").to_pylist()):
                if not starts:
                    repaired.add(role[k].as_py(), text[k].as_py())
                    continue
                if repaired is not None:
                    done.append((*values, repaired.hexdigest()))
                values = tuple(batch.column(name)[k].as_py() for name in names)
                repaired = Repaired(values[-1])
            yield _batch(done, fields)
            done = []
        if repaired is not None:
            yield _batch([(*values, repaired.hexdigest())], fields)

    return rows.mapInArrow(digests, RESULT.format(id=turns.schema["conv_id"].dataType.simpleString()))


def _batch(rows: list[tuple], fields: list[pa.Field]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    arrays = [pa.array(list(c), f.type) for c, f in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=[f.name for f in fields])


class Repaired:
    """Digest of a conversation's repaired text, turn by turn."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state, self.sha, self.begun = audit, 0, EMPTY, hashlib.sha256(), False

    def add(self, role: str, text: str) -> None:
        self._insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit == KEEP:
            self._put(role, text, AFTER[self.state, 0 if role[0] == "s" else 1 if role[0] == "u" else 2])
        elif edit == REROLE:
            self._put(NEXT_ROLE[self.state], text, AFTER[self.state, 2 if self.state == USER else 1])

    def hexdigest(self) -> str:
        self._insert()
        return self.sha.hexdigest()

    def _insert(self) -> None:
        while self.at < len(self.audit) and self.audit[self.at] == INSERT:
            self.at += 1
            self._put(NEXT_ROLE[self.state], "", AFTER[self.state, 2 if self.state == USER else 1])

    def _put(self, role: str, text: str, state: int) -> None:
        self.sha.update(f"{chr(10) if self.begun else ''}{role}:{text}".encode())
        self.begun, self.state = True, state
