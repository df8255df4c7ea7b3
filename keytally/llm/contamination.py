"""Find passages of benchmark items in training documents.

The benchmark items form a small inverted index with BM25 weights, scaled so
that an item scores 1 against itself. Every passage of every document is a
query, and all items that score above a threshold are retrieved. As in
block-max WAND, most of the work is skipped by upper bounds: items are kept in
blocks with each term's largest weight per block, and a block is opened only
for passages whose terms could reach the threshold there. An item's commonest
terms are left out of the bounds and added to them as a constant. What is
retrieved is then verified by the word runs it shares with the question and
with the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally.llm.storage import materialize
from keytally.llm.words import Texts, Words, shingles, texts, words
from keytally.sources.tables import read_table

SCORE = 0.6
OVERLAP = 0.5
RUN_WORDS = 3
# An item's terms of lowest weight, up to this share of its score, are not
# looked up for the bounds but granted to every passage.
GRANTED = 0.25
K1, B = 1.2, 0.75
BLOCK_ITEMS = 4
LEAST_STEP = 16
# Items sent to the tasks at once; a larger benchmark takes several passes.
ITEMS_PER_PASS = 4_000
BOUNDS_AT_ONCE = 4_000_000

_NO_SIGNS = np.arange(256, dtype=np.uint8)
_NO_SIGNS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32


def _plain_words(t: Texts) -> Words:
    """Words without the ASCII signs around or inside them."""
    return words(t._replace(data=_NO_SIGNS[t.data]))


def _word_runs(column: pa.Array) -> list[np.ndarray]:
    """Each text's runs of words, or its words when it has too few for a run."""
    runs = []
    for t in texts(column):
        w = _plain_words(t)
        own = np.split(w.hash, w.bounds[1:-1])
        runs += [r if len(x) >= RUN_WORDS else x for r, x in zip(shingles(w, RUN_WORDS), own, strict=True)]
    return runs


class ItemIndex:
    """BM25 postings of items of similar length, with bounds per block of items.

    ``terms`` and ``weights`` hold each item's different words and what they
    add to its score. Passages are two ``step`` long and begin at each, so
    every run of ``step`` words lies whole in one.
    """

    def __init__(self, questions: pa.Array, answers: pa.Array, terms: pa.ListArray, weights: pa.ListArray, step: int) -> None:
        self.question_runs, self.answer_runs = _word_runs(questions), _word_runs(answers)
        self.step = step
        item = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
        hashes = terms.flatten().to_numpy().view(np.uint64)
        order = np.lexsort((item, hashes))
        item, weight = item[order], weights.flatten().to_numpy()[order]
        self.vocabulary, term = np.unique(hashes[order], return_inverse=True)
        self.item, self.weight = item, weight
        self.first = np.searchsorted(term, np.arange(len(self.vocabulary) + 1))

        order = np.lexsort((weight, item))
        running = np.cumsum(weight[order])
        start = np.searchsorted(item[order], np.arange(len(terms)))
        before = np.append(0, running)[start][item[order]]
        leading = np.ones(len(item), bool)
        leading[order] = running - before > GRANTED
        self.blocks = len(terms) // BLOCK_ITEMS + 1
        cells, cell = np.unique((term * self.blocks + item // BLOCK_ITEMS)[leading], return_inverse=True)
        self.block_weight = np.zeros(len(cells))
        np.maximum.at(self.block_weight, cell, weight[leading])
        self.block = cells % self.blocks
        self.block_first = np.searchsorted(cells // self.blocks, np.arange(len(self.vocabulary) + 1))

    def search(self, w: Words) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item, score, question overlap, answer overlap) of every verified match."""
        if not len(w.hash) or not len(self.vocabulary):
            return
        term = np.minimum(np.searchsorted(self.vocabulary, w.hash), len(self.vocabulary) - 1)
        known = self.vocabulary[term] == w.hash
        steps = -(-np.diff(w.bounds) // self.step)
        step_first = np.cumsum(steps) - steps
        step = step_first[w.text] + (np.arange(len(term)) - w.bounds[w.text]) // self.step
        owner = np.repeat(np.arange(len(steps)), steps)
        for s, is_open in self._open_blocks(step, term, known, owner):
            text = int(owner[s])
            lo = int(w.bounds[text]) + (s - int(step_first[text])) * self.step
            hi = min(lo + 2 * self.step, int(w.bounds[text + 1]))
            for i, score in self._score(np.unique(term[lo:hi][known[lo:hi]]), is_open):
                own = Words(w.start, w.end, w.text, w.hash[lo:hi], np.array([0, hi - lo]))
                present = np.concatenate([shingles(own, RUN_WORDS)[0], own.hash])
                question, answer = (_share(x[i], present) for x in (self.question_runs, self.answer_runs))
                if question >= OVERLAP and answer >= OVERLAP:
                    yield text, i, score, question, answer

    def _open_blocks(
        self, step: np.ndarray, term: np.ndarray, known: np.ndarray, owner: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Passages that may reach the threshold, with the blocks where they may.

        Bounds are held for a limited number of passages at a time, however
        long a text is.
        """
        size = max(1, BOUNDS_AT_ONCE // self.blocks)
        for a in range(0, len(owner), size):
            b = min(a + size, len(owner))
            with_next = min(b + 1, len(owner))
            lo, hi = np.searchsorted(step, [a, with_next])
            inside = known[lo:hi]
            posting, count = _postings(self.block_first, term[lo:hi][inside])
            cell = np.repeat(step[lo:hi][inside] - a, count) * self.blocks + self.block[posting]
            bound = np.bincount(cell, self.block_weight[posting], (with_next - a) * self.blocks).reshape(-1, self.blocks)
            passage = bound.copy()
            continued = np.flatnonzero(owner[a + 1 : with_next] == owner[a : with_next - 1])
            passage[continued] += bound[continued + 1]
            passage = passage[: b - a]
            for s in np.flatnonzero(passage.max(axis=1) >= SCORE - GRANTED).tolist():
                yield a + s, passage[s] >= SCORE - GRANTED

    def _score(self, terms: np.ndarray, is_open: np.ndarray) -> Iterator[tuple[int, float]]:
        postings, _ = _postings(self.first, terms)
        postings = postings[is_open[self.item[postings] // BLOCK_ITEMS]]
        scores = np.bincount(self.item[postings], self.weight[postings])
        for i in np.flatnonzero(scores >= SCORE).tolist():
            yield i, float(scores[i])


def _postings(first: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all postings of the terms, and how many each term has."""
    count = first[terms + 1] - first[terms]
    return np.arange(count.sum()) + np.repeat(first[terms] - np.cumsum(count) + count, count), count


def _share(wanted: np.ndarray, present: np.ndarray) -> float:
    """Share of the wanted word runs that are present; an empty text is part of any."""
    return float(np.isin(wanted, present).mean()) if len(wanted) else 1.0


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    items_per_pass: int = ITEMS_PER_PASS,
) -> DataFrame:
    """One row per document and benchmark item found in it, with the best match's figures.

    ``items`` has ``item_column``, ``question`` and ``answer``. ``score`` is
    the passage's BM25 score as a share of the item's own; ``question_overlap``
    and ``answer_overlap`` are the shares of their three-word runs that the
    passage holds. All items that reach the thresholds are returned. Items
    without words match nothing, as do NULL and empty texts. Repeated items
    are reported once per id.

    An item is sought in passages of two to four times its own length, with
    weights known from all items. ``items_per_pass`` of them are indexed in
    Spark's driver and sent to the tasks at a time, so a larger benchmark
    takes several passes over the documents. Neither changes with the number
    of passes, so neither does the result.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = items.select(F.col(item_column).alias("item"), "question", "answer").distinct()
    items = materialize(items.withColumn("row", F.monotonically_increasing_id()), "items")
    weighted = materialize(items.join(_weighted_terms(items), "row"), "weighted-items")
    passes = -(-weighted.count() // items_per_pass) or 1
    share = F.pmod(F.xxhash64("row"), F.lit(passes))
    found = [materialize(_find(docs, weighted.where(share == k)), "matches") for k in range(passes)]
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("id", "item")
        .agg(best)
        .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.*")
    )


def _weighted_terms(items: DataFrame) -> DataFrame:
    """Each item's different words with their BM25 weights, which add up to 1, and its ``step``.

    How rare a word is and how long items are is known from all items, so an
    item weighs the same whichever others it is searched with. The step is
    the item's number of words, rounded up to a power of two.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch.column("text")):
                w = _plain_words(t)
                rows = batch.column("row").take(pa.array(t.first + w.text))
                yield pa.RecordBatch.from_arrays([rows, pa.array(w.hash.view(np.int64))], names=["row", "term"])

    text = F.concat_ws(" ", F.coalesce("question", F.lit("")), F.coalesce("answer", F.lit("")))
    every = items.select("row", text.alias("text")).mapInArrow(split, "row bigint, term bigint")
    counts = materialize(every.groupBy("row", "term").agg(F.count(F.lit(1)).alias("often")), "item-terms")
    lengths = counts.groupBy("row").agg(F.sum("often").alias("length"))
    n, mean = lengths.agg(F.count(F.lit(1)), F.avg("length")).first()
    found_in = counts.groupBy("term").agg(F.count(F.lit(1)).alias("found_in"))
    rarity = F.log(1 + (n - F.col("found_in") + 0.5) / (F.col("found_in") + 0.5))
    weight = rarity * F.col("often") * (K1 + 1) / (F.col("often") + K1 * (1 - B + B * F.col("length") / (mean or 1)))
    weighted = counts.join(found_in, "term").join(lengths, "row").select("row", "length", "term", weight.alias("weight"))
    listed = weighted.groupBy("row", "length").agg(
        F.array_sort(F.collect_list(F.struct("term", "weight"))).alias("terms"), F.sum("weight").alias("total")
    )
    step = F.greatest(F.lit(LEAST_STEP), F.pow(F.lit(2), F.ceil(F.log2("length")))).cast("int")
    share = F.transform("terms", lambda t: t["weight"] / F.col("total"))
    return listed.select("row", step.alias("step"), F.col("terms.term").alias("terms"), share.alias("weights"))


def _find(docs: DataFrame, items: DataFrame) -> DataFrame:
    indexes = []
    rows = items.orderBy("step", "row").toArrow().combine_chunks()
    for step in sorted(set(rows.column("step").to_pylist())):
        own = rows.filter(pc.equal(rows.column("step"), step)).combine_chunks()
        names, *parts = (own.column(c).chunk(0) for c in ("item", "question", "answer", "terms", "weights"))
        indexes.append((names, ItemIndex(*parts, step)))
    schema = T.StructType(
        [
            docs.schema["id"],
            items.schema["item"],
            *(T.StructField(c, T.DoubleType()) for c in ("score", "question_overlap", "answer_overlap")),
        ]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch.column("text")):
                w = _plain_words(t)
                for names, index in indexes:
                    matches = list(index.search(w))
                    if matches:
                        text, item, *figures = (list(x) for x in zip(*matches, strict=True))
                        ids = batch.column("id").take(pa.array([t.first + x for x in text]))
                        columns = [ids, names.take(pa.array(item)), *(pa.array(x, pa.float64()) for x in figures)]
                        yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(search, schema)


def questions_and_answers(items: DataFrame, text_column: str = "text") -> DataFrame:
    """Split item texts: the last sentence is the answer, what precedes it the question."""
    answer = F.regexp_extract(text_column, r"[^.!?\n]*[.!?\s]*$", 0)
    question = F.expr(f"left({text_column}, length({text_column}) - length(answer))")
    return items.withColumn("answer", answer).withColumn("question", question)


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    items = questions_and_answers(read_table(spark, tables_dir, "benchmark"))
    return find_contamination(read_table(spark, tables_dir, "documents"), items)
