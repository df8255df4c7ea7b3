"""Toxicity of whole texts by a subsequence string kernel and a support vector machine.

Two words are similar when they share many three-letter subsequences, gaps
allowed at a discount, so ``idi-ot``, ``i.d.i.o.t`` and ``i d i o t`` all stay
close to ``idiot``. The kernel values of a text's different words with a fixed
set of landmark words are added up and, times the inverse square root of the
landmarks' own kernel matrix, give the text a short vector (the Nystroem
method). A linear support vector machine separates toxic from clean texts in
that space. Labels belong to whole texts, so texts are not cut into sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally.llm.storage import materialize
from keytally.llm.words import Texts, Words, mix, texts, words
from keytally.sources.tables import read_table

MAX_TRAINING_DOCUMENTS = 8000
LANDMARKS = 64
# Landmarks are less alike than this, so that they cover more words.
LANDMARK_LIKENESS = 0.8
GAP_DISCOUNT = 0.9
KERNEL_POWER = 3
# A kernel value below this, before the power, counts as no likeness at all.
NEAR = 0.5
# Directions in which the landmarks hardly differ are not blown up beyond this.
LEAST_EIGENVALUE = 0.01
# Distinct words that a task remembers before it starts anew.
KNOWN_WORDS = 4_000_000
# Distances between the first and second, and second and third letter.
_STEPS = ((1, 1), (1, 2), (2, 1), (2, 2))
_FEATURES = 1 << 15

# Five-bit letter classes: a-z apart, then digits, other ASCII signs, the
# start of a word, and two classes for bytes beyond ASCII.
_CODE = np.full(256, 28, np.int64)
_CODE[97:123] = np.arange(1, 27)
_CODE[48:58] = 27
_CODE[128:] = 30 + np.arange(128) % 2
_SIGN, _START = 28, 29


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark words with the weights of the fitted separator and of its score."""

    landmarks: tuple[bytes, ...]
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, likeness: np.ndarray) -> np.ndarray:
        margins = np.sqrt(likeness) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def units(t: Texts) -> Words:
    """Words, with runs of single letters such as ``i d i o t`` taken as one word."""
    w = words(t)
    single = w.end - w.start == 1
    joined = np.zeros(len(single), bool)
    joined[1:] = single[1:] & single[:-1] & (w.text[1:] == w.text[:-1])
    first = np.flatnonzero(~joined)
    last = np.append(first, len(single))[1:] - 1
    merged = w.hash.copy()
    np.add.at(merged, first[np.cumsum(~joined) - 1][joined], w.hash[joined] * np.uint64(0x9E3779B97F4A7C15))
    bounds = np.searchsorted(first, w.bounds)
    return Words(w.start[first], w.end[last], w.text[first], merged[first], bounds)


def _letters(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter classes of the given ranges, each after a start sign and with four zeros behind.

    Signs and spaces inside a range are skipped. Also returns the number of
    the range at each place and where each range begins.
    """
    size = end - start
    owner = np.repeat(np.arange(len(start)), size)
    codes = _CODE[data[np.arange(len(owner)) + np.repeat(start - np.cumsum(size) + size, size)]]
    owner, codes = owner[codes != _SIGN], codes[codes != _SIGN]
    room = np.bincount(owner, minlength=len(start)) + 5
    first = np.cumsum(room) - room
    flat = np.zeros(int(room.sum()), np.int64)
    flat[first] = _START
    flat[np.arange(len(codes)) + owner * 5 + 1] = codes
    return flat, np.repeat(np.arange(len(start)), room), first


def _subsequences(flat: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Places, feature numbers and weight of the three-letter subsequences, by gap pattern."""
    n = len(flat)
    for a, b in _STEPS:
        x, y, z = flat[: n - a - b], flat[a : n - b], flat[a + b :]
        at = np.flatnonzero((x > 0) & (y > 0) & (z > 0))
        yield at, x[at] << 10 | y[at] << 5 | z[at], GAP_DISCOUNT ** (a + b - 2)


def _kernel(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray, highest: np.ndarray):
    """Numbers of the ranges close to any landmark, and their kernel values with each.

    ``highest`` holds the largest weight of each feature over all landmarks,
    which bounds the kernel from above, so most words end after one look-up
    per subsequence.
    """
    flat, owner, _ = _letters(data, start, end)
    bound, norm = np.zeros(len(start)), np.zeros(len(start))
    for at, feature, weight in _subsequences(flat):
        bound += weight * np.bincount(owner[at], highest[feature], len(start))
        norm += weight**2 * np.bincount(owner[at], minlength=len(start))
    norm = np.sqrt(np.maximum(norm, 1))
    near = np.flatnonzero(bound >= NEAR * norm)
    flat, owner, _ = _letters(data, start[near], end[near])
    values = np.zeros((len(near), table.shape[1]), np.float32)
    for at, feature, weight in _subsequences(flat):
        count = np.bincount(owner[at], minlength=len(near))
        begin = np.cumsum(count) - count
        for k in range(count.max(initial=0)):
            more = np.flatnonzero(count > k)
            values[more] += weight * table[feature[begin[more] + k]]
    values = np.minimum(values / norm[near, None], 1)
    return near, np.where(values >= NEAR, values, 0) ** KERNEL_POWER


def _landmark_table(landmarks: list[bytes]) -> np.ndarray:
    end = np.cumsum([len(x) for x in landmarks])
    flat, owner, _ = _letters(np.frombuffer(b"".join(landmarks), np.uint8), end - [len(x) for x in landmarks], end)
    table = np.zeros((_FEATURES, len(landmarks)), np.float32)
    for at, feature, weight in _subsequences(flat):
        np.add.at(table, (feature, owner[at]), weight)
    return table / np.maximum(np.sqrt((table**2).sum(axis=0)), 1e-9)


class _Likeness:
    """Kernel values of texts with the landmarks: the sum over the different words of each text.

    However often a text repeats a word, it counts once, so that a long text
    of harmless repetition does not outweigh an insult. A task compares each
    word with the landmarks only when it first meets it.
    """

    def __init__(self, landmarks: tuple[bytes, ...]) -> None:
        self.table = _landmark_table(list(landmarks))
        self.highest = self.table.max(axis=1)
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.row = np.empty(0, np.int64)
        self.values = np.zeros((1, self.table.shape[1]), np.float32)  # row 0: like no landmark

    def among_landmarks(self, landmarks: tuple[bytes, ...]) -> np.ndarray:
        """Kernel values of the landmarks with each other."""
        size = np.array([len(x) for x in landmarks])
        end = np.cumsum(size)
        near, values = _kernel(np.frombuffer(b"".join(landmarks), np.uint8), end - size, end, self.table, self.highest)
        out = np.zeros((len(landmarks), len(landmarks)))
        out[near] = values
        return out

    def of(self, t: Texts) -> np.ndarray:
        w = units(t)
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        distinct, first, inverse = np.unique(w.hash, return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, distinct)
        new = np.append(self.known, 0)[place] != distinct if len(self.known) else np.ones(len(distinct), bool)
        near, values = _kernel(t.data, w.start[first[new]], w.end[first[new]], self.table, self.highest)
        row = np.zeros(int(new.sum()), np.int64)
        row[near] = len(self.values) + np.arange(len(near))
        self.values = np.concatenate([self.values, values])
        self.known = np.insert(self.known, place[new], distinct[new])
        self.row = np.insert(self.row, place[new], row)
        rows = self.row[np.searchsorted(self.known, distinct)][inverse]
        out = np.zeros((len(t.offsets) - 1, self.table.shape[1]))
        alike = np.flatnonzero(rows)
        text, row = np.divmod(np.unique(w.text[alike] * len(self.values) + rows[alike]), len(self.values))
        np.add.at(out, text, self.values[row])
        return out


def _inverse_root(kernel: np.ndarray) -> np.ndarray:
    """The inverse square root of a kernel matrix, which turns kernel values into Nystroem features."""
    values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
    return (vectors / np.sqrt(np.maximum(values, LEAST_EIGENVALUE))) @ vectors.T


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Learn from the labelled documents, at most about half of ``max_documents`` of each label.

    ``labels`` has a row per labelled document with 1 for toxic and 0 for
    clean; the sample follows from a hash of the id. Rows with a NULL label
    are left out. Without texts of both labels, or without a word that marks
    the toxic ones, every text scores 0.
    """
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("toxic")).where("toxic IN (0, 1)")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("toxic") == label, min(1.0, max_documents / 2 / count)).otherwise(share)
    sample = materialize(labels.where(F.expr("pmod(xxhash64(id), 1000000)") < share * 1_000_000), "labels")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = docs.join(sample, "id").orderBy("id").select("text", "toxic").toArrow().combine_chunks()
    toxic = rows.column("toxic").to_numpy() == 1
    mixed = toxic.any() and not toxic.all()
    landmarks = _landmarks(rows.column("text").combine_chunks(), toxic) if mixed else ()
    if not landmarks:
        return ToxicityModel((b"-",), np.zeros(1), 0.0, 0.0, -30.0)
    likeness = _Likeness(landmarks)
    x = np.sqrt(np.concatenate([likeness.of(t) for t in texts(rows.column("text").combine_chunks())]))
    to_features = _inverse_root(likeness.among_landmarks(landmarks))
    weights, bias = _separate(x @ to_features, toxic)
    weights = to_features @ weights
    slope, shift = _calibrate(x @ weights + bias, toxic)
    return ToxicityModel(landmarks, weights, bias, slope, shift)


def _landmarks(column: pa.Array, toxic: np.ndarray) -> tuple[bytes, ...]:
    """Words that occur in a larger share of the toxic texts than of the clean, none too alike."""
    spelled: dict[int, bytes] = {}
    hashes, labels = [], []
    for t in texts(column):
        w = units(t)
        _, first = np.unique(w.hash + mix(w.text.astype(np.uint64)), return_index=True)
        hashes.append(w.hash[first])
        labels.append(toxic[t.first + w.text[first]])
        for i in first[labels[-1]].tolist():
            spelled.setdefault(int(w.hash[i]), t.data[w.start[i] : w.end[i]].tobytes())
    distinct, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
    is_toxic = np.concatenate(labels)
    among_toxic = np.bincount(inverse[is_toxic], minlength=len(distinct))
    among_clean = np.bincount(inverse[~is_toxic], minlength=len(distinct))
    lead = (among_toxic / toxic.sum() - among_clean / (~toxic).sum()) / np.sqrt(among_toxic + among_clean + 1)
    best = np.argsort(-lead, kind="stable")[: LANDMARKS * 6]
    candidates = [spelled[int(distinct[i])] for i in best if among_toxic[i]]
    if not candidates:
        return ()
    table = _landmark_table(candidates)
    chosen: list[int] = []
    for i in range(len(candidates)):
        if len(chosen) < LANDMARKS and (table[:, chosen].T @ table[:, i] < LANDMARK_LIKENESS).all():
            chosen.append(i)
    return tuple(candidates[i] for i in chosen)


def _separate(x: np.ndarray, toxic: np.ndarray, rounds: int = 800) -> tuple[np.ndarray, float]:
    """A linear support vector machine, fitted by adaptive subgradient steps."""
    x = np.column_stack([x, np.ones(len(x))])
    sign = np.where(toxic, 1.0, -1.0)
    w, seen = np.zeros(x.shape[1]), np.full(x.shape[1], 1e-8)
    for _ in range(rounds):
        short = np.maximum(0, 1 - sign * (x @ w)) * sign
        step = w / len(x) - 2 * (short @ x) / len(x)
        seen += step**2
        w -= 0.5 * step / np.sqrt(seen)
    return w[:-1], float(w[-1])


def _calibrate(margins: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities (logistic regression by Newton steps)."""
    x = np.column_stack([margins, np.ones(len(margins))])
    w = np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - toxic) + 0.01 * (w - [1.0, 0.0])
        w = w - np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 0.01 * np.eye(2), gradient)
    return float(w[0]), float(w[1])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, score, predicted)`` for every row: 0 to 1, and 1 where the score is 0.5 or more.

    The score depends on the whole text only; a NULL text scores as an empty one.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([docs.schema["id"], T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likeness = _Likeness(model.landmarks)
        for batch in batches:
            found = [model.scores(likeness.of(t)) for t in texts(batch.column("text"))]
            scores = np.concatenate(found) if found else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], names=["id", "score"])

    scored = docs.mapInArrow(score, schema)
    return scored.select(F.col("id").alias(id_column), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
