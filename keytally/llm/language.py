"""Language of texts, word by word, by a linear-chain conditional random field.

Each word votes through its letter pairs and triples, its first and last three
letters, and its whole form (the lexicon). Learned transitions say how readily
a text changes language from one word to the next, and forward-backward sums
over all label sequences give every word's probabilities, so passages in
another language stand out in code-switched text. A text's language is the
one that most of its words speak.

A text is cut into segments of fixed length whose transition products are
chained, which gives the exact sums for texts of any length.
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
from keytally.llm.words import Texts, Words, distinct_words, range_hashes, texts, words
from keytally.sources.tables import read_table

MAX_TRAINING_DOCUMENTS = 1000
TRAINING_SEQUENCES = 2000
SEQUENCE_WORDS = 48
PASSAGE_WORDS = (6, 40)
TRAINING_ROUNDS = 25
SEGMENT_WORDS = 64
# Sums are brought back to a maximum of 1 every so many words.
RESCALE = 8
UNKNOWN = "und"

_BITS = 16
_BUCKETS = 1 << _BITS
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LETTER[128:] = True


@dataclass(frozen=True)
class LanguageModel:
    """Feature weights by kind and language, and log transition weights."""

    languages: tuple[str, ...]
    weights: np.ndarray  # (letter pairs, letter triples, starts, ends, words) x language x bucket
    transitions: np.ndarray


def _letter_features(t: Texts, w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Letter pair and triple at every byte; white space stands before and after a word."""
    data = t.data.astype(np.int32)
    before, after = np.roll(data, 1), np.roll(data, -1)
    before[w.start] = 32
    after[w.end - 1] = 32
    pair = before << 8 | data
    return pair, (pair * 40503 + after * 30011 >> 3) & (_BUCKETS - 1)


def _word_features(t: Texts, w: Words) -> np.ndarray:
    """Buckets of the first three bytes, the last three bytes and the whole form of each word."""
    start = np.concatenate([w.start, np.maximum(w.end - 3, w.start)])
    end = np.concatenate([np.minimum(w.start + 3, w.end), w.end])
    ends = range_hashes(t.data, start, end).reshape(2, -1)
    return (np.concatenate([ends, w.hash[None]]) >> np.uint64(64 - _BITS)).astype(np.int64)


def _votes(t: Texts, w: Words, model: LanguageModel) -> np.ndarray:
    """Log weight of each language for each word, worked out once per different word."""
    t, w, inverse = distinct_words(t, w)
    pair, triple = _letter_features(t, w)
    whole = _word_features(t, w)
    edges = np.stack([w.start, w.end], axis=1).ravel()
    out = np.empty((len(w.start), len(model.languages)), np.float32)
    for k in range(len(model.languages)):
        pairs, triples, *of_words = model.weights[:, k]
        out[:, k] = np.add.reduceat(pairs[pair] + triples[triple], edges)[::2]
        for weights, bucket in zip(of_words, whole, strict=True):
            out[:, k] += weights[bucket]
    return out[inverse]


def _messages(
    votes: np.ndarray, mask: np.ndarray, transitions: np.ndarray, owner: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward sums and word weights over segments (segment, word, label).

    ``mask`` is False past the last word of a segment, and consecutive
    segments with the same ``owner`` continue one text.
    """
    n, steps, labels = votes.shape
    size = mask.sum(axis=1)
    order = np.argsort(-size, kind="stable")  # so that the segments with a word at a step come first
    local = np.exp(votes - votes.max(axis=2, keepdims=True))[order].transpose(1, 2, 0).copy()
    change = np.exp(transitions).astype(local.dtype)
    active = [int((size > s).sum()) for s in range(steps)]

    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    length = np.diff(np.append(first, n))
    before, behind = np.ones((n, labels), local.dtype), np.ones((n, labels), local.dtype)
    if length.max() > 1:
        through = np.zeros((labels, labels, n), local.dtype)
        through[range(labels), range(labels)] = 1
        for s, k in enumerate(active):
            moved = change.T @ through[:, :, :k] * local[s, :, :k]
            through[:, :, :k] = moved / moved.max(axis=(0, 1)) if s % RESCALE == 0 else moved
        through = (through / through.max(axis=(0, 1)))[:, :, np.argsort(order)].transpose(2, 0, 1)
        for k in range(1, length.max()):
            at = first[length > k] + k
            before[at] = _scaled(np.einsum("ni,nij->nj", before[at - 1], through[at - 1]), 1)
            at = (first + length - 1)[length > k] - k
            behind[at] = _scaled(np.einsum("nij,nj->ni", through[at + 1], behind[at + 1]), 1)

    forward, state = np.ones_like(local), before[order].T.copy()
    for s, k in enumerate(active):
        moved = change.T @ state[:, :k] * local[s, :, :k]
        forward[s, :, :k] = state[:, :k] = _scaled(moved, 0) if s % RESCALE == 0 else moved
    backward, state = np.ones_like(local), behind[order].T.copy()
    for s in range(steps - 1, -1, -1):
        k = active[s]
        backward[s, :, :k] = state[:, :k]
        moved = change @ (state[:, :k] * local[s, :, :k])
        state[:, :k] = _scaled(moved, 0) if s % RESCALE == 0 else moved
    place = np.argsort(order)
    return tuple(x.transpose(2, 0, 1)[place] for x in (forward, backward, local))


def _shares(x: np.ndarray, axes: int = 1) -> np.ndarray:
    return x / x.sum(axis=tuple(range(-axes, 0)), keepdims=True)


def _scaled(x: np.ndarray, axis: int) -> np.ndarray:
    return x / x.max(axis=axis, keepdims=True)


def _label_words(t: Texts, w: Words, model: LanguageModel) -> np.ndarray:
    """Language probabilities of every word of the texts."""
    count = np.diff(w.bounds)
    segments = -(-count // SEGMENT_WORDS)
    place = np.arange(len(w.start)) - w.bounds[w.text]
    segment = (np.cumsum(segments) - segments)[w.text] + place // SEGMENT_WORDS
    votes = np.zeros((int(segments.sum()), SEGMENT_WORDS, len(model.languages)), np.float32)
    mask = np.zeros(votes.shape[:2], bool)
    votes[segment, place % SEGMENT_WORDS] = _votes(t, w, model)
    mask[segment, place % SEGMENT_WORDS] = True
    forward, backward, _ = _messages(votes, mask, model.transitions, np.repeat(np.arange(len(count)), segments))
    return _shares(forward[segment, place % SEGMENT_WORDS] * backward[segment, place % SEGMENT_WORDS])


def fit_languages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> LanguageModel:
    """Learn from documents of known language, about ``max_documents`` at most.

    Documents name one language each. Passages of several documents are put
    one after another to make code-switched training sequences, from which
    the transitions are learned. Rows with a NULL language and texts without
    words are left out.
    """
    docs = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, max_documents / len(counts) / count)).otherwise(share)
    chosen = docs.where(F.expr("pmod(xxhash64(id), 1000000)") < share * 1_000_000)
    rows = materialize(chosen, "languages").orderBy("id").select("text", "lang").toArrow().combine_chunks()
    languages = tuple(sorted(set(rows.column("lang").to_pylist())))
    if not languages:
        return LanguageModel((UNKNOWN,), np.zeros((5, 1, _BUCKETS), np.float32), np.zeros((1, 1)))
    label = np.array([languages.index(x) for x in rows.column("lang").to_pylist()])
    features, text = _training_words(pa.concat_arrays(rows.column("text").chunks))
    return _train(features, label[text], text, languages)


def _training_words(column: pa.Array) -> tuple[list[list[np.ndarray]], np.ndarray]:
    """Features of each word, as flat buckets numbered through all kinds, and the word's text."""
    features, text = [], []
    for t in texts(column):
        w = words(t)
        if not len(w.start):
            continue
        pair, triple = _letter_features(t, w)
        whole = _word_features(t, w) + np.arange(2, 5)[:, None] * _BUCKETS
        both = np.stack([pair, triple + _BUCKETS], axis=1)
        letters = np.split(both, np.stack([w.start, w.end], axis=1).ravel())[1::2]
        features += [np.concatenate([a.ravel(), b]) for a, b in zip(letters, whole.T, strict=True)]
        text.append(w.text + t.first)
    return features, np.concatenate(text)


def _train(features: list, label: np.ndarray, text: np.ndarray, languages: tuple[str, ...]) -> LanguageModel:
    """Maximise the likelihood of spliced sequences by adaptive gradient steps."""
    random = np.random.default_rng(11)
    by_label = [np.flatnonzero(label == k) for k in range(len(languages))]
    picked = np.empty((TRAINING_SEQUENCES, SEQUENCE_WORDS), np.int64)
    for row in picked:
        at = 0
        while at < SEQUENCE_WORDS:
            begin = random.choice(by_label[random.integers(len(languages))])
            run = np.arange(begin, min(begin + random.integers(*PASSAGE_WORDS), len(label)))
            run = run[text[run] == text[begin]][: SEQUENCE_WORDS - at]
            row[at : at + len(run)] = run
            at += len(run)
    flat = picked.ravel()
    length = np.array([len(features[i]) for i in flat])
    feature = np.concatenate([features[i] for i in flat])
    owner = np.repeat(np.arange(len(flat)), length)
    first = np.cumsum(length) - length
    truth = np.eye(len(languages))[label[picked]]
    mask, own_text = np.ones(picked.shape, bool), np.arange(len(picked))

    weights = np.zeros((len(languages), 5 * _BUCKETS))
    transitions = np.eye(len(languages)) * 2
    seen, seen_transitions = np.full_like(weights, 1e-3), np.full_like(transitions, 1e-3)
    changes = np.einsum("nsi,nsj->ij", truth[:, :-1], truth[:, 1:])
    for _ in range(TRAINING_ROUNDS):
        votes = np.stack([np.add.reduceat(w[feature], first) for w in weights], axis=1).reshape(truth.shape)
        forward, backward, local = _messages(votes, mask, transitions, own_text)
        missing = (truth - _shares(forward * backward)).reshape(-1, len(languages))
        for k in range(len(languages)):
            step = np.bincount(feature, missing[owner, k], 5 * _BUCKETS) - 0.1 * weights[k]
            seen[k] += step**2
            weights[k] += 0.3 * step / np.sqrt(seen[k])
        pairs = forward[:, :-1, :, None] * np.exp(transitions) * (local * backward)[:, 1:, None, :]
        step = changes - _shares(pairs, 2).sum(axis=(0, 1))
        seen_transitions += step**2
        transitions += 0.3 * step / np.sqrt(seen_transitions)
    shaped = weights.reshape(len(languages), 5, _BUCKETS).transpose(1, 0, 2)
    return LanguageModel(languages, np.ascontiguousarray(shaped, np.float32), transitions)


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, lang_pred, score, switches)`` for every row.

    ``lang_pred`` is the language with the largest summed probability over
    the words that have letters and ``score`` its mean there. ``switches``
    counts the words whose likeliest language differs from the word before.
    A text that is NULL or has no letter is ``und`` with score 0.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType(
        [
            docs.schema["id"],
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("switches", T.LongType()),
        ]
    )

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch.column("text")):
                best, score, switches = _identify(t, model)
                names = np.array([*model.languages, UNKNOWN], object)[best]
                ids = batch.column("id").slice(t.first, len(best))
                columns = [ids, pa.array(names, pa.string()), pa.array(score), pa.array(switches)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    found = docs.mapInArrow(identify, schema)
    return found.withColumnRenamed("id", id_column)


def _identify(t: Texts, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the language (one past the last: unknown), its score and the switches per text."""
    n, labels = len(t.offsets) - 1, len(model.languages)
    w = words(t)
    if not len(w.start):
        return np.full(n, labels), np.zeros(n), np.zeros(n, np.int64)
    found = _label_words(t, w, model)
    letters = np.append(0, np.cumsum(_LETTER[t.data]))
    spoken = letters[w.end] > letters[w.start]
    total = np.stack([np.bincount(w.text[spoken], found[spoken, k], n) for k in range(labels)], axis=1)
    count = np.bincount(w.text[spoken], minlength=n)
    best = total.argmax(axis=1)
    score = total[np.arange(n), best] / np.maximum(count, 1)
    plain = np.append(0, np.cumsum(_LETTER[t.data] & (t.data < 128)))
    plain = plain[t.offsets[1:]] - plain[t.offsets[:-1]]
    for i in np.flatnonzero((count > 0) & (plain == 0)).tolist():  # bytes beyond ASCII may be signs only
        if not any(c.isalpha() for c in t.data[t.offsets[i] : t.offsets[i + 1]].tobytes().decode("utf-8", "replace")):
            count[i] = 0
    likeliest = found.argmax(axis=1)
    changed = (likeliest[1:] != likeliest[:-1]) & (w.text[1:] == w.text[:-1])
    switches = np.bincount(w.text[1:][changed], minlength=n)
    return np.where(count > 0, best, labels), np.where(count > 0, np.minimum(score, 1), 0), switches


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "switches")
