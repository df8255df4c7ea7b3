"""Phrases whose words keep standing together, mined from a sample and proven on all texts.

A sample of the documents proposes frequent phrases. One pass over all texts
counts the proposed phrases, and with them their border: phrases that were not
proposed although all their shorter parts were. A border phrase that turns out
to be frequent was missed by the sample. Then a second pass counts all phrases
around it that can still be frequent (Toivonen's method). So the sample only
saves work and decides no result.

Most of these phrases are rare, and there are far more of them than are ever
reported. So they are counted without their texts: as sorted numbers of 40
bits, packed by their distances. Phrases that share a number can only look more
frequent than they are. The last pass counts by text, and exactly, only what
looks frequent.

Tasks know the phrases by bit filters of fixed size. A phrase that one lets
through by mistake is counted like the others, and found rare.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.storage import materialize
from keytally.llm.words import Texts, Words, mix, texts, words
from keytally.sources.tables import read_table

LEAST = 30  # occurrences of a phrase
LONGEST = 4  # words of a phrase
COVER_PERCENT = 80  # a longer phrase with this share of the occurrences replaces a part of it
FIRST = 2000  # phrases reported per language
SAMPLE = 0.1
SAMPLE_MARGIN = 0.5  # a phrase is proposed from this share of the occurrences expected in the sample
FILTER_BITS = 26  # the filter takes 2 ** FILTER_BITS bits, 8 MiB
CHUNK_BYTES = 1 << 19  # texts that a task counts at once
KEY_BITS = 40  # of a phrase's hash, where phrases are counted without their texts
RANGE_BITS = 10  # the keys are dealt out in 2 ** RANGE_BITS ranges; a task holds one range at a time
HELD_KEYS = 1 << 21  # different keys that a task gathers before it packs them
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
UNKNOWN = "und"

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_WEIGHTS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_ROWS = "lang string, phrase string, words int, n bigint"

Keys = tuple[np.ndarray, np.ndarray]  # sorted keys and how often each occurs


def collocations(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    least: int = LEAST,
    longest: int = LONGEST,
    cover_percent: int = COVER_PERCENT,
    first: int = FIRST,
    sample: float = SAMPLE,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Each language's strongest phrases: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and cut at ``. , ; : ! ?`` and line ends;
    words are what spaces and tabs separate. A phrase has 2 to ``longest``
    words and ``a >= least`` occurrences, overlaps included. Cut in two, its
    parts occur ``l`` and ``r`` times and give ``floor(2000000 * a / (l + r))``.
    The lowest-scoring cut counts, the earliest of equal ones. A phrase inside
    a longer one with ``cover_percent`` of its occurrences is dropped. ``n``
    counts the words of the language.

    The ``first`` phrases by score, then ``a``, then the phrase in byte order,
    are returned. A NULL language is ``und``. NULL, empty and blank texts have
    no words; without phrases the result is empty. Repeated rows count each.
    Other columns are ignored.
    """
    lang = F.coalesce(F.col(language_column), F.lit(UNKNOWN)).alias("lang")
    docs = docs.select(F.col(text_column).alias("text"), lang)
    counts = materialize(frequent_phrases(docs, least, longest, sample, filter_bits), "phrases")
    totals = counts.where("words = 0").select("lang", F.col("a").alias("n"))
    phrases = counts.where("words > 0")
    candidates = _strongest_cut(phrases).join(_covering(phrases), ["lang", "phrase"], "left")
    covered = F.lit(100).cast("decimal(3,0)") * F.col("longer").cast("decimal(20,0)") >= F.lit(cover_percent).cast(
        "decimal(3,0)"
    ) * F.col("a").cast("decimal(20,0)")
    kept = candidates.where(~F.coalesce(covered, F.lit(False)))
    return _first_of_each(kept, first).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def frequent_phrases(docs: DataFrame, least: int, longest: int, sample: float, filter_bits: int) -> DataFrame:
    """``lang, phrase, words, a`` of all phrases of 1 to ``longest`` words with ``least`` occurrences.

    The row of a language with no ``words`` has the number of all its words.
    """
    spark = docs.sparkSession
    proposed = _frequent_keys(docs.sample(sample, seed=1), _all_keys(longest), max(2, int(sample * least * SAMPLE_MARGIN)))
    new = _filter(proposed, filter_bits)
    known, frequent = np.zeros_like(new), np.zeros_like(new)
    for first_pass in (True, False):
        filters = spark.sparkContext.broadcast([zlib.compress(known, 1), zlib.compress(new, 1)])
        found = _filter(_frequent_keys(docs, _uncounted_keys(filters, longest, first_pass), least), filter_bits)
        filters.destroy()
        frequent |= found
        known |= new
        new = found & ~known
        if not new.any():
            break
    wanted = spark.sparkContext.broadcast(zlib.compress(frequent, 1))
    counted = docs.mapInArrow(_counts(wanted, longest), _ROWS).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("a"))
    return counted.where((F.col("a") >= least) | (F.col("words") == 0))


def _frequent_keys(docs: DataFrame, pick: Callable[[pa.RecordBatch], Iterator[np.ndarray]], least: int) -> DataFrame:
    """The keys that ``pick`` takes from the texts ``least`` times or more."""
    packed = docs.mapInArrow(_packed(pick, least), "range int, keys binary")
    return packed.repartition("range").sortWithinPartitions("range").mapInArrow(_reaching(least), "key bigint")


def _packed(pick: Callable[[pa.RecordBatch], Iterator[np.ndarray]], least: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Keys] = []
        for batch in batches:
            for keys in pick(batch):
                key, n = np.unique(keys & np.uint64((1 << KEY_BITS) - 1), return_counts=True)
                held.append((key, n.astype(np.uint32)))
                if sum(len(key) for key, _ in held) > HELD_KEYS:
                    held = [_merged(held, least)]
                    if len(held[0][0]) > HELD_KEYS // 2:
                        yield _by_range(held.pop())
        if held:
            yield _by_range(_merged(held, least))

    return pack


def _merged(held: list[Keys], least: int) -> Keys:
    """Add up equal keys; counts above ``least`` say no more than ``least`` does."""
    key, n = (np.concatenate(part) for part in zip(*held))
    order = np.argsort(key, kind="stable")
    key, n = key[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
    total = np.add.reduceat(n, first) if len(first) else n
    return key[first], np.minimum(total, least).astype(np.uint32)


def _by_range(keys: Keys) -> pa.RecordBatch:
    """One row per range of keys: the distances between them and their counts, byte by byte.

    The two low bytes of the distances are as good as random, so only the
    others and the counts are compressed.
    """
    key, n = keys
    shift = np.uint64(KEY_BITS - RANGE_BITS)
    number, begin = np.unique(key >> shift, return_index=True)
    rows = []
    for at, end in zip(begin, [*begin[1:], len(key)]):
        inside = key[at:end] & ((np.uint64(1) << shift) - np.uint64(1))
        distance = _bytes(np.diff(inside, prepend=np.uint64(0)))
        high = zlib.compress(distance[2:].tobytes() + _bytes(n[at:end]).tobytes(), 1)
        rows.append(int(end - at).to_bytes(4, "little") + distance[:2].tobytes() + high)
    return pa.RecordBatch.from_arrays([pa.array(number.astype(np.int32)), pa.array(rows, pa.binary())], names=["range", "keys"])


def _unpacked(number: int, row: bytes) -> Keys:
    size = int.from_bytes(row[:4], "little")
    low = np.frombuffer(row, np.uint8, 2 * size, 4).reshape(2, size)
    high = np.frombuffer(zlib.decompress(row[4 + 2 * size :]), np.uint8).reshape(6, size)
    distance = _numbers(np.concatenate([low, high[:2]]))
    return np.cumsum(distance, dtype=np.uint64) + np.uint64(number << (KEY_BITS - RANGE_BITS)), _numbers(high[2:])


def _bytes(values: np.ndarray) -> np.ndarray:
    """All lowest bytes, then all second ones, and so on."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T


def _numbers(planes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(planes.T).view("<u4")[:, 0]


def _reaching(least: int):
    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Keys] = []
        size, current = 0, None

        def frequent() -> pa.RecordBatch:
            key, n = _merged(held, least)
            return pa.RecordBatch.from_arrays([pa.array(key[n >= least].view(np.int64))], names=["key"])

        for batch in batches:
            for number, row in zip(batch.column("range").to_pylist(), batch.column("keys")):
                if number != current and held:
                    yield frequent()
                    held, size = [], 0
                current = number
                held.append(_unpacked(number, row.as_py()))
                size += len(held[-1][0])
                if size > 2 * max(HELD_KEYS, len(held[0][0])):
                    held = [_merged(held, least)]
                    size = len(held[0][0])
        if held:
            yield frequent()

    return reach


def _filter(keys: DataFrame, filter_bits: int) -> np.ndarray:
    """The lowest bits of the keys as a set of bits, put together on the executors.

    The shuffle files go at once. Else they would lie beside those of the next
    pass until Spark's driver happens to collect its garbage.
    """
    low = F.col("key").bitwiseAND((1 << filter_bits) - 1)
    bit = F.expr("shiftleft(1L, CAST(low & 63 AS INT))")
    settings = keys.sparkSession.conf
    before = settings.get(FREE_SHUFFLES)
    settings.set(FREE_SHUFFLES, "true")
    try:
        parts = keys.select(low.alias("low")).groupBy(F.shiftright("low", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    finally:
        settings.set(FREE_SHUFFLES, before)
    out = np.zeros(1 << (filter_bits - 6), np.uint64)
    out[parts["at"].to_numpy()] = parts["bits"].to_numpy().view(np.uint64)
    return out


def _within(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    low = keys & np.uint64(len(bits) * 64 - 1)
    return (bits[low >> np.uint64(6)] >> (low & np.uint64(63))) & np.uint64(1) == 1


def _chunks(batch: pa.RecordBatch, longest: int) -> Iterator[tuple[Texts, Words, np.ndarray, pa.Array, list[np.ndarray]]]:
    """Texts, their words, language of each text, and the keys of all phrases by length.

    The phrase of ``m`` words from word ``i`` on has key ``keys[m - 1][i]``,
    which is 0 where no such phrase begins.
    """
    langs = batch.column("lang").dictionary_encode()
    salts = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()]
    codes = langs.indices.to_numpy(zero_copy_only=False)
    for t in texts(batch.column("text"), CHUNK_BYTES):
        breaks = _BREAKS[t.data]
        t = Texts(t.first, np.where(breaks, np.uint8(32), t.data), t.offsets)
        w = words(t)
        piece = np.cumsum(breaks)[w.start] + w.text
        code = codes[t.first : t.first + len(t.offsets) - 1]
        total = np.array(salts, np.uint64)[code][w.text]
        keys = []
        for m in range(longest):
            size = max(len(w.hash) - m, 0)
            total = total[:size] + w.hash[m:] * _WEIGHTS[m]
            whole = piece[:size] == piece[m:]
            keys.append(np.where(whole, mix(total) | np.uint64(1), np.uint64(0)))
        yield t, w, code, langs.dictionary, keys


def _all_keys(longest: int):
    def pick(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for *_, keys in _chunks(batch, longest):
            for key in keys:
                yield key[key != 0]

    return pick


def _filters(filters: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    known, new = (np.frombuffer(zlib.decompress(bits), np.uint64) for bits in filters.value)
    return known, new


def _uncounted_keys(filters: Broadcast, longest: int, first_pass: bool):
    """The border: phrases that no pass has counted although all their parts were.

    The first pass also takes the new phrases themselves. In the second pass
    these have been counted, and one of the parts must be new, as the border
    around the others has been counted before. Phrases that this pass takes may
    be frequent, so they are new parts of longer ones, and no pass has to follow.
    """
    opened: list[tuple[np.ndarray, np.ndarray]] = []

    def pick(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        if not opened:
            opened.append(_filters(filters))
        known, new = opened[0]
        for *_, keys in _chunks(batch, longest):
            shorter = shorter_new = None
            for m, key in enumerate(keys):
                size = len(key)
                real = key != 0
                is_known = _within(known, key) & real
                is_new = _within(new, key) & real & ~is_known
                border = real & ~is_known & ~is_new
                if m == 0:
                    border &= first_pass
                else:
                    border &= shorter[:size] & shorter[1 : size + 1]
                    border &= shorter_new[:size] | shorter_new[1 : size + 1]
                yield key[border | is_new if first_pass else border]
                shorter_new = is_new if first_pass else is_new | border
                shorter = is_known | shorter_new

    return pick


def _counts(wanted: Broadcast, longest: int):
    """Count the wanted phrases by text, and all words of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(zlib.decompress(wanted.value), np.uint64)
        for batch in batches:
            for t, w, code, langs, keys in _chunks(batch, longest):
                flat, start, end = _single_spaced(t, w)
                for m, key in enumerate(keys):
                    at = np.flatnonzero(_within(bits, key) & (key != 0))
                    _, first, n = np.unique(key[at], return_index=True, return_counts=True)
                    at = at[first]
                    yield _rows(langs.take(pa.array(code[w.text[at]])), _strings(flat, start[at], end[at + m]), m + 1, n)
                n = np.bincount(code[w.text], minlength=len(langs))
                yield _rows(langs, pa.array([""] * len(n), pa.string()), 0, n)

    return count


def _rows(langs: pa.Array, phrases: pa.Array, size: int, n: np.ndarray) -> pa.RecordBatch:
    arrays = [langs, phrases, pa.array(np.full(len(n), size, np.int32)), pa.array(n.astype(np.int64))]
    return pa.RecordBatch.from_arrays(arrays, names=["lang", "phrase", "words", "n"])


def _single_spaced(t: Texts, w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words with one space between them, and where each begins and ends."""
    size = w.end - w.start
    end = np.cumsum(size + 1) - 1
    flat = np.full(int(end[-1]) + 1 if len(end) else 0, 32, np.uint8)
    inside = np.zeros(len(t.data) + 1, np.int8)
    inside[w.start] += 1
    inside[w.end] -= 1
    start = end - size
    between = np.ones(len(flat), bool)
    between[end] = False
    flat[between] = t.data[np.cumsum(inside[:-1], dtype=np.int8) == 1]
    return flat, start, end


def _strings(flat: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte ranges as an Arrow string array."""
    size = end - start
    offsets = np.concatenate([[0], np.cumsum(size)])
    data = flat[np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])]
    whole = pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
    return whole.cast(pa.string())


def _strongest_cut(phrases: DataFrame) -> DataFrame:
    """The cut that holds a phrase together the least: ``lang, phrase, a, l, r, score``."""
    word = F.split("phrase", " ")
    cuts = phrases.where("words > 1").select("lang", "phrase", "a", word.alias("word"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    parts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("word", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("word", F.col("k") + 1, F.size("word")), " ").alias("right"),
    )
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    # Decimals, as the product may pass 64 bits.
    score = F.expr("CAST(CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(20,0)) DIV (CAST(l AS DECIMAL(20,0)) + r) AS BIGINT)")
    scored = parts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _covering(phrases: DataFrame) -> DataFrame:
    """The most occurrences of a longer phrase around each: ``lang, phrase, longer``."""
    inner = F.expr(
        "explode(flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1),"
        " i -> array_join(slice(split(phrase, ' '), i, m), ' ')))))"
    )
    return phrases.where("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def _first_of_each(scored: DataFrame, first: int) -> DataFrame:
    """The ``first`` phrases of each language, chosen from those of 64 shares of it."""
    order: list[Column] = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for group in (["lang", share], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        scored = scored.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= first)
    return scored


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collocations(read_table(spark, tables_dir, "documents"))
