"""Near-duplicate documents by b-bit MinHash.

Documents are compared by the Jaccard similarity of their word shingles:

1. Every document gets 128 minima of its shingle hashes. Bands of four
   minima become bucket keys; of each minimum only the two lowest bits are
   kept, packed into a 32-byte signature.
2. Documents with equal shingle sets form one class, so copies take part once.
3. Within a bucket, signatures are compared by counting differing bits,
   corrected for chance agreement, and classes that look similar enough are
   put in one loose group.
4. Within a loose group, the full shingle sets are compared, and documents
   linked by the exact rule form the final components.

A bucket or loose group of any size is cut into blocks, and every two blocks
of it meet in one task, so memory stays bounded and no pair is left out. Only
links that join two parts are passed on, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally.llm.components import connected_components
from keytally.llm.storage import materialize
from keytally.llm.words import mix, shingles, texts, words
from keytally.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
MINIMA = 128
BAND_ROWS = 4
LOW_BITS = 2
# Five standard errors of the signature estimate lie between a true
# similarity and the estimate that still counts as a candidate.
ESTIMATE_MARGIN = 0.21
BLOCK_ROWS = 2048
BLOCK_SHINGLES = 4_000_000
LARGE_CLASSES = 10_000

_MULTIPLIERS = (mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)).astype(np.uint32)


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similar_percent: int = SIMILAR_PERCENT,
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when ``100 * |A & B| >= similar_percent * |A | B|``
    for their sets of distinct runs of ``shingle_words`` words; a shorter text
    has its whole word sequence as its only run. ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the document that
    bears it. NULL, empty and blank texts have no shingles and link with
    nothing. A row with a NULL id is never linked and is kept, with a NULL
    component. Rows sharing an id count as one document. Other columns are
    ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = materialize(_signed(docs, shingle_words), "signatures")
    usable = signed.where("id IS NOT NULL AND n_shingles > 0")
    same_set = ["set_sum", "set_mix", "n_shingles"]
    first = F.min(F.struct("id", "signature", "bands")).alias("first")
    classes = usable.groupBy(*same_set).agg(F.count("*").alias("copies"), first)
    classes = materialize(classes.select(*same_set, "copies", "first.*"), "classes")

    loose = connected_components(_candidate_links(classes, similar_percent))
    roots = loose.select(F.col("component").alias("node"), "component").distinct()
    members = loose.unionByName(roots).withColumnRenamed("node", "id")
    members = materialize(members.join(classes.select("id", "n_shingles"), "id"), "candidates")
    exact = connected_components(_confirmed_links(docs, members, shingle_words, similar_percent))

    component = F.coalesce("component", "id").alias("component_id")
    classes = classes.join(exact.withColumnRenamed("node", "id"), "id", "left").select(*same_set, "copies", component)
    unlinked = signed.where("id IS NULL OR n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return unlinked.unionByName(_with_class(usable.select("id", *same_set), classes, same_set)).select(
        F.col("id").alias(id_column),
        "n_shingles",
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def _with_class(rows: DataFrame, classes: DataFrame, same_set: list[str]) -> DataFrame:
    """Give each row the component of its class, without bringing a large class into one task.

    At most ``LARGE_CLASSES`` classes can hold more than that fraction of all
    rows. They are broadcast; the copies of the others meet their class in a shuffle.
    """
    classes = materialize(classes, "components")
    fair_share = classes.agg(F.sum("copies") / LARGE_CLASSES).scalar()
    large = F.broadcast(classes.where(F.col("copies") > fair_share).drop("copies"))
    others = classes.where(F.col("copies") <= fair_share).drop("copies")
    spread = rows.join(large, same_set, "left_anti").join(others, same_set)
    return rows.join(large, same_set).unionByName(spread).select("id", "n_shingles", "component_id")


def _signed(docs: DataFrame, shingle_words: int) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("id", docs.schema["id"].dataType),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("set_sum", T.LongType()),
            T.StructField("set_mix", T.LongType()),
            T.StructField("signature", T.BinaryType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
        ]
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch.column("text")):
                sets = shingles(words(t), shingle_words)
                minima = np.stack([_minima(s) for s in sets])
                bands = _band_keys(minima)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(t.first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([s.sum(dtype=np.uint64) for s in sets]).view(np.int64)),
                        pa.array(np.array([mix(~s).sum(dtype=np.uint64) for s in sets]).view(np.int64)),
                        pa.array([x.tobytes() for x in _low_bits(minima)], pa.binary()),
                        pa.ListArray.from_arrays(
                            np.arange(len(sets) + 1, dtype=np.int32) * bands.shape[1], bands.ravel().view(np.int64)
                        ),
                    ],
                    names=schema.names,
                )

    return docs.mapInArrow(sign, schema)


def _minima(shingle_set: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    short = (shingle_set >> np.uint64(32)).astype(np.uint32)
    out = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(short), 4096):
        values = _MULTIPLIERS[:, None] * short[None, k : k + 4096] + _OFFSETS[:, None]
        np.minimum(out, values.min(axis=1), out=out)
    return out


def _band_keys(minima: np.ndarray) -> np.ndarray:
    grouped = minima.astype(np.uint64).reshape(len(minima), -1, BAND_ROWS)
    keys = np.broadcast_to(np.arange(grouped.shape[1], dtype=np.uint64), grouped.shape[:2])
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + grouped[:, :, k])
    return keys


def _low_bits(minima: np.ndarray) -> np.ndarray:
    """The lowest bits of each minimum, packed into 64-bit words."""
    per_word = 64 // LOW_BITS
    bits = (minima & np.uint32((1 << LOW_BITS) - 1)).astype(np.uint64).reshape(len(minima), -1, per_word)
    return np.bitwise_or.reduce(bits << (np.arange(per_word, dtype=np.uint64) * np.uint64(LOW_BITS)), axis=2)


def _look_similar(a: np.ndarray, b: np.ndarray, similar_percent: int) -> np.ndarray:
    """Whether signatures agree as often as documents near the wanted similarity do.

    Minima that differ still share their low bits by chance, once in
    ``2 ** LOW_BITS``; the wanted share of agreeing minima allows for that.
    """
    differing = a ^ b
    differing = (differing | (differing >> np.uint64(1))) & np.uint64(0x5555555555555555)
    agreeing = 1 - np.bitwise_count(differing).sum(axis=-1, dtype=np.int64) / MINIMA
    chance = 2.0**-LOW_BITS
    return (agreeing - chance) / (1 - chance) >= similar_percent / 100 - ESTIMATE_MARGIN


def _in_block_pairs(rows: DataFrame, key: str, blocks: F.Column) -> DataFrame:
    """Give each row the block pairs of its key that it takes part in, as ``pair``.

    ``blocks`` is an aggregate: the number of blocks a key needs. Keys that
    need one, nearly all, keep one copy of each row.
    """
    large = materialize(rows.groupBy(key).agg(blocks.alias("blocks")).where("blocks > 1"), "large_groups")
    own = F.expr("pmod(xxhash64(id), blocks)")
    pairs = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
        lambda other: F.least("own", other) * F.col("blocks") + F.greatest("own", other),
    )
    return (
        rows.join(large, key, "left")
        .withColumn("blocks", F.coalesce(F.col("blocks"), F.lit(1)).cast("bigint"))
        .withColumn("own", own)
        .withColumn("pair", F.explode(pairs))
        .drop("blocks", "own")
    )


def _links_by_group(rows: DataFrame, key: str, link: Callable) -> DataFrame:
    """Bring the rows of each (key, pair) together and return the links found among them."""
    id_type = rows.schema["id"].dataType
    schema = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])
    return rows.repartition(key, "pair").sortWithinPartitions(key, "pair").mapInArrow(link, schema).distinct()


def _candidate_links(classes: DataFrame, similar_percent: int) -> DataFrame:
    rows = classes.select("id", "signature", F.explode("bands").alias("bucket"))
    rows = _in_block_pairs(rows, "bucket", F.ceil(F.count("*") / BLOCK_ROWS))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_rows, bounds in _whole_groups(batches, "bucket"):
            packed = b"".join(group_rows.column("signature").to_pylist())
            signatures = np.frombuffer(packed, np.uint64).reshape(group_rows.num_rows, -1)
            start, size = bounds[:-1], np.diff(bounds)
            twos = start[size == 2]
            twos = twos[_look_similar(signatures[twos], signatures[twos + 1], similar_percent)]
            left, right = [twos], [twos + 1]
            for lo, n in zip(start[size > 2].tolist(), size[size > 2].tolist(), strict=True):
                own = signatures[lo : lo + n]
                parts = _parts(n, lambda i, own=own: _look_similar(own[i], own, similar_percent))
                moved = np.flatnonzero(parts != np.arange(n))
                left.append(lo + parts[moved])
                right.append(lo + moved)
            yield _link_batch(group_rows, np.concatenate(left), np.concatenate(right))

    return _links_by_group(rows, "bucket", link)


def _confirmed_links(docs: DataFrame, members: DataFrame, shingle_words: int, similar_percent: int) -> DataFrame:
    needed = F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    rows = _in_block_pairs(members, "component", needed).select("id", "component", "pair").join(docs, "id")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_rows, bounds in _whole_groups(batches, "component"):
            sets = []
            for t in texts(group_rows.column("text").combine_chunks()):
                sets += shingles(words(t), shingle_words)
            left, right = [], []
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                linked = _linked(sets[lo:hi], similar_percent)
                parts = _parts(hi - lo, linked.__getitem__)
                moved = np.flatnonzero(parts != np.arange(hi - lo))
                left.append(lo + parts[moved])
                right.append(lo + moved)
            yield _link_batch(group_rows, np.concatenate(left), np.concatenate(right))

    return _links_by_group(rows, "component", link)


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that end between two (key, pair) groups, with the groups' bounds."""
    waiting: list[pa.RecordBatch] = []

    def bounds_of(rows: pa.Table) -> np.ndarray:
        changed = np.zeros(rows.num_rows, bool)
        changed[0] = True
        for name in (key, "pair"):
            codes = pa.compute.dictionary_encode(rows.column(name).combine_chunks())
            codes = codes.indices.to_numpy(zero_copy_only=False)
            changed[1:] |= codes[1:] != codes[:-1]
        return np.append(np.flatnonzero(changed), rows.num_rows)

    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = pa.Table.from_batches([*waiting, batch])
        bounds = bounds_of(rows)
        waiting = rows.slice(bounds[-2]).to_batches()
        if len(bounds) > 2:
            yield rows.slice(0, bounds[-2]), bounds[:-1]
    if waiting:
        rows = pa.Table.from_batches(waiting)
        yield rows, bounds_of(rows)


def _parts(n: int, linked_with: Callable[[int], np.ndarray]) -> np.ndarray:
    """For each of ``n`` members, the first member of its connected part."""
    parts = np.arange(n)
    for i in range(n):
        touched = np.unique(parts[linked_with(i)])
        if len(touched) and (touched[-1] != parts[i] or len(touched) > 1):
            lowest = min(touched[0], parts[i])
            parts[np.isin(parts, touched) | (parts == parts[i])] = lowest
            if lowest == 0 and not parts.any():
                break
    return parts


def _linked(sets: list[np.ndarray], similar_percent: int) -> np.ndarray:
    """Which sets have the wanted Jaccard similarity, from exact intersection sizes."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen > 1  # the others are in no intersection
    owner = np.repeat(np.arange(n), sizes)[shared[column]]
    column = (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float64)
    width = max(1, (8 << 20) // n)
    for lo in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, (lo, lo + width))
        has = np.zeros((n, min(width, int(shared.sum()) - lo)), np.float32)
        has[owner[a:b], column[a:b] - lo] = 1
        common += has @ has.T
    return 100 * common >= similar_percent * (sizes[:, None] + sizes[None, :] - common)


def _link_batch(rows: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    ids = rows.column("id").combine_chunks()
    return pa.RecordBatch.from_arrays([ids.take(pa.array(left)), ids.take(pa.array(right))], names=["a", "b"])


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents, on runs of four words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4)
