"""Mix documents of several sources to target weights, to the word where possible.

Each source is given a share of the word budget. A source whose share exceeds
its own size is repeated whole as often as it fits, and the rest of its share
is filled by a subset of its documents:

* documents are counted by their exact length;
* each length gives the same fraction of its documents, so the subset looks
  like the source;
* what rounding leaves open is closed by a bounded knapsack over the lengths
  that still have documents, solved by dynamic programming;
* which documents of a length are taken follows from a seeded hash.

Only the length counts of one source ever meet in one task.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.storage import materialize
from keytally.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
SEED = 17
# Leave this many words to the knapsack; a few dozen lengths then suffice to meet it.
KNAPSACK_WORDS = 20_000


def repeating_weights(*weights: float) -> Callable[[Sequence], list[float]]:
    """Give the sources these weights in turn, starting over after the last."""
    return lambda sources: [weights[i % len(weights)] for i in range(len(sources))]


def mix_sources(
    docs: DataFrame,
    weigh: Callable[[Sequence], Sequence[float]],
    budget: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """One row per document: its id, ``size``, ``source_size``, ``target`` and ``taken``.

    Sizes are words; a NULL text has none. ``weigh`` gets the source names in
    code point order, NULL last, and returns their positive weights, by which
    they share ``budget`` (by default the words of all documents). A source's
    ``target`` stops at ``max_repeats`` times its size, and the excess goes to
    the others by weight. ``taken`` is the number of words of the document in
    the mix, repeats counted: a multiple of its size, ``max_repeats`` times at
    most. The same rows and seed always give the same mix. A document without
    words is taken zero times. Repeated rows count as documents of their own.
    The targets hold one entry per source in Spark's driver.
    """
    sized = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("draw"),
        ),
        "sizes",
    )
    totals = {r["source"]: r["total"] for r in sized.groupBy("source").agg(F.sum("size").alias("total")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[s] for s in sources]
    targets = share_out(sum(sizes) if budget is None else budget, list(weigh(sources)), sizes, max_repeats)
    plan = []
    for number, (source, size, target) in enumerate(zip(sources, sizes, targets, strict=True)):
        whole = min(int(target // size), max_repeats) if size else 0
        rest = 0 if whole == max_repeats else round(target - whole * size)
        plan.append((number, source, size, float(target), whole, rest))
    source_type = sized.schema["source"].dataType.simpleString()
    schema = f"number int, named {source_type}, source_size long, target double, whole int, rest long"
    # One row per source, as many as the driver has just held.
    plan = F.broadcast(docs.sparkSession.createDataFrame(plan, schema))
    planned = sized.join(plan, F.col("source").eqNullSafe(F.col("named"))).withColumn(
        "bucket", F.shiftrightunsigned("draw", 56)
    )

    group = ["number", "size"]
    partly = planned.where("rest > 0 AND size > 0")
    counted = partly.groupBy(*group, "bucket").agg(F.count("*").alias("documents"), F.first("rest").alias("rest"))
    counted = materialize(counted, "length-counts")
    wanted = (
        counted.groupBy(*group)
        .agg(F.sum("documents").alias("documents"), F.first("rest").alias("rest"))
        .groupBy("number")
        .applyInPandas(lambda lengths: _choose(lengths, seed), "number int, size long, wanted long")
    )
    # Buckets of the seeded hash are taken whole, in order, until the wanted
    # number is reached; only inside the last one do documents need a rank.
    before = F.sum("documents").over(Window.partitionBy(*group).orderBy("bucket")) - F.col("documents")
    from_bucket = counted.withColumn("before", before).join(wanted, group).select(
        *group, "bucket", F.greatest(F.col("wanted") - F.col("before"), F.lit(0)).alias("picked")
    )
    rank = F.row_number().over(Window.partitionBy(*group, "bucket").orderBy("draw", "id"))
    extra = F.when(F.col("rank") <= F.col("picked"), 1).otherwise(0)
    return (
        planned.join(from_bucket, [*group, "bucket"], "left")
        .withColumn("rank", rank)
        .select(
            F.col("id").alias(id_column),
            "size",
            "source_size",
            "target",
            (F.col("size") * (F.col("whole") + extra)).alias("taken"),
        )
    )


def share_out(budget: float, weights: list[float], sizes: list[int], max_repeats: float) -> list[float]:
    """Split ``budget`` by weight, none above ``max_repeats`` times its size.

    What a full source cannot take is shared again among the others, until
    none is above its limit or all are full.
    """
    targets = [0.0] * len(sizes)
    open_sources = set(range(len(sizes)))
    left = budget
    while open_sources:
        total = sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if left * weights[i] / total >= max_repeats * sizes[i]}
        for i in full or open_sources:
            targets[i] = max_repeats * sizes[i] if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_sources -= full
    return targets


def _choose(lengths: pd.DataFrame, seed: int) -> pd.DataFrame:
    """How many documents of each length fill the rest of one source's share."""
    lengths = lengths.sort_values("size")
    sizes, documents = lengths["size"].tolist(), lengths["documents"].tolist()
    rest = int(lengths["rest"].iloc[0])
    in_all = sum(s * n for s, n in zip(sizes, documents, strict=True))
    taken = [n * rest // in_all for n in documents]
    rest -= sum(s * n for s, n in zip(sizes, taken, strict=True))
    order = list(range(len(sizes)))
    random.Random(seed).shuffle(order)
    for i in order:
        if rest > KNAPSACK_WORDS and sizes[i] <= rest and taken[i] < documents[i]:
            taken[i] += 1
            rest -= sizes[i]
    for i, n in fill(rest, [(i, sizes[i], documents[i] - taken[i]) for i in order]):
        taken[i] += n
    return pd.DataFrame({"number": lengths["number"], "size": sizes, "wanted": taken})


def fill(budget: int, lengths: Sequence[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Counts per key whose total length comes closest to ``budget`` from below.

    ``lengths`` holds (key, length, available documents). Bit ``b`` of a set
    says that a total of ``b`` can be reached; a length with many documents
    enters in packs of 1, 2, 4, ... of them.
    """
    reached, packs = [1], []
    below = (1 << (budget + 1)) - 1
    for key, length, available in lengths:
        available = min(available, budget // length)
        pack = 1
        while available and not reached[-1] >> budget & 1:
            pack = min(pack, available)
            packs.append((key, length * pack, pack))
            reached.append((reached[-1] | reached[-1] << length * pack) & below)
            available -= pack
            pack *= 2
    total, chosen = reached[-1].bit_length() - 1, []
    for k in range(len(packs) - 1, -1, -1):
        if not reached[k] >> total & 1:
            key, length, pack = packs[k]
            chosen.append((key, pack))
            total -= length
    return chosen


def run_source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed at weights 1, 2, 3 in turn, as many words as they hold."""
    return mix_sources(read_table(spark, tables_dir, "documents"), repeating_weights(1, 2, 3))
