"""Exact duplicates of a growing document table, by a stream with state on disk.

A stream reads every landed Parquet file once. Its state, which never expires
and lies on disk (RocksDB, saved in the checkpoint), has one entry per digest
of a text: the id of the document that stays, its place (file and row) and
the number of documents with that digest. A later run on the same checkpoint
reads only the files that have landed since.

Digests that several documents share are hits. Their whole texts are compared
byte by byte, and should two different texts ever share a digest, they are
told apart by text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.storage import materialize
from keytally.session import fresh_work_dir
from keytally.streaming.sinks import state_settings

# Files are never too old to be read, however far apart they landed.
NEVER = "100000d"
BYTES_PER_BATCH = 1 << 40


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def exact_duplicates(
    spark: SparkSession,
    path: str,
    checkpoint: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = sha256,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """One row per document in the Parquet files under ``path``, dropped ones too.

    Columns: the id, ``keep_id`` (the largest id that bears the same text),
    ``group_size``, ``kept`` and ``text_sha256``. Texts are equal when all
    their bytes are; NULL counts as an empty text. NULL ids come before all
    others. Of rows that share both id and text, the last in the files stays,
    so exactly one row of each group is kept. A table without rows gives none.
    Other columns are ignored.
    """
    checkpoint = checkpoint or fresh_work_dir(spark, "digests")
    add_new_files(spark, path, checkpoint, id_column, text_column, digest, bytes_per_batch)
    with state_settings(spark):
        known = materialize(read_digests(spark, checkpoint), "digests")
    docs = _documents(spark.read.parquet(path), id_column, text_column, digest)

    differing = materialize(_differing(docs, known), "collisions")
    if differing.isEmpty():
        found = docs.join(known, "digest")
    else:
        apart = docs.join(differing, "digest", "left_semi").groupBy("digest", "text").agg(*_entry())
        apart = apart.select("digest", "text", F.col("keep").alias("own_keep"), F.col("group_size").alias("own_size"))
        found = (
            docs.join(known, "digest")
            .join(apart, ["digest", "text"], "left")
            .withColumn("keep", F.coalesce("own_keep", "keep"))
            .withColumn("group_size", F.coalesce("own_size", "group_size"))
        )
    return found.select(
        F.col("place.id").alias(id_column),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("place") == F.col("keep")).alias("kept"),
        "text_sha256",
    )


def add_new_files(
    spark: SparkSession,
    path: str,
    checkpoint: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = sha256,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> None:
    """Take the files under ``path`` that the checkpoint has not seen into its state."""
    path = path.rstrip("/")
    landed = (
        spark.readStream.schema(spark.read.parquet(path).schema)
        .option("maxFileAge", NEVER)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(f"{path[:-1]}[{path[-1]}]")  # as a pattern, the path may also be a single file
    )
    entries = _documents(landed, id_column, text_column, digest).groupBy("digest").agg(*_entry())
    writer = entries.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    with state_settings(spark):
        writer.trigger(availableNow=True).start().awaitTermination()


def read_digests(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The stream's state: ``digest``, ``keep`` (id, file and row) and ``group_size``."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.digest", F.col("value.max").alias("keep"), F.col("value.count").alias("group_size"))


def _entry() -> list[Column]:
    return [F.max("place").alias("keep"), F.count(F.lit(1)).alias("group_size")]


def _documents(docs: DataFrame, id_column: str, text_column: str, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    place = F.struct(F.col(id_column).alias("id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select(digest(text).alias("digest"), place.alias("place"), text.alias("text"), F.sha2(text, 256).alias("text_sha256"))


def _differing(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Digests that stand for different texts.

    Every task passes on each text once, so copies of one text, however many,
    do not meet in one task.
    """
    hits = docs.join(known.where("group_size > 1"), "digest", "left_semi")
    texts = hits.groupBy(F.hex("digest").alias("name"), "text").agg(F.count(F.lit(1)).alias("copies"))
    return texts.groupBy("name").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select(F.unhex("name").alias("digest"))


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_duplicates(spark, f"{tables_dir.rstrip('/')}/documents.parquet")
