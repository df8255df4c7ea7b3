"""Restart-safe outputs of streaming queries.

Keyed aggregates run in update mode: each micro-batch emits only the keys
whose value changed. :func:`start_keyed_updates` writes those rows to a
folder per batch id, replacing that folder if the batch is replayed after
a failure, so every batch lands exactly once. :func:`read_latest` gives
the current table: for every key, its row from the latest batch. The cost
of a batch is proportional to the keys it changed, not to all keys.
:func:`compact` writes the current table as a snapshot so that readers of a
long-running stream only combine it with the batches that came after.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keytally.session import DEFAULTS, PLAIN_LOCAL_FILES, is_local_path, path_exists
from keytally.streaming.sources import LANDED_COLUMN

BATCH_COLUMN = "batch_id"
FILE_COLUMNS = (LANDED_COLUMN, "source_file")  # the order of files within a batch, where it has a row per file
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
RESERVE_DISK = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
RENAMED_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
SNAPSHOTS = "_snapshots"  # hidden from readers of the batch folders by its leading underscore
POINTER_SCHEMA = T.StructType([T.StructField("upto", T.LongType())])


def batch_path(output: str, batch_id: int) -> str:
    return f"{output}/{BATCH_COLUMN}={batch_id}"


@contextmanager
def _session_settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Within this block the session has the ``wanted`` settings, afterwards its own again."""
    previous = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def state_settings(spark: SparkSession, state_partitions: int | None = None) -> AbstractContextManager[None]:
    """Within this block, streams start and are read with their state in RocksDB.

    A streaming query takes its state store and its shuffle partition count,
    and so the number of state parts, from the session when it starts; the
    checkpoint then keeps both. Small parts do not reserve disk space ahead,
    and a batch saves what it changed, not its whole state.
    """
    wanted = {STATE_STORE: DEFAULTS[STATE_STORE], RESERVE_DISK: "false", CHANGELOG: "true"}
    if state_partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    return _session_settings(spark, wanted)


def checkpoint_settings(spark: SparkSession, checkpoint: str) -> AbstractContextManager[None]:
    """Within this block, streams start with quick writes of the small files of every batch.

    A batch writes a dozen small files or more, and on a local or mounted
    folder they can take longer than its rows. There a plain rename replaces a
    file in one step, so Spark's simpler way of writing checkpoint files is as
    safe as its default, which starts processes to look at both names. Spark
    keeps its own checksums of checkpoint files. The state and the list of files
    read follow other settings and are not affected.
    """
    wanted = {**PLAIN_LOCAL_FILES, CHECKPOINT_FILES: RENAMED_FILES} if is_local_path(spark, checkpoint) else {}
    return _session_settings(spark, wanted)


def start(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query; with ``available_now`` it stops after the files present."""
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    if name:
        w = w.queryName(name)
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    spark = stream.sparkSession
    with state_settings(spark, state_partitions), checkpoint_settings(spark, checkpoint):
        return w.start()


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Write one batch's rows, replacing a partial write of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(output, batch_id))


def start_keyed_updates(
    updates: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run an update-mode aggregate, writing the changed rows of every batch under ``output``."""

    def on_batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, output, batch_id)

    return start(updates, checkpoint, on_batch, "update", available_now, processing_time,
                 state_partitions=state_partitions)


def _file_columns(data: DataFrame) -> tuple[str, ...]:
    return FILE_COLUMNS if LANDED_COLUMN in data.columns else ()


def _latest_of(data: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    order = F.struct(BATCH_COLUMN, *_file_columns(data))
    latest = data.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _snapshot_upto(spark: SparkSession, output: str) -> int | None:
    pointer = f"{output}/{SNAPSHOTS}/_latest"
    if not path_exists(spark, pointer):
        return None
    row = spark.read.schema(POINTER_SCHEMA).parquet(pointer).first()
    return None if row is None else row[0]


def read_latest(spark: SparkSession, output: str, keys: Sequence[str]) -> DataFrame:
    """Current value of every key: its row from the latest batch, and there the latest file, that changed it.

    When a snapshot exists, only the batches after it are read; partition
    pruning skips the older batch folders.
    """
    data = spark.read.parquet(output)
    values = [c for c in data.columns if c not in (*keys, BATCH_COLUMN, *_file_columns(data))]
    upto = _snapshot_upto(spark, output)
    if upto is None:
        return _latest_of(data, keys, values)
    snapshot = spark.read.parquet(f"{output}/{SNAPSHOTS}/upto={upto}").withColumn(BATCH_COLUMN, F.lit(upto))
    newer = data.where(F.col(BATCH_COLUMN) > upto)
    return _latest_of(newer.unionByName(snapshot, allowMissingColumns=True), keys, values)


def compact(spark: SparkSession, output: str, keys: Sequence[str]) -> int | None:
    """Write the current table as a snapshot, so readers skip the batches it covers.

    The snapshot is written in full before the pointer to it is replaced, so
    a reader sees either the old or the new snapshot, never a partial one.
    Returns the last batch id covered, or None when nothing has been written.
    """
    data = spark.read.parquet(output)
    upto = data.agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None or upto == _snapshot_upto(spark, output):
        return upto
    current = read_latest(spark, output, keys)
    current.write.mode("overwrite").parquet(f"{output}/{SNAPSHOTS}/upto={upto}")
    spark.createDataFrame([(int(upto),)], POINTER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{output}/{SNAPSHOTS}/_latest"
    )
    return upto
