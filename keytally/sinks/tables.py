"""Tables maintained across runs, with all-or-nothing commits.

Both tables below are folders of Parquet data plus a commit log. Data of a
run is written first under its own run folder; the run becomes visible
only when its commit entry is written afterwards. A run that stops midway
leaves data that no reader sees, and the next run simply starts again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally.operators.aggregates import collect_set_by_key
from keytally.session import path_exists
from keytally.sinks.work import materialize

LOADED_FILES_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("run_id", T.StringType())]
)
COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("full", T.BooleanType()),
        T.StructField("version", T.LongType()),
        T.StructField("attempt", T.StringType()),
    ]
)


def _new_run_id() -> str:
    # Sortable by start time, unique across concurrent writers.
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------------------
# Append-only table loaded file by file


@dataclass
class FileLoad:
    """A staged run of :func:`stage_new_files`; invisible until committed."""

    target: str
    run_id: str
    staged: list[str]  # folders written by this run, each with a source_file column


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """The commit log of a file-loaded table: ``source_file, run_id``, one run per file.

    A log entry may arrive only in part when a run stops while writing it.
    The files it names are loaded, and the others are left to the next run.
    If two loaders add the same file at once, the earlier run holds it.
    """
    log = f"{target}/_loaded_files"
    if not path_exists(spark, log):
        return spark.createDataFrame([], LOADED_FILES_SCHEMA)
    entries = spark.read.schema(LOADED_FILES_SCHEMA).parquet(log)
    return entries.groupBy("source_file").agg(F.min("run_id").alias("run_id"))


def stage_new_files(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    parse: Callable[[DataFrame], DataFrame],
    reject: Callable[[DataFrame], DataFrame] | None = None,
) -> FileLoad:
    """Write rows of files not yet committed to ``target`` under a new run folder.

    ``lines`` needs a ``source_file`` column, and so do the outputs of
    ``parse`` and ``reject``. Files already in the commit log are skipped
    with an anti-join on the file name, so a file is never loaded twice.
    ``parse`` turns lines into rows; ``reject`` optionally turns them into
    quarantine rows. Both read the new lines from the work folder, where these
    are stored first, so that ``lines`` is computed once. Nothing is visible
    until :func:`commit_files`.
    """
    run_id = _new_run_id()
    unloaded = lines.join(loaded_files(spark, target).select("source_file"), "source_file", "left_anti")
    new_lines = materialize(unloaded, "new-lines")
    if new_lines.isEmpty():
        return FileLoad(target, run_id, [])
    staged = [f"{target}/rows/run_id={run_id}"]
    parse(new_lines).write.mode("errorifexists").parquet(staged[0])
    if reject is not None:
        staged.append(f"{target}/_quarantine/run_id={run_id}")
        reject(new_lines).write.mode("errorifexists").parquet(staged[1])
    return FileLoad(target, run_id, staged)


def commit_files(spark: SparkSession, load: FileLoad) -> None:
    """Make a staged run visible by adding its files to the commit log.

    The file names are read back from the staged folders (one column of
    Parquet), not recomputed from the input.
    """
    if not load.staged:
        return
    files = spark.read.parquet(*load.staged[:1]).select("source_file")
    for folder in load.staged[1:]:
        files = files.unionByName(spark.read.parquet(folder).select("source_file"))
    # The run id is the folder name, read back as a partition column.
    files.distinct().write.mode("errorifexists").parquet(f"{load.target}/_loaded_files/run_id={load.run_id}")


def append_new_files(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    parse: Callable[[DataFrame], DataFrame],
    reject: Callable[[DataFrame], DataFrame] | None = None,
) -> bool:
    """Load every file not yet in ``target``, each whole or not at all. True when files were added."""
    load = stage_new_files(spark, lines, target, parse, reject)
    commit_files(spark, load)
    return bool(load.staged)


def _committed(spark: SparkSession, target: str, folder: str, schema: T.StructType | None) -> DataFrame:
    path = f"{target}/{folder}"
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    # The log grows with the files, so the join is left to adaptive
    # execution, which broadcasts it only while it measures small.
    files = loaded_files(spark, target)
    data = spark.read.parquet(path)
    kept = [c for c in data.columns if c != "run_id"]
    return data.join(files, ["source_file", "run_id"], "left_semi").select(*kept)


def read_loaded_rows(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows of committed files only."""
    return _committed(spark, target, "rows", schema)


def read_quarantine(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame:
    """Quarantined lines of committed files only."""
    return _committed(spark, target, "_quarantine", schema)


# ---------------------------------------------------------------------------
# Versioned per-key set table with upserts
#
# Version 0 holds every key. An upsert writes a new version holding only the
# keys it touched, with their whole new sets, then a commit marker. A reader
# takes, for every key, its row from the newest committed version, starting
# at the newest full snapshot; compaction writes such a snapshot. Every
# attempt writes to a folder of its own, and the marker says which attempt
# holds the version, so what a failed run left behind is in nobody's way.
# One writer at a time may change a table.


def _commits(spark: SparkSession, store: str) -> DataFrame | None:
    commits = f"{store}/_commits"
    if not path_exists(spark, commits):
        return None
    return spark.read.schema(COMMITS_SCHEMA).parquet(commits)


def _versions(spark: SparkSession, store: str) -> tuple[int | None, int | None]:
    """(latest committed version, latest committed full snapshot)."""
    commits = _commits(spark, store)
    if commits is None:
        return None, None
    row = commits.agg(F.max("version"), F.max(F.when(F.col("full"), F.col("version")))).first()
    if row is None or row[0] is None:
        return None, None
    return int(row[0]), int(row[1])


def _current(spark: SparkSession, store: str, key: str, only: DataFrame | None = None) -> DataFrame:
    latest, base = _versions(spark, store)
    if latest is None:
        raise FileNotFoundError(f"no committed version in {store}")
    committed = _commits(spark, store).where(F.col("version").between(base, latest)).select("attempt", "version")
    data = spark.read.parquet(f"{store}/data").join(committed, "attempt").drop("attempt")
    if only is not None:
        data = data.join(only, key, "left_semi")
    values = [c for c in data.columns if c not in (key, "version")]
    newest = data.groupBy(key).agg(F.max_by(F.struct(*values), "version").alias("_v"))
    return newest.select(key, *[F.col(f"_v.{c}").alias(c) for c in values])


def _commit_version(spark: SparkSession, store: str, version: int, rows: DataFrame, full: bool) -> None:
    attempt = _new_run_id()
    rows.write.mode("errorifexists").parquet(f"{store}/data/attempt={attempt}")
    # The commit marker, written last: one row in one file, there or not.
    spark.range(1, numPartitions=1).select(
        F.current_timestamp().alias("committed_at"), F.lit(full).alias("full"), F.lit(version).cast("bigint").alias("version")
    ).write.mode("errorifexists").parquet(f"{store}/_commits/attempt={attempt}")


def create_sets(spark: SparkSession, store: str, sets: DataFrame) -> None:
    """Start a set table at version 0 from ``key, items, item_count`` rows."""
    if _versions(spark, store)[0] is not None:
        raise FileExistsError(store)
    _commit_version(spark, store, 0, sets, full=True)


def read_sets(spark: SparkSession, store: str, key: str = "passenger_id") -> DataFrame:
    """The current table: every key with its set from the newest committed version holding it."""
    return _current(spark, store, key)


def upsert_sets(
    spark: SparkSession, store: str, pairs: DataFrame, key: str, item: str, items: str, count: str
) -> int:
    """Add (key, item) pairs to a set table of ``key, items, count``; returns the new version.

    Pairs with a NULL key or item are ignored. Only the keys the pairs touch
    are read (a semi-join that adaptive execution broadcasts while the
    touched keys are few), merged with their new items, deduplicated,
    regathered and written as the new version; untouched keys are neither
    read back nor copied. The version is committed last, so a failed run
    leaves the table as it was, and applying the same pairs twice gives the
    same sets.
    """
    latest, _ = _versions(spark, store)
    if latest is None:
        raise FileNotFoundError(f"no committed version in {store}")
    new_pairs = pairs.where(F.col(key).isNotNull() & F.col(item).isNotNull()).select(key, F.col(item).alias("_item"))
    touched = new_pairs.select(key).distinct()
    stored = _current(spark, store, key, only=touched).select(key, F.explode(items).alias("_item"))
    grown = collect_set_by_key(stored.unionByName(new_pairs), key, "_item", items)
    _commit_version(spark, store, latest + 1, grown.select(key, items, F.size(items).cast("bigint").alias(count)), False)
    return latest + 1


def compact_sets(spark: SparkSession, store: str, key: str = "passenger_id") -> int:
    """Write the current table as a full snapshot, so readers start from it; returns its version."""
    latest, _ = _versions(spark, store)
    if latest is None:
        raise FileNotFoundError(f"no committed version in {store}")
    _commit_version(spark, store, latest + 1, _current(spark, store, key), full=True)
    return latest + 1
