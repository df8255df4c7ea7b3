"""Spark session defaults and shared work folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Hadoop's local file system writes a checksum file beside every file and starts a
# process to set the permissions of each. Where many small files are written, that
# takes longer than writing them; without checksum files it is half of it. Other
# file systems are not affected, and files written either way can be read either way.
PLAIN_LOCAL_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.RawLocalFs",
}

TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES,
                           minimum: int = 8) -> int:
    """Shuffle partitions so that each holds about ``target_bytes`` of the input.

    Adaptive execution coalesces partitions that turn out small after an
    aggregate, so sizing for the raw input errs on the safe side: no
    partition has to hold more than its share of the scanned bytes.
    """
    wanted = -(-max(int(input_bytes), 0) // target_bytes)
    return max(minimum, wanted)


def size_shuffles(spark: SparkSession, path: str) -> int:
    """Set the session's shuffle partitions for the files under ``path`` and return their number."""
    jvm = spark.sparkContext._jvm
    files = jvm.org.apache.hadoop.fs.Path(path)
    system = files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    matches = system.globStatus(files) or []
    partitions = shuffle_partitions_for(sum(system.getContentSummary(m.getPath()).getLength() for m in matches))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return partitions


def build_session(
    master: str | None = None, app_name: str = "keytally", input_bytes: int | None = None, **conf: str
) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and RocksDB streaming state.

    With ``input_bytes``, the shuffle partition count is sized from the
    input (see :func:`shuffle_partitions_for`) unless set explicitly.
    """
    if input_bytes is not None:
        n = str(shuffle_partitions_for(input_bytes))
        conf.setdefault("spark.sql.shuffle.partitions", n)
        conf.setdefault("spark.sql.adaptive.coalescePartitions.initialPartitionNum", n)
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULTS, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under the shared ``spark.checkpoint.dir``.

    On a cluster that setting names shared storage, and Spark makes a
    per-application folder in it. Without that setting, a session that runs
    on this machine alone gets a fresh temporary folder; on a cluster, where
    executors would each write to their own disk, it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = root or tempfile.mkdtemp(prefix="keytally-")
        sc.setCheckpointDir(root)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the checkpoint root, unique per call."""
    return f"{checkpoint_root(spark)}/keytally/{purpose}-{uuid.uuid4().hex}"


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is served by the operating system's own file system, mounted folders included."""
    jvm = spark.sparkContext._jvm
    system = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.getUri().getScheme() == "file"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
