"""Reading stored tables and landed text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``; Catalyst prunes its columns."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, blank lines included.

    Only ``\\n`` ends a line, so a carriage return before it stays part of
    the line, as it would for any line-oriented reader of landed files.
    The file each line came from is kept as ``source_file``.
    """
    return (
        spark.read.option("lineSep", "\n")
        .text(path)
        .selectExpr("value", "_metadata.file_path AS source_file")
    )
