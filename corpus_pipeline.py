"""Turn raw documents into a training corpus, stage by stage.

Toxic documents go first, then lines that a source keeps repeating, all but
one of each group of near duplicates, and documents that hold benchmark items.
What remains is mixed by source. Each stage takes and returns the columns of
``documents``; the last one adds how often a document is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.boilerplate import drop_boilerplate_lines
from keytally.llm.contamination import find_contamination, questions_and_answers
from keytally.llm.mixing import mix_sources, repeating_weights
from keytally.llm.near_duplicates import near_duplicates
from keytally.llm.storage import materialize
from keytally.llm.toxicity import fit_toxicity, score_toxicity
from keytally.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic.

    Documents without an id cannot be matched with their score and stay.
    """
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return _without(docs, score_toxicity(docs, model).where("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the lines that many documents of a source hold.

    A document of nothing but such lines is a copy of others and keeps its
    text, for the near-duplicate stage to keep one of them.
    """
    whole = _new_name(docs, "whole_text")
    cleaned = drop_boilerplate_lines(docs.withColumn(whole, F.col("text")))
    text = F.when(F.trim("text") == "", F.col(whole)).otherwise(F.col("text"))
    cleaned = cleaned.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of repeated ones."""
    return _without(docs, near_duplicates(docs).where("NOT kept")).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = questions_and_answers(read_table(spark, tables_dir, "benchmark"))
    return _without(docs, find_contamination(docs, items))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the mixture takes, with the number of ``repeats``.

    Documents without an id are told apart by their source and text. A column
    named ``repeats`` is replaced.
    """
    key, docs = _new_name(docs, "key"), docs.drop("repeats")
    stand_in = F.when(F.col("doc_id").isNull(), F.xxhash64("source", "text")).alias("stand_in")
    docs_by_key = docs.withColumn(key, F.struct("doc_id", stand_in))
    taken = mix_sources(docs_by_key, repeating_weights(1, 2, 3), id_column=key).where("taken > 0")
    repeats = taken.groupBy(key).agg(F.max(F.expr("taken div size")).alias("repeats"))
    return docs_by_key.join(repeats, key).select(*docs.columns, "repeats")


def _new_name(docs: DataFrame, name: str) -> str:
    """The name, with underscores behind it while the documents have such a column."""
    while name in docs.columns:
        name += "_"
    return name


def _without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents whose id is not among the unwanted, a small stored list in most corpora."""
    return docs.join(materialize(unwanted.select("doc_id").distinct(), "unwanted"), "doc_id", "left_anti")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixture", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
