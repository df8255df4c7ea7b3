"""Each stage on small made-up documents with columns whose names clash with the stages' own."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = "river garden morning letter window walking number skill header blocks under stone".split()


def prose(k, n=40):
    return " ".join(f"{WORDS[(k * 7 + i * i) % 12]}{(k * 31 + i) % 97}" for i in range(n))


@pytest.fixture
def clashing(documents):
    def make(rows):
        return documents(rows).select("*", *(F.lit("own").alias(c) for c in ("key", "whole_text", "kept", "id", "item", "score")))

    return make


def kept(df):
    assert df.where("key != 'own' OR whole_text != 'own' OR kept != 'own'").isEmpty()
    return {r.doc_id: r.text for r in df.collect()}


def test_toxic_documents_go(spark, clashing, scratch):
    rows = [(i, prose(i) + (" you blockhead" if i % 3 == 0 else "")) for i in range(300)] + [(None, "blockhead"), (300, None)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    found = kept(corpus_pipeline.drop_toxic(spark, clashing(rows), scratch))
    assert set(found) == {i for i in range(300) if i % 3} | {None, 300}


def test_repeated_lines_go_but_no_whole_document(spark, clashing, scratch):
    rows = [(i, f"menu\n{prose(i)}") for i in range(20)] + [(20, "menu"), (21, None), (22, "")]
    found = kept(corpus_pipeline.drop_repeated_lines(spark, clashing(rows), scratch))
    assert found == {**{i: prose(i) for i in range(20)}, 20: "menu", 21: None, 22: ""}


def test_one_near_duplicate_stays(spark, clashing, scratch):
    rows = [(1, prose(1, 200)), (2, prose(1, 200) + " end"), (3, prose(2, 200)), (3, prose(2, 200)), (4, None), (5, None)]
    assert set(kept(corpus_pipeline.drop_near_duplicates(spark, clashing(rows), scratch))) == {1, 3, 4, 5}


def test_benchmark_leaks_go(spark, clashing, scratch):
    spark.createDataFrame([(1, f"{prose(9)}? It is a stone.")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, f"{prose(3)} {prose(9)}? It is a stone. {prose(4)}"), (2, prose(5)), (3, None)]
    assert set(kept(corpus_pipeline.drop_contaminated(spark, clashing(rows), scratch))) == {2, 3}


def test_mixture_keeps_clashing_columns(spark, clashing, scratch):
    rows = [(i, prose(i), "en", "ab"[i % 2]) for i in range(30)]
    mixed = corpus_pipeline.mix(spark, clashing(rows).withColumn("repeats", F.lit("own")), scratch)
    assert kept(mixed).items() <= {i: prose(i) for i in range(30)}.items() and mixed.where("repeats < 1").isEmpty()
