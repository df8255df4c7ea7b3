import hashlib

from pyspark.sql import functions as F

from keytally.llm.exact_duplicates import exact_duplicates

ROWS = [
    (1, "a b"), (2, "a b"), (3, "a b "), (4, "A b"), (5, None), (6, ""), (7, "x" * 200_000), (8, "x" * 200_000),
    (9, "x" * 199_999 + "y"), (None, "a b"), (None, "alone"), (10, "twice"), (10, "twice"), (11, "other length"),
]
SCHEMA = "doc_id bigint, text string, digest string, place int"


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        last = len(ids) - 1 - ids[::-1].index(keep)
        out += [(i, keep, len(ids), k == last, sha) for k, i in enumerate(ids)]
    return sorted(out, key=repr)


def write(spark, rows, path):
    spark.createDataFrame([(i, t, "taken", 1) for i, t in rows], SCHEMA).coalesce(1).write.mode("append").parquet(path)


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_groups_equal_texts(spark, scratch):
    write(spark, ROWS, f"{scratch}/docs")
    assert found(exact_duplicates(spark, f"{scratch}/docs")) == expected(ROWS)


def test_tells_different_texts_of_one_digest_apart(spark, scratch):
    write(spark, ROWS, f"{scratch}/docs")
    by_length = exact_duplicates(spark, f"{scratch}/docs", digest=lambda text: F.encode(F.length(text).cast("string"), "utf-8"))
    assert found(by_length) == expected(ROWS)


def test_later_files_join_the_state_of_earlier_ones(spark, scratch):
    docs, checkpoint = f"{scratch}/docs", f"{scratch}/state"
    write(spark, [(1, "a"), (5, "b")], docs)
    assert found(exact_duplicates(spark, docs, checkpoint)) == expected([(1, "a"), (5, "b")])
    write(spark, [(7, "a"), (2, "b"), (3, "c")], docs)
    together = [(1, "a"), (5, "b"), (7, "a"), (2, "b"), (3, "c")]
    assert found(exact_duplicates(spark, docs, checkpoint)) == expected(together)


def test_empty_table(spark, scratch):
    write(spark, [], f"{scratch}/docs")
    assert found(exact_duplicates(spark, f"{scratch}/docs")) == []


def test_stored_documents_match_plain_grouping(spark, data_root):
    path = f"{data_root}/odd/documents.parquet"
    rows = [tuple(r) for r in spark.read.parquet(path).select("doc_id", "text").collect()]
    assert found(exact_duplicates(spark, path)) == expected(rows)
