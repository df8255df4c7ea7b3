"""Find credentials in texts, and link the parts of multipart ones.

Three kinds of span are reported wherever they occur: assignments of a secret
to a telling name, access key ids, and long hexadecimal runs. A long random
looking key without a name, or an address of a service, is weak evidence on
its own. It is reported only when a part that completes it lies in the same
scope, a stretch of text around it: a key needs an access id or an address, and
an address needs an access id, a secret or a key. What looks
like a key within an address may be its path, and completes none. Spans are joined by their
intervals within each text, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.sources.tables import read_table

SCOPE_CHARS = 400
BLOCK_SPANS = 128

_NAMES = "(password|passwd|secret|token|api_?key)"
ASSIGNMENT = rf"""(?i){_NAMES}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_VALUE = 6
ACCESS_ID = "AKIA[A-Z0-9]{16,}"
HEX_RUN = "[0-9a-f]{24,}"
# A run of 40 or more key characters with a digit and letters of both cases.
BARE_KEY = "(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40,}"
ENDPOINT = r"""https?://[^\s"'<>]+|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])"""

BASE_KINDS = ("assign", "access", "hex")


def _spans(text: Column, pattern: str, kind: str, rank: int, hint: str | None = None) -> Column:
    """Spans of all matches, placed by the lengths of the texts between them.

    They are placed block by block, as adding to one long array would copy it
    at every match.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if kind == "assign" else matches
    between = F.split(text, pattern, -1)
    steps = F.arrays_zip(
        F.transform(between, F.length).alias("gap"),
        F.transform(matches, F.length).alias("size"),
        F.transform(values, F.length).alias("value"),
    )

    def place(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + step["size"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        wanted = step["value"] >= (LEAST_VALUE if kind == "assign" else 1)
        spans = F.when(wanted, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(F.coalesce(end, start).alias("at"), spans.alias("spans"))

    none = F.expr("CAST(array() AS array<struct<start: int, rank: int, end: int, kind: string>>)")

    def place_block(done: Column, block: Column) -> Column:
        begun = F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("spans"))
        return F.concat(done, F.array(F.aggregate(block, begun, place)))

    def place_all(steps: Column) -> Column:
        first = F.sequence(F.lit(1), F.size(steps), F.lit(BLOCK_SPANS))
        blocks = F.transform(first, lambda i: F.slice(steps, i, BLOCK_SPANS))
        begin = F.array(F.struct(F.lit(0).alias("at"), none.alias("spans")))
        return F.aggregate(blocks, begin, place_block, lambda done: F.flatten(F.transform(done, lambda d: d["spans"])))

    # As the only element of an array, the steps are made once for all blocks.
    found = F.transform(F.array(steps), place_all)[0]
    return F.when(text.rlike(hint or pattern), found).otherwise(none)


def find_credentials(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, spans)`` for every row; a span is ``start``, ``rank``, ``end`` and ``kind``.

    Positions count code points, the end excluded, and spans are sorted by
    start, then by kind in the order assign, access, hex, key, endpoint.
    NULL and empty texts have no spans. Repeated rows are searched each.
    """
    text = F.col("text")
    parts = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).select(
        "id",
        _spans(text, ASSIGNMENT, "assign", 0, f"(?i){_NAMES}").alias("assign"),
        _spans(text, ACCESS_ID, "access", 1).alias("access"),
        _spans(text, HEX_RUN, "hex", 2).alias("hex"),
        "text",
    )
    strong = F.concat("assign", "access", "hex")
    parts = parts.select(
        "*",
        strong.alias("strong"),
        _spans(text, BARE_KEY, "key", 3).alias("bare_key"),
    )
    secrets = F.concat("strong", "bare_key")
    # Addresses are common and are searched only where a part could complete them.
    parts = parts.select("*", F.when(F.size(secrets) > 0, _spans(text, ENDPOINT, "endpoint", 4)).alias("address"))

    def near(span: Column, others: Column) -> Column:
        return F.exists(
            others, lambda o: (o["start"] < span["end"] + SCOPE_CHARS) & (o["end"] > span["start"] - SCOPE_CHARS)
        )

    def within(span: Column, others: Column) -> Column:
        return F.exists(others, lambda o: (o["start"] <= span["start"]) & (o["end"] >= span["end"]))

    address = F.coalesce("address", F.slice("access", 1, 0))
    parts = parts.select("*", F.filter("bare_key", lambda k: ~within(k, address)).alias("own_key"))
    keys = F.filter("bare_key", lambda k: near(k, F.col("access")) | (~within(k, address) & near(k, address)))
    endpoints = F.filter("address", lambda e: near(e, F.concat("strong", "own_key")))
    none = F.slice("access", 1, 0)
    spans = F.concat("strong", keys, F.coalesce(endpoints, none))
    return parts.select(F.col("id").alias(id_column), F.array_sort(spans).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in all documents."""
    found = find_credentials(read_table(spark, tables_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *((F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )
