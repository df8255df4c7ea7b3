"""Resolve not-modified revisits of an archive crawl to the responses they stand for.

A revisit record holds the headers of a "304 Not Modified" answer and no
content. It is joined to the latest earlier full response of the same canonical
URL, the validators of both are compared, and the headers that such an answer
may update are merged into those of the response.

The as-of join sorts the records by URL and time over all partitions. A URL
with very many captures then spans several partitions; each looks up the
latest response within itself first, and what lies before is handed on as one
row per URL and partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytally.llm.storage import materialize

#: Headers that a not-modified answer carries to update a stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Query parameters that name a campaign or session, not a page.
IGNORED_PARAMETERS = r"(?:utm_[a-z]+|gclid|fbclid|sessionid|ref)"


def canonical_url(url: Column) -> Column:
    """One spelling for URLs of the same page.

    Scheme, fragment, default port, ``www.`` and tracking parameters go, the
    host is lower-cased, and an empty path is ``/``.
    """
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^(?i)https?://(?:www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r":(?:80|443)$", "")
    path = F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1)
    query = F.regexp_replace(F.regexp_extract(rest, r"\?(.*)$", 1), rf"(?i)(^|&){IGNORED_PARAMETERS}=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    path = F.when(path == "", "/").otherwise(path)
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id, url, captured_at, refers_to, status, headers``.

    ``records`` has ``record_id, url, captured_at, is_revisit, digest`` and
    ``headers``, a map with lower-case names. ``refers_to`` is the latest full
    response of the canonical URL captured before the revisit; of several at
    the same time, the one with the largest id. ``status`` is

    * ``resolved`` when the entity tags agree, or without both of them the
      modification times, or without those the digests;
    * ``changed`` when they differ, ``unverified`` when nothing can be compared;
    * ``missing`` without an earlier response, or for a NULL URL or time.

    ``headers`` are those of the response with the permitted ones updated for
    a resolved revisit, and the revisit's own otherwise. Repeated records are
    resolved each. Other columns are ignored.
    """
    rows = records.select(
        canonical_url(F.col("url")).alias("page"),
        F.coalesce("is_revisit", F.lit(False)).alias("is_revisit"),
        *("record_id", "url", "captured_at", "digest", "headers"),
    )
    # At equal times a revisit comes first, as it refers to earlier responses only.
    moment = ["captured_at", F.col("is_revisit").desc(), "record_id"]
    rows = rows.repartitionByRange("page", "captured_at", F.col("is_revisit").desc(), "record_id")
    rows = materialize(rows.withColumn("part", F.spark_partition_id()), "captures")

    response = F.when(~F.col("is_revisit") & F.col("captured_at").isNotNull(), F.struct("record_id", "digest", "headers"))
    within = Window.partitionBy("page", "part").orderBy(*moment)
    latest = F.last(response, ignorenulls=True).over(within)
    ends = rows.groupBy("page", "part").agg(
        F.max_by(response, F.when(response.isNotNull(), F.struct("captured_at", "record_id"))).alias("end")
    )
    before = Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = ends.select("page", "part", F.last("end", ignorenulls=True).over(before).alias("earlier"))
    handed_on = handed_on.where("earlier IS NOT NULL")

    found = (
        rows.withColumn("latest", latest)
        .where("is_revisit")
        .join(handed_on, ["page", "part"], "left")
        .withColumn("response", F.when(F.expr("page IS NOT NULL AND captured_at IS NOT NULL"), F.coalesce("latest", "earlier")))
    )
    none = F.expr("map()").cast("map<string,string>")
    own, stored = F.coalesce("headers", none), F.col("response.headers")
    updates = F.map_filter(own, lambda name, _: name.isin(*UPDATED_HEADERS))
    kept = F.map_filter(stored, lambda name, _: ~F.array_contains(F.map_keys(updates), name))
    status = _status(own, stored)
    return found.select(
        "record_id",
        "url",
        "captured_at",
        F.col("response.record_id").alias("refers_to"),
        status.alias("status"),
        F.when(status == "resolved", F.map_concat(F.coalesce(kept, none), updates))
        .otherwise(own)
        .alias("headers"),
    )


def _status(own: Column, stored: Column) -> Column:
    """Compare the first validator that both sides have; weak and strong entity tags count alike."""
    tag = [F.regexp_replace(h["etag"], "^W/", "") for h in (own, stored)]
    modified = [h["last-modified"] for h in (own, stored)]
    digest = [F.col("digest"), F.col("response.digest")]
    agrees = F.coalesce(*(a == b for a, b in (tag, modified, digest)))
    return (
        F.when(F.col("response").isNull(), "missing")
        .when(agrees, "resolved")
        .when(~agrees, "changed")
        .otherwise("unverified")
    )
