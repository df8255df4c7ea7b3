"""Drop lines that many pages of a site repeat.

For every host, the pages holding a line are divided by all pages of the host.
Lines above the ratio are boilerplate: menus, banners, license notes, passages
pasted into page after page. A site can be a whole collection with thousands of
such lines, each on few of its pages, so the ratio is low, and a least number of
pages keeps the lines of small sites that only a few pages share. Each page
is reduced to its distinct line hashes before anything is shuffled, and lines
are counted within each task first, so a host with a third of all pages or a
line found everywhere adds one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.storage import materialize
from keytally.sources.tables import read_table

BOILERPLATE_RATIO = 0.0001
LEAST_PAGES = 5
LIST_MARKS = 16


def drop_boilerplate_lines(
    pages: DataFrame,
    host_column: str = "source",
    text_column: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    least_pages: int = LEAST_PAGES,
) -> DataFrame:
    """``pages`` with ``text_column`` freed of boilerplate, plus ``n_lines`` and ``n_dropped``.

    A line is dropped when more than ``ratio`` of the host's pages hold it
    and at least ``least_pages`` do. Blank lines are never boilerplate. Rows
    with a NULL host form one site; a NULL text stays NULL and has no lines.
    Repeated rows count as pages of their own. Columns of ``pages`` named
    ``n_lines`` or ``n_dropped`` are replaced.

    At most ``average lines of a page / ratio`` lines of a host can exceed
    the ratio, which bounds what its pages are compared with. These lines are
    kept in short lists by hash, and each line of a page is looked up in one of
    them, so a long list does not slow down a page and texts need no shuffle.
    """
    host, text = F.col(f"`{host_column}`"), F.col(f"`{text_column}`")
    lines = F.split(text, "\n", -1)
    written = F.filter(lines, lambda line: F.trim(line) != "")
    seen = pages.select(host.alias("host"), F.array_distinct(F.transform(written, _mark)).alias("marks"))
    totals = seen.groupBy(F.col("host").alias("site")).agg(F.count("*").alias("pages"))
    common = (
        seen.select("host", F.explode("marks").alias("mark"))
        .groupBy("host", "mark")
        .agg(F.count("*").alias("held"))
        .where(F.col("held") >= least_pages)
        .join(totals, F.col("host").eqNullSafe(F.col("site")))
        .where(F.col("held") > ratio * F.col("pages"))
        .select("host", "mark")
    )
    tables = materialize(_hash_tables(materialize(common, "boilerplate")), "boilerplate_tables")
    kept = F.filter("__lines", lambda line: ~_is_in("__table", _mark(line)))
    others = [F.col(f"`{c}`") for c in pages.columns if c not in (text_column, "n_lines", "n_dropped")]
    return (
        pages.join(tables, host.eqNullSafe(F.col("__host")), "left")
        .select(*others, lines.alias("__lines"), "__table")
        .select(*others, "__lines", F.when(F.col("__table").isNotNull(), kept).otherwise(F.col("__lines")).alias("__kept"))
        .select(
            *others,
            F.array_join("__kept", "\n").alias(text_column),
            F.coalesce(F.size("__lines"), F.lit(0)).alias("n_lines"),
            F.coalesce(F.size("__lines") - F.size("__kept"), F.lit(0)).alias("n_dropped"),
        )
    )


def _mark(line: Column) -> Column:
    return F.xxhash64(line)


def _hash_tables(common: DataFrame) -> DataFrame:
    """``__host, __table``: the marks of each host, dealt out into lists of about ``LIST_MARKS``."""
    lists = F.ceil(F.count("*").over(Window.partitionBy("host")) / LIST_MARKS)
    sized = common.withColumn("lists", lists)
    filled = sized.select("host", F.pmod("mark", "lists").alias("at"), "mark")
    # A NULL mark adds nothing to a list, but makes sure that there is one.
    numbers = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("lists") - 1)).alias("at")
    every = sized.select("host", "lists").distinct().select("host", numbers, F.lit(None).cast("bigint").alias("mark"))
    dealt = filled.unionByName(every).groupBy("host", "at").agg(F.collect_list("mark").alias("marks"))
    in_order = F.array_sort(F.collect_list(F.struct("at", "marks")))
    return dealt.groupBy(F.col("host").alias("__host")).agg(in_order["marks"].alias("__table"))


def _is_in(table: str, mark: Column) -> Column:
    at = F.pmod(mark, F.size(table).cast("bigint")).cast("int") + 1
    return F.array_contains(F.element_at(table, at), mark)


def run_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats."""
    pages = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate_lines(pages).select("doc_id", "source", "n_lines", "n_dropped", "text")
