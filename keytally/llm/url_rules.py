"""Judge URLs by many pattern rules, of which only a few are tried on each.

Every rule is a regular expression that can only match where certain words
stand whole in the URL. The rule is filed under the rarest of them, counted
over the URLs to be judged. The words of a URL then fetch its candidate rules,
and only those expressions are run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 200_000
_TOKEN = re.compile("[A-Za-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """A named rule; ``words`` must all stand whole in a matching host and path.

    A rule for a site outranks one for words, and a longer name a shorter.
    """

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    for_site: bool


def site_rule(name: str, verdict: str) -> Rule:
    """A rule such as ``example.net/en/`` for a host, its subdomains and the paths below."""
    host, slash, path = name.partition("/")
    whole = name if not path or not path[-1].isalnum() else name[: -len(_TOKEN.findall(path)[-1])]
    pattern = rf"^(?:[^/]*\.)?{re.escape(host + slash + path)}"
    return Rule(name, verdict, pattern, tuple(_TOKEN.findall(whole)), True)


def word_rule(word: str, verdict: str) -> Rule:
    """A rule for a word, or words joined by signs, anywhere in the host or path, in either case."""
    pattern = rf"(?i)(?<![A-Za-z0-9]){re.escape(word)}(?![A-Za-z0-9])"
    return Rule(word, verdict, pattern, tuple(_TOKEN.findall(word.lower())), False)


SITE_RULES = (
    site_rule("net/", BLOCK),
    site_rule("example.net/en/", ALLOW),
    site_rule("example.com/de/", BLOCK),
    site_rule("org/fr/", ALLOW),
)
WORD_RULES = tuple(
    word_rule(w, BLOCK) for w in ("adult", "casino", "gambling", "poker", "porn", "sex", "spam", "torrent", "xxx")
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty without ``://`` or where NULL."""
    url = F.coalesce(url, F.lit(""))
    rest = F.when(url.contains("://"), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """``(id, host, path, rule, pattern, verdict)`` for every row.

    ``rule`` names the site rule that decided and ``pattern`` the word rule
    that did where no site rule fits; a URL that no rule fits is allowed. Of
    several fitting rules the longest name wins, then the first in code
    point order. Rules are sent to every task, so their number is limited.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules are more than the {MAX_RULES} that a task can hold")
    host, path = host_and_path(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    filed = _file_rules(urls, rules)
    patterns = [re.compile(r.pattern) for r in rules]
    schema = f"id {urls.schema['id'].dataType.simpleString()}, host string, path string, "
    schema += "rule string, pattern string, verdict string"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for address in map(str.__add__, batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                candidates = {i for word in {"", *_TOKEN.findall(address), *_TOKEN.findall(address.lower())} for i in filed.get(word, ())}
                fitting = [rules[i] for i in candidates if patterns[i].search(address)]
                best = min(fitting, key=lambda r: (not r.for_site, -len(r.name), r.name), default=None)
                found.append(
                    (None, None, ALLOW)
                    if best is None
                    else (best.name if best.for_site else None, None if best.for_site else best.name, best.verdict)
                )
            columns = [pa.array(x, pa.string()) for x in zip(*found, strict=True)] or [pa.array([], pa.string())] * 3
            names = ["id", "host", "path", "rule", "pattern", "verdict"]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=names)

    return urls.mapInArrow(judge, schema).withColumnRenamed("id", id_column)


def _file_rules(urls: DataFrame, rules: Sequence[Rule]) -> dict[str, list[int]]:
    """Rule numbers by their rarest word; rules without words are under the empty one."""
    words = sorted({w for r in rules for w in r.words})
    address = F.concat("host", "path")
    named = F.array_union(*(F.regexp_extract_all(a, F.lit("[A-Za-z0-9]+"), F.lit(0)) for a in (address, F.lower(address))))
    used = urls.select(F.explode(F.array_intersect(named, F.lit(words).cast("array<string>"))).alias("word"))
    often = {r["word"]: r["count"] for r in used.groupBy("word").count().collect()}
    filed = defaultdict(list)
    for i, rule in enumerate(rules):
        filed[min(rule.words, key=lambda w: (often.get(w, 0), w), default="")].append(i)
    return dict(filed)


def run_url_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(read_table(spark, tables_dir, "pages"), [*SITE_RULES, *WORD_RULES])
