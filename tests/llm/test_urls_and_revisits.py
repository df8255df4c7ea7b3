import re
from datetime import datetime

from keytally.llm.revisits import resolve_revisits
from keytally.llm.url_rules import BLOCK, SITE_RULES, WORD_RULES, judge_urls, site_rule


def test_rules_by_host_path_and_word(spark):
    urls = {
        1: ("http://A.NET/x?q#f", ("a.net", "/x", "net/", "block")),
        2: ("https://www.example.net/en/1", ("www.example.net", "/en/1", "example.net/en/", "allow")),
        3: ("http://planet/x", ("planet", "/x", None, "allow")),
        4: ("http://x.org/casino/1", ("x.org", "/casino/1", None, "block")),
        5: ("http://a.net", ("a.net", "", None, "allow")),
        6: ("no scheme.net/", ("", "", None, "allow")),
        7: (None, ("", "", None, "allow")),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, (u, _) in urls.items()] * 2, "page_id long, url string, host string")
    found = judge_urls(pages, [*SITE_RULES, *WORD_RULES]).collect()
    assert len(found) == 14
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {k: v for k, (_, v) in urls.items()}
    open_end = judge_urls(pages, [site_rule("planet/x", BLOCK)]).where("rule IS NOT NULL").collect()
    assert {r.page_id for r in open_end} == {3}


def test_revisits_refer_to_the_latest_earlier_response(spark):
    def at(day):
        return datetime(2024, 1, day)

    html = {"content-type": "text/html", "etag": '"a"', "date": "1"}
    rows = [
        (1, "http://www.x.org/p?utm_source=f", at(1), False, "d1", html),
        (2, "https://X.org:443/p#top", at(3), False, "d2", html | {"etag": '"b"'}),
        (3, "http://x.org/p", at(2), True, None, {"etag": 'W/"a"', "date": "2", "content-type": "none"}),
        (4, "http://x.org/p", at(3), True, None, {"etag": '"zz"'}),
        (5, "http://x.org/p", at(4), True, "d2", {}),
        (6, "http://x.org/p", at(1), True, None, None),
        (7, None, at(4), True, None, None),
        (8, "http://x.org/p", None, True, None, None),
    ]
    schema = "record_id long, url string, captured_at timestamp, is_revisit boolean, digest string, headers map<string,string>"
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (r.refers_to, r.status) for k, r in found.items()} == {
        3: (1, "resolved"), 4: (1, "changed"), 5: (2, "resolved"),
        6: (None, "missing"), 7: (None, "missing"), 8: (None, "missing"),
    }
    assert found[3].headers == {"content-type": "text/html", "etag": 'W/"a"', "date": "2"}


def test_words_are_blocked_in_either_case_and_as_by_trying_every_rule(spark):
    parts = ["Casino", "casino", "news", "PoKeR", "sexton", "en", "xxx-a"]
    hosts = ["a.org", "example.net", "www.example.com", "SPAM.net"]
    urls = [f"http://{h}/{a}/{b}" for h in hosts for a in parts for b in parts]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [*SITE_RULES, *WORD_RULES]
    for row in judge_urls(pages, rules).collect():
        fitting = [r for r in rules if re.search(r.pattern, row.host + row.path)]
        best = min(fitting, key=lambda r: (not r.for_site, -len(r.name), r.name), default=None)
        assert row.verdict == (best.verdict if best else "allow")
        if "/casino/" in row.path.lower() and not row.rule:
            assert row.verdict == BLOCK
