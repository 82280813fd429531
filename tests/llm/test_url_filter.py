"""URL rules against plain Python, and the learned verdict on hosts it has not seen."""

from __future__ import annotations

import re

from blotter.llm import url_filter

RULES = url_filter.parse_rules("""
    allow org/
    block example.org/es/
    allow example.org/es/news
    block com/de/
    allow a.com/de/""")
#: Made-up URLs: nulls, no scheme, several schemes, upper case, line breaks, other scripts.
URLS = [None, "", "no scheme.org/", "http://", "http://Example.ORG", "http://example.org/", "x://y://z.org/",
        "http://notexample.org/es/1", "http://a.example.org/es/newspaper", "http://example.org/es/1?q=/en/",
        "http://example.org/ES/1", "https://x.com/de/#a", "https://x.com?/de/", "https://B.a.com/de/9",
        "http://ba.com/de/", "a\nb://c.org/d\ne#f", "http://münchen.org/straße", "http://long.org/" + "ab" * 40_000]


def expected(url):
    found = re.match(r"(?s:.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def pages(spark, urls):
    return spark.createDataFrame([(i, u, 1.0, "x") for i, u in enumerate(urls)],
                                 "page_id long, url string, score double, features string")


def test_rules_equal_plain_python(spark):
    got = url_filter.judge_urls(pages(spark, URLS + URLS[:3]), RULES).orderBy("page_id").collect()
    for row, url in zip(got, URLS + URLS[:3], strict=True):
        host, path, rule, verdict = expected(url)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or ("block" if row.score > 2 / 3 else "allow"))


def test_hosts_that_no_example_names(spark):
    unwanted = ["http://mycasino24.net/", "http://poker-room.com/a", "http://www.pornhall.net/", "http://spamhub.net/1"]
    wanted = ["http://cityarchives.net/", "http://www.riverbank.net/en/4", "http://teachers.com/a", "http://zxqv.net/"]
    got = url_filter.judge_urls(pages(spark, unwanted + wanted), []).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block"] * 4 + ["allow"] * 4


def test_empty_tables_and_examples_of_one_kind(spark):
    some = pages(spark, ["http://a.com/", None])
    examples = url_filter.example_urls(spark)
    assert url_filter.judge_urls(some.limit(0), RULES).count() == 0
    assert url_filter.judge_urls(some, [], examples.limit(0)).where("verdict = 'allow'").count() == 2
    assert url_filter.judge_urls(some, [], examples.where("label = 1")).where("verdict = 'block'").count() == 2
