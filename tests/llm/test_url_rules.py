"""URL rules against testing every rule on every URL."""

from __future__ import annotations

import itertools

from roomledger.llm.url_rules import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
         ("com", "/de/", "block"), ("shop.com", None, "block"), (None, "/", "block"), ("a.b.c.d", "/x", "block")]


def _expected(url: str | None) -> tuple:
    rest = url.partition("://")[2] if url and "://" in url else ""
    cut = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    host, path = rest[:cut], rest[cut:].partition("?")[0].partition("#")[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + (p or "")), h + (p or ""), v) for h, p, v in RULES
            if h and (host == h or host.endswith("." + h)) and path.startswith(p or "")]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_verdicts_equal_those_of_testing_every_rule(spark):
    hosts = ["example.org", "WWW.Example.ORG", "notexample.org", "org", ".org", "example.org.", "a.com", "shop.com", "my.shop.com", "",
             "a.b.c.d", "z.a.b.c.d", "user@example.org", "example.org:80", "MÜNCHEN.com"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12?x=/es/", "/fr/#/de/", "/de/ü", "?q=/es/", "#/de/", "//de/", "/x\ny"]
    urls = [f"{s}{h}{p}" for s, h, p in itertools.product(["http://", "", "x://y://"], hosts, paths)] + [None, "", "://", "no scheme"]
    found = judge_urls(spark.createDataFrame([(u, 1) for u in urls + urls[:50]], "url string, rule int"),
                       spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert len(found) == len(set(urls))
    for row in found:
        assert (row.host, row.path, row.rule, row.verdict) == _expected(row.url), row.url


def test_without_rules_all_get_the_default(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    found = judge_urls(spark.createDataFrame([("http://a/b",), (None,)], "url string"), none, default="block").collect()
    assert {(r.host, r.rule, r.verdict) for r in found} == {("a", None, "block"), ("", None, "block")}
