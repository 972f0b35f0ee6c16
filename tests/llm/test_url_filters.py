"""Verdicts on web addresses against a search through all rules."""

from __future__ import annotations

import random
import re

from tallyline.llm.url_filters import judge_urls

SCHEMA = "page_id bigint, url string, rule string, part string"
RULES = "host string, path string, verdict string"


def verdict_of(url, rules):
    """(host, path, rule, verdict) by trying every rule."""
    rest = (url or "").partition("://")[2]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules
            if None not in (h, p, v) and (h == "" or host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def judged(spark, urls, rules, partitions="8"):
    pages = spark.createDataFrame([(i, u, "theirs", "theirs") for i, u in enumerate(urls)], SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = judge_urls(pages, spark.createDataFrame(rules, RULES))
        assert found.columns == ["page_id", "url", "part", "host", "path", "rule", "verdict"]
        return {r["page_id"]: tuple(r)[3:] for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_nested_rules_over_many_ranges(spark):
    rnd = random.Random(3)
    labels, steps = ["a", "b", "ab", "é", "org"], ["x", "xy", "y", "ü", ""]
    host = lambda most: ".".join(rnd.choices(labels, k=rnd.randrange(1, most)))
    path = lambda most: "".join("/" + s for s in rnd.choices(steps, k=rnd.randrange(most)))
    rules = {(host(4), path(4)): rnd.choice(["allow", "block"]) for _ in range(120)}
    rules = [(h, p, v) for (h, p), v in rules.items()]
    urls = [f"http://{host(6)}{path(6)}" for _ in range(600)]
    # Of equally long rules the tests and the filter take the last in order of text.
    expected = {i: verdict_of(u, rules) for i, u in enumerate(urls)}
    for partitions in ("1", "13"):
        assert judged(spark, urls, rules, partitions) == expected
    assert len({v[2] for v in expected.values()}) > 40


def test_odd_addresses_and_rules(spark):
    rules = [("org", "/", "allow"), ("org", "/", "block"), ("example.org", "/en/1", "allow"), ("com", "", "block"),
             (None, "/", "block"), ("net", None, "block"), ("net", "x", "block"), ("", "/ads/", "block")]
    urls = [None, "", "no address", "http://", "http://ORG", "HTTP://Org/", "ftp://u@www.Example.org/en/12?q=/#a",
            "http://example.org.evil.net/en/1", "a://com?x://org/", "x://xcom/", "x://a.com\n/\n", "http://net.x/",
            "http://é.net/ads/1", "file:///ads/1", "http://org/" + "y" * 50_000, "http://.org/", "http://org./", "http://org/"]
    found = judged(spark, urls + urls, rules)
    plain = [r for r in rules if r != ("org", "/", "allow")]
    assert found == {i: verdict_of(u, plain) for i, u in enumerate(urls + urls)}


def test_empty_tables(spark):
    assert judged(spark, [], [("org", "/", "block")]) == {}
    assert judged(spark, ["http://org/"], []) == {0: ("org", "/", None, "allow")}
