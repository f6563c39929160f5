"""Addresses judged by rules and by character models, against a plain version of both."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import queries, url_filter

# Made-up addresses with odd parts, and the host, path, rule and verdict that the site rules give.
RULED = {
    "http://Shop.Example.NET/en/1?x=/de/": ("shop.example.net", "/en/1", "example.net/en/", "allow"),
    "https://example.net/de/#a/en/": ("example.net", "/de/", "net/", "block"),
    "ftp://notexample.com/de/": ("notexample.com", "/de/", None, None),
    "x://example.com/de/://a.net/": ("example.com", "/de/://a.net/", "example.com/de/", "block"),
    "http://a.net": ("a.net", "", None, None),
    "http://a.net?/en/": ("a.net", "", None, None),
    "http://ÀB.org/fr/É": ("Àb.org", "/fr/É", "org/fr/", "allow"),
    "http://internet/": ("internet", "/", None, None),
    "no address": ("", "", None, "allow"),
    "://": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def sites(n):
    """Made-up plain addresses, and one in ten whose host has an unwanted word."""
    rng = np.random.default_rng(1)
    names = ["".join(rng.choice(list("aeionrst"), 8)) for _ in range(40)]
    bad = ["free-pills", "casino-win", "spam-farm"]
    return [f"http://{bad[i % 3] if i % 10 == 0 else names[i % 40]}.com/{i % 97}" for i in range(n)]


def test_rules_and_models(spark, tmp_path):
    urls = [*RULED, *sites(2000), "http://pilsl-free.com/1", "http://stone.com/9"]
    rows = [(i if i else None, u, "x", 1.0) for i, u in enumerate(urls)] + [(1, urls[1], "x", 1.0)] * 3
    spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING, score DOUBLE").write.parquet(f"{tmp_path}/pages.parquet")
    got = queries.judged_pages(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    found = {r.page_id: r for r in got}
    for i, (url, (host, path, rule, verdict)) in enumerate(RULED.items()):
        r = found[i or None]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert verdict in (None, r.verdict)
    for i, url in list(enumerate(urls))[len(RULED):]:
        assert found[i].verdict == ("block" if any(w in url for w in ("free", "casino", "spam")) else "allow"), url


def test_scores_equal_plain_models(spark):
    urls = sites(200)
    got = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url STRING"), []).collect()
    texts = {u: "\x02" + u.removeprefix("http://") + "\x03" for u in urls}
    bad = lambda u: any(w in u for w in ("free", "casino", "spam"))
    counts = {side: Counter(t[i - n:i] for u in urls if bad(u) == side for t in [texts[u]]
                            for i in range(1, len(t) + 1) for n in range(min(i, 5) + 1)) for side in (True, False)}

    def mean(text, seen):
        total = 0.0
        for i in range(2, len(text) + 1):
            p = 1 / 256
            for n in range(min(5, i)):
                p = (seen[text[i - n - 1:i]] + 2 * p) / (seen[text[i - n - 1:i - 1]] + 2)
            total += math.log(p)
        return total / (len(text) - 1)

    # A few character sequences may share a slot.
    off = [abs(r.score - (mean(texts[r.row.url], counts[True]) - mean(texts[r.row.url], counts[False]))) for r in got]
    assert np.median(off) < 1e-9 and max(off) < 0.5


def test_without_unwanted_examples_everything_is_allowed(spark):
    table = spark.createDataFrame([("http://a.com/",), ("http://b.com/x",), (None,)], "url STRING")
    assert {r.verdict for r in url_filter.judge_urls(table, []).collect()} == {"allow"}
    assert url_filter.judge_urls(table.where(F.lit(False)), queries.SITE_RULES).count() == 0
