from __future__ import annotations

import random

from pyspark.sql import functions as F

from creditshare.llm.url_filters import filter_captures


def test_matches_brute_force(spark):
    rng = random.Random(13)
    domains = ["example.com", "a.example.com", "b.a.example.com", "com", "other.org", "Example.COM"]
    changes = [(rng.choice(domains), rng.randrange(50), rng.random() < 0.6) for _ in range(60)] + [(None, 3, True), ("example.com", None, True)]
    hosts = ["example.com", "a.example.com", "x.b.a.example.com", "notexample.com", "other.org", "OTHER.org.", "user:x@a.example.com:80"]
    captures = [(k, f"http://{rng.choice(hosts)}/p?q=//z", rng.randrange(-2, 55)) for k in range(400)]
    captures += [(400, None, 5), (401, "no url", 5), (402, "http://example.com", None), (403, "", 1), (403, "", 1)]
    table = filter_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at int").withColumn("domain", F.lit(1)),
        spark.createDataFrame(changes, "domain string, changed_at int, listed boolean"),
    )
    assert table.columns == ["page_id", "url", "fetched_at", "domain", "blocked", "blocked_by"]

    def active(domain, time):
        past = [(t, listed) for d, t, listed in changes if d and d.lower() == domain and t is not None and t <= time]
        return bool(past) and all(listed for t, listed in past if t == max(past)[0])

    rows = table.collect()
    assert len(rows) == len(captures)
    for r in rows:
        host = (r.url or "").partition("//")[2].split("/")[0].rpartition("@")[2].partition(":")[0].lower().rstrip(".")
        names = [".".join(host.split(".")[k:]) for k in range(host.count(".") + 1)] if host and r.fetched_at is not None else []
        assert r.blocked_by == next((n for n in names if active(n, r.fetched_at)), None), r
        assert r.blocked == (r.blocked_by is not None)


def test_clashing_columns_and_an_empty_table(spark):
    captures = spark.createDataFrame([(1, "http://a.org/", 5, "x", "y", "z")] * 2, "page_id long, url string, fetched_at int, _entries string, _host string, _at string")
    changes = spark.createDataFrame([("a.org", 1, True)], "domain string, changed_at int, listed boolean")
    assert [tuple(r) for r in filter_captures(captures, changes).collect()] == [(1, "http://a.org/", 5, "x", "y", "z", True, "a.org")] * 2
    assert filter_captures(captures.limit(0), changes).count() == 0
    assert [r.blocked for r in filter_captures(captures, changes.limit(0)).collect()] == [False] * 2
