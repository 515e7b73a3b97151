"""URL filtering against replaying the list for each capture."""

from __future__ import annotations

import datetime as dt
import random
from urllib.parse import urlsplit

from claimcast.llm.urls import filter_urls

CAPTURES = "page_id long, url string, fetched_at timestamp, category string"
ENTRIES = "pattern string, action string, category string, listed_on timestamp"
START = dt.datetime(2024, 1, 1, 13)


def brute(url, when, log):
    if url is None or when is None or "://" not in url:
        return None
    parts = urlsplit(url)
    host = (parts.hostname or "").rstrip(".")
    path = [p for p in parts.path.split("/") if p]
    best = None
    for pattern in {p for p, *_ in log if p}:
        name, *rest = pattern.rstrip("/").split("/")
        name = name.lower()
        covers = host == name and path[: len(rest)] == rest if rest else host == name or host.endswith("." + name)
        past = [(d, a == "add", c) for p, a, c, d in log if p == pattern and d and d <= when]
        if covers and past:
            day = max(p[0] for p in past)
            added = sorted(c for d, a, c in past if d == day and a)
            if added:
                best = max(best or (0,), (len(pattern), pattern, added[0]))
    return best and best[1:]


def test_matches_replaying_the_list(spark):
    rng = random.Random(8)
    hosts = ["a.example.com", "b.a.example.com", "example.com", "other.org", "xexample.com"]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/x', '/X', '/X/y', '/x/Y', '/x/y?z=/q', '/x/y/z#f', '/xy', ':80/x'])}" for _ in range(300)]
    urls += [None, "", "no url", "http://", "http://user@Other.ORG./x", "http://a.example.com" + "/x" * 5000]
    captures = [(i, u, START + dt.timedelta(hours=rng.randrange(960)), "own") for i, u in enumerate(urls)]
    captures += [(999, "http://other.org/x", None, "own"), captures[0]]
    patterns = ["example.com", "a.example.com", "other.org/x", "a.example.com/x/y", "b.a.example.com", "example.com/X", "other.org/x/Y"]
    log = [(rng.choice(patterns), rng.choice(["add", "add", "remove"]), rng.choice(["spam", "adult"]), START + dt.timedelta(hours=rng.randrange(960))) for _ in range(40)]
    log += [(None, "add", "spam", START - dt.timedelta(hours=13)), ("other.org", "add", "spam", None), ("other.org", None, "spam", START - dt.timedelta(hours=13))]
    got = filter_urls(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(log, ENTRIES)).collect()
    assert len(got) == len(captures) and sum(r.blocked for r in got) > 50
    for r in got:
        expected = brute(r.url, r.fetched_at, log)
        assert (r.blocked, r.pattern, r.category) == (expected is not None, *(expected or (None, None)))


def test_case_counts_in_paths_only(spark):
    urls = ["http://example.com/Spam/x", "http://EXAMPLE.com/Spam", "http://example.com/spam/x", "http://example.com/"]
    captures = spark.createDataFrame([(i, u, START, None) for i, u in enumerate(urls)], CAPTURES)
    log = spark.createDataFrame([("Example.COM/Spam/", "add", "spam", START - dt.timedelta(hours=13))], ENTRIES)
    got = sorted(filter_urls(captures, log).collect())
    assert [r.pattern for r in got] == ["example.com/Spam", "example.com/Spam", None, None]


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], ENTRIES), spark.createDataFrame([(1, "http://a.b/", START, None)], CAPTURES)
    assert [r.blocked for r in filter_urls(some, none).collect()] == [False]
    assert filter_urls(some.limit(0), none).count() == 0


def test_only_entries_listed_before_the_fetch_count(spark):
    """Entries dated later on the day of the fetch, and columns named like helpers."""
    day = dt.datetime(2024, 3, 1)
    captures = spark.createDataFrame(
        [(hour, "http://a.b/", day.replace(hour=hour), "own") for hour in (9, 15, 18)], "page_id long, _url string, at timestamp, url string"
    )
    log = [("a.b", "add", "spam", day.replace(hour=15)), ("a.b", "remove", None, day.replace(hour=17))]
    got = sorted(filter_urls(captures, spark.createDataFrame(log, ENTRIES), "_url", "at").collect())
    assert [(r.page_id, r._url, r.url, r.blocked) for r in got] == [(h, "http://a.b/", "own", h == 15) for h in (9, 15, 18)]
