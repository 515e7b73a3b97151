"""Resampling against a plain version that hashes every feature by itself."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from corpus_rows import make_docs
from claimcast.llm.resampling import resample


def features(text, order):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[i : i + k]) for k in range(1, order + 1) for i in range(len(words) - k + 1)]
    return len(words), runs


def brute(docs, target, order, buckets, percent):
    def bucket(feature):
        return crc32(feature.encode()) % buckets

    held = Counter(bucket(f) for _, t in docs for f in features(t, order)[1])
    wanted = Counter(bucket(f) for t in target for f in features(t, order)[1])
    s_all, t_all = sum(held.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((held[b] + 1) * (t_all + buckets)))) for b in range(buckets)]
    rows = []
    for doc, text in docs:
        n_words, found = features(text, order)
        weight = math.floor(sum(gain[bucket(f)] for f in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        rows.append((doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


@pytest.mark.parametrize("order,head", [(1, 3), (2, 3), (2, 50_000)])
def test_matches_plain_version(spark, make_docs, monkeypatch, order, head):
    monkeypatch.setattr("claimcast.llm.resampling.HEAD", head)
    rng = random.Random(order)
    words = ["The", "über", "ÜBER", "don't", "x1", "日本", "river", "a_b", "stone", "light"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(200)]
    docs += [(900, None), (901, ""), (902, "!?"), (903, "river " * 4000), (904, "y" * 100_000)]
    target = ["river stone the light", None, "", "x1 x1"]
    got = resample(
        make_docs(docs), spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string"), 30, order, 50
    )
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[0]) == brute(docs, target, order, 50, 30)


def test_repeated_rows_and_empty_tables(make_docs):
    text = "one two " * 20
    docs = make_docs([(1, text), (1, text), (None, text)])
    got = resample(docs, make_docs([]), percent=100).collect()
    assert len(got) == 3 and sorted(r.rank for r in got) == [1, 2, 3]
    assert len({r.score for r in got if r.doc_id == 1}) == 1
    assert resample(make_docs([]), docs).count() == 0
