"""Nearest vectors against scoring every pair with whole numbers."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from claimcast.llm.search import nearest

SCHEMA = "vec_id long, embedding array<float>, rank int"


def brute(rows, k):
    vectors = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            vectors[i] = [math.floor(256 * x) for x in v]
    out = set()
    for q in (i for i in vectors if i % 5 == 0):
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        out |= {(q, r, i, max(-(2**63), min(2**63 - 1, -s))) for r, (s, i) in enumerate(scored[:k], 1)}
    return out


def check(spark, rows, k=5):
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    got = [tuple(r) for r in nearest(table, F.col("vec_id") % 5 == 0, k).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(rows, k)


def test_matches_brute_force_with_ties_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(4)]) for i in range(400)]
    rows += [(1000 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(150)]
    rows += [(None, [1.0] * 4), (2000, None), (2005, [1.0, None, 1.0, 1.0]), (2010, [math.nan] * 4), (2015, [math.inf] * 4), (2020, [1.0, 2.0]), (2025, []), (5, rows[5][1])]
    check(spark, rows)


def test_few_rows_and_large_components(spark):
    check(spark, [(0, [1.0, 2.0]), (1, [3.0, -1.0]), (5, [0.1, 0.2])])
    check(spark, [(i, [float(2**20 + i), 3.0]) for i in range(0, 40)])
    check(spark, [])
