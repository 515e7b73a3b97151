"""The range-partitioned order helpers against brute-force answers, on skewed
keys (one group holding a third of the rows) and several bucket counts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimcast.operators.metrics import exact_auc
from claimcast.operators.ordered import global_row_number, next_in_group, running_totals


def skewed_rows(n=600, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = 0 if i % 3 == 0 else rng.randint(1, 40)
        value = rng.choice([None, *range(20)]) if i % 17 == 0 else rng.randint(0, 50)
        rows.append((i, group, value, rng.randint(0, 1)))
    return rows


@pytest.mark.parametrize("buckets", [1, 4, 13])
def test_global_row_number(spark, buckets):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "id long, g long, v long, label int")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = {r["id"]: r["rn"] for r in global_row_number(df, order, "rn", buckets).collect()}
    key = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(key)}


def test_next_in_group(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "id long, g long, v long, label int")
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    got = {r["id"]: r["nxt"] for r in next_in_group(df, ["g"], order, "id", "nxt").collect()}
    expected = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2] is None, r[2] or 0, r[0]))
        for a, b in zip(members, members[1:] + [None]):
            expected[a[0]] = b[0] if b else None
    assert got == expected


@pytest.mark.parametrize("buckets", [1, 6])
def test_running_totals_and_auc(spark, buckets):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "id long, g long, v long, label int").filter(F.col("v").isNotNull())
    got = {r["id"]: r["label_before"] for r in running_totals(df, ["g"], [F.col("v"), F.col("id")], ["label"],
                                                                 buckets=buckets).collect()}
    kept = [r for r in rows if r[2] is not None]
    for r in kept:
        before = sum(o[3] for o in kept if o[1] == r[1] and (o[2], o[0]) < (r[2], r[0]))
        assert got[r[0]] == before
    auc = {r["g"]: r["auc"] for r in exact_auc(df, "label", "v", ["g"]).collect()}
    for g in {r[1] for r in kept}:
        pos = [r[2] for r in kept if r[1] == g and r[3] == 1]
        neg = [r[2] for r in kept if r[1] == g and r[3] == 0]
        if pos and neg:
            wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
            assert auc[g] == pytest.approx(wins / (len(pos) * len(neg)))
        else:
            assert auc[g] is None


def test_running_totals_keep_null_groups(spark):
    df = spark.createDataFrame([(None, i, 1) for i in range(6)] + [("a", i, 1) for i in range(3)], "g string, i int, n int")
    got = sorted((r.g or "", r.i, r.n_before) for r in running_totals(df, ["g"], ["i"], ["n"], buckets=3).collect())
    assert got == [("", i, i) for i in range(6)] + [("a", i, i) for i in range(3)]
