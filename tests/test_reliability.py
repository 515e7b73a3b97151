"""Reliability, overlap, matching and span jobs against brute force and hand-worked figures."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from claimcast.plans.common import load_current_claims
from claimcast.plans.reliability import component_failure_sets, survival_curve
from claimcast.plans.service import overlapping_pairs
from claimcast.plans.spans import dealer_vehicles_by_span, save_month_summaries, vehicles_in_span


def test_failure_sets_match_counting_all_subsets(spark, sf01):
    claims = load_current_claims(spark, sf01).select("vehicle_id", F.year("claim_date"), "component_id").dropna().collect()
    baskets = defaultdict(set)
    for vehicle, year, component in claims:
        baskets[vehicle, year].add(component)
    total, counts = len(baskets), Counter()
    for items in baskets.values():
        for size in range(1, len(items) + 1):
            counts.update(itertools.combinations(sorted(items), size))
    expected = {"+".join(s): n for s, n in counts.items() if len(s) > 1 and n >= 2 and n * 10_000 >= total}
    got = component_failure_sets(spark, sf01).collect()
    assert expected and {r.component_set: r.baskets for r in got} == expected
    for r in got:
        items = r.component_set.split("+")
        chance = 1.0
        for item in items:
            chance *= counts[item,] / total
        assert r.components == len(items) and r.support == r.baskets / total
        assert r.lift == pytest.approx(r.support / chance)


def test_survival_by_hand(spark):
    times = [("a", 5, True), ("a", 10, True), ("a", 7, False), (None, 3, False), ("b", 0, True), ("b", 0, False)]
    got = survival_curve(spark.createDataFrame(times, "subsystem string, day int, failed boolean"), "subsystem").collect()
    assert sorted(map(tuple, got)) == [("a", 5, 3, 1, pytest.approx(2 / 3)), ("a", 10, 1, 1, 0.0), ("b", 0, 2, 1, 0.5)]


def test_overlaps_match_comparing_all_pairs(spark):
    rng = random.Random(6)
    repairs = [(i, rng.choice([1, 1, 1, 2, 3]), rng.choice("abc"), rng.randint(-20, 400), rng.choice([1, 1, 2, 5, 33, 64, 700])) for i in range(250)]
    repairs.append((999, 1, "z", 100, 10**9))
    expected = []
    for a, b in itertools.permutations(repairs, 2):
        if a[1] == b[1] and a[2] != b[2] and (a[3], a[0]) < (b[3], b[0]) and b[3] < a[3] + a[4]:
            expected.append((a[0], b[0], b[3], min(a[3] + a[4], b[3] + b[4]) - b[3]))
    rows = spark.createDataFrame(repairs, "claim_id long, vehicle_id long, dealer_id string, start long, length long")
    got = overlapping_pairs(rows).select("claim_id", "other_claim_id", F.unix_date("overlap_start"), "overlap_days").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_spans_of_months_from_saved_summaries(spark, sf01):
    claims = load_current_claims(spark, sf01).dropna(subset=["vehicle_id", "claim_date"])
    served = defaultdict(list)
    for dealer, vehicle, month in claims.select("dealer_id", "vehicle_id", F.date_format("claim_date", "yyyyMM")).collect():
        served[dealer].append((int(month[:4]) * 12 + int(month[4:]) - 1, vehicle))
    got = dealer_vehicles_by_span(spark, sf01).collect()
    assert len(got) == sum(max(rows)[0] - min(rows)[0] + 1 for rows in served.values())
    for r in got:
        end = r.month.year * 12 + r.month.month - 1
        span = [v for m, v in served[r.dealer_id] if end - 11 <= m <= end]
        assert r.claims == len(span)
        assert abs(r.vehicles_estimate - len(set(span))) <= max(1, 0.05 * len(set(span)))
    saved = spark.read.parquet(save_month_summaries(claims))
    whole = vehicles_in_span(saved, dt.date(2020, 1, 1), dt.date(2025, 1, 1)).collect()
    assert {r.dealer_id: r.claims for r in whole} == {d: len(rows) for d, rows in served.items()}
