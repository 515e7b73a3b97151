"""Mixing: targets and routing against exhaustive checks, selections against their targets."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corpus_rows import make_docs
from claimcast.llm.mixing import cheapest_flow, mix, take_mix, targets


def test_targets_share_by_weight_up_to_the_ceiling():
    assert targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert targets([10, 100, 490], [1, 1, 1]) == [30, 285, 285]
    assert targets([], []) == [] and targets([0, 5], [1, 2]) == [0, 5]


def cost(capacity, given):
    return sum(max(0, given - capacity * k) for k in (1, 2))


def test_flow_is_cheapest_among_all():
    rng = random.Random(2)
    for _ in range(60):
        caps = [rng.randint(0, 4) for _ in range(3)]
        members = [[0], [0, 1], [1]]
        quotas = [rng.randint(0, 9), rng.randint(0, 9)]
        given = cheapest_flow(caps, members, quotas)
        options = []
        for a in range(3 * caps[0] + 1):
            for b0 in range(3 * caps[1] + 1):
                for b1 in range(3 * caps[1] - b0 + 1):
                    for c in range(3 * caps[2] + 1):
                        if a + b0 <= quotas[0] and b1 + c <= quotas[1]:
                            g = (a, b0 + b1, c)
                            options.append((-sum(g), sum(map(cost, caps, g))))
        assert min(options) == (-sum(given), sum(map(cost, caps, given)))


@pytest.fixture()
def rows():
    rng = random.Random(4)
    out = [(i, "w " * rng.randint(0, 60), rng.choice(["a"] * 6 + ["b", "c", "B", None])) for i in range(3000)]
    return out + [(3001, None, "a"), (3002, "", "d"), (None, "x y", "b")]


def test_sources_come_near_their_targets(make_docs, rows):
    docs = make_docs(rows)
    got = mix(docs, F.array("source")).collect()
    assert sorted(got, key=str) == sorted(mix(docs, F.array("source")).collect(), key=str)
    size, taken, goal = defaultdict(int), defaultdict(int), {}
    for r in got:
        size[r.pattern[0]] += r.size
        taken[r.pattern[0]] += r.taken
        goal[r.pattern[0]] = r.targets[0]
        assert r.taken <= 3 * r.size and r.source_sizes[0] >= r.size
    assert len(got) == len(rows)
    assert sum(size.values()) == sum(len(re.findall(r"\S+", t or "")) for _, t, _ in rows)
    names = ["B", "a", "b", "c", "d", None]
    assert [goal[n] for n in names] == targets([size[n] for n in names], [1, 2, 3, 1, 2, 3])
    assert all(abs(taken[n] - goal[n]) <= 60 for n in names)
    repeated = take_mix(docs)
    assert repeated.columns == docs.columns
    words = repeated.groupBy("source").agg(F.sum(F.regexp_count("text", F.lit("w|x|y")))).collect()
    assert {r[0]: r[1] for r in words} == {k: v for k, v in taken.items() if k != "d"}


def test_separate_sources_give_their_rounded_targets(make_docs, monkeypatch):
    monkeypatch.setattr("claimcast.llm.mixing.BROADCAST_ROWS", 5)
    sizes = [1, 1, 2, 900, 3, 40, 0, 7, 300, 5, 60, 2]
    docs = make_docs([(i, "w " * n, f"s{i:02}") for i, n in enumerate(sizes)])
    got = sorted(mix(docs, F.array("source")).collect())
    goal = targets(sizes, [1 + i % 3 for i in range(len(sizes))])
    assert [r.targets for r in got] == [[g] for g in goal]
    assert [r.given for r in got] == [round(g) for g in goal]
    assert [r.source_sizes for r in got] == [[n] for n in sizes]


def test_overlapping_sources_and_empty_table(spark, make_docs):
    docs = make_docs([(i, "one two", s) for i, s in enumerate(["a", "b", "a b", "a b", ""])])
    got = mix(docs, F.filter(F.split("source", " "), lambda s: s != "")).collect()
    assert sum(r.taken for r in got) > 0 and [r.taken for r in got if not r.pattern] == [0]
    assert mix(make_docs([]), F.array("source")).count() == 0 and take_mix(make_docs([])).count() == 0


def test_linked_sources_are_routed_like_all_at_once(make_docs):
    """Two groups of overlapping sources and single ones, against one flow over everything."""
    rng = random.Random(11)
    choices = ["a", "b", "a b", "b c", "x", "y z", "z", "solo"]
    rows = [(i, "w " * rng.randint(0, 30), rng.choice(choices)) for i in range(300)]
    got = mix(make_docs(rows), F.split("source", " ")).collect()
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += text.count("w")
    names = sorted({s for c in sizes for s in c.split()})
    patterns = sorted(sizes)
    members = [[names.index(s) for s in p.split()] for p in patterns]
    held = [sum(sizes[p] for p, m in zip(patterns, members) if i in m) for i in range(len(names))]
    goal = targets(held, [1 + i % 3 for i in range(len(names))])
    given = cheapest_flow([sizes[p] for p in patterns], members, [round(g) for g in goal])
    found = {" ".join(r.pattern): r.given for r in got}
    assert sum(found.values()) == sum(given)
    assert sum(cost(sizes[p], found[p]) for p in patterns) == sum(map(cost, [sizes[p] for p in patterns], given))
    assert {tuple(r.pattern): r.targets for r in got} == {tuple(p.split()): [goal[i] for i in m] for p, m in zip(patterns, members)}


def test_extra_columns_pass_through(make_docs):
    docs = make_docs([(1, "one two", "a"), (2, "three", "a")]).withColumns({c: F.lit("own") for c in ("draw", "_draw", "row", "passes")})
    got = take_mix(docs).collect()
    assert got and all(r.draw == r._draw == r.row == r.passes == "own" for r in got)
