"""Fingerprints and near-duplicate groups against brute force."""

from __future__ import annotations

import random

import pytest
import xxhash

from corpus_rows import make_docs
from claimcast.llm.components import connected_components
from claimcast.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_links


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    votes = [xxhash.xxh64(r, seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


def groups_of(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_fingerprint_by_definition():
    rng = random.Random(5)
    texts = [None, "", " \t", "One", "one two", "É x\x0by z", "a b c " * 50]
    texts += [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 60))) for _ in range(50)]
    for text in texts:
        assert fingerprint(text and text.encode()) % (1 << 64) == slow_fingerprint(text)


@pytest.mark.parametrize("crowd", [0, 3, 64])
def test_links_connect_all_within_two_bits(spark, crowd):
    rng = random.Random(7)
    values = {0, -1}
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(12):
            base ^= (1 << rng.randrange(64)) ^ (rng.random() < 0.6 and 1 << rng.randrange(64))
            values.add(base - (1 << 64) if base >> 63 else base)
    # Fingerprints that share a half but are mostly far apart in the other.
    values |= {(77 << 32) + rng.getrandbits(9) for _ in range(60)} | {(rng.getrandbits(8) << 32) + 5 for _ in range(60)}
    table = spark.createDataFrame([(v,) for v in values], "bits long")
    got = {v: v for v in values} | {r.node: r.component for r in connected_components(near_links(table, crowd)).collect()}
    expected = groups_of(sorted(values), lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2)
    assert got == expected


def test_groups_of_documents(make_docs):
    rng = random.Random(3)
    long = [rng.choice(["red", "green", "blue", "black"]) + str(rng.randrange(50)) for _ in range(3000)]
    near = list(long)
    near[1500] = "changed"
    rows = [(5, " ".join(long)), (3, " ".join(near)), (9, None), (8, " "), (7, "a b c"), (6, "A b C"), (6, "A b C"), (None, "q r s")]
    docs = make_docs(rows)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    bits = {r.doc_id: int(r.fingerprint, 16) for r in got}
    assert all(bits[i] == slow_fingerprint(t) for i, t in rows)
    ids = sorted(i for i in bits if i is not None)
    expected = groups_of(ids, lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in got} == expected | {None: None}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in ids if expected[i] == i} | {None}
    assert near_duplicates(make_docs([])).count() == 0


@pytest.mark.parametrize("length", [1, 2, 40])
def test_paths_become_one_component(spark, length):
    edges = spark.createDataFrame([(i, i + 1) for i in range(length)] + [(90, 90), (95, 91)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(length + 1)} | {91: 91, 95: 91}
