"""Exact duplicates against grouping the texts in memory."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from corpus_rows import make_docs
from claimcast.llm.exact import drop_exact_duplicates, exact_duplicates

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

ROWS = [
    (1, "Same text"), (2, "same TEXT"), (3, "other"), (4, None), (5, ""), (6, "É"), (7, "é"),
    (8, "É X"), (9, "É x"), (10, "x" * 200_000), (11, "X" * 200_000), (12, "same text "),
    *[(i, "copied line") for i in range(100, 400)],
]


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_groups_match_brute_force(make_docs, keep, choose):
    groups = defaultdict(list)
    for i, text in ROWS:
        low = (text or "").translate(str.maketrans(UPPER, UPPER.lower()))
        groups[sha256(low.encode()).hexdigest()].append(i)
    expected = {(i, choose(g), len(g), i == choose(g), h) for h, g in groups.items() for i in g}
    got = exact_duplicates(make_docs(ROWS), keep=keep).collect()
    assert len(got) == len(ROWS) and {tuple(r) for r in got} == expected


def test_one_row_stays_of_repeated_rows_and_null_ids(make_docs):
    docs = make_docs([(1, "a"), (1, "a"), (None, "b"), (None, "b"), (None, "c"), (2, "C")])
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text.lower() for r in kept.collect())) == ["a", "b", "c"]
    assert exact_duplicates(docs).filter("kept").count() == 3


def test_empty_table_and_clashing_columns(spark, make_docs):
    assert exact_duplicates(make_docs([])).count() == 0
    extra = spark.createDataFrame(
        [(1, "a", "x", 5), (2, "A", "y", 6)], "doc_id long, text string, norm string, salt int"
    )
    assert {r.keep_id for r in exact_duplicates(extra).collect()} == {1}
    assert drop_exact_duplicates(extra).columns == extra.columns


def test_extra_columns_pass_through(make_docs):
    docs = make_docs([(1, "One"), (2, "one"), (3, None)]).withColumns({c: F.lit("own") for c in ("_key", "key", "row")})
    got = drop_exact_duplicates(docs, keep="largest").collect()
    assert sorted((r.doc_id, r._key, r.key, r.row) for r in got) == [(2, "own", "own", "own"), (3, "own", "own", "own")]
