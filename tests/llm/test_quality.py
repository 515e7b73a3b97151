"""The classifier on held-out rows, shrinkage of sparse sites, and odd rows.  Texts are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from corpus_rows import make_docs
from claimcast.llm.quality import classify
from claimcast.sources.tables import read_table

LABELS = "doc_id long, quality int, toxic int"


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = classify(docs, labels.filter("doc_id % 3 != 0"), F.col("source"), F.col("lang"))
    assert scored.columns[:5] == docs.columns
    held = scored.join(labels.filter("doc_id % 3 = 0"), "doc_id").withColumn("clean", F.expr("quality = 1 and toxic = 0"))
    kept = {r["clean"]: r["kept"] for r in held.groupBy("clean").agg(F.avg(F.col("good").cast("int")).alias("kept")).collect()}
    assert kept[True] > 0.98 and kept[False] < 0.15


def test_sparse_sites_lean_on_the_corpus_and_odd_rows_pass(spark, make_docs):
    rows = [(i, "fine words here" if i % 4 else "junk !!! $$$", "mixed") for i in range(400)]
    rows += [(1000 + i, "junk !!! $$$", "bad") for i in range(200)] + [(2000, "junk !!! $$$", "new")]
    rows += [(None, None, None), (2001, "", "mixed"), (2001, "", "mixed"), (2002, "fine " * 50_000, None)]
    labels = spark.createDataFrame([(i, int("fine" in t), None) for i, t, _ in rows[:500]] + [(None, 1, 0), (5, None, 1)], LABELS)
    docs = make_docs(rows).withColumn("good", F.lit("other")).withColumn("distinct", F.lit(1))
    got = classify(docs, labels, F.col("source"), F.col("lang")).collect()
    assert len(got) == len(rows)
    site = {r.source: r.site_score for r in got}
    assert site["bad"] < site["new"] < site["mixed"]
    by_id = {r.doc_id: r.good for r in got}
    assert all(by_id[i] == bool(i % 4) for i in range(400))


def test_without_labels_all_documents_stay(spark, make_docs):
    docs, none = make_docs([(1, "a"), (2, None)]), spark.createDataFrame([], LABELS)
    assert [r.good for r in classify(docs, none, F.col("source"), F.col("lang")).collect()] == [True, True]
    assert classify(docs.limit(0), none, F.col("source"), F.col("lang")).count() == 0
