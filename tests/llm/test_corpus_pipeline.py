"""The corpus pipeline from documents to tokens."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from claimcast.llm.common import stored
from claimcast.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_stage_takes_effect(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    docs = read_table(spark, folder, "documents")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
        if stage is corpus_pipeline.without_copies:
            assert docs.select(F.lower("text")).distinct().count() <= counts[-1]
            assert docs.select("text").distinct().count() == counts[-1]
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0.5 * counts[0]
    tokens = stored(corpus_pipeline.STAGES[-1][1](spark, docs, folder), "stage")
    assert tokens.count() == counts[-1] and corpus_pipeline.run(spark, folder).count() == counts[-1]


def test_empty_documents(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "odd"), "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, os.path.join(data_root, "odd")).count() == 0
