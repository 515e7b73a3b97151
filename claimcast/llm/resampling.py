"""Drawing the documents that look most like a target corpus.

Every run of words is a feature and falls into one of a fixed number of buckets by its
checksum.  How much more often the target fills a bucket than the corpus does is the
bucket's gain; documents are drawn by their mean gain plus seeded noise.

Text is mostly frequent words.  Their checksum states, and the buckets of frequent pairs,
are worked out once and broadcast; all other features are summed up where they occur,
pairs from the state of their first word.  The results don't depend on which words are
in the tables.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm.common import stored
from claimcast.operators.ordered import global_row_number
from claimcast.session import ship_package
from claimcast.sources.tables import read_table

BUCKETS = 10_000
# Entries in each of the two tables of frequent features, and the most bytes of one.
HEAD = 50_000
HEAD_BYTES = 64
# Texts with fewer words are never drawn.
MIN_WORDS = 20
SEED = 2024
# ASCII letters in lower case, digits, and every byte of other characters; the rest parts words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def _bytes() -> Column:
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def _frequent(texts: DataFrame, length: int) -> list[bytes]:
    """The most frequent runs of ``length`` words, from the most frequent of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                words = _words(text.as_py())
                seen.update(words if length == 1 else map(b" ".join, zip(words, words[1:])))
                if len(seen) > 20 * HEAD:
                    seen = Counter(dict(seen.most_common(HEAD)))
        top = [(f, n) for f, n in seen.most_common(HEAD) if len(f) <= HEAD_BYTES]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f for f, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], names=["feature", "n"]
        )

    counts = texts.mapInArrow(run, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    return counts.orderBy(F.desc("n"), "feature").limit(HEAD).select("feature").toArrow()["feature"].to_pylist()


def _bucket_finder(texts: DataFrame, order: int, buckets: int) -> Callable[[list[bytes]], list[int]]:
    """A function that gives the buckets of all features of a list of words."""
    spark = texts.sparkSession
    head = spark.sparkContext.broadcast({w: crc32(w) for w in _frequent(texts, 1)})
    pairs = spark.sparkContext.broadcast({p: crc32(p) % buckets for p in _frequent(texts, 2)} if order == 2 else {})

    def find(words: list[bytes]) -> list[int]:
        known = head.value
        states = [known[w] if w in known else crc32(w) for w in words]
        found = [s % buckets for s in states]
        if order == 2:
            common = pairs.value
            for state, first, second in zip(states, words, words[1:]):
                bucket = common.get(first + b" " + second)
                found.append(crc32(b" " + second, state) % buckets if bucket is None else bucket)
        return found

    return find


def _bucket_totals(texts: DataFrame, find: Callable[[list[bytes]], list[int]], buckets: int) -> list[int]:
    """Features of all ``texts`` in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                totals += np.bincount(np.array(find(_words(text.as_py())), np.int64), minlength=buckets)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], names=["bucket", "n"])

    totals = [0] * buckets
    for bucket, n in texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths by which the log share of a bucket is higher in ``target``, both smoothed by one."""
    held, wanted = sum(corpus) + len(corpus), sum(target) + len(target)
    return [math.floor(1000 * math.log((t + 1) * held / ((s + 1) * wanted))) for s, t in zip(corpus, target)]


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, order: int = 1, buckets: int = BUCKETS, seed: int = SEED
) -> DataFrame:
    """Draw ``percent`` of the ``docs`` that have MIN_WORDS words by likeness to ``target``.

    Both tables have a ``text``; features are words, and with ``order`` 2 pairs of
    neighbours too.  Words are runs of ASCII letters and digits and of all other
    characters beyond ASCII; case counts only beyond ASCII.

    Returns one row per input row: ``doc_id``, ``n_features``, ``weight`` (the mean gain of
    its features, rounded down), ``score`` (weight plus noise that depends on seed and id
    alone) and ``rank`` by score, then id, or null if it isn't drawn.  Drawing the highest
    noisy scores samples without replacement, likelier documents more often.

    A null text is empty, with weight zero.  A null id comes first among equals.  Repeated
    rows are scored alike and drawn separately.  With an empty target every bucket's gain
    reflects the corpus alone; empty ``docs`` give an empty result.  Further columns are ignored.
    """
    if order not in (1, 2):
        raise ValueError("order must be 1 or 2")
    ship_package(docs.sparkSession)
    texts = docs.select(_bytes())
    find = _bucket_finder(texts, order, buckets)
    gains = bucket_gains(_bucket_totals(texts, find, buckets), _bucket_totals(target.select(_bytes()), find, buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = _words(text.as_py())
                found = find(words)
                rows.append((len(words), len(found), sum(map(gains.__getitem__, found)) // max(1, len(found))))
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _bytes())
    weighted = rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    scored = stored(weighted.withColumn("score", F.col("weight") + noise), "resampling")
    able = scored.filter(F.col("n_words") >= MIN_WORDS)
    wanted = percent * able.count() // 100
    ranked = global_row_number(able, [F.desc("score"), F.asc_nulls_first("doc_id")], "rank")
    rest = scored.filter(F.col("n_words") < MIN_WORDS).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, a tenth of them drawn by likeness to the benchmark's texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
