"""Exact nearest vectors by inner product."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcast.session import num_buckets, ship_package
from claimcast.sources.tables import read_table

# Vectors of a candidate tile and of a query tile.
TILE, QUERIES = 4096, 1024
# Lists merged into one at each level of the merge tree.
FAN = 8
SCALE = 256


def _tiles(vectors: DataFrame, size: int) -> DataFrame:
    """Pack vectors into matrices of up to ``size`` rows, one matrix per row and dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, width = batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy()
            values, ends = batch.column(1).flatten().to_numpy(), np.cumsum(width)
            for n in np.unique(width):
                rows = np.flatnonzero(width == n)
                rows = rows[np.argsort(ids[rows], kind="stable")]
                for low in range(0, len(rows), size):
                    part = rows[low : low + size]
                    matrix = values[(ends[part] - n)[:, None] + np.arange(n)]
                    yield pa.RecordBatch.from_pylist(
                        [{"width": int(n), "ids": ids[part].tobytes(), "matrix": matrix.tobytes()}],
                        schema=pa.schema([("width", pa.int32()), ("ids", pa.binary()), ("matrix", pa.binary())]),
                    )

    return vectors.mapInArrow(run, "width int, ids binary, matrix binary")


def best_of_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, candidate id and score of the ``k`` best candidates of each query.

    ``ids`` ascend, so of equal scores the first found has the smallest id.  Products
    whose sums could exceed 2**53 are worked out in whole numbers instead of floats
    and held to the range of a long.
    """
    limit = max(1, queries.shape[1]) * np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0)
    if limit < 2**53:
        scores = queries @ vectors.T
    else:
        whole = np.frompyfunc(int, 1, 1)
        scores = np.clip(whole(queries) @ whole(vectors).T, -(2**63), 2**63 - 1)
    free = query_ids[:, None] != ids
    lowest = scores.min(initial=0) - 1
    scores = np.where(free, scores, lowest)
    found = []
    every = np.arange(len(query_ids))
    for _ in range(min(k, len(ids))):
        best = scores.argmax(axis=1)
        ok = free[every, best]
        found.append((query_ids[ok], ids[best[ok]], scores[every, best][ok].astype(np.int64)))
        scores[every, best], free[every, best] = lowest, False
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query`` selects.

    Components count as floor(256 x).  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id, and a row is no result of
    its own query.  With fewer than ``k`` other rows all are returned.

    Candidate tiles are dealt over shards, each of which also gets every query tile.
    A task multiplies tile by tile and keeps the best ``k`` of each; the lists of a
    query are then merged level by level, so no task sees more than a few of them.

    Rows with a null id, or a vector that is null or holds null or non-finite
    components, take no part.  Of rows that repeat an id the greatest vector counts.
    Vectors of different length are not compared.  Further columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.filter(F.col(id_col).isNotNull() & finite)
        .select(
            F.col(id_col).cast("long").alias("id"),
            F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asked"),
        )
        .groupBy("id")
        .agg(F.max("vector").alias("vector"), F.max("asked").alias("asked"))
    )
    shards = num_buckets(spark)
    sides = [
        _tiles(rows.select("id", "vector"), TILE).withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards))),
        _tiles(rows.filter("asked").select("id", "vector"), QUERIES)
        .select("width", F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))),
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, width, *tiles in zip(*batch.columns):
                n = width.as_py()
                ids, matrix, query_ids, queries = (np.frombuffer(t.as_buffer(), np.int64 if i % 2 == 0 else np.float64) for i, t in enumerate(tiles))
                found = best_of_tile(query_ids, queries.reshape(len(query_ids), n), ids, matrix.reshape(len(ids), n), k)
                node = np.full(len(found[0]), shard.as_py())
                yield pa.RecordBatch.from_arrays([*map(pa.array, found), pa.array(node)], names=["query_id", "vec_id", "score", "node"])

    pairs = sides[0].join(sides[1], ["shard", "width"]).select("shard", "width", "ids", "matrix", "query_ids", "queries")
    best = pairs.mapInArrow(run, "query_id long, vec_id long, score long, node long")
    while shards:
        shards = shards // FAN
        best = best.withColumn("node", F.floor(F.col("node") / FAN))
        order = Window.partitionBy("query_id", "node").orderBy(F.desc("score"), "vec_id")
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
