"""Near-duplicate texts by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcast.llm.common import stored
from claimcast.llm.components import connected_components
from claimcast.session import ship_package
from claimcast.sources.tables import read_table

BITS = 64
HALF = 1 << 32
# Where more fingerprints than this share a half, they are looked up by complete values.
CROWD = 64


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text, as a signed integer.

    A-Z are lowered and words end at ASCII white space.  Each run of ``shingle``
    words, repeats included, votes with its XXH64 (seed 42); a bit is set when over
    half the votes set it.  A text with fewer words votes as one run, and one
    without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        runs = [b" ".join(words)]
    else:
        runs = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digest = xxhash.xxh64_intdigest
    votes = np.array([digest(run, 42) for run in runs], dtype="<u8")
    counts = np.unpackbits(votes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(votes)).view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a long) of every row of ``docs``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(bits, pa.int64())], names=["doc_id", "bits"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def _halves(distinct: DataFrame) -> DataFrame:
    """Every fingerprint with the key of its lower and of its upper half."""
    lower = F.col("bits").bitwiseAND(HALF - 1)
    upper = F.shiftrightunsigned("bits", 32).bitwiseOR(F.lit(HALF))
    return distinct.select("bits", F.explode(F.array(lower, upper)).alias("half"))


def _flipped(column: str, width: int) -> Column:
    """The value itself and every value that differs from it in one of its first bits."""
    flips = [0, *(1 << i for i in range(width))]
    signed = [f - (1 << BITS) if f >> (BITS - 1) else f for f in flips]
    return F.transform(F.array(*[F.lit(f).cast("long") for f in signed]), lambda f: f.bitwiseXOR(F.col(column)))


def _crowd_links(crowd: DataFrame) -> DataFrame:
    """Links among fingerprints of which very many share a half.

    Each is filed under every complete value one bit away.  Two are within two bits
    exactly if they share such a value, and at most 65 can share one.  Those that do
    are linked in a chain, which keeps them connected without listing all pairs.
    """
    filed = crowd.select("bits", F.explode(_flipped("bits", BITS)).alias("value"))
    found = Window.partitionBy("value").orderBy("bits")
    return filed.select(F.col("bits").alias("a"), F.lag("bits").over(found).alias("b")).filter("b is not null")


def near_links(distinct: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links that connect all fingerprints (``bits``, no value twice) at most two bits apart.

    Of two such fingerprints, at least one half differs by one bit or none.  So each is
    looked up, by each half and all values one bit from it, in a table of halves, and the
    complete distance of every match is verified.

    A half shared by more than ``crowd`` fingerprints is left out of the table.  They, and
    those with a half one bit away, are linked by complete values instead, so that no
    lookup returns more rows the more near copies there are.
    """
    halves = _halves(distinct)
    # Written out, so that its size is known when Spark picks the joins.
    shared = stored(halves.groupBy("half").count().filter(F.col("count") > crowd).select("half"), "fingerprints")
    around = shared.select(F.explode(_flipped("half", 32)).alias("half"))
    crowded = halves.join(around, "half", "left_semi").select("bits").distinct()

    table = halves.join(shared, "half", "left_anti")
    # Of two halves one bit apart, the one that lacks the bit looks up the other.
    ball = F.array_distinct(F.array("half", *[F.col("half").bitwiseOR(F.lit(1 << i)) for i in range(32)]))
    lookups = table.select(F.col("bits").alias("a"), F.explode(ball).alias("half"))
    matches = lookups.join(table.withColumnRenamed("bits", "b"), "half").select("a", "b").filter("a != b")
    links = matches.unionByName(_crowd_links(crowded))
    return links.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Group documents linked by fingerprints that differ in at most two bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links, its own included.

    Null and empty texts have fingerprint zero and are linked like others.  A null
    id is never chosen as ``component_id`` unless the group has no other.  Repeated
    rows each get their row.  An empty table gives an empty result.  Further
    columns are ignored.
    """
    rows = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("least")), "fingerprints")
    parts = connected_components(near_links(distinct.select("bits")))
    linked = distinct.join(parts, distinct["bits"] == parts["node"], "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component")
    )
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = linked.join(least, "component").select("bits", "component_id")
    return rows.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each near-duplicate group.

    Null and empty texts form one group.  A row without an id stays only if no other row
    of its group has one.  Rows that repeat the id of a document that stays, stay too.
    All columns are kept as they are, and an empty table stays empty.
    """
    stay = (
        near_duplicates(docs, shingle)
        .filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select(F.col("doc_id").alias("_id"))
    )
    return docs.join(stay, docs["doc_id"].eqNullSafe(stay["_id"]), "left_semi")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
