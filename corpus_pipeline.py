"""From raw documents to token ids: reject bad documents, drop exact and near copies,
mix the sources to their target weights, encode.

Every stage takes the session, the documents its predecessor kept and the folder of the
other tables.  All stages but the last return the columns of the documents table.  An empty
table passes through every stage as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm.bpe import encode_texts
from claimcast.llm.common import stored
from claimcast.llm.exact import drop_exact_duplicates
from claimcast.llm.mixing import take_mix
from claimcast.llm.quality import classify
from claimcast.llm.simhash import drop_near_duplicates
from claimcast.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    A null text is judged as an empty one, and a null source or language as a site of its
    own.  Repeated rows are judged alike.
    """
    labels = read_table(spark, data_dir, "labels")
    return classify(docs, labels, F.col("source"), F.col("lang")).filter("good").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of equal texts, that of the largest id.

    Null and empty texts are equal.  Of repeated rows one stays.
    """
    return drop_exact_duplicates(docs, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, that of the smallest id.

    Null and empty texts are near-duplicates of each other.
    """
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them.

    Documents without a source count as one source.  Null and empty texts have no words to
    take.  Ties are drawn by a seeded hash, so that reruns agree.
    """
    return take_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, repeats included; null and empty texts have none."""
    return encode_texts(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_copies),
    ("SimHash near-dedup", without_near_copies),
    ("source mix", mixed),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the documents below ``data_dir`` that pass all stages."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
