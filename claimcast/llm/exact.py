"""Exact duplicate texts, found by sorting the corpus by content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcast.llm.common import lower_ascii, salt, stored
from claimcast.session import num_buckets
from claimcast.sources.tables import read_table

# Characters of a text that the splitters of the content sort look at.
START = 32


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (id of the row that
    stays: the ``smallest`` or ``largest`` of its group), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.

    The normalised texts are range-partitioned by sampled splitters and sorted,
    which puts equal texts next to each other; the window compares neighbours in
    full.  Splitters hold the start of a text and a hash of the rest, so the sample
    stays small however long texts are.  A last sort key spreads the copies of one text
    over sub-groups, so a text held by a third of all rows is still dealt over many
    tasks; sub-groups are joined up through one small row each.

    A null text counts as empty and equals other empty texts.  A null id sorts
    before all others.  Of rows that repeat both id and text one stays.  An empty
    table gives an empty result.  Further columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")

    def first(col: str) -> Column:
        return F.col(col).asc_nulls_first() if keep == "smallest" else F.col(col).desc_nulls_last()

    rows = docs.select(
        F.col(id_col).alias("doc_id"), lower_ascii(F.col(text_col)).alias("norm")
    )
    rows = rows.withColumns(
        {"start": F.substring("norm", 1, START), "rest": F.xxhash64("norm"), "salt": salt(F.col("doc_id"))}
    )
    parts = num_buckets(docs.sparkSession)
    splitters = ["start", "rest", "salt"]
    together = Window.partitionBy(*splitters, "norm")
    ordered = together.orderBy(first("doc_id"))
    runs = stored(
        rows.repartitionByRange(parts, *splitters)
        .withColumns({"place": F.row_number().over(ordered), "rows": F.count(F.lit(1)).over(together)})
        .select("doc_id", F.sha2("norm", 256).alias("text_sha256"), "salt", "place", "rows"),
        "exact-runs",
    )
    # One row per sub-group: at most one per salt and text.
    heads = runs.filter("place = 1")
    text = Window.partitionBy("text_sha256")
    best = text.orderBy(first("doc_id"), "salt")
    totals = heads.select(
        "text_sha256",
        "salt",
        F.first("doc_id").over(best).alias("keep_id"),
        F.first("salt").over(best).alias("keep_salt"),
        F.sum("rows").over(text).alias("group_size"),
    )
    return runs.join(totals, ["text_sha256", "salt"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        ((F.col("place") == 1) & (F.col("salt") == F.col("keep_salt"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` (columns ``doc_id`` and ``text`` among them) with one row per text.

    Nulls, ties, repeated rows and empty tables are treated as in ``exact_duplicates``; all
    columns pass through.
    """

    def key(text_sha256: Column) -> Column:
        # One column for text and id, so that repeated rows lie together after the join.
        return F.concat_ws(":", text_sha256, F.col("doc_id").cast("string")).alias("key")

    found = exact_duplicates(docs, keep=keep).filter("kept").select(key(F.col("text_sha256")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key(F.sha2(lower_ascii(F.col("text")), 256)))
    return rows.join(found, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts; the largest id of a group stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")
