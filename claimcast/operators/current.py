"""Reduce versioned rows to the current row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    tie_breakers: Sequence[str] = (),
    versions_col: str | None = None,
) -> DataFrame:
    """Keep, per ``keys``, the row with the greatest ``version_col``.

    Ties on the version are broken by the greatest ``tie_breakers``; rows that
    are still tied must be identical copies, so which one survives does not
    matter.  The ``row_number() = 1`` filter is planned as a group limit that
    already keeps one row per key on the map side, so repeated submissions of
    a hot key are reduced before the shuffle.  ``versions_col`` optionally
    counts the distinct versions seen per key.
    """
    if versions_col is None:
        order = [F.col(version_col).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in tie_breakers]]
        w = Window.partitionBy(*keys).orderBy(*order)
        ranked = df.withColumn("_version_rank", F.row_number().over(w))
        return ranked.filter(F.col("_version_rank") == 1).drop("_version_rank")
    # One aggregate: the latest row and the set of versions seen, both with
    # map-side partial results, so a single shuffle serves both.
    others = [c for c in df.columns if c not in keys]
    rank_key = F.struct(
        F.col(version_col).isNotNull(), F.col(version_col), *[F.col(c) for c in tie_breakers]
    )
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), rank_key).alias("_row"),
        F.size(F.collect_set(version_col)).cast("long").alias(versions_col),
    )
    return latest.select(*keys, "_row.*", versions_col)


def current_claims(claims: DataFrame) -> DataFrame:
    """One row per claim_id: the submission with the latest ``submitted_at``."""
    return latest_per_key(claims, ["claim_id"], "submitted_at")
