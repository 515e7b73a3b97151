"""Look-ahead labels: does a vehicle claim again within a horizon?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.operators.ordered import next_in_group

LABEL_COL = "target_claim_next_3m"


def claim_order():
    """Order of a vehicle's claims: date ascending with nulls last, then claim id."""
    return [F.col("claim_date").asc_nulls_last(), F.col("claim_id").asc()]


def elapsed_days(start: str, end: str):
    """Whole 24-hour days from ``start`` to ``end`` (elapsed time floored)."""
    return F.timestamp_diff("DAY", F.col(start), F.col(end))


def add_next_claim(df: DataFrame, out_col: str = "next_claim_date") -> DataFrame:
    """Add the claim date of the vehicle's following claim.

    Claims of a null vehicle form no group and get null; they bypass the
    ordering step, so a large share of them costs nothing.  A vehicle has at most
    tens of claims, so one window keyed by the vehicle orders them all.
    """
    known = df.filter(F.col("vehicle_id").isNotNull())
    unknown = df.filter(F.col("vehicle_id").isNull()).withColumn(
        out_col, F.lit(None).cast("timestamp_ntz")
    )
    with_next = next_in_group(known, ["vehicle_id"], claim_order(), "claim_date", out_col)
    return with_next.unionByName(unknown)


def horizon_label(horizon_months: int = 3, next_col: str = "next_claim_date"):
    """1 when the next claim follows within 30 x ``horizon_months`` whole days, else 0."""
    days = elapsed_days("claim_date", next_col)
    return F.coalesce(days <= F.lit(30 * horizon_months), F.lit(False)).cast("int")


def add_claim_labels(df: DataFrame, horizon_months: int = 3, label_col: str = LABEL_COL) -> DataFrame:
    """Add ``next_claim_date`` and the horizon label to every claim."""
    return add_next_claim(df).withColumn(label_col, horizon_label(horizon_months))
