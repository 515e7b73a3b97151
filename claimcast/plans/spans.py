"""Distinct vehicles over any span of months, from one small saved summary per dealer and month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.plans.common import load_current_claims
from claimcast.sources.sinks import write_table

# 2**14 registers: a standard error of 0.8 %, at most 16 KB a summary.
PRECISION = 14
TRAILING_MONTHS = 12


def month_summaries(claims: DataFrame) -> DataFrame:
    """Claims and a mergeable sketch of the vehicles, per ``dealer_id`` and ``month``."""
    dated = claims.dropna(subset=["vehicle_id", "claim_date"])
    return dated.groupBy("dealer_id", F.trunc("claim_date", "month").alias("month")).agg(
        F.count("*").alias("claims"), F.hll_sketch_agg("vehicle_id", F.lit(PRECISION)).alias("vehicles")
    )


def save_month_summaries(claims: DataFrame, path: str = "dealer_months") -> str:
    """Write the summaries of ``claims``, one folder a month, and return where.

    A later month is saved by another call for its claims alone.
    """
    summaries = month_summaries(claims)
    return write_table(summaries.repartition("month"), path, claims.sparkSession, partition_by=["month"])


def _merged() -> list:
    return [F.sum("claims").alias("claims"), F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles_estimate")]


def vehicles_in_span(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Claims and distinct vehicles of each dealer in the months ``first`` to ``last``."""
    return summaries.filter(F.col("month").between(F.lit(first), F.lit(last))).groupBy("dealer_id").agg(*_merged())


def trailing_vehicles(summaries: DataFrame, months: int = TRAILING_MONTHS) -> DataFrame:
    """For every month from a dealer's first to its last, the span of ``months`` that ends there."""
    ends = summaries.groupBy("dealer_id").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    step = F.expr("interval 1 month")
    calendar = ends.select("dealer_id", F.explode(F.sequence("first", "last", step)).alias("month"))
    counted = summaries.select(
        "dealer_id", "claims", "vehicles", F.explode(F.sequence("month", F.add_months("month", months - 1), step)).alias("month")
    )
    spans = counted.groupBy("dealer_id", "month").agg(*_merged())
    # A span after a long break holds no claims.
    return calendar.join(spans, ["dealer_id", "month"], "left").na.fill(0, ["claims", "vehicles_estimate"])


def dealer_vehicles_by_span(spark: SparkSession, data_dir: str, path: str = "dealer_months") -> DataFrame:
    """Claims and distinct vehicles of each dealer over trailing years, from saved summaries."""
    saved = spark.read.parquet(save_month_summaries(load_current_claims(spark, data_dir), path))
    return trailing_vehicles(saved).select("dealer_id", "month", "claims", "vehicles_estimate")
