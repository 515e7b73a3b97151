"""What was known of a vehicle's earlier claims at the moment a new claim came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcast.sources.sinks import write_and_reload
from claimcast.sources.tables import read_claims


def claim_history(claims: DataFrame) -> DataFrame:
    """One row per claim with counts, cost and recency of its vehicle's earlier claims.

    A claim counts as it was first submitted.  Its history holds the other claims of the same
    vehicle with an earlier date, each in the version that was the latest one before that first
    submission; corrections that came later don't show.  Claims first submitted without a
    vehicle or a date are left out.  ``days_since_prior`` and ``prior_subsystem`` are null
    without history.

    Every version is valid from its submission until the next one, so a join within the vehicle
    picks the right versions without looking each claim up; a vehicle's claims stay few however
    large the table is.  The join and the counts share one shuffle by vehicle.
    """
    by_claim = Window.partitionBy("claim_id").orderBy("submitted_at")
    # Of exact repeats all but the last are replaced at once, so they are never valid.
    versions = claims.select(
        "claim_id", "vehicle_id", "claim_date", "component_id", "subsystem", "total_claim_cost_inr", "submitted_at",
        F.lead("submitted_at").over(by_claim).alias("replaced_at"),
        F.row_number().over(by_claim).alias("version"),
    ).dropna(subset=["vehicle_id", "claim_date"])
    new, old = versions.filter("version = 1").alias("new"), versions.alias("old")
    known = (
        (F.col("new.vehicle_id") == F.col("old.vehicle_id"))
        & (F.col("new.claim_id") != F.col("old.claim_id"))
        & (F.col("old.claim_date") < F.col("new.claim_date"))
        & (F.col("old.submitted_at") < F.col("new.submitted_at"))
        & (F.col("old.replaced_at").isNull() | (F.col("old.replaced_at") >= F.col("new.submitted_at")))
    )
    cost = F.col("old.total_claim_cost_inr")
    finite = cost.isNotNull() & ~F.isnan(cost) & (F.abs(cost) != float("inf"))
    recent = F.col("old.claim_date") >= F.col("new.claim_date") - F.expr("INTERVAL '365' DAY")
    last = F.max_by(
        F.struct("old.claim_date", "old.subsystem"),
        F.when(F.col("old.claim_id").isNotNull(), F.struct("old.claim_date", "old.claim_id")),
    )
    return (
        new.join(old, known, "left")
        .groupBy("new.vehicle_id", "new.claim_id", "new.claim_date")
        .agg(
            F.count("old.claim_id").alias("prior_claims"),
            F.count_if(F.col("old.component_id") == F.col("new.component_id")).alias("prior_same_component"),
            F.coalesce(F.sum(F.when(finite & recent, cost)), F.lit(0.0)).alias("prior_cost_365d"),
            last.alias("last"),
        )
        .select(
            "claim_id", "vehicle_id", "claim_date", "prior_claims", "prior_same_component", "prior_cost_365d",
            F.timestamp_diff("DAY", F.col("last.claim_date"), F.col("claim_date")).cast("int").alias("days_since_prior"),
            F.col("last.subsystem").alias("prior_subsystem"),
        )
    )


def claim_history_features(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """History features of every claim for the risk model; writes and returns the feature table."""
    return write_and_reload(claim_history(read_claims(spark, data_dir)), output_path or "claim_history", spark)


CLAIM_HISTORY_FEATURES_SQL = """
WITH w AS (SELECT DISTINCT claim_id, vehicle_id, claim_date, component_id, subsystem, total_claim_cost_inr, submitted_at
           FROM warranty_claims),
first AS (
  SELECT * FROM (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY submitted_at) = 1)
  WHERE vehicle_id IS NOT NULL AND claim_date IS NOT NULL),
other AS (
  SELECT DISTINCT f.claim_id AS new_id, o.claim_id
  FROM first f JOIN w o ON o.vehicle_id = f.vehicle_id AND o.claim_id <> f.claim_id),
seen AS (
  SELECT f.claim_id AS new_id, f.vehicle_id AS new_vehicle, f.claim_date AS new_date, f.component_id AS new_component, w.*
  FROM other JOIN first f ON f.claim_id = other.new_id
  JOIN w ON w.claim_id = other.claim_id AND w.submitted_at < f.submitted_at
  QUALIFY row_number() OVER (PARTITION BY f.claim_id, w.claim_id ORDER BY w.submitted_at DESC) = 1),
history AS (SELECT * FROM seen WHERE vehicle_id = new_vehicle AND claim_date < new_date),
latest AS (SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY claim_date DESC, claim_id DESC) = 1),
totals AS (
  SELECT new_id, count(*) AS n, count(*) FILTER (WHERE component_id = new_component) AS same,
    sum(total_claim_cost_inr) FILTER (WHERE isfinite(total_claim_cost_inr)
      AND epoch_us(new_date) - epoch_us(claim_date) <= 365 * 86400000000) AS cost
  FROM history GROUP BY new_id)
SELECT f.claim_id, f.vehicle_id, f.claim_date, coalesce(n, 0) AS prior_claims, coalesce(same, 0) AS prior_same_component,
  coalesce(cost, 0) AS prior_cost_365d,
  ((epoch_us(f.claim_date) - epoch_us(l.claim_date)) // 86400000000)::INT AS days_since_prior,
  l.subsystem AS prior_subsystem
FROM first f LEFT JOIN totals t ON t.new_id = f.claim_id LEFT JOIN latest l ON l.new_id = f.claim_id
"""
