"""Inputs shared by the named jobs, and the SQL text of the current-claims rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimcast.functions.cleaning import scrub_nonfinite
from claimcast.functions.features import add_derived_features
from claimcast.operators.current import current_claims
from claimcast.operators.labels import add_claim_labels
from claimcast.sources.tables import read_claims

# Current claims in SQL: per claim_id the submission with the latest submitted_at.
CURRENT_CLAIMS_SQL = """
cur AS (
  SELECT * FROM warranty_claims
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY submitted_at DESC) = 1
)"""

# Next claim date and 90-day label per current claim, in SQL.
LABELLED_SQL = """
lab AS (
  SELECT *,
    CASE WHEN next_claim_date IS NOT NULL
          AND date_sub('day', claim_date, next_claim_date) <= 90 THEN 1 ELSE 0 END
      AS target_claim_next_3m
  FROM (
    SELECT *,
      CASE WHEN vehicle_id IS NULL THEN NULL ELSE
        lead(claim_date) OVER (PARTITION BY vehicle_id
                               ORDER BY claim_date ASC NULLS LAST, claim_id) END
        AS next_claim_date
    FROM cur)
)"""


def load_current_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current claims read from ``data_dir``."""
    return current_claims(read_claims(spark, data_dir))


def training_rows(current: DataFrame, horizon_months: int = 3) -> DataFrame:
    """Enriched, labelled current claims with a vehicle and a claim date.

    Labels are computed over all current claims before the rows without a
    vehicle or date are dropped, so those rows still end earlier gaps.  NaN and infinite
    values become null in every column.
    """
    labelled = add_claim_labels(add_derived_features(current), horizon_months)
    labelled = scrub_nonfinite(labelled, [f.name for f in labelled.schema if f.dataType.typeName() in ("double", "float")])
    return labelled.dropna(subset=["claim_date", "vehicle_id"])


def load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(load_current_claims(spark, data_dir))
