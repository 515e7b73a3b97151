"""Claim-level jobs: labels, latest claims, derived features and cleaning reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.functions.cleaning import finite, is_nonfinite
from claimcast.functions.features import add_derived_features, season_sin_cos
from claimcast.operators.labels import LABEL_COL, add_next_claim, horizon_label
from claimcast.plans.common import (
    CURRENT_CLAIMS_SQL,
    LABELLED_SQL,
    load_current_claims,
    training_rows,
)
from claimcast.schema import CATEGORICAL_COLUMNS, EXCLUDED_COLUMNS, HELPER_COLUMNS, MEASURE_COLUMNS
from claimcast.sources.tables import read_claims


def next_claim_labels(spark: SparkSession, data_dir: str, horizon_months: int = 3) -> DataFrame:
    """Per current claim: the vehicle's next claim date and the horizon label."""
    cur = load_current_claims(spark, data_dir).select("claim_id", "vehicle_id", "claim_date")
    return add_next_claim(cur).select(
        "claim_id",
        "vehicle_id",
        "claim_date",
        "next_claim_date",
        horizon_label(horizon_months).alias(LABEL_COL),
    )


NEXT_CLAIM_LABELS_SQL = f"""
WITH {CURRENT_CLAIMS_SQL}, {LABELLED_SQL}
SELECT claim_id, vehicle_id, claim_date, next_claim_date, target_claim_next_3m FROM lab
"""


def repeat_within_90d_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model variant: claims, and how many the same vehicle follows within 90 days."""
    cur = load_current_claims(spark, data_dir).select(
        "claim_id", "vehicle_id", "claim_date", "model_variant"
    )
    labelled = add_next_claim(cur).withColumn(LABEL_COL, horizon_label(3))
    return labelled.groupBy("model_variant").agg(
        F.count(F.lit(1)).alias("claims"), F.sum(LABEL_COL).cast("long").alias("followed")
    )


REPEAT_WITHIN_90D_BY_VARIANT_SQL = f"""
WITH {CURRENT_CLAIMS_SQL}, {LABELLED_SQL}
SELECT model_variant, count(*) AS claims, sum(target_claim_next_3m)::BIGINT AS followed
FROM lab GROUP BY model_variant
"""


def label_horizon_sweep(
    spark: SparkSession, data_dir: str, horizons: tuple[int, ...] = (1, 3, 6, 12)
) -> DataFrame:
    """Label rates per variant for several horizons, from one next-claim pass."""
    cur = load_current_claims(spark, data_dir).select(
        "claim_id", "vehicle_id", "claim_date", "model_variant"
    )
    labelled = add_next_claim(cur).select(
        "model_variant",
        *[horizon_label(h).alias(f"_h{h}") for h in horizons],
    )
    per_variant = labelled.groupBy("model_variant").agg(
        F.count(F.lit(1)).alias("claims"),
        *[F.sum(f"_h{h}").cast("long").alias(f"_p{h}") for h in horizons],
    )
    stacked = per_variant.select(
        "model_variant",
        "claims",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(h).alias("horizon_months"), F.col(f"_p{h}").alias("positives"))
                    for h in horizons
                ]
            )
        ).alias("_h"),
    )
    return stacked.select(
        "model_variant",
        F.col("_h.horizon_months").cast("int").alias("horizon_months"),
        "claims",
        F.col("_h.positives").alias("positives"),
        (F.col("_h.positives") / F.col("claims")).alias("positive_rate"),
    )


LABEL_HORIZON_SWEEP_SQL = f"""
WITH {CURRENT_CLAIMS_SQL},
nx AS (
  SELECT *, CASE WHEN vehicle_id IS NULL THEN NULL ELSE
    lead(claim_date) OVER (PARTITION BY vehicle_id ORDER BY claim_date ASC NULLS LAST, claim_id) END
    AS next_claim_date FROM cur),
h AS (SELECT * FROM (VALUES (1), (3), (6), (12)) t(horizon_months))
SELECT model_variant, horizon_months::INT AS horizon_months, count(*) AS claims,
  sum(CASE WHEN next_claim_date IS NOT NULL AND
      date_sub('day', claim_date, next_claim_date) <= 30 * horizon_months THEN 1 ELSE 0 END)::BIGINT
    AS positives,
  sum(CASE WHEN next_claim_date IS NOT NULL AND
      date_sub('day', claim_date, next_claim_date) <= 30 * horizon_months THEN 1 ELSE 0 END) / count(*)
    AS positive_rate
FROM nx CROSS JOIN h GROUP BY model_variant, horizon_months
"""


def latest_claims(current: DataFrame) -> DataFrame:
    """Each vehicle's latest current claim, with the size of its claim history.

    The latest claim is the last by date (a null date counts as latest), then
    by claim id.  ``max_by`` over a sortable key picks it in a hash aggregate
    with map-side partial results, so a fleet vehicle's many claims are reduced
    before the shuffle.
    """
    with_vehicle = current.filter(F.col("vehicle_id").isNotNull())
    # Null dates sort after all dates: key (is_null, date, claim_id), greatest wins.
    key = F.struct(
        F.col("claim_date").isNull().alias("_null_date"),
        F.col("claim_date").alias("_date"),
        F.col("claim_id").alias("_id"),
    )
    row = F.struct(*[F.col(c) for c in with_vehicle.columns if c != "vehicle_id"])
    agg = with_vehicle.groupBy("vehicle_id").agg(
        F.max_by(row, key).alias("_latest"), F.count(F.lit(1)).alias("claims_in_history")
    )
    return agg.select("vehicle_id", "_latest.*", "claims_in_history")


def latest_claim_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's latest claim: the row the risk model scores."""
    cur = load_current_claims(spark, data_dir).select(
        "claim_id", "vehicle_id", "claim_date", "model_variant", "total_claim_cost_inr"
    )
    return latest_claims(cur).select(
        "vehicle_id",
        "claim_id",
        "claim_date",
        "model_variant",
        "total_claim_cost_inr",
        "claims_in_history",
    )


LATEST_CLAIM_PER_VEHICLE_SQL = f"""
WITH {CURRENT_CLAIMS_SQL}
SELECT vehicle_id, claim_id, claim_date, model_variant, total_claim_cost_inr,
  count(*) OVER (PARTITION BY vehicle_id) AS claims_in_history
FROM cur WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id
                           ORDER BY claim_date DESC NULLS FIRST, claim_id DESC) = 1
"""


ENRICHED_COLUMNS = [
    "claim_id",
    "parts_to_labour_ratio",
    "cost_per_km",
    "avg_daily_usage_ratio",
    "service_coverage_ratio",
    "claim_month",
    "season_sin",
    "season_cos",
]


def claim_enriched_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived cost, usage, coverage, month and season features of every current claim."""
    return add_derived_features(load_current_claims(spark, data_dir)).select(*ENRICHED_COLUMNS)


def _finite_sql(col: str) -> str:
    return f"CASE WHEN isfinite({col}) THEN {col} END"


def _ratio_sql(num: str, den: str) -> str:
    n, d = _finite_sql(num), _finite_sql(den)
    return f"CASE WHEN ({d}) <> 0 THEN ({n}) / ({d}) END"


_SEASON_ANGLE_SQL = (
    "CASE lower(season) WHEN 'spring' THEN 0.0 WHEN 'summer' THEN pi() / 2 "
    "WHEN 'monsoon' THEN pi() WHEN 'autumn' THEN 3 * pi() / 2 WHEN 'winter' THEN 2 * pi() END"
)

CLAIM_ENRICHED_FEATURES_SQL = f"""
WITH {CURRENT_CLAIMS_SQL}
SELECT claim_id,
  {_ratio_sql('parts_cost_inr', 'labour_cost_inr')} AS parts_to_labour_ratio,
  {_ratio_sql('total_claim_cost_inr', 'odometer_at_failure_km')} AS cost_per_km,
  CASE WHEN ({_finite_sql('months_in_service')}) <> 0
       THEN ({_finite_sql('odometer_at_failure_km')}) / (({_finite_sql('months_in_service')}) * 30) END
    AS avg_daily_usage_ratio,
  {_ratio_sql('months_in_service', 'warranty_coverage_months')} AS service_coverage_ratio,
  date_trunc('month', claim_date)::DATE AS claim_month,
  sin({_SEASON_ANGLE_SQL}) AS season_sin,
  cos({_SEASON_ANGLE_SQL}) AS season_cos
FROM cur
"""


def season_cyclic_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored season label with its cyclic encoding and claim count."""
    counts = load_current_claims(spark, data_dir).groupBy("season").agg(
        F.count(F.lit(1)).alias("claims")
    )
    sin_c, cos_c = season_sin_cos("season")
    return counts.select("season", sin_c.alias("season_sin"), cos_c.alias("season_cos"), "claims")


SEASON_CYCLIC_ENCODING_SQL = f"""
WITH {CURRENT_CLAIMS_SQL}
SELECT season, sin({_SEASON_ANGLE_SQL}) AS season_sin, cos({_SEASON_ANGLE_SQL}) AS season_cos,
  count(*) AS claims
FROM cur GROUP BY season
"""


def scrub_report(claims: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Per measure: nulls before, NaN/infinite cells, and nulls after scrubbing.

    All measures are counted in one aggregate pass and unpivoted afterwards.
    """
    cols = [c for c in (measures or MEASURE_COLUMNS) if c in claims.columns]
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(is_nonfinite(c)).alias(f"{c}__nonfinite"))
    wide = claims.agg(*aggs)
    stacked = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("measure"),
                        F.col(f"{c}__null").alias("null_cells"),
                        F.col(f"{c}__nonfinite").alias("nonfinite_cells"),
                    )
                    for c in cols
                ]
            )
        ).alias("_m")
    )
    return stacked.select(
        "_m.measure",
        "_m.null_cells",
        "_m.nonfinite_cells",
        (F.col("_m.null_cells") + F.col("_m.nonfinite_cells")).alias("null_after"),
    )


def scrubbed_claims(claims: DataFrame) -> DataFrame:
    """The claims table with every NaN or infinite measure set to null."""
    return claims.withColumns({c: finite(c) for c in MEASURE_COLUMNS if c in claims.columns})


def claim_nonfinite_scrub(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Scrub NaN and infinity from the claim measures; write the scrubbed table and
    return per-measure counts of what was lost."""
    from claimcast.sources.sinks import write_table

    claims = read_claims(spark, data_dir)
    write_table(scrubbed_claims(claims), output_path or "claims_scrubbed", spark)
    return scrub_report(claims)


CLAIM_NONFINITE_SCRUB_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS measure, count(*) FILTER (WHERE {c} IS NULL) AS null_cells,
  count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isfinite({c})) AS nonfinite_cells,
  count(*) FILTER (WHERE {c} IS NULL OR NOT isfinite({c})) AS null_after
FROM warranty_claims"""
    for c in MEASURE_COLUMNS
)


def required_value_counts(current: DataFrame) -> DataFrame:
    """Rows kept and dropped by the training and forecasting required-value rules."""
    training_ok = F.col("vehicle_id").isNotNull() & F.col("claim_date").isNotNull()
    forecasting_ok = (
        F.col("model_variant").isNotNull()
        & F.col("claim_date").isNotNull()
        & finite("total_claim_cost_inr").isNotNull()
    )
    wide = current.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(training_ok).alias("_training"),
        F.count_if(forecasting_ok).alias("_forecasting"),
    )
    rows = wide.select(
        F.explode(
            F.array(
                F.struct(F.lit("training").alias("rule"), F.col("_training").alias("kept"), F.col("_n").alias("n")),
                F.struct(F.lit("forecasting").alias("rule"), F.col("_forecasting").alias("kept"), F.col("_n").alias("n")),
            )
        ).alias("_r")
    )
    return rows.select("_r.rule", "_r.kept", (F.col("_r.n") - F.col("_r.kept")).alias("dropped"))


def required_value_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current claims kept and dropped by each required-value rule."""
    cur = load_current_claims(spark, data_dir).select(
        "vehicle_id", "claim_date", "model_variant", "total_claim_cost_inr"
    )
    return required_value_counts(cur)


REQUIRED_VALUE_FILTER_COUNTS_SQL = f"""
WITH {CURRENT_CLAIMS_SQL}
SELECT 'training' AS rule,
  count(*) FILTER (WHERE vehicle_id IS NOT NULL AND claim_date IS NOT NULL) AS kept,
  count(*) FILTER (WHERE NOT (vehicle_id IS NOT NULL AND claim_date IS NOT NULL)) AS dropped
FROM cur
UNION ALL
SELECT 'forecasting',
  count(*) FILTER (WHERE model_variant IS NOT NULL AND claim_date IS NOT NULL
                   AND isfinite(total_claim_cost_inr)),
  count(*) FILTER (WHERE NOT coalesce(model_variant IS NOT NULL AND claim_date IS NOT NULL
                   AND isfinite(total_claim_cost_inr), false))
FROM cur
"""


def feature_roles(columns: list[str], string_columns: set[str]) -> list[tuple[str, str]]:
    """Role of every column of the labelled claims table for the risk model."""
    roles = []
    for c in columns:
        if c in EXCLUDED_COLUMNS:
            role = "excluded"
        elif c in HELPER_COLUMNS:
            role = "helper"
        elif c in CATEGORICAL_COLUMNS or c in string_columns:
            role = "categorical"
        else:
            role = "numeric"
        roles.append((c, role))
    return roles


def role_lists(df: DataFrame) -> tuple[list[str], list[str]]:
    """(numeric, categorical) feature columns of ``df`` in table order."""
    strings = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    roles = feature_roles(df.columns, strings)
    numeric = [c for c, r in roles if r == "numeric"]
    categorical = [c for c, r in roles if r == "categorical"]
    return numeric, categorical


def feature_role_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every column of the labelled claims table: excluded, helper,
    categorical or numeric.  Reads only the schema of the training rows."""
    # Only the schema is needed, so the labelling runs over no rows.
    rows = training_rows(load_current_claims(spark, data_dir).limit(0))
    strings = {f.name for f in rows.schema.fields if f.dataType.typeName() == "string"}
    data = feature_roles(rows.columns, strings)
    return spark.createDataFrame(data, "column_name string, role string")

