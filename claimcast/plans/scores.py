"""Score-driven report jobs on a deterministic stand-in risk score.

The stand-in score of a claim is its service coverage ratio clipped to
[0, 1]: how far through its warranty the vehicle was.  It lets the ranking,
banding, top-k and evaluation operators that consume model scores be run and
checked on the full claims table without training a model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcast.functions.features import add_derived_features
from claimcast.functions.formatting import percent_label
from claimcast.operators.metrics import confusion_counts, exact_auc, with_classification_rates
from claimcast.operators.ordered import global_row_number
from claimcast.plans.claims import latest_claims
from claimcast.plans.common import CURRENT_CLAIMS_SQL, LABELLED_SQL, load_current_claims, training_rows

BANDS = [("high", 0.70), ("medium", 0.30), ("low", None)]


def stand_in_score(ratio_col: str = "service_coverage_ratio") -> Column:
    """Service coverage ratio clipped to [0, 1]; null stays null."""
    r = F.col(ratio_col)
    return F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(0.0)), F.lit(1.0)))


def risk_band(score: str = "risk_score") -> Column:
    """'high' above 0.70, 'medium' from 0.30 to 0.70, 'low' below 0.30, null for null."""
    s = F.col(score)
    return F.when(s > 0.70, "high").when(s >= 0.30, "medium").when(s < 0.30, "low")


def rank_vehicles(scored: DataFrame, score: str = "risk_score") -> DataFrame:
    """Global rank 1..N by score descending (nulls last), ties by vehicle id."""
    order = [F.col(score).desc_nulls_last(), F.col("vehicle_id").asc()]
    return global_row_number(scored, order, "risk_rank")


def stand_in_vehicle_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: the stand-in score of its latest current claim."""
    cur = load_current_claims(spark, data_dir).select(
        "claim_id", "vehicle_id", "claim_date", "model_variant", "months_in_service",
        "warranty_coverage_months", "season", "parts_cost_inr", "labour_cost_inr",
        "total_claim_cost_inr", "odometer_at_failure_km",
    )
    latest = latest_claims(add_derived_features(cur))
    return latest.select("vehicle_id", "model_variant", stand_in_score().alias("risk_score"))


def stand_in_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every vehicle by the stand-in score of its latest claim."""
    ranked = rank_vehicles(stand_in_vehicle_scores(spark, data_dir))
    return ranked.select("vehicle_id", "model_variant", "risk_score", "risk_rank")


STAND_IN_SCORE_SQL = """
CASE WHEN isfinite(months_in_service) AND isfinite(warranty_coverage_months)
      AND warranty_coverage_months <> 0
     THEN least(greatest(months_in_service / warranty_coverage_months, 0.0), 1.0) END"""

VEHICLE_SCORES_SQL = f"""
vs AS (
  SELECT vehicle_id, model_variant, {STAND_IN_SCORE_SQL} AS risk_score
  FROM cur WHERE vehicle_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id
                             ORDER BY claim_date DESC NULLS FIRST, claim_id DESC) = 1
)"""

STAND_IN_RISK_RANK_SQL = f"""
WITH {CURRENT_CLAIMS_SQL}, {VEHICLE_SCORES_SQL}
SELECT vehicle_id, model_variant, risk_score,
  row_number() OVER (ORDER BY risk_score DESC NULLS LAST, vehicle_id) AS risk_rank
FROM vs
"""


def top_vehicles(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest scores (nulls last, ties by vehicle id) with a percent label."""
    top = scored.orderBy(F.col("risk_score").desc_nulls_last(), F.col("vehicle_id").asc()).limit(k)
    w = Window.orderBy(F.col("risk_score").desc_nulls_last(), F.col("vehicle_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "vehicle_id",
        "model_variant",
        "risk_score",
        percent_label(F.col("risk_score")).alias("risk_label"),
    )


def top_risk_vehicles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten vehicles with the highest stand-in risk score, for the report."""
    return top_vehicles(stand_in_vehicle_scores(spark, data_dir), k)


TOP_RISK_VEHICLES_SQL = f"""
WITH {CURRENT_CLAIMS_SQL}, {VEHICLE_SCORES_SQL}
SELECT row_number() OVER (ORDER BY risk_score DESC NULLS LAST, vehicle_id)::INT AS position,
  vehicle_id, model_variant, risk_score,
  CASE WHEN risk_score IS NULL THEN 'N/A' ELSE printf('%.2f', risk_score * 100) || '%' END AS risk_label
FROM vs ORDER BY risk_score DESC NULLS LAST, vehicle_id LIMIT 10
"""


def band_summary(scored: DataFrame, score: str = "risk_score") -> DataFrame:
    """Vehicles and share per risk band; always three rows, empty bands as 0."""
    band = risk_band(score)
    wide = scored.agg(*[F.count_if(band == name).alias(name) for name, _ in BANDS])
    total = sum((F.col(name) for name, _ in BANDS), F.lit(0))
    rows = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("band"), F.col(name).alias("vehicles"), total.alias("_total"))
                    for name, _ in BANDS
                ]
            )
        ).alias("_b")
    )
    return rows.select(
        "_b.band",
        "_b.vehicles",
        F.try_divide(100.0 * F.col("_b.vehicles"), F.when(F.col("_b._total") > 0, F.col("_b._total"))).alias(
            "share_pct"
        ),
    )


def risk_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles in the high, medium and low bands of the stand-in score, with shares."""
    return band_summary(stand_in_vehicle_scores(spark, data_dir))


_BAND_SQL = (
    "CASE WHEN risk_score > 0.70 THEN 'high' WHEN risk_score >= 0.30 THEN 'medium' "
    "WHEN risk_score < 0.30 THEN 'low' END"
)

RISK_BAND_SUMMARY_SQL = f"""
WITH {CURRENT_CLAIMS_SQL}, {VEHICLE_SCORES_SQL},
b AS (SELECT * FROM (VALUES ('high'), ('medium'), ('low')) t(band)),
c AS (SELECT {_BAND_SQL} AS band, count(*) AS n FROM vs GROUP BY 1)
SELECT b.band, coalesce(c.n, 0) AS vehicles,
  CASE WHEN (SELECT sum(n) FROM c WHERE band IS NOT NULL) > 0
       THEN 100.0 * coalesce(c.n, 0) / (SELECT sum(n) FROM c WHERE band IS NOT NULL) END AS share_pct
FROM b LEFT JOIN c ON b.band = c.band
"""


def coverage(current: DataFrame, scored: DataFrame) -> DataFrame:
    """Vehicles, records, claims and vehicles per band of a scored vehicle table."""
    band = risk_band("risk_score")
    claims = current.agg(
        F.count_distinct("vehicle_id").alias("vehicles"), F.count(F.lit(1)).alias("claims")
    )
    per_band = scored.agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(band == name).alias(name) for name, _ in BANDS],
        F.count_if(F.col("risk_score").isNull()).alias("unscored"),
    )
    return claims.crossJoin(per_band).select(
        "vehicles", "records", "claims", "high", "medium", "low", "unscored"
    )


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the scored vehicle table: vehicles, records, claims, band counts."""
    cur = load_current_claims(spark, data_dir).select("vehicle_id")
    return coverage(cur, stand_in_vehicle_scores(spark, data_dir))


COVERAGE_SUMMARY_SQL = f"""
WITH {CURRENT_CLAIMS_SQL}, {VEHICLE_SCORES_SQL}
SELECT (SELECT count(DISTINCT vehicle_id) FROM cur) AS vehicles,
  count(*) AS records, (SELECT count(*) FROM cur) AS claims,
  count(*) FILTER (WHERE risk_score > 0.70) AS high,
  count(*) FILTER (WHERE risk_score >= 0.30 AND risk_score <= 0.70) AS medium,
  count(*) FILTER (WHERE risk_score < 0.30) AS low,
  count(*) FILTER (WHERE risk_score IS NULL) AS unscored
FROM vs
"""


METRIC_COLUMNS = [
    "tn", "fp", "fn", "tp", "precision", "recall", "f1", "accuracy",
    "specificity", "fpr", "fnr", "auc",
]


def classification_report(rows: DataFrame, label: str, score: str, group: list[str]) -> DataFrame:
    """Confusion counts, rates and exact AUC per group."""
    counts = with_classification_rates(confusion_counts(rows, label, score, 0.5, group))
    auc = exact_auc(rows, label, score, group).select(*group, "auc")
    if group:
        cond = [counts[k].eqNullSafe(auc[k]) for k in group]
        joined = counts.join(auc, cond, "left")
        for k in group:
            joined = joined.drop(auc[k])
        return joined
    return counts.crossJoin(auc)


def scored_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = training_rows(load_current_claims(spark, data_dir))
    return rows.withColumn("_score", stand_in_score()).filter(F.col("_score").isNotNull())


def stand_in_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix, rates and ROC AUC of the stand-in score against the
    next-claim label, overall and per model variant."""
    rows = scored_training_rows(spark, data_dir).select(
        "model_variant", "target_claim_next_3m", "_score"
    )
    overall = classification_report(rows, "target_claim_next_3m", "_score", []).select(
        F.lit("overall").alias("level"), F.lit(None).cast("string").alias("model_variant"), *METRIC_COLUMNS
    )
    per_variant = classification_report(
        rows.filter(F.col("model_variant").isNotNull()), "target_claim_next_3m", "_score", ["model_variant"]
    ).select(F.lit("variant").alias("level"), "model_variant", *METRIC_COLUMNS)
    return overall.unionByName(per_variant)


def _auc_sql(group: str) -> str:
    return f"""
s AS (SELECT {group} AS g, score, count(*) FILTER (WHERE label = 1) AS pos,
        count(*) FILTER (WHERE label <> 1) AS neg FROM r GROUP BY 1, 2),
a AS (SELECT g, sum(pos) AS positives, sum(neg) AS negatives,
        sum(pos * (coalesce(nb, 0) + neg / 2.0)) AS wins
      FROM (SELECT *, sum(neg) OVER (PARTITION BY g ORDER BY score
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS nb FROM s)
      GROUP BY g)"""


_SCORED_ROWS_SQL = f"""
WITH {CURRENT_CLAIMS_SQL}, {LABELLED_SQL},
r AS (SELECT *, target_claim_next_3m AS label, {STAND_IN_SCORE_SQL} AS score FROM lab
      WHERE claim_date IS NOT NULL AND vehicle_id IS NOT NULL
        AND ({STAND_IN_SCORE_SQL}) IS NOT NULL)"""

_RATES_SQL = """
  count(*) FILTER (WHERE label <> 1 AND score < 0.5) AS tn,
  count(*) FILTER (WHERE label <> 1 AND score >= 0.5) AS fp,
  count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
  count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp"""

STAND_IN_CLASSIFICATION_METRICS_SQL = f"""
{_SCORED_ROWS_SQL},
{_auc_sql("coalesce(model_variant, '~all')")},
ao AS (SELECT sum(pos) AS positives, sum(neg) AS negatives,
         sum(pos * (coalesce(nb, 0) + neg / 2.0)) AS wins
       FROM (SELECT *, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS nb
             FROM (SELECT score, sum(pos) AS pos, sum(neg) AS neg FROM s GROUP BY score))),
c AS (
  SELECT 'overall' AS level, NULL::VARCHAR AS model_variant, {_RATES_SQL} FROM r
  UNION ALL
  SELECT 'variant', model_variant, {_RATES_SQL} FROM r WHERE model_variant IS NOT NULL GROUP BY model_variant),
m AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
    (tn + tp) / nullif(tn + fp + fn + tp, 0) AS accuracy,
    tn / nullif(tn + fp, 0) AS specificity, fp / nullif(fp + tn, 0) AS fpr,
    fn / nullif(fn + tp, 0) AS fnr FROM c)
SELECT level, m.model_variant, tn, fp, fn, tp, precision, recall,
  coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1,
  accuracy, specificity, fpr, fnr,
  CASE WHEN level = 'overall' THEN
    (SELECT CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END FROM ao)
  ELSE (SELECT CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END
        FROM a WHERE a.g = m.model_variant) END AS auc
FROM m
"""


def auc_by_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the stand-in score per dealer, central hub included."""
    rows = scored_training_rows(spark, data_dir).select("dealer_id", "target_claim_next_3m", "_score")
    return exact_auc(rows, "target_claim_next_3m", "_score", ["dealer_id"])


AUC_BY_DEALER_SQL = f"""
{_SCORED_ROWS_SQL},
{_auc_sql("dealer_id")}
SELECT g AS dealer_id, positives::BIGINT AS positives, negatives::BIGINT AS negatives,
  CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END AS auc
FROM a
"""
