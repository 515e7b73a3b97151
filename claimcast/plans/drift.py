"""How far the risk model's features have moved since a year ago."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.functions.cleaning import finite
from claimcast.operators.ordered import running_totals
from claimcast.plans.claims import role_lists
from claimcast.plans.common import load_training_rows
from claimcast.plans.preprocess import CLAIM_TRAINING_SET_SQL
from claimcast.schema import CATEGORICAL_COLUMNS, MEASURE_COLUMNS, RATIO_COLUMNS
from claimcast.sources.sinks import write_and_reload

SEASON = ["season_sin", "season_cos"]
LEAST_SHARE = 0.0001  # keeps the logarithm of an empty bin finite


def _value_counts(rows: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Rows of both periods per feature and value: ``feature, text, value, before, now``."""
    newest = rows.agg(F.max("claim_month").alias("newest"))
    month, newest_month = F.col("claim_month"), F.col("newest")
    periods = rows.crossJoin(F.broadcast(newest)).withColumns(
        {
            "now": month.between(F.add_months(newest_month, -2), newest_month).cast("long"),
            "before": month.between(F.add_months(newest_month, -14), F.add_months(newest_month, -12)).cast("long"),
        }
    ).filter("now + before > 0")

    def entry(name: str):
        value = F.col(name).cast("double") if name in numeric else F.lit(None).cast("double")
        if name in SEASON:
            value = F.when(F.abs(value) < 1e-12, 0.0).otherwise(value)
        text = F.lit(None) if name in numeric else F.col(name)
        return F.struct(F.lit(name).alias("feature"), text.cast("string").alias("text"), finite(value).alias("value"))

    entries = F.inline(F.array(*[entry(c) for c in [*numeric, *categorical]]))
    return (
        periods.select("before", "now", entries)
        .groupBy("feature", "text", "value")
        .agg(F.sum("before").alias("before"), F.sum("now").alias("now"))
    )


def _cut_points(counts: DataFrame) -> DataFrame:
    """The earlier period's deciles per numeric feature, as an array of at most nine values."""
    known = counts.filter("value IS NOT NULL AND before > 0").select("feature", "value", "before")
    placed = running_totals(known, ["feature"], ["value"], ["before"], suffix="_below", broadcast_offsets=True)
    sizes = known.groupBy("feature").agg(F.sum("before").alias("n"))
    # The value at rank ceil(k * n / 10) holds a cut point.
    cut = F.expr("exists(sequence(1, 9), k -> (k * n + 9) div 10 > before_below AND (k * n + 9) div 10 <= before_below + before)")
    return placed.join(F.broadcast(sizes), "feature").filter(cut).groupBy("feature").agg(F.collect_list("value").alias("cuts"))


def risk_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of every model feature: the latest three months
    against the same months a year earlier.

    Values are counted per feature first, so deciles and bins are worked out on
    distinct values.  Missing and non-finite values form a bin of their own.  The index is
    null when one of the periods has no claims.
    """
    rows = load_training_rows(spark, data_dir)
    numeric, categorical = role_lists(rows)
    counts = write_and_reload(_value_counts(rows, numeric, categorical), "feature_value_counts", spark)
    below = F.expr("CASE WHEN value IS NOT NULL THEN size(filter(coalesce(cuts, array()), c -> c < value)) END")
    bins = (
        counts.join(F.broadcast(_cut_points(counts)), "feature", "left")
        .groupBy("feature", "text", below.alias("bin"))
        .agg(F.sum("before").alias("before"), F.sum("now").alias("now"))
    )
    totals = counts.groupBy("feature").agg(F.sum("before").alias("all_before"), F.sum("now").alias("all_now"))
    b = F.greatest(F.try_divide("before", "all_before"), F.lit(LEAST_SHARE))
    c = F.greatest(F.try_divide("now", "all_now"), F.lit(LEAST_SHARE))
    index = (
        bins.join(F.broadcast(totals), "feature")
        .filter("all_before > 0 AND all_now > 0")
        .groupBy("feature")
        .agg(F.sum((c - b) * F.log(c / b)).alias("psi"))
    )
    roles = [(f, "numeric") for f in numeric] + [(f, "categorical") for f in categorical]
    return spark.createDataFrame(roles, "feature string, role string").join(index, "feature", "left")


_NUMERIC = [*MEASURE_COLUMNS, *RATIO_COLUMNS, *SEASON]

RISK_FEATURE_DRIFT_SQL = f"""
WITH tr AS ({CLAIM_TRAINING_SET_SQL}),
p AS (SELECT * FROM (SELECT tr.* REPLACE (
          CASE WHEN abs(season_sin) < 1e-12 THEN 0 ELSE season_sin END AS season_sin,
          CASE WHEN abs(season_cos) < 1e-12 THEN 0 ELSE season_cos END AS season_cos),
        CASE WHEN claim_month BETWEEN l - INTERVAL 2 MONTH AND l THEN 'c'
             WHEN claim_month BETWEEN l - INTERVAL 14 MONTH AND l - INTERVAL 12 MONTH THEN 'b' END AS part
      FROM tr, (SELECT max(claim_month) AS l FROM tr)) WHERE part IS NOT NULL),
num AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, part, CASE WHEN isfinite({c}) THEN {c} END AS v FROM p" for c in _NUMERIC)}),
cut AS (SELECT feature, list(v ORDER BY v) FILTER (part = 'b' AND v IS NOT NULL) AS s FROM num GROUP BY feature),
cuts AS (SELECT feature, list_distinct(list_transform(range(1, 10), lambda k: s[(k * len(s) + 9) // 10])) AS q FROM cut),
bin AS (
  SELECT feature, 'numeric' AS role, part, CASE WHEN v IS NOT NULL
    THEN coalesce(len(list_filter(q, lambda x: x < v)), 0)::VARCHAR END AS k FROM num JOIN cuts USING (feature)
  UNION ALL {" UNION ALL ".join(f"SELECT '{c}', 'categorical', part, {c}::VARCHAR FROM p" for c in CATEGORICAL_COLUMNS)}),
n AS (SELECT count(*) FILTER (part = 'b') AS nb, count(*) FILTER (part = 'c') AS nc FROM p),
sh AS (SELECT feature, role, k, greatest(count(*) FILTER (part = 'b') / any_value(nb), 0.0001) AS b,
         greatest(count(*) FILTER (part = 'c') / any_value(nc), 0.0001) AS c, any_value(nb) * any_value(nc) AS both_filled
       FROM bin, n GROUP BY feature, role, k)
SELECT feature, role, CASE WHEN any_value(both_filled) > 0 THEN sum((c - b) * ln(c / b)) END AS psi
FROM sh GROUP BY feature, role
"""
