"""Saved cost forecasts compared with the claim cost that followed."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcast.functions.cleaning import finite
from claimcast.operators.metrics import forecast_errors
from claimcast.operators.series import month_of
from claimcast.plans.common import CURRENT_CLAIMS_SQL
from claimcast.plans.series import variant_monthly
from claimcast.sources.sinks import write_and_reload
from claimcast.sources.tables import read_table

RUN = ["run_id", "model_variant"]
SAVED_FORECAST = (
    "run_id long, saved_at timestamp_ntz, date date, model_variant string, forecasted_cost double, "
    "lower_ci_80 double, upper_ci_80 double, lower_ci_95 double, upper_ci_95 double"
)


def saved_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved forecast rows, exact repeats once; empty when the table is absent,
    unreadable or lacks dates or costs."""
    try:
        saved = read_table(spark, data_dir, "saved_cost_forecasts")
    except PySparkException:
        return spark.createDataFrame([], SAVED_FORECAST)
    if not {"date", "forecasted_cost"} <= set(saved.columns):
        return spark.createDataFrame([], SAVED_FORECAST)
    return saved.dropDuplicates()


def forecast_vs_actual_tracking(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Interval coverage and errors of every saved forecast run per variant, over
    the months that have passed; writes the month-by-month comparison."""
    monthly = write_and_reload(variant_monthly(spark, data_dir), "actual_monthly_cost", spark)
    arrived = (
        saved_forecasts(spark, data_dir)
        .filter(finite("forecasted_cost").isNotNull())
        .withColumn("month", month_of("date"))
        .crossJoin(F.broadcast(monthly.agg(F.max("month").alias("latest"))))
        .filter(F.col("month") <= F.col("latest"))
        .drop("latest")
    )
    compared = arrived.join(
        monthly.select("model_variant", "month", F.col("cost").alias("actual")), ["model_variant", "month"], "left"
    ).withColumn("actual", F.coalesce("actual", F.lit(0.0)))
    for level in ("80", "95"):
        low, high = finite(f"lower_ci_{level}"), finite(f"upper_ci_{level}")
        both = low.isNotNull() & high.isNotNull()
        compared = compared.withColumn(f"inside_{level}", F.when(both, F.col("actual").between(low, high)))
    compared = write_and_reload(compared, output_path or "forecast_comparison", spark)
    covered = compared.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.col("inside_80").cast("double")).alias("coverage_80"),
        F.avg(F.col("inside_95").cast("double")).alias("coverage_95"),
    )
    return covered.join(forecast_errors(compared, "actual", "forecasted_cost", RUN), RUN)


_MONTHLY_SQL = f"""
{CURRENT_CLAIMS_SQL},
mc AS (SELECT model_variant, date_trunc('month', claim_date)::DATE AS month, sum(total_claim_cost_inr) AS cost
       FROM cur WHERE model_variant IS NOT NULL AND claim_date IS NOT NULL AND isfinite(total_claim_cost_inr)
       GROUP BY ALL),
sf AS (SELECT DISTINCT * FROM saved_cost_forecasts)"""

FORECAST_VS_ACTUAL_TRACKING_SQL = f"""
WITH {_MONTHLY_SQL},
c AS (SELECT sf.*, coalesce(mc.cost, 0) AS a
      FROM sf LEFT JOIN mc ON mc.model_variant = sf.model_variant AND mc.month = date_trunc('month', sf.date)
      WHERE isfinite(forecasted_cost) AND date_trunc('month', sf.date) <= (SELECT max(month) FROM mc)),
e AS (SELECT *, a - forecasted_cost AS e, 100 * abs(a - forecasted_cost) / nullif(abs(a), 0) AS p FROM c)
SELECT run_id, model_variant, count(*) AS months,
  avg((a BETWEEN lower_ci_80 AND upper_ci_80)::INT) FILTER (WHERE isfinite(lower_ci_80) AND isfinite(upper_ci_80)) AS coverage_80,
  avg((a BETWEEN lower_ci_95 AND upper_ci_95)::INT) FILTER (WHERE isfinite(lower_ci_95) AND isfinite(upper_ci_95)) AS coverage_95,
  sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(p) FILTER (WHERE p <= 500) AS mape
FROM e GROUP BY run_id, model_variant
"""


def last_window_score(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Errors of each saved run's first ``horizon`` months, once they have passed.

    Undefined (null) while the variant's history is shorter than two horizons
    or when one of the forecasts is missing.
    """
    monthly = write_and_reload(variant_monthly(spark, data_dir), "actual_monthly_cost", spark)
    per_run = Window.partitionBy(*RUN)
    first = (
        saved_forecasts(spark, data_dir)
        .withColumn("step", F.row_number().over(per_run.orderBy("date")))
        .filter(F.col("step") <= horizon)
        .withColumns({"rows": F.count(F.lit(1)).over(per_run), "end": month_of(F.max("date").over(per_run)),
                      "whole": F.count(finite("forecasted_cost")).over(per_run) == horizon})
        .crossJoin(F.broadcast(monthly.agg(F.max("month").alias("latest"))))
        .filter((F.col("rows") == horizon) & (F.col("end") <= F.col("latest")))
        .withColumn("month", F.add_months("end", F.col("step") - horizon))
    )
    starts = monthly.groupBy("model_variant").agg(F.min("month").alias("start"))
    length = F.greatest(F.lit(0), F.coalesce(F.months_between("end", "start").cast("int") + 1, F.lit(0)))
    paired = (
        first.join(starts, "model_variant", "left")
        .join(monthly.select("model_variant", "month", "cost"), ["model_variant", "month"], "left")
        .withColumn("months", length)
        .withColumn("defined", F.col("whole") & (F.col("months") >= 2 * horizon))
        .withColumn("actual", F.when(F.col("defined"), F.coalesce("cost", F.lit(0.0))))
    )
    return forecast_errors(paired, "actual", "forecasted_cost", [*RUN, "months"])


LAST_WINDOW_SCORE_SQL = f"""
WITH {_MONTHLY_SQL},
f AS (SELECT *, row_number() OVER (PARTITION BY run_id, model_variant ORDER BY date) AS i FROM sf),
g AS (SELECT run_id, model_variant, date_trunc('month', max(date))::DATE AS m, count(*) AS n,
        bool_and(coalesce(isfinite(forecasted_cost), false)) AS ok
      FROM f WHERE i <= 3 GROUP BY ALL),
h AS (SELECT g.*, greatest(0, coalesce(date_diff('month', (SELECT min(month) FROM mc WHERE mc.model_variant = g.model_variant), m) + 1, 0)) AS months
      FROM g WHERE n = 3 AND m <= (SELECT max(month) FROM mc)),
e AS (SELECT h.*, coalesce(mc.cost, 0) AS a, coalesce(mc.cost, 0) - f.forecasted_cost AS e
      FROM h JOIN f ON f.run_id = h.run_id AND f.model_variant = h.model_variant AND f.i <= 3
      LEFT JOIN mc ON mc.model_variant = h.model_variant AND mc.month = h.m - to_months((3 - f.i)::INT)),
p AS (SELECT *, ok AND months >= 6 AS d, 100 * abs(e) / nullif(abs(a), 0) AS p FROM e)
SELECT run_id, model_variant, months::INT AS months, sqrt(avg(e * e) FILTER (WHERE d)) AS rmse,
  avg(abs(e)) FILTER (WHERE d) AS mae, avg(p) FILTER (WHERE d AND p <= 500) AS mape
FROM p GROUP BY run_id, model_variant, months
"""
