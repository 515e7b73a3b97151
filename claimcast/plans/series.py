"""Monthly cost series jobs and the forecast-report operators on a stand-in forecast.

The stand-in forecast is seasonal-naive (each future month repeats the same
month a year earlier).  It is deterministic, so the portfolio sum, summary,
trend, ranking, backtest and error-averaging steps of the forecast report can
be run and checked on the full claims table without fitting a model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcast.functions.formatting import NA, month_label, percent_value_label, rupee_label
from claimcast.operators.metrics import forecast_errors
from claimcast.operators.series import (
    BAND_COLUMNS,
    backtest_split,
    blend_bands,
    forecast_anchor,
    gap_filled,
    interval_80_from_95,
    monthly_cost,
    seasonal_naive,
)
from claimcast.plans.common import CURRENT_CLAIMS_SQL, load_current_claims

VARIANT = ["model_variant"]


def _current(spark: SparkSession, data_dir: str, keys: list[str]) -> DataFrame:
    return load_current_claims(spark, data_dir).select(*keys, "claim_date", "total_claim_cost_inr")


def variant_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_cost(_current(spark, data_dir, VARIANT), VARIANT)


def variant_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free monthly cost per model variant."""
    return gap_filled(variant_monthly(spark, data_dir), VARIANT)


def monthly_cost_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim cost and count per model variant and calendar month."""
    return variant_monthly(spark, data_dir).select("model_variant", "month", "cost", "claims")


def _series_sql(keys: list[str]) -> str:
    key_list = ", ".join(keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    join_on = " AND ".join(f"m.{k} IS NOT DISTINCT FROM b.{k}" for k in keys)
    return f"""
k AS (SELECT {key_list}, date_trunc('month', claim_date)::DATE AS month, total_claim_cost_inr AS cost
      FROM cur WHERE {not_null} AND claim_date IS NOT NULL AND isfinite(total_claim_cost_inr)),
m AS (SELECT {key_list}, month, sum(cost) AS cost, count(*) AS claims FROM k GROUP BY ALL),
b AS (SELECT {key_list}, min(month) AS f, max(month) AS l,
        date_diff('month', min(month), max(month)) + 1 AS n FROM m GROUP BY ALL),
s AS (SELECT {", ".join(f"b.{k}" for k in keys)}, b.f, b.l, b.n, g.month,
        coalesce(m.cost, 0.0) AS cost, coalesce(m.claims, 0) AS claims, m.claims IS NULL AS filled,
        date_diff('month', b.f, g.month) AS idx
      FROM b CROSS JOIN LATERAL
        (SELECT unnest(generate_series(b.f::TIMESTAMP, b.l::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month) g
      LEFT JOIN m ON {join_on} AND m.month = g.month)"""


_VARIANT_SERIES_SQL = f"WITH {CURRENT_CLAIMS_SQL}, {_series_sql(['model_variant'])}"

# Seasonal-naive stand-in forecast per variant, steps 1..12.
_STAND_IN_SQL = f"""{_VARIANT_SERIES_SQL},
fc AS (SELECT b.model_variant, st.step::INT AS step, (b.l + st.step * INTERVAL 1 MONTH)::DATE AS date,
         coalesce(s.cost, 0.0) AS forecasted_cost
       FROM b CROSS JOIN range(1, 13) st(step)
       LEFT JOIN s ON s.model_variant = b.model_variant
                  AND s.month = (b.l + (st.step - 12) * INTERVAL 1 MONTH)::DATE)"""

MONTHLY_COST_BY_VARIANT_SQL = f"""
{_VARIANT_SERIES_SQL}
SELECT model_variant, month, cost, claims FROM m
"""


def monthly_cost_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free monthly cost per (state, model variant); missing months are 0."""
    keys = ["state", "model_variant"]
    monthly = monthly_cost(_current(spark, data_dir, keys), keys)
    return gap_filled(monthly, keys).select(*keys, "month", "cost", "claims", "filled")


MONTHLY_COST_GAP_FILLED_SQL = f"""
WITH {CURRENT_CLAIMS_SQL}, {_series_sql(['state', 'model_variant'])}
SELECT state, model_variant, month, cost, claims, filled FROM s
"""


def report_labels(monthly: DataFrame) -> DataFrame:
    """Label text for monthly cost rows: month name, rupee amount, share of the variant total."""
    total = F.sum("cost").over(Window.partitionBy("model_variant"))
    share = F.try_divide(100.0 * F.col("cost"), F.when(total != 0, total))
    return monthly.select(
        "model_variant",
        "month",
        month_label(F.col("month")).alias("month_label"),
        rupee_label(F.col("cost")).alias("cost_label"),
        F.coalesce(percent_value_label(share), F.lit(NA)).alias("share_label"),
    )


def report_label_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly claim cost per variant rendered as report label text."""
    return report_labels(variant_monthly(spark, data_dir))


REPORT_LABEL_FORMATTING_SQL = f"""
{_VARIANT_SERIES_SQL},
t AS (SELECT *, sum(cost) OVER (PARTITION BY model_variant) AS total FROM m)
SELECT model_variant, month, strftime(month, '%B %Y') AS month_label,
  coalesce('₹' || format('{{:,}}', round_even(round(cost, 6), 0)::BIGINT), 'N/A') AS cost_label,
  CASE WHEN total = 0 OR cost IS NULL THEN 'N/A' ELSE printf('%.2f', 100.0 * cost / total) || '%' END
    AS share_label
FROM t
"""


def stand_in_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Seasonal-naive forecast per variant: (model_variant, step, date, forecasted_cost)."""
    return seasonal_naive(variant_series(spark, data_dir), VARIANT, horizon)


def portfolio(forecast: DataFrame, months: int = 12) -> DataFrame:
    """Sum of forecasts over series by date; the earliest ``months`` dates."""
    summed = forecast.groupBy("date").agg(
        F.sum("forecasted_cost").alias("forecasted_cost"), F.count(F.lit(1)).alias("variants")
    )
    return summed.orderBy("date").limit(months)


def portfolio_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-variant stand-in forecasts summed into one portfolio forecast by month."""
    return portfolio(stand_in_forecast(spark, data_dir))


_PORTFOLIO_SQL = f"""{_STAND_IN_SQL},
pf AS (SELECT date, sum(forecasted_cost) AS forecasted_cost, count(*) AS variants
       FROM fc GROUP BY date ORDER BY date LIMIT 12)"""

PORTFOLIO_FORECAST_SQL = f"""
{_PORTFOLIO_SQL}
SELECT date, forecasted_cost, variants FROM pf
"""


def summarize_forecast(pf: DataFrame) -> DataFrame:
    """Total, mean, sample deviation (0 for one month), highest and lowest month, range."""
    hi_key = F.struct(-F.col("forecasted_cost"), F.col("date"))
    lo_key = F.struct(F.col("forecasted_cost"), F.col("date"))
    agg = pf.agg(
        F.sum("forecasted_cost").alias("total_cost"),
        F.avg("forecasted_cost").alias("mean_cost"),
        F.coalesce(F.stddev_samp("forecasted_cost"), F.lit(0.0)).alias("std_cost"),
        F.min_by("date", hi_key).alias("highest_month"),
        F.max("forecasted_cost").alias("highest_cost"),
        F.min_by("date", lo_key).alias("lowest_month"),
        F.min("forecasted_cost").alias("lowest_cost"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(
        "total_cost",
        "mean_cost",
        F.when(F.col("_n") == 1, F.lit(0.0)).otherwise(F.col("std_cost")).alias("std_cost"),
        "highest_month",
        "highest_cost",
        "lowest_month",
        "lowest_cost",
        (F.col("highest_cost") - F.col("lowest_cost")).alias("cost_range"),
    )


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the twelve-month portfolio forecast."""
    return summarize_forecast(portfolio_forecast(spark, data_dir))


FORECAST_SUMMARY_SQL = f"""
{_PORTFOLIO_SQL}
SELECT sum(forecasted_cost) AS total_cost, avg(forecasted_cost) AS mean_cost,
  CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(forecasted_cost) END AS std_cost,
  arg_min(date, (-forecasted_cost, date)) AS highest_month, max(forecasted_cost) AS highest_cost,
  arg_min(date, (forecasted_cost, date)) AS lowest_month, min(forecasted_cost) AS lowest_cost,
  max(forecasted_cost) - min(forecasted_cost) AS cost_range
FROM pf
"""


def month_trend(pf: DataFrame) -> DataFrame:
    """Month-over-month change and direction; the window spans the few portfolio rows."""
    prev = F.lag("forecasted_cost").over(Window.orderBy("date"))
    change = F.col("forecasted_cost") - prev
    return pf.select(
        "date",
        "forecasted_cost",
        change.alias("change"),
        F.when(change > 0, "up").when(change < 0, "down").when(change == 0, "flat").alias("direction"),
    )


def forecast_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change and direction of the portfolio forecast."""
    return month_trend(portfolio_forecast(spark, data_dir))


FORECAST_MONTH_TREND_SQL = f"""
{_PORTFOLIO_SQL}
SELECT date, forecasted_cost, forecasted_cost - lag(forecasted_cost) OVER (ORDER BY date) AS change,
  CASE WHEN forecasted_cost - lag(forecasted_cost) OVER (ORDER BY date) > 0 THEN 'up'
       WHEN forecasted_cost - lag(forecasted_cost) OVER (ORDER BY date) < 0 THEN 'down'
       WHEN forecasted_cost - lag(forecasted_cost) OVER (ORDER BY date) = 0 THEN 'flat' END AS direction
FROM pf
"""


def projected_by_variant(forecast: DataFrame) -> DataFrame:
    """Projected horizon cost per variant in rupees and lakhs, share and rank."""
    per = forecast.groupBy("model_variant").agg(F.sum("forecasted_cost").alias("projected_cost"))
    total = F.sum("projected_cost").over(Window.partitionBy())
    rank = F.row_number().over(
        Window.orderBy(F.col("projected_cost").desc(), F.col("model_variant").asc())
    )
    return per.select(
        "model_variant",
        "projected_cost",
        (F.col("projected_cost") / 100000.0).alias("projected_lakh"),
        F.try_divide(100.0 * F.col("projected_cost"), F.when(total != 0, total)).alias("share_pct"),
        rank.cast("int").alias("variant_rank"),
    )


def projected_cost_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model variants ranked by projected twelve-month cost (stand-in forecast)."""
    return projected_by_variant(stand_in_forecast(spark, data_dir))


PROJECTED_COST_BY_VARIANT_SQL = f"""
{_STAND_IN_SQL},
p AS (SELECT model_variant, sum(forecasted_cost) AS projected_cost FROM fc GROUP BY 1)
SELECT model_variant, projected_cost, projected_cost / 100000.0 AS projected_lakh,
  CASE WHEN sum(projected_cost) OVER () <> 0 THEN 100.0 * projected_cost / sum(projected_cost) OVER () END
    AS share_pct,
  row_number() OVER (ORDER BY projected_cost DESC, model_variant)::INT AS variant_rank
FROM p
"""


def series_split(filled: DataFrame, keys: list[str]) -> DataFrame:
    bounds = filled.groupBy(*keys).agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month")
    ).withColumn("n", F.months_between("last_month", "first_month").cast("int") + 1)
    return backtest_split(bounds, keys)


def forecast_backtest_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest horizon and fitted/held-out months per variant series."""
    return series_split(variant_series(spark, data_dir), VARIANT)


_SPLIT_SQL = """
sp AS (SELECT model_variant, n::INT AS months, least(3, greatest(1, floor(n / 4)))::INT AS horizon FROM b),
sd AS (SELECT sp.*, months >= horizon + 6 AS defined, b.l FROM sp JOIN b USING (model_variant))"""

FORECAST_BACKTEST_SPLIT_SQL = f"""
{_VARIANT_SERIES_SQL}, {_SPLIT_SQL}
SELECT model_variant, months, horizon, defined,
  CASE WHEN defined THEN (l - horizon * INTERVAL 1 MONTH)::DATE END AS train_end,
  CASE WHEN defined THEN (l - (horizon - 1) * INTERVAL 1 MONTH)::DATE END AS holdout_start,
  CASE WHEN defined THEN l END AS holdout_end
FROM sd
"""


def naive_backtest(filled: DataFrame, keys: list[str]) -> DataFrame:
    """Last-value backtest per series: hold out the last h months, repeat the
    last training month, and score RMSE, MAE and trimmed MAPE."""
    split = series_split(filled, keys)
    rows = filled.join(split, keys).withColumn("_cut", F.col("months") - F.col("horizon"))
    last_train = rows.filter(F.col("idx") == F.col("_cut") - 1).select(*keys, F.col("cost").alias("_pred"))
    held = rows.filter(F.col("defined") & (F.col("idx") >= F.col("_cut"))).join(last_train, keys)
    errors = forecast_errors(held, "cost", "_pred", keys)
    return split.select(*keys, "months", "horizon").join(errors, keys, "left")


def naive_backtest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest errors of a last-value stand-in forecast per variant."""
    return naive_backtest(variant_series(spark, data_dir), VARIANT).select(
        "model_variant", "months", "horizon", "rmse", "mae", "mape"
    )


_NAIVE_SQL = f"""
{_VARIANT_SERIES_SQL}, {_SPLIT_SQL},
pr AS (SELECT s.model_variant, s.cost AS pred FROM s JOIN sd USING (model_variant)
       WHERE s.idx = sd.months - sd.horizon - 1),
e AS (SELECT s.model_variant, s.cost - pr.pred AS e, s.cost AS a
      FROM s JOIN sd USING (model_variant) JOIN pr USING (model_variant)
      WHERE sd.defined AND s.idx >= sd.months - sd.horizon),
agg AS (SELECT model_variant, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
          avg(CASE WHEN a <> 0 AND 100.0 * abs(e) / abs(a) <= 500 THEN 100.0 * abs(e) / abs(a) END) AS mape
        FROM e GROUP BY 1),
nb AS (SELECT sd.model_variant, months, horizon, rmse, mae, mape FROM sd LEFT JOIN agg USING (model_variant))"""

NAIVE_BACKTEST_ERRORS_SQL = f"""
{_NAIVE_SQL}
SELECT * FROM nb
"""


def error_summary(per_series: DataFrame) -> DataFrame:
    """Unweighted means of RMSE, MAE and MAPE over series, each skipping its nulls."""
    return per_series.agg(
        F.avg("rmse").alias("rmse"),
        F.avg("mae").alias("mae"),
        F.avg("mape").alias("mape"),
        F.count(F.lit(1)).alias("variants"),
        F.count("rmse").alias("scored"),
    )


def forecast_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio forecast accuracy: mean backtest errors across variants."""
    return error_summary(naive_backtest_errors(spark, data_dir))


FORECAST_ERROR_SUMMARY_SQL = f"""
{_NAIVE_SQL}
SELECT avg(rmse) AS rmse, avg(mae) AS mae, avg(mape) AS mape, count(*) AS variants, count(rmse) AS scored
FROM nb
"""


def forecast_calendar(
    spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, horizon: int = 12
) -> DataFrame:
    """Forecast dates per variant and step, counted from the run date ``as_of``."""
    as_of_col = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    variants = variant_monthly(spark, data_dir).select("model_variant").distinct()
    return variants.select(
        "model_variant", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ).select(
        "model_variant",
        F.col("step").cast("int").alias("step"),
        F.add_months(forecast_anchor(as_of_col), F.col("step") - 1).alias("date"),
    )


FORECAST_CALENDAR_SQL = f"""
{_VARIANT_SERIES_SQL},
a AS (SELECT CASE WHEN day(current_date) = 1 THEN current_date
                  ELSE (date_trunc('month', current_date) + INTERVAL 1 MONTH)::DATE END AS anchor)
SELECT model_variant, st.step::INT AS step, (anchor + (st.step - 1) * INTERVAL 1 MONTH)::DATE AS date
FROM (SELECT DISTINCT model_variant FROM m) v CROSS JOIN a CROSS JOIN range(1, 13) st(step)
"""


def stand_in_bands(filled: DataFrame, keys: list[str], horizon: int = 12) -> tuple[DataFrame, DataFrame]:
    """Two stand-in band forecasts per series and step.

    A: point = last month v, 95% band 0.8v..1.2v, 80% band derived from it.
    B: point = mean m of the last three months, 80% 0.9m..1.1m, 95% 0.85m..1.15m.
    """
    bounds = filled.groupBy(*keys).agg(F.max("idx").alias("_last_idx"))
    tail = filled.join(bounds, keys)
    stats = tail.groupBy(*keys).agg(
        F.max(F.when(F.col("idx") == F.col("_last_idx"), F.col("cost"))).alias("_v"),
        F.avg(F.when(F.col("idx") >= F.col("_last_idx") - 2, F.col("cost"))).alias("_m"),
    )
    steps = stats.select(*keys, "_v", "_m", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    v, m = F.col("_v"), F.col("_m")
    lo80, hi80 = interval_80_from_95(v, 0.8 * v, 1.2 * v)
    a = steps.select(
        *keys, "step", v.alias("forecasted_cost"), lo80.alias("lower_ci_80"), hi80.alias("upper_ci_80"),
        (0.8 * v).alias("lower_ci_95"), (1.2 * v).alias("upper_ci_95"),
    )
    b = steps.select(
        *keys, "step", m.alias("forecasted_cost"), (0.9 * m).alias("lower_ci_80"), (1.1 * m).alias("upper_ci_80"),
        (0.85 * m).alias("lower_ci_95"), (1.15 * m).alias("upper_ci_95"),
    )
    return a, b


def forecast_interval_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend two stand-in band forecasts 0.6/0.4 after deriving A's 80% band."""
    a, b = stand_in_bands(variant_series(spark, data_dir), VARIANT)
    blended = blend_bands(a, b, [*VARIANT, "step"])
    return blended.select("model_variant", F.col("step").cast("int").alias("step"), *BAND_COLUMNS)


FORECAST_INTERVAL_BANDS_SQL = f"""
{_VARIANT_SERIES_SQL},
st AS (SELECT model_variant,
         max(CASE WHEN idx = n - 1 THEN cost END) AS v,
         avg(CASE WHEN idx >= n - 3 THEN cost END) AS mm FROM s GROUP BY 1),
x AS (SELECT st.*, r.step::INT AS step, (1.2 * v - 0.8 * v) / (2 * 1.96) AS sig FROM st CROSS JOIN range(1, 13) r(step))
SELECT model_variant, step,
  0.6 * v + 0.4 * mm AS forecasted_cost,
  0.6 * (v - 1.2816 * sig) + 0.4 * (0.9 * mm) AS lower_ci_80,
  0.6 * (v + 1.2816 * sig) + 0.4 * (1.1 * mm) AS upper_ci_80,
  0.6 * (0.8 * v) + 0.4 * (0.85 * mm) AS lower_ci_95,
  0.6 * (1.2 * v) + 0.4 * (1.15 * mm) AS upper_ci_95
FROM x
"""


COMPONENT_VARIANT = ["component_id", "model_variant"]


def component_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free monthly cost per (component, model variant)."""
    monthly = monthly_cost(_current(spark, data_dir, COMPONENT_VARIANT), COMPONENT_VARIANT)
    return gap_filled(monthly, COMPONENT_VARIANT)


def repeat_last(filled: DataFrame, keys: list[str], horizon: int = 12, max_months: int | None = 4) -> DataFrame:
    """Repeat each series' last month with zero-width bands (series shorter than
    ``max_months`` only, when given)."""
    stats = filled.groupBy(*keys).agg(
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("n"),
        F.max_by("cost", "month").alias("_last"),
    )
    if max_months is not None:
        stats = stats.filter(F.col("n") < max_months)
    steps = stats.select(*keys, "last_month", "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(
        *keys,
        F.col("step").cast("int").alias("step"),
        F.add_months("last_month", F.col("step")).alias("date"),
        *[F.col("_last").alias(c) for c in BAND_COLUMNS],
    )


def short_series_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series under four months, forecast by repeating their last month."""
    return repeat_last(component_series(spark, data_dir), COMPONENT_VARIANT)


SHORT_SERIES_FALLBACK_SQL = f"""
WITH {CURRENT_CLAIMS_SQL}, {_series_sql(['component_id', 'model_variant'])}
SELECT s.component_id, s.model_variant, r.step::INT AS step, (s.l + r.step * INTERVAL 1 MONTH)::DATE AS date,
  s.cost AS forecasted_cost, s.cost AS lower_ci_80, s.cost AS upper_ci_80, s.cost AS lower_ci_95,
  s.cost AS upper_ci_95
FROM s CROSS JOIN range(1, 13) r(step) WHERE s.n < 4 AND s.month = s.l
"""

