"""Monthly cost series: aggregation, gap filling, calendars and backtest splits.

A series is identified by key columns (a model variant, a (state, variant)
pair, a (component, variant) pair ...).  Claims shuffle once into monthly
sums; everything after works on the monthly table, whose size is bounded by
series x months, not by claims.  Positions inside a series are month
arithmetic (``months_between``), so no window has to order a series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcast.functions.cleaning import finite


def month_of(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def kept_for_forecast(current: DataFrame, keys: Sequence[str], cost: str = "total_claim_cost_inr") -> DataFrame:
    """Claims usable for cost series: keys, date and a finite cost all present."""
    cond = F.col("claim_date").isNotNull() & finite(cost).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return current.filter(cond)


def monthly_cost(
    current: DataFrame, keys: Sequence[str], cost: str = "total_claim_cost_inr"
) -> DataFrame:
    """(keys, month, cost, claims) for every month with at least one kept claim."""
    kept = kept_for_forecast(current, keys, cost)
    return kept.groupBy(*keys, month_of("claim_date").alias("month")).agg(
        F.sum(cost).alias("cost"), F.count(F.lit(1)).alias("claims")
    )


def series_bounds(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First and last month and length n of every series."""
    return monthly.groupBy(*keys).agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month")
    ).withColumn(
        "n", (F.months_between("last_month", "first_month").cast("int") + 1)
    )


def gap_filled(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every month from each series' first to last month; missing months cost 0.

    Adds ``filled`` (true for added months) and ``idx`` (0-based position).
    """
    bounds = series_bounds(monthly, keys)
    calendar = bounds.select(
        *keys,
        "first_month",
        F.explode(F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    joined = calendar.join(monthly, [*keys, "month"], "left")
    return joined.select(
        *keys,
        "month",
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
        F.coalesce(F.col("claims"), F.lit(0)).cast("long").alias("claims"),
        F.col("claims").isNull().alias("filled"),
        F.months_between("month", "first_month").cast("int").alias("idx"),
    )


def with_steps(bounds: DataFrame, keys: Sequence[str], horizon: int = 12) -> DataFrame:
    """One row per series and forecast step 1..horizon, dated after the series' last month."""
    return bounds.select(
        *keys,
        "first_month",
        "last_month",
        "n",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    ).withColumn("date", F.add_months("last_month", F.col("step")))


def seasonal_naive(filled: DataFrame, keys: Sequence[str], horizon: int = 12) -> DataFrame:
    """Stand-in forecast: each step repeats the cost of the same month a year
    earlier, 0 when that month precedes the series."""
    bounds = filled.groupBy(*keys).agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).alias("n")
    )
    steps = with_steps(bounds, keys, horizon).withColumn("_src", F.add_months("date", -12))
    src = filled.select(*keys, F.col("month").alias("_src"), F.col("cost").alias("_src_cost"))
    joined = steps.join(src, [*keys, "_src"], "left")
    return joined.select(
        *keys, "step", "date", F.coalesce(F.col("_src_cost"), F.lit(0.0)).alias("forecasted_cost")
    )


def backtest_horizon(n: Column, cap: int = 3) -> Column:
    """h = min(cap, max(1, floor(n / 4)))."""
    return F.least(F.lit(cap), F.greatest(F.lit(1), F.floor(n / 4))).cast("int")


def backtest_split(bounds: DataFrame, keys: Sequence[str], min_train: int = 6) -> DataFrame:
    """Per series: months n, horizon h, defined (n >= h + min_train), and the
    train end and holdout dates (null when undefined)."""
    h = backtest_horizon(F.col("n"))
    defined = F.col("n") >= h + F.lit(min_train)
    return bounds.select(
        *keys,
        F.col("n").cast("int").alias("months"),
        h.alias("horizon"),
        defined.alias("defined"),
        F.when(defined, F.add_months("last_month", -h)).alias("train_end"),
        F.when(defined, F.add_months("last_month", -h + 1)).alias("holdout_start"),
        F.when(defined, F.col("last_month")).alias("holdout_end"),
    )


def forecast_anchor(as_of: Column) -> Column:
    """as_of's month start when as_of is the 1st, else the next month start."""
    d = F.to_date(as_of)
    return F.when(F.dayofmonth(d) == 1, d).otherwise(F.add_months(F.trunc(d, "month"), 1))


def interval_80_from_95(point: Column, lower95: Column, upper95: Column, z80: float = 1.2816, z95: float = 1.96):
    """80% bounds from a symmetric 95% band: sigma = width / (2 z95), point -/+ z80 sigma."""
    sigma = (upper95 - lower95) / (2 * z95)
    return point - z80 * sigma, point + z80 * sigma


BAND_COLUMNS = ["forecasted_cost", "lower_ci_80", "upper_ci_80", "lower_ci_95", "upper_ci_95"]


def blend_bands(
    a: DataFrame, b: DataFrame, keys: Sequence[str], weight_a: float = 0.6, weight_b: float = 0.4
) -> DataFrame:
    """Pointwise weighted blend of two forecasts' point and bounds, no floor at 0."""
    ja = a.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in BAND_COLUMNS])
    jb = b.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in BAND_COLUMNS])
    joined = ja.join(jb, list(keys), "inner")
    return joined.select(
        *keys,
        *[(weight_a * F.col(f"_a_{c}") + weight_b * F.col(f"_b_{c}")).alias(c) for c in BAND_COLUMNS],
    )
