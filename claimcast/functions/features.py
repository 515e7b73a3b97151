"""Derived claim features: cost and usage ratios, claim month and cyclic season."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcast.functions.cleaning import finite
from claimcast.schema import MEASURE_COLUMNS, SEASON_ANGLES


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when either is null, the denominator is 0
    or the quotient overflows to infinity."""
    return finite(F.try_divide(numerator, F.when(denominator != 0, denominator)))


def season_angle(col: str | Column, angles: dict[str, float] | None = None) -> Column:
    """Angle of a season label: lower-cased but not trimmed; unknown labels give null."""
    c = F.col(col) if isinstance(col, str) else col
    table = angles or SEASON_ANGLES
    lookup = F.create_map(*itertools.chain.from_iterable((F.lit(k), F.lit(v)) for k, v in table.items()))
    return F.try_element_at(lookup, F.lower(c))


def season_sin_cos(col: str | Column, angles: dict[str, float] | None = None) -> tuple[Column, Column]:
    angle = season_angle(col, angles)
    return F.sin(angle), F.cos(angle)


def add_derived_features(df: DataFrame) -> DataFrame:
    """Add the four ratios, ``claim_month`` and the cyclic season to claims.

    Ratios read the measures with NaN and infinity treated as missing, so a
    ratio is null when an operand is missing or its denominator is zero; the
    measure columns themselves pass through unchanged.
    """
    m = {c: finite(c) for c in MEASURE_COLUMNS}
    sin_c, cos_c = season_sin_cos("season")
    return df.withColumns(
        {
            "parts_to_labour_ratio": safe_ratio(m["parts_cost_inr"], m["labour_cost_inr"]),
            "cost_per_km": safe_ratio(m["total_claim_cost_inr"], m["odometer_at_failure_km"]),
            "avg_daily_usage_ratio": safe_ratio(
                m["odometer_at_failure_km"], m["months_in_service"] * F.lit(30.0)
            ),
            "service_coverage_ratio": safe_ratio(m["months_in_service"], m["warranty_coverage_months"]),
            "claim_month": F.trunc(F.to_date("claim_date"), "month"),
            "season_sin": sin_c,
            "season_cos": cos_c,
        }
    )
