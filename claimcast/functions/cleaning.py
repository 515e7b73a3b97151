"""Column expressions that make dirty values safe: NaN and infinity become null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_nonfinite(col: str | Column) -> Column:
    """True for NaN, +inf and -inf; false for null and finite values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def finite(col: str | Column) -> Column:
    """The value when it is finite, else null (NaN and infinity count as missing)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~is_nonfinite(c), c)


def scrub_nonfinite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set NaN and infinite values of ``columns`` to null in one projection."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: finite(c) for c in present})


def trimmed_or_null(col: str | Column) -> Column:
    """Text trimmed of surrounding white space; empty text becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.when(F.length(t) > 0, t)
