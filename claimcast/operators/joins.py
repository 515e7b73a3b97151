"""Joins against dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_dimension(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left-join ``dimension`` (unique on ``key``) to ``facts``.

    Spark broadcasts the dimension if its bytes are below the session's threshold.
    """
    return facts.join(dimension, key, "left")
