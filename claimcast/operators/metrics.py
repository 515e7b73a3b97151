"""Evaluation aggregates for scores and forecasts, optionally per group.

Everything is an aggregate over the scored rows; nothing is collected.  The
exact ROC AUC first reduces rows to one per (group, score) and then needs, per
score, the negatives scoring below it, which is a running total computed with
the skew-safe range helper, so a dealer holding a third of all rows is still
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcast.operators.ordered import running_totals


def ratio_or(num: Column, den: Column, default: float | None) -> Column:
    """num / den; ``default`` (or null) when the denominator is 0."""
    q = F.try_divide(num.cast("double"), F.when(den != 0, den).cast("double"))
    return F.coalesce(q, F.lit(default)) if default is not None else q


def confusion_counts(
    df: DataFrame,
    label: str,
    score: str,
    threshold: float = 0.5,
    group: Sequence[str] = (),
) -> DataFrame:
    """tn, fp, fn, tp per group; a row is predicted positive when score >= threshold."""
    pred = F.col(score) >= F.lit(threshold)
    pos = F.col(label) == 1
    return df.groupBy(*group).agg(
        F.count_if(~pos & ~pred).alias("tn"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(pos & pred).alias("tp"),
    )


def with_classification_rates(counts: DataFrame) -> DataFrame:
    """Add precision, recall, F1 (0 on a zero denominator), accuracy, and
    specificity, FPR, FNR (null on a zero denominator)."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    precision = ratio_or(tp, tp + fp, 0.0)
    recall = ratio_or(tp, tp + fn, 0.0)
    return counts.withColumns(
        {
            "precision": precision,
            "recall": recall,
            "f1": ratio_or(2 * precision * recall, precision + recall, 0.0),
            "accuracy": ratio_or(tn + tp, tn + fp + fn + tp, None),
            "specificity": ratio_or(tn, tn + fp, None),
            "fpr": ratio_or(fp, fp + tn, None),
            "fnr": ratio_or(fn, fn + tp, None),
        }
    )


def exact_auc(
    df: DataFrame,
    label: str,
    score: str,
    group: Sequence[str] = (),
    few_groups: bool = True,
) -> DataFrame:
    """Exact ROC AUC per group, tied scores counting one half.

    AUC = sum over positives of (negatives scoring lower + tied negatives / 2)
    divided by positives x negatives; null when either class is empty.
    Returns ``*group, positives, negatives, auc``.
    """
    keys = list(group)
    per_score = (
        df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*keys, F.col(score).alias("_s"))
        .agg(
            F.count_if(F.col(label) == 1).alias("_pos"),
            F.count_if(F.col(label) != 1).alias("_neg"),
        )
    )
    below = running_totals(
        per_score, keys, [F.col("_s")], ["_neg"], broadcast_offsets=few_groups
    )
    sums = below.groupBy(*keys).agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_before") + F.col("_neg") / 2.0)).alias("_wins"),
    )
    return sums.select(
        *keys,
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("auc"),
    )


def forecast_errors(
    df: DataFrame,
    actual: str,
    predicted: str,
    group: Sequence[str] = (),
    mape_cap: float = 500.0,
) -> DataFrame:
    """RMSE, MAE and trimmed MAPE (percent) per group.

    MAPE skips zero actuals and drops percentage errors above ``mape_cap``;
    it is null when nothing remains.
    """
    e = F.col(actual) - F.col(predicted)
    ape = 100.0 * F.abs(e) / F.abs(F.when(F.col(actual) != 0, F.col(actual)))
    return df.groupBy(*group).agg(
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.when(ape <= mape_cap, ape)).alias("mape"),
    )


def last_window_score(
    actuals: DataFrame,
    forecasts: DataFrame,
    group: Sequence[str],
    horizon: int,
    actual: str = "cost",
    predicted: str = "forecasted_cost",
) -> DataFrame:
    """Score the first ``horizon`` supplied forecast steps against the last
    ``horizon`` actuals of each series; undefined (null) when a series has
    fewer than 2 x ``horizon`` points.

    ``actuals`` carries (group, idx) with idx the 0-based position in the
    series; ``forecasts`` carries (group, step) with steps 1...
    """
    keys = list(group)
    sizes = actuals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    tail = actuals.join(sizes, keys).filter(F.col("idx") >= F.col("_n") - horizon).withColumn(
        "step", (F.col("idx") - (F.col("_n") - horizon) + 1).cast("int")
    )
    paired = tail.filter(F.col("_n") >= 2 * horizon).join(
        forecasts.filter(F.col("step") <= horizon).select(*keys, "step", predicted), [*keys, "step"]
    )
    scored = forecast_errors(paired, actual, predicted, keys)
    return sizes.join(scored, keys, "left").drop("_n")
