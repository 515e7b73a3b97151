"""Training-split jobs: stratified holdout, cross-validation folds, class weight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.operators.sampling import stratified_split, with_folds
from claimcast.plans.common import CURRENT_CLAIMS_SQL, LABELLED_SQL, load_training_rows

LABEL = "target_claim_next_3m"
# Share of each label's claims that the model isn't trained on.
HELD_OUT = 0.2


def split_training_rows(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Training rows with ``label``, ``class_rank``, ``split``, ``part`` and ``train_rank``."""
    labelled = rows.withColumn("label", F.col(LABEL))
    return stratified_split(labelled, "label", "claim_id", HELD_OUT, 0.2, seed)


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 stratified, reproducible train/test split, and fit/validation within train."""
    rows = load_training_rows(spark, data_dir).select("claim_id", LABEL)
    return split_training_rows(rows).select("claim_id", "label", "class_rank", "split", "part")


_SPLIT_SQL = f"""
WITH {CURRENT_CLAIMS_SQL}, {LABELLED_SQL},
r AS (SELECT claim_id, target_claim_next_3m AS label FROM lab
      WHERE claim_date IS NOT NULL AND vehicle_id IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || claim_id::VARCHAR), claim_id)
                  AS class_rank,
             count(*) OVER (PARTITION BY label) AS n FROM r),
t AS (SELECT *, class_rank - floor(0.2 * n + 0.5) AS train_rank,
             n - floor(0.2 * n + 0.5) AS m FROM k)"""

STRATIFIED_HOLDOUT_SPLIT_SQL = f"""
{_SPLIT_SQL}
SELECT claim_id, label, class_rank,
  CASE WHEN train_rank <= 0 THEN 'test' ELSE 'train' END AS split,
  CASE WHEN train_rank <= 0 THEN NULL
       WHEN train_rank <= floor(0.2 * m + 0.5) THEN 'validation' ELSE 'fit' END AS part
FROM t
"""


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five stratified, reproducible cross-validation folds over the training split."""
    rows = load_training_rows(spark, data_dir).select("claim_id", LABEL)
    split = with_folds(split_training_rows(rows), k)
    return split.filter(F.col("split") == "train").select("claim_id", "label", "train_rank", "fold")


STRATIFIED_FOLDS_SQL = f"""
{_SPLIT_SQL}
SELECT claim_id, label, train_rank::BIGINT AS train_rank, ((train_rank - 1) % 5)::INT AS fold
FROM t WHERE train_rank > 0
"""


COUNTS = ["negatives", "positives"]


def with_positive_weight(counts: DataFrame) -> DataFrame:
    """Add negatives / max(positives, 1); negatives weigh 1."""
    return counts.withColumn(
        "positive_weight", F.col("negatives") / F.greatest(F.col("positives"), F.lit(1)).cast("double")
    )


def positive_weight(train: DataFrame, label: str = "label") -> DataFrame:
    """Weight of the positive class from the labels of training rows."""
    return with_positive_weight(train.agg(*[F.count_if(F.col(label) == i).alias(n) for i, n in enumerate(COUNTS)]))


def class_imbalance_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class weight of the risk model from the training split's label counts.

    The split takes a fixed share of each label, so its sizes follow from one count.
    """
    labels = positive_weight(load_training_rows(spark, data_dir), LABEL)
    return with_positive_weight(labels.select(*[(F.col(n) - F.floor(HELD_OUT * F.col(n) + 0.5)).alias(n) for n in COUNTS]))


CLASS_IMBALANCE_WEIGHT_SQL = f"""
{_SPLIT_SQL}
SELECT count(*) FILTER (WHERE label = 0) AS negatives, count(*) FILTER (WHERE label = 1) AS positives,
  count(*) FILTER (WHERE label = 0) / greatest(count(*) FILTER (WHERE label = 1), 1) AS positive_weight
FROM t WHERE train_rank > 0
"""
