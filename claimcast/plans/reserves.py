"""Claim cost that has happened but is not reported yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcast.functions.cleaning import finite
from claimcast.sources.sinks import write_and_reload
from claimcast.sources.tables import read_claims


def _month_number(col: str):
    return F.year(col) * 12 + F.month(col) - 1


def reported_by_delay(claims: DataFrame) -> DataFrame:
    """Cost per variant, claim month and months until it was reported; a claim's first version counts."""
    first = Window.partitionBy("claim_id").orderBy(F.col("submitted_at").asc_nulls_last())
    return (
        claims.select("claim_id", "model_variant", "claim_date", "submitted_at", finite("total_claim_cost_inr").alias("cost"))
        .withColumn("version", F.row_number().over(first))
        .filter("version = 1 AND model_variant IS NOT NULL AND claim_date IS NOT NULL AND cost IS NOT NULL")
        .withColumn("month", _month_number("claim_date"))
        .withColumn("delay", F.greatest(F.lit(0), _month_number("submitted_at") - F.col("month")))
        .groupBy("model_variant", "month", "delay")
        .agg(F.sum("cost").alias("cost"))
    )


def warranty_reserve_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported, expected final and still unreported cost per variant and claim month.

    Chain-ladder: the growth of earlier months' cost from one month of delay to the next
    is applied to months that have not reached that delay.  Claims reported after the latest
    claim month are not known yet.  Everything past the first sums works on one row per
    variant, month and delay.
    """
    cells = write_and_reload(reported_by_delay(read_claims(spark, data_dir)), "reported_by_delay", spark)
    known = cells.crossJoin(F.broadcast(cells.agg(F.max("month").alias("latest")))).filter("month + delay <= latest")
    reached = known.select("model_variant", "month", "latest").distinct()
    by_delay = Window.partitionBy("model_variant", "month").orderBy("delay")
    triangle = (
        reached.select("model_variant", "month", "latest", F.explode(F.expr("sequence(0, latest - month)")).alias("delay"))
        .join(known.select("model_variant", "month", "delay", "cost"), ["model_variant", "month", "delay"], "left")
        .withColumn("total", F.sum(F.coalesce("cost", F.lit(0.0))).over(by_delay))
        .withColumn("earlier", F.lag("total").over(by_delay))
    )
    growth = triangle.filter("delay > 0").groupBy("model_variant", "delay").agg(
        F.when(F.sum("earlier") > 0, F.try_divide(F.sum("total"), F.sum("earlier"))).otherwise(1.0).alias("factor")
    )
    # What is still to come for a month that has reached a delay: the growth of all longer delays.
    longer = Window.partitionBy("model_variant").orderBy(F.col("delay").desc())
    to_come = growth.select(
        "model_variant", (F.col("delay") - 1).alias("delay"), F.product("factor").over(longer).alias("growth")
    )
    ultimate = F.col("total") * F.coalesce("growth", F.lit(1.0))
    return (
        triangle.filter("delay = latest - month")
        .join(to_come, ["model_variant", "delay"], "left")
        .select(
            "model_variant",
            F.expr("make_date(month div 12, month % 12 + 1, 1)").alias("claim_month"),
            F.col("total").alias("reported_cost"),
            ultimate.alias("ultimate_cost"),
            (ultimate - F.col("total")).alias("unreported_cost"),
        )
    )


WARRANTY_RESERVE_ESTIMATE_SQL = """
WITH f AS (SELECT * FROM warranty_claims QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY submitted_at) = 1),
r AS (SELECT model_variant AS v, date_trunc('month', claim_date)::DATE AS m, total_claim_cost_inr AS x,
        greatest(0, date_diff('month', claim_date, submitted_at)) AS d FROM f
      WHERE model_variant IS NOT NULL AND claim_date IS NOT NULL AND isfinite(total_claim_cost_inr)),
k AS (SELECT *, date_diff('month', m, a) AS age FROM r, (SELECT max(m) AS a FROM r) WHERE d <= date_diff('month', m, a)),
g AS (SELECT v, i, coalesce(sum(x) FILTER (d <= i + 1), 0) AS upper, coalesce(sum(x) FILTER (d <= i), 0) AS lower
      FROM k, range(0, 600) t(i) WHERE i + 1 <= age GROUP BY v, i),
s AS (SELECT v, m, age, sum(x) AS reported FROM k GROUP BY ALL),
u AS (SELECT s.v, m, any_value(reported) AS reported,
        any_value(reported) * coalesce(product(CASE WHEN lower > 0 THEN upper / lower ELSE 1 END), 1) AS ultimate
      FROM s LEFT JOIN g ON g.v = s.v AND i >= age GROUP BY s.v, m)
SELECT v AS model_variant, m AS claim_month, reported AS reported_cost, ultimate AS ultimate_cost,
  ultimate - reported AS unreported_cost FROM u
"""
