"""Reliability jobs: failures that come together, time to the next failure, starts of a rise."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcast.operators.ordered import next_in_group
from claimcast.plans.common import CURRENT_CLAIMS_SQL, load_current_claims
from claimcast.sources.sinks import write_and_reload

# A set counts if at least one basket in this many holds it, and two at least.
BASKETS_PER_SET = 10_000
BASELINE_MONTHS = 12
# Level of the cumulative sum that raises an alarm for a doubled share of claims.
ALARM = 5.0


def failure_sets(baskets: DataFrame) -> DataFrame:
    """Sets of two or more components that occur together, from ``baskets`` (``items``: distinct ids).

    ``support`` is the share of baskets that hold the whole set, ``lift`` how much larger it is
    than if the components failed independently of each other.
    """
    baskets = write_and_reload(baskets.select("items"), "baskets")
    total, joint = baskets.agg(F.count("*"), F.count_if(F.size("items") > 1)).first()
    least = max(2, math.ceil(total / BASKETS_PER_SET))
    # Baskets of one component can't hold a set.  Half a basket less guards against rounding.
    mining = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(1, joint)))
    found = mining.fit(baskets.filter(F.size("items") > 1)).freqItemsets.filter((F.size("items") > 1) & (F.col("freq") >= least))
    sets = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets"))
    single = baskets.select(F.explode("items").alias("item")).groupBy("item").agg((F.count("*") / total).alias("share"))
    parts = sets.select("items", "baskets", F.explode("items").alias("item")).join(single, "item")
    support = F.col("baskets") / total
    return parts.groupBy("items", "baskets").agg(F.product("share").alias("chance")).select(
        F.array_join("items", "+").alias("component_set"),
        F.size("items").alias("components"),
        "baskets",
        support.alias("support"),
        (support / F.col("chance")).alias("lift"),
    )


def component_failure_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components that fail on the same vehicle within a calendar year."""
    claims = load_current_claims(spark, data_dir).dropna(subset=["vehicle_id", "component_id", "claim_date"])
    return failure_sets(claims.groupBy("vehicle_id", F.year("claim_date")).agg(F.collect_set("component_id").alias("items")))


def survival_curve(times: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier curve of each ``group``, from ``times`` (``day``, and ``failed`` or censored).

    Only one row per group and day is put in order.
    """
    daily = times.groupBy(group, "day").agg(F.count("*").alias("ended"), F.count_if("failed").alias("failures"))
    before = Window.partitionBy(group).orderBy("day")
    at_risk = F.sum("ended").over(Window.partitionBy(group)) - F.sum("ended").over(before) + F.col("ended")
    return (
        daily.withColumn("at_risk", at_risk)
        .filter("failures > 0")
        .withColumn("survival", F.product(1 - F.col("failures") / F.col("at_risk")).over(before))
        .select(group, "day", "at_risk", "failures", "survival")
    )


def repair_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many repairs of each subsystem last for how many days until the vehicle's next claim.

    A vehicle's last repair has lasted until the latest claim date so far.
    """
    repairs = load_current_claims(spark, data_dir).dropna(subset=["vehicle_id", "claim_date"])
    repairs = repairs.select("claim_id", "vehicle_id", "claim_date", "subsystem")
    end = repairs.agg(F.max("claim_date").alias("end"))
    ordered = next_in_group(repairs, ["vehicle_id"], ["claim_date", "claim_id"], "claim_date", "next")
    days = F.timestamp_diff("DAY", "claim_date", F.coalesce("next", "end")).cast("int")
    times = ordered.crossJoin(F.broadcast(end)).select("subsystem", days.alias("day"), F.col("next").isNotNull().alias("failed"))
    return survival_curve(times, "subsystem")


REPAIR_SURVIVAL_CURVE_SQL = f"""
WITH {CURRENT_CLAIMS_SQL},
r AS (SELECT subsystem, claim_date, max(claim_date) OVER () AS last_date,
        lead(claim_date) OVER (PARTITION BY vehicle_id ORDER BY claim_date, claim_id) AS next_date
      FROM cur WHERE vehicle_id IS NOT NULL AND claim_date IS NOT NULL),
t AS (SELECT subsystem, next_date IS NOT NULL AS failed,
        floor(epoch(coalesce(next_date, last_date) - claim_date) / 86400)::INT AS day FROM r),
f AS (SELECT subsystem, day, count(*) AS failures FROM t WHERE failed GROUP BY ALL),
k AS (SELECT f.*, (SELECT count(*) FROM t WHERE t.subsystem IS NOT DISTINCT FROM f.subsystem AND t.day >= f.day) AS at_risk FROM f)
SELECT subsystem, day, at_risk, failures,
  product(1 - failures / at_risk) OVER (PARTITION BY subsystem ORDER BY day) AS survival
FROM k
"""


def component_rise_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """First alarm of each component whose share of all claims rises towards twice its baseline.

    The share in the first BASELINE_MONTHS months is the baseline.  From then on a sum grows
    with every claim of the component and shrinks with those expected of it, but not
    below zero; the alarm is raised when it passes ALARM, and the rise began where it last
    left zero.
    """
    claims = load_current_claims(spark, data_dir).dropna(subset=["component_id", "claim_date"])
    monthly = claims.groupBy("component_id", F.trunc("claim_date", "month").alias("month")).agg(F.count("*").alias("n"))
    monthly = write_and_reload(monthly, "component_months")
    # One row holding every month: a few hundred at most.
    months = monthly.agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    totals = months.join(monthly.groupBy("month").agg(F.sum("n").alias("n")), "month", "left")
    calendar = totals.agg(F.sort_array(F.collect_list(F.struct("month", F.coalesce("n", F.lit(0)).alias("n")))).alias("calendar"))
    counts = monthly.groupBy("component_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("counts"))
    own = F.transform(
        "calendar",
        lambda m: F.struct(m["month"].alias("month"), m["n"].alias("n"), F.coalesce(F.try_element_at("counts", m["month"]), F.lit(0)).alias("own")),
    )
    rows = counts.crossJoin(F.broadcast(calendar)).select("component_id", own.alias("series"))

    def total(field: str):
        return F.aggregate(F.slice("series", 1, BASELINE_MONTHS), F.lit(0).cast("long"), lambda s, m: s + m[field])

    def step(state, month):
        level = F.greatest(F.lit(0.0), state["level"] + month["own"] * math.log(2) - F.col("baseline_share") * month["n"])
        since = F.when(level > 0, F.coalesce(state["since"], month["month"]))
        raised = state["alarm_month"].isNull() & (level > ALARM)
        return F.struct(
            level.alias("level"),
            since.alias("since"),
            F.when(raised, since).otherwise(state["rise_start"]).alias("rise_start"),
            F.when(raised, month["month"]).otherwise(state["alarm_month"]).alias("alarm_month"),
        )

    none = F.lit(None).cast("date")
    start = F.struct(F.lit(0.0).alias("level"), none.alias("since"), none.alias("rise_start"), none.alias("alarm_month"))
    later = F.slice("series", F.lit(BASELINE_MONTHS + 1), F.size("series"))
    return (
        rows.withColumn("baseline_share", total("own") / total("n"))
        .withColumn("state", F.aggregate(later, start, step))
        .select("component_id", "baseline_share", "state.rise_start", "state.alarm_month")
    )


# The sum equals the running total less its lowest value so far, or less zero.
COMPONENT_RISE_ALARMS_SQL = f"""
WITH {CURRENT_CLAIMS_SQL},
c AS (SELECT component_id, date_trunc('month', claim_date)::DATE AS month FROM cur
      WHERE component_id IS NOT NULL AND claim_date IS NOT NULL),
m AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM c),
g AS (SELECT component_id, month, (SELECT count(*) FROM c WHERE c.month = m.month) AS n,
        (SELECT count(*) FROM c WHERE c.month = m.month AND c.component_id = i.component_id) AS own,
        row_number() OVER (PARTITION BY component_id ORDER BY month) AS k
      FROM m CROSS JOIN (SELECT DISTINCT component_id FROM c) i),
b AS (SELECT component_id, sum(own) / sum(n) AS baseline_share FROM g WHERE k <= 12 GROUP BY component_id),
x AS (SELECT component_id, month, k, sum(own * ln(2) - baseline_share * n) OVER w AS upto
      FROM g JOIN b USING (component_id) WHERE k > 12 WINDOW w AS (PARTITION BY component_id ORDER BY month)),
s AS (SELECT *, upto - least(0, min(upto) OVER (PARTITION BY component_id ORDER BY month)) AS level FROM x),
a AS (SELECT component_id, min(month) AS alarm_month FROM s WHERE level > 5 GROUP BY component_id)
SELECT component_id, baseline_share, alarm_month,
  CASE WHEN alarm_month IS NOT NULL THEN
    (SELECT min(month) FROM s WHERE s.component_id = b.component_id AND s.month <= alarm_month
       AND s.month > coalesce((SELECT max(month) FROM s z WHERE z.component_id = b.component_id
                               AND z.month < alarm_month AND z.level <= 1e-12), DATE '0001-01-01')) END AS rise_start
FROM b LEFT JOIN a USING (component_id)
"""
