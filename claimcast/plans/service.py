"""Warranty service jobs: cover audit, component reliability by age and dealer workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcast.functions.cleaning import finite
from claimcast.operators.current import latest_per_key
from claimcast.plans.common import CURRENT_CLAIMS_SQL, load_current_claims
from claimcast.sources.tables import read_dealers, read_vehicles

AGE_DAYS = 30  # one month in service

CURRENT_VEHICLES_SQL = """
veh AS (
  SELECT * FROM vehicles
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY updated_at DESC) = 1
)"""


def warranty_cover_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each claim lies against its vehicle's warranty period, and by how many days.

    The period is the vehicle master's, both days included, not the claim's own copy of it.
    """
    cover = latest_per_key(
        read_vehicles(spark, data_dir).select("vehicle_id", "updated_at", "warranty_start_date", "warranty_end_date"),
        ["vehicle_id"], "updated_at",
    ).select(
        "vehicle_id", F.to_date("warranty_start_date").alias("start"), F.to_date("warranty_end_date").alias("end"),
        F.lit(True).alias("known"),
    )
    claims = load_current_claims(spark, data_dir).select(
        "claim_id", "vehicle_id", "dealer_id", "total_claim_cost_inr", F.to_date("claim_date").alias("day")
    )
    day, start, end = F.col("day"), F.col("start"), F.col("end")
    status = (
        F.when(F.col("known").isNull(), "unknown_vehicle")
        .when(day.isNull() | start.isNull() | end.isNull(), "unknown_dates")
        .when(day < start, "before_cover")
        .when(day > end, "after_cover")
        .otherwise("covered")
    )
    outside = (
        F.when(F.col("cover_status") == "before_cover", F.date_diff(start, day))
        .when(F.col("cover_status") == "after_cover", F.date_diff(day, end))
        .when(F.col("cover_status") == "covered", 0)
    )
    return claims.join(cover, "vehicle_id", "left").withColumn("cover_status", status).select(
        "claim_id", "vehicle_id", "dealer_id", "cover_status", outside.alias("days_outside"), "total_claim_cost_inr"
    )


WARRANTY_COVER_AUDIT_SQL = f"""
WITH {CURRENT_CLAIMS_SQL}, {CURRENT_VEHICLES_SQL},
j AS (SELECT c.*, v.vehicle_id AS known, c.claim_date::DATE AS d,
        v.warranty_start_date::DATE AS s, v.warranty_end_date::DATE AS e
      FROM cur c LEFT JOIN veh v ON c.vehicle_id = v.vehicle_id)
SELECT claim_id, vehicle_id, dealer_id,
  CASE WHEN known IS NULL THEN 'unknown_vehicle' WHEN d IS NULL OR s IS NULL OR e IS NULL THEN 'unknown_dates'
       WHEN d < s THEN 'before_cover' WHEN d > e THEN 'after_cover' ELSE 'covered' END AS cover_status,
  CASE WHEN d IS NULL OR s IS NULL OR e IS NULL THEN NULL ELSE greatest(s - d, d - e, 0) END AS days_outside,
  total_claim_cost_inr
FROM j
"""


def component_failure_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each component's claims per vehicle in service, by months since sale, and their running sum.

    A vehicle is in service at an age when a day of that month lies between the
    first and last claim date.  Ages are counted from each vehicle's first and
    last such age, so vehicles are never multiplied by their months.
    """
    claims = load_current_claims(spark, data_dir).select(
        "component_id", "vehicle_id", F.to_date("claim_date").alias("day")
    )
    sold = latest_per_key(
        read_vehicles(spark, data_dir).select("vehicle_id", "updated_at", "sale_date"), ["vehicle_id"], "updated_at"
    ).filter(F.col("sale_date").isNotNull()).select("vehicle_id", F.to_date("sale_date").alias("sold"))
    span = claims.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    months = sold.crossJoin(F.broadcast(span)).select(
        F.greatest(F.lit(0), F.ceil((F.date_diff("first", "sold") - (AGE_DAYS - 1)) / AGE_DAYS)).alias("from"),
        F.floor(F.date_diff("last", "sold") / AGE_DAYS).alias("to"),
    ).filter(F.col("from") <= F.col("to"))
    in_service = (
        months.groupBy("from", "to").count()
        .select(F.explode(F.sequence(F.col("from").cast("int"), F.col("to").cast("int"))).alias("age_months"), "count")
        .groupBy("age_months").agg(F.sum("count").alias("vehicles_in_service"))
    )
    counted = (
        claims.filter(F.col("component_id").isNotNull() & F.col("day").isNotNull())
        .join(sold, "vehicle_id")
        .withColumn("age_months", F.floor(F.date_diff("day", "sold") / AGE_DAYS).cast("int"))
        .filter("age_months >= 0")
        .groupBy("component_id", "age_months").agg(F.count(F.lit(1)).alias("claims"))
    )
    # One row holding every age; its length is the months of claim history since the oldest sale.
    ages = in_service.agg(F.collect_list(F.struct("age_months", "vehicles_in_service")).alias("ages"))
    grid = counted.select("component_id").distinct().crossJoin(F.broadcast(ages)).select(
        "component_id", F.inline("ages")
    )
    rate = F.col("claims") / F.col("vehicles_in_service")
    so_far = Window.partitionBy("component_id").orderBy("age_months").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(counted, ["component_id", "age_months"], "left")
        .withColumn("claims", F.coalesce("claims", F.lit(0).cast("long")))
        .withColumn("failure_rate", rate)
        .withColumn("cumulative_rate", F.sum("failure_rate").over(so_far))
        .select("component_id", "age_months", "claims", "vehicles_in_service", "failure_rate", "cumulative_rate")
    )


COMPONENT_FAILURE_RATE_BY_AGE_SQL = f"""
WITH {CURRENT_CLAIMS_SQL}, {CURRENT_VEHICLES_SQL},
sold AS (SELECT vehicle_id, sale_date::DATE AS s FROM veh WHERE sale_date IS NOT NULL),
span AS (SELECT min(claim_date)::DATE AS a, max(claim_date)::DATE AS b FROM cur),
serv AS (SELECT age::INT AS age_months, count(*) AS vehicles_in_service
         FROM sold, span, range(0, 1000) r(age)
         WHERE s + (30 * age)::INT <= b AND s + (30 * age + 29)::INT >= a GROUP BY age),
k AS (SELECT component_id, floor((claim_date::DATE - s) / 30.0)::INT AS age_months, count(*) AS n
      FROM cur JOIN sold USING (vehicle_id)
      WHERE component_id IS NOT NULL AND claim_date::DATE >= s GROUP BY ALL),
g AS (SELECT c.component_id, serv.*, coalesce(k.n, 0) AS claims
      FROM (SELECT DISTINCT component_id FROM k) c CROSS JOIN serv
      LEFT JOIN k ON k.component_id = c.component_id AND k.age_months = serv.age_months)
SELECT component_id, age_months, claims, vehicles_in_service, claims / vehicles_in_service AS failure_rate,
  sum(claims / vehicles_in_service) OVER (PARTITION BY component_id ORDER BY age_months) AS cumulative_rate
FROM g
"""


def dealer_repair_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dealer's most and mean vehicles under repair on one day.

    Repairs are first summed to starts and ends per dealer and day, so the
    running count of even the largest dealer only orders its days.
    """
    days = finite("repair_duration_days")
    repairs = load_current_claims(spark, data_dir).filter(F.col("claim_date").isNotNull() & (days >= 0)).select(
        "dealer_id",
        F.unix_date(F.to_date("claim_date")).cast("long").alias("start"),
        F.greatest(F.lit(1), F.ceil(days)).alias("length"),
    )
    changes = repairs.select(
        "dealer_id",
        F.inline(F.array(
            F.struct(F.col("start").alias("day"), F.lit(1).alias("change"), F.lit(1).alias("started")),
            F.struct((F.col("start") + F.col("length")).alias("day"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
        )),
    )
    daily = changes.groupBy("dealer_id", "day").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    by_day = Window.partitionBy("dealer_id").orderBy("day")
    last = F.max(F.when(F.col("started") > 0, F.col("day"))).over(Window.partitionBy("dealer_id"))
    spans = daily.select(
        "dealer_id", "day", "started",
        F.sum("change").over(by_day).alias("open"),
        F.lead("day").over(by_day).alias("next"),
        last.alias("last"),
    )
    until = F.least("next", F.col("last") + 1)
    per_dealer = spans.groupBy("dealer_id").agg(
        F.sum("started").alias("repairs"),
        F.max("open").alias("peak_open"),
        F.max_by("day", F.struct("open", -F.col("day"))).alias("peak"),
        (
            F.sum(F.when(F.col("day") <= F.col("last"), F.col("open") * (until - F.col("day"))).otherwise(0))
            / (F.max("last") - F.min("day") + 1)
        ).alias("mean_open"),
    )
    return per_dealer.join(
        read_dealers(spark, data_dir).select("dealer_id", "service_capacity_score"), "dealer_id", "left"
    ).select(
        "dealer_id", "repairs", "peak_open", F.date_from_unix_date(F.col("peak").cast("int")).alias("peak_day"),
        "mean_open", "service_capacity_score",
    )


DEALER_REPAIR_WORKLOAD_SQL = f"""
WITH {CURRENT_CLAIMS_SQL},
r AS (SELECT dealer_id, claim_date::DATE AS s, greatest(1, ceil(repair_duration_days))::INT AS n FROM cur
      WHERE claim_date IS NOT NULL AND isfinite(repair_duration_days) AND repair_duration_days >= 0),
d AS (SELECT dealer_id, count(*) AS repairs, min(s) AS a, max(s) AS b FROM r GROUP BY dealer_id),
o AS (SELECT dealer_id, s + i::INT AS x, count(*) AS n_open
      FROM (SELECT dealer_id, s, unnest(range(n)) AS i FROM r) GROUP BY ALL)
SELECT d.dealer_id, d.repairs, max(n_open) AS peak_open, arg_max(x, (n_open, -(x - DATE '1970-01-01'))) AS peak_day,
  sum(n_open) FILTER (WHERE x <= b) / (any_value(b) - any_value(a) + 1) AS mean_open,
  any_value(service_capacity_score) AS service_capacity_score
FROM d JOIN o USING (dealer_id) LEFT JOIN dealers USING (dealer_id) GROUP BY d.dealer_id, d.repairs
"""


def overlapping_pairs(repairs: DataFrame) -> DataFrame:
    """Pairs of repairs of one vehicle at different dealers that have a day in common.

    ``repairs`` has ``claim_id``, ``vehicle_id``, ``dealer_id``, ``start`` (day number) and ``length`` in
    days.  The later repair of a pair starts within the earlier one.  A repair is filed under the one
    or two bins of days it touches, as wide as it is long or up to twice that, and start days are
    looked up in bins of every width in use.  So a vehicle with very many claims isn't compared
    pair by pair, and a very long repair needs no more bins than a short one.
    """
    width = F.ceil(F.log2("length")).cast("int")
    repairs = repairs.withColumn("width", width)
    # At most one width for each power of two.
    widths = sorted(r[0] for r in repairs.select("width").distinct().collect())
    last = F.col("start") + F.col("length") - 1
    bins = F.array_distinct(F.array(F.call_function("shiftright", "start", "width"), F.call_function("shiftright", last, F.col("width"))))
    names = ["claim_id", "dealer_id", "start", "length"]
    first = repairs.select("vehicle_id", "width", F.explode(bins).alias("bin"), *names)
    asked = F.explode(F.array(*[F.lit(w) for w in widths]).cast("array<int>")).alias("width")
    second = repairs.select("vehicle_id", asked, *[F.col(c).alias(f"other_{c}") for c in names]).withColumn(
        "bin", F.call_function("shiftright", "other_start", "width")
    )
    in_order = F.struct("start", "claim_id") < F.struct(F.col("other_start").alias("start"), F.col("other_claim_id").alias("claim_id"))
    inside = F.col("other_start") < F.col("start") + F.col("length")
    pairs = first.join(second, ["vehicle_id", "width", "bin"]).filter(in_order & inside & (F.col("dealer_id") != F.col("other_dealer_id")))
    end = F.least(F.col("start") + F.col("length"), F.col("other_start") + F.col("other_length"))
    return pairs.select(
        "claim_id", "other_claim_id", "vehicle_id", "dealer_id", "other_dealer_id",
        F.date_from_unix_date(F.col("other_start").cast("int")).alias("overlap_start"),
        (end - F.col("other_start")).alias("overlap_days"),
    )


def overlapping_dealer_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repairs of one vehicle that two dealers claim for the same days."""
    days = finite("repair_duration_days")
    repairs = load_current_claims(spark, data_dir).dropna(subset=["vehicle_id", "claim_date"]).filter(days >= 0)
    return overlapping_pairs(repairs.select(
        "claim_id", "vehicle_id", "dealer_id",
        F.unix_date(F.to_date("claim_date")).cast("long").alias("start"),
        F.greatest(F.lit(1), F.ceil(days)).cast("long").alias("length"),
    ))


OVERLAPPING_DEALER_REPAIRS_SQL = f"""
WITH {CURRENT_CLAIMS_SQL},
r AS (SELECT claim_id, vehicle_id, dealer_id, claim_date::DATE AS s,
        claim_date::DATE + greatest(1, ceil(repair_duration_days))::INT AS e
      FROM cur WHERE vehicle_id IS NOT NULL AND claim_date IS NOT NULL
        AND isfinite(repair_duration_days) AND repair_duration_days >= 0)
SELECT a.claim_id, b.claim_id AS other_claim_id, a.vehicle_id, a.dealer_id, b.dealer_id AS other_dealer_id,
  b.s AS overlap_start, date_diff('day', b.s, least(a.e, b.e)) AS overlap_days
FROM r a JOIN r b ON a.vehicle_id = b.vehicle_id AND a.dealer_id <> b.dealer_id
  AND (a.s, a.claim_id) < (b.s, b.claim_id) AND b.s < a.e
"""
