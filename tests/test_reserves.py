"""The reserve estimate on a triangle worked out by hand.  The claims are made up."""

from __future__ import annotations

import datetime as dt
import os

from claimcast.plans.reserves import warranty_reserve_estimate

SCHEMA = "claim_id long, model_variant string, claim_date timestamp_ntz, submitted_at timestamp_ntz, total_claim_cost_inr double"


def _estimate(spark, folder, rows):
    day = lambda month: month and dt.datetime(2024, month, 10)
    claims = [(i, v, day(m), day(s), cost) for i, v, m, s, cost in rows]
    spark.createDataFrame(claims, SCHEMA).write.parquet(os.path.join(folder, "warranty_claims.parquet"))
    found = warranty_reserve_estimate(spark, folder).collect()
    return {(r.model_variant, r.claim_month.month): (r.reported_cost, round(r.ultimate_cost, 6)) for r in found}


def test_growth_of_earlier_months_is_applied_to_later_ones(spark, workdir):
    rows = [
        (1, "A", 1, 1, 100.0), (2, "A", 1, 2, 50.0), (3, "A", 1, 3, 30.0),
        (4, "A", 2, 2, 100.0), (5, "A", 2, 3, 100.0),
        (6, "A", 3, 3, 40.0), (7, "A", 3, 4, 999.0),  # the last is reported after the latest claim month
        (1, "A", 1, 3, 700.0),  # a correction does not count
        (8, "B", 3, 3, -5.0), (9, None, 3, 3, 1.0), (10, "B", None, 3, 1.0), (11, "B", 3, 3, float("nan")),
    ]
    # Growth: (150 + 200) / (100 + 100) = 1.75 after one month, 180 / 150 = 1.2 after two.
    assert _estimate(spark, workdir, rows) == {
        ("A", 1): (180.0, 180.0), ("A", 2): (200.0, 240.0), ("A", 3): (40.0, 84.0), ("B", 3): (-5.0, -5.0),
    }


def test_no_claims_give_no_rows(spark, workdir):
    assert _estimate(spark, workdir, []) == {}
