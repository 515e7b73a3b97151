"""Feature drift: none between equal periods, undefined without an earlier period."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from claimcast.plans.drift import risk_feature_drift
from claimcast.sources.tables import read_claims


def _drift(spark, folder, claims):
    claims.write.parquet(os.path.join(folder, "warranty_claims.parquet"))
    return {r.feature: r.psi for r in risk_feature_drift(spark, folder).collect()}


def test_the_same_claims_a_year_later_show_no_drift(spark, odd_dir, workdir):
    late = read_claims(spark, odd_dir).filter("claim_date >= '2024-10-01'")
    earlier = late.withColumns(
        {"claim_id": F.col("claim_id") + 10**9, "claim_date": F.expr("claim_date - INTERVAL 1 YEAR")}
    )
    drift = _drift(spark, workdir, late.unionByName(earlier))
    assert len(drift) == 35
    assert all(psi == pytest.approx(0, abs=1e-12) for psi in drift.values())


def test_without_an_earlier_period_drift_is_null(spark, odd_dir, workdir):
    late = read_claims(spark, odd_dir).filter("claim_date >= '2024-10-01'")
    assert set(_drift(spark, os.path.join(workdir, "late"), late).values()) == {None}
    nothing = _drift(spark, os.path.join(workdir, "none"), late.limit(0))
    assert len(nothing) == 35 and set(nothing.values()) == {None}
