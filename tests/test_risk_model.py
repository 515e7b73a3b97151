"""The risk model on a planted signal, and the saved model's reload."""

from __future__ import annotations

import os

import numpy as np
import pytest
from claimcast.operators.metrics import exact_auc


@pytest.fixture(scope="module")
def planted(spark):
    """2,000 made-up labelled claims; the label depends on one measure and one category."""
    rng = np.random.default_rng(42)
    n = 2000
    usage = rng.gamma(2.0, 50.0, size=n)
    use_case = rng.choice(["Cargo", "Passenger", "Fleet"], size=n)
    noise = rng.normal(size=n)
    logit = -3.2 + 0.025 * usage + 1.6 * (use_case == "Fleet") + 0.3 * noise
    label = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [
        (int(10_000 + i), int(500 + i % 700), None, float(usage[i]), float(rng.normal()), str(use_case[i]),
         str(rng.choice(["A", "B"])), int(label[i]))
        for i in range(n)
    ]
    schema = ("claim_id long, vehicle_id long, claim_date timestamp_ntz, avg_daily_km double, "
              "ambient_temp_celsius double, use_case string, model_variant string, target_claim_next_3m int")
    return spark.createDataFrame(rows, schema)


def test_exact_auc_of_constant_score_is_half(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (0, 0.5)], "label int, s double")
    assert exact_auc(df, "label", "s").first()["auc"] == pytest.approx(0.5)


def test_jobs_side_by_side_do_not_wait_for_each_other(spark):
    """Each job meets the others while it runs, and results keep their order."""
    from threading import Barrier

    from claimcast.session import side_by_side

    meeting = Barrier(3, timeout=60)

    def job(rows):
        meeting.wait()
        return spark.range(rows).count()

    assert side_by_side(spark, *[lambda n=n: job(n) for n in (3, 1, 2)]) == [3, 1, 2]
    assert side_by_side(spark) == []
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, lambda: 1 // 0, lambda: 1)
