"""Hand-computed edge cases of the operators, on small rows built here (the claims,
dates and amounts are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimcast.functions.features import add_derived_features, season_sin_cos
from claimcast.operators.labels import add_claim_labels
from claimcast.operators.metrics import (
    confusion_counts,
    exact_auc,
    forecast_errors,
    with_classification_rates,
)
from claimcast.operators.series import (
    backtest_split,
    blend_bands,
    forecast_anchor,
    gap_filled,
    interval_80_from_95,
    monthly_cost,
)
from claimcast.plans.claims import latest_claims
from claimcast.plans.scores import band_summary
from claimcast.plans.series import error_summary, month_trend, repeat_last, summarize_forecast
from claimcast.plans.splits import positive_weight


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


LABEL_ROWS = [
    (1, 1, "2024-01-01", 1, False),   # exactly 90 days
    (2, 1, "2024-03-31", 0, False),   # 91 days
    (3, 1, "2024-06-30", 0, True),    # last claim
    (4, 2, "2024-02-10", 1, False),   # same-day repeat
    (5, 2, "2024-02-10", 0, True),    # tie goes to the higher id
    (6, 3, "2024-01-01 02:00", 1, False),  # 90 days 23 hours
    (7, 3, "2024-04-01 01:00", 0, True),
    (8, 4, "2024-05-01", 0, False),   # next date is null
    (9, 4, None, 0, True),            # null date sorts last
    (10, None, "2024-01-01", 0, False),
    (11, None, "2024-01-02", 0, False),
]


@pytest.fixture()
def label_rows(spark):
    schema = "claim_id long, vehicle_id long, claim_date timestamp_ntz"
    return spark.createDataFrame([(c, v, ts(d)) for c, v, d, _, _ in LABEL_ROWS], schema)


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_labels_and_latest(spark, label_rows, buckets):
    spark.conf.set("spark.sql.shuffle.partitions", str(buckets))
    try:
        labelled = add_claim_labels(label_rows)
        got = {r["claim_id"]: r["target_claim_next_3m"] for r in labelled.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == {c: lab for c, _, _, lab, _ in LABEL_ROWS}
    latest = {r["claim_id"] for r in latest_claims(label_rows).collect()}
    assert latest == {c for c, _, _, _, is_latest in LABEL_ROWS if is_latest}


def test_ratios_and_season(spark):
    from claimcast.schema import CLAIMS_SCHEMA

    base = {f.name: None for f in CLAIMS_SCHEMA.fields}
    rows = []
    for season, labour in [("Spring", 200.0), ("SUMMER", 0.0), ("monsoon", 200.0), ("autumn", 200.0),
                           ("winter", 200.0), ("rainy", 200.0), (" Winter ", 200.0)]:
        r = dict(base)
        r.update(parts_cost_inr=600.0, labour_cost_inr=labour, total_claim_cost_inr=800.0,
                 odometer_at_failure_km=12000.0, months_in_service=10.0, warranty_coverage_months=40.0,
                 season=season, claim_date=dt.datetime(2024, 5, 17, 8, 30))
        rows.append(r)
    df = spark.createDataFrame([tuple(r[f.name] for f in CLAIMS_SCHEMA.fields) for r in rows], CLAIMS_SCHEMA)
    out = add_derived_features(df).collect()
    first = out[0]
    assert first["parts_to_labour_ratio"] == pytest.approx(3.0)
    assert first["cost_per_km"] == pytest.approx(800 / 12000)
    assert first["avg_daily_usage_ratio"] == pytest.approx(40.0)
    assert first["service_coverage_ratio"] == pytest.approx(0.25)
    assert first["claim_month"] == dt.date(2024, 5, 1)
    assert out[1]["parts_to_labour_ratio"] is None
    expected = [(0, 1), (1, 0), (0, -1), (-1, 0), (0, 1)]
    for row, (s, c) in zip(out, expected):
        assert row["season_sin"] == pytest.approx(s, abs=1e-12)
        assert row["season_cos"] == pytest.approx(c, abs=1e-12)
    assert out[5]["season_sin"] is None and out[6]["season_sin"] is None


def test_positive_weight(spark):
    df = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "label int")
    assert positive_weight(df).first()["positive_weight"] == 4.0
    df = spark.createDataFrame([(0,)] * 8, "label int")
    assert positive_weight(df).first()["positive_weight"] == 8.0


def test_classification_metrics(spark):
    pairs = [(1, .9), (0, .8), (1, .5), (0, .5), (1, .3), (0, .2), (0, .1), (0, .1)]
    df = spark.createDataFrame(pairs, "label int, score double")
    m = with_classification_rates(confusion_counts(df, "label", "score")).first()
    assert (m["tn"], m["fp"], m["fn"], m["tp"]) == (3, 2, 1, 2)
    assert m["precision"] == pytest.approx(0.5)
    assert m["recall"] == pytest.approx(2 / 3)
    assert m["f1"] == pytest.approx(0.571429, abs=1e-6)
    assert m["accuracy"] == pytest.approx(0.625)
    assert m["specificity"] == pytest.approx(0.6)
    assert exact_auc(df, "label", "score").first()["auc"] == pytest.approx(0.766667, abs=1e-6)


def test_auc_undefined_for_one_class(spark):
    df = spark.createDataFrame([(0, .3), (0, .4)], "label int, score double")
    assert exact_auc(df, "label", "score").first()["auc"] is None


def test_forecast_errors(spark):
    df = spark.createDataFrame([(100.0, 110.0), (0.0, 5.0), (10.0, 70.0), (200.0, 150.0)], "a double, p double")
    e = forecast_errors(df, "a", "p").first()
    assert e["rmse"] == pytest.approx(39.449335, abs=1e-6)
    assert e["mae"] == pytest.approx(31.25)
    assert e["mape"] == pytest.approx(17.5)


def test_monthly_gap_fill_and_short_fallback(spark):
    df = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 5), 100.0), ("A", dt.datetime(2024, 1, 20), 50.0),
         ("A", dt.datetime(2024, 3, 9), 30.0)],
        "model_variant string, claim_date timestamp_ntz, total_claim_cost_inr double",
    )
    filled = gap_filled(monthly_cost(df, ["model_variant"]), ["model_variant"])
    assert [(r["month"], r["cost"]) for r in filled.orderBy("month").collect()] == [
        (dt.date(2024, 1, 1), 150.0), (dt.date(2024, 2, 1), 0.0), (dt.date(2024, 3, 1), 30.0)
    ]
    fc = repeat_last(filled, ["model_variant"]).collect()
    assert len(fc) == 12
    assert all(r["forecasted_cost"] == r["lower_ci_95"] == r["upper_ci_80"] == 30.0 for r in fc)


def test_interval_and_blend(spark):
    lo, hi = interval_80_from_95(F.lit(100.0), F.lit(60.8), F.lit(139.2))
    r = spark.range(1).select(lo.alias("lo"), hi.alias("hi")).first()
    assert r["lo"] == pytest.approx(74.368) and r["hi"] == pytest.approx(125.632)
    cols = ["forecasted_cost", "lower_ci_80", "upper_ci_80", "lower_ci_95", "upper_ci_95"]
    a = spark.createDataFrame([(1, *[100.0] * 5)], ["step", *cols])
    b = spark.createDataFrame([(1, *[200.0] * 5)], ["step", *cols])
    assert blend_bands(a, b, ["step"]).first()["forecasted_cost"] == pytest.approx(140.0)


def test_forecast_anchor(spark):
    r = spark.range(1).select(
        forecast_anchor(F.lit("2025-01-01")).alias("a"), forecast_anchor(F.lit("2025-01-15")).alias("b")
    ).first()
    assert (r["a"], r["b"]) == (dt.date(2025, 1, 1), dt.date(2025, 2, 1))


def test_backtest_split_lengths(spark):
    bounds = spark.createDataFrame(
        [(n, dt.date(2020, 1, 1), dt.date(2020, n, 1) if n <= 12 else dt.date(2021, n - 12, 1)) for n in (6, 7, 8, 11, 12)],
        "n int, first_month date, last_month date",
    )
    got = sorted((r["months"], r["horizon"], r["defined"]) for r in backtest_split(bounds, ["n"]).collect())
    assert got == [(6, 1, False), (7, 1, True), (8, 2, True), (11, 2, True), (12, 3, True)]


def test_risk_bands(spark):
    df = spark.createDataFrame([(0.71,), (0.70,), (0.30,), (0.29,), (None,)], "risk_score double")
    got = {r["band"]: (r["vehicles"], r["share_pct"]) for r in band_summary(df).collect()}
    assert got == {"high": (1, 25.0), "medium": (2, 50.0), "low": (1, 25.0)}


def test_summary_and_trend(spark):
    pf = spark.createDataFrame(
        [(dt.date(2025, m, 1), v) for m, v in zip(range(1, 5), [100.0, 150.0, 150.0, 120.0])],
        "date date, forecasted_cost double",
    )
    s = summarize_forecast(pf).first()
    assert s["total_cost"] == 520.0 and s["mean_cost"] == 130.0
    assert s["std_cost"] == pytest.approx(24.494897, abs=1e-6)
    assert s["highest_month"] == dt.date(2025, 2, 1) and s["lowest_month"] == dt.date(2025, 1, 1)
    changes = [r["change"] for r in month_trend(pf).orderBy("date").collect()]
    assert changes == [None, 50.0, 0.0, -30.0]


def test_error_summary(spark):
    df = spark.createDataFrame([(10.0, None), (30.0, None), (None, None)], "rmse double, mape double")
    df = df.withColumn("mae", F.col("rmse"))
    r = error_summary(df).first()
    assert r["rmse"] == 20.0 and r["mape"] is None and r["variants"] == 3 and r["scored"] == 2


def test_season_helper_handles_null(spark):
    s, c = season_sin_cos(F.lit(None).cast("string"))
    r = spark.range(1).select(s.alias("s"), c.alias("c")).first()
    assert r["s"] is None and r["c"] is None


def test_last_window_score(spark):
    from claimcast.operators.metrics import last_window_score

    actuals = spark.createDataFrame(
        [("A", i, v) for i, v in enumerate([5.0, 5.0, 5.0, 5.0, 100.0, 0.0, 10.0, 200.0])]
        + [("B", i, 1.0) for i in range(5)],
        "k string, idx int, cost double",
    )
    forecasts = spark.createDataFrame(
        [("A", s, v) for s, v in zip(range(1, 6), [110.0, 5.0, 70.0, 150.0, 999.0])]
        + [("B", s, 1.0) for s in range(1, 6)],
        "k string, step int, forecasted_cost double",
    )
    got = {r["k"]: r for r in last_window_score(actuals, forecasts, ["k"], 4).collect()}
    assert got["A"]["rmse"] == pytest.approx(39.449335, abs=1e-6)
    assert got["A"]["mape"] == pytest.approx(17.5)
    assert got["B"]["rmse"] is None


def test_training_rows_have_no_nonfinite_values(spark, odd_dir):
    from claimcast.plans.common import load_training_rows

    rows = load_training_rows(spark, odd_dir)
    numbers = [f.name for f in rows.schema if f.dataType.typeName() == "double"]
    found = rows.select(*[F.count_if(F.isnan(c) | (F.abs(c) == float("inf"))).alias(c) for c in numbers]).first()
    assert len(numbers) > 13 and not any(found)
