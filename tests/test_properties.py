"""Property checks: labels and global ranks equal a brute-force answer for random
small claim sets, whatever the partitioning or hot-group threshold."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimcast.operators.labels import add_claim_labels
from claimcast.operators.ordered import global_row_number

BASE = dt.datetime(2024, 1, 1)

# Made-up claims: (claim id offset, vehicle or None, day offset or None, hour).
claim_rows = st.lists(
    st.tuples(
        st.integers(0, 10_000),
        st.one_of(st.none(), st.integers(1, 4)),
        st.one_of(st.none(), st.integers(0, 400)),
        st.integers(0, 23),
    ),
    min_size=1,
    max_size=40,
    unique_by=lambda r: r[0],
)


def brute_labels(rows, horizon_days=90):
    out = {}
    for cid, veh, day, hour in rows:
        out[cid] = 0
    by_vehicle = {}
    for cid, veh, day, hour in rows:
        if veh is not None:
            by_vehicle.setdefault(veh, []).append((cid, day, hour))
    for claims in by_vehicle.values():
        claims.sort(key=lambda c: (c[1] is None, c[1] if c[1] is not None else 0, c[2] if c[1] is not None else 0, c[0]))
        for a, b in zip(claims, claims[1:]):
            if a[1] is None or b[1] is None:
                continue
            ta = BASE + dt.timedelta(days=a[1], hours=a[2])
            tb = BASE + dt.timedelta(days=b[1], hours=b[2])
            out[a[0]] = int((tb - ta).days <= horizon_days)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=claim_rows, partitions=st.sampled_from([1, 3, 8]))
def test_labels_match_brute_force(spark, rows, partitions):
    data = [
        (cid, veh, None if day is None else BASE + dt.timedelta(days=day, hours=hour))
        for cid, veh, day, hour in rows
    ]
    df = spark.createDataFrame(data, "claim_id long, vehicle_id long, claim_date timestamp_ntz").repartition(partitions)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = {r["claim_id"]: r["target_claim_next_3m"] for r in add_claim_labels(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == brute_labels(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=60),
       buckets=st.sampled_from([1, 2, 7]))
def test_global_rank_matches_sort(spark, values, buckets):
    df = spark.createDataFrame(list(enumerate(values)), "id long, v long")
    got = {r["id"]: r["rn"] for r in global_row_number(
        df, [F.col("v").desc_nulls_last(), F.col("id")], "rn", buckets).collect()}
    order = sorted(range(len(values)), key=lambda i: (values[i] is None, -(values[i] or 0), i))
    assert got == {i: k + 1 for k, i in enumerate(order)}
