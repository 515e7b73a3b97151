"""Order-dependent operators that stay parallel when one group is huge.

A window with no partition key runs in a single task, and a window keyed by a
group puts a whole group in one task.  Both break down when the table is large
or one key (a fleet vehicle, a central dealer, a single score value) holds a
large share of the rows.  Where groups can be large, and for global orders, the helpers here
range-partition on (group keys, order keys), so every bucket holds a contiguous slice of the order of roughly
equal size, however skewed the keys.  Work inside a bucket is an ordinary
window; what crosses bucket borders is carried by a small per-bucket summary
table (one row per bucket and group present in it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast.session import num_buckets, shared_dir

BUCKET = "_range_bucket"


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def range_buckets(df: DataFrame, order: Sequence[str | Column], buckets: int | None = None) -> DataFrame:
    """Range-partition ``df`` by ``order`` and tag each row with its bucket number.

    Buckets are numbered in sort order.  The partitioner samples the composite
    key, so a heavily repeated leading key is still split across buckets by the
    keys after it.

    The helpers below read the bucketed rows more than once, and each read
    would sample its own range bounds, so the tagged rows are written once to
    the shared checkpoint folder (reliable ``checkpoint``; this also cuts the
    lineage and survives lost executors).  Callers pass only the columns they
    need, which keeps that write narrow.
    """
    shared_dir(df.sparkSession)
    n = buckets or num_buckets(df.sparkSession)
    tagged = df.repartitionByRange(n, *_cols(order)).withColumn(BUCKET, F.spark_partition_id())
    return durable(tagged)


def durable(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    The rows are persisted while the checkpoint is written so they are
    computed once, then released.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = kept.checkpoint(eager=True)
    kept.unpersist()
    return written


def global_row_number(
    df: DataFrame,
    order: Sequence[str | Column],
    out_col: str = "row_number",
    buckets: int | None = None,
) -> DataFrame:
    """Number all rows 1..N in ``order`` without moving them to one task.

    ``order`` must be a total order (end it with a unique key) for the numbers
    to be reproducible.  Rows are range-partitioned and sorted inside each
    bucket; a row's position in its bucket is read off
    ``monotonically_increasing_id`` in that same stage (no second shuffle),
    and bucket sizes are summed into running offsets on a table of one row
    per bucket, which is broadcast back.
    """
    shared_dir(df.sparkSession)
    n = buckets or num_buckets(df.sparkSession)
    cols = _cols(order)
    tagged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumns(
            {
                BUCKET: F.spark_partition_id(),
                "_local_rn": F.monotonically_increasing_id()
                - F.shiftleft(F.spark_partition_id().cast("long"), 33)
                + 1,
            }
        )
    )
    tagged = durable(tagged)
    sizes = tagged.groupBy(BUCKET).agg(F.max("_local_rn").alias("_bucket_rows"))
    offsets = sizes.select(
        BUCKET,
        F.coalesce(
            F.sum("_bucket_rows").over(
                Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), BUCKET)
        .withColumn(out_col, (F.col("_local_rn") + F.col("_offset")).cast("long"))
        .drop(BUCKET, "_local_rn", "_offset")
    )


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str],
    suffix: str = "_before",
    buckets: int | None = None,
    broadcast_offsets: bool = False,
) -> DataFrame:
    """Add, per row, the sum of each ``values`` column over earlier rows of its group.

    "Earlier" is strict row order by ``order`` within ``group``.  Rows are
    range-partitioned on (group, order); inside a bucket a window gives the
    local running sum, and a table of per-(bucket, group) totals supplies what
    earlier buckets contributed.  That table has one row per group and bucket it
    meets, so it is broadcast only when the caller knows the groups are few.
    """
    keys = list(group)
    ranged = range_buckets(df, [*keys, *order], buckets)
    w_local = (
        Window.partitionBy(BUCKET, *keys)
        .orderBy(*_cols(order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = ranged.withColumns(
        {f"_local_{v}": F.coalesce(F.sum(v).over(w_local), F.lit(0)) for v in values}
    )
    totals = ranged.groupBy(BUCKET, *keys).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    w_off = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        BUCKET,
        *keys,
        *[F.coalesce(F.sum(f"_tot_{v}").over(w_off), F.lit(0)).alias(f"_off_{v}") for v in values],
    )
    if broadcast_offsets:
        offsets = F.broadcast(offsets)
    # Null keys form a group like any other.
    offsets = offsets.withColumnsRenamed({c: f"_of_{c}" for c in (BUCKET, *keys)})
    same = F.col(BUCKET) == F.col(f"_of_{BUCKET}")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    joined = local.join(offsets, same)
    out = joined.withColumns(
        {f"{v}{suffix}": F.col(f"_local_{v}") + F.col(f"_off_{v}") for v in values}
    )
    return out.drop(*[f"_of_{c}" for c in (BUCKET, *keys)], BUCKET, *[f"_local_{v}" for v in values], *[f"_off_{v}" for v in values])


def next_in_group(
    df: DataFrame, group: Sequence[str], order: Sequence[str | Column], value: str, out_col: str
) -> DataFrame:
    """Add ``out_col``: ``value`` of the following row of the same group in ``order``
    (null for a group's last row).

    For groups that stay small however large the table is, such as the claims of
    one vehicle: a group is ordered in one task.
    """
    return df.withColumn(out_col, F.lead(value).over(Window.partitionBy(*group).orderBy(*_cols(order))))
