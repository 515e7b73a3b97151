"""Spark session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "claimcast",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
    driver_memory: str = "12g",
) -> SparkSession:
    """Build (or fetch) a session with the settings the jobs expect.

    Timestamps in the claims tables are zone-less, so the session zone is pinned
    to UTC; AQE is on so shuffle partitions coalesce and skewed joins split at
    run time.  The web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach; the
    jobs write intermediate tables and streaming progress below it.  Only a
    local-mode session without the setting gets a private folder, created
    here and recorded back into the session.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder all executors share"
            )
        value = tempfile.mkdtemp(prefix="claimcast-")
        spark.conf.set(CHECKPOINT_CONF, value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(value, "rdd-checkpoints"))
    return value


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "claimcast", name, uuid.uuid4().hex)


def num_buckets(spark: SparkSession) -> int:
    """Bucket count for range-partitioned helpers: the session's shuffle width."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def side_by_side(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run jobs that don't need each other at the same time, so that one with few tasks leaves no
    cores idle; their results in the given order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [job.result() for job in running]


_SHIPPED: set[int] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers.

    Grouped pandas jobs pickle functions of this package by reference, so
    executors must be able to import it.  When it is not installed there, the
    package's source files are zipped once per application into the shared
    folder and added with ``addPyFile``.
    """
    with _SHIPPING:
        _ship_once(spark)


def _ship_once(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = id(sc)
    if key in _SHIPPED:
        return
    import zipfile
    from pathlib import Path

    root = Path(__file__).resolve().parent
    base = shared_dir(spark)
    if "://" in base:
        # A remote shared folder cannot be written with local file calls; the
        # archive is built beside the driver and Spark serves it to executors.
        target_dir = tempfile.mkdtemp(prefix="claimcast-package-")
    else:
        target_dir = os.path.join(base, "claimcast-package", uuid.uuid4().hex)
        os.makedirs(target_dir, exist_ok=True)
    archive = os.path.join(target_dir, "claimcast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(root.rglob("*.py")):
            zf.write(path, os.path.join("claimcast", path.relative_to(root).as_posix()))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
