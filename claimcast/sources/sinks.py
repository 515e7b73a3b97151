"""Writers for result tables and the metrics document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimcast.session import scratch_path


def resolve_output(spark: SparkSession, path: str) -> str:
    """An absolute path or URI is used as given; a bare name becomes a fresh
    folder below the session's shared work folder."""
    if "://" in path or os.path.isabs(path):
        return path
    return scratch_path(spark, path)


def write_table(
    df: DataFrame,
    path: str,
    spark: SparkSession | None = None,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` to a new folder and return where it went.  CSV gets a header row.

    Nothing is replaced: writing to an existing path is an error, so a path
    passed in by a caller is never cleared.
    """
    target = resolve_output(spark or df.sparkSession, path)
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def write_and_reload(df: DataFrame, path: str, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting the lineage."""
    session = spark or df.sparkSession
    target = write_table(df, path, session)
    return session.read.parquet(target)


def write_document(df: DataFrame, path: str, spark: SparkSession | None = None) -> str:
    """Write a one-row document as JSON, keeping null fields (undefined metrics stay null)."""
    target = resolve_output(spark or df.sparkSession, path)
    df.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", False).json(target)
    return target


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    hpath, fs = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "ok\n") -> None:
    """Create a small marker file, on any file system Spark can reach.

    An existing file is left alone (creating it again is an error).
    """
    hpath, fs = _filesystem(spark, path)
    stream = fs.create(hpath, False)
    stream.write(bytearray(text.encode()))
    stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Text of a small marker file."""
    hpath, fs = _filesystem(spark, path)
    stream = fs.open(hpath)
    jvm = spark.sparkContext._jvm
    text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return str(text)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    hpath, fs = _filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))
