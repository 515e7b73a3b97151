"""Readers for the claims tables stored as Parquet in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimcast.schema import SHEET_ROW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and projections push down to the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warranty claims table: one row per claim submission, 41 columns."""
    return read_table(spark, data_dir, "warranty_claims")


def read_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle master: one row per vehicle version."""
    return read_table(spark, data_dir, "vehicles")


def read_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "components")


def read_dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dealers")


def read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw dealer workbook rows, every cell as text, read with the declared schema."""
    return spark.read.schema(SHEET_ROW_SCHEMA).parquet(table_path(data_dir, "claim_sheet_rows"))
