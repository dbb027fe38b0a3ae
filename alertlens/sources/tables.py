"""Read the input tables of a table folder with declared schemas.

A table folder holds one data set per table, named ``<table>.parquet`` (the
default) or ``<table>.csv`` (header-bearing text, as alert tools often export).
Declaring the schema skips inference and, for Parquet, lets the scan prune
columns and push filters into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertlens import schemas
from alertlens.sources import curated


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table by name with its declared schema."""
    schema = schemas.INPUTS[name]
    if fmt == "csv":
        return curated.read_csv(spark, table_path(root, name, fmt), schema)
    return spark.read.schema(schema).parquet(table_path(root, name, fmt))


def read_alert_feed(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The raw alert feed: ten payload texts plus batch_id and ingested_at."""
    return read_table(spark, root, "alert_feed", fmt)


def read_asset_inventory(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, root, "asset_inventory", fmt)


def read_analyst_roster(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, root, "analyst_roster", fmt)


def read_burst_plan(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, root, "burst_plan", fmt)


def read_shift_hours(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shift_hours")
