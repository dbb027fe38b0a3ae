"""Loading helpers shared by the named queries."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from alertlens.operators import enrich, quality
from alertlens.session import job_folder
from alertlens.sources import tables


def typed_feed(spark: SparkSession, root: str) -> DataFrame:
    return quality.typed_alerts(tables.read_alert_feed(spark, root))


def checked_feed(spark: SparkSession, root: str) -> DataFrame:
    return quality.with_dq_failures(typed_feed(spark, root))


def valid_feed(spark: SparkSession, root: str) -> DataFrame:
    return quality.valid_alerts(tables.read_alert_feed(spark, root))


def enriched(spark: SparkSession, root: str) -> DataFrame:
    """Enriched alerts built from the raw tables of ``root``."""
    return enrich.alerts_enriched(
        valid_feed(spark, root),
        tables.read_asset_inventory(spark, root),
        tables.read_analyst_roster(spark, root),
        tables.read_alert_feed(spark, root),
    )


def enriched_events(spark: SparkSession, root: str) -> DataFrame:
    """Enriched alerts of ``root`` without asset attributes; same rows as ``enriched``."""
    return enrich.enriched_events(
        valid_feed(spark, root),
        tables.read_asset_inventory(spark, root),
        tables.read_analyst_roster(spark, root),
    )


def input_key(root: str) -> str:
    """A folder name for outputs that a later run over the same input replaces."""
    return hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]


def publish(
    df: DataFrame, spark: SparkSession, job: str, name: str, run: str | None = None
) -> DataFrame:
    """Write ``df`` as a Parquet table of the job and return the table read back.

    Each call writes to a fresh folder, so an earlier result stays readable; a
    ``run`` name makes the write replace that run's previous output. The
    read-back frame starts a fresh lineage from the stored files.
    """
    path = f"{job_folder(spark, job, run)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
