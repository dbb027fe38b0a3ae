"""Batch jobs: the daily ETL run, the analysis run and the curated stores.

Every job writes into a folder under the session's shared checkpoint folder
(``alertlens.session``) unless given an explicit output folder, and replaces
its outputs on rerun, so a run stopped midway is repaired by running again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alertlens import schemas
from alertlens.operators import anomaly, enrich, metrics, ordering, quality, scorecard
from alertlens.plans.common import enriched, input_key
from alertlens.plans.anomalies import DETECTED_SOURCE_ANOMALIES_SQL
from alertlens.plans.ingest import QUARANTINED_ALERTS_SQL
from alertlens.plans.scorecard import (
    ALERTS_ENRICHED_SQL,
    ANALYST_PERFORMANCE_SQL,
    DAILY_TREND_SQL,
    DAILY_VOLUME_BY_SOURCE_SQL,
    KPI_SUMMARY_SQL,
    RISK_BY_BUSINESS_UNIT_SQL,
    SEVERITY_BY_SOURCE_SQL,
)
from alertlens.session import job_folder
from alertlens.sources import curated, tables

REPORT_SCHEMA = "table_name string, row_count bigint"

ALERT_ETL_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql}) t"
    for name, sql in [
        ("quarantined_alerts", QUARANTINED_ALERTS_SQL),
        ("alerts_enriched", ALERTS_ENRICHED_SQL),
        ("daily_volume_by_source", DAILY_VOLUME_BY_SOURCE_SQL),
        ("kpi_summary", KPI_SUMMARY_SQL),
        ("severity_by_source", SEVERITY_BY_SOURCE_SQL),
        ("analyst_performance", ANALYST_PERFORMANCE_SQL),
        ("risk_by_business_unit", RISK_BY_BUSINESS_UNIT_SQL),
    ]
)

ANOMALY_ANALYSIS_RUN_SQL = DETECTED_SOURCE_ANOMALIES_SQL

PARTITIONED_ALERT_STORE_SQL = (
    f"SELECT alert_date, alert_count AS row_count FROM ({DAILY_TREND_SQL}) t"
)

RAW_ALERT_EXPORT_SQL = f"""
SELECT alert_id, alert_timestamp, source_system, alert_type, severity, assigned_analyst,
  asset_id, status, time_to_triage_minutes, false_positive
FROM ({ALERTS_ENRICHED_SQL}) enr
"""

CURATED_CSV_ROUND_TRIP_SQL = ALERTS_ENRICHED_SQL

# Reading order of the small curated aggregates (they are sorted before writing).
CURATED_ORDER = {
    "daily_volume_by_source": lambda df: ordering.sort_by_keys(df, ["alert_date", "source_system"]),
    "kpi_summary": lambda df: df,
    "severity_by_source": lambda df: ordering.sort_by_keys(df, ["source_system", "severity"]),
    "analyst_performance": lambda df: ordering.sort_by_metric(
        df, "alerts_triaged", ["assigned_analyst", "analyst_shift"]
    ),
    "risk_by_business_unit": lambda df: ordering.sort_by_keys(
        df, ["business_unit", "asset_criticality"]
    ),
}

# The raw alert layout: the ten payload columns in feed order, typed.
RAW_LAYOUT = list(schemas.PAYLOAD_COLUMNS)
RAW_EXPORT_SCHEMA = StructType([f for f in schemas.TYPED_ALERTS.fields if f.name in RAW_LAYOUT])


def _write_counted(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> int:
    """Write ``df`` and return its row count, observed during the write itself."""
    obs = Observation()
    curated.write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, fmt, partition_by)
    return int(obs.get["rows"])


def run_etl(
    spark: SparkSession,
    root: str,
    out: str,
    fmt: str = "parquet",
    input_fmt: str = "parquet",
) -> list[tuple[str, int]]:
    """Ingest, validate, quarantine, enrich and write the curated tables to ``out``.

    The enriched table is written once; the five aggregates come from one
    grouping-sets pass over the stored copy, written as a small rollup table
    and split from there, so the feed is joined once and the enriched table
    scanned once per run. ``input_fmt`` 'csv' reads header-bearing CSV inputs
    with the declared schemas. Returns (table name, rows written) for every
    output.
    """
    feed = tables.read_alert_feed(spark, root, input_fmt)
    assets = tables.read_asset_inventory(spark, root, input_fmt)
    roster = tables.read_analyst_roster(spark, root, input_fmt)

    written: list[tuple[str, int]] = []
    checked = quality.with_dq_failures(quality.typed_alerts(feed))
    quarantine = quality.quarantined_rows(checked)
    if fmt == "csv":
        quarantine = quarantine.withColumn("dq_failures", F.array_join("dq_failures", ";"))
    written.append(("quarantined_alerts", _write_counted(quarantine, f"{out}/quarantined_alerts", fmt)))

    valid = quality.valid_alerts(feed)
    enr = enrich.alerts_enriched(valid, assets, roster, feed)
    written.append(("alerts_enriched", _write_counted(enr, f"{out}/alerts_enriched", fmt)))
    stored = curated.read_table(spark, f"{out}/alerts_enriched", schemas.ALERTS_ENRICHED, fmt)

    rollup_path = f"{out}/_curated_rollup"
    curated.write_table(metrics.scorecard_rollup(stored), rollup_path)
    rollup = spark.read.parquet(rollup_path)
    for name, df in metrics.split_rollup(rollup).items():
        written.append((name, _write_counted(CURATED_ORDER[name](df), f"{out}/{name}", fmt)))
    return written


def run_analysis(
    spark: SparkSession, curated_dir: str, out: str, fmt: str = "parquet"
) -> dict[str, int]:
    """Score daily volume per source and write the analysis tables to ``out``.

    Reads the curated tables with declared types; returns rows written per table.
    """
    daily = curated.read_table(
        spark, f"{curated_dir}/daily_volume_by_source", schemas.DAILY_VOLUME_BY_SOURCE, fmt
    )
    enr = curated.read_table(spark, f"{curated_dir}/alerts_enriched", schemas.ALERTS_ENRICHED, fmt)
    kpi = curated.read_table(spark, f"{curated_dir}/kpi_summary", schemas.KPI_SUMMARY, fmt)
    perf = curated.read_table(
        spark, f"{curated_dir}/analyst_performance", schemas.ANALYST_PERFORMANCE, fmt
    )

    counts: dict[str, int] = {}
    scored_path = f"{out}/source_volume_anomalies"
    counts["source_volume_anomalies"] = _write_counted(anomaly.source_volume_anomalies(daily), scored_path)
    scored = spark.read.parquet(scored_path)
    detected = anomaly.detected_anomalies(scored)
    shift = metrics.shift_performance(enr)
    fp = metrics.false_positives_by_source(enr)
    outputs = {
        "detected_source_anomalies": detected,
        "shift_performance": shift,
        "top_breach_analysts": scorecard.top_breach_analysts(perf),
        "false_positives_by_source": fp,
        "findings_summary": scorecard.findings_summary(kpi, detected, fp, shift),
    }
    for name, df in outputs.items():
        counts[name] = _write_counted(df, f"{out}/{name}")
    return counts


def alert_etl_run(spark: SparkSession, root: str) -> DataFrame:
    """Daily batch job over ``root``; one row per curated table with rows written."""
    out = job_folder(spark, "alert_etl", input_key(root))
    return spark.createDataFrame(run_etl(spark, root, out), REPORT_SCHEMA)


def anomaly_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    """Analysis job: refresh the curated tables, score them and write the analysis tables.

    Returns the detected spikes as written.
    """
    curated_dir = job_folder(spark, "anomaly_analysis")
    run_etl(spark, root, curated_dir)
    out = job_folder(spark, "anomaly_analysis")
    run_analysis(spark, curated_dir, out)
    return spark.read.parquet(f"{out}/detected_source_anomalies")


def write_partitioned_store(enriched: DataFrame, path: str) -> DataFrame:
    """Write enriched alerts partitioned by alert_date, replacing only the dates present.

    Returns the stored rows of the dates just written; other dates in the store
    are left untouched and not read. The write itself tells which dates it saw.
    """
    seen = Observation()
    clustered = curated.clustered_by(enriched, "alert_date")
    observed = clustered.observe(seen, F.collect_set("alert_date").alias("dates"))
    curated.write_table(observed, path, "parquet", partition_by=["alert_date"])
    stored = enriched.sparkSession.read.schema(schemas.ALERTS_ENRICHED).parquet(path)
    return stored.filter(F.col("alert_date").isin(seen.get["dates"])).select(*schemas.ALERTS_ENRICHED.fieldNames())


def partitioned_alert_store(spark: SparkSession, root: str) -> DataFrame:
    """Store enriched alerts by date; one row per stored date with its row count."""
    path = job_folder(spark, "alert_store", input_key(root))
    stored = write_partitioned_store(enriched(spark, root), path)
    return stored.groupBy("alert_date").agg(F.count(F.lit(1)).alias("row_count"))


def raw_alert_export(spark: SparkSession, root: str) -> DataFrame:
    """Export enriched alerts in the ten-column raw layout as CSV; returns the export read back."""
    path = job_folder(spark, "raw_export")
    curated.write_table(enriched(spark, root).select(*RAW_LAYOUT), path, "csv")
    return curated.read_table(spark, path, RAW_EXPORT_SCHEMA, "csv")


def curated_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write enriched alerts as CSV with a header and read them back with declared types."""
    path = job_folder(spark, "csv_round_trip")
    curated.write_table(enriched(spark, root), path, "csv")
    return curated.read_table(spark, path, schemas.ALERTS_ENRICHED, "csv")
