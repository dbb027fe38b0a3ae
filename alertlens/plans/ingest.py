"""Queries over the raw feed: typing, quality, quarantine and deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.operators import anomaly, deliveries, enrich, quality
from alertlens.plans.common import checked_feed, publish, typed_feed, valid_feed
from alertlens.plans.sqlparts import WS, event_time, number, pct
from alertlens.sources import tables

BACKLOG_AS_OF = dt.datetime(2025, 12, 1, 0, 0, 0)

TYPED_ALERTS_SQL = f"""
SELECT
  alert_id,
  {event_time('alert_timestamp')} AS alert_timestamp,
  source_system, alert_type, severity, assigned_analyst, asset_id, status,
  {number('time_to_triage_minutes')} AS time_to_triage_minutes,
  CASE WHEN lower(trim(false_positive, {WS})) IN ('true', 't', 'yes', 'y', '1') THEN true
       WHEN lower(trim(false_positive, {WS})) IN ('false', 'f', 'no', 'n', '0') THEN false
  END AS false_positive,
  batch_id, ingested_at
FROM alert_feed
"""

ALERT_QUALITY_CHECK_SQL = f"""
SELECT *, list_filter([
  CASE WHEN alert_id IS NULL THEN 'missing_alert_id' END,
  CASE WHEN alert_timestamp IS NULL THEN 'missing_timestamp' END,
  CASE WHEN severity IS NULL OR severity NOT IN ('Critical', 'High', 'Medium', 'Low')
       THEN 'invalid_severity' END,
  CASE WHEN time_to_triage_minutes IS NULL OR isnan(time_to_triage_minutes)
            OR time_to_triage_minutes < 0 THEN 'invalid_triage_minutes' END
], lambda x: x IS NOT NULL) AS dq_failures
FROM ({TYPED_ALERTS_SQL}) typed
"""

VALID_ALERTS_SQL = f"""
SELECT * EXCLUDE (dq_failures) FROM ({ALERT_QUALITY_CHECK_SQL}) checked
WHERE len(dq_failures) = 0
"""

QUARANTINED_ALERTS_SQL = f"""
SELECT * FROM ({ALERT_QUALITY_CHECK_SQL}) checked WHERE len(dq_failures) > 0
"""

QUARANTINE_REASON_SUMMARY_SQL = f"""
SELECT rule, source_system, count(*) AS failed_rows
FROM (SELECT unnest(dq_failures) AS rule, source_system FROM ({QUARANTINED_ALERTS_SQL}) q) r
GROUP BY ALL
"""

SEVERITY_SLA_LOOKUP_SQL = f"""
SELECT alert_id, severity, time_to_triage_minutes, target AS sla_target_minutes,
  CASE WHEN NOT isnan(time_to_triage_minutes) THEN time_to_triage_minutes > target END
    AS sla_breached
FROM (
  SELECT *, CAST(CASE severity WHEN 'Critical' THEN 30 WHEN 'High' THEN 120
    WHEN 'Medium' THEN 480 WHEN 'Low' THEN 1440 END AS INTEGER) AS target
  FROM ({TYPED_ALERTS_SQL}) typed
) t
"""

LATEST_ALERT_STATE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY ingested_at DESC, batch_id DESC,
    alert_id DESC NULLS LAST, alert_timestamp DESC NULLS LAST, source_system DESC NULLS LAST,
    alert_type DESC NULLS LAST, severity DESC NULLS LAST, assigned_analyst DESC NULLS LAST,
    asset_id DESC NULLS LAST, status DESC NULLS LAST, time_to_triage_minutes DESC NULLS LAST,
    false_positive DESC NULLS LAST) AS rn
  FROM alert_feed WHERE alert_id IS NOT NULL
) t WHERE rn = 1
"""

DUPLICATE_ALERT_REPORT_SQL = """
SELECT alert_id, count(*) AS deliveries,
  count(DISTINCT (alert_timestamp, source_system, alert_type, severity, assigned_analyst,
                  asset_id, status, time_to_triage_minutes, false_positive)) AS distinct_versions,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM alert_feed WHERE alert_id IS NOT NULL
GROUP BY alert_id HAVING count(*) > 1
"""

ASSET_KEY_CONFLICTS_SQL = """
SELECT asset_id, count(*) AS registrations,
  count(DISTINCT asset_criticality) AS criticality_values,
  count(DISTINCT (asset_criticality, business_unit, region)) > 1 AS conflicting
FROM asset_inventory GROUP BY asset_id HAVING count(*) > 1
"""

UNMATCHED_REFERENCES_SQL = f"""
SELECT 'asset' AS reference, asset_id AS value, count(*) AS alert_count
FROM ({VALID_ALERTS_SQL}) v
WHERE asset_id IS NULL OR asset_id NOT IN (SELECT asset_id FROM asset_inventory WHERE asset_id IS NOT NULL)
GROUP BY asset_id
UNION ALL
SELECT 'analyst', assigned_analyst, count(*)
FROM ({VALID_ALERTS_SQL}) v
WHERE assigned_analyst IS NULL
   OR assigned_analyst NOT IN (SELECT analyst_id FROM analyst_roster WHERE analyst_id IS NOT NULL)
GROUP BY assigned_analyst
"""

ARRIVAL_LAG_REPORT_SQL = f"""
SELECT CAST(ingested_at AS DATE) AS ingest_date, source_system, count(*) AS rows,
  CAST(count_if(lag > 60) AS BIGINT) AS late_rows, max(lag) AS max_lag_minutes
FROM (SELECT *, date_sub('minute', alert_timestamp, ingested_at) AS lag
      FROM ({VALID_ALERTS_SQL}) v) t
GROUP BY ALL
"""

OPEN_ALERT_BACKLOG_SQL = f"""
SELECT alert_id, source_system, severity, assigned_analyst, status, alert_timestamp,
  date_sub('minute', alert_timestamp, TIMESTAMP '2025-12-01 00:00:00') AS age_minutes
FROM ({VALID_ALERTS_SQL.replace('FROM alert_feed', 'FROM (' + LATEST_ALERT_STATE_SQL + ') latest')}) v
WHERE status IS DISTINCT FROM 'Closed'
"""

TOP_ALERTING_ASSETS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY alert_count DESC, asset_id) AS INTEGER) AS rank,
  asset_id, alert_count, {pct('high', 'alert_count')} AS pct_high_or_critical
FROM (
  SELECT asset_id, count(*) AS alert_count,
         count_if(severity IN ('Critical', 'High')) AS high
  FROM ({VALID_ALERTS_SQL}) v WHERE asset_id IS NOT NULL GROUP BY asset_id
) t
ORDER BY alert_count DESC, asset_id LIMIT 20
"""

QUARANTINE_TREND_SQL = f"""
SELECT ingest_date, source_system, delivered_rows, quarantined_rows, quarantined_pct,
  CASE WHEN n >= 5 THEN mean_ratio END AS rolling_mean,
  CASE WHEN n >= 5 THEN sd END AS rolling_std,
  CASE WHEN n >= 5 AND sd <> 0 THEN (quarantined_ratio - mean_ratio) / sd END AS z_score,
  coalesce(CASE WHEN n >= 5 AND sd <> 0 THEN (quarantined_ratio - mean_ratio) / sd END > 3, false)
    AS is_anomaly
FROM (
  SELECT *, count(quarantined_ratio) OVER w AS n, avg(quarantined_ratio) OVER w AS mean_ratio,
    stddev_samp(quarantined_ratio) OVER w AS sd
  FROM (
    SELECT CAST(ingested_at AS DATE) AS ingest_date, source_system, count(*) AS delivered_rows,
      CAST(count_if(len(dq_failures) > 0) AS BIGINT) AS quarantined_rows,
      count_if(len(dq_failures) > 0) / count(*) AS quarantined_ratio,
      {pct('count_if(len(dq_failures) > 0)', 'count(*)')} AS quarantined_pct
    FROM ({ALERT_QUALITY_CHECK_SQL}) c WHERE source_system IS NOT NULL GROUP BY ALL
  ) d
  WINDOW w AS (PARTITION BY source_system ORDER BY ingest_date
               ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
) t
"""

INGEST_AUDIT_SQL = f"""
SELECT
  (SELECT count(*) FROM alert_feed) AS rows_ingested,
  (SELECT count(*) FROM ({VALID_ALERTS_SQL}) v) AS rows_valid,
  (SELECT count(*) FROM ({QUARANTINED_ALERTS_SQL}) q) AS rows_quarantined,
  (SELECT count(*) FROM ({VALID_ALERTS_SQL}) v
     LEFT JOIN asset_inventory a ON v.asset_id = a.asset_id
     LEFT JOIN analyst_roster r ON v.assigned_analyst = r.analyst_id) AS rows_enriched
"""


def typed_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with its timestamp, minutes and flag typed; bad text gives null."""
    return typed_feed(spark, root)


def alert_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Every typed row with the names of the quality rules it fails."""
    return checked_feed(spark, root)


def valid_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows that pass all four rules; repeats stay."""
    return valid_feed(spark, root)


def quarantined_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing a rule, written to the quarantine table and read back for audit."""
    return publish(
        quality.quarantined_rows(checked_feed(spark, root)), spark, "quarantine", "quarantined_alerts"
    )


def quarantine_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per failed rule and source system."""
    return quality.quarantine_reason_summary(quality.quarantined_rows(checked_feed(spark, root)))


def quarantine_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily quarantined share per source, scored for spikes against its trailing 14 rows.

    A spike means a feed suddenly sends far more rows that fail the quality
    rules than it usually does.
    """
    daily = quality.quarantine_trend(checked_feed(spark, root))
    scored = anomaly.flag_anomalies(
        daily, ["source_system"], value="quarantined_ratio", order="ingest_date", integral=False
    )
    return scored.select(
        "ingest_date",
        "source_system",
        "delivered_rows",
        "quarantined_rows",
        "quarantined_pct",
        *anomaly.SCORE_COLUMNS,
    )


def severity_sla_lookup(spark: SparkSession, root: str) -> DataFrame:
    """SLA target and breach flag by exact severity, for every delivered row."""
    return quality.severity_sla_lookup(typed_feed(spark, root))


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row: rows ingested, valid, quarantined and enriched.

    The feed is first reduced to counts per (asset, analyst, valid) with a
    map-side combine; the enriched count is then the sum over valid counts
    of the number of matching asset and roster rows (at least one each),
    taken from per-key counts of the dimensions. The joins therefore see one
    row per distinct reference pair, never the feed's rows, however skewed
    the feed is towards one asset.
    """
    checked = checked_feed(spark, root)
    ok = F.size("dq_failures") == 0
    pairs = checked.groupBy("asset_id", "assigned_analyst").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(ok).alias("n_valid")
    )
    asset_k = tables.read_asset_inventory(spark, root).groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("asset_k")
    )
    roster_k = (
        tables.read_analyst_roster(spark, root)
        .groupBy(F.col("analyst_id").alias("assigned_analyst"))
        .agg(F.count(F.lit(1)).alias("roster_k"))
    )
    fanout = F.coalesce("asset_k", F.lit(1)) * F.coalesce("roster_k", F.lit(1))
    return (
        pairs.join(asset_k, "asset_id", "left")
        .join(roster_k, "assigned_analyst", "left")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_ingested"),
            F.coalesce(F.sum("n_valid"), F.lit(0)).cast("long").alias("rows_valid"),
            F.coalesce(F.sum(F.col("n") - F.col("n_valid")), F.lit(0)).cast("long").alias("rows_quarantined"),
            F.coalesce(F.sum(F.col("n_valid") * fanout), F.lit(0)).cast("long").alias("rows_enriched"),
        )
    )


def latest_alert_state(spark: SparkSession, root: str) -> DataFrame:
    """The latest delivered version of every alert, values as delivered."""
    return deliveries.latest_alert_state(tables.read_alert_feed(spark, root))


def duplicate_alert_report(spark: SparkSession, root: str) -> DataFrame:
    """Alert ids delivered more than once, with delivery and version counts."""
    return deliveries.duplicate_alert_report(tables.read_alert_feed(spark, root))


def asset_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Asset ids registered more than once in the inventory."""
    return deliveries.asset_key_conflicts(tables.read_asset_inventory(spark, root))


def unmatched_references(spark: SparkSession, root: str) -> DataFrame:
    """Valid alerts whose asset or analyst finds no dimension row, per value."""
    return enrich.unmatched_references(
        valid_feed(spark, root),
        tables.read_asset_inventory(spark, root),
        tables.read_analyst_roster(spark, root),
    )


def arrival_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """Delivery lag per arrival day and source."""
    return deliveries.arrival_lag_report(valid_feed(spark, root))


def open_alert_backlog(spark: SparkSession, root: str, as_of: dt.datetime = BACKLOG_AS_OF) -> DataFrame:
    """Alerts not closed in their latest valid delivery, with their age at ``as_of``."""
    latest = deliveries.latest_alert_state(tables.read_alert_feed(spark, root))
    return deliveries.open_alert_backlog(latest, as_of)


def distinct_assets_per_source_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct alerting assets per day and source."""
    return deliveries.distinct_assets_per_source_day(valid_feed(spark, root))


def top_alerting_assets(spark: SparkSession, root: str) -> DataFrame:
    """The twenty assets with the most valid alerts."""
    return deliveries.top_alerting_assets(valid_feed(spark, root))
