"""Report queries over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertlens.operators import anomaly, deliveries, incidents, late_arrivals, metrics, quality, reports, scorecard
from alertlens.plans.anomalies import scored_sql
from alertlens.plans.common import checked_feed, enriched_events, valid_feed
from alertlens.plans.ingest import LATEST_ALERT_STATE_SQL, VALID_ALERTS_SQL
from alertlens.plans.sqlparts import WS
from alertlens.session import materialize
from alertlens.sources import tables

_LATEST_VALID_SQL = VALID_ALERTS_SQL.replace("FROM alert_feed", f"FROM ({LATEST_ALERT_STATE_SQL}) latest")

CROSS_SOURCE_INCIDENTS_SQL = f"""
WITH v AS (
  SELECT *, coalesce(alert_timestamp > lag(alert_timestamp) OVER w + INTERVAL 60 MINUTE, false) AS starts
  FROM ({_LATEST_VALID_SQL}) x WHERE asset_id IS NOT NULL
  WINDOW w AS (PARTITION BY asset_id ORDER BY alert_timestamp, alert_id)
),
r AS (SELECT *, count_if(starts) OVER (PARTITION BY asset_id ORDER BY alert_timestamp, alert_id
                                       ROWS UNBOUNDED PRECEDING) AS run FROM v)
SELECT asset_id, min(alert_timestamp) AS started_at, max(alert_timestamp) AS ended_at, count(*) AS alert_count,
  list_sort(list(DISTINCT upper(trim(source_system, {WS}))) FILTER (source_system IS NOT NULL)) AS sources,
  arg_min(severity, list_position(['Critical', 'High', 'Medium', 'Low'], severity)) AS top_severity
FROM r GROUP BY asset_id, run HAVING len(sources) >= 2
"""

_BATCH_SERIES_SQL = f"""
WITH b AS (SELECT batch_id, row_number() OVER (ORDER BY min(ingested_at), batch_id) AS pos
           FROM alert_feed GROUP BY batch_id),
c AS (
  SELECT v.source_system, CAST(v.alert_timestamp AS DATE) AS day, b.pos, v.batch_id, count(*) AS n,
    count_if(v.ingested_at >= CAST(v.alert_timestamp AS DATE) + INTERVAL 2 DAY) AS late
  FROM ({VALID_ALERTS_SQL}) v JOIN b USING (batch_id)
  LEFT JOIN asset_inventory a ON v.asset_id = a.asset_id
  LEFT JOIN analyst_roster r ON v.assigned_analyst = r.analyst_id
  WHERE v.source_system IS NOT NULL GROUP BY ALL
)
SELECT t.source_system, t.day AS late_date, t.batch_id, t.late AS late_alerts, p.after,
  c.day AS alert_date, CAST(sum(c.n) AS BIGINT) AS alert_count
FROM c t CROSS JOIN (VALUES (true), (false)) p(after)
JOIN c ON c.source_system = t.source_system AND c.day <= t.day AND (c.pos < t.pos OR (p.after AND c.pos = t.pos))
WHERE t.late > 0 GROUP BY ALL
"""

LATE_ARRIVAL_IMPACT_SQL = f"""
SELECT alert_date, source_system, batch_id, max(late_alerts) AS late_alerts,
  max(alert_count) FILTER (after) AS alert_count,
  max(z_score) FILTER (NOT after) AS z_score_before, max(z_score) FILTER (after) AS z_score_after,
  coalesce(bool_or(is_anomaly) FILTER (NOT after), false) AS is_anomaly_before,
  bool_or(is_anomaly) FILTER (after) AS is_anomaly_after
FROM ({scored_sql(_BATCH_SERIES_SQL, ["source_system", "late_date", "batch_id", "after"])}) s
WHERE alert_date = late_date GROUP BY alert_date, source_system, batch_id
"""


def findings_report(spark: SparkSession, root: str) -> DataFrame:
    """The findings as sentences for stakeholders, one numbered line per row.

    Everything comes from one small rollup of the enriched alerts, so the feed
    is scanned once.
    """
    parts = ["kpi_summary", "daily_volume_by_source", "daily_trend", "false_positives_by_source", "shift_performance"]
    t = metrics.split_rollup(materialize(metrics.scorecard_rollup(enriched_events(spark, root), parts)), parts)
    detected = anomaly.detected_anomalies(anomaly.source_volume_anomalies(t["daily_volume_by_source"]))
    findings = scorecard.findings_summary(
        t["kpi_summary"], detected, t["false_positives_by_source"], t["shift_performance"]
    )
    return reports.findings_report(findings, anomaly.total_volume_anomalies(t["daily_trend"]))


def analyst_shift_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Alerts triaged per analyst shift and hour of day, inside or outside its working hours."""
    return reports.shift_coverage(
        valid_feed(spark, root), tables.read_analyst_roster(spark, root), tables.read_shift_hours(spark, root)
    )


def cross_source_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Runs of activity on one asset that at least two detection tools saw."""
    latest = deliveries.latest_alert_state(tables.read_alert_feed(spark, root))
    return incidents.cross_source_incidents(quality.valid_alerts(latest))


def late_arrival_impact(spark: SparkSession, root: str) -> DataFrame:
    """How far each late delivery batch moved volume scores that were already published."""
    counts = late_arrivals.batch_counts(
        checked_feed(spark, root), tables.read_asset_inventory(spark, root), tables.read_analyst_roster(spark, root)
    )
    return late_arrivals.late_arrival_impact(counts)
