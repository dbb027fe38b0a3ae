"""Queries over the enriched alerts: the scorecard tables and their sections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from alertlens.operators import anomaly, metrics, scorecard
from alertlens.plans.common import enriched, enriched_events, publish
from alertlens.plans.ingest import VALID_ALERTS_SQL
from alertlens.plans.sqlparts import HEADLINE, HIGH_SHARE, mean, pct, rate
from alertlens.session import materialize

PERIOD_AS_OF = dt.date(2025, 11, 29)
PERIOD_DAYS = 90

_SLA = "CASE v.severity WHEN 'Critical' THEN 30 WHEN 'High' THEN 120 WHEN 'Medium' THEN 480 ELSE 1440 END"

ALERTS_ENRICHED_SQL = f"""
SELECT v.assigned_analyst, v.asset_id, v.alert_id, v.alert_timestamp, v.source_system,
  v.alert_type, v.severity, v.status, v.time_to_triage_minutes, v.false_positive,
  a.asset_criticality, a.business_unit, a.region, r.shift AS analyst_shift,
  CAST(v.alert_timestamp AS DATE) AS alert_date,
  CAST(hour(v.alert_timestamp) AS INTEGER) AS alert_hour,
  hour(v.alert_timestamp) BETWEEN 8 AND 18 AS is_business_hours,
  CAST({_SLA} AS INTEGER) AS sla_target_minutes,
  v.time_to_triage_minutes > {_SLA} AS sla_breached_calc
FROM ({VALID_ALERTS_SQL}) v
LEFT JOIN asset_inventory a ON v.asset_id = a.asset_id
LEFT JOIN analyst_roster r ON v.assigned_analyst = r.analyst_id
"""

_ENR = f"({ALERTS_ENRICHED_SQL}) enr"

DAILY_VOLUME_BY_SOURCE_SQL = f"""
SELECT alert_date, source_system, count(*) AS alert_count FROM {_ENR} GROUP BY ALL
"""

KPI_SUMMARY_SQL = f"SELECT {HEADLINE} FROM {_ENR}"

SEVERITY_BY_SOURCE_SQL = f"""
SELECT source_system, severity, count(*) AS alert_count FROM {_ENR} GROUP BY ALL
"""

ANALYST_PERFORMANCE_SQL = f"""
SELECT assigned_analyst, analyst_shift, count(*) AS alerts_triaged,
  {mean('time_to_triage_minutes')} AS avg_triage_minutes,
  {rate('sla_breached_calc')} AS sla_breach_rate_pct
FROM {_ENR} GROUP BY ALL
"""

RISK_BY_BUSINESS_UNIT_SQL = f"""
SELECT business_unit, asset_criticality, count(*) AS alert_count,
  {HIGH_SHARE} AS pct_high_or_critical
FROM {_ENR} GROUP BY ALL
"""

SHIFT_PERFORMANCE_SQL = f"""
SELECT analyst_shift, count(*) AS alerts_triaged,
  {mean('time_to_triage_minutes')} AS avg_triage_minutes,
  {rate('sla_breached_calc')} AS sla_breach_rate_pct
FROM {_ENR} WHERE analyst_shift IS NOT NULL GROUP BY ALL
"""

FALSE_POSITIVES_BY_SOURCE_SQL = f"""
SELECT source_system, count(*) AS total_alerts,
  {rate('false_positive')} AS false_positive_rate_pct,
  {mean('time_to_triage_minutes')} AS avg_triage_minutes
FROM {_ENR} WHERE source_system IS NOT NULL GROUP BY ALL
"""

TUNING_CANDIDATES_SQL = f"""
SELECT source_system, count(*) AS total_alerts,
  {rate('false_positive')} AS false_positive_rate_pct,
  {mean('time_to_triage_minutes')} AS avg_triage_minutes
FROM {_ENR} WHERE source_system IS NOT NULL AND severity IN ('Medium', 'Low') GROUP BY ALL
"""

DATASET_SPAN_SQL = f"""
SELECT count(*) AS total_alerts, min(alert_date) AS first_alert_date,
  max(alert_date) AS last_alert_date FROM {_ENR}
"""

DAILY_TREND_SQL = f"SELECT alert_date, count(*) AS alert_count FROM {_ENR} GROUP BY ALL"

SEVERITY_TOTALS_SQL = f"""
SELECT severity,
  CAST(CASE severity WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3
       WHEN 'Low' THEN 4 END AS INTEGER) AS tier_rank,
  count(*) AS alert_count
FROM {_ENR} GROUP BY ALL
"""

SOURCE_SUMMARY_SQL = f"""
SELECT source_system, count(*) AS total, {rate('false_positive')} AS fp_rate,
  {mean('time_to_triage_minutes')} AS avg_triage, {rate('sla_breached_calc')} AS sla_breach
FROM {_ENR} GROUP BY ALL
"""

SHIFT_SLA_STATUS_SQL = f"""
SELECT analyst_shift, alerts, sla_breach,
  CASE WHEN sla_breach > 44 THEN 'warn' ELSE 'ok' END AS status
FROM (SELECT analyst_shift, count(*) AS alerts, {rate('sla_breached_calc')} AS sla_breach
      FROM {_ENR} WHERE analyst_shift IS NOT NULL GROUP BY ALL) s
"""

BUSINESS_UNIT_VOLUME_SQL = f"SELECT business_unit, count(*) AS alert_count FROM {_ENR} GROUP BY ALL"

SEVERITY_SHARE_SQL = f"""
SELECT severity, alert_count, {pct('alert_count', 'sum(alert_count) OVER ()')} AS share_pct
FROM (SELECT severity, count(*) AS alert_count FROM {_ENR} GROUP BY ALL) t
"""

SOURCE_VOLUME_PERCENT_OF_MAX_SQL = f"""
SELECT source_system, total, {pct('total', 'max(total) OVER ()', 0)} AS pct_of_max
FROM (SELECT source_system, count(*) AS total FROM {_ENR} GROUP BY ALL) t
"""

CRITICAL_ASSET_RISK_SQL = f"""
SELECT business_unit, pct_high_or_critical,
  {pct('pct_high_or_critical', 'max(pct_high_or_critical) OVER ()', 0)} AS pct_of_max
FROM ({RISK_BY_BUSINESS_UNIT_SQL}) r WHERE asset_criticality = 'Tier 1 - Critical'
"""

KPI_CARDS_SQL = f"""
SELECT total_alerts, false_positive_rate_pct AS fp_rate,
  avg_time_to_triage_minutes AS avg_triage_min, sla_breach_rate_pct AS sla_breach_rate,
  round(avg_time_to_triage_minutes / 60, 1) AS avg_triage_hours
FROM ({KPI_SUMMARY_SQL}) k
"""

TOP_BREACH_ANALYSTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sla_breach_rate_pct DESC NULLS LAST,
         assigned_analyst ASC NULLS LAST, analyst_shift ASC NULLS LAST) AS INTEGER) AS rank,
  assigned_analyst, analyst_shift, alerts_triaged, sla_breach_rate_pct
FROM ({ANALYST_PERFORMANCE_SQL}) p
ORDER BY rank LIMIT 5
"""

HOURLY_VOLUME_PROFILE_SQL = f"""
SELECT source_system, alert_hour, alert_hour BETWEEN 8 AND 18 AS is_business_hours,
  count(*) AS alert_count
FROM {_ENR} GROUP BY ALL
"""

BUSINESS_HOURS_SLA_SQL = f"""
SELECT severity, is_business_hours, count(*) AS alert_count,
  {rate('sla_breached_calc')} AS sla_breach_rate_pct,
  {mean('time_to_triage_minutes')} AS avg_triage_minutes
FROM {_ENR} GROUP BY ALL
"""

ANALYST_DAILY_WORKLOAD_SQL = f"""
SELECT assigned_analyst, alert_date, alerts_triaged, breached,
  {pct('breached', 'alerts_triaged')} AS sla_breach_rate_pct
FROM (SELECT assigned_analyst, alert_date, count(*) AS alerts_triaged,
             CAST(count_if(sla_breached_calc) AS BIGINT) AS breached
      FROM {_ENR} GROUP BY ALL) t
"""

REGION_RISK_SQL = f"""
SELECT region, asset_criticality, count(*) AS alert_count, {HIGH_SHARE} AS pct_high_or_critical
FROM {_ENR} GROUP BY ALL
"""

ALERT_TYPE_SUMMARY_SQL = f"""
SELECT source_system, alert_type, count(*) AS alert_count,
  {rate('false_positive')} AS false_positive_rate_pct,
  {rate('sla_breached_calc')} AS sla_breach_rate_pct,
  {mean('time_to_triage_minutes')} AS avg_triage_minutes
FROM {_ENR} GROUP BY ALL
"""

WEEKLY_KPI_TREND_SQL = f"""
SELECT CAST(date_trunc('week', alert_date) AS DATE) AS week_start, {HEADLINE}
FROM {_ENR} GROUP BY ALL
"""

CRITICALITY_TRIAGE_TIMES_SQL = f"""
SELECT asset_criticality, severity, count(*) AS alert_count,
  {mean('time_to_triage_minutes')} AS avg_triage_minutes,
  {rate('sla_breached_calc')} AS sla_breach_rate_pct
FROM {_ENR} GROUP BY ALL
"""

TRAILING_PERIOD_KPIS_SQL = f"""
SELECT DATE '2025-11-29' AS as_of, {HEADLINE}
FROM {_ENR} WHERE alert_date BETWEEN DATE '2025-11-29' - INTERVAL 89 DAY AND DATE '2025-11-29'
"""

ROLLING_SEVEN_DAY_KPIS_SQL = f"""
SELECT d.alert_date, CAST(sum(w.n) AS BIGINT) AS alerts_7d,
  {pct('sum(w.bt)', 'sum(w.bk)')} AS sla_breach_rate_pct,
  {pct('sum(w.ft)', 'sum(w.fk)')} AS false_positive_rate_pct
FROM (SELECT DISTINCT alert_date FROM {_ENR}) d
JOIN (SELECT alert_date, count(*) AS n, count_if(sla_breached_calc) AS bt,
             count(sla_breached_calc) AS bk, count_if(false_positive) AS ft,
             count(false_positive) AS fk
      FROM {_ENR} GROUP BY ALL) w
  ON w.alert_date BETWEEN d.alert_date - INTERVAL 6 DAY AND d.alert_date
GROUP BY d.alert_date
"""


def alerts_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Valid alerts with asset, analyst, calendar and SLA fields, written and read back."""
    return publish(enriched(spark, root), spark, "enrichment", "alerts_enriched")


def daily_volume_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Enriched alerts per (day, source): the series the spike detector reads."""
    return metrics.daily_volume_by_source(enriched_events(spark, root))


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: enriched alert count, false-positive rate, mean triage minutes and SLA breach rate."""
    return metrics.kpi_summary(enriched_events(spark, root))


def severity_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Enriched alerts per (source, severity)."""
    return metrics.severity_by_source(enriched_events(spark, root))


def analyst_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per (analyst, shift): alert load, mean triage time and SLA breach rate; unknown analysts kept."""
    return metrics.analyst_performance(enriched_events(spark, root))


def risk_by_business_unit(spark: SparkSession, root: str) -> DataFrame:
    """Volume and high-severity share per (business unit, asset criticality)."""
    return metrics.risk_by_business_unit(enriched(spark, root))


def shift_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per-shift load and SLA figures, written as the shift table and read back."""
    return publish(
        metrics.shift_performance(enriched_events(spark, root)), spark, "shift_view", "shift_performance"
    )


def false_positives_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per known source: volume, false-positive rate and mean triage time, the tuning signal."""
    return metrics.false_positives_by_source(enriched_events(spark, root))


def tuning_candidates(spark: SparkSession, root: str) -> DataFrame:
    """False-positive view of Medium and Low alerts per source, where rule tuning pays off."""
    return metrics.tuning_candidates(enriched_events(spark, root))


def dataset_span(spark: SparkSession, root: str) -> DataFrame:
    """Row count and first and last alert date of the enriched alerts."""
    return metrics.dataset_span(enriched_events(spark, root))


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """All-source enriched alerts per day, the scorecard trend line."""
    return metrics.daily_trend(enriched_events(spark, root))


def severity_totals(spark: SparkSession, root: str) -> DataFrame:
    """Enriched alerts per severity with its tier rank (1 = Critical)."""
    return metrics.severity_totals(enriched_events(spark, root))


def source_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per source (null kept): volume, false-positive rate, mean triage time and breach rate."""
    return metrics.source_summary(enriched_events(spark, root))


def shift_sla_status(spark: SparkSession, root: str) -> DataFrame:
    """Per shift: alerts, breach rate and an ok/warn label (warn above 44 percent)."""
    return scorecard.shift_sla_status(metrics.shift_performance(enriched_events(spark, root)))


def business_unit_volume(spark: SparkSession, root: str) -> DataFrame:
    """Enriched alerts per business unit, unmatched assets as a null unit."""
    return metrics.business_unit_volume(enriched(spark, root))


def severity_share(spark: SparkSession, root: str) -> DataFrame:
    """Each severity's percent of all enriched alerts."""
    return scorecard.severity_share(metrics.severity_totals(enriched_events(spark, root)))


def source_volume_percent_of_max(spark: SparkSession, root: str) -> DataFrame:
    """Each source's volume as a whole percent of the busiest source, for the scorecard bars."""
    return scorecard.source_volume_percent_of_max(metrics.source_summary(enriched_events(spark, root)))


def critical_asset_risk(spark: SparkSession, root: str) -> DataFrame:
    """High-severity share per business unit for Tier 1 assets, and that share relative to the worst unit."""
    return scorecard.critical_asset_risk(metrics.risk_by_business_unit(enriched(spark, root)))


def kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    """The headline cards: KPI figures renamed plus mean triage time in hours."""
    return scorecard.kpi_cards(metrics.kpi_summary(enriched_events(spark, root)))


def top_breach_analysts(spark: SparkSession, root: str) -> DataFrame:
    """The five analysts with the highest rounded breach rate, ties by analyst then shift."""
    return scorecard.top_breach_analysts(metrics.analyst_performance(enriched_events(spark, root)))


def hourly_volume_profile(spark: SparkSession, root: str) -> DataFrame:
    """Enriched alerts per (source, hour of day) with the business-hours flag, for staffing."""
    return metrics.hourly_volume_profile(enriched_events(spark, root))


def business_hours_sla(spark: SparkSession, root: str) -> DataFrame:
    """Breach rate and mean triage time per severity, inside versus outside business hours."""
    return metrics.business_hours_sla(enriched_events(spark, root))


def analyst_daily_workload(spark: SparkSession, root: str) -> DataFrame:
    """Alerts handled, breaches and breach rate per analyst per day."""
    return metrics.analyst_daily_workload(enriched_events(spark, root))


def region_risk(spark: SparkSession, root: str) -> DataFrame:
    """Volume and high-severity share per (asset region, criticality)."""
    return metrics.region_risk(enriched(spark, root))


def alert_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per (source, detection rule): volume, false-positive rate, breach rate and mean triage time."""
    return metrics.alert_type_summary(enriched_events(spark, root))


def weekly_kpi_trend(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures per calendar week (weeks start on Monday)."""
    return metrics.weekly_kpi_trend(enriched_events(spark, root))


def criticality_triage_times(spark: SparkSession, root: str) -> DataFrame:
    """Mean triage time and breach rate per (asset criticality, severity)."""
    return metrics.criticality_triage_times(enriched(spark, root))


def trailing_period_kpis(
    spark: SparkSession, root: str, as_of: dt.date = PERIOD_AS_OF, days: int = PERIOD_DAYS
) -> DataFrame:
    """Headline figures over the 90 days ending at ``as_of``."""
    return metrics.trailing_period_kpis(enriched_events(spark, root), as_of, days)


def rolling_seven_day_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per alert date, breach and false-positive rates over the trailing seven calendar days."""
    return metrics.rolling_seven_day_kpis(enriched_events(spark, root))


def triage_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate triage-time quantiles per severity (no exact SQL statement)."""
    return metrics.triage_time_quantiles(enriched_events(spark, root))



def scorecard_document(spark: SparkSession, root: str) -> DataFrame:
    """The whole scorecard as one nested row and its JSON text, for the dashboard.

    Every section is cut from one small rollup of the enriched alerts,
    computed once and checkpointed, so the feed is scanned once for the
    whole document.
    """
    parts = [
        "kpi_summary",
        "daily_trend",
        "severity_totals",
        "source_summary",
        "shift_performance",
        "business_unit_volume",
        "risk_by_business_unit",
        "analyst_performance",
    ]
    rollup = materialize(metrics.scorecard_rollup(enriched(spark, root), parts))
    t = metrics.split_rollup(rollup, parts)
    return scorecard.scorecard_document(
        cards=scorecard.kpi_cards(t["kpi_summary"]),
        trend=t["daily_trend"],
        anomalies=anomaly.total_volume_anomalies(t["daily_trend"]),
        totals=t["severity_totals"],
        sources=t["source_summary"],
        shifts=scorecard.shift_sla_status(t["shift_performance"]),
        units=t["business_unit_volume"],
        critical=scorecard.critical_asset_risk(t["risk_by_business_unit"]),
        top_analysts=scorecard.top_breach_analysts(t["analyst_performance"]),
    )
