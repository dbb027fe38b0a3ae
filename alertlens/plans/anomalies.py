"""Spike-detection queries: per source, per rule, per asset, on totals and on breach rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.operators import anomaly, bursts, forest, metrics, scorecard, seasons
from alertlens.plans.common import enriched, enriched_events, publish, valid_feed
from alertlens.plans.ingest import VALID_ALERTS_SQL
from alertlens.plans.scorecard import (
    ALERTS_ENRICHED_SQL,
    DAILY_TREND_SQL,
    DAILY_VOLUME_BY_SOURCE_SQL,
    FALSE_POSITIVES_BY_SOURCE_SQL,
    KPI_SUMMARY_SQL,
    SHIFT_PERFORMANCE_SQL,
)
from alertlens.session import materialize
from alertlens.sources import tables

GAP_AS_OF = dt.date(2025, 11, 29)
GAP_DAYS = 90


def scored_sql(series: str, keys: list[str], frame: str = "13 PRECEDING AND CURRENT ROW") -> str:
    """DuckDB statement scoring ``alert_count`` of ``series`` per ``keys`` from exact sums."""
    part = f"PARTITION BY {', '.join(keys)} " if keys else ""
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys) or "TRUE"
    spread = "(n * q - s * s)"
    std = f"sqrt({spread} / (n * (n - 1)))"
    return f"""
SELECT * EXCLUDE (n, s, q),
  coalesce(z_score > 3, false) AS is_anomaly
FROM (
  SELECT * ,
    CASE WHEN n >= 5 THEN s / n END AS rolling_mean,
    CASE WHEN n >= 5 THEN {std} END AS rolling_std,
    CASE WHEN n >= 5 AND {spread} <> 0 THEN (alert_count - s / n) / {std} END AS z_score
  FROM (
    SELECT *, count(alert_count) OVER w AS n, sum(alert_count) OVER w AS s,
           sum(alert_count * alert_count) OVER w AS q
    FROM ({series}) series WHERE {not_null}
    WINDOW w AS ({part}ORDER BY alert_date ROWS BETWEEN {frame})
  ) t
) u
"""


SOURCE_VOLUME_ANOMALIES_SQL = scored_sql(DAILY_VOLUME_BY_SOURCE_SQL, ["source_system"])

DETECTED_SOURCE_ANOMALIES_SQL = f"""
SELECT alert_date, source_system, alert_count, rolling_mean, z_score
FROM ({SOURCE_VOLUME_ANOMALIES_SQL}) s WHERE is_anomaly
"""

PRIOR_BASELINE_SOURCE_ANOMALIES_SQL = scored_sql(
    DAILY_VOLUME_BY_SOURCE_SQL, ["source_system"], "14 PRECEDING AND 1 PRECEDING"
)

TOTAL_VOLUME_ANOMALIES_SQL = f"""
SELECT alert_date, alert_count, rolling_mean, z_score
FROM ({scored_sql(DAILY_TREND_SQL, [])}) s WHERE is_anomaly
"""

ANOMALY_OVERLAY_SQL = f"""
SELECT alert_date, alert_count, is_anomaly, rolling_mean AS baseline
FROM ({scored_sql(DAILY_TREND_SQL, [])}) s
"""

ALERT_TYPE_VOLUME_ANOMALIES_SQL = scored_sql(
    f"""SELECT alert_date, source_system, alert_type, count(*) AS alert_count
        FROM ({ALERTS_ENRICHED_SQL}) enr GROUP BY ALL""",
    ["source_system", "alert_type"],
)

ASSET_VOLUME_ANOMALIES_SQL = scored_sql(
    f"""SELECT CAST(alert_timestamp AS DATE) AS alert_date, asset_id, count(*) AS alert_count
        FROM ({VALID_ALERTS_SQL}) v GROUP BY ALL""",
    ["asset_id"],
)

GAP_FILLED_SOURCE_ANOMALIES_SQL = scored_sql(
    f"""
    WITH period AS (
      SELECT * FROM ({ALERTS_ENRICHED_SQL}) enr
      WHERE alert_date BETWEEN DATE '2025-11-29' - INTERVAL 89 DAY AND DATE '2025-11-29'
        AND source_system IS NOT NULL
    ),
    counts AS (SELECT alert_date, source_system, count(*) AS c FROM period GROUP BY ALL),
    grid AS (
      SELECT CAST(d AS DATE) AS alert_date, source_system
      FROM (SELECT DISTINCT source_system FROM period) s,
           generate_series(DATE '2025-11-29' - INTERVAL 89 DAY, DATE '2025-11-29', INTERVAL 1 DAY) g(d)
    )
    SELECT g.alert_date, g.source_system, CAST(coalesce(c.c, 0) AS BIGINT) AS alert_count
    FROM grid g LEFT JOIN counts c USING (alert_date, source_system)
    """,
    ["source_system"],
)

DAILY_BREACH_RATE_ANOMALIES_SQL = f"""
SELECT alert_date, source_system, alert_count, breach_ratio, rolling_mean, rolling_std, z_score,
  coalesce(z_score > 3, false) AS is_anomaly
FROM (
  SELECT *,
    CASE WHEN n >= 5 AND sd <> 0 THEN (breach_ratio - rolling_mean) / sd END AS z_score,
    CASE WHEN n >= 5 THEN sd END AS rolling_std
  FROM (
    SELECT *, count(breach_ratio) OVER w AS n,
      CASE WHEN count(breach_ratio) OVER w >= 5 THEN avg(breach_ratio) OVER w END AS rolling_mean,
      stddev_samp(breach_ratio) OVER w AS sd
    FROM (
      SELECT alert_date, source_system, count(*) AS alert_count,
        count_if(sla_breached_calc) / count(sla_breached_calc) AS breach_ratio
      FROM ({ALERTS_ENRICHED_SQL}) enr WHERE source_system IS NOT NULL GROUP BY ALL
    ) d
    WINDOW w AS (PARTITION BY source_system ORDER BY alert_date
                 ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
  ) t
) u
"""

FINDINGS_SUMMARY_SQL = f"""
SELECT k.*,
  (SELECT count(*) FROM ({DETECTED_SOURCE_ANOMALIES_SQL}) d) AS anomaly_count,
  (SELECT source_system FROM ({FALSE_POSITIVES_BY_SOURCE_SQL}) f
     WHERE false_positive_rate_pct IS NOT NULL
     ORDER BY false_positive_rate_pct DESC, source_system LIMIT 1) AS worst_fp_source,
  (SELECT max(false_positive_rate_pct) FROM ({FALSE_POSITIVES_BY_SOURCE_SQL}) f) AS worst_fp_rate,
  (SELECT analyst_shift FROM ({SHIFT_PERFORMANCE_SQL}) s
     WHERE sla_breach_rate_pct IS NOT NULL
     ORDER BY sla_breach_rate_pct DESC, analyst_shift LIMIT 1) AS worst_breach_shift,
  (SELECT max(sla_breach_rate_pct) FROM ({SHIFT_PERFORMANCE_SQL}) s) AS worst_breach_rate
FROM ({KPI_SUMMARY_SQL}) k
"""

_AUGMENTED = f"""
SELECT e.alert_date, e.source_system, p.burst_id, p.extra_copies
FROM ({ALERTS_ENRICHED_SQL}) e
JOIN burst_plan p ON e.alert_date = p.burst_date AND e.source_system = p.source_system
WHERE p.extra_copies > 0
"""

BURST_INJECTION_SQL = f"""
SELECT d.alert_date, d.source_system,
  CAST(d.alert_count + coalesce(i.injected, 0) AS BIGINT) AS alert_count,
  CAST(coalesce(i.injected, 0) AS BIGINT) AS injected_count
FROM ({DAILY_VOLUME_BY_SOURCE_SQL}) d
LEFT JOIN (SELECT alert_date, source_system, sum(extra_copies) AS injected
           FROM ({_AUGMENTED}) a GROUP BY ALL) i
  ON d.alert_date = i.alert_date AND d.source_system IS NOT DISTINCT FROM i.source_system
"""

DETECTOR_BACKTEST_SQL = f"""
SELECT p.burst_id, p.burst_date, p.source_system,
  CAST(coalesce(i.injected, 0) AS BIGINT) AS injected_count,
  s.alert_count, coalesce(s.is_anomaly, false) AS detected
FROM burst_plan p
LEFT JOIN (SELECT burst_id, sum(extra_copies) AS injected FROM ({_AUGMENTED}) a GROUP BY ALL) i
  ON p.burst_id = i.burst_id
LEFT JOIN ({scored_sql(f"SELECT alert_date, source_system, alert_count FROM ({BURST_INJECTION_SQL}) b", ["source_system"])}) s
  ON s.alert_date = p.burst_date AND s.source_system = p.source_system
"""


def _daily_by_source(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_volume_by_source(enriched_events(spark, root))


def source_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per-source daily volume scored against its trailing 14 rows; written and read back."""
    scored = anomaly.source_volume_anomalies(_daily_by_source(spark, root))
    return publish(scored, spark, "anomaly_scores", "source_volume_anomalies")


def detected_source_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The source-days flagged by the per-source spike detector."""
    return anomaly.detected_anomalies(anomaly.source_volume_anomalies(_daily_by_source(spark, root)))


def prior_baseline_source_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per-source scores against the 14 rows before each day, excluding the day itself."""
    return anomaly.source_volume_anomalies(_daily_by_source(spark, root), include_current=False)


def total_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days whose all-source volume spikes above its trailing 14-row baseline."""
    return anomaly.total_volume_anomalies(metrics.daily_trend(enriched_events(spark, root)))


def anomaly_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Every day of the all-source trend with its baseline and whether it is a flagged spike."""
    trend = metrics.daily_trend(enriched_events(spark, root))
    return anomaly.anomaly_overlay(trend, anomaly.total_volume_anomalies(trend))


def alert_type_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume per (source, detection rule) scored for spikes, to find one noisy rule inside a source."""
    keys = ["source_system", "alert_type"]
    series = anomaly.daily_counts(enriched_events(spark, root), keys)
    return anomaly.flag_anomalies(series, keys).select(
        "alert_date", *keys, "alert_count", *anomaly.SCORE_COLUMNS
    )


def asset_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per-asset daily volume of valid alerts (one count per alert row), scored."""
    valid = valid_feed(spark, root).withColumn("alert_date", F.to_date("alert_timestamp"))
    series = anomaly.daily_counts(valid, ["asset_id"])
    return anomaly.flag_anomalies(series, ["asset_id"]).select(
        "alert_date", "asset_id", "alert_count", *anomaly.SCORE_COLUMNS
    )


def _gap_filled(spark: SparkSession, root: str, as_of: dt.date, days: int) -> DataFrame:
    return anomaly.gap_filled_counts(enriched_events(spark, root), ["source_system"], as_of, days)


def gap_filled_source_anomalies(
    spark: SparkSession, root: str, as_of: dt.date = GAP_AS_OF, days: int = GAP_DAYS
) -> DataFrame:
    """Per-source daily volume over every calendar day of the trailing 90 days (0 when none), scored."""
    series = _gap_filled(spark, root, as_of, days)
    return anomaly.flag_anomalies(series, ["source_system"]).select(
        "alert_date", "source_system", "alert_count", *anomaly.SCORE_COLUMNS
    )


def seasonal_esd_anomalies(spark: SparkSession, root: str, as_of: dt.date = GAP_AS_OF, days: int = GAP_DAYS) -> DataFrame:
    """Each source's strongest daily spikes against its weekday pattern, and which of them are significant."""
    return seasons.seasonal_spikes(_gap_filled(spark, root, as_of, days))


def source_level_shifts(spark: SparkSession, root: str, as_of: dt.date = GAP_AS_OF, days: int = GAP_DAYS) -> DataFrame:
    """Periods over which each source's daily volume keeps to one level."""
    return seasons.level_shifts(_gap_filled(spark, root, as_of, days))


def multivariate_source_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Each source's days with five figures, and how unusual these are together among the source's days."""
    figures = metrics.source_day_figures(enriched_events(spark, root))
    return forest.isolation_scores(figures, ["source_system"], figures.columns[2:])


def daily_breach_rate_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Daily SLA breach ratio per source scored for upward jumps against its trailing 14 rows."""
    return anomaly.breach_rate_anomalies(enriched_events(spark, root)).select(
        "alert_date", "source_system", "alert_count", "breach_ratio", *anomaly.SCORE_COLUMNS
    )


def findings_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures, spike count, worst source and worst shift in one row.

    All four inputs are cut from one small rollup of the enriched alerts,
    computed once and checkpointed, so the feed is scanned once.
    """
    parts = ["kpi_summary", "daily_volume_by_source", "false_positives_by_source", "shift_performance"]
    rollup = materialize(metrics.scorecard_rollup(enriched_events(spark, root), parts))
    t = metrics.split_rollup(rollup, parts)
    detected = anomaly.detected_anomalies(anomaly.source_volume_anomalies(t["daily_volume_by_source"]))
    return scorecard.findings_summary(
        t["kpi_summary"], detected, t["false_positives_by_source"], t["shift_performance"]
    )


def augmented_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Enriched alerts plus planned burst copies, written and read back."""
    augmented = bursts.inject_bursts(enriched(spark, root), tables.read_burst_plan(spark, root))
    return publish(augmented, spark, "burst_backtest", "augmented_alerts")


def burst_injection(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts per source after injecting the planned bursts, with copies added."""
    return bursts.injection_summary(augmented_alerts(spark, root))


def detector_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Whether the per-source detector flags each planned burst after injection."""
    return bursts.detector_backtest(augmented_alerts(spark, root), tables.read_burst_plan(spark, root))
