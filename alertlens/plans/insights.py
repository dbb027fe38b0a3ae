"""Queries that explain volume and waiting times: causes of spikes, queues, rules that overlap."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.operators import anomaly, causes, deliveries, enrich, metrics, quality, rebalance, scoring, sequences, waiting
from alertlens.plans.anomalies import SOURCE_VOLUME_ANOMALIES_SQL
from alertlens.plans.common import enriched, enriched_events, valid_feed
from alertlens.plans.ingest import LATEST_ALERT_STATE_SQL, TYPED_ALERTS_SQL, VALID_ALERTS_SQL
from alertlens.plans.scorecard import ALERTS_ENRICHED_SQL
from alertlens.sources import tables

_LATEST = f"FROM ({LATEST_ALERT_STATE_SQL}) latest"

TRIAGE_WAIT_CURVE_SQL = f"""
WITH a AS (
  SELECT severity, status, alert_timestamp, time_to_triage_minutes AS m,
    coalesce(time_to_triage_minutes >= 0 AND NOT isnan(time_to_triage_minutes), false) AS done
  FROM ({TYPED_ALERTS_SQL.replace('FROM alert_feed', _LATEST)}) t
  WHERE alert_timestamp IS NOT NULL AND severity IN ('Critical', 'High', 'Medium', 'Low')
),
b AS (
  SELECT severity, done, CASE WHEN done THEN m ELSE
    date_diff('microsecond', alert_timestamp, (SELECT max(ingested_at) FROM alert_feed)) / 60000000 END AS minutes
  FROM a WHERE done OR status IS DISTINCT FROM 'Closed'
),
c AS (
  SELECT severity, minutes, count_if(done) AS triaged,
    CAST(sum(count(*)) OVER (PARTITION BY severity ORDER BY minutes DESC) AS BIGINT) AS at_risk
  FROM b WHERE minutes >= 0 GROUP BY severity, minutes
)
SELECT severity, minutes AS triage_minutes, at_risk, triaged,
  product(1 - triaged / at_risk) OVER (PARTITION BY severity ORDER BY minutes) AS waiting_share
FROM c WHERE triaged > 0
"""

ANALYST_QUEUE_PEAKS_SQL = f"""
WITH a AS (
  SELECT assigned_analyst AS analyst, alert_timestamp AS s, CAST(alert_timestamp AS DATE) AS day,
    alert_timestamp + to_seconds(CAST(round(CAST(time_to_triage_minutes AS DECIMAL(28, 12)) * 60) AS BIGINT)) AS e
  FROM ({VALID_ALERTS_SQL.replace('FROM alert_feed', _LATEST)}) v
),
days AS (SELECT analyst, day, count(*) AS new_alerts FROM a GROUP BY ALL),
moments AS (
  SELECT analyst, day, CAST(day AS TIMESTAMP) AS t FROM days UNION SELECT analyst, day, s FROM a
),
waiting AS (
  SELECT m.analyst, m.day, m.t, count(a.s) AS n, count(a.s) FILTER (a.day < m.day) AS older
  FROM moments m LEFT JOIN a ON a.analyst IS NOT DISTINCT FROM m.analyst AND a.s <= m.t AND m.t < a.e
  GROUP BY ALL
)
SELECT w.analyst AS assigned_analyst, w.day AS alert_date, any_value(d.new_alerts) AS new_alerts,
  max(older) FILTER (t = CAST(w.day AS TIMESTAMP)) AS carried_over, max(n) AS peak_waiting, arg_max(t, (n, -epoch_us(t))) AS peak_at
FROM waiting w JOIN days d ON d.analyst IS NOT DISTINCT FROM w.analyst AND d.day = w.day
GROUP BY w.analyst, w.day
"""

ALERTS_WITH_ASSET_AT_TIME_SQL = f"""
WITH v AS (SELECT *, row_number() OVER () AS n FROM ({VALID_ALERTS_SQL}) x)
SELECT * EXCLUDE (n, rn) FROM (
  SELECT v.*, i.asset_criticality, i.business_unit, i.region, i.first_seen,
    row_number() OVER (PARTITION BY n ORDER BY i.first_seen DESC, i.asset_criticality DESC NULLS LAST,
      i.business_unit DESC NULLS LAST, i.region DESC NULLS LAST, i.hostname DESC NULLS LAST) AS rn
  FROM v LEFT JOIN asset_inventory i ON i.asset_id = v.asset_id AND i.first_seen <= v.alert_timestamp
) t WHERE rn = 1
"""

OVERLAPPING_RULES_SQL = f"""
WITH h AS (
  SELECT DISTINCT alert_type AS rule, asset_id, date_trunc('hour', alert_timestamp) AS hour
  FROM ({VALID_ALERTS_SQL}) v WHERE asset_id IS NOT NULL AND alert_type IS NOT NULL
),
n AS (SELECT rule, count(*) AS n FROM h GROUP BY rule),
p AS (
  SELECT a.rule AS rule_a, b.rule AS rule_b, count(*) AS shared
  FROM h a JOIN h b ON a.asset_id = b.asset_id AND a.hour = b.hour AND a.rule < b.rule GROUP BY ALL
)
SELECT rule_a, rule_b, a.n AS asset_hours_a, b.n AS asset_hours_b, shared AS shared_asset_hours,
  shared / (a.n + b.n - shared) AS similarity
FROM p JOIN n a ON a.rule = rule_a JOIN n b ON b.rule = rule_b
"""

_CAUSE_SETS = ", ".join(
    f"(spike_date, source_system, {', '.join(fixed)})" for many in range(1, 5) for fixed in combinations(causes.DIMENSIONS, many)
)
_SAME_OR_FREE = " AND ".join(f"(c.{d} IS NULL OR c.{d} = o.{d})" for d in causes.DIMENSIONS)
_UNKNOWN = " OR ".join(f"(grouping({d}) = 0 AND {d} IS NULL)" for d in causes.DIMENSIONS)
_FIXED = " + ".join(f"({{0}}.{d} IS NOT NULL)::INT" for d in causes.DIMENSIONS)

SPIKE_CAUSES_SQL = f"""
WITH s AS (
  SELECT *, list(alert_date) OVER (PARTITION BY source_system ORDER BY alert_date ROWS 13 PRECEDING) AS days
  FROM ({SOURCE_VOLUME_ANOMALIES_SQL}) x
),
r AS (
  SELECT e.*, s.alert_date AS spike_date, s.alert_count - s.rolling_mean AS excess, len(s.days) AS frame
  FROM s JOIN ({ALERTS_ENRICHED_SQL}) e ON e.source_system = s.source_system AND list_contains(s.days, e.alert_date)
  WHERE s.is_anomaly
),
c AS (
  SELECT spike_date AS alert_date, source_system, alert_type, asset_id, business_unit, region,
    count_if(alert_date = spike_date) AS alert_count, count(*) / any_value(frame) AS expected_count,
    (count_if(alert_date = spike_date) - count(*) / any_value(frame)) / any_value(excess) AS excess_share
  FROM r GROUP BY GROUPING SETS ({_CAUSE_SETS}) HAVING NOT ({_UNKNOWN})
)
SELECT * FROM c WHERE excess_share >= 0.1 AND NOT EXISTS (
  SELECT 1 FROM c o WHERE o.alert_date = c.alert_date AND o.source_system = c.source_system AND {_SAME_OR_FREE}
    AND {_FIXED.format('o')} > {_FIXED.format('c')} AND o.excess_share >= 0.1 AND o.excess_share >= 0.9 * c.excess_share
)
"""


def triage_wait_curve(spark: SparkSession, root: str) -> DataFrame:
    """What share of each severity's alerts still waits for triage after any time, open alerts included."""
    feed = tables.read_alert_feed(spark, root)
    now = feed.agg(F.max("ingested_at")).first()[0] or dt.datetime.min
    typed = quality.typed_alerts(deliveries.latest_alert_state(feed))
    return waiting.triage_wait_curve(typed, now)


def analyst_queue_peaks(spark: SparkSession, root: str) -> DataFrame:
    """How many alerts each analyst had waiting at once on each day, and when the queue peaked."""
    latest = deliveries.latest_alert_state(tables.read_alert_feed(spark, root))
    return waiting.queue_peaks(quality.valid_alerts(latest))


def alerts_with_asset_at_time(spark: SparkSession, root: str) -> DataFrame:
    """Every valid alert with the asset registration in force when it fired."""
    feed, assets = tables.read_alert_feed(spark, root), tables.read_asset_inventory(spark, root)
    return enrich.with_asset_at_time(quality.valid_alerts(feed), assets, feed)


def overlapping_rules(spark: SparkSession, root: str) -> DataFrame:
    """Detection rules that fire on the same assets in the same hours."""
    return causes.overlapping_rules(valid_feed(spark, root))


def spike_causes(spark: SparkSession, root: str) -> DataFrame:
    """The rules, assets, units and regions behind each flagged spike of a source."""
    daily = metrics.daily_volume_by_source(enriched_events(spark, root))
    return causes.spike_causes(anomaly.source_volume_anomalies(daily), enriched(spark, root))


def frequent_rule_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The orders in which detection rules fire one after another on many assets."""
    return sequences.frequent_rule_sequences(valid_feed(spark, root))


def false_positive_scores(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2025, 11, 1)) -> DataFrame:
    """How likely every alert that arrived from ``cutoff`` on is a false positive, learned from earlier ones."""
    return scoring.false_positive_scores(tables.read_alert_feed(spark, root), cutoff)


def backlog_rebalance(spark: SparkSession, root: str) -> DataFrame:
    """The open backlog shared evenly among the rostered analysts, with as few moves as possible."""
    latest = deliveries.latest_alert_state(tables.read_alert_feed(spark, root))
    return rebalance.rebalance_backlog(latest, tables.read_analyst_roster(spark, root))
