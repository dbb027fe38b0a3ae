"""Notices of alerts that nobody triaged within their SLA target.

Each micro-batch stores, per alert, its earliest open delivery, its earliest
triage and the latest arrival. These are minima and maxima, so late rows,
replays and any split of the feed lead to the same notices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens import policy
from alertlens.functions.lookup import lookup_map
from alertlens.functions.parse import parse_minutes, parse_timestamp
from alertlens.plans.sqlparts import event_time, number
from alertlens.schemas import PAYLOAD_COLUMNS
from alertlens.session import job_folder
from alertlens.streaming.common import DeltaLog, feed_source, read_feed_stream, run_stream

# No ", " inside the struct: the log splits this text there.
STATE_DDL = (
    "alert_id string, opened struct<ingested_at:timestamp_ntz,batch_id:bigint,"
    + ",".join(f"{name}:string" for name in PAYLOAD_COLUMNS)
    + ">, triaged_at timestamp_ntz, latest_in timestamp_ntz"
)

UNTRIAGED_SLA_STREAM_SQL = f"""
WITH d AS (
  SELECT *, coalesce(minutes >= 0 AND NOT isnan(minutes), false) AS triaged, seen_at + to_minutes(target) AS due_at
  FROM (
    SELECT *, {event_time('alert_timestamp')} AS seen_at, {number('time_to_triage_minutes')} AS minutes,
      CASE severity WHEN 'Critical' THEN 30 WHEN 'High' THEN 120 WHEN 'Medium' THEN 480 WHEN 'Low' THEN 1440 END AS target
    FROM alert_feed) f
),
o AS (
  SELECT * FROM d WHERE alert_id IS NOT NULL AND NOT triaged AND due_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY ingested_at, batch_id,
    alert_timestamp, source_system NULLS FIRST, alert_type NULLS FIRST, severity, assigned_analyst NULLS FIRST,
    asset_id NULLS FIRST, status NULLS FIRST, time_to_triage_minutes NULLS FIRST, false_positive NULLS FIRST) = 1
),
n AS (
  SELECT o.alert_id, o.source_system, o.severity, o.due_at, greatest(o.due_at, o.ingested_at) AS notice_at,
    (SELECT min(ingested_at) FROM d WHERE d.alert_id = o.alert_id AND d.triaged) AS triaged_at
  FROM o
)
SELECT * FROM n
WHERE notice_at <= (SELECT max(ingested_at) FROM alert_feed) AND (triaged_at IS NULL OR triaged_at > notice_at)
"""


def _merge(states: DataFrame) -> DataFrame:
    return states.groupBy("alert_id").agg(
        F.min("opened").alias("opened"),
        F.min("triaged_at").alias("triaged_at"),
        F.max("latest_in").alias("latest_in"),
    )


def delivery_states(feed: DataFrame) -> DataFrame:
    """Per alert: earliest open delivery, earliest triage and latest arrival.

    An open delivery counts only with an event time and a known severity. Rows
    without an id share one row, which only carries their latest arrival.
    """
    minutes = parse_minutes("time_to_triage_minutes")
    triaged = F.coalesce((minutes >= 0) & ~F.isnan(minutes), F.lit(False))
    counts = parse_timestamp("alert_timestamp").isNotNull() & F.col("severity").isin(*policy.SEVERITY_TIERS)
    delivery = F.struct("ingested_at", "batch_id", *PAYLOAD_COLUMNS)
    return _merge(
        feed.select(
            "alert_id",
            F.when(~triaged & counts, delivery).alias("opened"),
            F.when(triaged, F.col("ingested_at")).alias("triaged_at"),
            F.col("ingested_at").alias("latest_in"),
        )
    )


def overdue(states: DataFrame, now: Column, targets=None) -> DataFrame:
    """Alerts that were still open when their target ran out, or came in open after it.

    ``states`` has one row per alert; ``now`` is the latest arrival of the feed.
    """
    target = lookup_map("severity", targets or policy.SLA_TARGET_MINUTES).cast("int")
    due = parse_timestamp("opened.alert_timestamp") + F.make_dt_interval(mins=target)
    return (
        states.filter(F.col("alert_id").isNotNull() & F.col("opened").isNotNull())
        .withColumns({"source_system": F.col("opened.source_system"), "severity": F.col("opened.severity")})
        .withColumn("due_at", due)
        .withColumn("notice_at", F.greatest("due_at", "opened.ingested_at"))
        .filter(F.col("notice_at") <= now)
        .filter(F.col("triaged_at").isNull() | (F.col("triaged_at") > F.col("notice_at")))
        .select("alert_id", "source_system", "severity", "due_at", "notice_at", "triaged_at")
    )


class UntriagedWatch:
    """``foreachBatch`` handler keeping the open alerts."""

    def __init__(self, folder: str, compact_every: int = 50):
        self.log = DeltaLog(f"{folder}/alerts", STATE_DDL, _merge, compact_every)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        self.log.write(delivery_states(batch), epoch)
        self.log.maybe_compact(batch.sparkSession, epoch)

    def notices(self, spark: SparkSession) -> DataFrame:
        latest = self.log.upto(spark).agg(F.max("latest_in"))
        return overdue(self.log.current(spark), latest.scalar())


def run_untriaged_watch(
    spark: SparkSession,
    source: str,
    folder: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> UntriagedWatch:
    """Consume the delivery files at ``source``; ``every`` keeps the job running."""
    handler = UntriagedWatch(folder)
    run_stream(read_feed_stream(spark, source, max_files_per_trigger), handler, f"{folder}/checkpoint", every)
    return handler


def untriaged_sla_stream(spark: SparkSession, root: str) -> DataFrame:
    """Alerts still untriaged when their SLA target ran out, and when each was triaged after all."""
    folder = job_folder(spark, "untriaged_sla_stream")
    return run_untriaged_watch(spark, feed_source(root), folder).notices(spark)
