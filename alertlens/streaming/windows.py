"""Hourly alert counts by event time with a watermark over delivery batches.

Before a delivery batch, the watermark is the latest event time among valid
rows of all earlier batches (by batch_id) minus the allowed lateness; valid
rows of the batch older than that are dropped and counted separately.

A batch's rows may arrive spread over several files and micro-batches, and
an earlier batch's rows after a later one's. The stream therefore keeps counts
per batch, event time and source, and applies the watermarks when the hours
are read. The result is the same however the files were grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertlens.operators import quality
from alertlens.plans.ingest import VALID_ALERTS_SQL
from alertlens.session import job_folder
from alertlens.streaming.common import DeltaLog, feed_source, read_feed_stream, run_stream

COUNT_SCHEMA = "batch_id bigint, alert_timestamp timestamp_ntz, source_system string, alert_count bigint"

HOURLY_VOLUME_STREAM_SQL = f"""
WITH v AS ({VALID_ALERTS_SQL}),
bm AS (SELECT batch_id, max(alert_timestamp) AS m FROM v GROUP BY batch_id),
wm AS (SELECT batch_id, max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING
                                     AND 1 PRECEDING) - INTERVAL 24 HOUR AS watermark
       FROM bm)
SELECT date_trunc('hour', alert_timestamp) AS window_start, source_system, count(*) AS alert_count
FROM v LEFT JOIN wm USING (batch_id)
WHERE watermark IS NULL OR alert_timestamp >= watermark
GROUP BY ALL
"""


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("batch_id", "alert_timestamp", "source_system").agg(
        F.sum("alert_count").alias("alert_count")
    )


def hour_start(ts: str) -> Column:
    """The wall-clock hour of a timestamp_ntz, built from its fields (no time zone)."""
    t = F.col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


class HourlyVolume:
    """``foreachBatch`` handler for hourly counts with a per-batch watermark."""

    def __init__(self, folder: str, lateness: str = "24 hours", compact_every: int = 50):
        self.lateness = lateness
        self.log = DeltaLog(f"{folder}/counts", COUNT_SCHEMA, _sum_counts, compact_every)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        counts = (
            quality.valid_alerts(batch)
            .groupBy("batch_id", "alert_timestamp", "source_system")
            .agg(F.count(F.lit(1)).alias("alert_count"))
        )
        self.log.write(counts, epoch)
        self.log.maybe_compact(batch.sparkSession, epoch)

    def _judged(self, spark: SparkSession) -> DataFrame:
        """The stored counts, each with whether its rows came too late."""
        counts = self.log.upto(spark)
        before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        # One row per delivery batch goes through the unpartitioned window.
        marks = (
            counts.groupBy("batch_id")
            .agg(F.max("alert_timestamp").alias("latest"))
            .select(
                "batch_id",
                (F.max("latest").over(before) - F.expr(f"INTERVAL {self.lateness}")).alias("watermark"),
            )
        )
        late = F.coalesce(F.col("alert_timestamp") < F.col("watermark"), F.lit(False))
        return counts.join(marks, "batch_id").withColumn("late", late)

    def hourly(self, spark: SparkSession) -> DataFrame:
        """Kept rows per hour and source."""
        return (
            self._judged(spark)
            .filter(~F.col("late"))
            .groupBy(hour_start("alert_timestamp").alias("window_start"), "source_system")
            .agg(F.sum("alert_count").alias("alert_count"))
        )

    def late_rows(self, spark: SparkSession) -> DataFrame:
        """Rows dropped as late, per batch and source (the side output)."""
        return (
            self._judged(spark)
            .filter("late")
            .groupBy("batch_id", "source_system")
            .agg(F.sum("alert_count").alias("dropped_rows"))
        )


def run_hourly_volume(
    spark: SparkSession,
    source: str,
    folder: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> HourlyVolume:
    """Consume the delivery files at ``source``; ``every`` keeps the job running."""
    handler = HourlyVolume(folder)
    stream = read_feed_stream(spark, source, max_files_per_trigger)
    run_stream(stream, handler, f"{folder}/checkpoint", every)
    return handler


def hourly_volume_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts per source after streaming the whole feed with a one-day lateness."""
    folder = job_folder(spark, "hourly_volume_stream")
    return run_hourly_volume(spark, feed_source(root), folder).hourly(spark)
