"""Current-state alert table merged from a stream of delivery batches.

A micro-batch appends the latest delivery of each of its alerts; now and then
all appended rows are compacted to one row per alert. Readers reduce what has
been appended since, so a small batch writes only its own alerts. The latest
delivery is decided by ingested_at, batch_id and payload alone: neither a
replayed micro-batch nor an older delivery that arrives late changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertlens.operators.deliveries import latest_alert_state
from alertlens.plans.ingest import LATEST_ALERT_STATE_SQL
from alertlens.session import job_folder
from alertlens.streaming.common import DeltaLog, feed_source, read_feed_stream, run_stream

ALERT_STATE_UPSERT_SQL = LATEST_ALERT_STATE_SQL

FEED_DDL = (
    "alert_id string, alert_timestamp string, source_system string, alert_type string, "
    "severity string, assigned_analyst string, asset_id string, status string, "
    "time_to_triage_minutes string, false_positive string, batch_id bigint, "
    "ingested_at timestamp_ntz"
)


class AlertStateMerge:
    """``foreachBatch`` handler merging deliveries into the state table."""

    def __init__(self, folder: str, compact_every: int = 50):
        self.log = DeltaLog(f"{folder}/alert_state", FEED_DDL, latest_alert_state, compact_every)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        self.log.write(latest_alert_state(batch), epoch)
        self.log.maybe_compact(batch.sparkSession, epoch)

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest delivery of every alert.

        A micro-batch's rows are reduced before they are written, so those of
        a single one are the state already.
        """
        return self.log.upto(spark) if self.log.parts(spark) == 1 else self.log.current(spark)


def run_alert_state_merge(
    spark: SparkSession,
    source: str,
    folder: str,
    compact_every: int = 50,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> AlertStateMerge:
    """Merge the delivery files at ``source`` into the state table; ``every`` keeps it running."""
    handler = AlertStateMerge(folder, compact_every)
    stream = read_feed_stream(spark, source, max_files_per_trigger)
    run_stream(stream, handler, f"{folder}/checkpoint", every)
    return handler


def alert_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every alert after merging the whole feed batch by batch."""
    folder = job_folder(spark, "alert_state_upsert")
    return run_alert_state_merge(spark, feed_source(root), folder).current(spark)
