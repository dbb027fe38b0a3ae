"""Incremental daily volume and spike scores from a stream of delivery batches.

Every micro-batch is typed, validated and enriched like the batch pipeline.
Its invalid rows go to a quarantine table, its valid rows become a small
table of (date, source, count) deltas stored under the micro-batch id, and
the daily volume of every date the batch touched is recomputed from the
deltas and replaces only those date partitions of the output. Late rows
therefore update the old date they belong to. With scoring on, the series of
every source the batch touched is rescored and replaces only that source's
partition of the score table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.operators import anomaly, enrich, metrics, quality
from alertlens.plans.anomalies import SOURCE_VOLUME_ANOMALIES_SQL
from alertlens.plans.scorecard import DAILY_VOLUME_BY_SOURCE_SQL
from alertlens.session import job_folder
from alertlens.sources import curated, tables
from alertlens.streaming.common import (
    EPOCH,
    DeltaLog,
    feed_source,
    read_epochs,
    read_feed_stream,
    read_stored,
    run_stream,
    write_epoch,
)

DAILY_SCHEMA = "alert_date date, source_system string, alert_count bigint"
SCORE_SCHEMA = (
    "alert_date date, source_system string, alert_count bigint, rolling_mean double, "
    "rolling_std double, z_score double, is_anomaly boolean"
)

#: Partition column of the score table: a digest, as a folder name can't hold every source text.
SERIES = "series"

DAILY_REFRESH_STREAM_SQL = DAILY_VOLUME_BY_SOURCE_SQL
SOURCE_ANOMALIES_STREAM_SQL = SOURCE_VOLUME_ANOMALIES_SQL


def _sum_counts(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("alert_date", "source_system").agg(
        F.sum("alert_count").cast("long").alias("alert_count")
    )


class DailyRefresh:
    """``foreachBatch`` handler keeping daily volume (and optionally scores) current."""

    def __init__(
        self,
        assets: DataFrame,
        roster: DataFrame,
        folder: str,
        score: bool = False,
        compact_every: int = 50,
    ):
        self.assets = assets
        self.roster = roster
        self.folder = folder
        self.score = score
        self.log = DeltaLog(f"{folder}/counts", DAILY_SCHEMA, _sum_counts, compact_every)

    @cached_property
    def repeated(self) -> DataFrame:
        """The assets registered more than once, found once for all micro-batches."""
        return enrich.repeated_assets(self.assets)

    @property
    def daily_path(self) -> str:
        return f"{self.folder}/daily_volume_by_source"

    @property
    def scores_path(self) -> str:
        return f"{self.folder}/source_volume_anomalies"

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        # Read twice instead of cached: the counts need few columns, and a cached batch takes several times its files' size.
        checked = quality.with_dq_failures(quality.typed_alerts(batch))
        write_epoch(quality.quarantined_rows(checked), f"{self.folder}/quarantine", epoch)
        enriched = enrich.enriched_events(quality.valid_alerts(batch), self.assets, self.roster, repeated=self.repeated)
        self.log.write(metrics.daily_volume_by_source(enriched), epoch)

        mine = read_epochs(spark, self.log.deltas_path, DAILY_SCHEMA).filter(F.col(EPOCH) == epoch)
        current = _sum_counts(
            self.log.upto(spark, epoch).join(mine.select("alert_date").distinct(), "alert_date", "left_semi")
        )
        curated.write_table(current, self.daily_path, "parquet", ["alert_date"])
        self.log.maybe_compact(spark, epoch)

        if self.score:
            touched = mine.filter(F.col("source_system").isNotNull()).select("source_system").distinct()
            series = self.daily().join(touched, "source_system", "left_semi")
            curated.write_table(
                anomaly.source_volume_anomalies(series).withColumn(SERIES, F.sha2("source_system", 256)),
                self.scores_path,
                "parquet",
                [SERIES],
            )

    def daily(self, spark: SparkSession | None = None) -> DataFrame:
        """The current daily volume per source."""
        spark = spark or self.assets.sparkSession
        return read_stored(spark, self.daily_path, DAILY_SCHEMA).select(
            "alert_date", "source_system", "alert_count"
        )

    def scores(self, spark: SparkSession | None = None) -> DataFrame:
        """The current spike scores per source."""
        spark = spark or self.assets.sparkSession
        return read_stored(spark, self.scores_path, SCORE_SCHEMA).select(
            *[c.split()[0] for c in SCORE_SCHEMA.split(", ")]
        )


def run_daily_refresh(
    spark: SparkSession,
    source: str,
    root: str,
    folder: str,
    score: bool = False,
    max_files_per_trigger: int | None = None,
    compact_every: int = 50,
    every: str | None = None,
) -> DailyRefresh:
    """Consume the delivery files at ``source`` into the tables under ``folder``.

    ``root`` holds the asset inventory and analyst roster. Progress is kept
    in ``folder/checkpoint``; calling again with the same folder resumes.
    ``every`` keeps the job running at that trigger interval.
    """
    handler = DailyRefresh(
        tables.read_asset_inventory(spark, root),
        tables.read_analyst_roster(spark, root),
        folder,
        score,
        compact_every,
    )
    run_stream(
        read_feed_stream(spark, source, max_files_per_trigger), handler, f"{folder}/checkpoint", every
    )
    return handler


def daily_refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume per source kept current by the stream over the whole feed."""
    folder = job_folder(spark, "daily_refresh")
    return run_daily_refresh(spark, feed_source(root), root, folder).daily()


def source_anomalies_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-source spike scores kept current by the stream over the whole feed."""
    folder = job_folder(spark, "source_anomalies_stream")
    return run_daily_refresh(spark, feed_source(root), root, folder, score=True).scores()
