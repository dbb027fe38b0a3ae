"""Incidents: runs of activity on one asset, seen by several detection tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens import policy
from alertlens.functions.parse import trimmed


def cross_source_incidents(alerts: DataFrame, least_sources: int = 2) -> DataFrame:
    """Runs of an asset's alerts with at most 60 minutes between neighbours.

    ``alerts`` holds each alert once, typed. Only runs seen by at least
    ``least_sources`` sources are returned; a null source is none, and names
    that differ in case or surrounding white space are the same.

    Alerts of one asset within the same clock hour always belong to the same
    run. They are combined first, so the window that finds the gaps gets one
    row per asset and hour however busy an asset is.
    """
    tiers = F.array(*[F.lit(tier) for tier in policy.SEVERITY_TIERS])
    hours = (
        alerts.filter(F.col("asset_id").isNotNull())
        .groupBy("asset_id", F.to_date("alert_timestamp"), F.hour("alert_timestamp"))
        .agg(
            F.min("alert_timestamp").alias("first_at"),
            F.max("alert_timestamp").alias("last_at"),
            F.count(F.lit(1)).alias("alert_count"),
            F.collect_set(F.upper(trimmed("source_system"))).alias("sources"),
            F.min(F.array_position(tiers, F.col("severity"))).alias("tier"),
        )
    )
    in_order = Window.partitionBy("asset_id").orderBy("first_at")
    gap = F.col("first_at") > F.lag("last_at").over(in_order) + F.expr("INTERVAL 60 MINUTES")
    return (
        hours.withColumn("starts", F.coalesce(gap, F.lit(False)).cast("int"))
        .withColumn("run", F.sum("starts").over(in_order))
        .groupBy("asset_id", "run")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("alert_count").alias("alert_count"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("sources")))).alias("sources"),
            F.element_at(tiers, F.min("tier").cast("int")).alias("top_severity"),
        )
        .filter(F.size("sources") >= least_sources)
        .drop("run")
    )
