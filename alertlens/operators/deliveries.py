"""Delivery-level views of the raw feed: re-sends, repeats, lag and backlog.

The feed holds one row per delivery. An alert can arrive more than once:
byte-for-byte repeats in the same batch, and re-sends that carry triage
values a later hour. These operators reduce, count and time the deliveries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from alertlens.policy import HIGH_SEVERITY_TIERS
from alertlens.schemas import ALERT_FEED, PAYLOAD_COLUMNS
from alertlens.functions.stats import pct
from alertlens.operators import quality

FEED_COLUMNS = [f.name for f in ALERT_FEED.fields]


def by_alert(feed: DataFrame) -> GroupedData:
    """The deliveries of each non-null alert_id.

    They are brought together before they are aggregated. Most alerts are
    delivered once, so combining deliveries earlier would only sort them all
    one more time.
    """
    return feed.filter(F.col("alert_id").isNotNull()).repartition("alert_id").groupBy("alert_id")


def latest_alert_state(feed: DataFrame) -> DataFrame:
    """One row per non-null alert_id: its latest delivery, values as delivered.

    Latest means the largest ingested_at, then batch_id, then the greatest
    payload texts in column order with nulls lowest; that is exactly the
    ordering of a struct of those fields, so one ``max`` per key decides it
    and the result does not depend on row order.
    """
    order = F.struct("ingested_at", "batch_id", *PAYLOAD_COLUMNS)
    latest = by_alert(feed).agg(F.max(order).alias("latest"))
    return latest.select(*[F.col(f"latest.{c}").alias(c) for c in FEED_COLUMNS])


def duplicate_alert_report(feed: DataFrame) -> DataFrame:
    """Alert ids delivered more than once, with delivery and version counts.

    A version is a distinct combination of the ten payload texts (nulls equal).
    Versions are counted by grouping on them first, so no per-alert list is
    ever collected.
    """
    versions = (
        feed.filter(F.col("alert_id").isNotNull())
        .groupBy(*PAYLOAD_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("ingested_at").alias("first_in"),
            F.max("ingested_at").alias("last_in"),
        )
    )
    return (
        versions.groupBy("alert_id")
        .agg(
            F.sum("n").alias("deliveries"),
            F.count(F.lit(1)).alias("distinct_versions"),
            F.min("first_in").alias("first_ingested_at"),
            F.max("last_in").alias("last_ingested_at"),
        )
        .filter(F.col("deliveries") > 1)
    )


def asset_key_conflicts(assets: DataFrame) -> DataFrame:
    """Asset ids registered more than once, and whether the registrations disagree."""
    variants = assets.groupBy("asset_id", "asset_criticality", "business_unit", "region").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        variants.groupBy("asset_id")
        .agg(
            F.sum("n").alias("registrations"),
            F.count_distinct("asset_criticality").alias("criticality_values"),
            (F.count(F.lit(1)) > 1).alias("conflicting"),
        )
        .filter(F.col("registrations") > 1)
    )


def minutes_between(start: str, end: str) -> Column:
    """Whole minutes from ``start`` to ``end`` (column names or SQL), rounded toward zero.

    Both are wall-clock times; the session's time zone plays no part.
    """
    return F.expr(f"({end} - {start}) DIV INTERVAL '1' MINUTE")


def arrival_lag_report(valid: DataFrame, late_after_minutes: int = 60) -> DataFrame:
    """Rows, late rows and the largest lag per (ingest date, source)."""
    lag = minutes_between("alert_timestamp", "ingested_at")
    return (
        valid.select(
            F.to_date("ingested_at").alias("ingest_date"), "source_system", lag.alias("lag")
        )
        .groupBy("ingest_date", "source_system")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") > late_after_minutes).alias("late_rows"),
            F.max("lag").alias("max_lag_minutes"),
        )
    )


def open_alert_backlog(latest: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Alerts whose latest delivery is valid and not closed, with their age.

    ``latest`` holds one raw delivery per alert (see ``latest_alert_state``);
    it is typed and checked here, and alerts whose latest delivery fails a
    rule are left out.
    """
    stamp = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return (
        quality.valid_alerts(latest)
        .filter(~F.col("status").eqNullSafe("Closed"))
        .select(
            "alert_id",
            "source_system",
            "severity",
            "assigned_analyst",
            "status",
            "alert_timestamp",
            minutes_between("alert_timestamp", f"TIMESTAMP_NTZ'{stamp}'").alias("age_minutes"),
        )
    )


def distinct_assets_per_source_day(valid: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Rows and an estimate of distinct assets per (date, source).

    The estimate comes from a HyperLogLog sketch of 2^``sketch_bits`` registers,
    which counts small groups exactly but for rare hash collisions. Sketches
    merge map-side, so a hot source never gathers its asset ids in one task.
    """
    return (
        valid.filter(F.col("asset_id").isNotNull())
        .groupBy(F.to_date("alert_timestamp").alias("alert_date"), "source_system")
        .agg(
            F.count(F.lit(1)).alias("alert_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("asset_id", F.lit(sketch_bits))).alias("distinct_assets"),
        )
    )


def top_alerting_assets(valid: DataFrame, k: int = 20, high=HIGH_SEVERITY_TIERS) -> DataFrame:
    """The ``k`` assets with the most valid alerts, busiest first, ties by id.

    Counting per asset is a partial-then-final aggregate; the top ``k`` are
    taken per partition and merged, so no global sort happens.
    """
    per_asset = (
        valid.filter(F.col("asset_id").isNotNull())
        .groupBy("asset_id")
        .agg(
            F.count(F.lit(1)).alias("alert_count"),
            F.count_if(F.col("severity").isin(*high)).alias("high"),
        )
    )
    top = per_asset.orderBy(F.desc("alert_count"), F.asc("asset_id")).limit(k)
    return top.select(
        F.row_number()
        .over(Window.orderBy(F.desc("alert_count"), F.asc("asset_id")))
        .cast("int")
        .alias("rank"),
        "asset_id",
        "alert_count",
        pct(F.col("high"), F.col("alert_count")).alias("pct_high_or_critical"),
    )

