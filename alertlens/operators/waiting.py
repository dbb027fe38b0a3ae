"""Alerts that wait for triage: how long they do, and how many at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens import policy
from alertlens.functions.times import minutes_after, triage_length
from alertlens.session import materialize


def triage_wait_curve(typed: DataFrame, now: dt.datetime) -> DataFrame:
    """Per severity and triage time, the share of alerts that wait longer (Kaplan-Meier).

    ``typed`` holds each alert once. Alerts without a usable triage time have
    waited until ``now`` and count among those at risk up to then; closed
    ones among them are left out, as are alerts from after ``now``. The share
    is the product of ``1 - triaged / at_risk`` over all times so far.

    Alerts are counted per time first. Running totals are then taken within
    each hour of waiting and over the hours, so no task holds all times of a
    severity.
    """
    minutes = F.col("time_to_triage_minutes")
    done = F.coalesce((minutes >= 0) & ~F.isnan(minutes), F.lit(False))
    so_far = minutes_after("alert_timestamp", f"TIMESTAMP_NTZ'{now}'")
    counts = materialize(
        typed.filter(F.col("alert_timestamp").isNotNull() & F.col("severity").isin(*policy.SEVERITY_TIERS))
        .filter(done | ~F.col("status").eqNullSafe("Closed"))
        .select("severity", F.when(done, minutes).otherwise(so_far).alias("triage_minutes"), done.alias("done"))
        .filter(F.col("triage_minutes") >= 0)
        .groupBy("severity", "triage_minutes")
        .agg(F.count_if("done").alias("triaged"), F.count(F.lit(1)).alias("alerts"))
        .withColumn("hour", F.floor(F.col("triage_minutes") / 60))
    )
    later = Window.partitionBy("severity").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = counts.groupBy("severity", "hour").agg(F.sum("alerts").alias("alerts"))
    hours = hours.select("severity", "hour", F.coalesce(F.sum("alerts").over(later), F.lit(0)).alias("later"))
    within = Window.partitionBy("severity", "hour")
    curve = (
        counts.join(hours, ["severity", "hour"])
        .withColumn("at_risk", F.col("later") + F.sum("alerts").over(within.orderBy(F.desc("triage_minutes"))))
        .filter(F.col("triaged") > 0)
        .withColumn("left", 1 - F.col("triaged") / F.col("at_risk"))
    )
    earlier = Window.partitionBy("severity").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    shares = curve.groupBy("severity", "hour").agg(F.product("left").alias("left"))
    shares = shares.select("severity", "hour", F.coalesce(F.product("left").over(earlier), F.lit(1.0)).alias("before"))
    share = F.col("before") * F.product("left").over(within.orderBy("triage_minutes"))
    return curve.join(shares, ["severity", "hour"]).select("severity", "triage_minutes", "at_risk", "triaged", share.alias("waiting_share"))


def queue_peaks(alerts: DataFrame) -> DataFrame:
    """Per analyst and date with new alerts: how many waited at once at most, and when first.

    ``alerts`` holds each alert once, typed and valid. An alert waits from its
    timestamp until its triage time has passed. Alerts without an analyst form
    a queue of their own.

    Arrivals and triages are added up per moment, then over each day, starting
    from what the days before left over. A task thus sweeps one analyst's day,
    not the whole queue.
    """
    start = F.col("alert_timestamp")
    end = start + triage_length(F.col("time_to_triage_minutes"))
    spans = alerts.select("assigned_analyst", start.alias("start"), F.when(end > start, end).alias("end"), (end <= start).alias("instant"))
    # An alert that is triaged at midnight no longer waits then: its end belongs to the day before.
    last_day = F.to_date(F.col("end") - F.expr("INTERVAL '0.000001' SECOND"))
    arrives = F.struct(F.to_date("start").alias("day"), F.col("start").alias("moment"), F.lit(1).alias("new"), F.when(F.col("instant"), 0).otherwise(1).alias("change"))
    leaves = F.when(F.col("end").isNotNull(), F.struct(last_day.alias("day"), F.col("end").alias("moment"), F.lit(0).alias("new"), F.lit(-1).alias("change")))
    moments = materialize(
        spans.select("assigned_analyst", F.inline(F.array_compact(F.array(arrives, leaves))))
        .groupBy("assigned_analyst", "day", "moment")
        .agg(F.sum("new").alias("new"), F.sum("change").alias("change"))
    )
    before = Window.partitionBy("assigned_analyst").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("assigned_analyst", "day").agg(F.sum("new").alias("new_alerts"), F.sum("change").alias("change"))
    days = days.select("assigned_analyst", "day", "new_alerts", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried_over"))
    days = days.filter(F.col("new_alerts") > 0)
    so_far = Window.partitionBy("assigned_analyst", "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Of the largest sums the earliest moment: a struct's maximum with the time turned round.
    place = minutes_after("CAST(day AS TIMESTAMP_NTZ)", "moment")
    peaks = (
        moments.withColumn("more", F.sum("change").over(so_far))
        .filter(F.to_date("moment") == F.col("day"))
        .groupBy("assigned_analyst", "day")
        .agg(F.max(F.struct("more", (-place).alias("turned"), "moment")).alias("peak"))
    )
    joined = days.alias("d").join(peaks.alias("p"), F.col("d.assigned_analyst").eqNullSafe(F.col("p.assigned_analyst")) & (F.col("d.day") == F.col("p.day")))
    grows = F.col("peak.more") > 0
    return joined.select(
        "d.assigned_analyst",
        F.col("d.day").alias("alert_date"),
        "new_alerts",
        "carried_over",
        (F.col("carried_over") + F.greatest("peak.more", F.lit(0))).alias("peak_waiting"),
        F.when(grows, F.col("peak.moment")).otherwise(F.col("d.day").cast("timestamp_ntz")).alias("peak_at"),
    )
