"""Volume-spike detection with a trailing rolling z-score.

A series is a run of rows ordered by date within its keys (a source, a rule,
an asset). Each row is scored against a frame of the 14 rows ending at it:
mean, sample standard deviation, z-score and a flag for z above 3. The frame
counts rows, not calendar days, so missing days are skipped; gap filling and
a baseline that excludes the scored row are options.

Series are aggregated to one row per key and date before scoring, so the
window's shuffle carries at most one row per series and day however large
or skewed the alert table is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens import policy
from alertlens.functions.stats import rolling_scores, trailing_frame
from alertlens.session import materialize

SCORE_COLUMNS = ["rolling_mean", "rolling_std", "z_score", "is_anomaly"]


def flag_anomalies(
    series: DataFrame,
    keys: Sequence[str],
    value: str = "alert_count",
    order: str = "alert_date",
    window: int = policy.ANOMALY_WINDOW_ROWS,
    min_rows: int = policy.ANOMALY_MIN_ROWS,
    z_threshold: float = policy.ANOMALY_Z_THRESHOLD,
    include_current: bool = True,
    integral: bool = True,
) -> DataFrame:
    """Add rolling_mean, rolling_std, z_score and is_anomaly to every row.

    Rows with a null key are left out (each key value is its own series);
    no other row is dropped. Only upward spikes are flagged.
    """
    frame = trailing_frame(keys, order, window, include_current)
    scores = rolling_scores(value, frame, min_rows, z_threshold, integral)
    kept = series
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    return kept.withColumns(scores)


def daily_counts(df: DataFrame, keys: Sequence[str], date_col: str = "alert_date") -> DataFrame:
    """Rows per (date, keys): the series the detector reads."""
    return df.groupBy(F.col(date_col).alias("alert_date"), *keys).agg(
        F.count(F.lit(1)).alias("alert_count")
    )


def source_volume_anomalies(daily_by_source: DataFrame, include_current: bool = True) -> DataFrame:
    """Score each source's daily volume; the null source is left out."""
    return flag_anomalies(
        daily_by_source, ["source_system"], include_current=include_current
    ).select("alert_date", "source_system", "alert_count", *SCORE_COLUMNS)


def detected_anomalies(scored: DataFrame, keys: Sequence[str] = ("source_system",)) -> DataFrame:
    """The flagged rows, with date, keys, count, baseline mean and z."""
    return scored.filter("is_anomaly").select(
        "alert_date", *keys, "alert_count", "rolling_mean", "z_score"
    )


def total_volume_scores(daily_total: DataFrame) -> DataFrame:
    """Score the all-source daily series (one row per day, one series)."""
    return flag_anomalies(daily_total, [])


def total_volume_anomalies(daily_total: DataFrame) -> DataFrame:
    return total_volume_scores(daily_total).filter("is_anomaly").select(
        "alert_date", "alert_count", "rolling_mean", "z_score"
    )


def anomaly_overlay(daily_total: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Each day of the trend with its baseline and whether it is a flagged spike.

    The mark comes from a join to the distinct flagged dates, so any anomaly
    set keyed by date can be overlaid.
    """
    marks = anomalies.select("alert_date").distinct().withColumn("flagged", F.lit(True))
    baseline = total_volume_scores(daily_total).select(
        "alert_date", "alert_count", F.col("rolling_mean").alias("baseline")
    )
    return baseline.join(marks, "alert_date", "left").select(
        "alert_date",
        "alert_count",
        F.coalesce("flagged", F.lit(False)).alias("is_anomaly"),
        "baseline",
    )


def calendar_days(first: dt.date, last: dt.date) -> "F.Column":
    """Every date from ``first`` to ``last`` as an array column."""
    return F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))


def gap_filled_counts(
    enr: DataFrame, keys: Sequence[str], as_of: dt.date, days: int = 90
) -> DataFrame:
    """Daily counts per series over every calendar day of the period, 0 when none.

    The calendar is generated per series by exploding a date sequence over
    the distinct series keys, then left-joined to the counts.
    """
    first = as_of - dt.timedelta(days=days - 1)
    in_period = enr.filter(F.col("alert_date").between(F.lit(first), F.lit(as_of)))
    for k in keys:
        in_period = in_period.filter(F.col(k).isNotNull())
    counts = materialize(daily_counts(in_period, keys))  # small, and read twice
    grid = (
        counts.select(*keys)
        .distinct()
        .select(*keys, F.explode(calendar_days(first, as_of)).alias("alert_date"))
    )
    return grid.join(counts, ["alert_date", *keys], "left").select(
        "alert_date", *keys, F.coalesce("alert_count", F.lit(0)).cast("long").alias("alert_count")
    )


def daily_breach_ratio(enr: DataFrame) -> DataFrame:
    """Per (date, non-null source): rows and the unrounded fraction breaching SLA."""
    return (
        enr.filter(F.col("source_system").isNotNull())
        .groupBy("alert_date", "source_system")
        .agg(
            F.count(F.lit(1)).alias("alert_count"),
            (F.count_if("sla_breached_calc") / F.count("sla_breached_calc")).alias("breach_ratio"),
        )
    )


def breach_rate_anomalies(enr: DataFrame) -> DataFrame:
    return flag_anomalies(daily_breach_ratio(enr), ["source_system"], "breach_ratio", integral=False)
