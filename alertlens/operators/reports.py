"""Reports for people: findings as sentences, and alerts against shift hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlens.functions.times import triage_length
from alertlens.session import materialize


def number_text(value: Column, digits: int = 0) -> Column:
    """A number with commas between thousands; 'n/a' for null."""
    return F.coalesce(F.format_number(value, digits), F.lit("n/a"))


def findings_report(findings: DataFrame, spikes: DataFrame) -> DataFrame:
    """Numbered lines of text: headline figures, the worst source and shift, every spike.

    ``findings`` is the one-row findings summary, ``spikes`` has the days of
    unusual total volume with their baseline.
    """
    name = lambda column: F.coalesce(F.col(column), F.lit("n/a"))
    minutes = F.col("avg_time_to_triage_minutes")
    lines = [
        F.format_string("Total Alerts: %s", number_text(F.col("total_alerts"))),
        F.format_string("False Positive Rate: %s%%", number_text(F.col("false_positive_rate_pct"), 1)),
        F.format_string(
            "Avg Time to Triage: %sh (%s min average)",
            number_text(F.round(minutes / 60, 1), 1),
            number_text(minutes, 1),
        ),
        F.format_string("SLA Breach Rate: %s%%", number_text(F.col("sla_breach_rate_pct"), 1)),
        F.format_string("Anomalous volume days detected: %s", number_text(F.col("anomaly_count"))),
        F.format_string(
            "Highest-FP-rate source: %s (%s%% FP rate)", name("worst_fp_source"), number_text(F.col("worst_fp_rate"), 1)
        ),
        F.format_string(
            "Shift with highest SLA breach rate: %s (%s%%)", name("worst_breach_shift"), number_text(F.col("worst_breach_rate"), 1)
        ),
    ]
    head = findings.select(F.posexplode(F.array(*lines)).alias("position", "text"))
    head = head.withColumn("position", F.col("position") + 1)
    spikes = materialize(spikes.select("alert_date", "alert_count", "rolling_mean"))
    ticker = spikes.select(
        (F.row_number().over(Window.orderBy("alert_date")) + len(lines)).alias("position"),
        F.format_string(
            "%s — %s alerts (vs. ~%s/day baseline)",
            F.coalesce(F.col("alert_date").cast("string"), F.lit("n/a")),
            number_text(F.col("alert_count")),
            number_text(F.round("rolling_mean")),
        ).alias("text"),
    )
    count = F.count(F.lit(1))
    last = spikes.agg(
        (count + len(lines) + 1).cast("int").alias("position"),
        F.format_string(
            "%s volume %s flagged this period", number_text(count), F.when(count > 1, "spikes").otherwise("spike")
        ).alias("text"),
    )
    return head.unionByName(ticker).unionByName(last)


def shift_coverage(valid: DataFrame, roster: DataFrame, hours: DataFrame) -> DataFrame:
    """Alerts triaged per shift and local hour, with whether the shift works then.

    Every shift has 24 rows. One more row, all null but for its count, holds
    the alerts whose analyst has no shift with known hours.
    """
    triaged = F.col("alert_timestamp") + triage_length(F.col("time_to_triage_minutes"))
    zones = hours.select("shift", "time_zone").filter(F.col("shift").isNotNull())
    local = F.when(
        F.year("triaged_at") <= 9999,
        F.hour(F.convert_timezone(F.lit("UTC"), F.col("time_zone"), F.col("triaged_at"))),
    )
    counts = materialize(
        valid.select(F.col("assigned_analyst").alias("analyst_id"), triaged.alias("triaged_at"))
        .join(roster.select("analyst_id", "shift"), "analyst_id", "left")
        .join(zones, "shift", "left")
        .select("shift", local.alias("local_hour"))
        .groupBy("shift", "local_hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    hour, start, end = F.col("local_hour"), F.col("start_hour"), F.col("end_hour")
    working = F.when(start < end, (hour >= start) & (hour < end)).otherwise((hour >= start) | (hour < end))
    grid = hours.filter(F.col("shift").isNotNull()).withColumn(
        "local_hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
    )
    covered = grid.join(counts, ["shift", "local_hour"], "left").select(
        F.col("shift").alias("analyst_shift"),
        "local_hour",
        working.alias("is_working_hour"),
        F.coalesce("n", F.lit(0)).cast("long").alias("alert_count"),
    )
    other = counts.filter(F.col("local_hour").isNull()).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("alert_count"))
    return covered.unionByName(other, allowMissingColumns=True)
