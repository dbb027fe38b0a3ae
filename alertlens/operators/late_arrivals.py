"""How alerts that arrive late change volume scores that are already published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens import policy
from alertlens.operators import anomaly, enrich
from alertlens.session import materialize


def batch_counts(checked: DataFrame, assets: DataFrame, roster: DataFrame, publish_after_days: int = 2) -> DataFrame:
    """Enriched alerts per source, date and delivery batch, and how many of them were late.

    A date's scores are published ``publish_after_days`` days after it begins.
    ``first_in`` is when the batch's first row came in, invalid rows included,
    which is why ``checked`` holds all typed rows with their failed rules.
    """
    valid = F.size("dq_failures") == 0
    rows = enrich.enriched_events(
        checked.withColumn("valid", valid), assets, roster, keep=["batch_id", "ingested_at", "valid"]
    )
    published = F.date_add("alert_date", publish_after_days).cast("timestamp_ntz")
    return (
        rows.groupBy("valid", "source_system", "alert_date", "batch_id")
        .agg(
            F.count(F.lit(1)).alias("alert_count"),
            F.count_if(F.col("ingested_at") >= published).alias("late_alerts"),
            F.min("ingested_at").alias("first_in"),
        )
        .withColumn("first_in", F.min("first_in").over(Window.partitionBy("batch_id")))
        .filter(F.col("valid") & F.col("source_system").isNotNull())
        .drop("valid")
    )


def _frames(counts: DataFrame) -> DataFrame:
    """The scoring frames of every late date just before and after each batch that adds to it.

    A frame is the last days up to the date that have alerts by then, with
    their totals as they stood. The totals are looked up by sorting them
    together with the questions, one day of one source at a time.
    """
    day = ["source_system", "day"]
    order = F.struct("first_in", "batch_id")
    counts = counts.withColumnRenamed("alert_date", "day").withColumn("batch", order)
    so_far = Window.partitionBy(*day).orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = counts.select(*day, "batch", F.lit(1).alias("turn"), F.sum("alert_count").over(so_far).alias("total"))
    # One short list per source: its days with alerts, and the batch that brought the first ones.
    days = counts.groupBy(*day).agg(F.min("batch").alias("since"))
    days = days.groupBy("source_system").agg(F.array_sort(F.collect_list(F.struct("day", "since"))).alias("days"))
    late = counts.filter(F.col("late_alerts") > 0).select("source_system", F.col("day").alias("alert_date"), "batch", "late_alerts")
    late = late.join(days, "source_system").withColumn("after", F.explode(F.array(F.lit(False), F.lit(True))))

    def present(each):
        there = (each["since"] < F.col("batch")) | (F.col("after") & (each["since"] == F.col("batch")))
        return (each["day"] <= F.col("alert_date")) & there

    frame = F.reverse(F.slice(F.reverse(F.filter("days", present)), 1, policy.ANOMALY_WINDOW_ROWS))
    asked = late.select("source_system", "alert_date", "batch", "late_alerts", "after", F.explode(frame).alias("each"))
    asked = asked.withColumns({"day": F.col("each.day"), "turn": F.when(F.col("after"), 2).otherwise(0)}).drop("each")
    known = Window.partitionBy(*day).orderBy("batch", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = asked.unionByName(totals, allowMissingColumns=True).withColumn("alert_count", F.last("total", True).over(known))
    return both.filter(F.col("turn") != 1).select(
        "source_system", "alert_date", F.col("batch.batch_id").alias("batch_id"), "late_alerts", "after", "day", "alert_count"
    )


def late_arrival_impact(counts: DataFrame) -> DataFrame:
    """Per date, source and batch with late alerts: the score before and after that batch.

    ``counts`` comes from ``batch_counts`` and has a row per source, date and batch.
    """
    frames = _frames(materialize(counts))
    scored = anomaly.flag_anomalies(
        frames, ["source_system", "alert_date", "batch_id", "after"], order="day"
    ).filter(F.col("day") == F.col("alert_date"))
    after = F.col("after")
    return (
        scored.groupBy("alert_date", "source_system", "batch_id")
        .agg(
            F.max("late_alerts").alias("late_alerts"),
            F.max(F.when(after, F.col("alert_count"))).alias("alert_count"),
            F.max(F.when(~after, F.col("z_score"))).alias("z_score_before"),
            F.max(F.when(after, F.col("z_score"))).alias("z_score_after"),
            F.coalesce(F.bool_or(~after & F.col("is_anomaly")), F.lit(False)).alias("is_anomaly_before"),
            F.coalesce(F.bool_or(after & F.col("is_anomaly")), F.lit(False)).alias("is_anomaly_after"),
        )
    )
