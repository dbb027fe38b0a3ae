"""Back-testing the spike detector with planned bursts of extra alerts.

A burst plan names (date, source) pairs and a number of extra copies. Every
enriched alert on a planned pair is copied that many times with a new id, the
daily series is recounted and rescored, and each planned burst is checked for
detection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.operators import anomaly
from alertlens.operators.enrich import ENRICHED_COLUMNS

INJECTED = "injected_burst_id"


def inject_bursts(enr: DataFrame, plan: DataFrame) -> DataFrame:
    """Enriched alerts plus the planned copies; ``injected_burst_id`` marks copies.

    Each alert meets the list of bursts planned for its date and source, and
    is exploded into itself and its copies, so the alerts are read once. An
    alert on a pair that two bursts name is copied for both.

    Every alert gets a row id that is unique within the run
    (``monotonically_increasing_id``, assigned in place without a shuffle), and
    a copy's id is ``<original id>#<burst id>.<row id>.<copy>``; original ids
    never contain '#'. The result is meant to be written once, as row ids are
    only stable within one evaluation.
    """
    planned = (
        plan.filter(F.col("extra_copies") > 0)
        .groupBy(F.col("burst_date").alias("alert_date"), "source_system")
        .agg(F.collect_list(F.struct("burst_id", "extra_copies")).alias("bursts"))
    )
    copies = F.flatten(
        F.transform(
            "bursts",
            lambda burst: F.transform(
                F.sequence(F.lit(1), burst["extra_copies"]),
                lambda n: F.struct(burst["burst_id"].alias("burst_id"), n.cast("int").alias("copy_no")),
            ),
        )
    )
    original = F.array(
        F.struct(F.lit(None).cast("long").alias("burst_id"), F.lit(0).alias("copy_no"))
    )
    new_id = F.concat_ws(
        ".",
        F.concat(F.col("alert_id"), F.lit("#"), F.col("copy.burst_id").cast("string")),
        F.col("occurrence").cast("string"),
        F.col("copy.copy_no").cast("string"),
    )
    return (
        enr.select(*ENRICHED_COLUMNS)
        .withColumn("occurrence", F.monotonically_increasing_id())
        .join(planned, ["alert_date", "source_system"], "left")
        .withColumn("copy", F.explode(F.concat(original, F.coalesce(copies, F.array().cast(
            "array<struct<burst_id:bigint,copy_no:int>>")))))
        .withColumn("alert_id", F.when(F.col("copy.copy_no") > 0, new_id).otherwise(F.col("alert_id")))
        .select(*ENRICHED_COLUMNS, F.col("copy.burst_id").alias(INJECTED))
    )


def injection_summary(augmented: DataFrame) -> DataFrame:
    """Per (date, source) of the augmented alerts: count after injection and copies added."""
    return augmented.groupBy("alert_date", "source_system").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.count(INJECTED).alias("injected_count"),
    )


def detector_backtest(augmented: DataFrame, plan: DataFrame) -> DataFrame:
    """For each plan row: copies added, the augmented count and whether it was flagged."""
    scored = anomaly.source_volume_anomalies(anomaly.daily_counts(augmented, ["source_system"]))
    injected = (
        augmented.filter(F.col(INJECTED).isNotNull())
        .groupBy(F.col(INJECTED).alias("burst_id"))
        .agg(F.count(F.lit(1)).alias("injected_count"))
    )
    outcome = scored.select(
        F.col("alert_date").alias("burst_date"), "source_system", "alert_count", "is_anomaly"
    )
    return (
        plan.select("burst_id", "burst_date", "source_system")
        .join(injected, "burst_id", "left")
        .join(outcome, ["burst_date", "source_system"], "left")
        .select(
            "burst_id",
            "burst_date",
            "source_system",
            F.coalesce("injected_count", F.lit(0)).cast("long").alias("injected_count"),
            "alert_count",
            F.coalesce("is_anomaly", F.lit(False)).alias("detected"),
        )
    )
