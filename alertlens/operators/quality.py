"""Typing, row-level quality rules and quarantine of the raw alert feed.

Every feed row is typed without failing, checked against four rules and then
lands in exactly one of two sets: valid alerts or quarantined alerts with the
names of the rules they failed. A rule whose input is null fails, so no row
can fall between the two sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlens import policy, schemas
from alertlens.functions.lookup import lookup_map
from alertlens.functions.parse import parse_flag, parse_minutes, parse_timestamp

TYPED_COLUMNS = [f.name for f in schemas.TYPED_ALERTS.fields]


def typed_alerts(feed: DataFrame) -> DataFrame:
    """Type the timestamp, triage-minutes and false-positive texts of the feed.

    Other columns keep their delivered text; batch_id and ingested_at pass through.
    """
    return feed.withColumns(
        {
            "alert_timestamp": parse_timestamp("alert_timestamp"),
            "time_to_triage_minutes": parse_minutes("time_to_triage_minutes"),
            "false_positive": parse_flag("false_positive"),
        }
    ).select(*TYPED_COLUMNS)


def rule_checks(severities=policy.SEVERITY_TIERS) -> list[tuple[str, Column]]:
    """The four quality rules as (name, passes) pairs; ``passes`` is never null."""
    minutes = F.col("time_to_triage_minutes")
    return [
        (policy.RULE_MISSING_ALERT_ID, F.col("alert_id").isNotNull()),
        (policy.RULE_MISSING_TIMESTAMP, F.col("alert_timestamp").isNotNull()),
        (
            policy.RULE_INVALID_SEVERITY,
            F.coalesce(F.col("severity").isin(*severities), F.lit(False)),
        ),
        (
            policy.RULE_INVALID_TRIAGE_MINUTES,
            F.coalesce((minutes >= 0) & ~F.isnan(minutes), F.lit(False)),
        ),
    ]


def with_dq_failures(typed: DataFrame, rules=None) -> DataFrame:
    """Add ``dq_failures``: names of the failed rules in rule order, empty when all pass."""
    rules = rules if rules is not None else rule_checks()
    failed = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in rules]))
    return typed.withColumn("dq_failures", failed)


def valid_rows(checked: DataFrame) -> DataFrame:
    """Rows that passed every rule, without the failure column."""
    return checked.filter(F.size("dq_failures") == 0).drop("dq_failures")


def quarantined_rows(checked: DataFrame) -> DataFrame:
    """Rows that failed at least one rule, with their failure names."""
    return checked.filter(F.size("dq_failures") > 0)


def valid_alerts(feed: DataFrame) -> DataFrame:
    """Typed feed rows that pass every rule.

    The four rules are applied as one filter, so Catalyst can push the
    null checks into the Parquet scan.
    """
    typed = typed_alerts(feed)
    passes = F.lit(True)
    for _, ok in rule_checks():
        passes = passes & ok
    return typed.filter(passes)


def quarantine_reason_summary(quarantined: DataFrame) -> DataFrame:
    """Failed rows per (rule, source_system); a row failing two rules counts under both."""
    return (
        quarantined.select(F.explode("dq_failures").alias("rule"), "source_system")
        .groupBy("rule", "source_system")
        .agg(F.count(F.lit(1)).alias("failed_rows"))
    )


def severity_sla_lookup(typed: DataFrame, targets=None) -> DataFrame:
    """SLA target by exact severity text and the breach flag, for every typed row.

    Unknown severities get no target, and then no breach flag; NaN minutes
    give no breach flag either.
    """
    target = lookup_map("severity", targets or policy.SLA_TARGET_MINUTES).cast("int")
    minutes = F.col("time_to_triage_minutes")
    breached = F.when(~F.isnan(minutes), minutes > target)
    return typed.select(
        "alert_id",
        "severity",
        "time_to_triage_minutes",
        target.alias("sla_target_minutes"),
        breached.alias("sla_breached"),
    )


def quarantine_trend(checked: DataFrame) -> DataFrame:
    """Per arrival day and non-null source: delivered rows and the quarantined share.

    The day is the date of ``ingested_at`` (bad rows often lack a usable event
    time). ``quarantined_ratio`` is the unrounded fraction of delivered rows
    failing a rule; ``quarantined_pct`` is it in percent, rounded half up to
    one decimal.
    """
    bad = F.size("dq_failures") > 0
    return (
        checked.filter(F.col("source_system").isNotNull())
        .groupBy(F.to_date("ingested_at").alias("ingest_date"), "source_system")
        .agg(F.count(F.lit(1)).alias("delivered_rows"), F.count_if(bad).alias("quarantined_rows"))
        .withColumns(
            {
                "quarantined_ratio": F.col("quarantined_rows") / F.col("delivered_rows"),
                "quarantined_pct": F.round(
                    F.lit(100.0) * F.col("quarantined_rows") / F.col("delivered_rows"), 1
                ),
            }
        )
    )
