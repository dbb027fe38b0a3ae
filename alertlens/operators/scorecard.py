"""Scorecard sections derived from the aggregates.

These work on small aggregated tables (one row per source, shift, unit or
analyst), so whole-table windows here cover a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens.functions.stats import pct
from alertlens.policy import CRITICAL_ASSET_TIER, SHIFT_WARN_BREACH_PCT


def whole_table():
    """A window over the whole (small, aggregated) table."""
    return Window.partitionBy()


def percent_of_max(value: str) -> "F.Column":
    """Value as a whole percent of the largest value in the table; null if that is 0."""
    return pct(F.col(value), F.max(value).over(whole_table()), 0)


def severity_share(totals: DataFrame) -> DataFrame:
    """Each severity's percent of all rows, from per-severity counts."""
    return totals.select(
        "severity",
        "alert_count",
        pct(F.col("alert_count"), F.sum("alert_count").over(whole_table())).alias("share_pct"),
    )


def source_volume_percent_of_max(summary: DataFrame) -> DataFrame:
    return summary.select("source_system", "total", percent_of_max("total").alias("pct_of_max"))


def critical_asset_risk(risk: DataFrame, tier: str = CRITICAL_ASSET_TIER) -> DataFrame:
    """One criticality tier of the business-unit risk view, relative to its worst unit."""
    return risk.filter(F.col("asset_criticality") == tier).select(
        "business_unit",
        "pct_high_or_critical",
        percent_of_max("pct_high_or_critical").alias("pct_of_max"),
    )


def sla_status(rate: str, threshold: float = SHIFT_WARN_BREACH_PCT) -> "F.Column":
    """'warn' when the rounded rate is strictly above the threshold, else 'ok'."""
    return F.when(F.col(rate) > threshold, F.lit("warn")).otherwise(F.lit("ok"))


def shift_sla_status(shift_perf: DataFrame, threshold: float = SHIFT_WARN_BREACH_PCT) -> DataFrame:
    return shift_perf.select(
        "analyst_shift",
        F.col("alerts_triaged").alias("alerts"),
        F.col("sla_breach_rate_pct").alias("sla_breach"),
        sla_status("sla_breach_rate_pct", threshold).alias("status"),
    )


def kpi_cards(kpi: DataFrame) -> DataFrame:
    """Headline cards: the KPI row renamed, plus mean triage time in hours."""
    return kpi.select(
        "total_alerts",
        F.col("false_positive_rate_pct").alias("fp_rate"),
        F.col("avg_time_to_triage_minutes").alias("avg_triage_min"),
        F.col("sla_breach_rate_pct").alias("sla_breach_rate"),
        F.round(F.col("avg_time_to_triage_minutes") / 60, 1).alias("avg_triage_hours"),
    )


def top_breach_analysts(perf: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` analysts with the highest rounded breach rate; ties by analyst, then shift."""
    order = [
        F.desc_nulls_last("sla_breach_rate_pct"),
        F.asc_nulls_last("assigned_analyst"),
        F.asc_nulls_last("analyst_shift"),
    ]
    return (
        perf.orderBy(*order)
        .limit(k)
        .select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "assigned_analyst",
            "analyst_shift",
            "alerts_triaged",
            "sla_breach_rate_pct",
        )
    )


def worst_group(df: DataFrame, key: str, metric: str) -> DataFrame:
    """The row with the highest non-null metric; ties go to the smallest key."""
    return (
        df.filter(F.col(metric).isNotNull())
        .orderBy(F.desc(metric), F.asc_nulls_last(key))
        .limit(1)
        .select(key, metric)
    )


def findings_summary(
    kpi: DataFrame, detected: DataFrame, fp_by_source: DataFrame, shift_perf: DataFrame
) -> DataFrame:
    """One findings row from four small inputs.

    The inputs are stacked with ``unionByName`` and folded by one global
    aggregate, so a missing winner leaves nulls and no cross join is needed.
    """
    parts = [
        kpi.select(
            "total_alerts",
            "false_positive_rate_pct",
            "avg_time_to_triage_minutes",
            "sla_breach_rate_pct",
        ),
        detected.agg(F.count(F.lit(1)).alias("anomaly_count")),
        worst_group(fp_by_source, "source_system", "false_positive_rate_pct").select(
            F.col("source_system").alias("worst_fp_source"),
            F.col("false_positive_rate_pct").alias("worst_fp_rate"),
        ),
        worst_group(shift_perf, "analyst_shift", "sla_breach_rate_pct").select(
            F.col("analyst_shift").alias("worst_breach_shift"),
            F.col("sla_breach_rate_pct").alias("worst_breach_rate"),
        ),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    columns = [
        "total_alerts",
        "false_positive_rate_pct",
        "avg_time_to_triage_minutes",
        "sla_breach_rate_pct",
        "anomaly_count",
        "worst_fp_source",
        "worst_fp_rate",
        "worst_breach_shift",
        "worst_breach_rate",
    ]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def _section(df: DataFrame, name: str, order: list, fields: list[str]) -> DataFrame:
    """One small table folded into a sorted array of structs, as a one-row frame.

    ``order`` lists sort expressions placed ahead of the fields; they are
    dropped again after sorting. Only aggregated tables (a row per day,
    source, shift, unit or analyst) are folded this way.
    """
    keyed = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)], *fields)
    ordered = F.sort_array(F.collect_list(keyed))
    return df.agg(
        F.transform(ordered, lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(name)
    )


def scorecard_document(
    cards: DataFrame,
    trend: DataFrame,
    anomalies: DataFrame,
    totals: DataFrame,
    sources: DataFrame,
    shifts: DataFrame,
    units: DataFrame,
    critical: DataFrame,
    top_analysts: DataFrame,
) -> DataFrame:
    """All scorecard sections nested in one row, plus the document as JSON text.

    Sections are one-row frames stacked with ``unionByName`` and folded by a
    global aggregate taking each section's only non-null value.
    """
    parts = [
        cards.select(
            F.struct("total_alerts", "fp_rate", "avg_triage_min", "sla_breach_rate").alias("kpi")
        ),
        _section(
            trend.withColumnsRenamed({"alert_date": "date", "alert_count": "count"}),
            "daily_trend",
            [F.col("date")],
            ["date", "count"],
        ),
        _section(
            anomalies.withColumnRenamed("alert_count", "count"),
            "anomalies",
            [F.col("alert_date")],
            ["alert_date", "count"],
        ),
        totals.agg(
            F.map_from_entries(
                F.transform(
                    F.sort_array(F.collect_list(F.struct("tier_rank", "severity", "alert_count"))),
                    lambda x: F.struct(x["severity"], x["alert_count"]),
                )
            ).alias("severity_totals")
        ),
        _section(
            sources,
            "source_summary",
            [-F.col("total"), F.col("source_system")],
            ["source_system", "total", "fp_rate", "avg_triage", "sla_breach"],
        ),
        _section(
            shifts.select("analyst_shift", "alerts", "sla_breach", "status"),
            "shift_perf",
            [F.col("analyst_shift")],
            ["analyst_shift", "alerts", "sla_breach", "status"],
        ),
        _section(
            units,
            "bu_risk",
            [-F.col("alert_count"), F.col("business_unit")],
            ["business_unit", "alert_count"],
        ),
        _section(
            critical,
            "crit_asset_risk",
            [-F.col("pct_high_or_critical"), F.col("business_unit")],
            ["business_unit", "pct_high_or_critical"],
        ),
        _section(
            top_analysts,
            "top_breach_analysts",
            [F.col("rank")],
            ["assigned_analyst", "analyst_shift", "alerts_triaged", "sla_breach_rate_pct"],
        ),
    ]
    names = [p.columns[0] for p in parts]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    folded = stacked.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
    return folded.withColumn(
        "document", F.to_json(F.struct(*names), {"ignoreNullFields": "false"})
    )
