"""Scorecard aggregates over the enriched alert table.

All aggregates keep null groups unless stated otherwise, count every status,
and compute rates from numerators and denominators (see ``functions.stats``).
Each is one partial-then-final hash aggregate, so a hot source, asset or
analyst is combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens.functions.stats import flag_rate, mean1, mean_of_millionths, millionths, pct
from alertlens.policy import HIGH_SEVERITY_TIERS, SEVERITY_TIERS


def rows():
    """Row count (an aggregate)."""
    return F.count(F.lit(1))


def _headline(total_name: str = "total_alerts"):
    """The four headline figures as aggregate expressions."""
    return [
        rows().alias(total_name),
        flag_rate("false_positive").alias("false_positive_rate_pct"),
        mean1("time_to_triage_minutes").alias("avg_time_to_triage_minutes"),
        flag_rate("sla_breached_calc").alias("sla_breach_rate_pct"),
    ]


def high_severity_share(high=HIGH_SEVERITY_TIERS):
    """Percent of rows whose severity is one of ``high`` (an aggregate)."""
    return pct(F.count_if(F.col("severity").isin(*high)), rows())


def daily_volume_by_source(enr: DataFrame) -> DataFrame:
    return enr.groupBy("alert_date", "source_system").agg(rows().alias("alert_count"))


def kpi_summary(enr: DataFrame) -> DataFrame:
    """Exactly one row; empty input gives a zero count and null figures."""
    return enr.agg(*_headline())


def severity_by_source(enr: DataFrame) -> DataFrame:
    return enr.groupBy("source_system", "severity").agg(rows().alias("alert_count"))


def analyst_performance(enr: DataFrame) -> DataFrame:
    return enr.groupBy("assigned_analyst", "analyst_shift").agg(
        rows().alias("alerts_triaged"),
        mean1("time_to_triage_minutes").alias("avg_triage_minutes"),
        flag_rate("sla_breached_calc").alias("sla_breach_rate_pct"),
    )


def risk_by_business_unit(enr: DataFrame, high=HIGH_SEVERITY_TIERS) -> DataFrame:
    return enr.groupBy("business_unit", "asset_criticality").agg(
        rows().alias("alert_count"), high_severity_share(high).alias("pct_high_or_critical")
    )


def shift_performance(enr: DataFrame) -> DataFrame:
    """Per known shift; alerts of unknown or shiftless analysts are left out."""
    return (
        enr.filter(F.col("analyst_shift").isNotNull())
        .groupBy("analyst_shift")
        .agg(
            rows().alias("alerts_triaged"),
            mean1("time_to_triage_minutes").alias("avg_triage_minutes"),
            flag_rate("sla_breached_calc").alias("sla_breach_rate_pct"),
        )
    )


def false_positives_by_source(enr: DataFrame) -> DataFrame:
    """Per non-null source: volume, false-positive rate and mean triage time."""
    return (
        enr.filter(F.col("source_system").isNotNull())
        .groupBy("source_system")
        .agg(
            rows().alias("total_alerts"),
            flag_rate("false_positive").alias("false_positive_rate_pct"),
            mean1("time_to_triage_minutes").alias("avg_triage_minutes"),
        )
    )


def source_day_figures(enr: DataFrame) -> DataFrame:
    """Per date and non-null source: volume, false-positive rate, mean triage time, SLA breach rate and severity."""
    return (
        enr.filter(F.col("source_system").isNotNull())
        .groupBy("alert_date", "source_system")
        .agg(
            rows().alias("alert_count"),
            flag_rate("false_positive").alias("false_positive_rate_pct"),
            mean1("time_to_triage_minutes").alias("avg_triage_minutes"),
            flag_rate("sla_breached_calc").alias("sla_breach_rate_pct"),
            high_severity_share().alias("pct_high_or_critical"),
        )
    )


def tuning_candidates(enr: DataFrame, severities=("Medium", "Low")) -> DataFrame:
    """False-positive view restricted to the lower tiers, where tuning pays off."""
    return false_positives_by_source(enr.filter(F.col("severity").isin(*severities)))


def dataset_span(enr: DataFrame) -> DataFrame:
    return enr.agg(
        rows().alias("total_alerts"),
        F.min("alert_date").alias("first_alert_date"),
        F.max("alert_date").alias("last_alert_date"),
    )


def daily_trend(enr: DataFrame) -> DataFrame:
    return enr.groupBy("alert_date").agg(rows().alias("alert_count"))


def _tier_rank(tiers=SEVERITY_TIERS):
    """1 for the most severe tier, counting down the tier order."""
    return F.array_position(F.array(*[F.lit(t) for t in tiers]), F.col("severity")).cast("int")


def severity_totals(enr: DataFrame, tiers=SEVERITY_TIERS) -> DataFrame:
    """Count per severity with its rank in tier order (1 = most severe)."""
    return enr.groupBy("severity").agg(rows().alias("alert_count")).select(
        "severity", _tier_rank(tiers).alias("tier_rank"), "alert_count"
    )


def source_summary(enr: DataFrame) -> DataFrame:
    return enr.groupBy("source_system").agg(
        rows().alias("total"),
        flag_rate("false_positive").alias("fp_rate"),
        mean1("time_to_triage_minutes").alias("avg_triage"),
        flag_rate("sla_breached_calc").alias("sla_breach"),
    )


def business_unit_volume(enr: DataFrame) -> DataFrame:
    return enr.groupBy("business_unit").agg(rows().alias("alert_count"))


def hourly_volume_profile(enr: DataFrame, first: int = 8, last: int = 18) -> DataFrame:
    return (
        enr.groupBy("source_system", "alert_hour")
        .agg(rows().alias("alert_count"))
        .select(
            "source_system",
            "alert_hour",
            F.col("alert_hour").between(first, last).alias("is_business_hours"),
            "alert_count",
        )
    )


def business_hours_sla(enr: DataFrame) -> DataFrame:
    return enr.groupBy("severity", "is_business_hours").agg(
        rows().alias("alert_count"),
        flag_rate("sla_breached_calc").alias("sla_breach_rate_pct"),
        mean1("time_to_triage_minutes").alias("avg_triage_minutes"),
    )


def analyst_daily_workload(enr: DataFrame) -> DataFrame:
    return (
        enr.groupBy("assigned_analyst", "alert_date")
        .agg(rows().alias("alerts_triaged"), F.count_if("sla_breached_calc").alias("breached"))
        .withColumn("sla_breach_rate_pct", pct(F.col("breached"), F.col("alerts_triaged")))
    )


def region_risk(enr: DataFrame, high=HIGH_SEVERITY_TIERS) -> DataFrame:
    return enr.groupBy("region", "asset_criticality").agg(
        rows().alias("alert_count"), high_severity_share(high).alias("pct_high_or_critical")
    )


def alert_type_summary(enr: DataFrame) -> DataFrame:
    return enr.groupBy("source_system", "alert_type").agg(
        rows().alias("alert_count"),
        flag_rate("false_positive").alias("false_positive_rate_pct"),
        flag_rate("sla_breached_calc").alias("sla_breach_rate_pct"),
        mean1("time_to_triage_minutes").alias("avg_triage_minutes"),
    )


def criticality_triage_times(enr: DataFrame) -> DataFrame:
    return enr.groupBy("asset_criticality", "severity").agg(
        rows().alias("alert_count"),
        mean1("time_to_triage_minutes").alias("avg_triage_minutes"),
        flag_rate("sla_breached_calc").alias("sla_breach_rate_pct"),
    )


def week_start(date_col: str = "alert_date"):
    """The Monday on or before the date."""
    return F.date_sub(F.col(date_col), (F.dayofweek(date_col) + 5) % 7)


def weekly_kpi_trend(enr: DataFrame) -> DataFrame:
    return enr.groupBy(week_start().alias("week_start")).agg(*_headline())


def trailing_period(enr: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Rows dated from ``as_of - (days - 1)`` to ``as_of`` inclusive.

    On a table partitioned by alert_date the filter prunes partitions.
    """
    first = as_of - dt.timedelta(days=days - 1)
    return enr.filter(F.col("alert_date").between(F.lit(first), F.lit(as_of)))


def trailing_period_kpis(enr: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Headline figures over the trailing period; always one row."""
    return trailing_period(enr, as_of, days).agg(*_headline()).select(
        F.lit(as_of).alias("as_of"), "*"
    )


def rolling_seven_day_kpis(enr: DataFrame, days: int = 7) -> DataFrame:
    """Per alert date, breach and false-positive rates over trailing calendar days.

    Rows are first reduced to one per date with numerators and denominators;
    the calendar frame then runs over that small daily table.
    """
    daily = enr.groupBy("alert_date").agg(
        rows().alias("n"),
        F.count_if("sla_breached_calc").alias("breach_true"),
        F.count("sla_breached_calc").alias("breach_known"),
        F.count_if("false_positive").alias("fp_true"),
        F.count("false_positive").alias("fp_known"),
    )
    frame = Window.orderBy(F.unix_date("alert_date")).rangeBetween(-(days - 1), 0)

    def s(c):
        return F.sum(c).over(frame)

    return daily.select(
        "alert_date",
        s("n").alias("alerts_7d"),
        pct(s("breach_true"), s("breach_known")).alias("sla_breach_rate_pct"),
        pct(s("fp_true"), s("fp_known")).alias("false_positive_rate_pct"),
    )


def triage_time_quantiles(enr: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of triage minutes per severity.

    ``percentile_approx`` keeps a mergeable summary per group, with rank
    error at most ``1 / accuracy``; the reported values are data values.
    """
    q = F.percentile_approx("time_to_triage_minutes", [0.5, 0.9, 0.99], accuracy)
    return (
        enr.groupBy("severity")
        .agg(rows().alias("alert_count"), q.alias("q"))
        .select(
            "severity",
            "alert_count",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )



# Grouping keys of the tables that can be cut from one rollup of the enriched alerts.
ROLLUP_SETS = {
    "daily_volume_by_source": ["alert_date", "source_system"],
    "daily_trend": ["alert_date"],
    "kpi_summary": [],
    "severity_by_source": ["source_system", "severity"],
    "analyst_performance": ["assigned_analyst", "analyst_shift"],
    "risk_by_business_unit": ["business_unit", "asset_criticality"],
    "source_summary": ["source_system"],
    "false_positives_by_source": ["source_system"],
    "shift_performance": ["analyst_shift"],
    "severity_totals": ["severity"],
    "business_unit_volume": ["business_unit"],
}

# The five tables the ETL run writes.
CURATED_TABLES = (
    "daily_volume_by_source",
    "kpi_summary",
    "severity_by_source",
    "analyst_performance",
    "risk_by_business_unit",
)

_ROLLUP_KEYS = [
    "alert_date",
    "source_system",
    "severity",
    "assigned_analyst",
    "analyst_shift",
    "business_unit",
    "asset_criticality",
]


def _grouping_id(keys: list[str]) -> int:
    """Spark's grouping_id of a grouping set over ``_ROLLUP_KEYS``."""
    width = len(_ROLLUP_KEYS)
    return sum(1 << (width - 1 - i) for i, k in enumerate(_ROLLUP_KEYS) if k not in keys)


def scorecard_rollup(enr: DataFrame, tables=CURATED_TABLES) -> DataFrame:
    """Every figure of the named tables in one pass over the enriched alerts.

    Alerts are first counted and summed per combination of all keys that the
    tables use. Grouping sets then roll these sums up, so it is they and not
    the alerts that are copied once per set. ``grouping_id`` tells the sets
    apart, including null keys.
    """
    sets = []
    for name in tables:
        keys = ROLLUP_SETS[name]
        if keys not in sets:
            sets.append(keys)
    used = [key for key in _ROLLUP_KEYS if any(key in keys for keys in sets)]
    minutes = F.col("time_to_triage_minutes")
    finest = enr.groupBy(*used).agg(
        rows().alias("n"),
        F.count_if("false_positive").alias("fp"),
        F.count("false_positive").alias("fp_known"),
        millionths(minutes).alias("minutes"),
        F.count(minutes).alias("minutes_known"),
        F.count_if("sla_breached_calc").alias("breached"),
        F.count("sla_breached_calc").alias("breached_known"),
        F.count_if(F.col("severity").isin(*HIGH_SEVERITY_TIERS)).alias("high"),
    )
    # The other keys are constant; the numbering of the sets needs them all.
    finest = finest.withColumns({key: F.lit(None).cast("string") for key in _ROLLUP_KEYS if key not in used})
    return finest.groupingSets(sets, *_ROLLUP_KEYS).agg(
        F.sum("n").alias("n"),
        pct(F.sum("fp"), F.sum("fp_known")).alias("fp_rate"),
        mean_of_millionths(F.sum("minutes"), F.sum("minutes_known")).alias("mean_minutes"),
        pct(F.sum("breached"), F.sum("breached_known")).alias("breach_rate"),
        pct(F.sum("high"), F.sum("n")).alias("high_share"),
        F.grouping_id().alias("grouping_id"),
    )


def rollup_table(rollup: DataFrame, name: str) -> DataFrame:
    """Cut one named table out of ``scorecard_rollup``'s result."""
    keys = ROLLUP_SETS[name]
    part = rollup.filter(F.col("grouping_id") == _grouping_id(keys))
    n, fp, mean, breach = F.col("n"), F.col("fp_rate"), F.col("mean_minutes"), F.col("breach_rate")
    columns = {
        "daily_volume_by_source": [n.alias("alert_count")],
        "daily_trend": [n.alias("alert_count")],
        "kpi_summary": [
            n.alias("total_alerts"),
            fp.alias("false_positive_rate_pct"),
            mean.alias("avg_time_to_triage_minutes"),
            breach.alias("sla_breach_rate_pct"),
        ],
        "severity_by_source": [n.alias("alert_count")],
        "analyst_performance": [
            n.alias("alerts_triaged"),
            mean.alias("avg_triage_minutes"),
            breach.alias("sla_breach_rate_pct"),
        ],
        "risk_by_business_unit": [n.alias("alert_count"), F.col("high_share").alias("pct_high_or_critical")],
        "source_summary": [
            n.alias("total"),
            fp.alias("fp_rate"),
            mean.alias("avg_triage"),
            breach.alias("sla_breach"),
        ],
        "false_positives_by_source": [
            n.alias("total_alerts"),
            fp.alias("false_positive_rate_pct"),
            mean.alias("avg_triage_minutes"),
        ],
        "shift_performance": [
            n.alias("alerts_triaged"),
            mean.alias("avg_triage_minutes"),
            breach.alias("sla_breach_rate_pct"),
        ],
        "severity_totals": [_tier_rank().alias("tier_rank"), n.alias("alert_count")],
        "business_unit_volume": [n.alias("alert_count")],
    }[name]
    if name in ("false_positives_by_source", "shift_performance"):
        part = part.filter(F.col(keys[0]).isNotNull())
    if not keys:
        # Over empty input the grouping sets yield no grand-total row; a global
        # aggregate of the (at most one) row restores exactly one row.
        totals = part.select(*columns)
        return totals.agg(
            *[
                (F.coalesce(F.max(c), F.lit(0)) if c == "total_alerts" else F.max(c)).alias(c)
                for c in totals.columns
            ]
        )
    return part.select(*keys, *columns)


def split_rollup(rollup: DataFrame, tables=CURATED_TABLES) -> dict[str, DataFrame]:
    """The named tables out of ``scorecard_rollup``'s result."""
    return {name: rollup_table(rollup, name) for name in tables}
