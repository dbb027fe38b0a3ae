"""Declared schemas of every input and curated table.

Reading with a declared schema avoids an inference pass over the data and
keeps the payload text of the raw feed untouched until it is typed.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The ten payload columns of a delivered alert, in feed order.
PAYLOAD_COLUMNS = (
    "alert_id",
    "alert_timestamp",
    "source_system",
    "alert_type",
    "severity",
    "assigned_analyst",
    "asset_id",
    "status",
    "time_to_triage_minutes",
    "false_positive",
)

ALERT_FEED = StructType(
    [StructField(c, StringType()) for c in PAYLOAD_COLUMNS]
    + [StructField("batch_id", LongType()), StructField("ingested_at", TimestampNTZType())]
)

TYPED_ALERTS = StructType(
    [
        StructField("alert_id", StringType()),
        StructField("alert_timestamp", TimestampNTZType()),
        StructField("source_system", StringType()),
        StructField("alert_type", StringType()),
        StructField("severity", StringType()),
        StructField("assigned_analyst", StringType()),
        StructField("asset_id", StringType()),
        StructField("status", StringType()),
        StructField("time_to_triage_minutes", DoubleType()),
        StructField("false_positive", BooleanType()),
        StructField("batch_id", LongType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

QUARANTINED_ALERTS = StructType(
    TYPED_ALERTS.fields + [StructField("dq_failures", ArrayType(StringType()))]
)

ASSET_INVENTORY = StructType(
    [
        StructField("asset_id", StringType()),
        StructField("hostname", StringType()),
        StructField("asset_criticality", StringType()),
        StructField("business_unit", StringType()),
        StructField("region", StringType()),
        StructField("first_seen", TimestampNTZType()),
    ]
)

ANALYST_ROSTER = StructType(
    [
        StructField("analyst_id", StringType()),
        StructField("shift", StringType()),
        StructField("team", StringType()),
        StructField("onboarded_on", DateType()),
    ]
)

SHIFT_HOURS = StructType(
    [
        StructField("shift", StringType()),
        StructField("start_hour", IntegerType()),
        StructField("end_hour", IntegerType()),
        StructField("time_zone", StringType()),
    ]
)

BURST_PLAN = StructType(
    [
        StructField("burst_id", LongType()),
        StructField("burst_date", DateType()),
        StructField("source_system", StringType()),
        StructField("extra_copies", IntegerType()),
    ]
)

ALERTS_ENRICHED = StructType(
    [
        StructField("assigned_analyst", StringType()),
        StructField("asset_id", StringType()),
        StructField("alert_id", StringType()),
        StructField("alert_timestamp", TimestampNTZType()),
        StructField("source_system", StringType()),
        StructField("alert_type", StringType()),
        StructField("severity", StringType()),
        StructField("status", StringType()),
        StructField("time_to_triage_minutes", DoubleType()),
        StructField("false_positive", BooleanType()),
        StructField("asset_criticality", StringType()),
        StructField("business_unit", StringType()),
        StructField("region", StringType()),
        StructField("analyst_shift", StringType()),
        StructField("alert_date", DateType()),
        StructField("alert_hour", IntegerType()),
        StructField("is_business_hours", BooleanType()),
        StructField("sla_target_minutes", IntegerType()),
        StructField("sla_breached_calc", BooleanType()),
    ]
)

DAILY_VOLUME_BY_SOURCE = StructType(
    [
        StructField("alert_date", DateType()),
        StructField("source_system", StringType()),
        StructField("alert_count", LongType()),
    ]
)

KPI_SUMMARY = StructType(
    [
        StructField("total_alerts", LongType()),
        StructField("false_positive_rate_pct", DoubleType()),
        StructField("avg_time_to_triage_minutes", DoubleType()),
        StructField("sla_breach_rate_pct", DoubleType()),
    ]
)

ANALYST_PERFORMANCE = StructType(
    [
        StructField("assigned_analyst", StringType()),
        StructField("analyst_shift", StringType()),
        StructField("alerts_triaged", LongType()),
        StructField("avg_triage_minutes", DoubleType()),
        StructField("sla_breach_rate_pct", DoubleType()),
    ]
)

# Tables read back by the analysis job, by name.
CURATED = {
    "alerts_enriched": ALERTS_ENRICHED,
    "daily_volume_by_source": DAILY_VOLUME_BY_SOURCE,
    "kpi_summary": KPI_SUMMARY,
    "analyst_performance": ANALYST_PERFORMANCE,
}

INPUTS = {
    "alert_feed": ALERT_FEED,
    "asset_inventory": ASSET_INVENTORY,
    "analyst_roster": ANALYST_ROSTER,
    "burst_plan": BURST_PLAN,
    "shift_hours": SHIFT_HOURS,
}
