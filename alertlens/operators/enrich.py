"""Enrichment of valid alerts with the asset and analyst dimensions.

Dimension joins are left joins on exact text keys: an alert matching k
inventory rows yields k rows and an unmatched key yields nulls.

Spark broadcasts a dimension only when its size is below
``spark.sql.autoBroadcastJoinThreshold``. Above that size the join is a
sort-merge join, which would bring all alerts of one asset to one task. Some
assets, such as a directory server, raise a tenth of all alerts, so the alerts
of busy assets are dealt into shares that are joined apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens import policy
from alertlens.functions.lookup import lookup_map
from alertlens.session import materialize, stored

ENRICHED_COLUMNS = [
    "assigned_analyst",
    "asset_id",
    "alert_id",
    "alert_timestamp",
    "source_system",
    "alert_type",
    "severity",
    "status",
    "time_to_triage_minutes",
    "false_positive",
    "asset_criticality",
    "business_unit",
    "region",
    "analyst_shift",
    "alert_date",
    "alert_hour",
    "is_business_hours",
    "sla_target_minutes",
    "sla_breached_calc",
]

# The ten typed payload columns carried by the enriched table.
ALERT_COLUMNS = ENRICHED_COLUMNS[:10]

# Alerts of one asset that are joined together.
SHARE_ALERTS = 250_000


def asset_attributes(assets: DataFrame) -> DataFrame:
    return assets.select("asset_id", "asset_criticality", "business_unit", "region")


def analyst_shifts(roster: DataFrame) -> DataFrame:
    return roster.select(
        F.col("analyst_id").alias("assigned_analyst"), F.col("shift").alias("analyst_shift")
    )


def dealt_by_asset(
    alerts: DataFrame, assets: DataFrame, feed: DataFrame | None = None, share_alerts: int = SHARE_ALERTS
) -> tuple[DataFrame, DataFrame]:
    """Add ``share`` to both sides of a join on ``asset_id``, so that no task gets all alerts of a busy asset.

    An asset has one share for every ``share_alerts`` of its alerts. Each
    alert is in one of them and the asset's rows are repeated for all, so a
    join on both columns finds what a join on the asset alone finds. Alerts
    without an asset are dealt likewise. ``feed`` may name the untyped rows
    that ``alerts`` come from, which are faster to count.

    The driver gets the busy assets only, at most one per ``share_alerts`` alerts.
    """
    counted = (alerts if feed is None else feed).groupBy("asset_id").agg(F.count(F.lit(1)).alias("n"))
    found = sorted(counted.filter(F.col("n") > share_alerts).collect(), key=lambda row: -row.n)
    busy = {row.asset_id: -(-row.n // share_alerts) for row in found}
    asset, unknown, shares = F.col("asset_id"), busy.pop(None, 1), F.lit(1)
    if busy:
        shares = F.when(asset.isin(*busy), lookup_map("asset_id", busy)).otherwise(1)
    number = F.pmod(F.xxhash64("alert_id", "alert_timestamp"), F.when(asset.isNull(), unknown).otherwise(shares)).cast("int")
    numbers = F.explode(F.sequence(F.lit(0), shares - 1)) if busy else F.lit(0)
    return alerts.withColumn("share", number), assets.withColumn("share", numbers)


def join_assets(alerts: DataFrame, assets: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """Left join on asset_id, adding criticality, business unit and region."""
    alerts, assets = dealt_by_asset(alerts, asset_attributes(assets), feed)
    return alerts.join(assets, ["asset_id", "share"], "left").drop("share")


def join_roster(alerts: DataFrame, roster: DataFrame) -> DataFrame:
    """Left join on assigned_analyst = analyst_id, adding analyst_shift."""
    return alerts.join(analyst_shifts(roster), "assigned_analyst", "left")


def sla_target(severity="severity", targets=None, default=policy.SLA_DEFAULT_MINUTES):
    """SLA minutes by severity, ``default`` for any other text."""
    target = lookup_map(severity, targets or policy.SLA_TARGET_MINUTES)
    return F.coalesce(target, F.lit(default)).cast("int")


def derive_fields(
    df: DataFrame,
    first_hour: int = policy.BUSINESS_HOURS_FIRST,
    last_hour: int = policy.BUSINESS_HOURS_LAST,
    targets=None,
) -> DataFrame:
    """Calendar, business-hours and SLA fields of an alert row."""
    return df.withColumns(
        {
            "alert_date": F.to_date("alert_timestamp"),
            "alert_hour": F.hour("alert_timestamp"),
        }
    ).withColumns(
        {
            "is_business_hours": F.col("alert_hour").between(first_hour, last_hour),
            "sla_target_minutes": sla_target(targets=targets),
        }
    ).withColumn(
        "sla_breached_calc", F.col("time_to_triage_minutes") > F.col("sla_target_minutes")
    )


def alerts_enriched(valid: DataFrame, assets: DataFrame, roster: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """Valid alerts joined to both dimensions with the derived fields; 19 columns.

    ``feed`` may name the untyped rows that ``valid`` come from (see ``dealt_by_asset``).
    """
    return (
        valid.select(*ALERT_COLUMNS)
        .transform(lambda d: join_assets(d, assets, feed))
        .transform(lambda d: join_roster(d, roster))
        .transform(derive_fields)
        .select(*ENRICHED_COLUMNS)
    )


def repeated_assets(assets: DataFrame) -> DataFrame:
    """``asset_id, registrations`` of the assets registered more than once.

    They are stored, so that Spark knows how few they are and brings them to
    the alerts instead of shuffling all alerts by asset.
    """
    counts = assets.filter(F.col("asset_id").isNotNull()).groupBy("asset_id").agg(F.count(F.lit(1)).cast("int").alias("registrations"))
    return stored(counts.filter(F.col("registrations") > 1), "repeated_assets")


def enriched_events(
    valid: DataFrame, assets: DataFrame, roster: DataFrame, keep: Sequence[str] = (), repeated: DataFrame | None = None
) -> DataFrame:
    """The rows of ``alerts_enriched`` without the asset attributes.

    An alert occurs once per registration of its asset. Few assets are
    registered more than once, so only those are joined and not the inventory.
    ``keep`` names further columns of ``valid`` to carry along, and ``repeated``
    may hold the ``repeated_assets`` from an earlier call.
    """
    repeated = repeated_assets(assets) if repeated is None else repeated
    copies = F.explode(F.array_repeat(F.lit(1), F.coalesce("registrations", F.lit(1))))
    return (
        valid.select(*ALERT_COLUMNS, *keep)
        .join(repeated, "asset_id", "left")
        .withColumn("copy", copies)
        .drop("copy", "registrations")
        .transform(lambda d: join_roster(d, roster))
        .transform(derive_fields)
    )


def with_asset_at_time(alerts: DataFrame, assets: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """Add to each alert the registration of its asset that was in force when it fired.

    A registration holds from its ``first_seen`` until the asset's next one, so
    each alert matches one at most and none is multiplied. Among registrations
    of the same moment the one with the greatest values holds. Without one in
    force the four added columns are null.

    The periods are worked out on the inventory alone. A busy asset's alerts
    are joined in shares; ``feed`` is as in ``dealt_by_asset``.
    """
    attributes = ["asset_criticality", "business_unit", "region"]
    latest = F.max(F.struct(*attributes, "hostname")).alias("registration")
    following = Window.partitionBy("asset_id").orderBy("first_seen")
    periods = (
        assets.filter(F.col("asset_id").isNotNull())
        .groupBy("asset_id", "first_seen")
        .agg(latest)
        .withColumn("until", F.lead("first_seen").over(following))
        .select("asset_id", "until", *[f"registration.{a}" for a in attributes], "first_seen")
    )
    fired = F.col("alert_timestamp")
    in_force = (fired >= F.col("first_seen")) & (F.col("until").isNull() | (fired < F.col("until")))
    alerts, periods = dealt_by_asset(alerts, periods, feed)
    periods = periods.withColumnsRenamed({"asset_id": "registered_id", "share": "registered_share"})
    same = (F.col("asset_id") == F.col("registered_id")) & (F.col("share") == F.col("registered_share"))
    return alerts.join(periods, same & in_force, "left").drop("registered_id", "until", "share", "registered_share")


def unmatched_references(valid: DataFrame, assets: DataFrame, roster: DataFrame) -> DataFrame:
    """Valid alerts per asset or analyst value that finds no dimension row.

    Both columns are counted in one pass over the feed, each by itself, so the
    anti joins see one row per value however skewed the feed is.
    """
    columns = ["asset_id", "assigned_analyst"]
    by_value = valid.groupingSets([[column] for column in columns], *columns)
    counts = materialize(by_value.agg(F.count(F.lit(1)).alias("alert_count"), F.grouping("asset_id").alias("is_analyst")))

    def unmatched(ref: str, column: str, keys: DataFrame) -> DataFrame:
        own = counts.filter(F.col("is_analyst") == columns.index(column)).select(F.col(column).alias("value"), "alert_count")
        known = keys.select(F.col(keys.columns[0]).alias("value")).filter(F.col("value").isNotNull())
        return own.join(known.distinct(), "value", "left_anti").select(
            F.lit(ref).alias("reference"), "value", "alert_count"
        )

    return unmatched("asset", "asset_id", assets.select("asset_id")).unionByName(
        unmatched("analyst", "assigned_analyst", roster.select("analyst_id"))
    )
