"""What stands behind alert volume: the causes of a spike, and rules that fire together."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.functions.stats import trailing_frame
from alertlens.session import materialize

DIMENSIONS = ("alert_type", "asset_id", "business_unit", "region")


def spike_causes(
    scored: DataFrame, enriched: DataFrame, dimensions: Sequence[str] = DIMENSIONS, least_share: float = 0.1, as_good: float = 0.9
) -> DataFrame:
    """Values of ``dimensions``, alone or combined, that account for the extra alerts of each spike.

    ``scored`` has every source's daily volume with its rolling mean and spike
    flag. A cause's ``excess_share`` is what it brought beyond its own mean
    over the spike's frame, as a part of the spike's excess. Causes below
    ``least_share`` don't count, and one gives way to a narrower one that
    explains at least ``as_good`` times as much.

    The alerts of the spikes' frames are counted once per combination of all
    dimensions. A cause can't explain more than it counts on the day, so
    values with too few alerts there are merged before the combinations are
    rolled up; a long tail of assets thus adds no rows.
    """
    frames = scored.withColumn("days", F.collect_list("alert_date").over(trailing_frame(["source_system"])))
    frames = frames.filter("is_anomaly").select(
        F.col("alert_date").alias("spike_date"),
        "source_system",
        (F.col("alert_count") - F.col("rolling_mean")).alias("excess"),
        F.size("days").alias("frame"),
        F.explode("days").alias("alert_date"),
    )
    spike = ["spike_date", "source_system", "excess", "frame"]
    counts = materialize(
        enriched.select("alert_date", "source_system", *dimensions)
        .join(frames, ["alert_date", "source_system"])
        .groupBy(*spike, *dimensions)
        .agg(F.count_if(F.col("alert_date") == F.col("spike_date")).alias("today"), F.count(F.lit(1)).alias("in_frame"))
    )
    merged = counts
    for dimension in dimensions:
        heavy = counts.groupBy(*spike, dimension).agg(F.sum("today").alias("n"))
        heavy = heavy.filter(F.col("n") >= F.col("excess") * least_share * (1 - 1e-9)).select(*spike, dimension, F.lit(True).alias("heavy"))
        merged = merged.join(heavy, [*spike, dimension], "left").withColumn(dimension, F.when(F.col("heavy"), F.col(dimension))).drop("heavy")
    sets = [[*spike, *fixed] for many in range(1, len(dimensions) + 1) for fixed in combinations(dimensions, many)]
    fixed = [(F.grouping(dimension) == 0).cast("int") for dimension in dimensions]
    causes = merged.groupingSets(sets, *spike, *dimensions).agg(
        F.sum("today").alias("alert_count"), (F.sum("in_frame") / F.col("frame")).alias("expected_count"), sum(fixed, F.lit(0)).alias("fixed")
    )
    # A combination with an unknown or merged value fixes fewer values than it groups by.
    known = sum((F.col(dimension).isNotNull().cast("int") for dimension in dimensions), F.lit(0))
    share = (F.col("alert_count") - F.col("expected_count")) / F.col("excess")
    causes = causes.filter(known == F.col("fixed")).withColumn("excess_share", share).filter(F.col("excess_share") >= least_share)
    causes = materialize(causes.select(F.col("spike_date").alias("alert_date"), "source_system", *dimensions, "alert_count", "expected_count", "excess_share", "fixed"))
    wide, narrow = causes.alias("wide"), causes.alias("narrow")
    covers = (F.col("narrow.fixed") > F.col("wide.fixed")) & (F.col("narrow.excess_share") >= as_good * F.col("wide.excess_share"))
    for column in ("alert_date", "source_system"):
        covers &= F.col(f"narrow.{column}") == F.col(f"wide.{column}")
    for dimension in dimensions:
        covers &= F.col(f"wide.{dimension}").isNull() | (F.col(f"wide.{dimension}") == F.col(f"narrow.{dimension}"))
    return wide.join(narrow, covers, "left_anti").drop("fixed")


def overlapping_rules(valid: DataFrame) -> DataFrame:
    """Pairs of rules that fired on the same asset in the same hour, and how alike their asset-hours are.

    Most asset-hours see one of a few sets of rules. Equal sets are counted
    first and each is taken apart into pairs only once, so a busy asset adds
    no more pairs than it has different sets.
    """
    sets = (
        valid.filter(F.col("asset_id").isNotNull() & F.col("alert_type").isNotNull())
        .groupBy("asset_id", F.to_date("alert_timestamp"), F.hour("alert_timestamp"))
        .agg(F.array_sort(F.collect_set("alert_type")).alias("rules"))
        .groupBy("rules")
        .agg(F.count(F.lit(1)).alias("hours"))
    )
    sets = materialize(sets)
    totals = sets.select(F.explode("rules").alias("rule"), "hours").groupBy("rule").agg(F.sum("hours").alias("hours"))
    first = sets.filter(F.size("rules") > 1).select("rules", "hours", F.posexplode("rules").alias("at", "rule_a"))
    pairs = first.select("rule_a", F.explode(F.slice("rules", F.col("at") + 2, F.size("rules"))).alias("rule_b"), "hours")
    pairs = pairs.groupBy("rule_a", "rule_b").agg(F.sum("hours").alias("shared_asset_hours"))
    of_a, of_b = (totals.select(F.col("rule").alias(f"rule_{x}"), F.col("hours").alias(f"asset_hours_{x}")) for x in "ab")
    either = F.col("asset_hours_a") + F.col("asset_hours_b") - F.col("shared_asset_hours")
    return pairs.join(of_a, "rule_a").join(of_b, "rule_b").select(
        "rule_a", "rule_b", "asset_hours_a", "asset_hours_b", "shared_asset_hours", (F.col("shared_asset_hours") / either).alias("similarity")
    )
