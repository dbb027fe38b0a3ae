"""How likely new alerts are false positives, learned from how past alerts turned out.

Past alerts are counted in groups of ever finer detail. A group's share of
false positives starts from the share of the wider group around it and moves
towards its own, further the more alerts it has and the more such groups are
known to differ. Small groups therefore don't scatter, and a detail that makes
no difference changes no score.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlens.operators import deliveries, quality
from alertlens.schemas import PAYLOAD_COLUMNS
from alertlens.session import materialize

#: What an alert says on arrival, from the telling to the particular; each level adds one column.
DETAILS = ("severity", "alert_type", "source_system", "asset_id")
#: Sums of fractions are exact in this type, so that no score depends on row order.
EXACT = "decimal(38,6)"


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per non-null alert_id: its earliest delivery, by the order that ``latest_alert_state`` uses."""
    order = F.struct("ingested_at", "batch_id", *PAYLOAD_COLUMNS)
    first = deliveries.by_alert(feed).agg(F.min(order).alias("first"))
    return first.select(*[F.col(f"first.{name}").alias(name) for name in deliveries.FEED_COLUMNS])


def _moved(share: Column, spread: float) -> Column:
    """``share`` of the wider group, moved towards the share of a group with ``past`` alerts, ``wrong`` of them false."""
    return (spread * F.col("wrong") + (1 - spread) * share) / (spread * F.col("past") + (1 - spread))


def _with_share(rows: DataFrame, overall: float, levels: Sequence[tuple[Sequence[str], DataFrame, float]]) -> DataFrame:
    """Add ``share`` to ``rows``: the estimate after all ``levels`` whose group is known."""
    rows = rows.withColumn("share", F.lit(overall))
    for keys, groups, spread in levels:
        if not spread:
            continue  # these groups don't differ beyond chance
        groups = groups.select(*[F.col(key).alias(f"past_{key}") for key in keys], "past", "wrong")
        same = reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"past_{key}")) for key in keys])
        joined = rows.join(groups, same, "left")
        rows = joined.select(*rows.drop("share").columns, F.coalesce(_moved(F.col("share"), spread), "share").alias("share"))
    return rows


def _spread(groups: DataFrame) -> float:
    """From 0 to 1, how alike the alerts of one group turn out beyond their expected ``share``.

    Compares the squared surplus of false positives with what chance alone gives.
    """
    by_chance = F.col("share") * (1 - F.col("share"))
    surplus = F.pow(F.col("own_wrong") - F.col("own_past") * F.col("share"), 2) - F.col("own_past") * by_chance
    most = F.col("own_past") * (F.col("own_past") - 1) * by_chance
    found, full = groups.agg(F.sum(surplus.cast(EXACT)), F.sum(most.cast(EXACT))).first()
    return float(min(max(found / full, Decimal(0)), Decimal(1))) if full else 0.0


def false_positive_scores(feed: DataFrame, cutoff: dt.datetime, details: Sequence[str] = DETAILS) -> DataFrame:
    """``alert_id, severity, false_positive_probability`` of every alert first delivered from ``cutoff`` on.

    Learns from the state in which earlier deliveries left their alerts, where
    it says whether the alert was a false positive. New alerts are scored by
    the ``details`` of their first delivery alone, so later triage changes no
    score. A null detail is a value like others; one not seen before leaves
    the estimate of the wider group. Without any past alert all score 0.5.
    """
    turn = F.expr(f"TIMESTAMP_NTZ'{cutoff}'")
    past = quality.typed_alerts(deliveries.latest_alert_state(feed.filter(F.col("ingested_at") < turn)))
    counts = past.filter(F.col("false_positive").isNotNull()).groupBy(*details)
    counts = materialize(counts.agg(F.count("*").alias("past"), F.count_if("false_positive").alias("wrong")))
    total, wrong = counts.agg(F.coalesce(F.sum("past"), F.lit(0)), F.coalesce(F.sum("wrong"), F.lit(0))).first()
    overall = (wrong + 1) / (total + 2)
    levels: list[tuple[Sequence[str], DataFrame, float]] = []
    for many in range(1, len(details) + 1):
        keys = details[:many]
        groups = counts.groupBy(*keys).agg(F.sum("past").alias("past"), F.sum("wrong").alias("wrong"))
        own = groups.withColumnsRenamed({"past": "own_past", "wrong": "own_wrong"})
        levels.append((keys, groups, _spread(_with_share(own, overall, levels))))
    # Of alerts known before, only the ids are needed.
    since = F.coalesce(F.col("ingested_at") >= turn, F.lit(False))
    new = first_deliveries(feed.filter(since)).join(feed.filter(~since).select("alert_id"), "alert_id", "left_anti")
    scored = _with_share(new.select("alert_id", *dict.fromkeys(["severity", *details])), overall, levels)
    return scored.select("alert_id", "severity", F.col("share").alias("false_positive_probability"))
