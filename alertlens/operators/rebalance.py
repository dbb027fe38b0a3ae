"""Share open alerts evenly among analysts while moving as few as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens.session import materialize

#: Parts in which the alerts of one group are numbered side by side.
PARTS = 256


def _numbered(alerts: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``number``, counting from 0 within ``keys``; the order depends on the alerts alone."""
    alerts = alerts.withColumn("part", F.pmod(F.xxhash64("alert_id"), F.lit(PARTS)))
    parts = alerts.groupBy(*keys, "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(*keys, "part", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(*keys, "part").orderBy("alert_id"))
    return alerts.join(parts, [*keys, "part"]).withColumn("number", F.col("before") + within - 1).drop("part", "before")


def rebalance_backlog(latest: DataFrame, roster: DataFrame) -> DataFrame:
    """A new analyst for every alert that isn't closed: ``alert_id, severity, assigned_analyst, new_analyst``.

    ``latest`` holds each alert once. Within each severity, null being one, all
    rostered analysts get the same number, some one more. Those who have the
    most already get the odd ones, and everyone keeps as many of their own
    alerts as their share allows. The rest, with those of unknown analysts,
    fill up the others' shares. Without a roster no alert has a new analyst.

    The roster must fit the driver. Alerts are numbered in many parts, so a
    long queue takes many tasks.
    """
    columns = ["alert_id", "severity", "assigned_analyst"]
    alerts = latest.filter(~F.col("status").eqNullSafe("Closed")).select(*columns)
    analysts = sorted(r[0] for r in roster.select("analyst_id").distinct().collect() if r[0] is not None)
    if not analysts:
        return alerts.withColumn("new_analyst", F.lit(None).cast("string"))
    # Group keys without nulls, which joins would lose.
    tier = F.coalesce(F.concat(F.lit("="), "severity"), F.lit("-"))
    known = roster.filter(F.col("analyst_id").isNotNull()).select(F.col("analyst_id").alias("analyst"), F.lit(True).alias("known")).distinct()
    alerts = alerts.withColumns({"tier": tier, "analyst": F.coalesce("assigned_analyst", F.lit(""))}).join(known, "analyst", "left")
    alerts = materialize(alerts.withColumn("known", F.col("known").isNotNull() & F.col("assigned_analyst").isNotNull()))

    own = alerts.groupBy("tier", "analyst", "known").agg(F.count(F.lit(1)).alias("has"))
    everyone = F.explode(F.array(*[F.lit(name) for name in analysts])).alias("analyst")
    shares = own.groupBy("tier").agg(F.sum("has").alias("all")).select("tier", "all", everyone)
    shares = shares.join(own.filter("known").drop("known"), ["tier", "analyst"], "left").fillna(0, ["has"])
    most = F.row_number().over(Window.partitionBy("tier").orderBy(F.desc("has"), "analyst"))
    odd = (most <= F.col("all") % len(analysts)).cast("int")
    shares = shares.withColumn("share", F.floor(F.col("all") / len(analysts)) + odd).withColumn("keeps", F.least("has", "share"))
    lacks = F.col("share") - F.col("keeps")
    upto = F.sum(lacks).over(Window.partitionBy("tier").orderBy("analyst").rowsBetween(Window.unboundedPreceding, 0))
    shares = materialize(shares.select("tier", "analyst", "keeps", (upto - lacks).alias("first"), upto.alias("end")))

    numbered = _numbered(alerts, ["tier", "analyst"]).join(shares.select("tier", "analyst", "keeps"), ["tier", "analyst"], "left")
    numbered = materialize(numbered.withColumn("stays", F.col("known") & (F.col("number") < F.col("keeps"))).drop("number", "keeps"))
    moving = _numbered(numbered.filter(~F.col("stays")), ["tier"]).drop("analyst")
    free = shares.select(F.col("tier").alias("free_tier"), F.col("analyst").alias("new_analyst"), "first", "end")
    fits = (F.col("tier") == F.col("free_tier")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("end"))
    moved = moving.join(free, fits).select(*columns, "new_analyst")
    return numbered.filter("stays").select(*columns, F.col("assigned_analyst").alias("new_analyst")).unionByName(moved)
