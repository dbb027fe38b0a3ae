"""Isolation forest: how few random cuts set a row apart from the others of its group.

All trees of all groups grow side by side, one level at a time, as windows over
the rows that have arrived at the same node. The random choices are hashes of
the node, so the same rows get the same scores on every run and in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 200
#: Cuts after which a tree stops; what is left in a node counts as an average tree of its size.
DEPTH = 8


def average_depth(rows: Column) -> Column:
    """The usual number of cuts that isolate one of ``rows`` rows, by the harmonic numbers' approximation."""
    harmonic = F.log(rows - 1) + 0.5772156649015329
    return F.when(rows > 2, 2 * harmonic - 2 * (rows - 1) / rows).when(rows == 2, 1.0).otherwise(0.0)


def _chance(*parts: Column) -> Column:
    """A number from 0 up to 1 that depends on ``parts`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def isolation_scores(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str], trees: int = TREES, depth: int = DEPTH, score_col: str = "anomaly_score"
) -> DataFrame:
    """Add ``score_col`` to ``rows``: from 0 to 1, higher the more unusual a row is within its ``keys``.

    A null or NaN figure counts as the group's median, so it neither drops a
    row nor makes it unusual; a figure that is null throughout plays no part.
    Null keys form groups like others. Repeated rows are told apart by no cut
    and so score alike. A row without company scores 0.5.

    Every row is copied once per tree, so it is meant for aggregates such as
    days per source, not for single alerts.
    """
    group = Window.partitionBy(*keys)
    known = [F.when(~F.isnan(value), value) for value in (F.col(name).cast("double") for name in features)]
    figures = F.array(*[F.coalesce(value, F.median(value).over(group), F.lit(0.0)) for value in known])
    row = F.struct(*[F.col(name) for name in rows.columns]).alias("row")
    grown = rows.select(row, *[F.col(key).alias(f"key{n}") for n, key in enumerate(keys)], figures.alias("figures"), F.count("*").over(group).alias("of"))
    own = [f"key{n}" for n in range(len(keys))]
    grown = grown.select("*", F.explode(F.sequence(F.lit(1), F.lit(trees))).alias("tree"), F.lit(1).cast("long").alias("node"), F.lit(0).alias("cuts"))
    seed = [F.col(name) for name in (*own, "tree", "node")]
    here = Window.partitionBy(*own, "tree", "node")
    for _ in range(depth):
        ranges = [
            F.struct(F.lit(n).alias("figure"), F.min(F.col("figures")[n]).over(here).alias("low"), F.max(F.col("figures")[n]).over(here).alias("high"))
            for n in range(len(features))
        ]
        grown = grown.withColumn("open", F.filter(F.array(*ranges), lambda span: span["low"] < span["high"]))
        pick = F.floor(_chance(F.lit("figure"), *seed) * F.size("open")).cast("int")
        grown = grown.withColumn("cut", F.get("open", pick))
        place = F.col("cut.low") + _chance(F.lit("place"), *seed) * (F.col("cut.high") - F.col("cut.low"))
        above = F.get("figures", F.col("cut.figure")) > place
        grown = grown.withColumns(
            {
                "node": F.when(F.col("cut").isNull(), F.col("node")).otherwise(F.col("node") * 2 + above.cast("int")),
                "cuts": F.col("cuts") + F.col("cut").isNotNull().cast("int"),
            }
        ).drop("open", "cut")
    length = F.col("cuts") + average_depth(F.count("*").over(here))
    # Whole millionths add up to the same sum in any order.
    grown = grown.withColumn("length", F.round(length * 1_000_000).cast("long"))
    scored = grown.groupBy("row", "of").agg(F.sum("length").alias("total"), F.count("*").alias("walks"))
    mean = F.col("total") / F.col("walks") / 1_000_000
    score = F.when(F.col("of") > 1, F.pow(F.lit(2.0), -mean / average_depth(F.col("of")))).otherwise(0.5)
    copies = F.sequence(F.lit(1), (F.col("walks") / trees).cast("int"))
    return scored.select("row.*", score.alias(score_col), F.explode(copies).alias("copy")).drop("copy")
