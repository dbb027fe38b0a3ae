"""Connected components of an edge table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node of ``edges`` (two long columns, u and v).

    ``root`` is the smallest node of the component. Alternates two star steps:
    the large star links each neighbour larger than a node to the smallest
    node around it, the small star does so for the smaller neighbours. Every
    component ends as a star around its smallest node after a number of
    rounds that grows with the logarithm of its size. Each round is written
    to the shared folder. Loops and repeated edges change nothing; rows with
    a null end are ignored; no edges give no rows.
    """
    pairs = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where("u <> v")
    pairs = stored(pairs.distinct(), "edges")
    before = None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        pairs = _to_smallest(both).distinct()
        # Here every u is larger than its v: the small star looks at those only.
        low = pairs.groupBy("u").agg(F.min("v").alias("low"))
        linked = pairs.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = linked.where("u <> v").union(low.select("u", "low")).distinct()
        pairs = stored(pairs, "edges")
        state = pairs.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _to_smallest(both: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node around it."""
    low = both.groupBy("u").agg(F.min("v").alias("low"))
    low = low.select("u", F.least("u", "low").alias("low"))
    linked = both.join(low, "u").where("v > u")
    return linked.select(F.col("v").alias("u"), F.col("low").alias("v"))
