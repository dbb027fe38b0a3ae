"""Hash a whole table into one root, with a proof for every row.

Rows are leaves of hash trees, one tree for each group, and the groups' roots
are the leaves of one more tree. At every level, conditional aggregates spread
the children of a parent over one column per slot. Hashing these columns gives
the parent; all but a child's own column are its siblings, and the siblings on
the way up prove that a row belongs to the root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlens.llm.storage import stored


def digest(*parts: Column) -> Column:
    """SHA-256 in lower-case hex of the texts of ``parts``, joined; nulls are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def row_digest(*values: Column) -> Column:
    """One hash of several values that no other split or null can give.

    Each value goes in as its UTF-8 bytes' number, a colon and its text; a null as a dash.
    """
    texts = [value.cast("string") for value in values]
    sized = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return digest(*[F.coalesce(text, F.lit("-")) for text in sized])


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings(path: Column) -> Column:
    """All digests of ``path`` in one text, from the leaf upwards and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Nodes ``tree, place, size, node``: each row's place among its tree's rows, from 0.

    The rows are sorted in ranges. Only the ranges' row counts are added up
    over a tree, so a tree of any size is numbered by many tasks.
    """
    keys = ["tree", *(f"node.{column}" for column in order)]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()), name)
    ranged = ranged.withColumn("range", F.shiftright("at", 33))
    counts = ranged.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(
        "tree", "range", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size")
    )
    placed = ranged.join(counts, ["tree", "range"])
    return placed.select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "node")


def _climb(nodes: DataFrame, fanout: int, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Every level's parents with their children in slots, and ``tree, level, digest`` of the trees' roots."""
    left = nodes.agg(F.max("size")).first()[0] or 0
    levels, roots = [], []
    while True:
        done = nodes.where("size = 1")
        roots.append(done.select("tree", F.lit(len(levels)).alias("level"), "node.digest"))
        if left <= 1:
            break
        slots = [F.first(F.when(F.col("place") % fanout == slot, F.col("node")), True).alias(f"slot{slot}") for slot in range(fanout)]
        parent = [F.expr(f"place DIV {fanout}").alias("place"), F.expr(f"(size + {fanout - 1}) DIV {fanout}").alias("size")]
        level = stored(nodes.where("size > 1").groupBy("tree", *parent).agg(*slots), f"{name}{len(levels)}")
        levels.append(level)
        whole = digest(*[F.col(f"slot{slot}.digest") for slot in range(fanout)])
        nodes = level.select("tree", "place", "size", F.struct(whole.alias("digest")).alias("node"))
        left = -(-left // fanout)
    found = roots[0]
    for more in roots[1:]:
        found = found.union(more)
    return levels, found


def _descend(levels: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """``tree, node, path, subroot`` of every leaf below another node.

    ``roots`` has ``tree, level, path, subroot``; a node's path is its own siblings and its parent's path.
    """
    below = None
    for depth in reversed(range(len(levels))):
        paths = roots.where(F.col("level") == depth + 1).select("tree", F.lit(0).cast("long").alias("place"), "path", "subroot")
        if below is not None:
            paths = paths.union(below.select("tree", "place", "path", "subroot"))
        slots = [F.col(f"slot{slot}") for slot in range(fanout)]
        children = []
        for own, node in enumerate(slots):
            step = F.struct(
                F.concat_ws("", *[slot["digest"] for slot in slots[:own]]).alias("before"),
                F.concat_ws("", *[slot["digest"] for slot in slots[own + 1 :]]).alias("after"),
            )
            place = (F.col("place") * fanout + own).alias("place")
            children.append(F.struct(place, node.alias("node"), F.concat(F.array(step), "path").alias("path")))
        child = F.explode(F.filter(F.array(*children), lambda child: child["node"].isNotNull())).alias("child")
        below = levels[depth].join(paths, ["tree", "place"]).select("tree", "subroot", child).select("tree", "subroot", "child.*")
    return below


def prove(
    rows: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "source", fanout: int = 3, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``id, leaf, subroot, root, path`` and the columns ``keep`` for every row of ``rows``.

    ``leaf`` hashes the values of ``columns``. A group's leaves are ordered by
    id, and every ``fanout`` neighbours become one node until one is left: the
    ``subroot``. The subroots, ordered by group, lead to ``root`` in the same
    way. ``path`` lists the siblings on a row's way up as structs of
    the digests ``before`` and ``after`` it, for ``folded``.

    Rows with a null group form a group, which comes first; a null id comes
    first in its group. Repeated ids are ordered by their leaves, so repeated
    rows count and the order of the input changes nothing. A single row is its
    own root and has an empty path. An empty table gives an empty result.

    Only hashes, ids and ``keep`` are shuffled, never the texts.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-")).alias("tree")
    leaf = row_digest(*[F.col(column) for column in columns]).alias("digest")
    kept = F.struct(*[F.col(column) for column in keep]) if keep else F.lit(None).cast("string")
    leaves = stored(rows.select(tree, F.struct(F.col(id_col).alias("id"), leaf, kept.alias("kept")).alias("node")), "leaves")
    nodes = stored(_numbered(leaves, ["id", "digest"], "sorted"), "level")
    levels, subroots = _climb(nodes, fanout, "level")
    subroots = subroots.select(F.lit("").alias("tree"), F.struct(F.col("tree").alias("group"), "digest", "level").alias("node"))
    tops = stored(_numbered(stored(subroots, "subroots"), ["group"], "groups"), "top")
    upper, top = _climb(tops, fanout, "top")
    top = top.first()
    none = F.array().cast("array<struct<before: string, after: string>>").alias("path")
    if upper:
        start = tops.limit(1).select(F.lit("").alias("tree"), F.lit(len(upper)).alias("level"), none, F.lit("").alias("subroot"))
        ends = _descend(upper, start, fanout)
    else:
        ends = tops.select("node", none)
    ends = ends.select(F.col("node.group").alias("tree"), "node.level", "path", F.col("node.digest").alias("subroot"))
    ends = stored(ends, "ends")
    proved = nodes.where("size = 1").join(ends.where("level = 0"), "tree").select("node", "path", "subroot")
    if levels:
        proved = proved.union(_descend(levels, ends, fanout).select("node", "path", "subroot"))
    root = F.lit(top["digest"] if top else None).cast("string").alias("root")
    more = [F.col(f"node.kept.{column}") for column in keep]
    return proved.select("node.id", F.col("node.digest").alias("leaf"), "subroot", root, "path", *more)
