"""Split a corpus into shards of bounded size by extendible hashing.

Every row hashes to 64 bits. A directory maps the leading bits to shards: all
rows start in one shard, and a shard over the byte limit splits on its next
bit, again and again, while shards that fit stay as they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlens.llm.storage import free_name, stored

#: Most bits by which the directory grows in one pass over the sizes.
STEP_BITS = 20


def _prefix(value: Column, bits: int) -> Column:
    """The leading bits of a 64-bit hash as a number (Spark shifts by at most 63)."""
    return F.shiftrightunsigned(value, 64 - bits) if bits else F.lit(0).cast("long")


def _split(rows: DataFrame, start: int, depth: int, limit: int) -> DataFrame:
    """Directory entries of ``depth`` bits for rows whose shards have ``start`` bits.

    Returns ``slot, bits, shard_bytes, over_limit, open``; an open entry holds
    more than the limit at full depth and must split further.
    """
    slots = rows.groupBy(_prefix(F.col("hash"), depth).alias("slot")).agg(
        F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")
    )
    up = F.explode(F.sequence(F.lit(start), F.lit(depth))).alias("bits")
    above = slots.select("*", up).withColumn("prefix", F.expr(f"shiftright(slot, {depth} - bits)"))
    shards = above.groupBy("bits", "prefix").agg(
        F.sum("bytes").alias("bytes"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    shards = stored(
        shards.select(
            "bits",
            "prefix",
            "bytes",
            ((F.col("bytes") > limit) & (F.col("low") != F.col("high"))).alias("splits"),
        ),
        "shards",
    )
    parents = shards.where("splits").select((F.col("bits") + 1).alias("bits"), F.col("prefix").alias("parent"))
    made = shards.withColumn("parent", F.expr("shiftright(prefix, 1)"))
    leaves = made.join(parents, ["bits", "parent"], "left_semi").union(
        made.where(F.col("bits") == start).select("bits", "parent", "prefix", "bytes", "splits")
    )
    leaves = leaves.where(~F.col("splits") | (F.col("bits") == depth))
    first = F.expr(f"shiftleft(prefix, {depth} - bits)")
    last = F.expr(f"shiftleft(prefix + 1, {depth} - bits) - 1")
    return leaves.select(
        F.explode(F.sequence(first, last)).alias("slot"),
        "bits",
        F.col("bytes").alias("shard_bytes"),
        (F.col("bytes") > limit).alias("over_limit"),
        F.col("splits").alias("open"),
    )


def assign_shards(
    docs: DataFrame, limit_bytes: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``docs`` with its shard in a struct column ``shard``.

    The struct holds ``name`` (the shard's hash bits as text, empty for a
    corpus that fits one shard), ``bytes`` (the UTF-8 bytes of its texts) and
    ``over_limit``. That is true only for a shard of one text that is larger
    than the limit by itself, or of repeated rows, which hash alike and so
    stay together.

    A null text has no bytes, and rows with null ids are told apart by their
    texts. An empty table gives an empty result. A column of ``docs`` that is
    already called ``shard`` is replaced.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = stored(docs.select(key.alias("hash"), size.alias("bytes")), "sizes")
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    rest, start = rows, 0
    depth = min(STEP_BITS, max(1, math.ceil(math.log2(total / limit_bytes + 1)) + 2))
    out = docs.withColumn("shard", F.lit(None).cast("struct<name: string, bytes: bigint, over_limit: boolean>"))
    own_slot, own_shard = free_name(docs, "slot"), free_name(docs, "found")
    while True:
        directory = stored(_split(rest, start, depth, limit_bytes), "directory")
        closed = directory.where("NOT open").select(
            F.col("slot").alias(own_slot),
            F.struct(
                F.expr(f"left(lpad(bin(slot), {depth}, '0'), bits)").alias("name"),
                F.col("shard_bytes").alias("bytes"),
                "over_limit",
            ).alias(own_shard),
        )
        slotted = out.withColumn(own_slot, _prefix(key, depth)).join(closed, own_slot, "left")
        out = slotted.withColumn("shard", F.coalesce("shard", own_shard)).drop(own_slot, own_shard)
        still = directory.where("open").select("slot")
        if still.isEmpty():
            return out
        rest = rest.withColumn("slot", _prefix(F.col("hash"), depth)).join(still, "slot", "left_semi").drop("slot")
        start, depth = depth, min(63, depth + 8)


def write_shards(docs: DataFrame, path: str, limit_bytes: int, **columns: str) -> None:
    """Write the rows of each shard into a folder of its own below ``path``."""
    sharded = assign_shards(docs, limit_bytes, **columns)
    named = sharded.withColumn("shard", F.concat(F.lit("s"), F.col("shard.name")))
    named.repartition("shard").write.partitionBy("shard").parquet(path)
