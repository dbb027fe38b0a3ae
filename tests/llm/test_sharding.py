"""Shards keep to the limit, split no more than needed, and cover every row."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from alertlens.llm import sharding


def slow_shards(rows, limit):
    """Split buckets of (hash, size) one bit at a time."""
    out, todo = {}, [("", rows)]
    while todo:
        name, bucket = todo.pop()
        total = sum(size for _, size in bucket)
        if total <= limit or len({h for h, _ in bucket}) == 1:
            out |= {h: (name, total, total > limit) for h, _ in bucket}
            continue
        for bit in "01":
            todo.append((name + bit, [r for r in bucket if f"{r[0] % 2**64:064b}"[len(name)] == bit]))
    return out


@pytest.mark.parametrize("limit", [10**9, 4000, 300])
def test_equals_bit_by_bit_splitting(spark, limit):
    rng = random.Random(4)
    rows = [(i, "é" * rng.randrange(120)) for i in range(300)] + [(900, "x" * 5000), (None, "a"), (None, None)]
    rows += [(7, "same" * 60)] * 3
    docs = spark.createDataFrame([(*r, 1, "s") for r in rows], "doc_id long, text string, bytes int, slot string")
    docs = docs.withColumn("h", F.xxhash64("doc_id", "text"))
    out = sharding.assign_shards(docs, limit).collect()
    expected = slow_shards([(r.h, len((r.text or "").encode())) for r in out], limit)
    assert len(out) == len(rows)
    assert {r.h: tuple(r.shard) for r in out} == expected


def test_empty_and_written(spark, scratch):
    docs = spark.createDataFrame([(i, "word " * 20) for i in range(50)], "doc_id long, text string")
    assert sharding.assign_shards(docs.limit(0), 100).collect() == []
    sharding.write_shards(docs, f"{scratch}/shards", 1000)
    sizes = spark.read.parquet(f"{scratch}/shards").groupBy("shard").agg(F.sum(F.octet_length("text")), F.count("*")).collect()
    assert sum(r[2] for r in sizes) == 50 and max(r[1] for r in sizes) <= 1000
