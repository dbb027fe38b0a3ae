"""Top-k search against a plain sort of all scores."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from alertlens.llm import topk


def brute(rows, k, asks):
    usable = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable.setdefault(i, []).append([math.floor(256 * x) for x in v])
    out = []
    for q in sorted(filter(asks, usable)):
        best = sorted(
            (-max(sum(a * b for a, b in zip(x, y)) for x in usable[q] for y in usable[i]), i) for i in usable if i != q
        )
        out += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best[:k])]
    return out


@pytest.mark.parametrize("blocks", [(2048, 1024), (16, 4)])
def test_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(topk, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(topk, "QUERY_ROWS", blocks[1])
    monkeypatch.setattr(topk, "QUERIES_SENT", 4 * blocks[1])
    rng = random.Random(2)
    rows = [(i, [rng.choice((0.0, -0.5, 0.25, rng.uniform(-1, 1))) for _ in range(6)]) for i in range(150)]
    rows += [(200 + i, [0.5] * 6) for i in range(40)]  # ties
    rows += [(10, [0.9] * 6), rows[20], (300, None), (301, [None] * 6), (305, [math.nan] * 6), (None, [1.0] * 6), (306, [math.inf] * 6)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "id long, v array<double>, score string")
    vectors = frame.withColumn("vector", topk.quantised(F.col("v")))
    found = topk.nearest(vectors.where("id % 5 = 0"), vectors, k=5)
    assert sorted(map(tuple, found.collect())) == brute(rows, 5, lambda i: i % 5 == 0)


def test_few_rows_and_none(spark):
    vectors = spark.createDataFrame([(0, [1]), (1, [2])], "id long, vector array<long>")
    assert list(map(tuple, topk.nearest(vectors.where("id = 0"), vectors).collect())) == [(0, 1, 1, 2)]
    assert topk.nearest(vectors.limit(0), vectors).collect() == []
    assert topk.nearest(vectors, vectors.limit(0)).collect() == []
