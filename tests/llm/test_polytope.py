"""Neighbours against a plain sort of all cosines: exact scores, high recall, nothing missing in small tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from alertlens.llm import polytope


def brute(rows, k, asks):
    usable = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v):
            usable.setdefault(i, []).append(v)

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a)) / math.sqrt(sum(x * x for x in b))

    out = {}
    for q in filter(asks, usable):
        scores = [(-round(max(cosine(a, b) for a in usable[q] for b in usable[i]), 12), i) for i in usable if i != q]
        out[q] = [(i, -score) for score, i in sorted(scores)[:k]]
    return out


def by_query(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.id, round(r.score, 12)))
    return out


@pytest.mark.parametrize("slice_rows", [1 << 15, 100])
def test_recall_and_exact_scores(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(polytope, "SLICE_ROWS", slice_rows)
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1500, 24)))]
    rows += [(2000 + i, rows[10][1]) for i in range(250)]  # a large group of copies
    frame = spark.createDataFrame([(*r, 1) for r in rows], "id long, vector array<double>, score int").repartition(4)
    got = by_query(polytope.search(frame.where("id % 10 = 0"), frame))
    want = brute(rows, 5, lambda i: i % 10 == 0)
    assert got.keys() == want.keys() and all(len(own) == 5 for own in got.values())
    assert got[10] == [(2000 + i, 1.0) for i in range(5)]
    assert got[2100] == [(10, 1.0), *((2000 + i, 1.0) for i in range(4))]
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * 5 * len(want)


def test_odd_vectors_and_few_rows(spark):
    rows = [(0, [1.0, 0.0, 0.0]), (10, [1.0, 1.0]), (2, [-3.0, 0.0, 0.0]), (2, [0.0, 2.0, 0.0]), (3, [0.0, 0.0, 5.0])]
    odd = [(4, None), (20, [0.0, 0.0]), (30, [1.0, None]), (6, [math.nan]), (7, [math.inf]), (40, []), (None, [1.0])]
    frame = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    got = by_query(polytope.search(frame.where("id % 10 = 0"), frame))
    assert got == brute(rows + odd, 5, lambda i: i % 10 == 0)
    assert got[0] == [(10, round(math.sqrt(0.5), 12)), (2, 0.0), (3, 0.0)]
    assert polytope.search(frame.limit(0), frame).collect() == []
    assert polytope.search(frame, frame.limit(0)).collect() == []
