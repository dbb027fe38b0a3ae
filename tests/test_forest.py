"""Isolation scores on groups small enough to work out by hand, and their independence of row order."""

from __future__ import annotations

import math
import random

import pytest

from alertlens.operators import forest

ROWS = "grp string, day int, a double, b bigint"


def scores(spark, rows, **more):
    found = forest.isolation_scores(spark.createDataFrame(rows, ROWS), ["grp"], ["a", "b"], **more)
    assert found.columns == ["grp", "day", "a", "b", "anomaly_score"]
    return found.collect()


def test_lone_value_needs_one_cut(spark):
    rows = [("x", 1, 0.0, 1), ("x", 2, 1.0, 1), ("x", 3, 1e9, 1), ("pair", 1, 1.0, None), ("pair", 2, 2.0, None), (None, 1, 3.0, 4)]
    got = {(r.grp, r.day): r.anomaly_score for r in scores(spark, rows)}
    usual = 2 * (math.log(2) + 0.5772156649) - 2 * 2 / 3  # cuts that isolate one of three rows
    want = {("x", 3): 2 ** (-1 / usual), ("x", 1): 2 ** (-2 / usual), ("x", 2): 2 ** (-2 / usual)}
    # One cut parts a pair, which is what a pair usually takes; a lone row has nothing to differ from.
    want |= {("pair", 1): 0.5, ("pair", 2): 0.5, (None, 1): 0.5}
    assert got == pytest.approx(want, abs=1e-6)


def test_same_scores_in_any_order(spark):
    rng = random.Random(4)
    rows = [("s", day, rng.gauss(0, 1), rng.randrange(20)) for day in range(60)] + [("s", 90, 9.0, 90), ("s", 91, None, None), ("s", 92, math.nan, 5)]
    rows += [("s", 95, 0.5, 10)] * 3
    first = scores(spark, rows, trees=50)
    rng.shuffle(rows)
    again = scores(spark, rows, trees=50)
    assert sorted((r.day, r.anomaly_score) for r in first) == sorted((r.day, r.anomaly_score) for r in again)
    assert len(first) == len(rows) and all(0 < r.anomaly_score < 1 for r in first)
    ranked = sorted(first, key=lambda r: -r.anomaly_score)
    assert ranked[0].day == 90 and 91 not in [r.day for r in ranked[:20]]
