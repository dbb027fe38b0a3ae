"""Seasonal spikes and level shifts against plain versions, and on series worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from statistics import median

import numpy as np
import pytest

from alertlens.operators import seasons

FIRST = dt.date(2025, 9, 1)
SERIES = "source_system string, alert_date date, alert_count bigint"


def frame(spark, **series):
    rows = [(source, FIRST + dt.timedelta(days=day), count) for source, counts in series.items() for day, count in enumerate(counts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SERIES)


def test_student_values():
    # From printed tables of Student's t.
    for chance, degrees, value in [(0.025, 10, 2.228), (0.05, 1, 6.314), (0.005, 2, 9.925), (0.0005, 60, 3.460), (0.01, 5, 3.365)]:
        assert round(seasons.exceeded_with(chance, degrees), 3) == value


def test_spikes_stand_out_from_their_weekday(spark):
    usual = [20, 22, 24, 26, 28, 5, 3]
    noise = random.Random(2)
    counts = [usual[day % 7] + noise.choice([-2, -1, 0, 1, 2]) for day in range(70)]
    counts[12] = 24  # as much as on a working day, but on a Saturday
    counts[30], counts[31] = 90, 80
    found = seasons.seasonal_spikes(frame(spark, weekly=counts, flat=[7] * 70), rounds=5).orderBy("round").collect()
    assert {r.source_system for r in found} == {"weekly"}  # a flat series has no deviation to measure by
    assert [((r.alert_date - FIRST).days, r.is_anomaly) for r in found[:3]] == [(30, True), (31, True), (12, True)]
    assert [r.round for r in found] == [1, 2, 3, 4, 5]
    left = list(range(70))
    expected = [median(counts[day % 7 :: 7]) for day in range(70)]
    for r in found:
        residual = {day: counts[day] - expected[day] for day in left}
        centre = median(residual.values())
        spread = 1.4826 * median(abs(x - centre) for x in residual.values())
        day = max(left, key=lambda d: (residual[d], -d))
        assert (r.alert_date, r.alert_count, r.expected_count) == (FIRST + dt.timedelta(days=day), counts[day], expected[day])
        assert r.test_statistic == pytest.approx((residual[day] - centre) / spread, rel=1e-12)
        left.remove(day)


def plain_split(counts, penalty, shortest):
    """The cheapest of all splits, written out."""
    days, options = len(counts), []
    for many in range(days // shortest):
        for cuts in itertools.combinations(range(1, days), many):
            edges = [0, *cuts, days]
            parts = [counts[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) >= shortest:
                cost = sum(penalty + sum(abs(x - median(part)) for x in part) for part in parts)
                options.append((cost, len(parts), edges[:-1]))
    return min(options)[2]


@pytest.mark.parametrize("seed", range(30))
def test_split_equals_trying_all(seed):
    rng = random.Random(seed)
    counts = [rng.choice([0, 3, 9][: 1 + day // 5 % 3]) + rng.randrange(1 + seed % 4) for day in range(15)]
    penalty = rng.choice([0, 1, 4, 10])
    assert seasons.split_levels(np.array(counts), penalty, 3) == plain_split(counts, penalty, 3)


def test_level_shifts(spark):
    loss = [50, 54] * 15 + [20, 24] * 15
    spike = [50, 54] * 30
    spike[20] = 500
    found = seasons.level_shifts(frame(spark, loss=loss, spike=spike)).orderBy("source_system", "segment").collect()
    day = [FIRST + dt.timedelta(days=n) for n in range(60)]
    assert [tuple(r) for r in found] == [("loss", 1, day[0], day[29], 52.0), ("loss", 2, day[30], day[59], 22.0), ("spike", 1, day[0], day[59], 54.0)]
