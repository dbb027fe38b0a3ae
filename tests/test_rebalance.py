"""The rebalanced backlog is even, complete and moves no more alerts than it must."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from alertlens.operators import rebalance
from alertlens.plans import insights
from tests.conftest import data_root


def check(before, after, analysts):
    """``before`` maps alerts to (severity, analyst), ``after`` to the new analyst."""
    assert before.keys() == after.keys()
    for severity in {s for s, _ in before.values()}:
        own = {alert: analyst for alert, (s, analyst) in before.items() if s == severity}
        got, had = Counter(after[a] for a in own), Counter(own.values())
        assert set(got) <= set(analysts)
        sizes = [got[a] for a in analysts]
        assert max(sizes) - min(sizes) <= 1
        # The most that can stay: the larger shares go to those who have most.
        share, odd = divmod(len(own), len(analysts))
        most = sorted((had[a] for a in analysts), reverse=True)
        assert sum(own[a] == after[a] for a in own) == sum(min(n, share + (place < odd)) for place, n in enumerate(most))


COLUMNS = "alert_id string, severity string, assigned_analyst string, status string"


@pytest.mark.parametrize("seed", [1, 2])
def test_small_backlogs(spark, seed):
    rng = random.Random(seed)
    analysts = ["a", "b", "c", "", "e"]
    rows = [(f"{n}", rng.choice(["High", "Low", None, ""]), rng.choice("aaaabbbxy") if n % 9 else None, rng.choice(["Open", None])) for n in range(83)]
    roster = spark.createDataFrame([(a,) for a in analysts], "analyst_id string")
    latest = spark.createDataFrame([*rows, ("closed", "High", "a", "Closed")], COLUMNS)
    found = {r.alert_id: r.new_analyst for r in rebalance.rebalance_backlog(latest, roster).collect()}
    check({r[0]: (r[1], r[2]) for r in rows}, found, analysts)
    again = spark.createDataFrame([(r[0], r[1], found[r[0]], r[3]) for r in rows], COLUMNS)
    assert {r.alert_id: r.new_analyst for r in rebalance.rebalance_backlog(again, roster).collect()} == found
    assert {r.new_analyst for r in rebalance.rebalance_backlog(latest, roster.limit(0)).collect()} == {None}


def test_whole_backlog(spark):
    root = f"{data_root()}/odd"
    rows = insights.backlog_rebalance(spark, root).collect()
    analysts = [r[0] for r in spark.read.parquet(f"{root}/analyst_roster.parquet").select("analyst_id").collect()]
    assert len({r.alert_id for r in rows}) == len(rows) > 100
    check({r.alert_id: (r.severity, r.assigned_analyst) for r in rows}, {r.alert_id: r.new_analyst for r in rows}, analysts)
