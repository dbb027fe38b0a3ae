"""Frequent rule sequences against trying every order of rules on every asset."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from alertlens.operators import sequences

START = dt.datetime(2025, 9, 1)
DAY = dt.timedelta(days=1)
COLUMNS = "asset_id string, alert_type string, alert_timestamp timestamp_ntz"


def shows(alerts, chain):
    ends = [time for rule, time in alerts if rule == chain[0]]
    for rule in chain[1:]:
        ends = [time for name, time in alerts if name == rule and any(dt.timedelta(0) < time - end <= DAY for end in ends)]
    return bool(ends)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_trying_all_orders(spark, seed):
    rng = random.Random(seed)
    rows = []
    for asset in range(24):
        for _ in range(rng.choice([2, 40, 70])):
            hours = rng.choice([rng.randrange(24 * 40), 12 * rng.randrange(80)])
            rows.append((f"a{asset}", rng.choice("vwxyz"), START + dt.timedelta(hours=hours)))
    rows += rows[:5] + [(None, "v", START), ("a1", None, START)]
    assets = {}
    for asset, rule, time in rows:
        if asset and rule:
            assets.setdefault(asset, []).append((rule, time))
    counts = {chain: sum(shows(own, chain) for own in assets.values()) for many in range(1, 6) for chain in itertools.permutations("vwxyz", many)}
    want = {chain: (n, n / counts[chain[:-1]]) for chain, n in counts.items() if len(chain) > 1 and n >= 5}
    found = sequences.frequent_rule_sequences(spark.createDataFrame(rows, COLUMNS).repartition(3)).collect()
    assert {tuple(r.rules): (r.asset_count, r.follow_up_share) for r in found} == want
    assert len(found) == len(want) and max(map(len, want)) >= 3


def test_steps_of_exactly_a_day_and_of_no_time(spark):
    rows = [(f"a{n}", rule, START + wait) for n in range(5) for rule, wait in [("p", 0 * DAY), ("q", DAY), ("r", DAY), ("s", 2 * DAY + dt.timedelta(seconds=1))]]
    found = sequences.frequent_rule_sequences(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(tuple(r) for r in found) == [(["p", "q"], 5, 1.0), (["p", "r"], 5, 1.0)]
    assert sequences.frequent_rule_sequences(spark.createDataFrame([], COLUMNS)).collect() == []


def test_groups_are_searched_apart_and_busy_ones_too():
    rng = random.Random(5)
    chains = [chain for many in (2, 3) for chain in itertools.permutations(range(6), many)]
    day = 24 * sequences.HOUR
    many = sequences.BUSY_ALERTS + 500
    # The busy group has rule 5 only at its end and rule 4 only at its start, so 5 is never followed by 4.
    busy = [(4, 0)] + [(rng.randrange(4), 1 + n * (day // 300)) for n in range(many)] + [(5, many * (day // 300))]
    groups = [[(rng.randrange(6), rng.randrange(5) * day // 2) for _ in range(rng.randrange(1, 9))] for _ in range(60)]
    groups = [*groups[:30], busy, *groups[30:]]
    rules, moments = (np.array([alert[i] for group in groups for alert in group], np.int64) for i in (0, 1))
    found = sequences.shown_by_group(rules, moments, np.array([*map(len, groups)]), sequences._tree(dict(enumerate(chains))), chains, day)
    found = set(zip(*(side.tolist() for side in found)))
    moment = lambda time: START + dt.timedelta(microseconds=time)
    for place, group in enumerate(groups):
        if place != 30:
            alerts = [(rule, moment(time)) for rule, time in group]
            assert {n for at, n in found if at == place} == {n for n, chain in enumerate(chains) if shows(alerts, chain)}
    own = {chains[n] for at, n in found if at == 30}
    assert {(a, b, c) for a, b, c in itertools.permutations(range(4), 3)} < own and (4, 0) in own and (0, 5) in own
    assert not any(chain[-1] == 4 or chain[0] == 5 or {4, 5} <= set(chain) for chain in own)
