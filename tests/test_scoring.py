"""False-positive scores: the learned shares worked out by plain loops, and better than fixed shares on new alerts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from alertlens.operators import deliveries, quality, scoring
from alertlens.plans import insights
from alertlens.schemas import ALERT_FEED
from alertlens.sources import tables

CUTOFF = dt.datetime(2025, 3, 1)


def delivery(alert, kind, severity, flag, days, asset="A1", status="Closed", minutes="5"):
    """One made-up delivery, ``days`` after the cutoff."""
    return (alert, "2025-02-01 00:00:00", "EDR", kind, severity, "x", asset, status, minutes, flag, 1, CUTOFF + dt.timedelta(days=days))


def made_up_feed():
    rng = random.Random(3)
    noisy = {("Low", "scan"): 0.9, ("Low", "login"): 0.3, ("High", "scan"): 0.2, ("High", "login"): 0.02}
    rows = []
    for n in range(3000):
        severity, kind = rng.choice(list(noisy))
        flag = "True" if rng.random() < noisy[severity, kind] else "False"
        rows.append(delivery(f"p{n}", kind, severity, flag, -9))
    rows += [delivery("p0", "scan", "Low", "maybe", -8), delivery(None, "scan", "Low", "True", -9), delivery("p1", "scan", "Low", "True", 1)]
    rows += [delivery(f"n{n}", kind, severity, "True", 0) for n, (severity, kind) in enumerate(noisy)]
    odd = [(None, "Low"), ("new rule", "Low"), ("scan", None), ("scan", "l0w")]
    rows += [delivery(f"o{n}", kind, severity, None, 2, asset=None) for n, (kind, severity) in enumerate(odd)]
    return rows + [delivery("o0", "scan", "High", "True", 3), delivery(None, "scan", "Low", None, 2)]


def plain_scores(rows, details):
    """The same estimate, alert by alert."""
    latest = {}
    for r in sorted((r for r in rows if r[0] and r[11] < CUTOFF), key=lambda r: r[11]):
        latest[r[0]] = r
    past = [(tuple(r[c] for c in details), r[9] == "True") for r in latest.values() if r[9] in ("True", "False")]
    overall = (sum(flag for _, flag in past) + 1) / (len(past) + 2)
    levels = []

    def share(own):
        found = overall
        for many, (n, wrong, spread) in enumerate(levels, 1):
            if n[own[:many]]:
                found = (spread * wrong[own[:many]] + (1 - spread) * found) / (spread * n[own[:many]] + 1 - spread)
        return found

    for many in range(1, len(details) + 1):
        n, wrong = Counter(own[:many] for own, _ in past), Counter(own[:many] for own, flag in past if flag)
        expected = {own: share(own + (None,) * 9) for own in n}
        chance = {own: q * (1 - q) for own, q in expected.items()}
        surplus = sum((wrong[g] - n[g] * expected[g]) ** 2 - n[g] * chance[g] for g in n)
        levels.append((n, wrong, min(max(surplus / sum(n[g] * (n[g] - 1) * chance[g] for g in n), 0), 1)))
    first = {}
    for r in sorted((r for r in rows if r[0]), key=lambda r: r[11]):
        first.setdefault(r[0], r)
    return {a: (r[4], share(tuple(r[c] for c in details))) for a, r in first.items() if r[11] >= CUTOFF}


def scores(spark, rows):
    found = scoring.false_positive_scores(spark.createDataFrame(rows, ALERT_FEED), CUTOFF).collect()
    assert len({r.alert_id for r in found}) == len(found)
    return {r.alert_id: (r.severity, r.false_positive_probability) for r in found}


def test_same_as_plain_loops(spark):
    rows = made_up_feed()
    found, want = scores(spark, rows), plain_scores(rows, (4, 3, 2, 6))
    assert found.keys() == want.keys() == {f"{a}{n}" for a in "no" for n in range(4)}
    for alert, (severity, score) in want.items():
        assert found[alert] == (severity, pytest.approx(score, abs=1e-6))
    assert found["n0"][1] == pytest.approx(0.9, abs=0.05) and found["n3"][1] < 0.05
    # Later triage and the order of the rows change nothing, to the last bit.
    later = [r if r[11] < CUTOFF else (*r[:7], "Open", "77", "False", *r[10:]) for r in rows]
    random.Random(1).shuffle(later)
    assert scores(spark, later) == found


def test_without_past_or_new_alerts(spark):
    new = [delivery("a", "scan", "Low", "True", 0)]
    assert scores(spark, new) == {"a": ("Low", 0.5)}
    assert scores(spark, [delivery("a", "scan", "Low", "True", -1)]) == {}
    assert scores(spark, []) == {}


def test_no_worse_than_fixed_shares(spark, sf001):
    """On alerts that the model hasn't seen, against the past share of their severity, and of severity and rule."""
    cutoff = dt.datetime(2025, 11, 1)
    feed = tables.read_alert_feed(spark, sf001)
    old = feed.filter(feed.ingested_at < cutoff)
    columns = ["alert_id", "severity", "alert_type", "false_positive"]
    past, now = (quality.typed_alerts(deliveries.latest_alert_state(f)).select(columns).toPandas().dropna(subset="false_positive") for f in (old, feed))
    first = scoring.first_deliveries(feed).select("alert_id", "alert_type").toPandas()
    found = insights.false_positive_scores(spark, sf001).toPandas().merge(first, on="alert_id")
    found = found.merge(now[["alert_id", "false_positive"]], on="alert_id")
    for keys in (["severity"], ["severity", "alert_type"]):
        fixed = past.astype({"false_positive": float}).groupby(keys, dropna=False).false_positive.mean().rename("fixed").reset_index()
        both = found.merge(fixed, on=keys)
        truth = both.false_positive.astype(float)
        error = ((both.false_positive_probability - truth) ** 2).mean()
        assert len(both) > 1000 and error <= 1.02 * ((both.fixed - truth) ** 2).mean()


def test_deliveries_are_sorted_once(spark):
    feed = spark.createDataFrame([delivery("a", "scan", "Low", "True", 0)], ALERT_FEED)
    for reduced in (deliveries.latest_alert_state(feed), scoring.first_deliveries(feed)):
        assert reduced._jdf.queryExecution().sparkPlan().toString().count("SortAggregate") == 2
        assert reduced._jdf.queryExecution().executedPlan().toString().count(" Sort [") == 1


def test_alerts_delivered_before_the_cutoff_are_not_new(spark):
    feed = [delivery("old", "scan", "Low", None, -1), delivery("old", "scan", "Low", "True", 1), delivery("new", "scan", "Low", None, 1)]
    found = scoring.false_positive_scores(spark.createDataFrame(feed, ALERT_FEED), CUTOFF)
    assert [r.alert_id for r in found.collect()] == ["new"]
