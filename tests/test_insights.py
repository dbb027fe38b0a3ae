"""Waiting times, queues, registrations, spike causes and rule overlaps on small feeds with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from alertlens import schemas
from alertlens.operators import causes, deliveries, enrich, quality, waiting
from tests.test_rules import FEED, feed_row

D1, D2, D3 = (dt.date(2025, 9, day) for day in (1, 2, 3))


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-09-{text}")


def typed(spark, rows):
    return quality.typed_alerts(spark.createDataFrame([feed_row(alert_id=str(n), **row) for n, row in enumerate(rows)], FEED))


def test_open_alerts_keep_the_curve_up(spark):
    rows = [{"time_to_triage_minutes": minutes} for minutes in ("10", "10", "30", "90.5")]
    rows += [  # all since 12:00, seen until 12:45:30
        {"time_to_triage_minutes": None, "status": "Open"},
        {"time_to_triage_minutes": "-1", "status": None},
        {"time_to_triage_minutes": "NaN", "status": "Closed"},
        {"time_to_triage_minutes": None, "status": "Open", "alert_timestamp": "2025-09-01 12:15:30"},  # 30 minutes so far
        {"time_to_triage_minutes": None, "status": "Open", "alert_timestamp": "2025-09-01 13:00:00"},
        {"severity": "high"},
        {"severity": "Low", "time_to_triage_minutes": "0"},
    ]
    found = waiting.triage_wait_curve(typed(spark, rows), at("01 12:45:30")).orderBy("severity", "triage_minutes").collect()
    want = [("High", 10.0, 7, 2, 5 / 7), ("High", 30.0, 5, 1, 4 / 7), ("High", 90.5, 1, 1, 0.0), ("Low", 0.0, 1, 1, 0.0)]
    assert [tuple(r)[:4] for r in found] == [w[:4] for w in want]
    assert [r.waiting_share for r in found] == pytest.approx([w[4] for w in want])


def test_queue_peaks(spark):
    rows = [
        {"alert_timestamp": "2025-09-01 23:00:00", "time_to_triage_minutes": "60"},  # gone at midnight
        {"alert_timestamp": "2025-09-01 23:30:00", "time_to_triage_minutes": "2000"},  # until the 3rd, 08:50
        {"alert_timestamp": "2025-09-01 23:59:00", "time_to_triage_minutes": "17.025"},  # 1021.5 seconds, so until 00:16:02
        {"alert_timestamp": "2025-09-02 00:16:01", "time_to_triage_minutes": "1"},
        {"alert_timestamp": "2025-09-02 00:16:02", "time_to_triage_minutes": "1"},
        {"alert_timestamp": "2025-09-03 09:00:00", "time_to_triage_minutes": "0"},
        {"alert_timestamp": "2025-09-02 05:00:00", "time_to_triage_minutes": "1e300", "assigned_analyst": None},
        {"alert_timestamp": "2025-09-03 05:00:00", "time_to_triage_minutes": "0.001", "assigned_analyst": None},
    ]
    found = waiting.queue_peaks(typed(spark, rows)).collect()
    assert {tuple(r) for r in found} == {
        ("Analyst_01", D1, 3, 0, 3, at("01 23:59:00")),
        ("Analyst_01", D2, 2, 2, 3, at("02 00:16:01")),
        ("Analyst_01", D3, 1, 1, 1, at("03 00:00:00")),
        (None, D2, 1, 0, 1, at("02 05:00:00")),
        (None, D3, 1, 1, 1, at("03 00:00:00")),
    }


def test_registration_in_force(spark):
    assets = [("A", "h1", "old", "u", None, at("01 00:00:00")), ("A", "h2", "new", None, "NA", at("02 00:00:00"))]
    assets += [("A", "h3", None, "z", "z", at("02 00:00:00")), ("B", "h", "b", "b", "b", at("02 12:00:00"))]
    times = [("A", "01 00:00:00"), ("A", "01 23:59:59"), ("A", "02 00:00:00"), ("A", "09 00:00:00"), ("B", "02 11:59:59"), (None, "09 00:00:00"), ("C", "09 00:00:00")]
    alerts = typed(spark, [{"asset_id": asset, "alert_timestamp": f"2025-09-{time}"} for asset, time in times])
    found = enrich.with_asset_at_time(alerts, spark.createDataFrame(assets, schemas.ASSET_INVENTORY))
    assert found.columns == [*alerts.columns, "asset_criticality", "business_unit", "region", "first_seen"]
    got = {int(r.alert_id): tuple(r)[12:] for r in found.collect()}
    old, new, none = ("old", "u", None, at("01 00:00:00")), ("new", None, "NA", at("02 00:00:00")), (None,) * 4
    assert got == {0: old, 1: old, 2: new, 3: new, 4: none, 5: none, 6: none}


def test_rules_that_share_asset_hours(spark):
    seen = [("A", "09:00", "x"), ("A", "09:59", "y"), ("A", "09:59", "y"), ("A", "10:00", "x"), ("B", "09:00", "y"), ("B", "09:30", "x"), ("B", "09:30", "z"), (None, "09:00", "z"), ("C", "09:00", None)]
    alerts = typed(spark, [{"asset_id": asset, "alert_timestamp": f"2025-09-01 {time}:00", "alert_type": rule} for asset, time, rule in seen])
    found = causes.overlapping_rules(alerts).collect()
    assert {tuple(r) for r in found} == {("x", "y", 3, 2, 2, 2 / 3), ("x", "z", 3, 1, 1, 1 / 3), ("y", "z", 2, 1, 1, 1 / 2)}


def test_narrowest_cause_of_a_spike(spark):
    days = [dt.date(2025, 9, 1) + dt.timedelta(days=n) for n in range(5)]
    scored = [(day, "EDR", 10, None, False) for day in days[:4]] + [(days[4], "EDR", 50, 18.0, True)]
    usual = [(day, "EDR", f"r{n % 5}", f"a{n}", "u", "EMEA") for day in days for n in range(10)]
    extra = [(days[4], "EDR", "r1", "hot", "u" if n % 2 else "v", None) for n in range(36)] + [(days[4], "EDR", "r9", f"b{n}", None, "APAC") for n in range(4)]
    other = [(days[4], "SIEM", "r1", "hot", "u", "EMEA")] * 30
    columns = "alert_date date, source_system string, alert_type string, asset_id string, business_unit string, region string"
    scored = spark.createDataFrame(scored, "alert_date date, source_system string, alert_count long, rolling_mean double, is_anomaly boolean")
    found = causes.spike_causes(scored, spark.createDataFrame(usual + extra + other, columns)).collect()
    got = {tuple(r)[2:7]: (round(r.expected_count, 3), round(r.excess_share, 3)) for r in found}
    # 32 alerts too many. The hot asset brings 36 where 7.2 are usual; its two units bring half each.
    assert got == {
        ("r1", "hot", None, None, 36): (7.2, 0.9),
        ("r1", "hot", "u", None, 18): (3.6, 0.45),
        ("r1", "hot", "v", None, 18): (3.6, 0.45),
        ("r9", None, None, "APAC", 4): (0.8, 0.1),
    }


def test_empty_feed(spark):
    none = spark.createDataFrame([], FEED)
    alerts = quality.valid_alerts(deliveries.latest_alert_state(none))
    assert waiting.queue_peaks(alerts).collect() == waiting.triage_wait_curve(alerts, dt.datetime.min).collect() == []
    assert causes.overlapping_rules(alerts).collect() == []


def test_busy_assets_are_joined_in_shares(spark):
    rows = [{"asset_id": asset} for asset in ["hot"] * 40 + [None] * 25 + ["warm"] * 11 + ["cold"] * 2]
    alerts = typed(spark, rows)
    found = ["hot", "hot", "warm", "cold", "unused", None]
    assets = spark.createDataFrame([(asset, n) for n, asset in enumerate(found)], "asset_id string, place int")
    left, right = enrich.dealt_by_asset(alerts, assets, share_alerts=10)
    largest = left.groupBy("asset_id", "share").count().agg({"count": "max"}).first()[0]
    assert largest < 25  # 40 in four shares
    joined = left.join(right, ["asset_id", "share"], "left")
    plain = alerts.join(assets, "asset_id", "left")
    columns = ["alert_id", "asset_id", "place"]
    assert sorted(map(str, joined.select(columns).collect())) == sorted(map(str, plain.select(columns).collect()))


def test_alerts_are_not_shuffled_to_find_repeated_assets(spark):
    alerts = typed(spark, [{"asset_id": "a"}, {"asset_id": "b"}])
    assets = spark.createDataFrame([("a", None, None, None, None, at("01"))] * 2, schemas.ASSET_INVENTORY)
    roster = spark.createDataFrame([], schemas.ANALYST_ROSTER)
    events = enrich.enriched_events(alerts, assets, roster)
    assert events.count() == 3
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [asset_id" not in plan
