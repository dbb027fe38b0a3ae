"""Incidents, late arrivals and overdue notices on small feeds with expected rows written by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from alertlens.operators import incidents, late_arrivals, quality
from alertlens.streaming import untriaged
from tests.test_rules import FEED, feed_row

DAY = dt.datetime(2025, 9, 1)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-09-01 {text}")


def test_incidents_end_after_an_hour_of_silence(spark):
    seen = [
        ("A", "09:59:00", " edr", "Low"),
        ("A", "10:59:00", "EDR ", "High"),  # exactly 60 minutes later: the same incident
        ("A", "11:10:00", "SIEM", "Medium"),
        ("A", "11:20:00", None, "Low"),
        ("A", "12:20:01", "EDR", "Critical"),  # one second too late: the next, seen by one source
        ("B", "11:15:00", "SIEM", "Low"),
        (None, "11:15:00", "EDR", "Low"),
        (None, "11:15:00", "SIEM", "Low"),
    ]
    rows = [
        feed_row(alert_id=str(i), asset_id=asset, alert_timestamp=f"2025-09-01 {time}", source_system=source, severity=severity)
        for i, (asset, time, source, severity) in enumerate(seen)
    ]
    alerts = quality.valid_alerts(spark.createDataFrame(rows, FEED))
    found = [tuple(r) for r in incidents.cross_source_incidents(alerts).collect()]
    assert found == [("A", at("09:59:00"), at("11:20:00"), 4, ["EDR", "SIEM"], "High")]


def test_late_rows_move_the_score_of_their_day(spark):
    counts = [3, 4, 3, 4, 3, 4]
    rows = []
    for day, count in enumerate(counts):
        when = DAY + dt.timedelta(days=day)
        rows += [feed_row(alert_timestamp=str(when), batch_id=day, ingested_at=when)] * count
    last = DAY + dt.timedelta(days=5)
    in_time, late = last + dt.timedelta(days=2, seconds=-1), last + dt.timedelta(days=2)
    rows += [feed_row(alert_timestamp=str(last), batch_id=50, ingested_at=in_time)]
    # The larger batch_id came in earlier, by a row that is invalid.
    rows += [feed_row(alert_timestamp=str(last), batch_id=61, ingested_at=late)] * 2
    rows += [feed_row(alert_timestamp="?", batch_id=61, ingested_at=in_time)]
    rows += [feed_row(alert_timestamp=str(last), batch_id=60, ingested_at=late)] * 3
    checked = quality.with_dq_failures(quality.typed_alerts(spark.createDataFrame(rows, FEED)))
    assets = spark.createDataFrame([], "asset_id string")
    roster = spark.createDataFrame([], "analyst_id string, shift string")
    found = late_arrivals.late_arrival_impact(late_arrivals.batch_counts(checked, assets, roster))
    got = [
        (r.batch_id, r.late_alerts, r.alert_count, round(r.z_score_before, 3), round(r.z_score_after, 3), r.is_anomaly_after)
        for r in found.orderBy("alert_count").collect()
    ]
    # The series is 3 4 3 4 3 5 before: mean 11/3, deviation 0.816. With 7 on the
    # last day they are 4 and 1.549, with 10 they are 4.5 and 2.739.
    assert got == [(61, 2, 7, 1.633, 1.936, False), (60, 3, 10, 1.936, 2.008, False)]


def test_late_rows_of_a_day_without_alerts_have_no_score_before(spark):
    row = feed_row(ingested_at=DAY + dt.timedelta(days=9))
    checked = quality.with_dq_failures(quality.typed_alerts(spark.createDataFrame([row], FEED)))
    assets = spark.createDataFrame([], "asset_id string")
    roster = spark.createDataFrame([], "analyst_id string, shift string")
    found = late_arrivals.late_arrival_impact(late_arrivals.batch_counts(checked, assets, roster))
    assert [tuple(r) for r in found.collect()] == [(DAY.date(), "EDR", 1, 1, 1, None, None, False, False)]


def test_overdue_notices_do_not_depend_on_how_deliveries_are_split(spark, tmp_path):
    def delivery(alert_id, ingested, minutes, **over):
        return feed_row(alert_id=alert_id, ingested_at=at(ingested), time_to_triage_minutes=minutes, severity="High", **over)

    rows = [  # all seen at 12:00, so due at 14:00
        delivery("never", "12:05:00", None),
        delivery("in time", "12:05:00", "NaN"),
        delivery("in time", "14:00:00", "5"),
        delivery("too late", "12:05:00", "-1"),
        delivery("too late", "14:00:01", "5"),
        delivery("arrived overdue", "15:00:00", None),
        delivery("not due", "12:05:00", None, alert_timestamp="2025-09-01 13:30:01"),
        delivery(None, "15:30:00", None),
    ]
    want = {
        ("never", at("14:00:00"), at("14:00:00"), None),
        ("too late", at("14:00:00"), at("14:00:00"), at("14:00:01")),
        ("arrived overdue", at("14:00:00"), at("15:00:00"), None),
    }
    feed = spark.createDataFrame(rows, FEED)
    parts = {"whole": [feed], "split": [feed.filter(F.col("ingested_at") > at("13:00:00")), feed.filter(F.col("ingested_at") <= at("13:00:00"))]}
    for name, batches in parts.items():
        watch = untriaged.UntriagedWatch(str(tmp_path / name), compact_every=2)
        for epoch, batch in enumerate([*batches, feed]):  # the last one repeats everything
            watch(batch, epoch)
        assert {(r.alert_id, r.due_at, r.notice_at, r.triaged_at) for r in watch.notices(spark).collect()} == want
