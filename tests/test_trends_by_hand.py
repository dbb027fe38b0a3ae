"""Trends and scores over small table folders, with figures worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from alertlens import schemas
from alertlens.plans import anomalies, ingest, scorecard
from tests.test_rules import FEED, feed_row

D = dt.date
ASSETS = [("tier1", "h", "Tier 1 - Critical", "Payments", "NA"), ("other", "h", "Tier 1 - Critical", "Custody", "NA"), ("tier2", "h", "Tier 2 - High", "Payments", "NA")]


@pytest.fixture()
def folder(spark, tmp_path):
    """A function that writes a table folder with the given alerts."""

    def write(rows):
        first = dt.datetime(2020, 1, 1)
        tables = {
            "alert_feed": ([feed_row(**row) for row in rows], FEED),
            "asset_inventory": ([(*asset, first) for asset in ASSETS], schemas.ASSET_INVENTORY),
            "analyst_roster": ([("Analyst_01", "Day", "Hunt", D(2020, 1, 1))], schemas.ANALYST_ROSTER),
        }
        for name, (data, schema) in tables.items():
            spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def on(day, many=1, **more):
    return [{"alert_timestamp": f"2025-09-{day:02} 10:00:00", "ingested_at": dt.datetime(2025, 9, day, 11), **more}] * many


def test_asset_volume(spark, folder):
    rows = [row for day, many in enumerate([1, 1, 1, 2, 5], 1) for row in on(day, many, asset_id="A")] + on(1, 3, asset_id=None)
    found = anomalies.asset_volume_anomalies(spark, folder(rows)).orderBy("alert_date").collect()
    assert [r.alert_count for r in found] == [1, 1, 1, 2, 5] and {r.asset_id for r in found} == {"A"}
    assert [r.z_score for r in found[:4]] == [None] * 4 and not any(r.is_anomaly for r in found)
    # Mean 2; squared distances 1 + 1 + 1 + 0 + 9 over 4.
    assert (found[4].rolling_mean, found[4].rolling_std, found[4].z_score) == pytest.approx((2, math.sqrt(3), math.sqrt(3)))


def test_breach_rate(spark, folder):
    slow, fast = {"time_to_triage_minutes": "121"}, {"time_to_triage_minutes": "120"}
    rows = on(1, **fast) + on(2, 3, **fast) + on(3, **fast) + on(3, **slow) + on(4, **fast) + on(5, 2, **slow)
    found = anomalies.daily_breach_rate_anomalies(spark, folder(rows)).orderBy("alert_date").collect()
    assert [r.breach_ratio for r in found] == [0, 0, 0.5, 0, 1]
    # Mean 0.3; squared distances 3 x 0.09 + 0.04 + 0.49 over 4.
    assert (found[4].rolling_mean, found[4].rolling_std, found[4].z_score) == pytest.approx((0.3, math.sqrt(0.2), 0.7 / math.sqrt(0.2)))


def test_quarantined_share(spark, folder):
    bad = {"severity": "Urgent"}
    rows = [row for day in range(1, 5) for row in on(day, 4)] + on(5, 1) + on(5, 2, **bad) + on(5, alert_id=None, **bad) + on(5, source_system=None)
    found = ingest.quarantine_trend(spark, folder(rows)).orderBy("ingest_date").collect()
    assert [(r.delivered_rows, r.quarantined_rows, r.quarantined_pct) for r in found] == [(4, 0, 0.0)] * 4 + [(4, 3, 75.0)]
    # Shares 0 0 0 0 0.75: mean 0.15; squared distances 4 x 0.0225 + 0.36 over 4.
    assert found[4].z_score == pytest.approx(0.6 / math.sqrt(0.1125))


def test_periods(spark, folder):
    slow, wrong = {"time_to_triage_minutes": "200"}, {"false_positive": "true"}
    # 1 September 2025 is a Monday.
    root = folder(on(1, 2, **slow) + on(7, **wrong) + on(8, time_to_triage_minutes="10.25") + on(9, 1, **slow, **wrong))
    weeks = {r.week_start: tuple(r)[1:] for r in scorecard.weekly_kpi_trend(spark, root).collect()}
    assert weeks == {D(2025, 9, 1): (3, 33.3, 136.8, 66.7), D(2025, 9, 8): (2, 50.0, 105.1, 50.0)}
    rolling = {r.alert_date.day: tuple(r)[1:] for r in scorecard.rolling_seven_day_kpis(spark, root).collect()}
    # The 1st has left the seven days by the 8th.
    assert rolling == {1: (2, 100.0, 0.0), 7: (3, 66.7, 33.3), 8: (2, 0.0, 50.0), 9: (3, 33.3, 66.7)}


def test_trailing_period_starts_and_ends_with_its_days(spark, folder):
    times = ["2025-08-31 23:59:59", "2025-09-01 00:00:00", "2025-11-29 23:59:59", "2025-11-30 00:00:00"]
    root = folder([{"alert_timestamp": time, "time_to_triage_minutes": str(10 * n)} for n, time in enumerate(times)])
    assert [tuple(r) for r in scorecard.trailing_period_kpis(spark, root).collect()] == [(D(2025, 11, 29), 2, 0.0, 15.0, 0.0)]


def test_critical_assets_by_unit(spark, folder):
    rows = on(1, 1, asset_id="tier1") + on(1, 1, asset_id="tier1", severity="Low") + on(1, 4, asset_id="tier2")
    rows += on(1, 3, asset_id="other", severity="Critical") + on(1, 1, asset_id="other", severity="Medium")
    found = {tuple(r) for r in scorecard.critical_asset_risk(spark, folder(rows)).collect()}
    assert found == {("Payments", 50.0, 67), ("Custody", 75.0, 100)}
