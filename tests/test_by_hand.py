"""Rules checked on small feeds with expected rows written out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from alertlens import schemas
from alertlens.operators import deliveries, enrich, metrics, quality, reports
from alertlens.plans import ingest, scorecard
from tests.test_rules import FEED, enriched_rows, feed_row

D = dt.date


def valid(spark, rows):
    return quality.valid_alerts(spark.createDataFrame(rows, FEED))


@pytest.mark.parametrize("turned", [False, True])
def test_mean_halfway_rounds_up_in_any_row_order(spark, turned):
    minutes = ["0.1", "0.2", "0.3", "1000000.4", "0.75"]  # sum 1000001.75, mean 200000.35
    rows = [feed_row(alert_id=m, time_to_triage_minutes=m) for m in (minutes[::-1] if turned else minutes)]
    found = metrics.kpi_summary(enriched_rows(spark, rows)).first()
    assert found.avg_time_to_triage_minutes == 200000.4


def test_only_numbers_become_minutes(spark):
    texts = ["12", " 1.5 ", ".5", "5.", "1e2", "NaN", "12d", "30f", "0x1p3", "Infinity", "-Infinity", "1e999", "", "1,5"]
    typed = quality.typed_alerts(spark.createDataFrame([feed_row(alert_id=t, time_to_triage_minutes=t) for t in texts], FEED))
    got = {r.alert_id: r.time_to_triage_minutes for r in typed.collect()}
    assert math.isnan(got.pop("NaN"))
    assert got == {"12": 12, " 1.5 ": 1.5, ".5": 0.5, "5.": 5, "1e2": 100} | dict.fromkeys(texts[6:])


def test_lag_and_age_are_wall_clock_minutes(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")  # its clocks skip 02:00 to 03:00 that day
    try:
        rows = [
            feed_row(alert_id="a", alert_timestamp="2025-10-05 01:30:00", ingested_at=dt.datetime(2025, 10, 5, 3, 30, 59), status="Open"),
            feed_row(alert_id="b", alert_timestamp="2025-10-05 03:31:30", ingested_at=dt.datetime(2025, 10, 5, 3, 30), status=None),
            feed_row(alert_id="c", status="Closed"),
        ]
        lag = deliveries.arrival_lag_report(valid(spark, rows[:2])).collect()
        assert [tuple(r) for r in lag] == [(D(2025, 10, 5), "EDR", 2, 1, 120)]
        backlog = deliveries.open_alert_backlog(spark.createDataFrame(rows, FEED), dt.datetime(2025, 10, 5, 4, 0))
        assert {r.alert_id: r.age_minutes for r in backlog.collect()} == {"a": 150, "b": 28}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_small_groups_of_distinct_assets_are_exact(spark, sf001):
    root = sf001.replace("sf0.01", "sf0.1")
    checked = ingest.valid_feed(spark, root)
    found = deliveries.distinct_assets_per_source_day(checked)
    exact = checked.selectExpr("to_date(alert_timestamp) AS alert_date", "source_system", "asset_id").distinct()
    exact = {(r[0], r[1]): r[2] for r in exact.where("asset_id IS NOT NULL").groupBy("alert_date", "source_system").count().collect()}
    got = {(r.alert_date, r.source_system): r.distinct_assets for r in found.collect()}
    assert got.keys() == exact.keys()
    assert max(abs(got[k] - n) / n for k, n in exact.items()) < 0.05


def test_references_conflicts_and_deliveries(spark):
    rows = [
        feed_row(alert_id="a", asset_id="known"),
        feed_row(alert_id="a", asset_id="known"),
        feed_row(alert_id="a", asset_id="lost", assigned_analyst="Nobody", ingested_at=dt.datetime(2025, 9, 2)),
        feed_row(alert_id="b", asset_id=None, assigned_analyst=None),
    ]
    first = dt.datetime(2020, 1, 1)
    assets = spark.createDataFrame(
        [("known", "h", "Tier 1 - Critical", "U", "NA", first), ("known", "h", None, "U", "NA", first), ("one", "h", "T", "U", "NA", first)],
        schemas.ASSET_INVENTORY,
    )
    roster = spark.createDataFrame([("Analyst_01", "Day", "Hunt", D(2020, 1, 1))], schemas.ANALYST_ROSTER)
    lost = enrich.unmatched_references(valid(spark, rows), assets, roster).collect()
    assert sorted((r[0], str(r[1]), r[2]) for r in lost) == [("analyst", "Nobody", 1), ("analyst", "None", 1), ("asset", "None", 1), ("asset", "lost", 1)]
    assert [tuple(r) for r in deliveries.asset_key_conflicts(assets).collect()] == [("known", 2, 1, True)]
    report = deliveries.duplicate_alert_report(spark.createDataFrame(rows, FEED)).collect()
    assert [tuple(r)[:3] for r in report] == [("a", 3, 2)]


def test_earlier_results_stay_readable(spark, sf0001, sf001):
    small = scorecard.shift_performance(spark, sf0001)
    before = small.collect()
    large = scorecard.shift_performance(spark, sf001)
    assert small.collect() == before and large.agg({"alerts_triaged": "sum"}).first() > small.agg({"alerts_triaged": "sum"}).first()


def test_shift_coverage(spark):
    roster = spark.createDataFrame(
        [("Analyst_01", "Night", "Hunt", D(2020, 1, 1)), ("Analyst_02", None, "Hunt", D(2020, 1, 1)), ("Analyst_03", "Gone", "Hunt", D(2020, 1, 1))],
        schemas.ANALYST_ROSTER,
    )
    hours = spark.createDataFrame([("Night", 22, 6, "Europe/Berlin"), ("Relief", 3, 3, "UTC")], schemas.SHIFT_HOURS)
    at = lambda stamp, minutes="0", who="Analyst_01": feed_row(alert_timestamp=stamp, time_to_triage_minutes=minutes, assigned_analyst=who)
    rows = [
        at("2025-10-25 20:30:00", "29.99"),  # 20:59:59, summer time: 22
        at("2025-10-26 20:30:00", "30"),  # 21:00, winter time: 22
        at("2025-10-26 11:00:00"),  # 12
        at("2025-09-01 00:00:00", "1e13"),
        at("2025-09-01 00:00:00", who="Analyst_02"),
        at("2025-09-01 00:00:00", who="Analyst_03"),
        at("2025-09-01 00:00:00", who=None),
    ]
    found = {(r.analyst_shift, r.local_hour): (r.is_working_hour, r.alert_count) for r in reports.shift_coverage(valid(spark, rows), roster, hours).collect()}
    assert len(found) == 49
    assert found["Night", 22] == (True, 2) and found["Night", 12] == (False, 1) and found["Night", 6] == (False, 0)
    assert found["Relief", 2] == (True, 0) and found[None, None] == (None, 4)


def test_findings_report(spark):
    findings = spark.createDataFrame(
        [(12324, 28.6, 834.4, 43.5, 2, "EDR", 30.1, None, None)],
        "total_alerts long, false_positive_rate_pct double, avg_time_to_triage_minutes double, sla_breach_rate_pct double, "
        "anomaly_count long, worst_fp_source string, worst_fp_rate double, worst_breach_shift string, worst_breach_rate double",
    )
    spikes = spark.createDataFrame([(D(2025, 9, 18), 1261, 134.5)], "alert_date date, alert_count long, rolling_mean double")
    lines = [tuple(r) for r in reports.findings_report(findings, spikes).orderBy("position").collect()]
    assert lines == list(
        enumerate(
            [
                "Total Alerts: 12,324",
                "False Positive Rate: 28.6%",
                "Avg Time to Triage: 13.9h (834.4 min average)",
                "SLA Breach Rate: 43.5%",
                "Anomalous volume days detected: 2",
                "Highest-FP-rate source: EDR (30.1% FP rate)",
                "Shift with highest SLA breach rate: n/a (n/a%)",
                "2025-09-18 — 1,261 alerts (vs. ~135/day baseline)",
                "1 volume spike flagged this period",
            ],
            1,
        )
    )
