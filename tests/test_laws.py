"""Cross-table laws of the scorecard over the odd-row tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from alertlens.plans import anomalies, ingest, scorecard
from alertlens.plans.common import enriched
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd():
    return f"{data_root()}/odd"


def test_no_feed_row_is_lost(spark, odd):
    audit = ingest.ingest_audit(spark, odd).first()
    assert audit.rows_valid + audit.rows_quarantined == audit.rows_ingested
    assert audit.rows_enriched >= audit.rows_valid
    assert audit.rows_enriched == enriched(spark, odd).count()


def test_counts_sum_to_enriched_rows(spark, odd):
    total = scorecard.kpi_summary(spark, odd).first().total_alerts
    for query, col in (
        (scorecard.daily_volume_by_source, "alert_count"),
        (scorecard.daily_trend, "alert_count"),
        (scorecard.severity_by_source, "alert_count"),
        (scorecard.hourly_volume_profile, "alert_count"),
        (scorecard.business_unit_volume, "alert_count"),
        (scorecard.source_summary, "total"),
    ):
        assert query(spark, odd).agg(F.sum(col)).first()[0] == total, query.__name__


def test_quarantine_reasons_add_up(spark, odd):
    reasons = ingest.quarantine_reason_summary(spark, odd)
    q = ingest.quarantined_alerts(spark, odd)
    per_rule = {r.rule: r.n for r in reasons.groupBy("rule").agg(F.sum("failed_rows").alias("n")).collect()}
    listed = {
        r.rule: r.n
        for r in q.select(F.explode("dq_failures").alias("rule")).groupBy("rule").agg(F.count("*").alias("n")).collect()
    }
    assert per_rule == listed


def test_detected_spikes_are_flagged_rows(spark, odd):
    scored = anomalies.source_volume_anomalies(spark, odd).filter("is_anomaly")
    detected = anomalies.detected_source_anomalies(spark, odd)
    keys = ["alert_date", "source_system"]
    assert detected.join(scored, keys, "left_anti").count() == 0
    assert detected.count() == scored.count()


def test_latest_state_has_one_row_per_alert(spark, odd):
    latest = ingest.latest_alert_state(spark, odd)
    from alertlens.sources import tables

    feed = tables.read_alert_feed(spark, odd)
    assert latest.count() == feed.filter(F.col("alert_id").isNotNull()).select("alert_id").distinct().count()


def test_scorecard_document_sections_agree(spark, odd):
    doc = scorecard.scorecard_document(spark, odd).first()
    cards = scorecard.kpi_cards(spark, odd).first()
    assert doc.kpi.total_alerts == cards.total_alerts
    assert doc.kpi.fp_rate == cards.fp_rate
    assert len(doc.daily_trend) == scorecard.daily_trend(spark, odd).count()
    dates = [e.date for e in doc.daily_trend]
    assert dates == sorted(dates)
    assert len(doc.top_breach_analysts) <= 5
    assert '"severity_totals"' in doc.document


def test_curated_rollup_equals_separate_aggregates(spark, odd):
    from alertlens.operators import metrics

    enr = enriched(spark, odd)
    direct = {
        "daily_volume_by_source": metrics.daily_volume_by_source(enr),
        "daily_trend": metrics.daily_trend(enr),
        "kpi_summary": metrics.kpi_summary(enr),
        "severity_by_source": metrics.severity_by_source(enr),
        "analyst_performance": metrics.analyst_performance(enr),
        "risk_by_business_unit": metrics.risk_by_business_unit(enr),
        "source_summary": metrics.source_summary(enr),
        "false_positives_by_source": metrics.false_positives_by_source(enr),
        "shift_performance": metrics.shift_performance(enr),
        "severity_totals": metrics.severity_totals(enr),
        "business_unit_volume": metrics.business_unit_volume(enr),
    }
    split = metrics.split_rollup(metrics.scorecard_rollup(enr, list(direct)), list(direct))
    for name, df in direct.items():
        assert split[name].columns == df.columns, name
        assert sorted(split[name].collect(), key=repr) == sorted(df.collect(), key=repr), name
