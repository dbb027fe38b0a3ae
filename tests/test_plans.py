"""Physical plans: JVM-side expressions, pushed filters, pruned columns, no cross joins."""

from __future__ import annotations

import pytest

from alertlens.plans import anomalies, ingest, scorecard


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    ingest.valid_alerts,
    ingest.latest_alert_state,
    ingest.ingest_audit,
    scorecard.kpi_summary,
    scorecard.analyst_performance,
    scorecard.rolling_seven_day_kpis,
    anomalies.source_volume_anomalies,
    anomalies.findings_summary,
    anomalies.gap_filled_source_anomalies,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation_or_cartesian_product(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_scan_prunes_columns_and_pushes_null_check(spark, sf001):
    df = scorecard.kpi_summary(spark, sf001)
    df.collect()
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(alert_id)" in text
    feed_scan = [line for line in text.splitlines() if "alert_feed" in line and "ReadSchema" in line]
    assert feed_scan and all("alert_type" not in line for line in feed_scan)


def test_small_dimensions_are_broadcast(spark, sf001):
    df = scorecard.analyst_performance(spark, sf001)
    df.collect()
    text = plan_text(df)
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    df = scorecard.severity_by_source(spark, sf001)
    df.collect()
    text = plan_text(df)
    assert "partial_count" in text
