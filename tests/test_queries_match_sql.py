"""Every query with an exact SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from alertlens.plans import anomalies, ingest, insights, jobs, reports, scorecard
from alertlens.streaming import refresh, state, untriaged, windows
from tests.compare import assert_same_rows

CASES = [
    (ingest.typed_alerts, ingest.TYPED_ALERTS_SQL),
    (ingest.alert_quality_check, ingest.ALERT_QUALITY_CHECK_SQL),
    (ingest.valid_alerts, ingest.VALID_ALERTS_SQL),
    (ingest.quarantined_alerts, ingest.QUARANTINED_ALERTS_SQL),
    (ingest.quarantine_reason_summary, ingest.QUARANTINE_REASON_SUMMARY_SQL),
    (ingest.severity_sla_lookup, ingest.SEVERITY_SLA_LOOKUP_SQL),
    (ingest.quarantine_trend, ingest.QUARANTINE_TREND_SQL),
    (ingest.ingest_audit, ingest.INGEST_AUDIT_SQL),
    (ingest.latest_alert_state, ingest.LATEST_ALERT_STATE_SQL),
    (ingest.duplicate_alert_report, ingest.DUPLICATE_ALERT_REPORT_SQL),
    (ingest.asset_key_conflicts, ingest.ASSET_KEY_CONFLICTS_SQL),
    (ingest.unmatched_references, ingest.UNMATCHED_REFERENCES_SQL),
    (ingest.arrival_lag_report, ingest.ARRIVAL_LAG_REPORT_SQL),
    (ingest.open_alert_backlog, ingest.OPEN_ALERT_BACKLOG_SQL),
    (ingest.top_alerting_assets, ingest.TOP_ALERTING_ASSETS_SQL),
    (scorecard.alerts_enriched, scorecard.ALERTS_ENRICHED_SQL),
    (scorecard.daily_volume_by_source, scorecard.DAILY_VOLUME_BY_SOURCE_SQL),
    (scorecard.kpi_summary, scorecard.KPI_SUMMARY_SQL),
    (scorecard.severity_by_source, scorecard.SEVERITY_BY_SOURCE_SQL),
    (scorecard.analyst_performance, scorecard.ANALYST_PERFORMANCE_SQL),
    (scorecard.risk_by_business_unit, scorecard.RISK_BY_BUSINESS_UNIT_SQL),
    (scorecard.shift_performance, scorecard.SHIFT_PERFORMANCE_SQL),
    (scorecard.false_positives_by_source, scorecard.FALSE_POSITIVES_BY_SOURCE_SQL),
    (scorecard.tuning_candidates, scorecard.TUNING_CANDIDATES_SQL),
    (scorecard.dataset_span, scorecard.DATASET_SPAN_SQL),
    (scorecard.daily_trend, scorecard.DAILY_TREND_SQL),
    (scorecard.severity_totals, scorecard.SEVERITY_TOTALS_SQL),
    (scorecard.source_summary, scorecard.SOURCE_SUMMARY_SQL),
    (scorecard.shift_sla_status, scorecard.SHIFT_SLA_STATUS_SQL),
    (scorecard.business_unit_volume, scorecard.BUSINESS_UNIT_VOLUME_SQL),
    (scorecard.severity_share, scorecard.SEVERITY_SHARE_SQL),
    (scorecard.source_volume_percent_of_max, scorecard.SOURCE_VOLUME_PERCENT_OF_MAX_SQL),
    (scorecard.critical_asset_risk, scorecard.CRITICAL_ASSET_RISK_SQL),
    (scorecard.kpi_cards, scorecard.KPI_CARDS_SQL),
    (scorecard.top_breach_analysts, scorecard.TOP_BREACH_ANALYSTS_SQL),
    (scorecard.hourly_volume_profile, scorecard.HOURLY_VOLUME_PROFILE_SQL),
    (scorecard.business_hours_sla, scorecard.BUSINESS_HOURS_SLA_SQL),
    (scorecard.analyst_daily_workload, scorecard.ANALYST_DAILY_WORKLOAD_SQL),
    (scorecard.region_risk, scorecard.REGION_RISK_SQL),
    (scorecard.alert_type_summary, scorecard.ALERT_TYPE_SUMMARY_SQL),
    (scorecard.weekly_kpi_trend, scorecard.WEEKLY_KPI_TREND_SQL),
    (scorecard.criticality_triage_times, scorecard.CRITICALITY_TRIAGE_TIMES_SQL),
    (scorecard.trailing_period_kpis, scorecard.TRAILING_PERIOD_KPIS_SQL),
    (scorecard.rolling_seven_day_kpis, scorecard.ROLLING_SEVEN_DAY_KPIS_SQL),
    (anomalies.source_volume_anomalies, anomalies.SOURCE_VOLUME_ANOMALIES_SQL),
    (anomalies.detected_source_anomalies, anomalies.DETECTED_SOURCE_ANOMALIES_SQL),
    (anomalies.prior_baseline_source_anomalies, anomalies.PRIOR_BASELINE_SOURCE_ANOMALIES_SQL),
    (anomalies.total_volume_anomalies, anomalies.TOTAL_VOLUME_ANOMALIES_SQL),
    (anomalies.anomaly_overlay, anomalies.ANOMALY_OVERLAY_SQL),
    (anomalies.alert_type_volume_anomalies, anomalies.ALERT_TYPE_VOLUME_ANOMALIES_SQL),
    (anomalies.asset_volume_anomalies, anomalies.ASSET_VOLUME_ANOMALIES_SQL),
    (anomalies.gap_filled_source_anomalies, anomalies.GAP_FILLED_SOURCE_ANOMALIES_SQL),
    (anomalies.daily_breach_rate_anomalies, anomalies.DAILY_BREACH_RATE_ANOMALIES_SQL),
    (anomalies.findings_summary, anomalies.FINDINGS_SUMMARY_SQL),
    (anomalies.burst_injection, anomalies.BURST_INJECTION_SQL),
    (anomalies.detector_backtest, anomalies.DETECTOR_BACKTEST_SQL),
    (reports.cross_source_incidents, reports.CROSS_SOURCE_INCIDENTS_SQL),
    (reports.late_arrival_impact, reports.LATE_ARRIVAL_IMPACT_SQL),
    (insights.triage_wait_curve, insights.TRIAGE_WAIT_CURVE_SQL),
    (insights.analyst_queue_peaks, insights.ANALYST_QUEUE_PEAKS_SQL),
    (insights.alerts_with_asset_at_time, insights.ALERTS_WITH_ASSET_AT_TIME_SQL),
    (insights.overlapping_rules, insights.OVERLAPPING_RULES_SQL),
    (insights.spike_causes, insights.SPIKE_CAUSES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, query, sql, folder):
    from tests.conftest import data_root

    root = f"{data_root()}/{folder}"
    assert_same_rows(query(spark, root), root, sql)


JOB_CASES = [
    (jobs.alert_etl_run, jobs.ALERT_ETL_RUN_SQL),
    (jobs.anomaly_analysis_run, jobs.ANOMALY_ANALYSIS_RUN_SQL),
    (jobs.partitioned_alert_store, jobs.PARTITIONED_ALERT_STORE_SQL),
    (jobs.raw_alert_export, jobs.RAW_ALERT_EXPORT_SQL),
    (jobs.curated_csv_round_trip, jobs.CURATED_CSV_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("query,sql", JOB_CASES, ids=[q.__name__ for q, _ in JOB_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, query, sql, folder):
    from tests.conftest import data_root

    root = f"{data_root()}/{folder}"
    assert_same_rows(query(spark, root), root, sql)


STREAM_CASES = [
    (refresh.daily_refresh_stream, refresh.DAILY_REFRESH_STREAM_SQL),
    (refresh.source_anomalies_stream, refresh.SOURCE_ANOMALIES_STREAM_SQL),
    (windows.hourly_volume_stream, windows.HOURLY_VOLUME_STREAM_SQL),
    (state.alert_state_upsert, state.ALERT_STATE_UPSERT_SQL),
    (untriaged.untriaged_sla_stream, untriaged.UNTRIAGED_SLA_STREAM_SQL),
]


@pytest.mark.parametrize("query,sql", STREAM_CASES, ids=[q.__name__ for q, _ in STREAM_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_matches_sql(spark, query, sql, folder):
    from tests.conftest import data_root

    root = f"{data_root()}/{folder}"
    assert_same_rows(query(spark, root), root, sql)
