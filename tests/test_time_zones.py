"""Wall-clock results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from alertlens.plans import ingest, scorecard
from alertlens.streaming import windows
from tests.compare import assert_same_rows
from tests.conftest import data_root

CASES = [
    (scorecard.alerts_enriched, scorecard.ALERTS_ENRICHED_SQL),
    (scorecard.weekly_kpi_trend, scorecard.WEEKLY_KPI_TREND_SQL),
    (ingest.arrival_lag_report, ingest.ARRIVAL_LAG_REPORT_SQL),
    (windows.hourly_volume_stream, windows.HOURLY_VOLUME_STREAM_SQL),
]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_other_session_zone(spark, zone, query, sql):
    root = f"{data_root()}/odd"
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same_rows(query(spark, root), root, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
