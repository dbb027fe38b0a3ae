"""Approximate aggregates against exact brute-force answers."""

from __future__ import annotations

import duckdb
import pytest

from alertlens.plans import ingest, scorecard
from alertlens.sources.tables import table_path
from tests.compare import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_triage_quantiles_within_rank_error(spark, folder):
    from tests.conftest import data_root

    root = f"{data_root()}/{folder}"
    got = {r.severity: r for r in scorecard.triage_time_quantiles(spark, root).collect()}
    _, rows = duckdb_rows(root, f"SELECT severity, time_to_triage_minutes FROM ({scorecard.ALERTS_ENRICHED_SQL}) e")
    values: dict[str, list[float]] = {}
    for sev, m in rows:
        values.setdefault(sev, []).append(m)
    assert set(got) == set(values)
    for sev, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[sev].alert_count == n
        for q, v in ((0.5, got[sev].p50), (0.9, got[sev].p90), (0.99, got[sev].p99)):
            assert v in vals
            at_most = sum(1 for x in vals if x <= v)
            below = sum(1 for x in vals if x < v)
            assert at_most >= (q - 0.01) * n
            assert below <= (q + 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_assets_within_five_percent(spark, folder):
    from tests.conftest import data_root

    root = f"{data_root()}/{folder}"
    got = {
        (r.alert_date, r.source_system): (r.alert_count, r.distinct_assets)
        for r in ingest.distinct_assets_per_source_day(spark, root).collect()
    }
    _, exact = duckdb_rows(
        root,
        f"""SELECT CAST(alert_timestamp AS DATE), source_system, count(*), count(DISTINCT asset_id)
            FROM ({ingest.VALID_ALERTS_SQL}) v WHERE asset_id IS NOT NULL GROUP BY ALL""",
    )
    assert len(got) == len(exact)
    for d, s, n, distinct in exact:
        count, estimate = got[(d, s)]
        assert count == n
        assert abs(estimate - distinct) <= 0.05 * distinct


def test_duckdb_views_exist(sf001):
    con = duckdb.connect()
    con.execute(f"SELECT count(*) FROM read_parquet('{table_path(sf001, 'alert_feed')}')")
