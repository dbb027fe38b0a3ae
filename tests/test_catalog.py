"""Catalog tables built from CSV exports hold what the queries return, and a rerun replaces them."""

from __future__ import annotations

import pytest

from alertlens.plans import catalog, ingest, scorecard
from alertlens.sources import curated, tables
from tests.compare import as_multiset

QUERIES = {
    "quarantined_alerts": ingest.quarantined_alerts,
    "alerts_enriched": scorecard.alerts_enriched,
    "daily_volume_by_source": scorecard.daily_volume_by_source,
    "kpi_summary": scorecard.kpi_summary,
    "severity_by_source": scorecard.severity_by_source,
    "analyst_performance": scorecard.analyst_performance,
    "risk_by_business_unit": scorecard.risk_by_business_unit,
}


@pytest.fixture(scope="module")
def database(spark):
    name = "alerts_under_test"
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_tables_and_dictionary(spark, scratch, database, folder):
    from tests.conftest import data_root

    root = f"{data_root()}/{folder}"
    for name in ("alert_feed", "asset_inventory", "analyst_roster"):
        curated.write_table(tables.read_table(spark, root, name), tables.table_path(scratch, name, "csv"), "csv")
    names = catalog.publish_catalog(spark, scratch, database)
    assert sorted(names) == sorted(QUERIES)
    described = catalog.data_dictionary(spark, names, database).collect()
    for name, query in QUERIES.items():
        want = query(spark, root)
        stored = spark.table(f"{database}.{name}").select(want.columns)
        assert stored.schema.simpleString() == want.schema.simpleString()
        rows = want.collect()
        assert as_multiset(stored.collect()) == as_multiset(rows)
        own = {r.column_name: r for r in described if r.table_name == name}
        assert list(own) == spark.table(f"{database}.{name}").columns
        for field in want.schema.fields:
            filled = sum(r[field.name] is not None for r in rows)
            partition = (name, field.name) == ("alerts_enriched", "alert_date")
            assert tuple(own[field.name])[2:] == (field.dataType.simpleString(), partition, len(rows), filled)


def test_files_follow_the_dates_and_not_the_tasks(spark, scratch):
    days = spark.range(4000, numPartitions=40).selectExpr("id", "date_add(DATE'2025-09-01', CAST(id % 10 AS INT)) AS day")
    curated.write_table(curated.clustered_by(days, "day"), scratch, partition_by=["day"])
    stored = spark.read.parquet(scratch)
    assert stored.count() == 4000 and len(stored.inputFiles()) == 10
