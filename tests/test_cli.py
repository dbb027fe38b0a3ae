"""The command-line runner drives the jobs and named queries."""

from __future__ import annotations

from alertlens.__main__ import main


def test_query_command(spark, sf0001, capsys):
    assert main(["query", "kpi_summary", sf0001, "--rows", "1"]) == 0
    assert "total_alerts" in capsys.readouterr().out


def test_unknown_query(spark, sf0001, capsys):
    assert main(["query", "no_such_query", sf0001]) == 2
    assert "unknown query" in capsys.readouterr().err


def test_etl_then_analysis(spark, sf0001, tmp_path, capsys):
    curated = str(tmp_path / "curated")
    assert main(["etl", sf0001, curated]) == 0
    etl = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(etl) == {
        "quarantined_alerts",
        "alerts_enriched",
        "daily_volume_by_source",
        "kpi_summary",
        "severity_by_source",
        "analyst_performance",
        "risk_by_business_unit",
    }
    assert etl["kpi_summary"] == "1"
    assert main(["analysis", curated, str(tmp_path / "analysis")]) == 0
    analysis = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert analysis["findings_summary"] == "1"
    assert int(analysis["source_volume_anomalies"]) > 0


def test_etl_from_csv_inputs_matches_parquet(spark, sf0001, tmp_path):
    from alertlens.plans.jobs import run_etl
    from alertlens.sources import curated, tables

    csv_root = tmp_path / "csv"
    for name in ("alert_feed", "asset_inventory", "analyst_roster"):
        curated.write_table(tables.read_table(spark, sf0001, name), str(csv_root / f"{name}.csv"), "csv")
    from_csv = dict(run_etl(spark, str(csv_root), str(tmp_path / "a"), input_fmt="csv"))
    from_parquet = dict(run_etl(spark, sf0001, str(tmp_path / "b")))
    assert from_csv == from_parquet
    a = spark.read.parquet(str(tmp_path / "a" / "alerts_enriched"))
    b = spark.read.parquet(str(tmp_path / "b" / "alerts_enriched"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_empty_inputs(spark, tmp_path):
    from alertlens import schemas
    from alertlens.plans.jobs import run_etl
    from alertlens.streaming import refresh

    root = tmp_path / "empty"
    for name, schema in schemas.INPUTS.items():
        spark.createDataFrame([], schema).write.parquet(str(root / f"{name}.parquet"))
    counts = dict(run_etl(spark, str(root), str(tmp_path / "out")))
    assert counts["kpi_summary"] == 1
    assert all(v == 0 for k, v in counts.items() if k != "kpi_summary")
    kpi = spark.read.parquet(str(tmp_path / "out" / "kpi_summary")).first()
    assert kpi.total_alerts == 0 and kpi.sla_breach_rate_pct is None
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = refresh.run_daily_refresh(spark, str(inbox), str(root), str(tmp_path / "stream"), score=True)
    assert job.daily().count() == 0 and job.scores().count() == 0


def test_one_row_reports_on_empty_input(spark, tmp_path):
    from alertlens import schemas
    from alertlens.plans import anomalies, ingest, scorecard

    root = tmp_path / "empty"
    for name, schema in schemas.INPUTS.items():
        spark.createDataFrame([], schema).write.parquet(str(root / f"{name}.parquet"))
    findings = anomalies.findings_summary(spark, str(root)).collect()
    assert len(findings) == 1 and findings[0].total_alerts == 0 and findings[0].anomaly_count == 0
    doc = scorecard.scorecard_document(spark, str(root)).collect()
    assert len(doc) == 1 and doc[0].kpi.total_alerts == 0
    audit = ingest.ingest_audit(spark, str(root)).collect()
    assert len(audit) == 1 and audit[0].rows_ingested == 0
    assert scorecard.kpi_summary(spark, str(root)).count() == 1
    assert scorecard.trailing_period_kpis(spark, str(root)).count() == 1


def test_catalog_command(spark, sf0001, tmp_path, capsys):
    from alertlens.sources import curated, tables

    for name in ("alert_feed", "asset_inventory", "analyst_roster"):
        curated.write_table(tables.read_table(spark, sf0001, name), str(tmp_path / f"{name}.csv"), "csv")
    try:
        assert main(["catalog", str(tmp_path), "--database", "from_command"]) == 0
        assert "kpi_summary\ttotal_alerts\tbigint\tFalse\t1\t1" in capsys.readouterr().out
    finally:
        spark.sql("DROP DATABASE IF EXISTS from_command CASCADE")
