"""Typing, quality rules, enrichment and rates on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from alertlens import schemas
from alertlens.operators import enrich, metrics, quality, scorecard

FEED = schemas.ALERT_FEED
T0 = dt.datetime(2025, 9, 1, 12, 0, 0)


def feed_row(**over):
    row = {
        "alert_id": "ALT-1",
        "alert_timestamp": "2025-09-01 12:00:00",
        "source_system": "EDR",
        "alert_type": "Rule",
        "severity": "High",
        "assigned_analyst": "Analyst_01",
        "asset_id": "AST-000000001",
        "status": "Closed",
        "time_to_triage_minutes": "10.5",
        "false_positive": "False",
        "batch_id": 1,
        "ingested_at": T0,
    }
    row.update(over)
    return tuple(row[f.name] for f in FEED.fields)


def checked(spark, rows):
    return quality.with_dq_failures(quality.typed_alerts(spark.createDataFrame(rows, FEED)))


def test_malformed_text_never_fails(spark):
    rows = [
        feed_row(alert_id="a", alert_timestamp="junk"),
        feed_row(alert_id="b", time_to_triage_minutes="x"),
        feed_row(alert_id="c", false_positive="maybe"),
        feed_row(alert_id="d", alert_timestamp=" 2025-09-01 12:00:00.250 ", false_positive=" YES "),
        feed_row(alert_id="e", alert_timestamp="2025-13-41 25:61:00", false_positive="0"),
    ]
    got = {r.alert_id: r for r in checked(spark, rows).collect()}
    assert got["a"].dq_failures == ["missing_timestamp"]
    assert got["b"].dq_failures == ["invalid_triage_minutes"]
    assert got["c"].dq_failures == [] and got["c"].false_positive is None
    assert got["d"].alert_timestamp == dt.datetime(2025, 9, 1, 12, 0, 0, 250000)
    assert got["d"].false_positive is True
    assert got["e"].alert_timestamp is None and got["e"].false_positive is False


def test_range_rule_and_null_rules(spark):
    rows = [
        feed_row(alert_id="zero", time_to_triage_minutes="0"),
        feed_row(alert_id="neg", time_to_triage_minutes="-0.1"),
        feed_row(alert_id="nan", time_to_triage_minutes="NaN"),
        feed_row(alert_id="nullsev", severity=None),
        feed_row(alert_id="nullmin", time_to_triage_minutes=None),
        feed_row(alert_id="case", severity="high"),
        feed_row(alert_id="space", severity="Medium "),
        feed_row(alert_id=None, alert_timestamp=None, severity="Urgent", time_to_triage_minutes="-1"),
    ]
    got = {r.alert_id: r.dq_failures for r in checked(spark, rows).collect()}
    assert got["zero"] == []
    assert got["neg"] == ["invalid_triage_minutes"]
    assert got["nan"] == ["invalid_triage_minutes"]
    assert got["nullsev"] == ["invalid_severity"]
    assert got["nullmin"] == ["invalid_triage_minutes"]
    assert got["case"] == ["invalid_severity"]
    assert got["space"] == ["invalid_severity"]
    assert got[None] == [
        "missing_alert_id",
        "missing_timestamp",
        "invalid_severity",
        "invalid_triage_minutes",
    ]
    c = checked(spark, rows)
    assert quality.valid_rows(c).count() + quality.quarantined_rows(c).count() == len(rows)
    assert quality.valid_alerts(spark.createDataFrame(rows, FEED)).count() == 1


def enriched_rows(spark, rows, assets=None, roster=None):
    assets = assets or [("AST-000000001", "h", "Tier 1 - Critical", "Payments", "NA", T0)]
    roster = roster or [("Analyst_01", "Day", "Triage", dt.date(2024, 1, 1))]
    return enrich.alerts_enriched(
        quality.valid_alerts(spark.createDataFrame(rows, FEED)),
        spark.createDataFrame(assets, schemas.ASSET_INVENTORY),
        spark.createDataFrame(roster, schemas.ANALYST_ROSTER),
    )


def test_business_hours_and_sla_boundary(spark):
    rows = [
        feed_row(alert_id="0759", alert_timestamp="2025-09-01 07:59:00"),
        feed_row(alert_id="0800", alert_timestamp="2025-09-01 08:00:00"),
        feed_row(alert_id="1859", alert_timestamp="2025-09-01 18:59:00"),
        feed_row(alert_id="1900", alert_timestamp="2025-09-01 19:00:00"),
        feed_row(alert_id="c30", severity="Critical", time_to_triage_minutes="30.0"),
        feed_row(alert_id="c301", severity="Critical", time_to_triage_minutes="30.1"),
    ]
    got = {r.alert_id: r for r in enriched_rows(spark, rows).collect()}
    assert [got[k].is_business_hours for k in ("0759", "0800", "1859", "1900")] == [
        False,
        True,
        True,
        False,
    ]
    assert got["c30"].sla_breached_calc is False
    assert got["c301"].sla_breached_calc is True
    assert got["c30"].sla_target_minutes == 30
    assert got["0800"].region == "NA"


def test_duplicate_asset_key_multiplies_and_unknown_keys_give_nulls(spark):
    assets = [
        ("AST-000000001", "h1", "Tier 1 - Critical", "Payments", "NA", T0),
        ("AST-000000001", "h2", "Tier 2 - High", "Payments", "NA", T0),
    ]
    rows = [feed_row(alert_id="dup"), feed_row(alert_id="unk", asset_id="ast-000000001", assigned_analyst="Analyst_99")]
    got = enriched_rows(spark, rows, assets=assets).collect()
    assert sorted(r.alert_id for r in got) == ["dup", "dup", "unk"]
    unk = [r for r in got if r.alert_id == "unk"][0]
    assert unk.asset_criticality is None and unk.analyst_shift is None


def test_rate_rounds_half_up(spark):
    rows = [feed_row(alert_id=f"r{i}", false_positive="True" if i == 0 else "False") for i in range(16)]
    kpi = metrics.kpi_summary(enriched_rows(spark, rows)).first()
    assert kpi.false_positive_rate_pct == 6.3
    assert kpi.total_alerts == 16


def test_null_shift_kept_per_analyst_left_out_per_shift(spark):
    rows = [feed_row(alert_id="a"), feed_row(alert_id="b", assigned_analyst="Analyst_99")]
    enr = enriched_rows(spark, rows)
    perf = {(r.assigned_analyst, r.analyst_shift) for r in metrics.analyst_performance(enr).collect()}
    assert ("Analyst_99", None) in perf
    shifts = [r.analyst_shift for r in metrics.shift_performance(enr).collect()]
    assert shifts == ["Day"]


def test_top_k_ties_go_to_lowest_ids(spark):
    perf = spark.createDataFrame(
        [("A3", "Day", 10, 44.0), ("A1", "Day", 10, 44.0), ("A2", "Night", 10, 44.0), ("A0", "Day", 9, 50.0)],
        "assigned_analyst string, analyst_shift string, alerts_triaged bigint, sla_breach_rate_pct double",
    )
    top = scorecard.top_breach_analysts(perf, k=3).orderBy("rank").collect()
    assert [r.assigned_analyst for r in top] == ["A0", "A1", "A2"]
    assert [r.rank for r in top] == [1, 2, 3]


def test_status_label(spark):
    shifts = spark.createDataFrame(
        [("Day", 10, 44.0), ("Night", 10, 44.1)],
        "analyst_shift string, alerts_triaged bigint, sla_breach_rate_pct double",
    )
    got = {r.analyst_shift: r.status for r in scorecard.shift_sla_status(shifts).collect()}
    assert got == {"Day": "ok", "Night": "warn"}


def test_empty_input(spark):
    enr = enriched_rows(spark, [feed_row(alert_id=None)])
    kpi = metrics.kpi_summary(enr).first()
    assert kpi.total_alerts == 0 and kpi.false_positive_rate_pct is None
    assert kpi.avg_time_to_triage_minutes is None and kpi.sla_breach_rate_pct is None
    assert metrics.daily_volume_by_source(enr).count() == 0


def test_latest_state_is_order_independent(spark):
    later = T0 + dt.timedelta(hours=3)
    rows = [
        feed_row(status="Open", time_to_triage_minutes=None, false_positive=None),
        feed_row(status="Closed", batch_id=4, ingested_at=later),
        feed_row(status="Closed", batch_id=4, ingested_at=later, alert_type="Zeta"),
        feed_row(alert_id=None),
    ]
    from alertlens.operators import deliveries

    for order in (rows, list(reversed(rows))):
        got = deliveries.latest_alert_state(spark.createDataFrame(order, FEED)).collect()
        assert len(got) == 1
        assert got[0].alert_type == "Zeta" and got[0].batch_id == 4


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, sf0001, partitions):
    from alertlens.plans.common import enriched

    def rows(df):
        return sorted(df.collect(), key=repr)

    base = rows(metrics.analyst_performance(enriched(spark, sf0001)))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        again = rows(metrics.analyst_performance(enriched(spark, sf0001).repartition(partitions)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == base


def test_burst_copies_get_unique_new_ids(spark):
    rows = [feed_row(alert_id="r"), feed_row(alert_id="r"), feed_row(alert_id="s", source_system="SIEM")]
    enr = enriched_rows(spark, rows)
    plan = spark.createDataFrame(
        [(1, dt.date(2025, 9, 1), "EDR", 3), (2, dt.date(2025, 9, 1), "EDR", 2), (3, dt.date(2030, 1, 1), "EDR", 5)],
        schemas.BURST_PLAN,
    )
    from alertlens.operators import bursts

    augmented = bursts.inject_bursts(enr, plan)
    ids = [r.alert_id for r in augmented.collect()]
    assert len(ids) == 3 + 2 * (3 + 2)
    copies = [i for i in ids if "#" in i]
    assert len(copies) == len(set(copies)) == 10
    summary = {r.source_system: (r.alert_count, r.injected_count) for r in bursts.injection_summary(augmented).collect()}
    assert summary == {"EDR": (12, 10), "SIEM": (1, 0)}
    backtest = {r.burst_id: (r.injected_count, r.detected) for r in bursts.detector_backtest(augmented, plan).collect()}
    assert backtest == {1: (6, False), 2: (4, False), 3: (0, False)}


def test_findings_with_no_winners(spark):
    kpi = spark.createDataFrame([(0, None, None, None)], schemas.KPI_SUMMARY)
    empty_det = spark.createDataFrame([], "alert_date date, source_system string, alert_count bigint, rolling_mean double, z_score double")
    fp = spark.createDataFrame([("EDR", 3, None, 1.0)], "source_system string, total_alerts bigint, false_positive_rate_pct double, avg_triage_minutes double")
    shift = spark.createDataFrame([], "analyst_shift string, alerts_triaged bigint, avg_triage_minutes double, sla_breach_rate_pct double")
    row = scorecard.findings_summary(kpi, empty_det, fp, shift).first()
    assert row.anomaly_count == 0 and row.worst_fp_source is None and row.worst_breach_shift is None
    assert row.total_alerts == 0


def test_lookup_map_and_ordering(spark):
    from alertlens.functions.lookup import with_lookup
    from alertlens.operators import ordering

    df = spark.createDataFrame([("a", 2), ("b", 5), ("c", None), (None, 5)], "k string, v int")
    got = {r.k: r.out for r in with_lookup(df, "k", {"a": 1, "b": 2}, "out").collect()}
    assert got == {"a": 1, "b": 2, "c": None, None: None}
    ranked = [r.k for r in ordering.sort_by_metric(df, "v", ["k"]).collect()]
    assert ranked == ["b", None, "a", "c"]
    stacked = ordering.union_frames([df, df, df])
    assert stacked.count() == 12


def test_enriched_events_are_the_enriched_rows(spark):
    from tests.conftest import data_root

    from alertlens.sources import tables

    root = f"{data_root()}/odd"
    valid = quality.valid_alerts(tables.read_alert_feed(spark, root))
    assets = tables.read_asset_inventory(spark, root)
    roster = tables.read_analyst_roster(spark, root)
    events = enrich.enriched_events(valid, assets, roster)
    plain = enrich.alerts_enriched(valid, assets, roster).select(events.columns)
    assert events.exceptAll(plain).count() == 0
    assert plain.exceptAll(events).count() == 0


def test_latest_state_ties_prefer_greater_text_and_nulls_lowest(spark):
    from alertlens.operators import deliveries

    rows = [
        feed_row(alert_id="x", alert_type=None),
        feed_row(alert_id="x", alert_type="A"),
        feed_row(alert_id="y", status="B", alert_type="Z"),
        feed_row(alert_id="y", status="C", alert_type="A"),
    ]
    got = {r.alert_id: r for r in deliveries.latest_alert_state(spark.createDataFrame(rows, FEED)).collect()}
    assert got["x"].alert_type == "A"
    assert got["y"].alert_type == "Z"


def test_partitioned_store_reports_only_dates_written(spark, tmp_path):
    from alertlens.plans.jobs import write_partitioned_store

    path = str(tmp_path / "store")
    first = [feed_row(alert_id="a", alert_timestamp="2025-09-01 10:00:00"), feed_row(alert_id="b", alert_timestamp="2025-09-02 10:00:00")]
    second = [feed_row(alert_id="c", alert_timestamp="2025-09-02 11:00:00")]
    write_partitioned_store(enriched_rows(spark, first), path)
    back = write_partitioned_store(enriched_rows(spark, second), path)
    assert [r.alert_id for r in back.collect()] == ["c"]
    everything = spark.read.parquet(path)
    assert sorted(r.alert_id for r in everything.collect()) == ["a", "c"]


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    from alertlens.sources import curated

    # Awkward texts made up for the test.
    texts = [
        "",
        "NA",
        'say "hi", then leave',
        "line one\nline two",
        "back\\slash \\\" quote",
        "  padded  ",
        "x" * 600,
        None,
    ]
    rows = [feed_row(alert_id=f"t{i}", alert_type=t) for i, t in enumerate(texts)]
    enr = enriched_rows(spark, rows)
    path = str(tmp_path / "csv")
    curated.write_table(enr, path, "csv")
    back = curated.read_table(spark, path, schemas.ALERTS_ENRICHED, "csv")
    assert sorted(back.collect(), key=repr) == sorted(enr.collect(), key=repr)
