"""Streaming jobs: results do not depend on trigger splits, restarts or replays."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from alertlens.plans.ingest import valid_alerts
from alertlens.sources import tables
from alertlens.streaming import refresh, state, windows
from alertlens.streaming.common import EPOCH
from tests.compare import assert_same_rows
from tests.conftest import data_root


def stage_deliveries(folder: str, root: str, parts: int) -> list[str]:
    """Split the feed by batch_id into ``parts`` delivery files, oldest first."""
    source = pq.read_table(f"{root}/alert_feed.parquet")
    schema = source.schema
    feed = source.to_pandas()
    ids = sorted(feed["batch_id"].unique())
    bounds = [ids[len(ids) * i // parts] for i in range(parts)] + [ids[-1] + 1]
    files = []
    for i in range(parts):
        chunk = feed[(feed["batch_id"] >= bounds[i]) & (feed["batch_id"] < bounds[i + 1])]
        path = os.path.join(folder, f"delivery_{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=schema, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(path)
    return files


@pytest.fixture()
def landing(tmp_path):
    root = f"{data_root()}/sf0.001"
    staged = tmp_path / "staged"
    staged.mkdir()
    files = stage_deliveries(str(staged), root, 4)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    return root, files, inbox, tmp_path


def deliver(files, inbox):
    for f in files:
        target = inbox / os.path.basename(f)
        target.write_bytes(open(f, "rb").read())
        stat = os.stat(f)
        os.utime(target, (stat.st_mtime, stat.st_mtime))


def test_daily_refresh_survives_restart(spark, landing):
    root, files, inbox, tmp = landing
    folder = str(tmp / "job")
    deliver(files[:2], inbox)
    refresh.run_daily_refresh(spark, str(inbox), root, folder, score=True, max_files_per_trigger=1)
    deliver(files[2:], inbox)
    job = refresh.run_daily_refresh(spark, str(inbox), root, folder, score=True, max_files_per_trigger=1)
    assert_same_rows(job.daily(), root, refresh.DAILY_REFRESH_STREAM_SQL)
    assert_same_rows(job.scores(), root, refresh.SOURCE_ANOMALIES_STREAM_SQL)
    epochs = spark.read.parquet(f"{folder}/counts/deltas").select(EPOCH).distinct().count()
    assert epochs == 4


def test_daily_refresh_replay_does_not_double_count(spark, landing):
    root, files, inbox, tmp = landing
    folder = str(tmp / "job")
    deliver(files, inbox)
    job = refresh.run_daily_refresh(spark, str(inbox), root, folder, max_files_per_trigger=2)
    # The last micro-batch held the last two files; replay it as a restart would.
    last_epoch = spark.read.parquet(f"{folder}/counts/deltas").agg({EPOCH: "max"}).first()[0]
    job(spark.read.parquet(*files[2:]), last_epoch)
    assert_same_rows(job.daily(), root, refresh.DAILY_REFRESH_STREAM_SQL)


def test_hourly_volume_does_not_depend_on_splits(spark, landing):
    root, files, inbox, tmp = landing
    deliver(files, inbox)
    one_by_one = windows.run_hourly_volume(spark, str(inbox), str(tmp / "a"), max_files_per_trigger=1)
    all_at_once = windows.run_hourly_volume(spark, str(inbox), str(tmp / "b"))
    assert_same_rows(one_by_one.hourly(spark), root, windows.HOURLY_VOLUME_STREAM_SQL)
    assert_same_rows(all_at_once.hourly(spark), root, windows.HOURLY_VOLUME_STREAM_SQL)
    dropped = one_by_one.late_rows(spark).agg({"dropped_rows": "sum"}).first()[0] or 0
    kept = one_by_one.hourly(spark).agg({"alert_count": "sum"}).first()[0]
    assert kept + dropped == valid_alerts(spark, root).count()


def test_hourly_volume_with_a_batch_spread_over_files(spark, landing):
    root, files, inbox, tmp = landing
    feed = pq.read_table(f"{root}/alert_feed.parquet")
    for part in range(3):  # every file holds rows of every batch
        path = inbox / f"delivery_{part}.parquet"
        pq.write_table(feed.take(list(range(part, feed.num_rows, 3))), path)
        os.utime(path, (1_700_000_000 + part, 1_700_000_000 + part))
    job = windows.run_hourly_volume(spark, str(inbox), str(tmp / "spread"), max_files_per_trigger=1)
    assert_same_rows(job.hourly(spark), root, windows.HOURLY_VOLUME_STREAM_SQL)


def test_a_small_batch_writes_only_its_own_alerts(spark, landing):
    root, files, inbox, tmp = landing
    job = state.AlertStateMerge(str(tmp / "state"))
    job(spark.read.parquet(*files), 0)
    few = spark.read.parquet(files[0]).filter("alert_id IS NOT NULL").limit(5)
    job(few, 1)
    written = spark.read.parquet(job.log.deltas_path).filter(f"{EPOCH} = 1")
    assert written.count() <= 5
    assert_same_rows(job.current(spark), root, state.ALERT_STATE_UPSERT_SQL)


def test_alerts_of_a_single_batch_are_reduced_once(spark, landing):
    root, files, inbox, tmp = landing
    job = state.AlertStateMerge(str(tmp / "once"))
    job(spark.read.parquet(*files), 0)
    assert "Exchange" not in job.current(spark)._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(job.current(spark), root, state.ALERT_STATE_UPSERT_SQL)


def test_scores_keep_an_empty_source_text(spark, tmp_path):
    assets = spark.createDataFrame([], "asset_id string, asset_criticality string, business_unit string, region string")
    roster = spark.createDataFrame([], "analyst_id string, shift string")
    row = ("a", "2025-01-01 10:00:00", "", "t", "Low", None, None, "Open", "5", "no", 1, None)
    job = refresh.DailyRefresh(assets, roster, str(tmp_path / "job"), score=True)
    job(spark.createDataFrame([row], state.FEED_DDL), 0)
    assert [r.source_system for r in job.scores().collect()] == [""]


def test_refresh_caches_no_batch(spark, landing, monkeypatch):
    root, files, _, tmp = landing
    job = refresh.DailyRefresh(tables.read_asset_inventory(spark, root), tables.read_analyst_roster(spark, root), str(tmp / "job"))
    plans, write = [], job.log.write

    def noted(counts, epoch):
        plans.append(counts._jdf.queryExecution().toString())
        write(counts, epoch)

    monkeypatch.setattr(job.log, "write", noted)
    job(spark.read.parquet(*files), 0)
    assert len(plans) == 1 and "InMemoryRelation" not in plans[0]
    assert_same_rows(job.daily(), root, refresh.DAILY_REFRESH_STREAM_SQL)


def test_alert_state_merge_restart_and_replay(spark, landing):
    root, files, inbox, tmp = landing
    folder = str(tmp / "state")
    deliver(files[:1], inbox)
    state.run_alert_state_merge(spark, str(inbox), folder, compact_every=2, max_files_per_trigger=1)
    deliver(files[1:], inbox)
    job = state.run_alert_state_merge(spark, str(inbox), folder, compact_every=2, max_files_per_trigger=1)
    assert_same_rows(job.current(spark), root, state.ALERT_STATE_UPSERT_SQL)
    # Replaying the first delivery as a new micro-batch: older deliveries never win.
    job(spark.read.parquet(files[0]), 99)
    assert_same_rows(job.current(spark), root, state.ALERT_STATE_UPSERT_SQL)


def test_compaction_keeps_results_exact(spark, landing):
    root, files, inbox, tmp = landing
    deliver(files, inbox)
    folder = str(tmp / "compacted")
    job = refresh.run_daily_refresh(spark, str(inbox), root, folder, score=True, max_files_per_trigger=1, compact_every=2)
    assert_same_rows(job.daily(), root, refresh.DAILY_REFRESH_STREAM_SQL)
    assert_same_rows(job.scores(), root, refresh.SOURCE_ANOMALIES_STREAM_SQL)
    bases = spark.read.parquet(f"{folder}/counts/base").select("upto").distinct().count()
    assert bases == 2
    # Replaying the last micro-batch after its compaction changes nothing.
    job(spark.read.parquet(files[-1]), 3)
    assert_same_rows(job.daily(), root, refresh.DAILY_REFRESH_STREAM_SQL)
    hourly = windows.HourlyVolume(str(tmp / "hourly"), compact_every=2)
    for epoch, f in enumerate(files):
        hourly(spark.read.parquet(f), epoch)
    assert_same_rows(hourly.hourly(spark), root, windows.HOURLY_VOLUME_STREAM_SQL)


def test_continuous_refresh_picks_up_deliveries_and_stops(spark, landing):
    import threading
    import time

    root, files, inbox, tmp = landing
    folder = str(tmp / "continuous")
    deliver(files, inbox)
    worker = threading.Thread(
        target=refresh.run_daily_refresh,
        args=(spark, str(inbox), root, folder),
        kwargs={"every": "1 second"},
        daemon=True,
    )
    worker.start()
    deadline = time.time() + 120
    while time.time() < deadline and not spark.streams.active:
        time.sleep(0.5)
    query = spark.streams.active[0]
    query.processAllAvailable()
    query.stop()
    worker.join(timeout=60)
    assert not worker.is_alive()
    stored = refresh.DailyRefresh(None, None, folder).daily(spark)
    assert_same_rows(stored, root, refresh.DAILY_REFRESH_STREAM_SQL)
