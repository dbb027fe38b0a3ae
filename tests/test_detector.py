"""The rolling z-score detector on small series with known answers."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from alertlens.operators import anomaly

START = dt.date(2025, 1, 1)

# (values oldest first, mean of last row, z of last row, last row flagged)
VECTORS = [
    ([23, 20, 20, 104], None, None, False),
    ([18, 21, 25, 21, 17, 25, 15, 22, 23, 15, 15, 19, 17, 136], 27.786, 3.453, True),
    ([20, 13, 14, 17, 21, 23, 24, 23, 16, 16, 17, 14, 13, 146], 26.929, 3.453, True),
    ([139, 117, 150, 136, 135, 133, 117, 129, 130, 135, 125, 116, 127, 261], 139.286, 3.356, True),
    ([148, 107, 122, 154, 143, 148, 135, 135, 129, 137, 129, 140, 131, 275], 145.214, 3.311, True),
    ([5, 5, 5, 5, 5, 5], 5.0, None, False),
    ([5] * 9 + [500], 54.5, 2.846, False),
    ([5] * 10 + [500], 50.0, 3.015, True),
    ([5] * 12 + [500, 500], 75.714, 2.360, False),
]


def series(spark, values, key="EDR", gaps=()):
    rows = []
    day = START
    for v in values:
        while day in gaps:
            day += dt.timedelta(days=1)
        rows.append((day, key, v))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "alert_date date, source_system string, alert_count bigint")


@pytest.mark.parametrize("values,mean,z,flag", VECTORS)
def test_last_point(spark, values, mean, z, flag):
    scored = anomaly.source_volume_anomalies(series(spark, values)).orderBy("alert_date").collect()
    last = scored[-1]
    assert len(scored) == len(values)
    if mean is None:
        assert last.rolling_mean is None
    else:
        assert last.rolling_mean == pytest.approx(mean, abs=1e-3)
    if z is None:
        assert last.z_score is None
    else:
        assert last.z_score == pytest.approx(z, abs=1e-3)
    assert last.is_anomaly is flag


def test_matches_pandas_rolling(spark):
    values = [3, 9, 4, 4, 12, 30, 7, 7, 8, 1, 0, 55, 6, 6, 6, 2, 19, 4, 4, 4, 90, 3]
    got = anomaly.source_volume_anomalies(series(spark, values)).orderBy("alert_date").toPandas()
    s = pd.Series(values, dtype="float64")
    mean = s.rolling(14, min_periods=5).mean()
    std = s.rolling(14, min_periods=5).std()
    z = (s - mean) / std
    for i in range(len(values)):
        for col, want in (("rolling_mean", mean[i]), ("rolling_std", std[i]), ("z_score", z[i])):
            have = got[col][i]
            if pd.isna(want):
                assert pd.isna(have)
            else:
                assert have == pytest.approx(want, rel=1e-9)
        assert bool(got["is_anomaly"][i]) == bool(z[i] > 3)


def test_missing_day_is_skipped_not_zero(spark):
    values = [10] * 6 + [11, 12]
    gap = START + dt.timedelta(days=3)
    scored = anomaly.source_volume_anomalies(series(spark, values, gaps={gap}))
    assert scored.count() == len(values)
    assert scored.filter(F.col("alert_date") == gap).count() == 0


def test_sources_are_separate_series_and_null_source_is_left_out(spark):
    a = series(spark, [5] * 10 + [500], key="A")
    b = series(spark, [5] * 11, key="B")
    n = series(spark, [5] * 11, key=None)
    scored = anomaly.source_volume_anomalies(a.unionByName(b).unionByName(n))
    flagged = [(r.source_system, r.alert_count) for r in scored.filter("is_anomaly").collect()]
    assert flagged == [("A", 500)]
    assert scored.filter(F.col("source_system").isNull()).count() == 0


def test_prior_baseline_excludes_current_row(spark):
    scored = anomaly.source_volume_anomalies(
        series(spark, [5, 6, 5, 6, 5, 6, 60]), include_current=False
    ).orderBy("alert_date").collect()
    last = scored[-1]
    assert last.rolling_mean == pytest.approx(5.5)
    assert last.is_anomaly


def test_gap_filled_counts_cover_every_day(spark):
    rows = [(START, "EDR"), (START, "EDR"), (START + dt.timedelta(days=3), "EDR"), (START, None)]
    enr = spark.createDataFrame(rows, "alert_date date, source_system string")
    filled = anomaly.gap_filled_counts(enr, ["source_system"], START + dt.timedelta(days=4), 5)
    got = sorted((r.alert_date, r.alert_count) for r in filled.collect())
    assert [c for _, c in got] == [2, 0, 0, 1, 0]


def test_huge_counts_do_not_overflow(spark):
    base = 3_000_000_000
    values = [base + i for i in range(13)] + [base * 2]
    scored = anomaly.source_volume_anomalies(series(spark, values)).orderBy("alert_date").toPandas()
    s = pd.Series([float(v) for v in values])
    mean = s.rolling(14, min_periods=5).mean().iloc[-1]
    std = s.rolling(14, min_periods=5).std().iloc[-1]
    assert scored["rolling_mean"].iloc[-1] == pytest.approx(mean, rel=1e-12)
    assert scored["rolling_std"].iloc[-1] == pytest.approx(std, rel=1e-9)
    assert bool(scored["is_anomaly"].iloc[-1])
