"""Property tests: random inputs against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import re

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from alertlens.functions import parse
from alertlens.operators import anomaly

SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)
LAYOUT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?")


def expected_timestamp(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not LAYOUT.fullmatch(t):
        return None
    head, _, frac = t.partition(".")
    try:
        value = dt.datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if frac:
        value += dt.timedelta(microseconds=int(frac[:6].ljust(6, "0")))
    return value


def expected_flag(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v").lower()
    if t in ("true", "t", "yes", "y", "1"):
        return True
    if t in ("false", "f", "no", "n", "0"):
        return False
    return None


digits = st.text(alphabet="0123456789", min_size=1, max_size=2)
stamp = st.builds(
    lambda y, mo, d, h, mi, s, frac, pad: f"{pad}{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}{frac}{pad}",
    st.integers(1900, 2100),
    st.integers(0, 13),
    st.integers(0, 32),
    st.integers(0, 25),
    st.integers(0, 61),
    st.integers(0, 61),
    st.sampled_from(["", ".5", ".123456", ".", ".12a"]),
    st.sampled_from(["", " ", "\t"]),
)
texts = st.one_of(stamp, st.text(max_size=25), st.none())
flags = st.one_of(
    st.sampled_from(["True", "false", " YES ", "n", "1", "0", "maybe", "", "T", "tru"]),
    st.text(max_size=5),
    st.none(),
)


@SETTINGS
@given(st.lists(st.tuples(texts, flags), min_size=1, max_size=40))
def test_typing_matches_rule(spark, rows):
    df = spark.createDataFrame(rows, "ts string, flag string")
    got = df.select(
        parse.parse_timestamp("ts").alias("t"), parse.parse_flag("flag").alias("f")
    ).collect()
    for (ts, flag), row in zip(rows, got):
        assert row.t == expected_timestamp(ts), ts
        assert row.f == expected_flag(flag), flag


@SETTINGS
@given(
    st.lists(st.integers(0, 10**6), min_size=1, max_size=40),
    st.lists(st.booleans(), min_size=40, max_size=40),
)
def test_detector_matches_pandas(spark, values, gaps):
    start = dt.date(2025, 1, 1)
    rows, day = [], start
    for v, skip in zip(values, gaps):
        day += dt.timedelta(days=2 if skip else 1)
        rows.append((day, "S", v))
    df = spark.createDataFrame(rows, "alert_date date, source_system string, alert_count bigint")
    got = anomaly.source_volume_anomalies(df).orderBy("alert_date").toPandas()
    s = pd.Series([float(v) for v in values])
    mean = s.rolling(14, min_periods=5).mean()
    std = s.rolling(14, min_periods=5).std()
    for i in range(len(values)):
        if pd.isna(mean[i]):
            assert pd.isna(got["rolling_mean"][i]) and pd.isna(got["z_score"][i])
            assert not got["is_anomaly"][i]
            continue
        assert got["rolling_mean"][i] == pytest.approx(mean[i], rel=1e-12, abs=1e-9)
        assert got["rolling_std"][i] == pytest.approx(std[i], rel=1e-9, abs=1e-6)
        if std[i] == 0 or math.isnan(std[i]):
            assert pd.isna(got["z_score"][i])
        else:
            z = (values[i] - mean[i]) / std[i]
            assert got["z_score"][i] == pytest.approx(z, rel=1e-6, abs=1e-6)
            if abs(z - 3) > 1e-9:
                assert bool(got["is_anomaly"][i]) == (z > 3)
