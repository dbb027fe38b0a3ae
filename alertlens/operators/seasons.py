"""Tests on whole series of daily counts: spikes against the weekday pattern, and lasting shifts of level.

A series is one key's counts over a period of days, so each fits a task
however many alerts stand behind it, and different series run side by side.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Days that a level must last to count as one.
SHORTEST_LEVEL = 14
#: What a further level must save, as a multiple of the series' usual change from day to day.
SHIFT_PENALTY = 10.0
#: Turns a median absolute deviation into the standard deviation of normally distributed values.
DEVIATION_SCALE = 1.4826


def upper_tail(t: float, degrees: int) -> float:
    """How likely Student's t exceeds ``t`` (0 or more): the finite series for whole degrees of freedom."""
    angle = math.atan(t / math.sqrt(degrees))
    cos2 = math.cos(angle) ** 2
    odd = degrees % 2
    term = math.cos(angle) if odd else 1.0
    total = 0.0
    for k in range(2 + odd, degrees + 1, 2):
        total += term
        term *= cos2 * (k - 1) / k
    inside = 2 / math.pi * (angle + math.sin(angle) * total) if odd else math.sin(angle) * total
    return (1 - inside) / 2


def exceeded_with(chance: float, degrees: int) -> float:
    """The value that Student's t exceeds with probability ``chance``, below one half."""
    low, high = 0.0, 1.0
    while upper_tail(high, degrees) > chance:
        high *= 2
    while True:
        middle = (low + high) / 2
        if middle in (low, high):
            return middle
        low, high = (middle, high) if upper_tail(middle, degrees) > chance else (low, middle)


def critical_value(days: int, number: int, alpha: float) -> float:
    """What the ``number``-th largest residual of ``days`` must exceed, in deviations."""
    left = days - number + 1
    t = exceeded_with(alpha / left, left - 2)
    return (left - 1) * t / math.sqrt((left - 2 + t * t) * left)


def strongest_residuals(residuals: np.ndarray, rounds: int) -> list[tuple[int, float]]:
    """Place and test statistic of the largest residual, round by round, each time without those before.

    Ends early once the deviation of the rest is 0.
    """
    left, found = np.arange(len(residuals)), []
    for _ in range(rounds):
        rest = residuals[left]
        centre = np.median(rest)
        spread = DEVIATION_SCALE * np.median(np.abs(rest - centre))
        if spread == 0:
            break
        at = int(np.argmax(rest))
        found.append((int(left[at]), float((rest[at] - centre) / spread)))
        left = np.delete(left, at)
    return found


def _each_series(series: DataFrame, keys: Sequence[str], read: Callable[[pd.DataFrame], dict], columns: str) -> DataFrame:
    """Apply ``read`` to every key's days in order of date; rows with a null key are left out."""
    types = ", ".join(f"{key} {series.schema[key].dataType.simpleString()}" for key in keys)

    def one(days: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(read(days.sort_values("alert_date", ignore_index=True)))
        return found.assign(**{key: days[key].iloc[0] for key in keys})

    return series.dropna(subset=list(keys)).groupBy(*keys).applyInPandas(one, f"{types}, {columns}")


def seasonal_spikes(series: DataFrame, keys: Sequence[str] = ("source_system",), rounds: int = 9, alpha: float = 0.05) -> DataFrame:
    """Seasonal-hybrid ESD test for upward spikes of ``alert_count`` in daily series without gaps.

    A day is expected to have the median count of its weekday. The day that
    exceeds its expectation most is taken out and tested, up to ``rounds``
    times; medians and median deviations keep several spikes from hiding each
    other. All days up to the last one above its critical value are spikes.
    Returns the days taken out: keys, ``round, alert_date, alert_count,
    expected_count, test_statistic, critical_value, is_anomaly``. A series of
    which half the days or more are just as expected has no rows, nor do
    series of fewer than three days.
    """

    def read(days: pd.DataFrame) -> dict:
        weekday = pd.to_datetime(days["alert_date"]).dt.weekday
        expected = days["alert_count"].groupby(weekday).transform("median").astype(float)
        tests = strongest_residuals((days["alert_count"] - expected).to_numpy(), min(rounds, len(days) - 2))
        at = [place for place, _ in tests]
        critical = [critical_value(len(days), number, alpha) for number in range(1, len(tests) + 1)]
        above = [number for number, ((_, test), limit) in enumerate(zip(tests, critical), 1) if test > limit]
        numbers = np.arange(1, len(tests) + 1, dtype=np.int32)
        return {
            "round": numbers,
            "alert_date": days["alert_date"].iloc[at].to_numpy(),
            "alert_count": days["alert_count"].iloc[at].to_numpy(),
            "expected_count": expected.iloc[at].to_numpy(),
            "test_statistic": np.array([test for _, test in tests], dtype=float),
            "critical_value": np.array(critical, dtype=float),
            "is_anomaly": numbers <= max(above, default=0),
        }

    columns = "round int, alert_date date, alert_count bigint, expected_count double, test_statistic double, critical_value double, is_anomaly boolean"
    return _each_series(series, keys, read, columns)


def split_levels(counts: np.ndarray, penalty: float, shortest: int = SHORTEST_LEVEL) -> list[int]:
    """Where each level starts in the cheapest split of ``counts`` into levels.

    A level costs the sum of its distances from its median, and ``penalty``.
    Among equal costs the split with fewest levels holds, then the one with
    the earliest starts. A start is given up for good once a split in between
    is cheaper by more than any later day could change.
    """
    days = len(counts)
    best: dict[int, tuple[float, int, tuple[int, ...]]] = {0: (0.0, 0, ())}
    dropped_from: dict[int, int] = {}
    for end in range(min(shortest, days), days + 1):
        options = {}
        for start in best:
            if start and end - start < shortest or end >= dropped_from.get(start, days + 1):
                continue
            own = counts[start:end]
            options[start] = best[start][0] + float(np.abs(own - np.median(own)).sum())
        cheapest = min((cost + penalty, best[start][1] + 1, (*best[start][2], start)) for start, cost in options.items())
        for start, cost in options.items():
            if cost > cheapest[0]:
                dropped_from.setdefault(start, end + shortest)
        best[end] = cheapest
    return list(best[days][2])


def level_shifts(series: DataFrame, keys: Sequence[str] = ("source_system",)) -> DataFrame:
    """Periods over which ``alert_count`` keeps to one level, in daily series without gaps.

    Returns keys, ``segment`` (from 1), ``start_date, end_date`` and ``level``,
    the median count. Levels last 14 days at least, and each must explain 10
    times the median change from one day to the next; a lone spike doesn't.
    A series without a shift has one row.
    """

    def read(days: pd.DataFrame) -> dict:
        counts = days["alert_count"].to_numpy()
        noise = float(np.median(np.abs(np.diff(counts)))) if len(counts) > 1 else 0.0
        starts = split_levels(counts, SHIFT_PENALTY * noise)
        ends = [*starts[1:], len(counts)]
        return {
            "segment": np.arange(1, len(starts) + 1, dtype=np.int32),
            "start_date": days["alert_date"].iloc[starts].to_numpy(),
            "end_date": days["alert_date"].iloc[[end - 1 for end in ends]].to_numpy(),
            "level": [float(np.median(counts[start:end])) for start, end in zip(starts, ends)],
        }

    return _each_series(series, keys, read, "segment int, start_date date, end_date date, level double")
