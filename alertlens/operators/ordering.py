"""Presentation order and stacking of result tables.

Results are unordered sets; these helpers give small output tables the order
a reader expects (by keys, or by a metric with keys breaking ties) and stack
frames of the same shape, such as per-source feeds.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending order on ``keys`` (nulls first, as Spark sorts them)."""
    return df.orderBy(*keys)


def sort_by_metric(
    df: DataFrame, metric: str, keys: Sequence[str] = (), ascending: bool = False
) -> DataFrame:
    """Order by ``metric`` (largest first by default, nulls last), ties by ``keys``."""
    first = F.asc_nulls_last(metric) if ascending else F.desc_nulls_last(metric)
    return df.orderBy(first, *[F.asc_nulls_last(k) for k in keys])


def union_frames(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates; a column that a frame lacks is null in its rows."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
