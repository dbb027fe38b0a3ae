"""Lengths of time between wall-clock timestamps, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minutes_after(start: str, end: str) -> Column:
    """Minutes from ``start`` to ``end`` (column names or SQL), fractions kept."""
    return F.expr(f"({end} - {start}) DIV INTERVAL '0.000001' SECOND") / 60_000_000


def triage_length(minutes: Column) -> Column:
    """Triage minutes as an interval of whole seconds, rounded half up.

    Null for over 12,000 years, which timestamps can't be moved by.
    """
    # As a decimal, 17.025 minutes are exactly 1021.5 seconds; as a double they are a little less.
    exact = F.when(minutes < 6e9, minutes).cast("decimal(28,15)")
    return F.make_dt_interval(secs=F.round(exact * 60).cast("decimal(18,6)"))
