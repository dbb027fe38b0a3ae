"""Aggregate and window expressions of the scorecard.

Rates and means are rounded half up to one decimal with Spark's ``round``.
Rounded rates cannot be re-averaged, so every rate is computed from its
numerator and denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from alertlens.policy import ANOMALY_MIN_ROWS, ANOMALY_WINDOW_ROWS, ANOMALY_Z_THRESHOLD


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(numerator: Column, denominator: Column, digits: int = 1) -> Column:
    """``100 * numerator / denominator`` rounded half up; null for a zero denominator."""
    return F.round(F.try_divide(F.lit(100.0) * numerator, denominator), digits)


def flag_rate(flag: Column | str) -> Column:
    """Percent of true values among non-null flags, one decimal (an aggregate).

    Null flags leave the denominator; with no non-null flag the rate is null.
    """
    f = _col(flag)
    return pct(F.count_if(f), F.count(f))


def millionths(value: Column | str) -> Column:
    """Sum of the values of zero or more in whole millionths (an aggregate), the same in any row order."""
    return F.sum(F.round(_col(value) * 1_000_000).cast("decimal(38,0)"))


def mean_of_millionths(total: Column, count: Column) -> Column:
    """The mean of ``count`` values that add up to ``total`` millionths, rounded half up to one decimal."""
    total, count = total.cast("decimal(38,0)"), count.cast("decimal(18,0)")
    part, whole = 20 * total + 1_000_000 * count, 2_000_000 * count
    return F.when(count > 0, ((part - part % whole) / whole).cast("double") / 10)


def mean1(value: Column | str) -> Column:
    """Mean of the non-null values rounded half up to one decimal (an aggregate).

    For values of zero or more. They are summed as exact millionths, so the
    order of the rows can't tip a mean that lies halfway.
    """
    return mean_of_millionths(millionths(value), F.count(_col(value)))


def trailing_frame(
    keys: Sequence[str],
    order: str = "alert_date",
    rows: int = ANOMALY_WINDOW_ROWS,
    include_current: bool = True,
) -> WindowSpec:
    """Row frame of ``rows`` rows ending at (or just before) the current row."""
    spec = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    if include_current:
        return spec.rowsBetween(-(rows - 1), Window.currentRow)
    return spec.rowsBetween(-rows, -1)


def rolling_scores(
    value: Column | str,
    frame: WindowSpec,
    min_rows: int = ANOMALY_MIN_ROWS,
    z_threshold: float = ANOMALY_Z_THRESHOLD,
    integral: bool = True,
) -> dict[str, Column]:
    """Rolling mean, sample standard deviation, z-score and spike flag.

    The mean and deviation are null until the frame holds ``min_rows`` values;
    z is null when either is null or the deviation is 0, and a null z is never
    a spike. For integer-valued series (counts) the statistics come from exact
    integer sums, so the result does not depend on summation order or
    overflow however large the counts are.
    """
    v = _col(value)
    n = F.count(v).over(frame)
    enough = n >= min_rows
    if integral:
        # Exact sums in decimal(38,0): squares of daily counts in the billions
        # would overflow a long.
        exact = v.cast("decimal(38,0)")
        s = F.sum(exact).over(frame)
        q = F.sum(exact * exact).over(frame)
        spread = n.cast("decimal(38,0)") * q - s * s
        mean_value = s.cast("double") / n
        std_value = F.sqrt(spread.cast("double") / (n * (n - 1)))
        mean = F.when(enough, mean_value)
        std = F.when(enough, std_value)
        z = F.when(enough & (spread != 0), (v - mean_value) / std_value)
    else:
        mean = F.when(enough, F.avg(v).over(frame))
        std = F.when(enough, F.stddev_samp(v).over(frame))
        z = F.when(enough & (std != 0), (v - mean) / std)
    return {
        "rolling_mean": mean,
        "rolling_std": std,
        "z_score": z,
        "is_anomaly": F.coalesce(z > F.lit(z_threshold), F.lit(False)),
    }
