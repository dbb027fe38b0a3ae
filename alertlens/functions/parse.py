"""Typing of delivered alert text without ever failing on bad text.

Every function returns a Column built from Spark SQL expressions, so typing
stays inside whole-stage code generation. Text that does not parse becomes
null instead of raising, whatever ``spark.sql.ansi.enabled`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertlens.policy import FALSE_TEXTS, TRUE_TEXTS

# Characters treated as surrounding white space.
WHITESPACE = " \t\n\r\f\u000b"

# Accepted event-time layout: date, one space, time, optional fractional seconds.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

# A decimal number, or NaN in any case. Spark's cast also takes words such as
# Infinity and suffixes such as 12d, which aren't numbers in a feed.
NUMBER_PATTERN = r"^(?i:nan)$|^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trimmed(col: Column | str) -> Column:
    """The text without surrounding white space."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def parse_timestamp(col: Column | str) -> Column:
    """Wall-clock timestamp of the form ``yyyy-MM-dd HH:mm:ss[.fraction]``.

    Other layouts and impossible dates or times (month 13, hour 25) give null.
    """
    text = trimmed(col)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_minutes(col: Column | str) -> Column:
    """Decimal minutes; 'NaN' stays NaN and any other non-number gives null."""
    text = trimmed(col)
    number = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) != float("inf"), number)  # too large for a double


def parse_flag(col: Column | str) -> Column:
    """Boolean from the usual spellings of true and false, any case."""
    text = F.lower(trimmed(col))
    return F.when(text.isin(*TRUE_TEXTS), F.lit(True)).when(text.isin(*FALSE_TEXTS), F.lit(False))
