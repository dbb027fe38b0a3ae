"""Dictionary lookups as map expressions evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_map(key: Column | str, mapping: Mapping) -> Column:
    """The value of ``mapping`` for the exact key; an unknown or null key gives null."""
    literal = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(literal, F.col(key) if isinstance(key, str) else key)


def with_lookup(df: DataFrame, key: str, mapping: Mapping, out: str) -> DataFrame:
    """Add column ``out`` holding ``mapping[key]`` (null when absent)."""
    return df.withColumn(out, lookup_map(key, mapping))
