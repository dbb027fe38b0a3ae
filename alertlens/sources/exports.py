"""Read the detection tools' own exports, which differ in format and columns, as one alert feed."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from alertlens import schemas
from alertlens.operators.ordering import union_frames
from alertlens.sources import curated


class SourceExport(NamedTuple):
    """One tool's export: the source it stands for, where it lies, and ``csv`` or ``json``."""

    source_system: str | None
    path: str
    fmt: str


def read_export(spark: SparkSession, export: SourceExport) -> DataFrame:
    """The rows of one export with the feed's types; other columns are left out.

    CSV files have a header row, whose order holds. JSON files have an object
    per line. Nothing is inferred from the values.
    """
    known = {f.name: f for f in schemas.ALERT_FEED.fields if f.name != "source_system"}
    if export.fmt == "json":
        reader = spark.read.schema(StructType(list(known.values()))).option("mode", "FAILFAST")
        found = reader.option("timestampNTZFormat", curated.READ_TIMESTAMPS).json(export.path)
    else:
        header = spark.read.options(**curated.CSV_READ_OPTIONS).option("multiLine", "true").csv(export.path).columns
        columns = [known.get(name, StructField(name, StringType())) for name in header]
        found = curated.read_csv(spark, export.path, StructType(columns)).select(*[name for name in header if name in known])
    return found.withColumn("source_system", F.lit(export.source_system).cast("string"))


def read_exports(spark: SparkSession, exports: Iterable[SourceExport]) -> DataFrame:
    """All exports as one feed; a column that an export lacks is null in its rows."""
    empty = spark.createDataFrame([], schemas.ALERT_FEED)
    return union_frames([empty, *(read_export(spark, export) for export in exports)])
