"""Writers and readers of curated tables: Parquet, or header-bearing CSV.

CSV options are fixed so that a written table reads back unchanged with its
declared schema: RFC-4180 quote doubling, surrounding white space kept, an
explicit timestamp layout with microseconds, empty texts kept apart from
nulls, and no text treated as null except an empty unquoted field (so the
region text 'NA' stays a value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Writing marks an empty text as a quoted empty field, so it stays apart
# from a null (an empty unquoted field). Spark's reader would turn both into
# null, so it reads a quoted empty field as a NUL marker that ``read_table``
# then maps back to "".
EMPTY_MARK = "\u0000"

# A CSV file whose texts may hold line breaks can't be split between tasks, so
# files are kept small enough for one.
CSV_FILE_ROWS = 500_000

CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
# Written fractions have six digits; other tools' exports may have none.
READ_TIMESTAMPS = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": EMPTY_MARK, "timestampNTZFormat": READ_TIMESTAMPS}


def _restore_empty_texts(df: DataFrame) -> DataFrame:
    """Map the empty-text marker of string columns back to ""."""
    return df.withColumns(
        {
            f.name: F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
            for f in df.schema.fields
            if isinstance(f.dataType, StringType)
        }
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None, compression: str | None = None) -> None:
    """Replace the table at ``path``; with ``partition_by``, only the partitions written.

    CSV is plain text unless ``compression`` names a codec such as ``gzip``.
    """
    writer = df.write.format(fmt).mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", CSV_FILE_ROWS)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a curated table with its declared schema (no inference pass)."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
        return _restore_empty_texts(reader.load(path))
    return reader.load(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read delimited text with a header; types are inferred only when no schema is given."""
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return _restore_empty_texts(reader.csv(path))


def clustered_by(df: DataFrame, column: str) -> DataFrame:
    """Bring the rows of each value of ``column`` together before a partitioned write.

    The number of files then follows the data: one for each small value, and
    as many for a large one, such as a burst day, as its size takes. Adaptive
    execution measures the sizes during the shuffle and cuts or joins the
    partitions accordingly (``spark.sql.adaptive.advisoryPartitionSizeInBytes``).
    """
    return df.hint("rebalance", F.col(column))
