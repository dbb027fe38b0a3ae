"""From raw CSV exports to catalog tables that analysts query by name.

``publish_catalog`` types, checks and enriches the alerts and puts the curated
tables into a catalog database; ``data_dictionary`` reads back what is there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.operators import enrich, metrics, quality
from alertlens.session import job_folder
from alertlens.sources import curated, tables

DATABASE = "curated"


def _quoted(column: str) -> str:
    return f"`{column.replace('`', '``')}`"


def replace_table(df: DataFrame, database: str, name: str, folder: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh place below ``folder`` and let the catalog's table point there.

    The catalog changes only after all files are written, so a run that stops
    midway leaves the earlier table whole. The earlier files stay on disk for
    whoever still reads them; remove old run folders when no reader is left.
    """
    spark = df.sparkSession
    path = f"{folder}/{name}"
    curated.write_table(curated.clustered_by(df, partition_by) if partition_by else df, path, partition_by=partition_by and [partition_by])
    table = f"{database}.{name}"
    columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)
    parts = f"PARTITIONED BY ({_quoted(partition_by)})" if partition_by else ""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {parts} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {table}")
    return spark.table(table)


def publish_catalog(spark: SparkSession, exports: str, database: str = DATABASE, folder: str | None = None) -> list[str]:
    """Build the curated tables from the CSV exports below ``exports``; returns their names.

    ``exports`` holds ``alert_feed.csv``, ``asset_inventory.csv`` and
    ``analyst_roster.csv``, each one file or a folder of files with a header
    row. Empty fields are nulls, quoted empty ones are empty texts. Every run
    replaces all tables. The enriched alerts are stored by date and read back
    once for the aggregates, so the exports are joined only once.
    """
    folder = folder or job_folder(spark, "catalog")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    feed = tables.read_alert_feed(spark, exports, "csv")
    assets, roster = tables.read_asset_inventory(spark, exports, "csv"), tables.read_analyst_roster(spark, exports, "csv")
    quarantined = quality.quarantined_rows(quality.with_dq_failures(quality.typed_alerts(feed)))
    replace_table(quarantined, database, "quarantined_alerts", folder)
    enriched = enrich.alerts_enriched(quality.valid_alerts(feed), assets, roster, feed)
    stored = replace_table(enriched, database, "alerts_enriched", folder, partition_by="alert_date")
    rollup_path = f"{folder}/_rollup"
    curated.write_table(metrics.scorecard_rollup(stored), rollup_path)
    aggregates = metrics.split_rollup(spark.read.parquet(rollup_path))
    for name, df in aggregates.items():
        replace_table(df, database, name, folder)
    return ["quarantined_alerts", "alerts_enriched", *aggregates]


def data_dictionary(spark: SparkSession, names: list[str], database: str = DATABASE) -> DataFrame:
    """One row per table and column, as the catalog describes them, with row and non-null counts.

    Each table is read once, for all of its columns together.
    """

    def described(name: str) -> DataFrame:
        table = spark.table(f"{database}.{name}")
        counts = table.agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.count(F.col(_quoted(c))) for c in table.columns]).alias("filled"))
        types = {c.name: (c.dataType, c.isPartition) for c in spark.catalog.listColumns(f"{database}.{name}")}
        columns = [
            F.struct(
                F.lit(name.lower()).alias("table_name"),
                F.lit(column.lower()).alias("column_name"),
                F.lit(types[column][0]).alias("data_type"),
                F.lit(types[column][1]).alias("is_partition"),
                F.col("rows").alias("row_count"),
                F.get("filled", F.lit(at)).alias("non_null_count"),
            )
            for at, column in enumerate(table.columns)
        ]
        return counts.select(F.explode(F.array(*columns)).alias("c")).select("c.*")

    return reduce(DataFrame.unionAll, map(described, names))
