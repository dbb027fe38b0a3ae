"""Stream source and run helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens import schemas
from alertlens.sources import curated

EPOCH = "epoch"

#: New files taken into one micro-batch, in bytes; what exceeds it waits for the next.
TRIGGER_BYTES = 64 * 1024**3


def feed_source(root: str) -> str:
    """Stream path of the feed under ``root``: the feed file or a folder of delivery files."""
    return f"{root.rstrip('/')}/alert_feed.parquet*"


def read_feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The alert feed as a stream; new delivery files are picked up in arrival order.

    A micro-batch takes ``max_files_per_trigger`` files, or else files of up to
    ``TRIGGER_BYTES``, so a long backlog is worked off in several steps.
    """
    reader = spark.readStream.schema(schemas.ALERT_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(TRIGGER_BYTES))
    return reader.parquet(path)


def run_stream(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Run ``handle_batch`` on every micro-batch of the stream.

    Without ``every`` the job consumes what is available and stops (a
    scheduled refresh); with an interval such as ``"15 minutes"`` it keeps
    running and picks up new delivery files at that pace. Progress (offsets
    and commits) is kept in ``checkpoint``; rerunning with the same
    checkpoint resumes after the last committed micro-batch.
    """
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    writer.start().awaitTermination()


def write_epoch(df: DataFrame, path: str, epoch: int, partition_by=()) -> None:
    """Write one micro-batch's rows under ``epoch=<id>``, replacing a previous attempt."""
    curated.write_table(
        df.withColumn(EPOCH, F.lit(epoch).cast("long")), path, "parquet", [*partition_by, EPOCH]
    )


def read_stored(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """A stored table, or an empty frame with its schema before anything is stored."""
    try:
        return spark.read.schema(schema_ddl).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema_ddl)


def read_epochs(spark: SparkSession, path: str, schema_ddl: str, before: int | None = None) -> DataFrame:
    """Rows of all stored micro-batches (optionally only those before ``before``)."""
    full = f"{schema_ddl}, {EPOCH} bigint"
    try:
        df = spark.read.schema(full).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        df = spark.createDataFrame([], full)
    return df if before is None else df.filter(F.col(EPOCH) < before)


class DeltaLog:
    """Per-micro-batch partial results with periodic compaction.

    Each micro-batch writes its deltas under ``deltas/epoch=<id>``. Every
    ``compact_every`` micro-batches the deltas up to that id are folded into
    ``base/upto=<id>``. A reader at micro-batch ``n`` takes the newest base
    strictly before ``n`` plus the deltas after that base, so the work per
    micro-batch stays bounded, and a replay of ``n`` never reads a base that
    already contains its own deltas.
    """

    def __init__(self, folder: str, schema_ddl: str, fold, compact_every: int = 50):
        self.folder = folder
        self.schema_ddl = schema_ddl
        self.fold = fold
        self.compact_every = compact_every

    @property
    def deltas_path(self) -> str:
        return f"{self.folder}/deltas"

    @property
    def base_path(self) -> str:
        return f"{self.folder}/base"

    def write(self, df: DataFrame, epoch: int) -> None:
        write_epoch(df, self.deltas_path, epoch)

    def upto(self, spark: SparkSession, epoch: int | None = None) -> DataFrame:
        """All deltas of micro-batches up to ``epoch`` (or ever), folded where compacted."""
        bases = read_stored(spark, self.base_path, f"{self.schema_ddl}, upto bigint")
        deltas = read_epochs(spark, self.deltas_path, self.schema_ddl)
        if epoch is not None:
            bases = bases.filter(F.col("upto") < epoch)
            deltas = deltas.filter(F.col(EPOCH) <= epoch)
        newest = bases.agg(F.max("upto")).first()[0]
        columns = [c.split()[0] for c in self.schema_ddl.split(", ")]
        if newest is None:
            return deltas.select(*columns)
        base = bases.filter(F.col("upto") == newest).select(*columns)
        return base.unionByName(deltas.filter(F.col(EPOCH) > newest).select(*columns))

    def current(self, spark: SparkSession) -> DataFrame:
        """The folded state after all micro-batches."""
        return self.fold(self.upto(spark))

    def parts(self, spark: SparkSession) -> int:
        """How many stored parts make up the state: the newest base and the deltas after it."""
        newest = read_stored(spark, self.base_path, f"{self.schema_ddl}, upto bigint").agg(F.max("upto")).first()[0]
        deltas = read_epochs(spark, self.deltas_path, self.schema_ddl).select(EPOCH).distinct()
        return deltas.count() if newest is None else 1 + deltas.filter(F.col(EPOCH) > newest).count()

    def maybe_compact(self, spark: SparkSession, epoch: int) -> None:
        """Fold everything up to ``epoch`` into a new base every ``compact_every`` batches."""
        if self.compact_every and epoch % self.compact_every == self.compact_every - 1:
            folded = self.fold(self.upto(spark, epoch)).withColumn("upto", F.lit(epoch).cast("long"))
            curated.write_table(folded, self.base_path, "parquet", ["upto"])
