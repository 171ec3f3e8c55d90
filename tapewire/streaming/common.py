"""Shared plumbing of the foreachBatch streams: state folders and batch-scoped writes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewire.operators import feed_health as fh
from tapewire.sinks.storage import _exists, delete_folder, source_tag, storage_root


def stream_home(spark: SparkSession, name: str, source: str, home: str | None = None) -> str:
    """Folder of one stream's checkpoint and state, distinct per source folder."""
    if home is not None:
        return home
    return os.path.join(storage_root(spark), "tapewire", "streams", name, source_tag(source))


def payload_stream(spark: SparkSession, source_dir: str, table: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """Stream of landed payload files ``<table>*.parquet`` in ``source_dir``, oldest first; a match may be a folder of files.

    Files are taken in modification-time order, one per micro-batch, so a
    collector must land them in arrival (seq) order.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(os.path.join(source_dir, f"{table}*.parquet"))
    )


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols=()) -> None:
    """Write one micro-batch's rows to ``path/batch_id=N``, replacing an earlier attempt of the same batch."""
    w = df.write.mode("overwrite")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(os.path.join(path, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of all committed batches (or those before ``before``) of a batch-scoped table."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def read_batch(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows of one committed batch, found without listing the others; none if it wrote nothing."""
    folder = os.path.join(path, f"batch_id={batch_id}")
    return spark.read.schema(schema).parquet(folder) if _exists(spark, folder) else spark.createDataFrame([], schema)


class LiveState:
    """State that every micro-batch writes anew, without what can no longer matter.

    A batch reads the version that the batch before it wrote, also when it is replayed after a
    failure. Older versions written by this run are deleted; a run that ends leaves its last two.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema, self.written = spark, path, schema, set()

    def read(self, batch_id: int) -> DataFrame:
        return read_batch(self.spark, self.path, self.schema, batch_id - 1)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Store the state after this batch, and return it as stored."""
        write_batch(df.select(*self.schema.fieldNames()), self.path, batch_id)
        for old in [b for b in self.written if b < batch_id - 1]:
            delete_folder(self.spark, os.path.join(self.path, f"batch_id={old}"))
            self.written.remove(old)
        self.written.add(batch_id)
        return read_batch(self.spark, self.path, self.schema, batch_id)


def on_time(payloads: DataFrame, greatest_micros: int | None, lateness_seconds: int) -> DataFrame:
    """A micro-batch's payloads, each once, without those that are late.

    greatest_micros is the greatest fetch time of all earlier batches, in microseconds.
    """
    payloads = payloads.dropDuplicates(["seq"])
    flagged = fh.prior_max_fetched(payloads.select("seq", "fetched_ts"))
    latest = F.greatest(F.unix_micros("prior_max"), F.lit(greatest_micros).cast("long"))
    late = F.unix_micros("fetched_ts") + lateness_seconds * 1_000_000 < latest
    return payloads.join(flagged.where(~F.coalesce(late, F.lit(False))).select("seq"), "seq", "left_semi")


def run_available(query_builder, checkpoint: str) -> None:
    """Run a stream over everything landed so far, then stop (a scheduled, restartable run)."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
