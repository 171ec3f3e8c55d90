"""Continuous ranking loop and stock-name table.

The ranking stream names each polled list from the stock-name table and
appends its snapshot rows; a poll landed twice is written once (its seq
is checked against the stored rows).  Late polls are kept.  The name
stream merges each batch's valid quote lookups into the stored name
table: a code's row changes only for a valid lookup with a greater seq,
whatever the order in which lookups arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewire.functions.timecols import local_day
from tapewire.operators import ranking as rk
from tapewire.plans.stored import staged
from tapewire.sources.tables import SCHEMAS, read_table
from tapewire.streaming.common import payload_stream, read_batch, read_batches, run_available, stream_home, write_batch

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("heat", T.DoubleType()),
        T.StructField("day", T.DateType()),
    ]
)
NAME_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("name_ts", T.TimestampType()),
    ]
)


class RankingLoop:
    def __init__(self, spark, home, names_source, markers):
        self.spark = spark
        self.home = home
        self.names_source = names_source
        self.markers = markers

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(self.home, "snapshots")
        polls = batch.dropDuplicates(["seq"])
        # A landed copy repeats its poll's fetch time, so it can only meet stored rows of the
        # same day; only those day partitions are read.
        days = [r["day"] for r in polls.select(local_day(F.col("fetched_ts")).alias("day")).distinct().collect()]
        stored = read_batches(self.spark, path, SNAPSHOT_SCHEMA, before=batch_id)
        done = stored.where(F.col("day").isin(days)).select("seq").distinct()
        polls = polls.join(done, "seq", "left_anti")
        rows = rk.rank_snapshot_rows(rk.rank_items(polls), self.names_source(), self.markers)
        write_batch(rows.select(*[f.name for f in SNAPSHOT_SCHEMA.fields]), path, batch_id, ["day"])


class NameTable:
    def __init__(self, spark, home):
        self.spark = spark
        self.home = home

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(self.home, "names")
        stored = read_batch(self.spark, path, NAME_SCHEMA, batch_id - 1)
        updates = rk.latest_names(rk.valid_quotes(batch))
        merged = rk.merge_names(stored, updates)
        write_batch(merged, path, batch_id)


def latest_name_version(spark: SparkSession, path: str) -> DataFrame:
    """The name table as of the last committed batch."""
    last = read_batches(spark, path, NAME_SCHEMA).agg(F.max("batch_id")).first()[0]
    return read_batch(spark, path, NAME_SCHEMA, -1 if last is None else last)


def run_ranking_loop(spark, source_dir, names_source, home, markers=rk.DEFAULT_MARKERS, table="rank_payloads") -> None:
    handler = RankingLoop(spark, home, names_source, markers)
    stream = payload_stream(spark, source_dir, table, SCHEMAS["rank_payloads"])
    run_available(stream.writeStream.foreachBatch(handler), os.path.join(home, "checkpoint"))


def run_name_table(spark, source_dir, home, table="quote_payloads") -> None:
    handler = NameTable(spark, home)
    stream = payload_stream(spark, source_dir, table, SCHEMAS["quote_payloads"])
    run_available(stream.writeStream.foreachBatch(handler), os.path.join(home, "checkpoint"))


def rank_snapshots_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous ranking loop over the landed polls; returns the stored snapshot rows."""
    home = stream_home(spark, "ranking_loop", data_dir)

    names = staged(spark, rk.latest_names(rk.valid_quotes(read_table(spark, data_dir, "quote_payloads"))), "loop_names")
    run_ranking_loop(spark, data_dir, lambda: names, home)
    return read_batches(spark, os.path.join(home, "snapshots"), SNAPSHOT_SCHEMA).select(*rk.SNAPSHOT_COLUMNS)


def stock_names_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-name table maintained from the stream of quote lookups; returns its current state."""
    home = stream_home(spark, "name_table", data_dir)
    run_name_table(spark, data_dir, home)
    return latest_name_version(spark, os.path.join(home, "names"))
