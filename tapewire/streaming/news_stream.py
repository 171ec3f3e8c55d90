"""Continuous news monitor and daily keyword summary.

Payload files are read in arrival (seq) order.  For each micro-batch:

1. Payloads landed twice collapse to one; a payload fetched more than
   the lateness before the greatest fetch time of any earlier payload is
   late and ignored.  The greatest fetch time so far is kept as state.
2. Items keep their first arrival per (day, story id) within the batch,
   then stories already seen on that day in earlier batches are removed.
3. New keys are stored as seen whether or not they match a keyword, and
   keys of days whose payloads would all be late are dropped; the
   keyword list is re-read, new stories are tagged and the hits are
   appended to the day-partitioned hits table.
4. Days closed by this batch get their keyword summary emitted once from
   the stored hits. A day closes when a payload was fetched so long after
   its local midnight end that every later payload of the day is late, so
   its hits are final.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewire.functions.timecols import LOCAL_OFFSET_SECONDS, local_day
from tapewire.operators import feed_health as fh
from tapewire.operators import keywords as kw
from tapewire.operators import news
from tapewire.sources.tables import SCHEMAS, read_table
from tapewire.streaming.common import LiveState, on_time, payload_stream, read_batch, read_batches, run_available, stream_home, write_batch

#: Files of one micro-batch; within it, payloads count in seq order.
FILES_PER_TRIGGER = 100
HIT_SCHEMA = T.StructType(
    [
        T.StructField("news_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("poll_ts", T.TimestampType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("day", T.DateType()),
    ]
)
SEEN_SCHEMA = T.StructType([T.StructField("news_id", T.StringType()), T.StructField("day", T.DateType())])
PROGRESS_SCHEMA = T.StructType([T.StructField("max_fetched", T.TimestampType())])
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("latest_content", T.StringType()),
        T.StructField("rank_in_day", T.IntegerType()),
        T.StructField("day", T.DateType()),
    ]
)
HIT_COLUMNS = ["day", "news_id", "seq", "pos", "poll_ts", "event_ts", "datetime", "content", "target"]


class NewsMonitor:
    """foreachBatch handler holding the stream's state folder and settings."""

    def __init__(self, spark, home, keyword_source, lateness_seconds):
        self.spark = spark
        self.home = home
        self.keyword_source = keyword_source
        self.lateness = lateness_seconds
        self.seen = LiveState(spark, os.path.join(home, "seen"), SEEN_SCHEMA)

    def path(self, name):
        return os.path.join(self.home, name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        previous = read_batch(spark, self.path("progress"), PROGRESS_SCHEMA, batch_id - 1)
        prev_max, micros = previous.agg(F.max("max_fetched"), F.unix_micros(F.max("max_fetched"))).first()
        kept = on_time(batch, micros, self.lateness).persist()
        try:
            self._process(kept, batch_id, prev_max)
        finally:
            kept.unpersist()

    def _process(self, kept: DataFrame, batch_id: int, prev_max) -> None:
        spark = self.spark
        m = kept.agg(F.max("fetched_ts").alias("m")).first()["m"]
        new_max = max([t for t in (m, prev_max) if t is not None], default=None)
        if new_max is None:
            return
        stories = news.news_dedup_daily(news.news_items(kept))
        seen = self.seen.read(batch_id)
        fresh = stories.join(
            seen,
            (stories["day"] == seen["day"]) & stories["news_id"].eqNullSafe(seen["news_id"]),
            "left_anti",
        ).persist()
        try:
            open_from = local_day(F.lit(new_max) - F.make_dt_interval(secs=F.lit(self.lateness)))
            self.seen.write(seen.union(fresh.select("news_id", "day")).where(F.col("day") >= open_from), batch_id)
            keywords = kw.load_keywords(self.keyword_source())
            hits = news.news_hit_rows(fresh, keywords).persist()
            try:
                write_batch(hits.select(*[f.name for f in HIT_SCHEMA.fields]), self.path("hits"), batch_id, ["day"])
                hit_days = [r["day"] for r in hits.select("day").distinct().collect()]
            finally:
                hits.unpersist()
        finally:
            fresh.unpersist()
        self._emit_closed_days(batch_id, prev_max, new_max, hit_days)
        write_batch(spark.createDataFrame([(new_max,)], PROGRESS_SCHEMA), self.path("progress"), batch_id)

    def _close_seconds(self) -> int:
        """Seconds from a day's UTC midnight to its close: local midnight end plus the lateness."""
        return 86400 - LOCAL_OFFSET_SECONDS + self.lateness

    def _closes_at(self, day: datetime.date) -> datetime.datetime:
        return datetime.datetime(day.year, day.month, day.day, tzinfo=datetime.timezone.utc) + datetime.timedelta(seconds=self._close_seconds())

    def _closing_days(self, prev_max, new_max) -> list:
        """Days whose close time falls in (prev_max, new_max]; none before the first batch.

        On the first batch every day with hits is a candidate anyway.
        Collected timestamps are naive local times, which astimezone reads
        as such.
        """
        if prev_max is None:
            return []
        utc = datetime.timezone.utc
        close = datetime.timedelta(seconds=self._close_seconds())
        lo, hi = prev_max.astimezone(utc), new_max.astimezone(utc)
        epoch = datetime.datetime(1970, 1, 1, tzinfo=utc)
        day = (hi - close - epoch).days
        out = []
        while epoch + datetime.timedelta(days=day) + close > lo:
            out.append(datetime.date(1970, 1, 1) + datetime.timedelta(days=day))
            day -= 1
        return out

    def _emit_closed_days(self, batch_id: int, prev_max, new_max, hit_days: list) -> None:
        """Emit, once, the summary of each closed day this batch can affect.

        Candidates are the days that close within this batch and the days
        that got new hits in it and are closed; most batches have none and
        read nothing here.
        """
        spark = self.spark
        candidates = sorted(d for d in set(hit_days) | set(self._closing_days(prev_max, new_max)) if self._closes_at(d) <= new_max.astimezone(datetime.timezone.utc))
        if not candidates:
            return
        in_play = F.col("day").isin(candidates)
        hits = read_batches(spark, self.path("hits"), HIT_SCHEMA, before=batch_id + 1).where(in_play)
        emitted = read_batches(spark, self.path("summary"), SUMMARY_SCHEMA, before=batch_id).where(in_play)
        summary = news.keyword_daily_summary(hits.join(emitted.select("day").distinct(), "day", "left_anti"))
        write_batch(summary.select(*[f.name for f in SUMMARY_SCHEMA.fields]), self.path("summary"), batch_id, ["day"])


def run_news_monitor(
    spark: SparkSession,
    source_dir: str,
    keyword_source,
    home: str,
    lateness_seconds: int = fh.DEFAULT_LATENESS_SECONDS,
    table: str = "news_payloads",
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> None:
    """Process every news payload file landed in ``source_dir`` so far, resuming from ``home``."""
    handler = NewsMonitor(spark, home, keyword_source, lateness_seconds)
    stream = payload_stream(spark, source_dir, table, SCHEMAS["news_payloads"], files_per_trigger)
    run_available(stream.writeStream.foreachBatch(handler), os.path.join(home, "checkpoint"))


def stored_hits(spark: SparkSession, home: str) -> DataFrame:
    return read_batches(spark, os.path.join(home, "hits"), HIT_SCHEMA).select(*HIT_COLUMNS)


def stored_summary(spark: SparkSession, home: str) -> DataFrame:
    return read_batches(spark, os.path.join(home, "summary"), SUMMARY_SCHEMA).select(
        "day", "target", "frequency", "latest_content", "rank_in_day"
    )


def _run_for(spark: SparkSession, data_dir: str) -> str:
    home = stream_home(spark, "news_monitor", data_dir)
    run_news_monitor(spark, data_dir, lambda: read_table(spark, data_dir, "keyword_lines"), home)
    return home


def news_hits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous news monitor over the landed news payloads; returns the stored hits."""
    return stored_hits(spark, _run_for(spark, data_dir))


def keyword_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily keyword summaries emitted once per closed day by the news monitor."""
    return stored_summary(spark, _run_for(spark, data_dir))
