"""Live alerts: news that names a stock which was on the popularity list within the hour before.

News and ranking polls are two feeds that progress on their own, so either side of a match
can come first. Links between new stories and stocks wait for listings, and listings wait
for links, until every payload that could still match them would be late.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewire.functions.timecols import local_day
from tapewire.operators import feed_health as fh
from tapewire.operators import news
from tapewire.operators import ranking as rk
from tapewire.operators.stock_links import stock_news_links
from tapewire.plans.ranking_jobs import stock_names
from tapewire.plans.stored import staged
from tapewire.sources.tables import SCHEMAS
from tapewire.streaming.common import LiveState, on_time, payload_stream, read_batches, run_available, stream_home, write_batch

LISTED_BEFORE_SECONDS = 3600
ALERT_COLUMNS = ["day", "news_id", "seq", "pos", "poll_ts", "code", "name"]
LINK_SCHEMA = (
    T.StructType().add("news_id", "string").add("seq", "long").add("pos", "integer").add("poll_ts", "timestamp").add("code", "string").add("name", "string").add("day", "date")
)
LISTING_SCHEMA = T.StructType().add("code", "string").add("listed_ts", "timestamp")
SEEN_SCHEMA = T.StructType().add("news_id", "string").add("day", "date")
PROGRESS_SCHEMA = T.StructType().add("feed", "string").add("micros", "long")


def listed_before(links: DataFrame, listings: DataFrame, seconds: int = LISTED_BEFORE_SECONDS) -> DataFrame:
    """The links whose stock was listed within the given time up to the story's poll, each once.

    Stretches of that length cut time, and a link looks into its own and the one before, so a
    stock that is always listed meets only a few of its listings.
    """
    stretch = lambda ts: F.floor(F.unix_seconds(ts) / seconds)
    sought = links.withColumn("stretch", F.explode(F.array(stretch("poll_ts"), stretch("poll_ts") - 1)))
    offered = listings.select(F.col("code").alias("listed_code"), "listed_ts", stretch("listed_ts").alias("listed_stretch"))
    age = F.unix_micros("poll_ts") - F.unix_micros("listed_ts")
    match = (F.col("code") == F.col("listed_code")) & (F.col("stretch") == F.col("listed_stretch")) & age.between(0, seconds * 1_000_000)
    return sought.join(offered, match, "left_semi").drop("stretch").dropDuplicates(["seq", "pos", "code"])


class HotStockAlerts:
    """foreachBatch handler over payloads of both feeds, told apart by the column feed."""

    def __init__(self, spark: SparkSession, home: str, names: DataFrame, lateness_seconds: int):
        self.names, self.alerts, self.lateness = names, os.path.join(home, "alerts"), lateness_seconds
        self.progress, self.seen, self.links, self.listings = (
            LiveState(spark, os.path.join(home, name), schema)
            for name, schema in (("progress", PROGRESS_SCHEMA), ("seen", SEEN_SCHEMA), ("links", LINK_SCHEMA), ("listings", LISTING_SCHEMA))
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = {r["feed"]: r["micros"] for r in self.progress.read(batch_id).collect()}
        reached = batch.groupBy("feed").agg(F.max(F.unix_micros("fetched_ts")).alias("micros"))
        both = self.progress.read(batch_id).union(reached).groupBy("feed").agg(F.max("micros").alias("micros"))
        after = {r["feed"]: r["micros"] for r in self.progress.write(both, batch_id).collect()}

        def open_from(feed: str, earlier_seconds: int = 0):
            """The earliest fetch time that a coming payload of the feed can have without being late."""
            return F.timestamp_micros(F.lit(after.get(feed, 0) - (self.lateness + earlier_seconds) * 1_000_000))

        news_payloads, polls = (on_time(batch.where(F.col("feed") == f), before.get(f), self.lateness) for f in ("news", "rank"))
        seen = self.seen.read(batch_id)
        stories = news.news_dedup_daily(news.news_items(news_payloads))
        new = stories.join(seen, (stories["day"] == seen["day"]) & stories["news_id"].eqNullSafe(seen["news_id"]), "left_anti").persist()
        try:
            self.seen.write(seen.union(new.select("news_id", "day")).where(F.col("day") >= local_day(open_from("news"))), batch_id)
            links = self.links.read(batch_id).unionByName(stock_news_links(new, self.names).select(*ALERT_COLUMNS)).persist()
            listed = rk.rank_snapshot_rows(rk.rank_items(polls), self.names).select("code", F.col("poll_ts").alias("listed_ts"))
            listings = self.listings.read(batch_id).union(listed).distinct().persist()
            alerts = listed_before(links, listings).persist()
            try:
                write_batch(alerts.select(*LINK_SCHEMA.fieldNames()), self.alerts, batch_id, ["day"])
                waiting = links.join(alerts.select("seq", "pos", "code"), ["seq", "pos", "code"], "left_anti")
                self.links.write(waiting.where(F.col("poll_ts") >= open_from("rank")), batch_id)
                self.listings.write(listings.where(F.col("listed_ts") >= open_from("news", LISTED_BEFORE_SECONDS)), batch_id)
            finally:
                for df in (links, listings, alerts):
                    df.unpersist()
        finally:
            new.unpersist()


def run_alerts(spark: SparkSession, source_dir: str, names: DataFrame, home: str, lateness_seconds: int = fh.DEFAULT_LATENESS_SECONDS, files_per_trigger: int = 100) -> None:
    """Process every payload file of both feeds landed in ``source_dir`` so far, resuming from ``home``."""
    feeds = [payload_stream(spark, source_dir, f"{f}_payloads", SCHEMAS[f"{f}_payloads"], files_per_trigger).withColumn("feed", F.lit(f)) for f in ("news", "rank")]
    run_available(feeds[0].union(feeds[1]).writeStream.foreachBatch(HotStockAlerts(spark, home, names, lateness_seconds)), os.path.join(home, "checkpoint"))


def stored_alerts(spark: SparkSession, home: str) -> DataFrame:
    return read_batches(spark, os.path.join(home, "alerts"), LINK_SCHEMA).select(*ALERT_COLUMNS)


def hot_stock_news_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new story that names a stock listed as popular within the hour before, reported once."""
    home = stream_home(spark, "hot_stock_alerts", data_dir)
    run_alerts(spark, data_dir, staged(spark, stock_names(spark, data_dir), "alert_names"), home)
    return stored_alerts(spark, home)
