"""The daily job that works only newly landed payloads into the stored hits, summaries and snapshots.

A ledger keeps how far each feed has been read. A run takes the payloads behind that
mark, adds what they bring, and enters itself in the ledger last. Its results lie in
partitions named after the mark it started from, so a run repeated after a failure
replaces its own partial results, and one without new payloads changes nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewire.functions.timecols import local_day
from tapewire.operators import feed_health as fh
from tapewire.operators import keywords as kw
from tapewire.operators import news
from tapewire.operators import ranking as rk
from tapewire.plans.ranking_jobs import stock_names
from tapewire.plans.stored import job_table, staged
from tapewire.sinks.storage import overwrite_partitions, read_stored, table_path
from tapewire.sources.tables import distinct_payloads, read_table

LEDGER = (
    T.StructType().add("landing_day", "date").add("day", "date").add("payloads", "long").add("added", "long")
    .add("last_seq", "long").add("greatest_micros", "long").add("feed", "string").add("after", "long")
)
SEEN = T.StructType().add("news_id", "string").add("day", "date").add("after", "long")


class CatchUp:
    """Stored results of the job below one folder: ledger, seen, hits, summary and snapshots."""

    def __init__(self, spark: SparkSession, data_dir: str, home: str | None = None):
        self.spark, self.data_dir = spark, data_dir
        self.home = home or job_table(spark, "catch_up", data_dir)

    def path(self, name: str) -> str:
        return table_path(self.home, name)

    def ledger(self) -> DataFrame:
        return read_stored(self.spark, self.path("ledger"), LEDGER) or self.spark.createDataFrame([], LEDGER)

    def run(self, through: datetime.date | None = None) -> None:
        """Work in everything landed since the last run, up to the end of a landing day if one is given."""
        for feed, add in (("news", self._add_news), ("rank", self._add_snapshots)):
            mark = self.ledger().where(F.col("feed") == feed).agg(F.max("last_seq").alias("seq"), F.max("greatest_micros").alias("micros")).first()
            after = -1 if mark["seq"] is None else mark["seq"]
            # The bounds on seq reach the scan, so payloads of earlier runs are not read again.
            waiting = read_table(self.spark, self.data_dir, f"{feed}_payloads").where(F.col("seq") > after)
            landed = staged(self.spark, self._landings(waiting, mark["micros"], through), "landings")
            last = landed.agg(F.max("seq").alias("seq"), F.max("greatest_micros").alias("micros")).first()
            if last["seq"] is None:
                continue
            added = add(waiting.where(F.col("seq") <= last["seq"]), after).join(landed.select("seq", "landing_day"), "seq")
            counts = [landed.groupBy("landing_day", "day").agg(F.count(F.lit(1)).alias("payloads")), added.groupBy("landing_day", "day").agg(F.count(F.lit(1)).alias("added"))]
            entry = counts[0].join(counts[1], ["landing_day", "day"], "left").withColumn("added", F.coalesce("added", F.lit(0)))
            marks = {"last_seq": last["seq"], "greatest_micros": last["micros"], "feed": feed, "after": after}
            entry = entry.withColumns({name: F.lit(value) for name, value in marks.items()})
            overwrite_partitions(entry.select(*LEDGER.fieldNames()), self.path("ledger"), ("feed", "after"))

    def _landings(self, payloads: DataFrame, greatest_micros: int | None, through: datetime.date | None) -> DataFrame:
        """Per payload its day, and its landing day: that of the greatest fetch time up to it in seq order."""
        landed = fh.prior_max_fetched(distinct_payloads(payloads.select("seq", "fetched_ts")))
        greatest = F.greatest(F.unix_micros("fetched_ts"), F.unix_micros("prior_max"), F.lit(greatest_micros).cast("long"))
        landed = landed.select("seq", local_day(F.col("fetched_ts")).alias("day"), greatest.alias("greatest_micros"))
        landed = landed.withColumn("landing_day", local_day(F.timestamp_micros("greatest_micros")))
        return landed if through is None else landed.where(F.col("landing_day") <= F.lit(through))

    def _add_news(self, payloads: DataFrame, after: int) -> DataFrame:
        """Store new stories as seen, their hits, and the summaries of days with new hits; return the hits."""
        stories = staged(self.spark, news.news_dedup_daily(news.news_items(payloads)), "new_stories")
        seen = read_stored(self.spark, self.path("seen"), SEEN)
        if seen is not None:
            days = [r["day"] for r in stories.select("day").distinct().collect()]
            earlier = seen.where(F.col("day").isin(days) & (F.col("after") < after))
            stories = stories.join(earlier, (stories["day"] == earlier["day"]) & stories["news_id"].eqNullSafe(earlier["news_id"]), "left_anti")
        run = F.lit(after).cast("long").alias("after")
        overwrite_partitions(stories.select("news_id", "day", run), self.path("seen"), ("day", "after"))
        keywords = kw.load_keywords(read_table(self.spark, self.data_dir, "keyword_lines"))
        hits = staged(self.spark, news.news_hit_rows(stories, keywords), "new_hits")
        overwrite_partitions(hits.select("*", run), self.path("hits"), ("day", "after"))
        days = [r["day"] for r in hits.select("day").distinct().collect()]
        if days:
            summary = news.keyword_daily_summary(self.spark.read.schema(hits.schema).parquet(self.path("hits")).where(F.col("day").isin(days)))
            overwrite_partitions(summary, self.path("summary"), ("day",))
        return hits

    def _add_snapshots(self, payloads: DataFrame, after: int) -> DataFrame:
        """Store the snapshot rows of new polls, named as known now; return them."""
        names = stock_names(self.spark, self.data_dir)
        rows = staged(self.spark, rk.rank_snapshot_rows(rk.rank_feed_parse(payloads), names).select(*rk.SNAPSHOT_COLUMNS), "new_snapshots")
        overwrite_partitions(rows.withColumn("after", F.lit(after).cast("long")), self.path("snapshots"), ("day", "after"))
        return rows


def daily_catch_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work newly landed news and ranking polls into the stored tables; return what every landing day brought.

    Landing days that were missed are made up for in one run, with the same results as a run for each.
    """
    job = CatchUp(spark, data_dir)
    job.run()
    sums = [F.sum(c).alias(c) for c in ("payloads", "added")]
    return job.ledger().groupBy("feed", "landing_day", "day").agg(*sums)
