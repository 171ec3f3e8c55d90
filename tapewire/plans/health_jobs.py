"""Feed health jobs: quarantined payloads and daily health counts per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewire.functions.text import UNKNOWN_STOCK
from tapewire.functions.timecols import local_day
from tapewire.operators import feed_health as fh
from tapewire.operators import news, ranking as rk
from tapewire.plans.stored import staged, store_whole
from tapewire.sources.tables import read_table


def news_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every news payload that yields no items, with the reason, written to their own table.

    Payloads are classified where they lie; only the quarantined ones are
    shuffled to collapse landed copies.
    """
    p = read_table(spark, data_dir, "news_payloads")
    bad = news.classify_news_payloads(p).where(F.col("reason").isNotNull())
    result = bad.select("seq", "fetched_ts", "key", "status", "reason", "body").dropDuplicates(["seq"])
    return store_whole(spark, result, "news_payload_quarantine", data_dir)


def rank_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ranking payload that yields no entries, with the reason."""
    p = read_table(spark, data_dir, "rank_payloads")
    bad = rk.classify_rank_payloads(p).where(F.col("reason").isNotNull())
    result = bad.select("seq", "fetched_ts", "status", "reason", "body").dropDuplicates(["seq"])
    return store_whole(spark, result, "rank_payload_quarantine", data_dir)


def quote_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name lookups that gave no usable name, with the reason."""
    p = read_table(spark, data_dir, "quote_payloads")
    bad = rk.quote_checks(p).where(F.col("reason").isNotNull())
    result = bad.select("seq", "fetched_ts", "symbol", "status", "reason").dropDuplicates(["seq"])
    return store_whole(spark, result, "quote_payload_quarantine", data_dir)


def news_feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local day and news list: polls, failures, items, distinct stories and late payloads.

    Each payload is parsed once into a small stored row (reason and listed
    ids); landed copies collapse on those small rows, never on the bodies.
    """
    p = read_table(spark, data_dir, "news_payloads")
    small = (
        news.classify_news_payloads(p)
        .select("seq", "fetched_ts", "key", "reason", "item_ids")
        .dropDuplicates(["seq"])
        .withColumn("day", local_day(F.col("fetched_ts")))
    )
    small = staged(spark, small, "news_health")
    flagged = fh.flag_late(small)
    polls = flagged.groupBy("day", F.col("key").alias("list_id")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("ok_polls"),
        F.count(F.when(F.col("reason").isNotNull() & (F.col("reason") != "empty_list"), 1)).alias("failed_polls"),
        F.sum(F.when(F.col("reason").isNull(), F.size("item_ids")).otherwise(0)).alias("items"),
        F.count(F.when(F.col("late"), 1)).alias("late_payloads"),
    )
    ids = small.where(F.col("reason").isNull()).select("day", F.col("key").alias("list_id"), F.explode("item_ids").alias("news_id"))
    stories = ids.groupBy("day", "list_id").agg(F.countDistinct("news_id").alias("distinct_stories"))
    joined = polls.join(stories, polls["day"].eqNullSafe(stories["day"]) & polls["list_id"].eqNullSafe(stories["list_id"]), "left")
    return joined.select(
        polls["day"],
        polls["list_id"],
        "polls",
        "ok_polls",
        "failed_polls",
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        F.coalesce("distinct_stories", F.lit(0)).alias("distinct_stories"),
        "late_payloads",
    )


def rank_feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local day: ranking polls, failures, entries, kept entries, unknown names, late payloads.

    Each poll is parsed once into a small stored row (reason and listed codes).
    """
    p = read_table(spark, data_dir, "rank_payloads")
    small = rk.classify_rank_payloads(p).select("seq", "fetched_ts", "reason", "entries").dropDuplicates(["seq"])
    small = staged(spark, small, "rank_health")
    flagged = fh.flag_late(small.drop("entries"))
    polls = flagged.groupBy(local_day(F.col("fetched_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(F.col("reason").isNotNull() & (F.col("reason") != "empty_data"), 1)).alias("failed_polls"),
        F.count(F.when(F.col("late"), 1)).alias("late_payloads"),
    )
    entries = rk.listed_entries(small)
    n_entries = entries.groupBy("day").agg(F.count(F.lit(1)).alias("entries"))
    names = rk.latest_names(rk.valid_quotes(read_table(spark, data_dir, "quote_payloads")))
    kept = rk.rank_snapshot_rows(entries, names).groupBy("day").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count(F.when(F.col("name") == UNKNOWN_STOCK, 1)).alias("unknown_names"),
    )
    return (
        polls.join(n_entries, "day", "left")
        .join(kept, "day", "left")
        .select(
            "day",
            "polls",
            "failed_polls",
            F.coalesce("entries", F.lit(0)).alias("entries"),
            F.coalesce("kept", F.lit(0)).alias("kept"),
            F.coalesce("unknown_names", F.lit(0)).alias("unknown_names"),
            "late_payloads",
        )
    )
