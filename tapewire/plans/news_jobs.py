"""News jobs: parse polls, keep first arrivals per day, tag with keywords, summarise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapewire.operators import keywords as kw
from tapewire.operators import news
from tapewire.operators.report import fetched_for
from tapewire.plans.stored import staged, store_partitioned
from tapewire.sources.tables import read_table


def keyword_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered keyword list: stripped, non-blank lines, priority 1 for the first."""
    return kw.keyword_table(read_table(spark, data_dir, "keyword_lines"))


def news_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed item of every readable news poll, one row per (seq, pos)."""
    return news.news_feed_parse(read_table(spark, data_dir, "news_payloads"))


def news_dedup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of each story per local day, before tagging."""
    return news.news_dedup_daily(news.news_items(read_table(spark, data_dir, "news_payloads"))).select(
        "day", "news_id", "seq", "pos", "poll_ts", "list_id", "showtime", "digest"
    )


def news_hits(spark: SparkSession, data_dir: str, runs: DataFrame | None = None) -> DataFrame:
    """Tagged first arrivals: the stored news hits. With ``runs`` only those of days that these report runs look at."""
    keywords = kw.load_keywords(read_table(spark, data_dir, "keyword_lines"))
    payloads = read_table(spark, data_dir, "news_payloads")
    stories = news.news_dedup_daily(news.news_items(payloads if runs is None else fetched_for(payloads, runs)))
    return news.news_hit_rows(stories, keywords)


def news_hits_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole news job: parse, keep first arrivals per day, tag, store the hits by day.

    The hits table is partitioned by day; each run replaces the days it
    computed, so new days are added and a re-run changes nothing.  Returns
    the hits of this run.
    """
    return store_partitioned(spark, news_hits(spark, data_dir), "news_hits", data_dir, ["day"])


def keyword_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local day and keyword: hits, latest story and rank within the day, stored by day.

    Each day's stored summary is replaced as a whole; days without new hits
    keep their stored rows.
    """
    summary = news.keyword_daily_summary(news_hits(spark, data_dir))
    return store_partitioned(spark, summary, "keyword_summary", data_dir, ["day"])


def news_story_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per story, the days it was counted as a hit."""
    return news.news_story_days(news_hits(spark, data_dir))


def keyword_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyword's daily hits next to the previous day's, over every day of the hits."""
    keywords = kw.keyword_table(read_table(spark, data_dir, "keyword_lines"))
    frequency = staged(spark, news.keyword_frequency(news_hits(spark, data_dir)), "keyword_trend")
    return news.keyword_trend_daily(frequency, keywords)


def recent_news(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The last ``n`` hits before each report run's cut-off, over its day and the day before."""
    runs = read_table(spark, data_dir, "report_runs")
    return news.recent_news(news_hits(spark, data_dir, runs), runs, n)
