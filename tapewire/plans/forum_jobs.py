"""Forum jobs: extract thread titles, attach them to watched stocks, digest them per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapewire.functions.text import UNKNOWN_STOCK
from tapewire.operators import forum as fo
from tapewire.operators import news, ranking as rk
from tapewire.operators.report import fetched_for
from tapewire.plans.ranking_jobs import snapshot_rows
from tapewire.plans.stored import store_partitioned, store_whole
from tapewire.sources.tables import distinct_payloads, read_table


def _pages(spark: SparkSession, data_dir: str, runs: DataFrame | None = None) -> DataFrame:
    pages = read_table(spark, data_dir, "forum_pages")
    return distinct_payloads(pages if runs is None else fetched_for(pages, runs))


def watched(spark: SparkSession, data_dir: str, n: int = 5, runs: DataFrame | None = None, snapshots: DataFrame | None = None) -> DataFrame:
    """The watched stocks, one row per day and code with its lowest position. ``snapshots`` saves computing them again."""
    return rk.watched_stocks(rk.watchlist_top_n(snapshot_rows(spark, data_dir, runs=runs) if snapshots is None else snapshots, n))


def forum_link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread links of every fetched forum page, in page order."""
    return fo.forum_link_extract(_pages(spark, data_dir))


def post_title_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered, stripped titles of each page's first twenty links."""
    return fo.post_title_clean(forum_link_extract(spark, data_dir))


def forum_page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forum pages that gave no titles, with the reason, written to their own table."""
    pages = _pages(spark, data_dir)
    return store_whole(spark, fo.page_quarantine(pages, fo.forum_link_extract(pages)), "forum_page_quarantine", data_dir)


def forum_posts(spark: SparkSession, data_dir: str, runs: DataFrame | None = None, snapshots: DataFrame | None = None) -> DataFrame:
    """Titles of each watched stock's chosen page per day. With ``runs`` only of days that these report runs look at."""
    return posts_of(_pages(spark, data_dir, runs), watched(spark, data_dir, runs=runs, snapshots=snapshots))


def posts_of(pages: DataFrame, watched_stocks: DataFrame) -> DataFrame:
    """Forum posts of the watched stocks from the given pages."""
    carry = ("code", "name")
    links = fo.forum_link_extract(fo.watched_pages(pages, watched_stocks), carry=carry)
    return fo.forum_posts(fo.post_title_clean(links, carry=carry))


def forum_posts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole forum job: titles attached to each day's watched stocks, stored by day and stock.

    Each (day, stock) with new titles replaces its stored posts; other
    stocks keep theirs; a re-run changes nothing.
    """
    return store_partitioned(spark, forum_posts(spark, data_dir), "forum_posts", data_dir, ["day", "code"])


def posts_first_n(spark: SparkSession, data_dir: str, n: int = 10, runs: DataFrame | None = None) -> DataFrame:
    """First ten surviving titles per watched stock and day."""
    return fo.posts_first_n(forum_posts(spark, data_dir, runs), n)


def post_digest(spark: SparkSession, data_dir: str, runs: DataFrame | None = None) -> DataFrame:
    """One text digest of forum titles per day. With ``runs`` only of days that these report runs look at."""
    return fo.post_digest(posts_first_n(spark, data_dir, runs=runs))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, which watched stocks got forum titles."""
    w = watched(spark, data_dir)
    pages = _pages(spark, data_dir)
    return fo.watchlist_coverage(w, pages, posts_of(pages, w))


def watchlist_news_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched stock and day, the day's stories that mention its name."""
    stories = news.news_dedup_daily(news.news_items(read_table(spark, data_dir, "news_payloads")))
    return fo.watchlist_news_mentions(watched(spark, data_dir), stories, UNKNOWN_STOCK)
