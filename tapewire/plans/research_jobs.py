"""Research jobs: which stocks the news names, what themes move, how verdicts turned out, and daily factors per stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapewire.operators import keywords as kw
from tapewire.operators import attention, factors, focus_sources, news, news_checks, outcomes, stock_links
from tapewire.operators import report as rp
from tapewire.operators.keyword_candidates import new_keyword_candidates as rising_terms
from tapewire.operators.title_sentiment import labelled_titles, scored_titles
from tapewire.plans import forum_jobs, news_jobs, ranking_jobs, report_jobs
from tapewire.plans.stored import staged, store_partitioned
from tapewire.sources.tables import read_table


def _stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's first arrivals, stored once, as links and themes read them several times."""
    return staged(spark, news_jobs.news_dedup_daily(spark, data_dir), "stories")


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, ranking_jobs.stock_names(spark, data_dir), "link_names")


def stock_news_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every news story with all the stocks it names, across the whole market."""
    return stock_links.stock_news_links(_stories(spark, data_dir), _names(spark, data_dir))


def theme_stocks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and watched keyword, the stocks named in its news, most named first."""
    stories = _stories(spark, data_dir)
    keywords = kw.load_keywords(read_table(spark, data_dir, "keyword_lines"))
    themed = staged(spark, stock_links.story_themes(stories, keywords), "story_themes")
    return stock_links.theme_stocks_daily(themed, stock_links.stock_news_links(stories, _names(spark, data_dir)))


def keyword_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each line of the keyword list matches and gets, and which earlier keyword takes its stories."""
    return news_checks.keyword_list_audit(news_jobs.news_dedup_daily(spark, data_dir), news_jobs.keyword_list_scan(spark, data_dir))


def new_keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords to add: per day the terms that rose most in the news and that no keyword catches."""
    return rising_terms(_stories(spark, data_dir), kw.load_keywords(read_table(spark, data_dir, "keyword_lines")))


def news_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """News hits whose story was later republished with another text, with the text and keyword it has now.

    Only payloads that hold the latest version of a changed hit are parsed a second time.
    """
    payloads = read_table(spark, data_dir, "news_payloads")
    keywords = kw.load_keywords(read_table(spark, data_dir, "keyword_lines"))
    items = news.news_items(payloads)
    changed = staged(spark, news_checks.changed_hits(news.news_dedup_daily(items), items, keywords), "changed_hits")
    again = payloads.join(changed.select("latest.seq").distinct(), "seq", "left_semi")
    return news_checks.news_corrections(changed, news.news_items(again), keywords)


def verdict_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each judged stock's price moved in the day after the answer, and whether the verdict was right."""
    answers = rp.latest_answers(read_table(spark, data_dir, "model_responses"))
    prices = outcomes.quoted_prices(read_table(spark, data_dir, "quote_payloads"))
    return outcomes.verdict_outcomes(rp.stock_verdicts(rp.analysis_parse(answers)), answers.select("request_id", "answered_ts"), prices)


def sentiment_factor_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day and stock with its news, popularity, forum and verdict factors, stored by day."""
    # The factors and the choice of forum pages both read the snapshots.
    snapshots = staged(spark, ranking_jobs.rank_snapshots(spark, data_dir), "factor_snapshots")
    panel = factors.sentiment_factors(
        links=stock_news_links(spark, data_dir),
        snapshots=snapshots,
        posts=forum_jobs.forum_posts(spark, data_dir, snapshots=snapshots),
        verdicts=report_jobs.stock_verdicts(spark, data_dir),
    )
    return store_partitioned(spark, panel, "sentiment_factors", data_dir, ["day"])


def forum_title_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forum title with a score from bearish to bullish, learned from past verdicts on the same stocks."""
    titles = labelled_titles(forum_jobs.post_title_clean(spark, data_dir), report_jobs.stock_verdicts(spark, data_dir))
    return scored_titles(staged(spark, titles, "labelled_titles")).select("seq", "symbol", "day", "rank", "title", "label", "score")


def factor_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each daily factor ranked the stocks by their next price move, beside the market's own move."""
    prices = staged(spark, outcomes.quoted_prices(read_table(spark, data_dir, "quote_payloads")), "prices")
    return factors.factor_backtest(sentiment_factor_panel(spark, data_dir), prices)


def hot_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spell of a stock on the popularity list, with the news that named it just before and during it."""
    # Spells are looked up by day and then completed, which reads the listings twice.
    listings = staged(spark, ranking_jobs.snapshot_rows(spark, data_dir).select("code", "seq", "poll_ts", "rank"), "spell_listings")
    return attention.hot_stock_spells(listings, stock_news_links(spark, data_dir))


def focus_item_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each focus item of the morning reports with the shown news story that it most likely comes from."""
    answers = rp.analysis_parse(rp.latest_answers(read_table(spark, data_dir, "model_responses")))
    return focus_sources.focus_item_sources(answers, read_table(spark, data_dir, "report_runs"), news_jobs.recent_news(spark, data_dir))
