"""Physical plans of the core queries stay JVM-side and never funnel rows into one partition."""

import pytest

from tapewire.operators import news, ranking as rk
from tapewire.plans import forum_jobs, news_jobs, ranking_jobs, report_jobs, research_jobs
from tapewire.sources.tables import read_table
from tests.conftest import scale_dir

PYTHON_STAGES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _queries(spark, d):
    payloads = read_table(spark, d, "news_payloads")
    return {
        "news_items": news.news_items(payloads),
        "first_arrivals": news.news_dedup_daily(news.news_items(payloads)),
        "hits": news_jobs.news_hits(spark, d),
        "summary": news.keyword_daily_summary(news_jobs.news_hits(spark, d)),
        "story_days": news_jobs.news_story_days(spark, d),
        "recent_news": news_jobs.recent_news(spark, d),
        "snapshots": ranking_jobs.rank_snapshots(spark, d),
        "watchlist": ranking_jobs.watchlist_top_n(spark, d),
        "board": ranking_jobs.board_top_n(spark, d),
        "asof_names": ranking_jobs.rank_snapshots_asof_names(spark, d),
        "movers": ranking_jobs.rank_movers_daily(spark, d),
        "mentions": forum_jobs.watchlist_news_mentions(spark, d),
        "verdicts": report_jobs.stock_verdicts(spark, d),
        "rename_log": rk.stock_rename_log(rk.valid_quotes(read_table(spark, d, "quote_payloads")), block_width=1 << 40),
    }


def test_core_plans_have_no_python_and_no_single_partition(spark):
    for name, df in _queries(spark, scale_dir("sf0.01")).items():
        plan = _plan(df)
        assert not any(p in plan for p in PYTHON_STAGES), name
        assert "SinglePartition" not in plan, name


@pytest.mark.parametrize("name", ["watchlist", "board", "recent_news"])
def test_top_n_is_limited_before_the_shuffle(spark, name):
    plan = _plan(_queries(spark, scale_dir("sf0.01"))[name])
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_read_only_their_days(spark):
    df = report_jobs._inputs(spark, scale_dir("sf0.01"), False)
    scans = [node for node in df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).split("Scan parquet") if "Location" in node]
    for table in ("forum_pages", "rank_payloads"):
        read = [scan for scan in scans if table in scan]
        assert read and all("GreaterThanOrEqual(fetched_ts" in scan for scan in read)


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_each_payload_is_parsed_once(spark):
    d = scale_dir("sf0.001")
    for df in (news.news_items(read_table(spark, d, "news_payloads")), rk.rank_items(read_table(spark, d, "rank_payloads"))):
        assert _optimized(df).count("parseJson") == 1


def test_factor_panel_computes_snapshots_once(spark, monkeypatch):
    computed, rows = [], rk.rank_snapshot_rows
    monkeypatch.setattr(rk, "rank_snapshot_rows", lambda *args: computed.append(1) or rows(*args))
    assert research_jobs.sentiment_factor_panel(spark, scale_dir("sf0.001")).count() > 0
    assert len(computed) == 1


def test_spells_do_not_parse_the_listings_again(spark):
    assert "parseJson" not in _optimized(research_jobs.hot_stock_spells(spark, scale_dir("sf0.001")))


def test_themes_are_not_searched_again(spark):
    assert "contains(" not in _optimized(research_jobs.theme_stocks_daily(spark, scale_dir("sf0.001"))).lower()
