"""Morning report jobs: line up inputs per report run, ask a model, read its answers, render the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewire.operators import ranking as rk
from tapewire.operators import report as rp
from tapewire.plans import forum_jobs, news_jobs
from tapewire.plans.ranking_jobs import snapshot_rows
from tapewire.plans.stored import store_partitioned
from tapewire.sinks.storage import read_stored, source_tag, storage_root, table_path
from tapewire.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str, keep_all: bool) -> DataFrame:
    runs = read_table(spark, data_dir, "report_runs")
    recent = news_jobs.recent_news(spark, data_dir)
    board = rk.board_top_n(runs, snapshot_rows(spark, data_dir, runs=runs))
    digests = forum_jobs.post_digest(spark, data_dir, runs)
    return rp.report_inputs(runs, recent, board, digests, keep_all=keep_all)


def report_inputs_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """News, board and forum digest per report run, T+1, written to the report inputs table.

    Runs with nothing to analyse are skipped.  The table is partitioned by
    report date; each run replaces the dates it computed.
    """
    inputs = _inputs(spark, data_dir, False).select("run_id", "report_date", "as_of_ts", "news", "board", "digest")
    return store_partitioned(spark, inputs, "report_inputs", data_dir, ["report_date"])


def report_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report run: how much of each input it saw and whether it was ready."""
    runs = read_table(spark, data_dir, "report_runs")
    days = rk.board_day_fallback(runs, snapshot_rows(spark, data_dir, runs=runs)).select("run_id", "board_day")
    return _inputs(spark, data_dir, True).join(days, "run_id", "left").select(
        "run_id",
        "report_date",
        F.size("news").cast("int").alias("news_rows"),
        F.size("board").cast("int").alias("board_rows"),
        "board_day",
        "digest_stocks",
        F.when(F.col("ready"), F.lit("ready")).otherwise(F.lit("skipped")).alias("state"),
    )


def analysis_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One language-model request per ready report run."""
    return rp.analysis_requests(_inputs(spark, data_dir, False))


def analysis_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored model answer read into focus items, summary and verdicts, or marked as an error."""
    return rp.analysis_parse(read_table(spark, data_dir, "model_responses"))


def _latest_parsed(responses: DataFrame) -> DataFrame:
    return rp.analysis_parse(rp.latest_answers(responses))


def stock_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stock verdict of each request's latest answer."""
    return rp.stock_verdicts(_latest_parsed(read_table(spark, data_dir, "model_responses")))


def verdict_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report date, bullish, bearish and neutral verdict counts over the latest answers."""
    return rp.verdict_mix_daily(rp.stock_verdicts(_latest_parsed(read_table(spark, data_dir, "model_responses"))))


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The morning report of every answered request."""
    runs = read_table(spark, data_dir, "report_runs")
    board = rk.board_top_n(runs, snapshot_rows(spark, data_dir, runs=runs))
    return rp.daily_report(_latest_parsed(read_table(spark, data_dir, "model_responses")), runs, board)


def analysis_enrichment(spark: SparkSession, data_dir: str, model_fn=None, store: str | None = None) -> DataFrame:
    """Ask ``model_fn`` every request not yet answered, store the answers, return the latest answer to each of this run's requests.

    The requests are stored first (their pipeline runs once), answers are
    appended to the store before anything reads them, so a re-executed
    task never asks twice for an answer that is used, and a re-run asks
    only the requests not answered yet.
    """
    root = store or table_path(storage_root(spark), "tapewire", "model_answers", source_tag(data_dir))
    requests_path = table_path(root, "requests")
    analysis_requests_batch(spark, data_dir).write.mode("overwrite").parquet(requests_path)
    requests = spark.read.parquet(requests_path)
    answers_path = table_path(root, "answers")
    answered = read_stored(spark, answers_path, rp.RESPONSE_SCHEMA)
    rp.analysis_apply(requests, model_fn, answered).write.mode("append").parquet(answers_path)
    stored = spark.read.schema(rp.RESPONSE_SCHEMA).parquet(answers_path)
    return rp.latest_answers(stored.join(requests.select("request_id"), "request_id", "left_semi"))


def morning_report_job(spark: SparkSession, data_dir: str, model_fn=None, store: str | None = None) -> DataFrame:
    """Whole daily job: inputs per run, model answers (stored), parsed answers, report per request.

    Without a model function every request is answered 'disabled' and its
    report shows no summary.
    """
    answers = analysis_enrichment(spark, data_dir, model_fn, store)
    latest = rp.latest_answers(answers)
    parsed = rp.analysis_parse(latest).join(latest.select("request_id", "error"), "request_id")
    parsed = parsed.withColumn(
        "state", F.when(F.col("error") == "disabled", F.lit("disabled")).otherwise(F.col("state"))
    ).withColumn(
        "market_summary", F.when(F.col("error") == "disabled", F.lit(None)).otherwise(F.col("market_summary"))
    ).drop("error")
    runs = read_table(spark, data_dir, "report_runs")
    board = rk.board_top_n(runs, snapshot_rows(spark, data_dir, runs=runs))
    return rp.daily_report(parsed, runs, board)


def verdict_inputs_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each latest stock verdict with the stock's watchlist position and forum titles of the day before."""
    verdicts = rp.stock_verdicts(_latest_parsed(read_table(spark, data_dir, "model_responses")))
    return rp.verdict_inputs_check(verdicts, forum_jobs.watched(spark, data_dir), forum_jobs.posts_first_n(spark, data_dir))
