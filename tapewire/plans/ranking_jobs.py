"""Ranking jobs: parse popularity polls, name stocks, store snapshots, pick watchlists and boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapewire.operators import ranking as rk
from tapewire.operators.report import fetched_for
from tapewire.plans.stored import staged, store_merged_versions, store_partitioned
from tapewire.sources.tables import read_table


def rank_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of every readable popularity poll, one row per (seq, pos)."""
    return rk.rank_feed_parse(read_table(spark, data_dir, "rank_payloads"))


def stock_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each code's latest valid quoted name."""
    return rk.latest_names(rk.valid_quotes(read_table(spark, data_dir, "quote_payloads")))


def stock_names_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each code's latest valid quoted name into the stored name table and return it.

    A code's row changes only for a valid lookup with a greater seq, so a
    re-run over the same input changes nothing.
    """
    return store_merged_versions(spark, stock_names(spark, data_dir), "stock_names", data_dir, rk.merge_names)


def stock_rename_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each code's first valid name and every later change of it."""
    return rk.stock_rename_log(rk.valid_quotes(read_table(spark, data_dir, "quote_payloads")))


def snapshot_rows(spark: SparkSession, data_dir: str, markers=rk.DEFAULT_MARKERS, runs: DataFrame | None = None) -> DataFrame:
    """Named snapshot rows, keeping poll_ts for cut-off tests. With ``runs`` only those of days that these report runs look at."""
    payloads = read_table(spark, data_dir, "rank_payloads")
    entries = rk.rank_feed_parse(payloads if runs is None else fetched_for(payloads, runs))
    return rk.rank_snapshot_rows(entries, stock_names(spark, data_dir), markers)


def rank_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named snapshot rows of every poll."""
    return snapshot_rows(spark, data_dir).select(*rk.SNAPSHOT_COLUMNS)


def rank_snapshots_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ranking job: clean codes, attach names, store one timestamped snapshot per poll by day.

    The snapshot table is partitioned by day; each run replaces the days it
    computed, so an empty poll writes nothing and a re-run changes nothing.
    """
    return store_partitioned(spark, rank_snapshots(spark, data_dir), "rank_snapshots", data_dir, ["day"])


def rank_snapshots_bj_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots with the Beijing marker removed too, so BJ-listed stocks are kept."""
    return snapshot_rows(spark, data_dir, ("SZ", "SH", "BJ")).select(*rk.SNAPSHOT_COLUMNS)


def rank_snapshots_asof_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots named as a live lookup would have named them at poll time."""
    valid = rk.valid_quotes(read_table(spark, data_dir, "quote_payloads"))
    return rk.asof_names(staged(spark, snapshot_rows(spark, data_dir), "asof_rows"), valid).select(*rk.SNAPSHOT_COLUMNS)


def rank_entry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries dropped by code cleaning, with the reason."""
    return rk.rank_entry_rejects(rank_feed_parse(spark, data_dir))


def rank_name_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, listed codes shown as unknown and how often."""
    return rk.rank_name_gaps(snapshot_rows(spark, data_dir))


def watchlist_top_n(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The day's stocks to watch: the first rows of its earliest snapshots."""
    return rk.watchlist_top_n(snapshot_rows(spark, data_dir), n)


def watchlist_latest(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Variant watchlist from each day's latest snapshot."""
    return rk.watchlist_latest(snapshot_rows(spark, data_dir), n)


def watchlist_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each stock made the watchlist, and its best position."""
    return rk.watchlist_frequency(watchlist_top_n(spark, data_dir))


def board_day_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report run, the ranking day its board uses."""
    runs = read_table(spark, data_dir, "report_runs")
    return rk.board_day_fallback(runs, snapshot_rows(spark, data_dir, runs=runs))


def board_top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten-stock board of each report run."""
    runs = read_table(spark, data_dir, "report_runs")
    return rk.board_top_n(runs, snapshot_rows(spark, data_dir, runs=runs), n)


def board_top_n_latest(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Variant board from the latest snapshot before each run's cut-off."""
    runs = read_table(spark, data_dir, "report_runs")
    return rk.board_top_n_latest(runs, snapshot_rows(spark, data_dir, runs=runs), n)


def rank_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed stock's best daily rank next to the day before's, to spot fast climbers."""
    return rk.rank_movers_daily(snapshot_rows(spark, data_dir))
