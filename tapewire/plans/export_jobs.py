"""Export of stored tables as pipe-separated files in the legacy layout.

Every file starts with a byte-order mark and a header line; fields that
hold '|', a double quote, CR or LF are quoted with inner quotes doubled.
The jobs write the files under their legacy names
and return their lines as (file_name, line_no, line).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewire.functions.numbers import plain_double_text
from tapewire.functions.text import csv_field
from tapewire.functions.timecols import local_datetime_text
from tapewire.operators import news
from tapewire.plans import forum_jobs, news_jobs, ranking_jobs
from tapewire.plans.stored import staged
from tapewire.sinks.storage import source_tag, storage_root, table_path, write_line_files

BOM = "﻿"


def file_lines(rows: DataFrame, file_name: Column, order: list, fields: list, header: str) -> DataFrame:
    """Lines of one file per ``file_name``: the header, then one line per row in ``order``.

    The header is emitted next to each file's first row, so the input is
    read once.
    """
    data = rows.select(
        file_name.alias("file_name"),
        F.concat_ws("|", *[csv_field(c) for c in fields]).alias("line"),
        *order,
    )
    w = Window.partitionBy("file_name").orderBy(*order)
    numbered = data.select("file_name", (F.row_number().over(w) + 1).alias("line_no"), "line")
    body = F.struct(F.col("line_no").cast("int").alias("line_no"), F.col("line").alias("line"))
    head = F.struct(F.lit(1).alias("line_no"), F.lit(BOM + header).alias("line"))
    out = F.when(F.col("line_no") == 2, F.array(head, body)).otherwise(F.array(body))
    return numbered.select("file_name", F.inline(out))


def _export(spark: SparkSession, lines: DataFrame, kind: str, data_dir: str, out_dir: str | None) -> DataFrame:
    """Write the text files under their names below ``<out>/files``; return their lines.

    The lines are computed once: the files and the returned rows both come
    from the stored lines.  Each exported file replaces its earlier version
    as a whole, others stay.  By default the output folder is specific to the
    source folder, so exports of different landings never mix.
    """
    if out_dir is None:
        out_dir = table_path(storage_root(spark), "tapewire", "exports", kind, source_tag(data_dir))
    exported = staged(spark, lines, f"{kind}_lines").select("file_name", "line_no", "line")
    write_line_files(exported, table_path(out_dir, "files"))
    return exported


def news_hits_lines(hits: DataFrame) -> DataFrame:
    """One file per day of hits, lines in (seq, pos) order."""
    name = F.concat(F.date_format("day", "yyyy_MM_dd"), F.lit("_bot1_raw.csv"))
    return file_lines(hits, name, ["seq", "pos"], [F.col("datetime"), F.col("content"), F.col("target")],
                      "datetime|content|target")


def keyword_summary_lines(summary: DataFrame) -> DataFrame:
    """One file per summarised day, lines in rank_in_day order."""
    name = F.concat(F.date_format("day", "yyyy_MM_dd"), F.lit("_bot1_summary.csv"))
    return file_lines(
        summary, name, ["rank_in_day"],
        [F.col("target"), F.col("frequency").cast("string"), F.col("latest_content")],
        "target|frequency|latest_content",
    )


def rank_snapshot_lines(snapshots: DataFrame) -> DataFrame:
    """One file per snapshot day, lines in (seq, pos) order."""
    name = F.concat(F.date_format("day", "yyyy_MM_dd"), F.lit("_bot2_rank.csv"))
    fields = [
        local_datetime_text(F.col("snapshot_ts")),
        F.col("rank").cast("string"),
        F.col("code"),
        F.col("name"),
        plain_double_text(F.col("heat")),
    ]
    return file_lines(snapshots, name, ["seq", "pos"], fields, "datetime|rank|code|name|heat")


def forum_post_lines(posts: DataFrame) -> DataFrame:
    """One file per day and stock, named '<day>/<day>_<name>_<code>.csv', lines in rank order."""
    d = F.date_format("day", "yyyy_MM_dd")
    name = F.concat(d, F.lit("/"), d, F.lit("_"), F.col("name"), F.lit("_"), F.col("code"), F.lit(".csv"))
    return file_lines(posts, name, ["rank"], [F.col("rank").cast("string"), F.col("title")], "rank|title")


def news_hits_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current news hits as one legacy pipe-CSV file per day."""
    return _export(spark, news_hits_lines(news_jobs.news_hits(spark, data_dir)), "news_hits", data_dir, out_dir)


def keyword_summary_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each day's current keyword summary as a legacy pipe-CSV file."""
    summary = news.keyword_daily_summary(news_jobs.news_hits(spark, data_dir))
    return _export(spark, keyword_summary_lines(summary), "keyword_summary", data_dir, out_dir)


def rank_snapshots_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current ranking snapshots as one legacy pipe-CSV file per day."""
    return _export(spark, rank_snapshot_lines(ranking_jobs.rank_snapshots(spark, data_dir)), "rank_snapshots", data_dir, out_dir)


def forum_posts_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current forum posts as one legacy pipe-CSV file per day and stock."""
    return _export(spark, forum_post_lines(forum_jobs.forum_posts(spark, data_dir)), "forum_posts", data_dir, out_dir)
