"""Whole archives of pipe-separated CSV files: all days published as one folder tree, and such a tree loaded into tables.

Old readers open these files by their exact names, so each is one plain file in the
folder of its kind.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewire.functions.timecols import day_from_file_stamp
from tapewire.operators import news
from tapewire.plans import export_jobs, forum_jobs, legacy_jobs, news_jobs, ranking_jobs
from tapewire.plans.stored import job_table, staged
from tapewire.sinks.storage import overwrite_partitions, qualified, source_tag, storage_root, table_path, write_line_files
from tapewire.sources.files import csv_files_below
from tapewire.sources.pipe_csv import file_records
from tapewire.sources.tables import read_table

NEWS_FOLDER, SUMMARY_FOLDER = "bot1_data/raw_data/", "bot1_data/daily_summary_data/"
RANK_FOLDER, POSTS_FOLDER = "bot2_data/raw_data/", "bot3_data/"


def publish_archive(lines_by_folder: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each folder's files, given as (file_name, line_no, line), below target; list every CSV file found there.

    Returns path relative to target, length in bytes, and records, the lines without the
    header. A file replaces its earlier version as a whole. A file that lay there before and
    isn't among those written is listed with null records.
    """
    parts = [lines.select(F.concat(F.lit(folder), "file_name").alias("file_name"), "line_no", "line") for folder, lines in lines_by_folder.items()]
    lines = reduce(DataFrame.unionByName, parts)
    spark = lines.sparkSession
    # The files and the counts come from the same computed lines.
    lines = staged(spark, lines, "archive_lines")
    write_line_files(lines, target)
    root = qualified(spark, target)
    found = csv_files_below(spark, target).select(F.col("path").substr(F.lit(len(root) + 2), F.length("path")).alias("path"), "length")
    written = lines.groupBy(F.col("file_name").alias("path")).agg((F.count(F.lit(1)) - 1).alias("records"))
    return found.join(written, "path", "left")


def legacy_archive_export_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish hits, summaries, snapshots and forum posts of all days as one tree of CSV files; list the files.

    Without a target the tree lies in the shared storage folder, one for each source folder.
    """
    target = target or table_path(storage_root(spark), "tapewire", "archives", source_tag(data_dir))
    hits = staged(spark, news_jobs.news_hits(spark, data_dir), "archive_hits")
    return publish_archive(
        {
            NEWS_FOLDER: export_jobs.news_hits_lines(hits),
            SUMMARY_FOLDER: export_jobs.keyword_summary_lines(news.keyword_daily_summary(hits)),
            RANK_FOLDER: export_jobs.rank_snapshot_lines(ranking_jobs.rank_snapshots(spark, data_dir)),
            POSTS_FOLDER: export_jobs.forum_post_lines(forum_jobs.forum_posts(spark, data_dir)),
        },
        target,
    )


def _kind(path: Column) -> Column:
    """news, rank, posts or unknown, by the form of the path."""
    same_day = F.regexp_extract(path, legacy_jobs.POSTS_PATH, 1) == F.regexp_extract(path, legacy_jobs.POSTS_PATH, 2)
    return (
        F.when(path.rlike(legacy_jobs.NEWS_PATH), "news")
        .when(path.rlike(legacy_jobs.RANK_PATH), "rank")
        .when(path.rlike(legacy_jobs.POSTS_PATH) & same_day, "posts")
        .otherwise("unknown")
    )


def load_archive(files: DataFrame, home: str) -> DataFrame:
    """Load the files of an archive into tables below home, and account for every file.

    hits, snapshots and posts are laid out by day, and each load replaces the days that it
    holds, so loading an archive again adds nothing. dropped keeps every record that no
    table took, by kind and day, with its path, number and fields. Returns path, kind, day,
    records, and how many of these were kept and dropped.
    """
    spark = files.sparkSession
    known = files.withColumn("kind", _kind(F.col("path")))
    # Files are split into records once, in Python; all else reads the stored records.
    records = staged(spark, file_records(known.where("kind != 'unknown'")), "archive_records").withColumn("kind", _kind(F.col("path")))
    counts, dropped = [], []
    for kind, name, typed in (
        ("news", "hits", legacy_jobs.news_records),
        ("rank", "snapshots", legacy_jobs.rank_records),
        ("posts", "posts", legacy_jobs.posts_records),
    ):
        rows = typed(records.where(F.col("kind") == kind))
        overwrite_partitions(rows.where("kept").drop("kept", "fields"), table_path(home, name))
        counts.append(rows.groupBy("path").agg(F.count(F.lit(1)).alias("records"), F.count_if("kept").alias("kept")))
        dropped.append(rows.where("not kept").select(F.lit(kind).alias("kind"), "day", "path", "record_no", "fields"))
    # Replaced as a whole: a day whose records are all good by now must not keep old ones.
    reduce(DataFrame.unionByName, dropped).write.mode("overwrite").partitionBy("kind", "day").parquet(table_path(home, "dropped"))
    stamp = F.regexp_extract("path", legacy_jobs.FILE_STAMP, 1)
    counted = known.select("path", "kind", F.when(F.col("kind") != "unknown", day_from_file_stamp(stamp)).alias("day")).join(
        reduce(DataFrame.unionByName, counts), "path", "left"
    )
    n, kept = (F.coalesce(c, F.lit(0)).cast("long") for c in ("records", "kept"))
    return counted.select("path", "kind", "day", n.alias("records"), kept.alias("kept"), (n - kept).alias("dropped"))


def legacy_archive_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the old CSV archive into stored hits, snapshots and posts; account for every file and record."""
    return load_archive(read_table(spark, data_dir, "legacy_files"), job_table(spark, "archive", data_dir))
