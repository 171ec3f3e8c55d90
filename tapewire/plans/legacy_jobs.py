"""Import of old pipe-CSV files: news hits, ranking snapshots and forum titles, and backfills over them.

The files are read from a ``binaryFile``-shaped table (path, modified_ts,
length, content), such as ``spark.read.format("binaryFile")`` returns for
the old landing folders.  Each kind is recognised by its path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewire.functions.codes import symbol_of
from tapewire.functions.timecols import day_from_file_stamp, local_day_at, parse_local_datetime
from tapewire.operators.news import rank_in_day
from tapewire.sources.pipe_csv import file_records, named_fields
from tapewire.sources.tables import read_table

_STAMP = r"([0-9]{4}_[0-9]{2}_[0-9]{2})"
NEWS_PATH = r"/bot1_data/raw_data/" + _STAMP + r"_bot1_raw\.csv\z"
RANK_PATH = r"/bot2_data/raw_data/" + _STAMP + r"_bot2_rank\.csv\z"
POSTS_PATH = r"/bot3_data/" + _STAMP + "/" + _STAMP + r"_(.+)_([0-9]{6})\.csv\z"
#: The day in the name of a file of any kind.
FILE_STAMP = "/" + _STAMP + r"_[^/]*\z"
INTEGER = r"^[+-]?[0-9]+\z"
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _files(files: DataFrame, pattern: str) -> DataFrame:
    return files.where(F.col("path").rlike(pattern))


def posts_files(files: DataFrame) -> DataFrame:
    """The forum title files: their folder and their name must give the same day."""
    return _files(files, POSTS_PATH).where(F.regexp_extract("path", POSTS_PATH, 1) == F.regexp_extract("path", POSTS_PATH, 2))


def _kept(records: DataFrame) -> DataFrame:
    return records.where("kept").drop("kept", "fields")


def news_records(records: DataFrame) -> DataFrame:
    """Records of old news-hit files with their columns, their fields as read, and whether the import keeps them."""
    return named_fields(records, ["datetime", "content", "target"]).select(
        "path",
        day_from_file_stamp(F.regexp_extract("path", NEWS_PATH, 1)).alias("day"),
        "record_no",
        "datetime",
        "content",
        "target",
        "fields",
        F.col("complete").alias("kept"),
    )


def rank_records(records: DataFrame) -> DataFrame:
    """Records of old ranking files, as news_records; a bad time, rank or heat drops a record; codes stay text."""
    heat = F.when(F.col("heat").rlike(NUMBER), F.col("heat").try_cast("double"))
    typed = named_fields(records, ["datetime", "rank", "code", "name", "heat"]).select(
        "path",
        day_from_file_stamp(F.regexp_extract("path", RANK_PATH, 1)).alias("day"),
        "record_no",
        parse_local_datetime(F.col("datetime")).alias("snapshot_ts"),
        F.when(F.col("rank").rlike(INTEGER), F.col("rank").try_cast("int")).alias("rank"),
        "code",
        "name",
        heat.alias("heat"),
        "fields",
        "complete",
    )
    readable = F.col("snapshot_ts").isNotNull() & F.col("rank").isNotNull() & F.col("heat").isNotNull()
    return typed.withColumn("kept", F.col("complete") & readable).drop("complete")


def posts_records(records: DataFrame) -> DataFrame:
    """Records of old per-stock title files, as news_records, with day, name and code from the file name."""
    typed = named_fields(records, ["rank", "title"]).select(
        "path",
        day_from_file_stamp(F.regexp_extract("path", POSTS_PATH, 1)).alias("day"),
        F.regexp_extract("path", POSTS_PATH, 4).alias("code"),
        F.regexp_extract("path", POSTS_PATH, 3).alias("name"),
        "record_no",
        F.when(F.col("rank").rlike(INTEGER), F.col("rank").try_cast("int")).alias("rank"),
        "title",
        "fields",
        "complete",
    )
    readable = F.col("rank").isNotNull() & (F.coalesce("title", F.lit("")) != "")
    return typed.withColumn("kept", F.col("complete") & readable).drop("complete")


def news_import(files: DataFrame) -> DataFrame:
    """Old news-hit files as rows: path, day, record_no, datetime, content, target."""
    return _kept(news_records(file_records(_files(files, NEWS_PATH))))


def rank_import(files: DataFrame) -> DataFrame:
    """Old ranking files as rows: path, day, record_no, snapshot_ts, rank, code, name, heat."""
    return _kept(rank_records(file_records(_files(files, RANK_PATH))))


def posts_import(files: DataFrame) -> DataFrame:
    """Old per-stock title files as rows: path, day, code, name, record_no, rank, title."""
    return _kept(posts_records(file_records(posts_files(files))))


def keyword_summary_from_import(hits: DataFrame) -> DataFrame:
    """Daily keyword summary of imported hits; the latest record by its time, then path, then record_no."""
    after_space = F.when(F.instr(F.col("datetime"), " ") > 0, F.expr("substr(datetime, instr(datetime, ' ') + 1)"))
    event_ts = F.coalesce(parse_local_datetime(after_space), local_day_at(F.col("day"), after_space))
    summary = hits.withColumn("event_ts", event_ts).groupBy("day", "target").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.max_by("content", F.struct("event_ts", "path", "record_no")).alias("latest_content"),
    )
    return rank_in_day(summary).select("day", "target", "frequency", "latest_content", "rank_in_day")


def watchlist_from_import(snapshots: DataFrame, n: int = 5) -> DataFrame:
    """Per old day, the first ``n`` imported ranking records by (snapshot_ts, path, record_no)."""
    w = Window.partitionBy("day").orderBy("snapshot_ts", "path", "record_no")
    return (
        snapshots.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("day", F.col("position").cast("int").alias("position"), "code", "name", symbol_of(F.col("code")).alias("symbol"))
    )


def legacy_news_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old news-hit CSV files imported in file order."""
    return news_import(read_table(spark, data_dir, "legacy_files"))


def legacy_rank_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old ranking CSV files imported with codes kept as text."""
    return rank_import(read_table(spark, data_dir, "legacy_files"))


def legacy_posts_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old forum title CSV files imported with day, name and code from the file name."""
    return posts_import(read_table(spark, data_dir, "legacy_files"))


def legacy_keyword_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily keyword summary backfilled from old news files."""
    return keyword_summary_from_import(legacy_news_import(spark, data_dir))


def legacy_watchlist(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Daily watchlist rebuilt for old days from imported ranking files."""
    return watchlist_from_import(legacy_rank_import(spark, data_dir), n)
