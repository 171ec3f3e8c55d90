"""Exported legacy files read back by the legacy import give back what was exported."""

from collections import Counter

from pyspark.sql import functions as F

from tapewire.plans import export_jobs, legacy_jobs, news_jobs, ranking_jobs
from tests.conftest import scale_dir


def _as_files(lines, folder):
    """Join each file's lines into one whole-file row, as a binary file listing would give it."""
    content = F.concat(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n"), F.lit("\n"))
    return lines.groupBy("file_name").agg(content.alias("text")).select(
        F.concat(F.lit(folder), F.col("file_name")).alias("path"),
        F.current_timestamp().alias("modified_ts"),
        F.length("text").cast("long").alias("length"),
        F.encode("text", "UTF-8").alias("content"),
    )


def test_news_hits_round_trip(spark, scratch_dir):
    d = scale_dir("sf0.01")
    hits = news_jobs.news_hits(spark, d)
    lines = export_jobs.news_hits_csv_export(spark, d, scratch_dir + "/news")
    back = legacy_jobs.news_import(_as_files(lines, "/landing/bot1_data/raw_data/"))
    want = Counter(tuple(r) for r in hits.select("datetime", "content", "target").collect())
    got = Counter(tuple(r) for r in back.select("datetime", "content", "target").collect())
    assert got == want
    written = spark.read.text(scratch_dir + "/news/files").count()
    assert written >= lines.count()


def test_rank_snapshots_round_trip(spark, scratch_dir):
    d = scale_dir("sf0.01")
    snaps = ranking_jobs.rank_snapshots_batch(spark, d).where("rank is not null")
    lines = export_jobs.rank_snapshots_csv_export(spark, d, scratch_dir + "/rank")
    back = legacy_jobs.rank_import(_as_files(lines, "/landing/bot2_data/raw_data/"))
    cols = ["snapshot_ts", "rank", "code", "name", "heat"]
    assert Counter(tuple(r) for r in back.select(*cols).collect()) == Counter(tuple(r) for r in snaps.select(*cols).collect())


def test_forum_posts_round_trip(spark, scratch_dir):
    d = scale_dir("sf0.01")
    posts = legacy_jobs.posts_import  # the importer under test
    lines = export_jobs.forum_posts_csv_export(spark, d, scratch_dir + "/posts")
    back = posts(_as_files(lines, "/landing/bot3_data/"))
    want = Counter(tuple(r) for r in export_jobs.forum_jobs.forum_posts_batch(spark, d).select("day", "code", "name", "rank", "title").collect())
    assert Counter(tuple(r) for r in back.select("day", "code", "name", "rank", "title").collect()) == want
