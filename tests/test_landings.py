"""Landings as folders of files, repeated exports, and requests that failed before."""

import os

from pyspark.sql import functions as F

from tapewire.operators import report as rp
from tapewire.operators.keywords import first_keyword
from tapewire.plans import export_jobs, legacy_jobs, news_jobs, ranking_jobs
from tapewire.sources.files import legacy_files_from_folder
from tapewire.streaming import news_stream, rank_stream
from tests.conftest import scale_dir


def _landed(spark, folder, share=1.0):
    """The smallest tables as folders of several part files."""
    for name in ("news_payloads", "rank_payloads", "quote_payloads", "keyword_lines", "report_runs", "forum_pages"):
        rows = spark.read.parquet(os.path.join(scale_dir("sf0.001"), f"{name}.parquet"))
        if "seq" in rows.columns:
            rows = rows.orderBy("seq").where(F.col("seq") <= share * rows.agg(F.max("seq")).first()[0]).coalesce(1)
        rows.write.mode("overwrite").option("maxRecordsPerFile", 60).parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_streams_read_tables_that_are_folders(spark, scratch_dir):
    data = _landed(spark, scratch_dir)
    assert news_stream.news_hits_stream(spark, data).count() == news_jobs.news_hits(spark, data).count() > 0
    assert rank_stream.rank_snapshots_stream(spark, data).count() == ranking_jobs.rank_snapshots(spark, data).count() > 0
    assert rank_stream.stock_names_stream(spark, data).count() > 0


def test_exports_follow_new_landings_under_legacy_names(spark, scratch_dir):
    data, out = _landed(spark, os.path.join(scratch_dir, "in"), 0.3), os.path.join(scratch_dir, "bot1_data", "raw_data")
    before = export_jobs.news_hits_csv_export(spark, data, out).count()
    _landed(spark, data)
    lines = export_jobs.news_hits_csv_export(spark, data, out)
    names = {r.file_name for r in lines.select("file_name").distinct().collect()}
    assert lines.count() > before
    written = {n for n in os.listdir(os.path.join(out, "files")) if not n.startswith(".")}
    assert names == written
    old = legacy_files_from_folder(spark, os.path.join(out, "files")).withColumn("path", F.regexp_replace("path", "/files/", "/"))
    assert legacy_jobs.news_import(old).count() == news_jobs.news_hits(spark, data).count()
    nothing = news_jobs.news_hits(spark, data).where("false")
    assert export_jobs._export(spark, export_jobs.news_hits_lines(nothing), "none", data, os.path.join(scratch_dir, "none")).count() == 0


def test_failed_requests_are_asked_again(spark):
    requests = spark.createDataFrame([(str(k), "s", "p") for k in range(20)], "request_id string, system string, prompt string")
    requests = requests.withColumn("report_date", F.lit("2024-03-02").cast("date"))

    def failing(system, prompt):
        raise RuntimeError("x" * 2000)

    failed = rp.analysis_apply(requests, failing)
    assert {len(r.error) for r in failed.collect()} == {2014}
    answers = rp.analysis_apply(requests, lambda s, p: (200, "{}"), failed)
    assert answers.count() == 20 and answers.rdd.getNumPartitions() == 8
    assert rp.analysis_apply(requests, failing, answers).count() == 0


def test_keyword_lists_of_any_length_tag_alike(spark):
    words = ["黄金", "原油"] + [f"词{k}。" for k in range(5000)]
    texts = spark.createDataFrame([("原油与黄金",), ("词7。",), (None,), ("无",)], "t string")
    assert [r[0] for r in texts.select(first_keyword(F.col("t"), words)).collect()] == ["黄金", "词7。", None, None]
    assert [r[0] for r in texts.select(first_keyword(F.col("t"), words[:2])).collect()] == ["黄金", None, None, None]


def test_report_days_are_filtered_before_parsing(spark):
    data = scale_dir("sf0.001")
    runs = spark.read.parquet(os.path.join(data, "report_runs.parquet")).orderBy("report_date").limit(1)
    payloads = rp.fetched_for(spark.read.parquet(os.path.join(data, "news_payloads.parquet")), runs)
    plan = payloads._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(fetched_ts" in plan
    assert payloads.select(F.to_date(F.from_utc_timestamp(F.to_utc_timestamp("fetched_ts", F.current_timezone()), "Asia/Shanghai"))).distinct().count() <= 2
