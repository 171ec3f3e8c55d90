"""Working in payloads day by day gives the tables of the batch jobs, and repeating a run changes nothing."""

import datetime
import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from tapewire.operators import feed_health as fh
from tapewire.plans import news_jobs, ranking_jobs
from tapewire.plans.catch_up import CatchUp, daily_catch_up_job
from tapewire.sources.tables import distinct_payloads, read_table
from tests.conftest import scale_dir


def rows(df):
    return Counter(map(tuple, df.collect()))


def files(home):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{home}/**/*.parquet", recursive=True)}


def test_days_worked_in_one_by_one_equal_the_batch_jobs(spark, scratch_dir):
    src = scale_dir("sf0.001")
    job = CatchUp(spark, src, scratch_dir)
    job.run(datetime.date(2024, 3, 9))
    assert job.ledger().agg(F.max("landing_day")).first()[0] == datetime.date(2024, 3, 9)
    job.run(datetime.date(2024, 3, 10))
    written = files(scratch_dir)
    job.run(datetime.date(2024, 3, 10))
    assert files(scratch_dir) == written
    job.run()

    hits = news_jobs.news_hits(spark, src)
    assert rows(spark.read.parquet(f"{scratch_dir}/hits").select(*hits.columns)) == rows(hits)
    summary = news_jobs.keyword_daily_summary(spark, src)
    assert rows(spark.read.parquet(f"{scratch_dir}/summary").select(*summary.columns)) == rows(summary)
    snapshots = ranking_jobs.rank_snapshots(spark, src)
    assert rows(spark.read.parquet(f"{scratch_dir}/snapshots").select(*snapshots.columns)) == rows(snapshots)

    # One run over all landing days enters the same in the ledger as one run for each.
    whole = daily_catch_up_job(spark, src)
    assert rows(job.ledger().select(*whole.columns)) == rows(whole)
    landed = distinct_payloads(read_table(spark, src, "news_payloads"))
    assert whole.where("feed = 'news'").agg(F.sum("payloads"), F.sum("added")).first() == (landed.count(), hits.count())
    # Landing days by a plain scan in seq order.
    greatest, days = None, Counter()
    for r in fh.prior_max_fetched(landed.select("seq", "fetched_ts")).orderBy("seq").select("fetched_ts").collect():
        greatest = max(greatest or r.fetched_ts, r.fetched_ts)
        days[(greatest + datetime.timedelta(hours=8)).date()] += 1
    assert days == {r.landing_day: r.n for r in whole.where("feed = 'news'").groupBy("landing_day").agg(F.sum("payloads").alias("n")).collect()}
