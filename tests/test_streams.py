"""Streams over payload files landed in seq order equal the batch jobs, across a restart."""

import datetime
import json
import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapewire.operators import feed_health as fh
from tapewire.operators import keywords as kw
from tapewire.operators import news, ranking as rk
from tapewire.sources.tables import distinct_payloads, read_table
from tapewire.streaming import alert_stream, news_stream, rank_stream
from tests.conftest import scale_dir
from tests.fixtures import local, news_body, payloads


def _land(src_dir, table, dest, parts):
    """Split a landed table into ``parts`` files in seq order; return their paths."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).sort_by("seq")
    n = t.num_rows
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(dest, f"{table}-{i:03d}.parquet")
        pq.write_table(chunk, p)
        paths.append(p)
    return paths


def _copy_in_order(paths, landing, start):
    """Land files with strictly increasing modification times, as a collector writing them one by one would."""
    for i, f in enumerate(paths):
        dst = shutil.copy(f, landing)
        os.utime(dst, (start + i, start + i))


def test_news_monitor_equals_batch_across_restart(spark, scratch_dir):
    src = scale_dir("sf0.01")
    landing, later = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "later")
    os.makedirs(landing)
    os.makedirs(later)
    files = _land(src, "news_payloads", later, 4)
    home = os.path.join(scratch_dir, "home")
    def keywords():
        return read_table(spark, src, "keyword_lines")

    _copy_in_order(files[:1], landing, 1_700_000_000)
    news_stream.run_news_monitor(spark, landing, keywords, home, files_per_trigger=1)
    first = news_stream.stored_hits(spark, home).count()
    _copy_in_order(files[1:], landing, 1_700_000_100)
    news_stream.run_news_monitor(spark, landing, keywords, home, files_per_trigger=1)
    news_stream.run_news_monitor(spark, landing, keywords, home)
    got = news_stream.stored_hits(spark, home)

    landed = distinct_payloads(read_table(spark, src, "news_payloads"))
    on_time = fh.flag_late(landed.select("seq", "fetched_ts")).where("not late").select("seq")
    kept = landed.join(on_time, "seq", "left_semi")
    want = news.news_hit_rows(news.news_dedup_daily(news.news_items(kept)), kw.load_keywords(keywords()))
    cols = ["day", "news_id", "seq", "pos", "datetime", "content", "target"]
    assert 0 < first < got.count()
    assert Counter(tuple(r) for r in got.select(*cols).collect()) == Counter(tuple(r) for r in want.select(*cols).collect())

    # Days are emitted once, when they are final; the last days are still open.
    summary = news_stream.stored_summary(spark, home)
    end = landed.agg(F.max("fetched_ts")).first()[0]
    closed = F.to_timestamp(F.concat(F.date_add("day", 1).cast("string"), F.lit(" 00:00:00+08:00"))) + F.expr("interval 25 hours") <= F.lit(end)
    final = news.keyword_daily_summary(got)
    assert 0 < summary.count() < final.count()
    assert Counter(map(tuple, summary.collect())) == Counter(map(tuple, final.where(closed).collect()))

    # What is seen is kept for days that can still get payloads, in the last two versions of each run.
    assert sorted(os.listdir(os.path.join(home, "seen"))) == ["batch_id=0", "batch_id=2", "batch_id=3"]
    seen = spark.read.parquet(os.path.join(home, "seen", "batch_id=3"))
    assert seen.agg(F.min("day")).first()[0] >= (end - datetime.timedelta(hours=49)).date()


@pytest.mark.parametrize("first", ["news", "rank"])
def test_alerts_are_the_same_whichever_feed_runs_ahead(spark, scratch_dir, first):
    # Made-up payloads of two stocks; the third file of each feed begins with one that is late.
    names = spark.createDataFrame([("600001", "甲乙股份"), ("000002", "丙丁电子")], "code string, name string")
    news_polls = [
        [("03-04 10:00:00", "a", "甲乙股份上涨"), ("03-04 12:00:00", "b", "甲乙股份下跌"), ("03-04 12:00:10", "b", "甲乙股份下跌")],
        [("03-04 13:00:00", "c", "600001与丙丁电子"), ("03-04 15:00:00", "d", "甲乙股份")],
        [("03-03 13:30:00", "late", "甲乙股份"), ("03-07 09:00:00", "e", "丙丁电子"), ("03-07 09:00:10", "a", "甲乙股份上涨")],
    ]
    rank_polls = [
        [("03-04 09:30:00", "SH600001"), ("03-04 09:40:00", "SH600001"), ("03-04 10:59:59", "SH600001")],
        [("03-04 13:00:00", "SH600001"), ("03-04 14:00:00", "SH600001")],
        [("03-03 11:30:00", "SZ000002"), ("03-07 08:30:00", "SZ000002"), ("03-07 09:00:11", "SH600001")],
    ]
    landing, home = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "home")
    files = {}
    for feed, polls in (("news", news_polls), ("rank", rank_polls)):
        seq = 0
        for k, part in enumerate(polls):
            rows = []
            for at, *entry in part:
                seq += 1
                body = news_body([{"id": entry[0], "digest": entry[1]}]) if feed == "news" else json.dumps({"data": [{"sc": entry[0], "rk": 1}]})
                rows.append((seq, local(f"2024-{at}"), None, 200, body))
            files[feed, k] = os.path.join(scratch_dir, f"{feed}_payloads-{k}.parquet")
            pq.write_table(payloads(spark, rows).toArrow(), files[feed, k])
    os.makedirs(landing)
    second = "rank" if first == "news" else "news"
    # Each step restarts the stream; the first feed has all landed before the second has more than a part.
    for step, landed in enumerate([[(first, 0), (first, 1)], [(second, 0), (first, 2)], [(second, 1), (second, 2)], []]):
        _copy_in_order([files[f] for f in landed], landing, 1_700_000_000 + 100 * step)
        alert_stream.run_alerts(spark, landing, names, home, files_per_trigger=1)
    found = sorted((r.news_id, r.day.day, r.code) for r in alert_stream.stored_alerts(spark, home).collect())
    assert found == [("a", 4, "600001"), ("c", 4, "600001"), ("d", 4, "600001"), ("e", 7, "000002")]


def test_ranking_loop_and_names_equal_batch(spark, scratch_dir):
    src = scale_dir("sf0.01")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    files = _land(src, "rank_payloads", landing, 3) + _land(src, "quote_payloads", landing, 3)
    for i, f in enumerate(files):
        os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
    assert len(files) == 6
    def names():
        return rk.latest_names(rk.valid_quotes(read_table(spark, src, "quote_payloads")))

    home = os.path.join(scratch_dir, "rank")
    rank_stream.run_ranking_loop(spark, landing, names, home)
    rank_stream.run_ranking_loop(spark, landing, names, home)
    got = spark.read.parquet(os.path.join(home, "snapshots")).select(*rk.SNAPSHOT_COLUMNS)
    want = rk.rank_snapshot_rows(rk.rank_feed_parse(read_table(spark, src, "rank_payloads")), names()).select(*rk.SNAPSHOT_COLUMNS)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())

    # A copy of an early poll lands again later: nothing is written twice.
    first = pq.read_table(files[0]).slice(0, 1)
    late_copy = os.path.join(landing, "rank_payloads-999.parquet")
    pq.write_table(first, late_copy)
    os.utime(late_copy, (1_700_000_100, 1_700_000_100))
    rank_stream.run_ranking_loop(spark, landing, names, home)
    again = spark.read.parquet(os.path.join(home, "snapshots")).select(*rk.SNAPSHOT_COLUMNS)
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in want.collect())

    nhome = os.path.join(scratch_dir, "names")
    rank_stream.run_name_table(spark, landing, nhome)
    got_names = rank_stream.latest_name_version(spark, os.path.join(nhome, "names"))
    assert Counter(tuple(r) for r in got_names.collect()) == Counter(tuple(r) for r in names().collect())
