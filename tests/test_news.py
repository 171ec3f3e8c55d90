import datetime

from pyspark.sql import functions as F

from tapewire.operators import news
from tapewire.operators.keywords import first_keyword, load_keywords
from tests.fixtures import keyword_lines, local, news_body, payloads

D1 = datetime.date(2024, 1, 1)
D2 = datetime.date(2024, 1, 2)


def _fixture_payloads(spark):
    # Made-up news items; one payload per item, no showtime anywhere.
    items = [
        (1, "2024-01-01 09:00:00", "n1", "原油上涨，黄金走强"),
        (2, "2024-01-01 09:00:00", "n2", "天气晴"),
        (3, "2024-01-01 09:00:00", "n3", ""),
        (4, "2024-01-01 09:00:30", "n1", "原油上涨，黄金走强"),
        (5, "2024-01-01 09:00:30", "n2", "原油库存"),
        (6, "2024-01-01 09:00:30", "n3", "原油\r\n减产"),
        (7, "2024-01-01 23:59:40", "n4", "黄金|新高"),
        (8, "2024-01-01 23:59:40", "n5", "黄\r金"),
        (9, "2024-01-02 00:00:10", "n4", "黄金|新高"),
    ]
    rows = [(seq, local(t), "102", 200, news_body([{"id": i, "digest": d}])) for seq, t, i, d in items]
    # Unreadable payloads give no rows.
    rows += [
        (20, local("2024-01-01 10:00:00"), "102", 500, news_body([{"id": "x", "digest": "黄金"}])),
        (21, local("2024-01-01 10:00:00"), "102", 200, "no braces here"),
        (22, local("2024-01-01 10:00:00"), "102", 200, 'var a={"LivesList":[{"id":"y"'),
        (23, local("2024-01-01 10:00:00"), "102", 200, '{"rc":1}'),
        (24, local("2024-01-01 10:00:00"), "102", 200, '{\n"LivesList": [{"id": "z", "digest": "黄金"}]\n}'),
        (25, local("2024-01-01 10:00:00"), "102", 200, "{'LivesList': [{'id': 'q', 'digest': '黄金'}]}"),
    ]
    # A payload landed twice.
    rows.append(rows[0])
    return payloads(spark, rows)


def test_parse_drops_unreadable_and_copies(spark):
    items = news.news_feed_parse(_fixture_payloads(spark))
    assert sorted(r.seq for r in items.collect()) == list(range(1, 10))


def test_quarantine_reasons(spark):
    from tapewire.sources.tables import distinct_payloads

    q = news.classify_news_payloads(distinct_payloads(_fixture_payloads(spark))).where("reason is not null")
    got = {r.seq: r.reason for r in q.collect()}
    assert got == {20: "status", 21: "no_object", 22: "no_object", 23: "no_list", 24: "no_list", 25: "bad_json"}


def test_fixture_summary(spark):
    kws = load_keywords(keyword_lines(spark, ["黄金", "原油"]))
    stories = news.news_dedup_daily(news.news_items(_fixture_payloads(spark)))
    hits = news.news_hit_rows(stories, kws)
    got = {(r.day, r.target): (r.frequency, r.latest_content, r.rank_in_day) for r in news.keyword_daily_summary(hits).collect()}
    assert got == {
        (D1, "黄金"): (2, "黄金|新高", 1),
        (D1, "原油"): (1, "原油 减产", 2),
        (D2, "黄金"): (1, "黄金|新高", 1),
    }
    h = {(r.day, r.news_id): r for r in hits.collect()}
    assert h[(D1, "n4")].datetime == "2024_01_01 23:59:40"
    assert (D1, "n2") not in h and (D1, "n5") not in h


def test_dedup_is_idempotent_and_frequencies_sum(spark):
    stories = news.news_dedup_daily(news.news_items(_fixture_payloads(spark)))
    again = news.news_dedup_daily(stories)
    assert sorted(map(tuple, stories.collect())) == sorted(map(tuple, again.select(*stories.columns).collect()))
    hits = news.news_hit_rows(stories, ["黄金", "原油"])
    per_day = {r.day: r.n for r in hits.groupBy("day").agg(F.count("*").alias("n")).collect()}
    sums = {r.day: r.s for r in news.keyword_daily_summary(hits).groupBy("day").agg(F.sum("frequency").alias("s")).collect()}
    assert per_day == sums


def test_showtime_forms_and_event_time(spark):
    items = [
        {"id": "a", "showtime": "2024-01-01 08:00:00", "digest": "黄金"},
        {"id": "b", "showtime": "07:00:00", "digest": "黄金"},
        {"id": "c", "showtime": "soon", "digest": "黄金"},
        {"id": "d", "showtime": None, "digest": "黄金\n涨"},
    ]
    p = payloads(spark, [(1, local("2024-01-01 09:30:00"), "102", 200, news_body(items))])
    hits = news.news_hit_rows(news.news_dedup_daily(news.news_items(p)), ["黄金"])
    got = {r.news_id: (r.datetime, int(r.event_ts.timestamp()), r.content) for r in hits.collect()}
    poll = int(local("2024-01-01 09:30:00").timestamp())
    assert got["a"] == ("2024_01_01 2024-01-01 08:00:00", int(local("2024-01-01 08:00:00").timestamp()), "黄金")
    assert got["b"] == ("2024_01_01 07:00:00", int(local("2024-01-01 07:00:00").timestamp()), "黄金")
    assert got["c"] == ("2024_01_01 soon", poll, "黄金")
    assert got["d"] == ("2024_01_01 09:30:00", poll, "黄金 涨")


def test_long_keyword_lists_use_the_automaton(spark):
    kws = [f"k{i:04d}" for i in range(400)] + ["黄金", "金"]
    df = spark.createDataFrame([("今日黄金价",), ("k0399 and k0007",), ("无",)], "t string")
    got = [r[0] for r in df.select(first_keyword(F.col("t"), kws)).collect()]
    assert got == ["黄金", "k0007", None]


def test_frequency_and_latest_fold_into_the_summary(spark):
    stories = news.news_dedup_daily(news.news_items(_fixture_payloads(spark)))
    hits = news.news_hit_rows(stories, ["黄金", "原油"])
    joined = news.keyword_frequency(hits).join(news.keyword_latest(hits), ["day", "target"])
    summary = news.keyword_daily_summary(hits).drop("rank_in_day")
    assert sorted(map(tuple, joined.select(*summary.columns).collect())) == sorted(map(tuple, summary.collect()))


def test_object_span_is_that_of_the_pattern(spark):
    # Made-up bodies, some of them broken on purpose.
    bodies = ["", "{", "}", "}{", "{}", "a={b}c}d", "}a{b", "}a{b}", "黄{金}😀}油", "{\n}", "x}\n{y}\n{z}", "{a\r\u2028b}", "no braces", None]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = rows.select("body", news._news_span(F.col("body")).alias("span"), F.regexp_extract("body", news._OBJECT_SPAN, 1).alias("pattern")).collect()
    assert [r.span for r in got] == [r.pattern for r in got]
