import datetime
import json


from tapewire.operators import report as rp
from tapewire.operators import news
from tests.fixtures import local

D = datetime.date(2024, 1, 10)


def _answers(spark, rows):
    return spark.createDataFrame(rows, rp.RESPONSE_SCHEMA)


def _chat(content):
    return json.dumps({"choices": [{"message": {"role": "assistant", "content": content}}]}, ensure_ascii=False)


def test_parse_states(spark):
    # Made-up model answers.
    good = json.dumps({"news_summary": ["a", "b"], "market_summary": "m", "stocks": [{"name": "<b>甲</b>", "code": "600001", "sentiment": "bullish", "tag": "乐观"}]}, ensure_ascii=False)
    rows = [
        ("bare", D, local("2024-01-10 06:01:00"), 200, _chat(good), None),
        ("fenced", D, local("2024-01-10 06:01:00"), 200, _chat("```json\n" + good + "\n```"), None),
        ("prose", D, local("2024-01-10 06:01:00"), 200, _chat("结果如下：" + good), None),
        ("array", D, local("2024-01-10 06:01:00"), 200, _chat("[" + good + "]"), None),
        ("nochoices", D, local("2024-01-10 06:01:00"), 200, json.dumps({"error": {"message": "x"}}), None),
        ("timeout", D, local("2024-01-10 06:01:00"), None, None, "timeout"),
        ("nonstring", D, local("2024-01-10 06:01:00"), 200, json.dumps({"choices": [{"message": {"content": {"a": 1}}}]}), None),
        ("nosummary", D, local("2024-01-10 06:01:00"), 200, _chat('{"stocks": []}'), None),
    ]
    got = {r.request_id: r for r in rp.analysis_parse(_answers(spark, rows)).collect()}
    assert got["bare"].state == "ok" and got["fenced"].state == "ok"
    assert got["bare"].news_summary == ["a", "b"] and got["bare"].stocks[0].reason is None
    for k in ("prose", "array", "nochoices", "timeout", "nonstring"):
        assert (got[k].state, got[k].news_summary, got[k].market_summary, got[k].stocks) == ("error", [], "AI 接口异常", [])
    assert got["nosummary"].state == "ok" and got["nosummary"].market_summary is None and got["nosummary"].news_summary == []


def test_verdicts_latest_answer_and_report(spark):
    first = json.dumps({"news_summary": [], "stocks": [{"name": "旧", "code": "1", "sentiment": "bullish", "tag": "t", "reason": "r"}]}, ensure_ascii=False)
    second = json.dumps({"news_summary": [], "market_summary": None, "stocks": [
        {"name": "<b>甲</b>", "code": "600001", "sentiment": "bullish", "tag": "乐观", "reason": "a&b"},
        {"name": "乙", "code": "600002", "sentiment": "bearish"},
        {"name": "丙", "code": "600003", "sentiment": "Bullish"},
        {"name": "丁", "code": "600004"},
    ]}, ensure_ascii=False)
    rows = [("r1", D, local("2024-01-10 06:01:00"), 200, _chat(first), None),
            ("r1", D, local("2024-01-10 06:05:00"), 200, _chat(second), None)]
    latest = rp.analysis_parse(rp.latest_answers(_answers(spark, rows)))
    v = rp.stock_verdicts(latest).orderBy("pos").collect()
    assert [(r.name, r.sentiment, r.colour) for r in v] == [
        ("<b>甲</b>", "bullish", "red"), ("乙", "bearish", "green"), ("丙", "neutral", "grey"), ("丁", "neutral", "grey")]
    mix = rp.verdict_mix_daily(rp.stock_verdicts(latest)).first()
    assert (mix.requests, mix.stocks, mix.bullish, mix.bearish, mix.neutral) == (1, 4, 1, 1, 2)
    runs = spark.createDataFrame([(7, D, local("2024-01-10 06:00:00")), (8, D, local("2024-01-10 09:00:00"))], "run_id long, report_date date, as_of_ts timestamp")
    board = spark.createDataFrame([(7, D, 1, "600001", "甲", 1.0), (7, D, 2, "600009", "<i>", 2.0)], "run_id long, report_date date, position int, code string, name string, heat double")
    rep = rp.daily_report(latest, runs, board).first()
    assert rep.run_id == 7 and rep.state == "ok"
    assert rep.focus == ["AI 未筛选出重大快讯，或原始数据为空。"] and rep.summary == "暂无"
    assert rep.board == ["1 甲 600001", "2 <i> 600009"]
    assert rep.verdicts[0] == "<b>甲</b> 600001 bullish 乐观 a&b" and rep.verdicts[3] == "丁 600004 neutral  "
    assert "&lt;b&gt;甲&lt;/b&gt;" in rep.body and "a&amp;b" in rep.body and "<b>甲</b>" not in rep.body.replace("<b>1</b>", "")
    assert rep.body.index("焦点快讯") < rep.body.index("人气榜") < rep.body.index("舆情研判")


def test_recent_news_window(spark):
    rows = [(datetime.date(2024, 1, 9), i, 0, local("2024-01-09 12:00:00"), f"d{i}", "k", f"c{i}") for i in range(25)]
    rows += [(D, 100 + i, 0, local(f"2024-01-10 0{i + 1}:00:00"), f"e{i}", "k", f"x{i}") for i in range(5)]
    hits = spark.createDataFrame(rows, "day date, seq long, pos int, poll_ts timestamp, datetime string, target string, content string")
    runs = spark.createDataFrame([(1, D, local("2024-01-10 03:30:00"))], "run_id long, report_date date, as_of_ts timestamp")
    got = news.recent_news(hits, runs, 20).orderBy("position").collect()
    assert [r.seq for r in got] == list(range(8, 25)) + [100, 101, 102]
    assert [r.position for r in got] == list(range(1, 21))


def test_inputs_skip_rule_and_requests(spark):
    runs = spark.createDataFrame([(1, D, local("2024-01-10 06:00:00")), (2, datetime.date(2024, 1, 11), local("2024-01-11 06:00:00")),
                                  (3, datetime.date(2024, 1, 12), local("2024-01-12 06:00:00"))],
                                 "run_id long, report_date date, as_of_ts timestamp")
    recent = spark.createDataFrame([], "run_id long, report_date date, position int, day date, seq long, pos int, datetime string, target string, content string")
    board = spark.createDataFrame([(1, D, 1, "600001", "甲", 1.0)], "run_id long, report_date date, position int, code string, name string, heat double")
    digests = spark.createDataFrame([(datetime.date(2024, 1, 10), 1, 2, "\n=== 甲 ===\na\nb\n"), (datetime.date(2024, 1, 12), 1, 1, "x")], "day date, stocks int, titles int, digest string")
    inputs = rp.report_inputs(runs, recent, board, digests)
    assert [r.run_id for r in inputs.collect()] == [2]
    req = rp.analysis_requests(inputs).first()
    assert "=== 甲 ===" in req.prompt and req.request_id == rp.analysis_requests(inputs).first().request_id
    none_digest = rp.analysis_requests(rp.report_inputs(runs, recent, board, digests, keep_all=True).where("run_id = 1")).first()
    assert "暂无详细评论数据" in none_digest.prompt and '"position":1' in none_digest.prompt


def test_apply_skips_answered_and_marks_failures(spark):
    reqs = spark.createDataFrame([(1, D, "a", "s", "p1"), (2, D, "b", "s", "p2"), (3, D, "c", "s", "boom")], "run_id long, report_date date, request_id string, system string, prompt string")

    def model(system, prompt):
        if prompt == "boom":
            raise RuntimeError("model down")
        return 200, _chat('{"news_summary": ["' + prompt + '"]}')

    answered = spark.createDataFrame([("a", 200), ("b", 500)], "request_id string, status int")
    got = {r.request_id: r for r in rp.analysis_apply(reqs, model, answered).collect()}
    assert set(got) == {"b", "c"}
    assert got["b"].status == 200 and got["c"].status is None and "model down" in got["c"].error
    disabled = rp.analysis_apply(reqs, None).collect()
    assert {r.error for r in disabled} == {"disabled"}


def test_enrichment_store_skips_answered_requests(spark, scratch_dir):
    import os

    from tapewire.plans import report_jobs
    from tests.conftest import scale_dir

    d = scale_dir("sf0.001")

    def model(system, prompt):
        # Made-up answer: one focus item, no verdicts.
        return 200, _chat('{"news_summary": ["焦点"], "market_summary": "平", "stocks": []}')

    store = os.path.join(scratch_dir, "answers")
    first = report_jobs.analysis_enrichment(spark, d, model, store)
    n_requests = report_jobs.analysis_requests_batch(spark, d).select("request_id").distinct().count()
    assert first.count() == n_requests > 0
    again = report_jobs.analysis_enrichment(spark, d, model, store)
    assert again.count() == n_requests
    assert spark.read.parquet(os.path.join(store, "answers")).count() == n_requests

    report = report_jobs.morning_report_job(spark, d, model, store).collect()
    assert len(report) == n_requests and {r.state for r in report} == {"ok"}
    assert all(r.focus == ["焦点"] and r.summary == "平" for r in report)

    disabled = report_jobs.morning_report_job(spark, d, None, os.path.join(scratch_dir, "none")).collect()
    assert {r.state for r in disabled} == {"disabled"} and {r.summary for r in disabled} == {"暂无"}


def test_verdict_inputs_check(spark):
    verdicts = spark.createDataFrame(
        [("r", D, 0, "甲", "600001", "bullish", "red", "t", "x"), ("r", D, 1, "乙", "600002", "neutral", "grey", None, None),
         ("r", D, 2, "丙", None, "neutral", "grey", None, None)],
        "request_id string, report_date date, pos int, name string, code string, sentiment string, colour string, tag string, reason string")
    prev = datetime.date(2024, 1, 9)
    watched = spark.createDataFrame([(prev, "600001", 2, "甲", "sh600001"), (D, "600002", 1, "乙", "sh600002")],
                                    "day date, code string, position int, name string, symbol string")
    posts = spark.createDataFrame([(prev, "600001", "甲", i + 1, i + 1, f"t{i}") for i in range(3)],
                                  "day date, code string, name string, position int, rank int, title string")
    got = {r.pos: (r.position, r.titles, r.watched) for r in rp.verdict_inputs_check(verdicts, watched, posts).collect()}
    assert got == {0: (2, 3, True), 1: (None, 0, False), 2: (None, 0, False)}
