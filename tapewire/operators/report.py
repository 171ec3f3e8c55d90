"""Report stage: line up news, board and forum digest per report run, ask a model, read its answer.

The morning report for date D uses the news of D-1 and of D up to the
run's cut-off, the board of D (or D-1), and the forum digest of D-1.  A
caller-supplied function plays the language model; its answers are
parsed into focus items, a market summary and per-stock verdicts, and
rendered as the report.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewire.functions.jsonv import strict_json, variant_kind
from tapewire.functions.text import html_escape, ustrip

NO_DIGEST_TEXT = "暂无详细评论数据"
AI_ERROR_SUMMARY = "AI 接口异常"
NO_FOCUS_LINE = "AI 未筛选出重大快讯，或原始数据为空。"
NO_SUMMARY = "暂无"

STOCK_STRUCT = "struct<name:string,code:string,sentiment:string,tag:string,reason:string>"

SYSTEM_PROMPT = "Reply with one JSON object and nothing around it. Take every statement from the material in the message. Write in Chinese."

#: Filled with the news, the board and the digest.
PROMPT_TEMPLATE = """<news>
%s
</news>
<ranking>
%s
</ranking>
<posts>
%s
</posts>
The reply has these keys:
news_summary - list of five strings: what matters most in <news>
market_summary - string, one paragraph on the mood of the market
stocks - list with an object for each stock in <posts>: name, code, sentiment (bullish, bearish or neutral), tag (a short label), reason"""

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("answered_ts", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


# ---------------------------------------------------------------- inputs


def fetched_for(payloads: DataFrame, runs: DataFrame) -> DataFrame:
    """Payloads fetched from the day before the first report date to the end of the last.

    Reports look no further, and first arrivals are decided within a day.  The
    bounds are constants, so the scan skips files and row groups outside them.
    """
    first, last = runs.agg(F.min("report_date"), F.max("report_date")).first()
    if first is None:
        return payloads.where(F.lit(False))

    def midnight(day: date) -> datetime:
        return datetime(day.year, day.month, day.day, tzinfo=timezone(timedelta(hours=8)))

    return payloads.where((F.col("fetched_ts") >= midnight(first - timedelta(days=1))) & (F.col("fetched_ts") < midnight(last + timedelta(days=1))))


def report_inputs(runs: DataFrame, recent: DataFrame, board: DataFrame, digests: DataFrame, keep_all: bool = False) -> DataFrame:
    """One row per run: its recent news and board as ordered arrays and the forum digest of the day before.

    Runs with neither news nor a digest are dropped (a board alone is not
    enough) unless ``keep_all``; the extra ``news_rows``, ``board_rows`` and
    ``digest_stocks`` columns describe what each run saw.
    """
    news = recent.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "datetime", "target", "content"))).alias("_n")
    ).select(
        "run_id",
        F.transform("_n", lambda x: F.struct(x["datetime"].alias("datetime"), x["target"].alias("target"), x["content"].alias("content"))).alias("news"),
    )
    brd = board.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "code", "name", "heat"))).alias("board")
    )
    dg = digests.select(F.col("day").alias("_dday"), F.col("digest"), F.col("stocks").alias("digest_stocks"))
    empty_news = F.array().cast("array<struct<datetime:string,target:string,content:string>>")
    empty_board = F.array().cast("array<struct<position:int,code:string,name:string,heat:double>>")
    out = (
        runs.select("run_id", "report_date", "as_of_ts")
        .join(news, "run_id", "left")
        .join(brd, "run_id", "left")
        .join(dg, F.date_sub(F.col("report_date"), 1) == F.col("_dday"), "left")
        .select(
            "run_id",
            "report_date",
            "as_of_ts",
            F.coalesce("news", empty_news).alias("news"),
            F.coalesce("board", empty_board).alias("board"),
            "digest",
            F.coalesce("digest_stocks", F.lit(0)).cast("int").alias("digest_stocks"),
        )
        .withColumn("ready", (F.size("news") > 0) | F.col("digest").isNotNull())
    )
    return out if keep_all else out.where("ready")


# ---------------------------------------------------------------- requests


def analysis_requests(inputs: DataFrame, system: str = SYSTEM_PROMPT, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """One model request per ready run; the id is a hash of the system text and the prompt."""
    prompt = F.format_string(
        template,
        F.to_json("news"),
        F.to_json("board"),
        F.coalesce(F.col("digest"), F.lit(NO_DIGEST_TEXT)),
    )
    req = inputs.select("run_id", "report_date", F.lit(system).alias("system"), prompt.alias("prompt"))
    return req.select(
        "run_id",
        "report_date",
        F.sha2(F.to_json(F.struct("system", "prompt")), 256).alias("request_id"),
        "system",
        "prompt",
    )


def _apply_batches(batches, fn, clock):
    import pandas as pd

    for pdf in batches:
        rows = []
        for rid, rdate, system, prompt in zip(pdf["request_id"], pdf["report_date"], pdf["system"], pdf["prompt"]):
            status, body, error = None, None, None
            try:
                status, body = fn(system, prompt)
            except Exception as e:
                error = f"{type(e).__name__}: {e}"
            rows.append((rid, rdate, clock(), status, body, error))
        if rows:
            yield pd.DataFrame(rows, columns=[f.name for f in RESPONSE_SCHEMA.fields])


def analysis_apply(requests: DataFrame, fn=None, answered: DataFrame | None = None, clock=None, calls_at_once: int = 8) -> DataFrame:
    """Answers of ``fn(system, prompt) -> (status, body)`` for requests not answered before.

    Requests with a successful answer (status 200) in ``answered`` are
    skipped, so a re-run asks the rest and those that failed, dealt out over
    ``calls_at_once`` tasks.  A failing call marks its row with the error and
    does not fail the job.  Without a function every row is marked
    'disabled'.  Requests are distinct by id before calling.
    """
    todo = requests.select("request_id", "report_date", "system", "prompt").dropDuplicates(["request_id"])
    if answered is not None:
        todo = todo.join(answered.where("status = 200").select("request_id").distinct(), "request_id", "left_anti")
    if fn is None:
        return todo.select(
            "request_id", "report_date", F.current_timestamp().alias("answered_ts"),
            F.lit(None).cast("int").alias("status"), F.lit(None).cast("string").alias("body"),
            F.lit("disabled").alias("error"),
        )
    if clock is None:
        def clock():
            return datetime.now(timezone.utc)

    return todo.repartition(calls_at_once).mapInPandas(lambda it: _apply_batches(it, fn, clock), RESPONSE_SCHEMA)


# ---------------------------------------------------------------- answers


def _content(body: Column) -> Column:
    """choices[0].message.content of a chat-completion body when it is a string, else null."""
    doc = strict_json(body)
    content_v = F.try_variant_get(doc, "$.choices[0].message.content", "variant")
    return F.when(variant_kind(content_v) == "STRING", F.try_variant_get(content_v, "$", "string"))


def analysis_parse(responses: DataFrame) -> DataFrame:
    """Each stored answer read into focus items, market summary and stock verdicts, or marked 'error'.

    The content has every ```json and then every ``` removed and white
    space stripped, and must then be one strict JSON object.
    """
    cleaned = ustrip(F.replace(F.replace(_content(F.col("body")), F.lit("```json"), F.lit("")), F.lit("```"), F.lit("")))
    doc = F.when(F.col("status") == 200, strict_json(cleaned))
    parsed = responses.withColumn("_doc", doc).withColumn(
        "_ok", F.coalesce(variant_kind(F.col("_doc")) == "OBJECT", F.lit(False))
    )
    empty_stocks = F.array().cast(f"array<{STOCK_STRUCT}>")
    # Elements are read one field at a time, so one odd value nulls only itself.
    summary_items = F.try_variant_get("_doc", "$.news_summary", "array<variant>")
    news_summary = F.coalesce(
        F.transform(summary_items, lambda e: F.try_variant_get(e, "$", "string")), F.array().cast("array<string>")
    )
    stock_items = F.try_variant_get("_doc", "$.stocks", "array<variant>")
    fields = ["name", "code", "sentiment", "tag", "reason"]
    stocks = F.coalesce(
        F.transform(stock_items, lambda e: F.struct(*[F.try_variant_get(e, f"$.{k}", "string").alias(k) for k in fields])),
        empty_stocks,
    )
    return parsed.select(
        "request_id",
        "report_date",
        "answered_ts",
        F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("error")).alias("state"),
        F.when(F.col("_ok"), news_summary).otherwise(F.array().cast("array<string>")).alias("news_summary"),
        F.when(F.col("_ok"), F.try_variant_get("_doc", "$.market_summary", "string"))
        .otherwise(F.lit(AI_ERROR_SUMMARY))
        .alias("market_summary"),
        F.when(F.col("_ok"), stocks).otherwise(empty_stocks).alias("stocks"),
    )


def latest_answers(responses: DataFrame) -> DataFrame:
    """Per request id, its answer with the greatest answered_ts; ties go to the greater body (null least)."""
    cols = [c for c in responses.columns if c != "request_id"]
    best = F.max_by(F.struct(*cols), F.struct("answered_ts", "body"))
    return responses.groupBy("request_id").agg(best.alias("_b")).select("request_id", "_b.*")


def normalised_sentiment(s: Column) -> Column:
    return F.when(s == "bullish", F.lit("bullish")).when(s == "bearish", F.lit("bearish")).otherwise(F.lit("neutral"))


def sentiment_colour(s: Column) -> Column:
    return F.when(s == "bullish", F.lit("red")).when(s == "bearish", F.lit("green")).otherwise(F.lit("grey"))


def stock_verdicts(parsed: DataFrame) -> DataFrame:
    """One row per stock verdict of each parsed answer, sentiment normalised and colour-coded."""
    rows = parsed.select("request_id", "report_date", F.posexplode("stocks").alias("pos", "s"))
    sentiment = normalised_sentiment(F.col("s.sentiment"))
    return rows.select(
        "request_id",
        "report_date",
        F.col("pos").cast("int").alias("pos"),
        "s.name",
        "s.code",
        sentiment.alias("sentiment"),
        sentiment_colour(sentiment).alias("colour"),
        "s.tag",
        "s.reason",
    )


def verdict_mix_daily(verdicts: DataFrame) -> DataFrame:
    """Per report date: requests, distinct stocks, and verdict counts by sentiment."""
    return verdicts.groupBy("report_date").agg(
        F.countDistinct("request_id").alias("requests"),
        F.countDistinct("code").alias("stocks"),
        F.count(F.when(F.col("sentiment") == "bullish", 1)).alias("bullish"),
        F.count(F.when(F.col("sentiment") == "bearish", 1)).alias("bearish"),
        F.count(F.when(F.col("sentiment") == "neutral", 1)).alias("neutral"),
    )


# ---------------------------------------------------------------- report


def _e(c: Column) -> Column:
    return html_escape(F.coalesce(c, F.lit("")))


def answer_runs(answers: DataFrame, runs: DataFrame) -> DataFrame:
    """run_id of each answer: the run of its report date with the greatest cut-off at or before the answer."""
    cand = answers.select("request_id", "report_date", "answered_ts").join(
        runs.select("run_id", "report_date", "as_of_ts"), "report_date"
    ).where(F.col("as_of_ts") <= F.col("answered_ts"))
    return cand.groupBy("request_id").agg(F.max_by("run_id", F.struct("as_of_ts", "run_id")).alias("run_id"))


def daily_report(parsed_latest: DataFrame, runs: DataFrame, board: DataFrame) -> DataFrame:
    """The report per answered request: focus items, numbered board, market summary, verdicts and the page."""
    run_of = answer_runs(parsed_latest, runs)
    board_lines = board.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "name", "code"))).alias("_b")
    ).select(
        "run_id",
        F.transform("_b", lambda x: F.concat_ws(" ", x["position"].cast("string"), F.coalesce(x["name"], F.lit("")), F.coalesce(x["code"], F.lit("")))).alias("board"),
        F.transform("_b", lambda x: F.concat(
            F.lit("<li><b>"), x["position"].cast("string"), F.lit("</b> "), _e(x["name"]),
            F.lit(" <small>"), _e(x["code"]), F.lit("</small></li>"))).alias("_board_html"),
    )

    def verdict_line(s):
        return F.concat_ws(
            " ",
            *[F.coalesce(s[k], F.lit("")) for k in ("name", "code")],
            normalised_sentiment(s["sentiment"]),
            *[F.coalesce(s[k], F.lit("")) for k in ("tag", "reason")],
        )

    def verdict_html(s):
        sentiment = normalised_sentiment(s["sentiment"])
        return F.concat(
            F.lit("<div class='verdict "), sentiment, F.lit("' style='border-left:4px solid "),
            sentiment_colour(sentiment), F.lit("'><b>"), _e(s["name"]), F.lit("</b> "),
            _e(s["code"]), F.lit(" <span class='tag'>"), _e(s["tag"]), F.lit("</span><p>"), _e(s["reason"]),
            F.lit("</p></div>"),
        )
    rep = (
        parsed_latest.join(run_of, "request_id", "left")
        .join(board_lines, "run_id", "left")
        .select(
            "request_id",
            "report_date",
            "run_id",
            "state",
            F.when(F.size("news_summary") > 0, F.col("news_summary")).otherwise(F.array(F.lit(NO_FOCUS_LINE))).alias("focus"),
            F.coalesce("board", F.array().cast("array<string>")).alias("board"),
            F.coalesce("market_summary", F.lit(NO_SUMMARY)).alias("summary"),
            F.transform("stocks", verdict_line).alias("verdicts"),
            F.coalesce("_board_html", F.array().cast("array<string>")).alias("_board_html"),
            F.transform("stocks", verdict_html).alias("_verdict_html"),
        )
    )
    body = F.concat(
        F.lit("<!DOCTYPE html><html><head><meta charset='utf-8'><title>A股早报 "),
        F.date_format("report_date", "yyyy-MM-dd"),
        F.lit("</title></head><body><h1>A股早报 "),
        F.date_format("report_date", "yyyy-MM-dd"),
        F.lit("</h1><section class='focus'><h2>焦点快讯</h2><ul>"),
        F.array_join(F.transform("focus", lambda x: F.concat(F.lit("<li>"), _e(x), F.lit("</li>"))), ""),
        F.lit("</ul></section><section class='board'><h2>人气榜</h2><ol>"),
        F.array_join("_board_html", ""),
        F.lit("</ol></section><section class='sentiment'><h2>舆情研判</h2><p class='summary'>"),
        _e(F.col("summary")),
        F.lit("</p>"),
        F.array_join("_verdict_html", ""),
        F.lit("</section></body></html>"),
    )
    return rep.select("request_id", "report_date", "run_id", "state", "focus", "board", "summary", "verdicts", body.alias("body"))


def verdict_inputs_check(verdicts: DataFrame, watched: DataFrame, first_posts: DataFrame) -> DataFrame:
    """Each stock verdict next to the stock's watchlist position and forum title count of the day before.

    The report for date D analyses the forum titles of D-1, so a verdict is
    matched by code to D-1's watched stocks (lowest position) and to the
    number of titles that stock contributed.  A verdict for a stock that
    was not watched keeps its row with a null position and zero titles.
    Both lookup sides hold a few rows per day.
    """
    titles = first_posts.groupBy("day", "code").agg(F.count(F.lit(1)).alias("titles"))
    w = watched.select(F.col("day").alias("_wday"), F.col("code").alias("_wcode"), "position")
    t = titles.select(F.col("day").alias("_tday"), F.col("code").alias("_tcode"), "titles")
    prev = F.date_sub(F.col("report_date"), 1)
    out = verdicts.join(w, (prev == w["_wday"]) & (F.col("code") == w["_wcode"]), "left").join(
        t, (prev == t["_tday"]) & (F.col("code") == t["_tcode"]), "left"
    )
    return out.select(
        "request_id",
        "report_date",
        "pos",
        "code",
        "name",
        "sentiment",
        F.col("position").cast("int").alias("position"),
        F.coalesce("titles", F.lit(0)).alias("titles"),
        F.col("position").isNotNull().alias("watched"),
    )
