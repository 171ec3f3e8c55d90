"""News stage: parse polled news lists, keep first arrivals per day, tag and summarise.

A news list is polled every few seconds; each poll returns the newest
stories, so a story shows up in many polls and on several lists.  The
stage keeps the first arrival of each story per local day, tags it with
the first matching keyword and summarises each day per keyword.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewire.functions.jsonv import strict_json, strict_json_part, with_parsed
from tapewire.functions.timecols import local_day, local_day_at, local_hms, parse_local_datetime
from tapewire.operators.keywords import first_keyword

NEWS_ITEM_COLUMNS = ["seq", "pos", "poll_ts", "day", "list_id", "news_id", "showtime", "digest"]

# The object span of a body: from the leftmost '{' that has a later '}' on
# its line to the last '}' of that line.  (?d) makes LF the only line end.
_OBJECT_SPAN = r"(?d)(\{.*\})"


def _news_span(body: Column) -> Column:
    # Nearly all bodies are one line, where finding both braces is much faster than the pattern.
    start, end = F.instr(body, "{"), F.length(body) - F.length(F.substring_index(body, "}", -1))
    return (
        F.when(F.contains(body, F.lit("\n")), F.regexp_extract(body, _OBJECT_SPAN, 1))
        .when((start > 0) & (end > start), F.substring(body, start, end - start + 1))
        .when(body.isNotNull(), F.lit(""))
    )


def _lives(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.LivesList", "array<variant>")


def classify_news_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads plus ``reason``, why a payload gives no items (null when it gives some).

    reason is, in this order: 'status' for non-200 responses, 'no_object'
    when no line holds a '{' followed by a '}', 'bad_json' when the span is
    not strict JSON, 'no_list' when LivesList is absent, null or not an
    array, 'empty_list' when it is empty.  ``item_ids`` holds the ids of
    the listed items, so counts per payload need no second parse.
    """
    ok = F.col("status") == 200
    parsed = with_parsed(payloads, _span=F.when(ok, _news_span(F.col("body"))))
    parsed = with_parsed(parsed, _doc=F.when(F.col("_span") != "", strict_json(F.col("_span"))))
    lives = _lives(F.col("_doc"))
    reason = (
        F.when(~ok, F.lit("status"))
        .when(F.col("_span") == "", F.lit("no_object"))
        .when(F.col("_doc").isNull(), F.lit("bad_json"))
        .when(lives.isNull(), F.lit("no_list"))
        .when(F.size(lives) == 0, F.lit("empty_list"))
    )
    ids = F.transform(lives, lambda e: F.try_variant_get(e, "$.id", "string"))
    return parsed.withColumn("reason", reason).withColumn("item_ids", ids).drop("_span", "_doc")


def news_items(payloads: DataFrame) -> DataFrame:
    """One row per LivesList element of each readable payload; copies of a payload are not removed.

    Unreadable payloads yield a null list, which the explode skips, so no
    filter ever re-evaluates the parse.
    """
    listed = strict_json_part(_news_span(F.col("body")), ".LivesList", "array<struct<id:string,showtime:string,digest:string>>")
    readable = F.when(F.col("status") == 200, listed)
    items = payloads.select("seq", "fetched_ts", "key", F.posexplode(readable).alias("pos", "e"))
    return items.select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        F.col("fetched_ts").alias("poll_ts"),
        local_day(F.col("fetched_ts")).alias("day"),
        F.col("key").alias("list_id"),
        F.col("e.id").alias("news_id"),
        "e.showtime",
        "e.digest",
    )


def news_feed_parse(payloads: DataFrame) -> DataFrame:
    """One row per listed item, keyed (seq, pos); a payload landed twice is read once."""
    return news_items(payloads).dropDuplicates(["seq", "pos"])


def news_dedup_daily(items: DataFrame) -> DataFrame:
    """First arrival, by (seq, pos), of each story per local day, before any tagging.

    Items with a null or empty digest are not seen at all.  Items without
    an id share one key per day.  The rule runs as an aggregation with a
    map-side partial step, so a story polled thousands of times (or the
    null-id group) is reduced before the shuffle instead of landing whole
    in one task.  Landed copies of a payload collapse here as well.
    """
    first = F.min(F.struct("seq", "pos", "poll_ts", "list_id", "showtime", "digest")).alias("f")
    return (
        items.where(F.col("digest").isNotNull() & (F.col("digest") != ""))
        .groupBy("day", "news_id")
        .agg(first)
        .select(
            "day",
            "news_id",
            "f.seq",
            "f.pos",
            "f.poll_ts",
            "f.list_id",
            "f.showtime",
            "f.digest",
        )
    )


def news_hit_rows(stories: DataFrame, keywords: list[str]) -> DataFrame:
    """Tag each story with its first keyword and shape it as a stored hit; unmatched stories drop.

    Matching runs on the raw digest; afterwards LF becomes a space and CR
    is deleted.  ``datetime`` is the day as yyyy_MM_dd plus the feed's
    showtime, or the poll's local time when there is none.  ``event_ts``
    reads showtime as a full local timestamp, else as a time on the day,
    else falls back to the poll time.
    """
    tagged = stories.withColumn("target", first_keyword(F.col("digest"), keywords)).where(
        F.col("target").isNotNull()
    )
    showtime_used = F.coalesce(F.col("showtime"), local_hms(F.col("poll_ts")))
    event_ts = F.coalesce(
        parse_local_datetime(F.col("showtime")),
        local_day_at(F.col("day"), F.col("showtime")),
        F.col("poll_ts"),
    )
    content = F.replace(F.replace(F.col("digest"), F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(""))
    return tagged.select(
        "day",
        "news_id",
        "seq",
        "pos",
        "poll_ts",
        event_ts.alias("event_ts"),
        F.concat(F.date_format("day", "yyyy_MM_dd"), F.lit(" "), showtime_used).alias("datetime"),
        content.alias("content"),
        "target",
    )


def rank_in_day(summary: DataFrame) -> DataFrame:
    """Number keywords within a day by frequency descending, then keyword by code point."""
    w = Window.partitionBy("day").orderBy(F.col("frequency").desc(), F.col("target").asc())
    return summary.withColumn("rank_in_day", F.row_number().over(w))


def keyword_frequency(hits: DataFrame) -> DataFrame:
    """(day, target, frequency): hits per keyword and day; keywords without hits are absent."""
    return hits.groupBy("day", "target").agg(F.count(F.lit(1)).alias("frequency"))


def keyword_latest(hits: DataFrame, latest_order=("event_ts", "seq", "pos")) -> DataFrame:
    """(day, target, latest_content): content of each keyword's latest hit of the day."""
    return hits.groupBy("day", "target").agg(F.max_by("content", F.struct(*latest_order)).alias("latest_content"))


def keyword_daily_summary(hits: DataFrame, latest_order=("event_ts", "seq", "pos")) -> DataFrame:
    """Per day and keyword: hit count, content of the latest hit, and rank within the day.

    keyword_frequency and keyword_latest joined on (day, keyword), folded
    into one aggregation with partial and final steps: only one row per
    (day, keyword) leaves each map task and no join is needed.
    """
    summary = hits.groupBy("day", "target").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.max_by("content", F.struct(*latest_order)).alias("latest_content"),
    )
    return rank_in_day(summary).select("day", "target", "frequency", "latest_content", "rank_in_day")


def news_story_days(hits: DataFrame) -> DataFrame:
    """Per story id: days counted as a hit, first and last such day, its keywords and first poll."""
    return (
        hits.where(F.col("news_id").isNotNull())
        .groupBy("news_id")
        .agg(
            F.countDistinct("day").alias("hit_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.array_sort(F.collect_set("target")).alias("targets"),
            F.min("poll_ts").alias("first_poll_ts"),
        )
    )


def keyword_trend_daily(frequency: DataFrame, keywords: DataFrame) -> DataFrame:
    """From keyword_frequency, every day in its range times every distinct keyword: count, previous day's count, change.

    The day spine comes from the counts' min and max day; the spine and
    the keyword list are both small.
    """
    counts = frequency.select("day", F.col("target").alias("keyword"), F.col("frequency").alias("n"))
    days = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    kws = keywords.select("keyword").distinct()
    grid = days.crossJoin(F.broadcast(kws))
    w = Window.partitionBy("keyword").orderBy("day")
    return (
        grid.join(counts, ["day", "keyword"], "left")
        .select("day", "keyword", F.coalesce("n", F.lit(0)).cast("long").alias("frequency"))
        .withColumn("previous", F.coalesce(F.lag("frequency").over(w), F.lit(0)).cast("long"))
        .withColumn("change", F.col("frequency") - F.col("previous"))
    )


def recent_news(hits: DataFrame, runs: DataFrame, n: int = 20) -> DataFrame:
    """For each report run, the last ``n`` hits of the day before and of the report day up to its cut-off.

    Each hit is offered to the run of its own day and of the next day; the
    per-run top ``n`` is taken with a window limit, which Spark applies
    partially before the shuffle.
    """
    offered = hits.select(
        "day", "seq", "pos", "poll_ts", "datetime", "target", "content",
        F.explode(F.array(F.col("day"), F.date_add("day", 1))).alias("report_date"),
    )
    cand = offered.join(runs.select("run_id", "report_date", "as_of_ts"), "report_date").where(
        (F.col("day") < F.col("report_date")) | (F.col("poll_ts") <= F.col("as_of_ts"))
    )
    w = Window.partitionBy("run_id").orderBy(F.col("day").desc(), F.col("seq").desc(), F.col("pos").desc())
    last = cand.withColumn("k", F.row_number().over(w)).where(F.col("k") <= n)
    cnt = Window.partitionBy("run_id")
    return last.select(
        "run_id",
        "report_date",
        (F.count(F.lit(1)).over(cnt) - F.col("k") + 1).cast("int").alias("position"),
        "day",
        "seq",
        "pos",
        "datetime",
        "target",
        "content",
    )
