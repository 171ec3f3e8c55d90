"""Forum stage: thread titles of watched stocks' forum pages become per-stock posts and a daily digest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewire.functions.text import ustrip
from tapewire.functions.timecols import local_day

LINK_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_ts", T.TimestampType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)


def _extract_batches(batches, charset, carry):
    import pandas as pd

    from tapewire.operators.html_links import decode_page, page_links

    names = ["seq", "symbol", "fetched_ts", "pos", "text"] + list(carry)
    for pdf in batches:
        out = {n: [] for n in names}
        extra = [pdf[c] for c in carry]
        for row, (seq, key, ts, body) in enumerate(zip(pdf["seq"], pdf["key"], pdf["fetched_ts"], pdf["body"])):
            if body is None or len(body) == 0:
                continue
            try:
                texts = page_links(decode_page(body, charset))
            except Exception:
                continue
            for i, t in enumerate(texts):
                out["seq"].append(seq)
                out["symbol"].append(key)
                out["fetched_ts"].append(ts)
                out["pos"].append(i)
                out["text"].append(t)
                for c, col in zip(carry, extra):
                    out[c].append(col.iloc[row])
        if out["seq"]:
            yield pd.DataFrame(out, columns=names)


def forum_link_extract(pages: DataFrame, charset: str = "gbk", carry: tuple = ()) -> DataFrame:
    """Thread links of each 200 page, in page order: (seq, symbol, day, pos, text) plus ``carry``.

    Decoding and the forgiving HTML read run per page in Python over Arrow
    batches; a page that cannot be read gives no rows.  ``carry`` names
    string columns of the pages passed through to every link row.  Pages
    should be distinct by seq.
    """
    ok = pages.where(F.col("status") == 200).select("seq", "key", "fetched_ts", "body", *carry)
    schema = T.StructType(list(LINK_SCHEMA.fields) + [T.StructField(c, T.StringType()) for c in carry])
    links = ok.mapInPandas(lambda it: _extract_batches(it, charset, carry), schema)
    return links.select("seq", "symbol", local_day(F.col("fetched_ts")).alias("day"), "pos", "text", *carry)


def post_title_clean(links: DataFrame, limit: int = 20, min_len: int = 3, carry: tuple = ()) -> DataFrame:
    """Number the first ``limit`` links from 1, then keep stripped titles of at least ``min_len`` characters."""
    return (
        links.where(F.col("pos") < limit)
        .select("seq", "symbol", "day", (F.col("pos") + 1).alias("rank"), ustrip(F.col("text")).alias("title"), *carry)
        .where(F.col("title").isNotNull() & (F.length("title") >= min_len))
    )


def page_quarantine(pages: DataFrame, links: DataFrame, limit: int = 20, min_len: int = 3) -> DataFrame:
    """Pages that gave no titles, with why and how many links they gave.

    Links and surviving titles are counted per page in one pass over the
    extracted links, so the page parse runs once.
    """
    title = ustrip(F.col("text"))
    survives = (F.col("pos") < limit) & title.isNotNull() & (F.length(title) >= min_len)
    counts = links.groupBy("seq").agg(
        F.count(F.lit(1)).alias("links"), F.count(F.when(survives, 1)).alias("titles")
    )
    bad = pages.join(counts, "seq", "left").where(F.coalesce(F.col("titles"), F.lit(0)) == 0)
    links_n = F.coalesce(F.col("links"), F.lit(0))
    reason = (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(F.length("body") == 0, F.lit("empty"))
        .when(links_n == 0, F.lit("no_links"))
        .otherwise(F.lit("no_titles"))
    )
    return bad.select(
        "seq", F.col("key").alias("symbol"), "fetched_ts", "status", reason.alias("reason"),
        links_n.cast("int").alias("links"),
    )


def watched_pages(pages: DataFrame, watched: DataFrame) -> DataFrame:
    """Pages of watched (day, symbol) pairs with the stock's code and name, so the parse runs on nothing else.

    The watched side holds a few stocks per day, a bound that makes it
    safe to broadcast.
    """
    keys = watched.select(F.col("day").alias("_day"), F.col("symbol").alias("key"), "code", "name")
    with_day = pages.withColumn("_day", local_day(F.col("fetched_ts")))
    return with_day.join(F.broadcast(keys), ["_day", "key"]).drop("_day")


def forum_posts(watched_titles: DataFrame) -> DataFrame:
    """Titles of each watched stock's page for the day: its greatest-seq page that has titles.

    Input: cleaned titles of watched pages carrying code and name.  The
    choice is a window over one stock-day's titles, a small group.
    """
    w = Window.partitionBy("day", "symbol")
    return (
        watched_titles.withColumn("_best", F.max("seq").over(w))
        .where(F.col("seq") == F.col("_best"))
        .select("day", "code", "name", "symbol", F.col("rank").cast("int").alias("rank"), "title", "seq")
    )


def posts_first_n(posts: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` surviving titles per stock and day, by rank; not the same as rank <= n."""
    w = Window.partitionBy("day", "code").orderBy("rank")
    return (
        posts.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("day", "code", "name", F.col("position").cast("int").alias("position"), "rank", "title")
    )


def post_digest(first_posts: DataFrame) -> DataFrame:
    """One digest per day: per stock by code, a '=== name ===' block followed by its titles."""
    per_stock = first_posts.groupBy("day", "code", "name").agg(
        F.array_sort(F.collect_list(F.struct("position", F.replace(F.col("title"), F.lit("\n"), F.lit(" ")).alias("t")))).alias("ts")
    )
    block = F.concat(
        F.lit("\n=== "), F.col("name"), F.lit(" ===\n"), F.array_join(F.col("ts.t"), "\n"), F.lit("\n")
    )
    blocks = per_stock.select("day", "code", block.alias("block"), F.size("ts").alias("n"))
    return blocks.groupBy("day").agg(
        F.count(F.lit(1)).cast("int").alias("stocks"),
        F.sum("n").cast("int").alias("titles"),
        F.array_join(F.array_sort(F.collect_list(F.struct("code", "block"))).getField("block"), "").alias("digest"),
    )


def watchlist_coverage(watched: DataFrame, pages: DataFrame, posts: DataFrame) -> DataFrame:
    """Per watched stock and day: pages fetched, titles stored, and whether it was covered."""
    page_days = pages.select("seq", F.col("key").alias("symbol"), local_day(F.col("fetched_ts")).alias("day"))
    n_pages = page_days.groupBy("day", "symbol").agg(F.countDistinct("seq").alias("pages"))
    n_titles = posts.groupBy("day", "code").agg(F.count(F.lit(1)).alias("titles"))
    return (
        watched.join(n_pages, ["day", "symbol"], "left")
        .join(n_titles, ["day", "code"], "left")
        .select(
            "day",
            "code",
            "symbol",
            F.col("position").cast("int").alias("position"),
            F.coalesce("pages", F.lit(0)).alias("pages"),
            F.coalesce("titles", F.lit(0)).alias("titles"),
            (F.coalesce("titles", F.lit(0)) > 0).alias("covered"),
        )
    )


def watchlist_news_mentions(watched: DataFrame, stories: DataFrame, unknown_name: str) -> DataFrame:
    """Per watched stock and day: the day's stories whose digest holds its name, and the first of them.

    The watched side (a few rows per day) is broadcast to the stories,
    which are matched where they lie and reduced with a partial
    aggregation; a busy news day is never gathered into one task.
    """
    w = watched.where(F.col("name") != unknown_name).select("day", "code", "name")
    hits = stories.select("day", "news_id", "seq", "pos", "digest").join(
        F.broadcast(w), "day"
    ).where(F.col("digest").contains(F.col("name")))
    agg = hits.groupBy("day", "code").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.min_by("news_id", F.struct("seq", "pos")).alias("first_news_id"),
    )
    return w.join(agg, ["day", "code"], "left").select(
        "day", "code", "name", F.coalesce("mentions", F.lit(0)).alias("mentions"), "first_news_id"
    )
