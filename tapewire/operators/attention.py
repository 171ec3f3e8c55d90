"""Spells of attention: how long stocks stay on the popularity list, and the news around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def hot_stock_spells(listings: DataFrame, links: DataFrame) -> DataFrame:
    """One row per spell of a stock on the list, with the news that named it in the day before and during the spell.

    listings has code, seq, poll_ts and rank; links code and poll_ts, a row per story that
    names the stock. A spell lasts while each listing comes at most 24 hours after the one
    before. Listings of one hour always share a spell, so they are summed up first, and a
    stock on every list brings one row an hour to the search for gaps.
    """
    micros = F.unix_micros("poll_ts")
    # A poll that landed twice has one seq and one time, so it never counts in two hours.
    hours = listings.groupBy("code", F.floor(micros / 3_600_000_000).alias("hour")).agg(
        F.min(micros).alias("first"), F.max(micros).alias("last"), F.countDistinct("seq").alias("listings"), F.min("rank").alias("best_rank")
    )
    order = Window.partitionBy("code").orderBy("hour")
    starts = F.coalesce(F.col("first") - F.lag("last").over(order) > DAY_MICROS, F.lit(True))
    numbered = hours.withColumn("starts", starts.cast("int")).withColumn("spell", F.sum("starts").over(order))
    spells = numbered.groupBy("code", "spell").agg(
        F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("listings").alias("listings"), F.min("best_rank").alias("best_rank")
    )
    # News and spells meet day by day, so a stock that much of the news names is spread over its days.
    day = lambda t: F.floor(t / DAY_MICROS)
    days = spells.select("code", "spell", "started", "ended", F.explode(F.sequence(day(F.col("started") - DAY_MICROS), day(F.col("ended")))).alias("day"))
    named = links.select("code", micros.alias("at"), day(micros).alias("day")).join(days, ["code", "day"])
    before = (F.col("at") < F.col("started")) & (F.col("at") >= F.col("started") - DAY_MICROS)
    news = named.groupBy("code", "spell").agg(F.count_if(before).alias("before"), F.count_if(F.col("at").between(F.col("started"), F.col("ended"))).alias("during"))
    return spells.join(news, ["code", "spell"], "left").select(
        "code",
        F.timestamp_micros("started").alias("started_ts"),
        F.timestamp_micros("ended").alias("ended_ts"),
        "listings",
        F.col("best_rank").cast("int").alias("best_rank"),
        F.coalesce("before", F.lit(0)).cast("long").alias("news_before"),
        F.coalesce("during", F.lit(0)).cast("long").alias("news_during"),
    )
