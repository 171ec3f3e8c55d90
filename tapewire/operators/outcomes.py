"""What became of the morning verdicts: quoted prices before and after each answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewire.functions.codes import code_of_symbol

DAY_SECONDS = 86400
PRICE_FORM = r"^[0-9]+(\.[0-9]+)?\z"


def quoted_prices(quotes: DataFrame) -> DataFrame:
    """(code, at, seq, price): the current price, fourth in the quoted values, of each lookup that has one above 0."""
    values = F.split(F.regexp_extract("body", r'="([^"]*)"', 1), ",")
    price = F.try_element_at(values, F.lit(4))
    return (
        quotes.where(F.col("status") == 200)
        .select(code_of_symbol(F.col("key")).alias("code"), F.col("fetched_ts").alias("at"), "seq", F.when(price.rlike(PRICE_FORM), price.try_cast("double")).alias("price"))
        .where("price > 0")
    )


def latest_prices(moments: DataFrame, prices: DataFrame) -> DataFrame:
    """moments (code, at and other columns) plus priced, the code's latest price at or before that time, as struct (at, seq, price).

    Prices and moments meet within one hour of one stock, so a heavily quoted stock is spread
    over many tasks. Where the hour has no earlier price, the last one of the hours before is
    taken, from a table with a row per stock and hour.
    """
    hour = F.floor(F.unix_seconds("at") / 3600)
    quoted = prices.select("code", "at", hour.alias("hour"), F.struct("at", "seq", "price").alias("quote"))
    asked = moments.select("code", "at", hour.alias("hour"), F.struct(*moments.columns).alias("moment"))
    # At equal times a price comes before the moment that asks for it.
    both = quoted.unionByName(asked, allowMissingColumns=True)
    within = Window.partitionBy("code", "hour").orderBy("at", F.col("moment").isNotNull(), "quote.seq").rowsBetween(Window.unboundedPreceding, 0)
    answered = both.withColumn("in_hour", F.last("quote", ignorenulls=True).over(within)).where("moment is not null")
    hours = both.groupBy("code", "hour").agg(F.max("quote").alias("last"))
    before = Window.partitionBy("code").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("code", "hour", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    return answered.join(carried, ["code", "hour"]).select("moment.*", F.coalesce("in_hour", "earlier").alias("priced"))


def verdict_outcomes(verdicts: DataFrame, answered: DataFrame, prices: DataFrame) -> DataFrame:
    """Each verdict with the stock's price at the answer and a day later, the change, and whether the verdict was right.

    answered has request_id and answered_ts. A price counts for 24 hours: the one before must
    not be older than that, and the one after must be the latest of the following 24 hours.
    """
    keys = verdicts.join(answered, "request_id").select("request_id", "pos", "code", F.unix_micros("answered_ts").alias("asked")).where("code is not null")
    day = DAY_SECONDS * 1_000_000
    moments = keys.select("request_id", "pos", "code", "asked", F.explode(F.array(F.lit(0), F.lit(day))).alias("ahead"))
    moments = moments.withColumn("at", F.timestamp_micros(F.col("asked") + F.col("ahead")))
    age = F.unix_micros("at") - F.unix_micros("priced.at")
    # The price after must be later than the answer, the one before may be exactly a day old.
    fresh = latest_prices(moments, prices).where((age < day) | ((age == day) & (F.col("ahead") == 0)))
    found = fresh.groupBy("request_id", "pos").agg(
        F.max(F.when(F.col("ahead") == 0, F.col("priced.price"))).alias("price_before"), F.max(F.when(F.col("ahead") > 0, F.col("priced.price"))).alias("price_after")
    )
    before, after, sentiment = F.col("price_before"), F.col("price_after"), F.col("sentiment")
    correct = F.when(sentiment == "bullish", after > before).when(sentiment == "bearish", after < before)
    return verdicts.join(found, ["request_id", "pos"], "left").select(
        "request_id", "pos", "report_date", "code", "sentiment", "price_before", "price_after", (after / before - 1).alias("change"), correct.alias("correct")
    )
