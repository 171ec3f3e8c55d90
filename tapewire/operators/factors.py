"""Daily factors per stock, from sources of different grain."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewire.functions.timecols import local_day
from tapewire.operators.ranking import SIX_DIGITS

FACTORS = ("news_stories", "listings", "best_rank", "mean_heat", "forum_titles", "verdicts", "sentiment")
#: How many days may lie between two closes that are compared.
CLOSE_DAYS = 7


def sentiment_factors(links: DataFrame, snapshots: DataFrame, posts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One row per day and six-digit code that any source mentions that day.

    Each source is summed up on its own, down to a row per day and stock (or poll), so that
    only small rows meet. They are then laid under each other and summed once more, which
    needs no join, whichever sources mention a stock.
    """
    opinion = F.when(F.col("sentiment") == "bullish", 1).when(F.col("sentiment") == "bearish", -1).otherwise(0)
    polls = snapshots.groupBy("day", "code", "seq").agg(F.min("rank").alias("best_rank"), F.sum("heat").alias("heat"), F.count("heat").alias("heats"))
    sources = [
        links.groupBy("day", "code").agg(F.count(F.lit(1)).alias("news_stories")),
        polls.groupBy("day", "code").agg(F.count(F.lit(1)).alias("listings"), F.min("best_rank").alias("best_rank"), F.sum("heat").alias("heat"), F.sum("heats").alias("heats")),
        posts.groupBy("day", "code").agg(F.count(F.lit(1)).alias("forum_titles")),
        verdicts.groupBy(F.col("report_date").alias("day"), "code").agg(F.count(F.lit(1)).alias("verdicts"), F.sum(opinion).alias("opinions")),
    ]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [s.where(F.col("code").rlike(SIX_DIGITS)) for s in sources])
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    return merged.groupBy("day", "code").agg(
        count("news_stories"),
        count("listings"),
        F.min("best_rank").cast("int").alias("best_rank"),
        (F.sum("heat") / F.sum("heats")).alias("mean_heat"),
        count("forum_titles"),
        count("verdicts"),
        (F.sum("opinions") / F.sum("verdicts")).alias("sentiment"),
    )


def _mean_rank(value: str) -> Column:
    """The rank of value within its group; equal values share their mean rank."""
    ties = F.count(F.lit(1)).over(Window.partitionBy("day", "factor", value))
    return F.rank().over(Window.partitionBy("day", "factor").orderBy(value)) + (ties - 1) / 2


def factor_backtest(panel: DataFrame, prices: DataFrame) -> DataFrame:
    """Per day and factor, how well the factor ranked the stocks by their next price move.

    panel has day, code and the factors; prices code, at, seq and price. A stock's close is its
    last price of a day. rank_ic is the correlation of both ranks over the stocks that have the
    factor and a next close within a week; it is null if either is the same for all.
    market_change is the mean change of all stocks from their close before to the day's.
    """
    closes = prices.groupBy("code", local_day(F.col("at")).alias("day")).agg(F.max_by("price", F.struct("at", "seq")).alias("close"))
    by_day = Window.partitionBy("code").orderBy("day")

    def other(step: int) -> Column:
        near = F.abs(F.datediff(F.lead("day", step).over(by_day), "day")) <= CLOSE_DAYS
        return F.when(near, F.lead("close", step).over(by_day))

    moves = closes.select("day", "code", (other(1) / F.col("close") - 1).alias("next_change"), (F.col("close") / other(-1) - 1).alias("change"))
    market = moves.groupBy("day").agg(F.avg("change").alias("market_change"))
    values = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("double").alias("value")) for f in FACTORS])
    rows = panel.join(moves.where("next_change is not null"), ["day", "code"]).select("day", "next_change", F.inline(values)).where("value is not null")
    ranked = rows.select("day", "factor", _mean_rank("value").alias("by_value"), _mean_rank("next_change").alias("by_change"))
    # Spark's own correlation fails where all values are the same.
    correlation = F.try_divide(F.covar_pop("by_value", "by_change"), F.stddev_pop("by_value") * F.stddev_pop("by_change"))
    tested = ranked.groupBy("day", "factor").agg(F.count(F.lit(1)).alias("stocks"), correlation.alias("rank_ic"))
    return tested.where("stocks >= 2").join(market, "day", "left").select("day", "factor", "stocks", "rank_ic", "market_change")
