"""Focus items of the morning report traced to the news stories that the model was shown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewire.operators.report import answer_runs


def character_pairs(text: Column) -> Column:
    """The distinct pairs of adjacent characters, white space left out."""
    bare = F.regexp_replace(text, r"\p{IsWhite_Space}", "")
    return F.array_distinct(F.regexp_extract_all(bare, F.lit("(?s)(?=(..)).")))


def focus_item_sources(parsed_latest: DataFrame, runs: DataFrame, shown: DataFrame) -> DataFrame:
    """One row per focus item with the shown story that shares most of its character pairs.

    shown has the stories of each run. overlap is the share of the item's pairs that the story
    holds too; of equal ones the later story counts. Items that share nothing with any shown
    story, or whose answer belongs to no run, have overlap 0 and no story: they may be invented.
    """
    items = parsed_latest.select("request_id", F.posexplode("news_summary").alias("at", "item"))
    items = items.join(answer_runs(parsed_latest, runs), "request_id", "left").select(
        "request_id", (F.col("at") + 1).cast("int").alias("item_no"), "item", "run_id", character_pairs(F.col("item")).alias("pairs")
    )
    # Pairs of a story are taken once, not for every item held against it.
    stories = shown.groupBy("run_id").agg(F.collect_list(F.struct("position", "datetime", "content", character_pairs(F.col("content")).alias("pairs"))).alias("stories"))

    def compared(story: Column) -> Column:
        overlap = F.size(F.array_intersect(F.col("pairs"), story["pairs"])) / F.size("pairs")
        return F.struct(overlap.alias("overlap"), story["position"].alias("position"), story["datetime"].alias("datetime"), story["content"].alias("content"))

    best = F.array_max(F.filter(F.transform("stories", compared), lambda s: s["overlap"] > 0))
    found = items.join(stories, "run_id", "left").withColumn("best", F.when(F.size("pairs") > 0, best))
    return found.select("request_id", "item_no", "item", "run_id", "best.position", "best.datetime", "best.content", F.coalesce("best.overlap", F.lit(0.0)).alias("overlap"))
