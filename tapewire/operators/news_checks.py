"""Checks of the keyword list and of stored hits against the news."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewire.operators.keywords import first_keyword


def keyword_list_audit(stories: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per line of the keyword list (priority, keyword): stories it matches, stories it gets, and who takes most of the rest.

    A story goes to the first keyword it holds. What leaves each task is a count per pair
    of a matching keyword and the one that got the story.
    """
    listed = keywords.orderBy("priority").collect()
    words = F.array(*[F.struct(F.lit(r["priority"]).alias("priority"), F.lit(r["keyword"]).alias("keyword")) for r in listed])
    words = words.cast("array<struct<priority: int, keyword: string>>")
    matching = F.transform(F.filter(words, lambda k: F.contains(F.col("digest"), k["keyword"])), lambda k: k["priority"])
    matched = stories.select(matching.alias("m")).select(F.try_element_at("m", F.lit(1)).alias("winner"), F.explode("m").alias("priority"))
    pairs = matched.groupBy("priority", "winner").agg(F.count(F.lit(1)).alias("n"))
    lost = F.col("winner") != F.col("priority")
    most = F.max(F.when(lost, F.struct("n", (-F.col("winner")).alias("taker"))))
    counts = pairs.groupBy("priority").agg(F.sum("n").alias("matched"), F.sum(F.when(~lost, F.col("n"))).alias("tagged"), most.alias("most"))
    return keywords.join(counts, "priority", "left").select(
        "priority",
        "keyword",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("matched", "tagged")],
        (-F.col("most.taker")).cast("int").alias("taken_by"),
        F.coalesce("most.n", F.lit(0)).cast("long").alias("taken"),
    )


def _version(digest: str = "digest") -> Column:
    """Where a version stands among those of its story, and a fingerprint of its text."""
    return F.struct("poll_ts", "seq", "pos", F.sha2(digest, 256).alias("text"))


def changed_hits(stories: DataFrame, items: DataFrame, keywords: list[str]) -> DataFrame:
    """Tagged stories whose latest version has another text: day, news_id, target, old_digest, and latest, its place.

    Versions are compared by fingerprint, so that no text but that of changed hits travels.
    """
    hits = stories.withColumn("target", first_keyword(F.col("digest"), keywords)).where("target is not null and news_id is not null")
    latest = items.where("news_id is not null and digest != ''").groupBy("news_id").agg(F.max(_version()).alias("latest"))
    own = hits.select("day", "news_id", "target", F.col("digest").alias("old_digest"), _version().alias("own"))
    later = F.struct("latest.poll_ts", "latest.seq", "latest.pos") > F.struct("own.poll_ts", "own.seq", "own.pos")
    return own.join(latest, "news_id").where(later & (F.col("latest.text") != F.col("own.text"))).select("day", "news_id", "target", "old_digest", "latest")


def news_corrections(changed: DataFrame, items: DataFrame, keywords: list[str]) -> DataFrame:
    """The changed hits with the text they have now and the keyword it would get; items must hold their latest versions."""
    now = items.select(F.col("seq").alias("new_seq"), F.col("pos").alias("new_pos"), F.col("digest").alias("new_digest")).dropDuplicates(["new_seq", "new_pos"])
    joined = changed.join(now, (F.col("latest.seq") == F.col("new_seq")) & (F.col("latest.pos") == F.col("new_pos")))
    return joined.select(
        "day", "news_id", "target", "old_digest", "new_digest", F.col("latest.poll_ts").alias("new_poll_ts"),
        first_keyword(F.col("new_digest"), keywords).alias("new_target"),
    )
