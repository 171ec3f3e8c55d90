"""Connected components of a graph of links, by repeated stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewire.llm.tables import stored


def _starred(pairs: DataFrame, kept) -> DataFrame:
    """Link the neighbours of each node that meet kept to the smallest of its neighbourhood."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).select(F.col("node").alias("centre"), F.least("least", "node").alias("least"))
    joined = pairs.join(least, pairs["node"] == least["centre"])
    return joined.where(kept).select(F.col("other").alias("node"), F.col("least").alias("other"))


def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node it is connected with, for every node of links (node, other).

    Each round links every node's larger neighbours to the smallest node it knows, then
    its smaller ones and itself. The links end as one star per component, after a number
    of rounds that grows with the logarithm of its size.
    """
    links = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    links, before = stored(links.where("node > other").distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select("node", F.col("other").alias("component")).union(
                links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            )
        before = state
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _starred(both, F.col("other") > F.col("node")).where("node != other").distinct()
        own = large.select("node", F.col("node").alias("other")).distinct()
        small = _starred(large.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).union(own), F.lit(True))
        links = stored(small.where("node != other").distinct(), "links")
