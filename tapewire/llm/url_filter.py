"""URL filtering with written rules, and trust spread over the host link graph where no rule fits.

Hosts whose pages the rules allow are trusted seeds, hosts whose pages they block are
distrusted seeds. Trust follows links forwards, as in PageRank that always restarts at
the seeds. Distrust follows them backwards: who links to a blocked host is suspect.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewire.llm.tables import stored, table

DAMPING = 0.85
#: Rounds end when no host's score still changes by more than this share of itself.
TOLERANCE = 0.01
DISTRUST_LIMIT = 1.0
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """host/path and a verdict for the pages below it, on the host and all its subdomains."""

    verdict: str
    prefix: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, rest = self.prefix.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")


RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What follows the first ://, up to a slash, question mark or hash, with A-Z lower-cased; else empty."""
    return F.coalesce(_lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def ruled(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """page_id, host, path and the longest rule that fits, with its verdict; both null if none does.

    Of rules of the same length a blocking one wins.
    """
    df = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ordered = sorted(rules, key=lambda r: (len(r.prefix), r.verdict == "block"))
    fitting = reduce(
        lambda rest, r: F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.prefix).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(rest),
        ordered,
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
    return df.withColumn("fitting", fitting).select("page_id", "host", "path", "fitting.rule", "fitting.verdict")


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts: source, target and the number of pages with such a link."""
    links = F.regexp_extract_all("html", F.lit(LINK), F.lit(1))
    targets = F.array_distinct(F.transform(links, lambda u: _lower(F.regexp_extract(u, "//([^/?#]*)", 1))))
    pairs = pages.select(host_of(F.col("url")).alias("source"), F.explode(targets).alias("target"))
    return pairs.where("source != '' and target != '' and source != target").groupBy("source", "target").agg(F.count("*").alias("pages"))


def spread(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """host, trust and distrust for every host that the seeds' trust or distrust reaches.

    edges has source, target and pages; seeds has host and its numbers of pages trusted and
    blocked, whose shares it starts from. A host passes its score on in proportion to the
    pages that link. Rounds go on until they reach no new host and each host's own score has
    settled, so pages that have nothing to do with a host don't change what becomes of it.
    """
    out = edges.groupBy("source").agg(F.sum("pages").alias("sent"))
    into = edges.groupBy("target").agg(F.sum("pages").alias("received"))
    weighted = stored(
        edges.join(out, "source").join(into, "target").select(
            "source", "target", (F.col("pages") / F.col("sent")).alias("forwards"), (F.col("pages") / F.col("received")).alias("backwards")
        ),
        "links",
    )
    judged = F.col("trusted") + F.col("blocked")
    start = stored(seeds.where(judged > 0).select("host", (F.col("trusted") / judged).alias("trust"), (F.col("blocked") / judged).alias("distrust")), "seeds")
    if weighted.isEmpty():
        return start
    scores = start
    while True:
        trust = weighted.join(scores, weighted["source"] == scores["host"]).select(
            F.col("target").alias("host"), (damping * F.col("trust") * F.col("forwards")).alias("trust"), F.lit(0.0).alias("distrust")
        )
        distrust = weighted.join(scores, weighted["target"] == scores["host"]).select(
            F.col("source").alias("host"), F.lit(0.0).alias("trust"), (damping * F.col("distrust") * F.col("backwards")).alias("distrust")
        )
        restart = start.select("host", ((1 - damping) * F.col("trust")).alias("trust"), ((1 - damping) * F.col("distrust")).alias("distrust"))
        before = scores.select("host", F.col("trust").alias("trust_before"), F.col("distrust").alias("distrust_before"))
        after = restart.unionAll(trust).unionAll(distrust).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        change = F.abs(F.col("trust") - F.coalesce("trust_before", F.lit(0.0))) + F.abs(F.col("distrust") - F.coalesce("distrust_before", F.lit(0.0)))
        # A host never drops out: restarts keep seeds, and what was reached once is reached again.
        change = F.try_divide(change, F.col("trust") + F.col("distrust"))
        step = stored(after.join(before, "host", "left").select("host", "trust", "distrust", change.alias("change")), "scores")
        scores = step.drop("change")
        if (step.agg(F.max("change")).first()[0] or 0.0) <= tolerance:
            return scores


def judged_pages(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, limit: float = DISTRUST_LIMIT) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust of every row of pages (page_id, url, html).

    Where no rule fits, a host is blocked if its distrust exceeds limit times its trust.
    A null url, or one without ://, has an empty host and path and is allowed. Other
    columns are ignored.
    """
    known = stored(ruled(pages, rules), "ruled")
    seeds = (
        known.where("host != '' and verdict is not null").groupBy("host")
        .agg(F.count_if(F.col("verdict") == "allow").cast("double").alias("trusted"), F.count_if(F.col("verdict") == "block").cast("double").alias("blocked"))
    )
    scores = spread(host_edges(pages), seeds)
    judged = known.join(scores, "host", "left").withColumns({c: F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust")})
    by_host = F.when(F.col("distrust") > limit * F.col("trust"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return judged_pages(table(spark, data_dir, "pages"))
