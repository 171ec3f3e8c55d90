"""Quality rules per document, and verdicts per host built from their failures.

Each document is measured and judged by itself. The share of failing documents is
then taken per host and drawn towards the corpus-wide share with a beta prior whose
strength is estimated from all hosts, so that a host with few documents is judged by
little but the prior. A host is rejected if it fails far more often than the corpus, and
its documents go even if they pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewire.llm.tables import stored, table

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED = 0.3
MOST_SYMBOLS = 0.1
MOST_DUPLICATE_LINES = 0.3
#: How far a host's failure rate may lie above that of all documents, as a share of the way from there to 1.
HOST_EXCESS = 0.5
#: Hosts with at least one in so many documents have their rates broadcast: there are no more of them than this.
LARGE_HOSTS = 1000


def _pairs(values: str, apart: int) -> Column:
    """Hashes of each element with the one apart places later."""
    n = F.greatest(F.size(values) - apart, F.lit(0))
    return F.zip_with(F.slice(values, 1, n), F.slice(values, apart + 1, n), lambda x, y: F.xxhash64(x, y))


def _without(text: str, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def measured(documents: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, host and the figures that the rules use, for each whole text.

    n_words, word_chars, n_symbols, n_lines (those with a word), n_dup_lines (equal to
    an earlier one) and n_repeat_words: words in windows of WINDOW_WORDS that occur twice
    or more in the text. All are 0 for a null or empty text. Other columns are ignored.
    """
    df = documents.select("doc_id", F.col(host).cast("string").alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    df = df.withColumn("words", F.array_remove(F.split("text", f"{SPACE}+"), ""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.translate(line, " \t\x0b\f\r", "") != "")
    df = df.select(
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        (F.length("text") - _without("text", " \t\n\x0b\f\r")).cast("long").alias("word_chars"),
        _without("text", SYMBOLS).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("runs"),
    )
    # The text is gone by now; runs of 2, 4 and 8 words are hashed from those half as long.
    apart = 1
    while apart < WINDOW_WORDS:
        df = df.withColumn("runs", _pairs("runs", apart))
        apart *= 2
    df = df.withColumn("repeats", F.size(F.array_distinct("runs")) < F.size("runs"))
    placed = F.when(F.col("repeats"), F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    df = df.withColumn("placed", placed)
    same = F.zip_with(
        "placed",
        F.slice("placed", 2, F.greatest(F.size("placed"), F.lit(1))),
        lambda x, y: F.when(x["hash"] == y["hash"], F.struct(x["at"].alias("one"), y["at"].alias("other"))),
    )
    df = df.withColumn("same", F.array_compact(same))
    covered = F.aggregate(
        F.sort_array(F.array_union("same.one", "same.other")),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("past")),
        lambda a, at: F.struct(
            (a["n"] + at + WINDOW_WORDS - F.greatest(at, a["past"])).alias("n"), (at + WINDOW_WORDS).alias("past")
        ),
        lambda a: a["n"],
    )
    return df.select(
        "doc_id",
        "host",
        "n_words",
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def host_rates(judged: DataFrame, host_excess: float = HOST_EXCESS) -> DataFrame:
    """Per host its documents, failures, shrunk failure rate, whether it is rejected and whether it is large; judged has host and failed. Null hosts are left out.

    The prior is a beta distribution with the mean of all documents and the strength
    that explains how much hosts differ beyond chance.
    """
    hosts = stored(judged.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failures")), "hosts")
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("n2"), F.sum("failures").alias("failures")).first()
    mean = total["failures"] / total["n"] if total["n"] else 0.0
    spread = hosts.agg(F.sum(F.col("n") * F.pow(F.col("failures") / F.col("n") - mean, 2))).first()[0] or 0.0
    chance = mean * (1 - mean)
    strength = float(total["n"] or 1)  # hosts that do not differ beyond chance: the prior decides
    if chance and total["hosts"] > 1:
        freedom = total["hosts"] - 1
        alike = (spread - chance * freedom) / (chance * (total["n"] - total["n2"] / total["n"] - freedom) or 1)
        if alike > 0:
            strength = max(1.0, min(strength, 1 / alike - 1))
    rate = (F.col("failures") + mean * strength) / (F.col("n") + strength)
    return hosts.withColumns({"rate": rate, "rejected": rate > mean + host_excess * (1 - mean), "large": F.col("n") * LARGE_HOSTS >= (total["n"] or 0)})


def with_host_rates(judged: DataFrame, host_excess: float = HOST_EXCESS) -> DataFrame:
    """judged with host_rate and host_rejected, both null without a host.

    Only documents of small hosts are shuffled to their host's rate, so no host
    brings a large share of all rows into one task.
    """
    rates = host_rates(judged, host_excess).select("host", F.col("rate").alias("host_rate"), F.col("rejected").alias("host_rejected"), "large")
    known = judged.join(F.broadcast(rates.where("large").drop("large")), "host", "left")
    small = F.col("host").isNotNull() & F.col("host_rate").isNull()
    return known.where(~small).unionByName(known.where(small).drop("host_rate", "host_rejected").join(rates.where("not large").drop("large"), "host", "left"))


def judged_documents(documents: DataFrame, host: str = "source", host_excess: float = HOST_EXCESS) -> DataFrame:
    """The figures of measured(), base_failed, host_rate and kept, one row per document row.

    base_failed: fewer than LEAST_WORDS words, or more than MOST_REPEATED of them in
    repeated windows. kept is false if base_failed, if more than MOST_SYMBOLS of the
    characters in words are symbols, or if the host is rejected: its shrunk failure rate
    lies more than host_excess of the way from that of all documents to 1. Repeated lines
    count as failures of the host only, as good texts have them too and can be rid of
    them. A document without a host is judged by itself.
    """

    def beyond(part: str, whole: str, limit: float) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0)) > limit

    base = (F.col("n_words") < LEAST_WORDS) | beyond("n_repeat_words", "n_words", MOST_REPEATED)
    own = base | beyond("n_symbols", "word_chars", MOST_SYMBOLS)
    failed = own | beyond("n_dup_lines", "n_lines", MOST_DUPLICATE_LINES)
    figures = stored(measured(documents, host).withColumns({"base_failed": base, "own_failed": own, "failed": failed}), "quality")
    return with_host_rates(figures, host_excess).withColumn("kept", ~F.col("own_failed") & ~F.coalesce("host_rejected", F.lit(False)))


def without_rejected(documents: DataFrame) -> DataFrame:
    """documents without those that are not kept; rows that share an id go if one of them does."""
    rejected = judged_documents(documents).where("not kept").select(F.col("doc_id").alias("rejected_id")).distinct()
    return documents.join(rejected, documents["doc_id"] == rejected["rejected_id"], "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's figures and verdict."""
    return judged_documents(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )
