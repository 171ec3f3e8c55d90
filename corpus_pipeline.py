"""The corpus pipeline: documents from quality rules to token ids.

Each stage takes all documents that the one before it kept. All but the last return
the columns of documents; the last returns the token ids and the text decoded from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewire.llm.bpe import encoded_and_decoded
from tapewire.llm.decontamination import without_contaminated
from tapewire.llm.line_dedup import without_repeated_lines
from tapewire.llm.ngram_join import one_of_each_group
from tapewire.llm.quality import without_rejected
from tapewire.llm.tables import passing_folders, stored, table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that fail the rules or come from hosts that mostly fail them."""
    return without_rejected(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without lines that repeat earlier ones; n_chars follows the text."""
    return without_repeated_lines(docs).withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: those that share 80 % of their runs of five words."""
    return one_of_each_group(docs, words=5, percent=80)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that hold benchmark texts."""
    return without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, ids and decoded text."""
    return encoded_and_decoded(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in sf_dir, each stored before the next reads it.

    Once a stage's result is stored, what it worked on is deleted: the steps within it and
    the result of the stage before.
    """
    docs, before = table(spark, sf_dir, "documents"), []
    for _, stage in STAGES:
        with passing_folders(spark) as folders:
            docs = stored(stage(spark, docs, sf_dir), "pipeline")
            result = folders.pop()
            folders += before
        before = [result]
    return docs
