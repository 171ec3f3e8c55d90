"""Scores forum titles from bearish (0) to bullish (1), as learned from verdicts on the same stocks."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewire.functions.codes import code_of_symbol
from tapewire.operators.stock_links import runs_of

FEATURES = 1 << 17
REGULARISATION = 1e-4


def labelled_titles(titles: DataFrame, verdicts: DataFrame) -> DataFrame:
    """titles plus label, the bullish share of the next day's bullish and bearish verdicts on the title's stock."""
    share = F.avg((F.col("sentiment") == "bullish").cast("double"))
    opinions = verdicts.where("sentiment != 'neutral'").groupBy("code", F.date_sub("report_date", 1).alias("day")).agg(share.alias("label"))
    return titles.withColumn("code", code_of_symbol(F.col("symbol"))).join(opinions, ["code", "day"], "left").drop("code")


def _with_features(titles: DataFrame) -> DataFrame:
    """Characters and pairs of them, and the whole title, so that any two titles can be told apart."""
    pieces = titles.withColumn("pieces", F.concat(runs_of(F.col("title"), [1, 2]), F.array(F.concat(F.lit("="), "title"))))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="pieces", outputCol="features").transform(pieces).drop("pieces")


def scored_titles(labelled: DataFrame) -> DataFrame:
    """labelled (title, label and other columns) plus score, null if nothing is labelled.

    A label between 0 and 1 counts as that much of a bullish title and the rest of a
    bearish one. Equal titles are one training row, however often they were posted. The
    model is fitted on the executors; the driver holds one number per feature.
    """
    sums = labelled.where("label is not null").groupBy("title").agg(F.sum("label").alias("bullish"), F.sum(1 - F.col("label")).alias("bearish"))
    sides = F.array(*[F.struct(F.lit(value).alias("side"), F.col(c).alias("weight")) for value, c in ((1.0, "bullish"), (0.0, "bearish"))])
    training = _with_features(sums).select("features", F.inline(sides)).where("weight > 0").persist()
    try:
        if training.isEmpty():
            return labelled.withColumn("score", F.lit(None).cast("double"))
        model = LogisticRegression(featuresCol="features", labelCol="side", weightCol="weight", regParam=REGULARISATION, standardization=False).fit(training)
    finally:
        training.unpersist()
    scored = model.transform(_with_features(labelled))
    return scored.select(*labelled.columns, vector_to_array("probability")[1].alias("score"))
