"""Language identification with error-correcting output codes.

Each language has a codeword of bits, any two of which differ in half their
places. One linear classifier per bit, over hashed byte n-grams, predicts that
bit. Decoding adds up the loss of every codeword under all classifiers' margins
and takes the language with the smallest, so a few wrong bits do no harm; a text
for which the runner-up comes close is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewire.llm.tables import id_and, table

BUCKETS = 1 << 14
SIZES = (1, 2, 3, 4)
SAMPLE_PER_LANGUAGE = 500
AMBIGUOUS_BELOW = 0.6
UNDETERMINED = "und"


def codewords(n: int) -> np.ndarray:
    """n rows of -1 and 1 from a Hadamard matrix: any two differ in half the places."""
    matrix = np.ones((1, 1), np.float32)
    while len(matrix) < n + 1:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    # The first row and column are constant and tell nothing.
    return matrix[1 : n + 1, 1:]


def ngram_features(text: bytes) -> np.ndarray:
    """Normalized counts of the text's byte n-grams, hashed into BUCKETS places."""
    counts = np.zeros(BUCKETS, np.float32)
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    for size in SIZES:
        if len(data) >= size:
            key = np.full(len(data) - size + 1, size, np.uint32)
            for k in range(size):
                key = key * np.uint32(0x01000193) ^ data[k : len(data) - size + 1 + k]
            key = (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
            counts += np.bincount(key, minlength=BUCKETS).astype(np.float32) / (len(key) * len(SIZES))
    np.sqrt(counts, out=counts)
    return counts


class LanguageModel:
    """One linear classifier per bit of the languages' codewords."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray):
        self.languages, self.weights, self.bias = languages, weights, bias
        self.codes = codewords(len(languages))

    @classmethod
    def fitted(cls, features: np.ndarray, langs: list[str], rounds: int = 300, rate: float = 2.0) -> LanguageModel:
        """Logistic regression for all bits at once, by gradient descent on languages weighted alike.

        features has one row of ngram_features per text, and langs its language.
        """
        languages = sorted(set(langs))
        codes = codewords(len(languages))
        label = np.searchsorted(languages, langs)
        weights, bias = np.zeros((BUCKETS, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
        share = (1 / np.bincount(label, minlength=len(languages))[label] / len(languages)).astype(np.float32)[:, None] if langs else None
        for _ in range(rounds if langs else 0):
            bits = codes[label]
            slope = -bits * share / (1 + np.exp(bits * (features @ weights + bias)))
            weights -= rate * 10 * (features.T @ slope)
            bias -= rate * slope.sum(0)
        return cls(languages, weights, bias)

    def predict(self, text: str) -> tuple[str, float, bool]:
        """The language, a score from 0 to 1 and whether the decision is close."""
        if not self.languages:
            return UNDETERMINED, 0.0, True
        margins = ngram_features(lowered(text)) @ self.weights + self.bias
        losses = np.logaddexp(0, -self.codes * margins).sum(1)
        chances = np.exp(losses.min() - losses)
        chances /= chances.sum()
        best = int(losses.argmin())
        return self.languages[best], float(chances[best]), bool(chances[best] < AMBIGUOUS_BELOW)


def lowered(text: str) -> bytes:
    return text.lower().encode("utf-8")


def _with_features(texts: DataFrame) -> DataFrame:
    """lang, order, and the features of each whole text as half-precision numbers."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [ngram_features(lowered(text.as_py())).astype(np.float16).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("order"), pa.array(packed, pa.binary())], names=["lang", "order", "features"])

    return texts.select("lang", "order", "text").mapInArrow(counted, "lang string, order long, features binary")


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model from the text and lang of labelled rows with doc_id and both.

    It learns from at most per_language different texts of each language, those with
    the smallest hash. Only their features, of a fixed size each, reach the driver.
    """
    rows = labelled.where("doc_id is not null and text is not null and lang is not null")
    rows = rows.select("doc_id", "lang", "text", F.xxhash64("text").alias("order"))
    by_hash = Window.partitionBy("lang").orderBy("order")
    picked = (
        rows.groupBy("lang", "order").agg(F.min("doc_id").alias("doc_id"))
        .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= per_language)
        .drop("place")
    )
    texts = rows.join(F.broadcast(picked), ["lang", "order", "doc_id"])
    sample = {(r["lang"], r["order"]): r["features"] for r in _with_features(texts).toLocalIterator()}
    features = np.empty((len(sample), BUCKETS), np.float32)
    for row, key in enumerate(sorted(sample)):
        features[row] = np.frombuffer(sample[key], np.float16)
    return LanguageModel.fitted(features, [lang for lang, _ in sorted(sample)])


def predicted_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """documents' doc_id with lang_pred, score and ambiguous, from each whole text.

    A text that is null or has no letter is "und" with score 0. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False).to_pylist()
            found = [
                shared.value.predict(text.as_py()) if has else (UNDETERMINED, 0.0, True)
                for text, has in zip(batch.column("text"), lettered)
            ]
            langs, scores, close = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(close, pa.bool_())],
                names=["doc_id", "lang_pred", "score", "ambiguous"],
            )

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(predict, id_and(rows, "lang_pred string, score double, ambiguous boolean"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is never learned from."""
    documents = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(documents.where(~held_out))
    return predicted_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
