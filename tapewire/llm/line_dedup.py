"""Near-duplicate lines across documents, found in their deletion neighbourhoods.

Lines with the same words are copies, however short. Two longer lines are near copies
if one word inserted, removed or replaced turns one into the other. The case of A-Z and
the kind of white space are ignored. Dropping the word at issue from both leaves the
same words, so every such line emits hashes of itself with each word left out, and equal
hashes meet. Only the earliest line of a hash is kept to compare with, never all pairs.

Few lines have such a neighbour at all, and those share their first or their last half.
Halves are compared first, and only lines that share one emit their neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewire.llm.tables import id_and, stored, table
from tapewire.llm.wordhash import PRIME, SPACED_WORD, mixed, powers, word_hashes

#: In shorter lines one other word says something else.
LEAST_WORDS_NEAR = 10
WHOLE, REPLACED, DROPPED = (np.uint64(k) for k in (1, 2, 3))


class WordRuns:
    """Hashes of runs of words within lines, whose words lie one after another."""

    def __init__(self, words: np.ndarray, starts: np.ndarray):
        self.starts, self.counts = starts[:-1], np.diff(starts)
        self.place = np.arange(len(words)) - np.repeat(self.starts, self.counts)
        power, self.inverse = powers(1 << int(self.counts.max(initial=1)).bit_length())
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power[self.place])])

    def run(self, line: np.ndarray, first: np.ndarray, past: np.ndarray) -> np.ndarray:
        """Of words first to past (exclusive) of each given line."""
        at = self.starts[line]
        return (self.sums[at + past] - self.sums[at + first]) * self.inverse[first]

    def whole(self, line: np.ndarray) -> np.ndarray:
        return mixed(self.run(line, 0 * line, self.counts[line]) + self.counts[line].astype(np.uint64))

    def halves(self, line: np.ndarray) -> np.ndarray:
        """Four keys per line: first and last half of its own number of words, and of one fewer."""
        n, keys = self.counts[line], []
        for words in (n, n - 1):
            half = words // 2
            for side, first in ((0, 0 * n), (1, n - half)):
                keys.append(mixed(self.run(line, first, first + half) + (2 * words + side).astype(np.uint64) * np.uint64(PRIME)))
        return np.stack(keys, 1)

    def without_each(self, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word of the lines its place, and the hash of the line without it."""
        n = self.counts[line]
        of = np.repeat(line, n)
        place = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        power, _ = powers(len(self.inverse))
        rest = self.run(of, place + 1, self.counts[of]) * power[place]
        return place, mixed(self.run(of, 0 * place, place) + rest + (self.counts[of] - 1).astype(np.uint64))


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For every line of the texts its text's row and its number from 0, and the lines."""
    split = pc.split_pattern(texts.fill_null("").cast(pa.large_string()), "\n")
    offsets = split.offsets.to_numpy()
    row = np.repeat(np.arange(len(split)), np.diff(offsets))
    return row, np.arange(len(row)) - (offsets[:-1] - offsets[0])[row], split.flatten()


def _listed(values: np.ndarray) -> pa.Array:
    """A list of the values of each row of a matrix."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.reshape(-1).view(np.int64))


def _texts(documents: DataFrame) -> DataFrame:
    """doc_id, text and text_key of the rows; the key tells apart texts whose rows share an id."""
    return documents.select("doc_id", "text").where("doc_id is not null").withColumn("text_key", F.xxhash64("text"))


def line_keys(documents: DataFrame) -> DataFrame:
    """doc_id, text_key, line_no (from 0), whole and halves of every line that has a word.

    whole is a hash of the line's words; halves is null for lines too short for near copies.
    """
    schema = id_and(documents, "text_key long, line_no int, whole long, halves array<long>")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, number, lines = _lines(batch.column("text"))
            runs = WordRuns(*word_hashes(lines, SPACED_WORD))
            line = np.flatnonzero(runs.counts)
            short = pa.array(runs.counts[line] < LEAST_WORDS_NEAR)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).take(pa.array(row[line])) for c in ("doc_id", "text_key")),
                    pa.array(number[line].astype(np.int32)),
                    pa.array(runs.whole(line).view(np.int64)),
                    pc.if_else(short, pa.scalar(None, pa.list_(pa.int64())), _listed(runs.halves(line))),
                ],
                names=schema.names,
            )

    return _texts(documents).mapInArrow(keys, schema)


def _neighbourhoods(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, text_key, line_no, words, keys) for the wanted lines; keys are their neighbourhood.

    keys holds the line itself, then per word the line with it replaced, then with it dropped.
    """
    numbers = wanted.groupBy("doc_id", "text_key").agg(F.collect_set("line_no").alias("numbers"))
    texts = _texts(documents).join(numbers, ["doc_id", "text_key"])
    schema = id_and(texts, "text_key long, line_no int, words array<long>, keys array<long>")

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, number, lines = _lines(batch.column("text"))
            sought = batch.column("numbers")
            first = np.searchsorted(row, np.arange(len(batch)))
            line = np.sort(np.repeat(first, pc.list_value_length(sought).to_numpy()) + sought.flatten().to_numpy())
            words, starts = word_hashes(lines.take(pa.array(line)), SPACED_WORD)
            runs, line_all = WordRuns(words, starts), np.arange(len(line))
            place, without = runs.without_each(line_all)
            n = runs.counts
            keys = np.empty(2 * len(words) + len(line), np.uint64)
            begins = 2 * starts[:-1] + line_all
            keys[begins] = mixed(runs.whole(line_all) + WHOLE)
            at = np.repeat(begins, n) + 1 + place
            keys[at] = mixed(without * np.uint64(PRIME) + (place.astype(np.uint64) << np.uint64(2)) + REPLACED)
            keys[at + np.repeat(n, n)] = mixed(without + WHOLE)
            ends = np.append(begins, len(keys)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).take(pa.array(row[line])) for c in ("doc_id", "text_key")),
                    pa.array(number[line].astype(np.int32)),
                    pa.ListArray.from_arrays(starts.astype(np.int32), words.view(np.int64)),
                    pa.ListArray.from_arrays(ends, keys.view(np.int64)),
                ],
                names=schema.names,
            )

    return texts.mapInArrow(neighbours, schema)


def within_one_edit(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether inserting, removing or replacing at most one element turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    differs = np.flatnonzero(a != b[: len(a)])
    if not len(differs):
        return True
    k = differs[0]
    return bool((a[k + 1 :] == b[k + 1 :]).all()) if len(a) == len(b) else bool((a[k:] == b[k + 1 :]).all())


def _verified(pairs: DataFrame) -> DataFrame:
    """The pairs whose words and other_words are within one edit, without these."""
    kept = pairs.drop("words", "other_words").schema

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[np.asarray(x.values) for x in batch.column(c)] for c in ("words", "other_words")]
            near = pa.array([within_one_edit(a, b) for a, b in zip(*sides)], pa.bool_())
            yield batch.select(kept.fieldNames()).filter(near)

    return pairs.mapInArrow(check, kept)


def near_copies(documents: DataFrame, firsts: DataFrame) -> DataFrame:
    """line and earlier, places of near copies: each line of firsts that has one, with the earliest.

    firsts has one row (first, whole, halves) per different line; places are structs of
    doc_id, text_key and line_no.
    """
    halves = firsts.where("halves is not null").select(F.explode("halves").alias("half"), "first")
    shared = halves.groupBy("half").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high").select(F.col("half").alias("shared_half"))
    wanted = halves.join(shared, F.col("half") == F.col("shared_half"), "left_semi").select("first.*").distinct()
    near = stored(_neighbourhoods(documents, wanted).withColumn("line", F.struct("doc_id", "text_key", "line_no")).drop("doc_id", "text_key", "line_no"), "lines")
    # Replaced words meet replaced words; a line with a word dropped meets only whole lines.
    n = F.size("words")
    keys = near.select("line", n.alias("n"), F.posexplode("keys").alias("at", "key")).select("line", "key", (F.col("at") <= F.col("n")).alias("free"))
    met = keys.groupBy("key").agg(F.min("line").alias("any"), F.max("line").alias("last"), F.min(F.when(F.col("free"), F.col("line"))).alias("whole"))
    met = met.where(F.col("any") < F.col("last")).withColumnRenamed("key", "met_key")
    partner = F.when(F.col("free"), F.col("any")).otherwise(F.col("whole"))
    pairs = keys.join(met, F.col("key") == F.col("met_key")).select("line", partner.alias("earlier")).where("earlier < line").distinct()
    words = near.select("line", "words")
    others = near.select(F.col("line").alias("other"), F.col("words").alias("other_words"))
    checked = _verified(pairs.join(words, "line").join(others, F.col("earlier") == F.col("other")).select("line", "earlier", "words", "other_words"))
    return checked.groupBy("line").agg(F.min("earlier").alias("earlier"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Per text the lines that repeat an earlier one: doc_id, text_key, and repeats, structs of line_no, earlier_doc and earlier_line.

    Earlier means in a document with a smaller doc_id, or further up in the same one.
    Lines count as copies if they have the same words, of which there must be one, and
    those of at least LEAST_WORDS_NEAR words also if they differ in one. A line goes if any
    earlier one is its copy, even one that goes itself, so of a text that was edited again and
    again only the first version stays. Rows without repeats, and those with a null id or text, are left out. Rows that
    share a doc_id have their texts' hashes, text_key, to tell them apart and put them in
    order; rows equal in both count as one. Other columns are ignored.
    """
    lines = stored(line_keys(documents), "lines")
    place = F.struct("doc_id", "text_key", "line_no")
    firsts = stored(lines.groupBy("whole").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.first("halves").alias("halves")), "firsts")
    near = near_copies(documents, firsts.select("first", "halves"))
    gone = firsts.join(near, F.col("first") == F.col("line"), "left").where("first < last or earlier is not null").select(
        F.col("whole").alias("repeated"), "first", "earlier"
    )
    found = lines.join(gone, F.col("whole") == F.col("repeated")).withColumn("of", F.coalesce("earlier", "first")).where(F.col("of") < place)
    repeat = F.struct("line_no", F.col("of.doc_id").alias("earlier_doc"), F.col("of.line_no").alias("earlier_line"))
    return found.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(repeat)).alias("repeats"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """documents with repeated lines cut from their texts; a document of which no word is left goes."""
    # The columns travel in one struct, so that their names can't clash with those used here.
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    same = (F.col("row.doc_id") == F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_key"))
    joined = rows.join(repeated_lines(documents), same, "left").select("row", F.col("repeats.line_no").alias("numbers"))
    names = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts, kept = batch.column("row"), [], []
            for text, numbers in zip(rows.field("text"), batch.column("numbers")):
                text = text.as_py()
                if numbers.is_valid:
                    gone = set(numbers.as_py())
                    text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
                    kept.append(bool(text.strip()))
                else:
                    kept.append(True)
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if f.name == "text" else rows.field(k) for k, f in enumerate(rows.type)]
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(kept, pa.bool_()))

    return joined.mapInArrow(cut, documents.schema)


def document_line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of lines, how many repeat earlier ones, and which."""
    documents = table(spark, data_dir, "documents")
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long")
    counted = documents.select("doc_id", F.xxhash64("text").alias("text_key"), n_lines.alias("n_lines"))
    return counted.join(repeated_lines(documents), ["doc_id", "text_key"], "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("repeats"), F.lit(0)).cast("long").alias("n_repeats"), "repeats"
    )
