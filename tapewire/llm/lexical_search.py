"""The highest-scoring documents for each query text, without scoring every document.

A document scores the sum of its impacts: what each of the query's terms adds, given how
rare the term is, how often the document holds it, and how long the document is. Posting
lists, sorted by document, hold these impacts, and a sparse table over them answers what
the greatest impact in any interval of documents is. The sum of these maxima over the
query's terms bounds every document of the interval.

A search starts with one interval of all documents and always splits the most promising
ones, each at the document with the greatest single impact, which it scores. It ends when
no interval can hold a document that belongs among the best.

Each task searches the documents it reads in segments of bounded size, and what it found
in one segment raises the bar for the next. Queries are taken in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewire.llm.tables import id_and, stored, table
from tapewire.llm.wordhash import ALPHANUMERIC_WORD, word_hashes

BEST = 50
#: Distinct query terms searched for at once, and postings held at once by a task.
BLOCK_TERMS = 1 << 20
SEGMENT_POSTINGS = 1 << 20
#: Intervals times terms looked at in one step.
STEP_CELLS = 1 << 14


def term_counts(texts: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The id, n (terms with repeats), terms (64-bit hashes, ascending) and counts of every text; null has none."""
    schema = id_and(texts, "n long, terms array<long>, counts array<int>", id_column)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, starts = word_hashes(batch.column("text"), ALPHANUMERIC_WORD)
            each = [np.unique(words[a:b].view(np.int64), return_counts=True) for a, b in zip(starts[:-1], starts[1:])]
            ends = np.cumsum([0, *(len(terms) for terms, _ in each)], dtype=np.int32)
            lists = [pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, t), *(e[k] for e in each)]).astype(t)) for k, t in ((0, np.int64), (1, np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column(id_column), pa.array(np.diff(starts), pa.int64()), *lists], names=schema.names)

    return texts.select(id_column, "text").mapInArrow(counted, schema)


def _postings(batch: pa.RecordBatch, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each term of the batch that is wanted: its row, its place in wanted, and its count."""
    lists = batch.column("terms")
    row = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
    terms = lists.flatten().to_numpy()
    place = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
    held = np.flatnonzero(wanted[place] == terms)
    return row[held], place[held], batch.column("counts").flatten().to_numpy()[held]


def _document_frequencies(index: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """In how many documents each wanted term occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(wanted), np.int64)
        for batch in batches:
            found += np.bincount(_postings(batch, wanted)[1], minlength=len(wanted))
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], names=["place", "df"])

    summed = index.select("terms", "counts").mapInArrow(counted, "place long, df long").groupBy("place").agg(F.sum("df").alias("df")).toArrow()
    frequencies = np.zeros(len(wanted), np.int64)
    frequencies[summed.column("place").to_numpy()] = summed.column("df").to_numpy()
    return frequencies


class Best:
    """The best documents seen so far for one query: greatest score first, then smallest id."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        first = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[first], ids[first]

    def open_to(self, bounds: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether a document with at most this score and at least this id can still enter."""
        if len(self.ids) < self.size:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (ids < self.ids[-1]))


class Segment:
    """The posting lists of some documents, one after another, with the range-maximum table over their impacts.

    ids ascend; term, doc (a place in ids) and impact describe one posting each.
    """

    def __init__(self, ids: np.ndarray, term: np.ndarray, doc: np.ndarray, impact: np.ndarray):
        self.ids = ids
        keys = term * len(ids) + doc
        order = np.argsort(keys)
        # The last entry stands for an empty interval.
        self.keys, self.impact = np.append(keys[order], np.iinfo(np.int64).max), np.append(impact[order], 0)
        longest = int(np.bincount(term).max(initial=1))
        self.level = np.frexp(np.arange(longest + 1))[1] - 1
        # greatest[k, i] is the posting with the greatest impact among the 2**k from i on.
        self.greatest = np.zeros((int(self.level[-1]) + 1, len(keys)), np.int32)
        self.greatest[0] = np.arange(len(keys))
        for k in range(1, len(self.greatest)):
            half, past = 1 << (k - 1), len(keys) - (1 << k) + 1
            self.greatest[k, :past] = self._greater(self.greatest[k - 1, :past], self.greatest[k - 1, half : half + past])

    def _greater(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        return np.where(self.impact[one] >= self.impact[two], one, two)

    def _maximum(self, first: np.ndarray, past: np.ndarray) -> np.ndarray:
        """The posting with the greatest impact from first to past (exclusive), both within one list."""
        filled = past > first
        first, past = np.where(filled, first, 0), np.where(filled, past, 1)
        level = self.level[past - first]
        found = self._greater(self.greatest[level, first], self.greatest[level, past - (1 << level)])
        return np.where(filled, found, len(self.keys) - 1)

    def _bounded(self, low: np.ndarray, past: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Intervals of documents as rows of low, past, bound and the document to split at; first and end delimit their postings per term."""
        top = self._maximum(first, end)
        impact = self.impact[top]
        strongest = top[np.arange(len(top)), impact.argmax(1)]
        return np.stack([low, past, impact.sum(1), self.keys[strongest] % len(self.ids)], 1)

    def search(self, terms: np.ndarray, best: Best) -> None:
        """Add to best what belongs there, for a query of these terms."""
        base = terms * len(self.ids)
        ends = np.searchsorted(self.keys, np.stack([base, base + len(self.ids)]))
        base = base[ends[1] > ends[0]]
        if not len(base):
            return
        waiting = self._bounded(np.array([0]), np.array([len(self.ids)]), *ends[:, None, ends[1] > ends[0]])
        width, widest = 1, max(1, STEP_CELLS // len(base))
        while len(waiting):
            waiting = waiting[np.lexsort((waiting[:, 0], -waiting[:, 2]))]
            low, past, _, split = waiting[:width].T
            first, end, at = np.searchsorted(self.keys, base + np.stack([low, past, split])[:, :, None])
            held = self.keys[at] == base + split[:, None]
            best.add(np.where(held, self.impact[at], 0).sum(1), self.ids[split])
            halves = [self._bounded(low, split, first, at), self._bounded(split + 1, past, at + held, end)]
            waiting = np.concatenate([waiting[width:], *halves])
            waiting = waiting[best.open_to(waiting[:, 2], self.ids[np.minimum(waiting[:, 0], len(self.ids) - 1)])]
            width = min(2 * width, widest)


def _searched(index: DataFrame, queries: list[np.ndarray], wanted: np.ndarray, weights: np.ndarray, documents: int, length: int, size: int) -> DataFrame:
    """(query, doc_id, score): the best documents of every task for each query, given by places of its terms in wanted."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
        held, postings = [], 0
        for batch in batches:
            row, term, count = _postings(batch, wanted)
            n = batch.column("n").to_numpy()[row]
            scale = 1000 * count.astype(np.int64) + 20 * (50 + 50 * n * documents // length)
            impact = weights[term] * (1_000_000_000 * count.astype(np.int64) // scale)
            ids = batch.column("doc_id").to_numpy()
            held.append((ids, term, row + sum(len(h[0]) for h in held), impact))
            postings += len(row)
            if postings >= SEGMENT_POSTINGS:
                yield segment(held)
                held, postings = [], 0
        if postings:
            yield segment(held)

    def segment(held: list) -> Segment:
        ids, term, doc, impact = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        return Segment(ids[order], term, place[doc], impact)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(size) for _ in queries]
        for part in segments(batches):
            for terms, found in zip(queries, best):
                part.search(terms, found)
        numbers = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        columns = [np.concatenate([np.zeros(0, np.int64), *(getattr(b, c) for b in best)]) for c in ("ids", "scores")]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (numbers, *columns)], names=["query", "doc_id", "score"])

    return index.select(F.col("doc_id").cast("long").alias("doc_id"), "n", "terms", "counts").mapInArrow(search, "query long, doc_id long, score long")


def ranked_documents(documents: DataFrame, queries: DataFrame, size: int = BEST, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """item_id, rank (from 1), doc_id and score: the best documents for each query, at most size.

    documents has doc_id, an integer, and text; queries has item_id and text. Terms are runs
    of digits, letters and characters beyond ASCII, with A-Z in lower case. Equal scores rank
    by ascending doc_id, and documents without a term of the query are no results. A null
    text has no terms. Rows without an id are left out, on both sides. Query rows that share
    an item_id are one query; document rows that share a doc_id are documents of their own.
    """
    spark = documents.sparkSession
    index = stored(term_counts(documents.where("doc_id is not null")), "index")
    totals = index.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    items = term_counts(queries.where("item_id is not null"), "item_id").groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    items = stored(items, "queries")
    blocks = math.ceil((items.agg(F.sum(F.size("terms"))).first()[0] or 0) / block_terms)
    found = spark.createDataFrame([], id_and(items, "doc_id long, score long", "item_id"))
    for block in range(blocks if totals[0] else 0):
        asked = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        terms = [np.asarray(t.values) for t in asked.column("terms")]
        wanted = np.unique(np.concatenate([np.zeros(0, np.int64), *terms]))
        if not len(wanted):
            continue
        frequency = _document_frequencies(index, wanted)
        weights = np.array([math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
        best = _searched(index, [np.searchsorted(wanted, t) for t in terms], wanted, weights, totals[0], totals[1], size)
        named = spark.createDataFrame(pa.table({"query": np.arange(len(asked)), "item_id": asked.column("item_id")}))
        found = found.union(best.join(named, "query").select("item_id", "doc_id", "score"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= size).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest in wording to each benchmark item."""
    return ranked_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
