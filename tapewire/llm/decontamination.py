"""Benchmark decontamination with suffix arrays over the training documents.

Documents are read in shards of a bounded number of words. Each shard gets a
suffix array of its word sequence, and every suffix of every benchmark text is
searched in it by bisection, suffixes that begin with the same words only once.
What is found grows with the documents, not with the number of items that share
a passage: a place where a passage occurs names one item that holds it, and the
match is extended along that item to both sides as far as the words agree. Which
items a document touches is kept as sets of items, one for each shared passage.

Benchmark texts reach the tasks in blocks of a bounded size, one pass over the
documents per block, and only one block is in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewire.llm.tables import stored, table
from tapewire.llm.wordhash import ALPHANUMERIC_WORD, word_hashes

WINDOW_WORDS = 13
BLOCK_BYTES = 8 << 20
SHARD_WORDS = 1 << 20
#: Item ids in one batch of results; a document has its own batch if it touches more.
BATCH_ITEMS = 1 << 19
MATCHES = "array<struct<first: int, past: int, item: string, item_first: int>>"


class SuffixArray:
    """The suffixes of a sequence of small positive numbers, sorted by their first depth entries.

    0 separates parts of the sequence: no match reaches across it, and suffixes
    that meet one within least entries are left out.
    """

    def __init__(self, sequence: np.ndarray, depth: int, least: int):
        self.sequence = np.concatenate([sequence, np.zeros(depth, sequence.dtype)])
        gap = np.cumsum(np.concatenate([[0], self.sequence == 0]))
        viable = np.flatnonzero(gap[least : least + len(sequence)] == gap[: len(sequence)])
        columns = [self.sequence[viable + k] for k in range(depth - 1, -1, -1)]
        self.order = viable[np.lexsort(columns)] if len(viable) else viable

    def ranges(self, queries: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of queries, the range of self.order whose suffixes begin with its first lengths entries."""
        return self._bisect(queries, lengths, False), self._bisect(queries, lengths, True)

    def _bisect(self, queries: np.ndarray, lengths: np.ndarray, beyond: bool) -> np.ndarray:
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(self.order))
        columns = np.arange(queries.shape[1])
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            suffix = self.sequence[self.order[middle][:, None] + columns]
            query = queries[open_]
            differs = (suffix != query) & (columns < lengths[open_][:, None])
            at = differs.argmax(1)
            rows = np.arange(len(at))
            smaller = suffix[rows, at] < query[rows, at]
            right = np.where(differs.any(1), smaller, beyond)
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        return low


class BenchmarkBlock:
    """The words of some benchmark texts, numbered, and their distinct windows.

    For each window: its length, the first place that holds it, and the number of
    the set of items that hold it.
    """

    def __init__(self, items: list[str], texts: list[str], window: int):
        words, starts = word_hashes(pa.array(texts, pa.large_string()), ALPHANUMERIC_WORD)
        self.items, self.vocabulary = items, np.unique(words)
        counts = np.diff(starts)
        # A separator after each text, and room for a window at the last one.
        self.starts = starts[:-1] + np.arange(len(items))
        self.sequence = np.zeros(len(words) + len(items) + window, np.int32)
        self.sequence[np.arange(len(words)) + np.repeat(np.arange(len(items)), counts)] = np.searchsorted(self.vocabulary, words) + 1
        n_windows = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
        item = np.repeat(np.arange(len(items)), n_windows)
        place = self.starts[item] + np.arange(len(item)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        inside = np.arange(window) < np.minimum(counts, window)[item][:, None]
        windows = np.where(inside, self.sequence[place[:, None] + np.arange(window)], 0)
        self.windows, first, same = np.unique(windows, axis=0, return_index=True, return_inverse=True)
        self.lengths, self.place = (self.windows > 0).sum(1), place[first]
        holders = np.unique(np.stack([same.ravel(), item], 1), axis=0)
        numbers: dict[bytes, int] = {}
        bounds = np.searchsorted(holders[:, 0], np.arange(len(first) + 1)).tolist()
        sets = [holders[low:high, 1].tobytes() for low, high in zip(bounds, bounds[1:])]
        self.item_set = np.array([numbers.setdefault(s, len(numbers)) for s in sets], np.int64)
        self.item_sets = [np.frombuffer(s, holders.dtype) for s in numbers]

    def numbered(self, words: np.ndarray) -> np.ndarray:
        """Each document word's number in the vocabulary, or 0."""
        if not len(self.vocabulary):
            return np.zeros(len(words), np.int32)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at + 1, 0).astype(np.int32)


def _extended(sequence: np.ndarray, at: np.ndarray, other: np.ndarray, other_at: np.ndarray, step: int) -> np.ndarray:
    """For each pair of places, how many words agree from there on in the direction of step. 0 agrees with nothing."""
    agree, open_ = np.zeros(len(at), np.int64), np.arange(len(at))
    while open_.size:
        # Both sequences end in 0, so stepping out at their beginning meets a 0 as well.
        word = sequence[at[open_] + step * agree[open_]]
        open_ = open_[(word != 0) & (word == other[other_at[open_] + step * agree[open_]])]
        agree[open_] += 1
    return agree


def _matches(block: BenchmarkBlock, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Matches of a shard as rows (text, first word, past last word, item, first word in the item), and rows (text, set of items)."""
    if not len(block.windows) or not len(words):
        return np.zeros((0, 5), np.int64), np.zeros((0, 2), np.int64)
    # One separator after each text, so that no suffix runs on into the next.
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    sequence = np.zeros(len(words) + len(starts) - 1, np.int32)
    sequence[np.arange(len(words)) + text] = block.numbered(words)
    separated = starts[:-1] + np.arange(len(starts) - 1)
    suffixes = SuffixArray(sequence, block.windows.shape[1], int(block.lengths.min()))
    low, high = suffixes.ranges(block.windows, block.lengths)
    hits = high - low
    window = np.repeat(np.arange(len(hits)), hits)
    place = suffixes.order[np.arange(len(window)) + np.repeat(low - (np.cumsum(hits) - hits), hits)]
    touched = np.unique(np.stack([np.searchsorted(separated, place, side="right") - 1, block.item_set[window]], 1), axis=0)
    # Windows that follow each other in the document and in the item that they name are one match.
    item_place, length = block.place[window], block.lengths[window]
    order = np.lexsort((place, place - item_place))
    place, item_place, length = place[order], item_place[order], length[order]
    begins = np.ones(len(place), bool)
    begins[1:] = (np.diff(place) != 1) | (np.diff(item_place) != 1)
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(place))[: len(first)] - 1
    past = place[last] + length[last]
    ahead = _extended(sequence, past, block.sequence, item_place[last] + length[last], 1)
    back = _extended(sequence, place[first] - 1, block.sequence, item_place[first] - 1, -1)
    place, past, item_place = place[first] - back, past + ahead, item_place[first] - back
    # The longest match from each place comes first; one that ends no later than an earlier one lies within it.
    order = np.lexsort((item_place, -past, place))
    place, past, item_place = place[order], past[order], item_place[order]
    longest = np.ones(len(place), bool)
    longest[1:] = past[1:] > np.maximum.accumulate(past)[:-1]
    place, past, item_place = place[longest], past[longest], item_place[longest]
    text = np.searchsorted(separated, place, side="right") - 1
    item = np.searchsorted(block.starts, item_place, side="right") - 1
    return np.stack([text, place - separated[text], past - separated[text], item, item_place - block.starts[item]], 1), touched


def _search(broadcast):
    """The step that adds one benchmark block's matches and items to each document row."""

    def results(batch: pa.RecordBatch, n_words: np.ndarray, block: BenchmarkBlock, matches: np.ndarray, touched: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The rows of batch with what was found in them, in batches with a bounded number of items."""
        spans, items = batch.column("matches").to_pylist(), batch.column("items").to_pylist()
        for text, first, past, item, item_first in matches.tolist():
            spans[text].append({"first": first, "past": past, "item": block.items[item], "item_first": item_first})
        bounds = np.searchsorted(touched[:, 0], np.arange(len(batch) + 1)).tolist()
        begin, held = 0, 0
        for row in range(len(batch)):
            sets = [block.item_sets[k] for k in touched[bounds[row] : bounds[row + 1], 1].tolist()]
            if sets:
                items[row] += [block.items[k] for k in np.unique(np.concatenate(sets)).tolist()]
            held += len(items[row])
            if held >= BATCH_ITEMS or row == len(batch) - 1:
                rows = slice(begin, row + 1)
                found = {"n_words": n_words[rows], "matches": spans[rows], "items": items[rows]}
                columns = [pa.array(found[f.name], f.type) if f.name in found else batch.column(f.name)[rows] for f in batch.schema]
                yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
                items[rows] = [None] * (row + 1 - begin)
                begin, held = row + 1, 0

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = broadcast.value
        for batch in batches:
            words, starts = word_hashes(batch.column("text"), ALPHANUMERIC_WORD)
            first = 0
            while first < len(batch):
                past = max(first + 1, int(np.searchsorted(starts, starts[first] + SHARD_WORDS, side="right")) - 1)
                found = _matches(block, words[starts[first] : starts[past]], starts[first : past + 1] - starts[first])
                yield from results(batch.slice(first, past - first), np.diff(starts[first : past + 1]), block, *found)
                first = past

    return shards


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of about block_bytes bytes of text; the caller holds one at a time."""
    items, texts, size, blocks = [], [], 0, 0
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("item is not null and text is not null")
    for item, text in rows.toLocalIterator():
        items.append(item)
        texts.append(text)
        size += len(text)
        if size >= block_bytes:
            yield BenchmarkBlock(items, texts, window)
            items, texts, size, blocks = [], [], 0, blocks + 1
    # Without any benchmark text an empty block still counts the documents' words.
    if texts or not blocks:
        yield BenchmarkBlock(items, texts, window)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document its longest verbatim matches with benchmark texts, and all items with a window in it.

    documents has doc_id and text, benchmark item_id and text; other columns are
    ignored. Returns one row per document row: doc_id, n_words, matches and items. A
    match has the first and past-last word in the document, an item that holds it (of
    several, one), and the first word in that item. It has at least window words, or
    is a whole item of fewer, and can't be extended within its item. Texts that are
    null or hold no word match nothing, as do items without an id; texts under a
    repeated item id count as one item.
    """
    empty = [F.lit(0).cast("long").alias("n_words"), F.expr(f"cast(array() as {MATCHES})").alias("matches"), F.expr("cast(array() as array<string>)").alias("items")]
    found = documents.select("doc_id", "text", *empty)
    context = documents.sparkSession.sparkContext
    broadcast = None
    for block in _blocks(benchmark, window, block_bytes):
        if broadcast is not None:
            # Storing the results so far ends the work with the block before.
            found = stored(found, "benchmark-matches")
            broadcast.unpersist()
        broadcast = context.broadcast(block)
        found = found.mapInArrow(_search(broadcast), found.schema)
    return found.select("doc_id", "n_words", "matches", F.array_sort(F.array_distinct("items")).alias("items"))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, share: float = 0.05) -> DataFrame:
    """Per document how many words benchmark windows cover, and by which items.

    Returns doc_id, n_words, n_hit, items (sorted as strings), and contaminated: at
    least one word is covered, and at least share of all words. See
    benchmark_matches for nulls, empty texts and repeated ids.
    """
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["first"].alias("first"), m["past"].alias("past"))))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("past")),
        lambda a, m: F.struct(
            (a["n"] + F.greatest(F.lit(0), m["past"] - F.greatest(m["first"], a["past"]))).cast("long").alias("n"),
            F.greatest(a["past"], m["past"]).alias("past"),
        ),
        lambda a: a["n"],
    )
    return benchmark_matches(documents, benchmark, window).select(
        "doc_id", "n_words", covered.alias("n_hit"), "items"
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.try_divide("n_hit", "n_words") >= share))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """documents without the rows whose id has a contaminated text."""
    bad = contamination(documents, benchmark).where("contaminated").select(F.col("doc_id").alias("contaminated_id")).distinct()
    return documents.join(bad, documents["doc_id"] == bad["contaminated_id"], "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's share of benchmark text, with a digest of the items found in it."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
