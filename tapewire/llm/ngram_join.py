"""Size-aware similarity join of documents on their word n-grams, and the groups that it links.

Small sets enumerate subsets: whatever two similar sets share is a subset of both that
lacks only a few elements, so both emit its hash. Large sets are found through inverted
lists. A list per n-gram would be long for every common phrase, so a set is cut into
parts by the hash of its elements instead, with more parts than similar sets can differ
in elements: some part is then equal in both, and there is one list per part's content.
Empty parts have no list, as they are equal in unrelated sets too. A set with so few filled
parts that a similar one can differ in all of them is cut once more, by other hashes.
Where one way gives way to the other follows from their costs.

Lists are never expanded into pairs. All sets on a list join the group of its smallest
member; groups are compared in blocks inside tasks, and only links that connect sets
not yet connected leave a task. Sets first meet as profiles, the numbers of their elements
in equal ranges of hashes. Two profiles bound what their sets can share, which rules out
most that only have a passage in common, at an eighth of the sets' size or less.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewire.llm.components import components
from tapewire.llm.tables import id_and, stored, table
from tapewire.llm.wordhash import PRIME, SPACED_WORD, mixed, shingle_hashes, word_hashes

SHINGLE_WORDS = 3
PERCENT = 90
SCAN_COST = 8
CLASS_RATIO = 1.5
SPARE_PARTS = 2
PARTS_PER_SPARE = 8
MOST_CUTS = 8
BLOCK_SETS = 512
COLUMNS = 8192


class Signatures:
    """The keys of a set: two sets with a Jaccard similarity of percent or more share at least one."""

    def __init__(self, percent: int):
        self.percent = percent
        size = 1
        while self._subsets(size) <= SCAN_COST * self._parts(int(size * CLASS_RATIO)):
            size += 1
        self.boundary = size  # sets from this size on are large
        self.limits = [size]

    def _missing(self, size: int) -> int:
        """How many elements of a set can be missing from a similar one."""
        return size - -(-size * self.percent // 100)

    def _subsets(self, size: int) -> int:
        return sum(comb(size, k) for k in range(self._missing(size) + 1))

    def _parts(self, largest: int) -> int:
        """One more part than similar sets of at most this size differ in elements, and some to spare, as parts can be empty."""
        differing = self._differing(largest, largest)
        return differing + 1 + SPARE_PARTS + differing // PARTS_PER_SPARE

    def _differing(self, size: int, largest: int) -> int:
        """In how many elements a set of this size and a similar one can differ, both of at most the largest size."""
        return min(size * (100 - self.percent) // self.percent, 2 * largest * (100 - self.percent) // (100 + self.percent))

    def _class(self, size: int) -> int:
        while self.limits[-1] <= size:
            self.limits.append(int(np.ceil(self.limits[-1] * CLASS_RATIO)))
        return int(np.searchsorted(self.limits, size, side="right")) - 1

    def keys(self, elements: np.ndarray) -> np.ndarray:
        """elements: the distinct 64-bit hashes of a set, sorted."""
        size, found = len(elements), []
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(elements ^ np.uint64(PRIME)))])
        if size < self.boundary:
            values = np.diff(sums)
            for missing in range(self._missing(size) + 1):
                left_out = np.array([values[list(c)].sum(dtype=np.uint64) for c in combinations(range(size), missing)], np.uint64)
                found.append(mixed(sums[-1] - left_out + np.uint64(size - missing)))
        largest_partner = size * 100 // self.percent
        if largest_partner >= self.boundary:
            for k in range(self._class(max(size, self.boundary)), self._class(largest_partner) + 1):
                self._class(self.limits[k] + 1)
                found += self._part_keys(elements, sums, k, self.limits[k + 1] - 1)
        return np.concatenate(found).view(np.int64)

    def _part_keys(self, elements: np.ndarray, sums: np.ndarray, size_class: int, largest: int) -> list[np.ndarray]:
        """Keys of the filled parts, from as many cuts as it takes.

        Similar sets that share no filled part differ in every one, so both have too few
        and both are cut again. Sets that no cut spreads well enough have a key per element.
        """
        parts, differing, found = self._parts(largest), self._differing(len(elements), largest), []
        for cut in range(MOST_CUTS):
            if cut:
                elements = np.sort(mixed(elements + np.uint64(PRIME)))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(elements ^ np.uint64(PRIME)))])
            edges = np.concatenate([[0], np.searchsorted(elements, _edges(parts)), [len(elements)]])
            keys = mixed((sums[edges[1:]] - sums[edges[:-1]]) * np.uint64(PRIME) + np.arange(parts, dtype=np.uint64) + np.uint64(size_class << 32))
            found.append(keys[edges[1:] > edges[:-1]])
            if len(found[-1]) > differing:
                return found
        return [*found, mixed(elements + np.uint64(size_class))]


@lru_cache(256)
def _edges(parts: int) -> np.ndarray:
    return np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    return shingle_hashes(*word_hashes(texts, SPACED_WORD), words)


def profile(elements: np.ndarray) -> np.ndarray:
    """How many of a set's elements lie in each of 2**k equal ranges of hashes, about one to two on average."""
    bits = max(1, len(elements).bit_length() - 1)
    counts = np.bincount((elements >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8)


def possibly_similar(sizes: np.ndarray, profiles: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each set can be similar to another one, as far as their profiles tell.

    Similar sets' profiles are equally long, or one is twice as long and is folded.
    """
    found, lengths = np.zeros(len(sizes), bool), np.array([len(p) for p in profiles])
    for length in np.unique(lengths):
        at = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        held = np.stack([profiles[k].reshape(length, -1).sum(1, dtype=np.int32) for k in at])
        size, folded = sizes[at], lengths[at] > length
        for k in np.flatnonzero(~found[at]):
            common = np.minimum(held, held[k]).sum(1)
            partners = (100 * common >= percent * (size + size[k] - common)) & ~(folded & folded[k])
            partners[k] = False
            if partners.any():
                found[at[k]] = True
                found[at[partners]] = True
    return found


def signed_sets(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, the size of its set of n-grams, a 128-bit identity of the set, its profile and its keys."""
    schema = id_and(documents, "n long, one long, two long, profile binary, keys array<long>")

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = Signatures(percent)
        for batch in batches:
            sets = _sets(batch.column("text"), words)
            one = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            two = np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            keys = [signatures.keys(s) if len(s) else np.zeros(0, np.int64) for s in sets]
            listed = pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)], dtype=np.int32), np.concatenate([np.zeros(0, np.int64), *keys]))
            profiles = pa.array([profile(s).tobytes() for s in sets], pa.binary())
            columns = [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(one), pa.array(two), profiles, listed]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.select("doc_id", "text").mapInArrow(signed, schema)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of every two of a block's sets."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count > 1)
    place = np.full(len(count), -1)
    place[shared] = np.arange(len(shared))
    at = place[column]
    row, at = row[at >= 0], at[at >= 0]
    order = np.argsort(at, kind="stable")
    row, at = row[order], at[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, len(shared), COLUMNS):
        low, high = np.searchsorted(at, [first, first + COLUMNS])
        held = np.zeros((len(sets), min(COLUMNS, len(shared) - first)), np.float32)
        held[row[low:high], at[low:high] - first] = 1
        total += held @ held.T
    return total.astype(np.int64)


def connecting_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """As few links between similar sets as connect all that are connected."""
    sizes = np.array([len(s) for s in sets])
    common = _overlaps(sets)
    similar = 100 * common >= percent * (sizes[:, None] + sizes - common)
    links, waiting = [], np.ones(len(ids), bool)
    for start in range(len(ids)):
        if not waiting[start]:
            continue
        waiting[start] = False
        reached = [start]
        while reached:
            here = reached.pop()
            found = np.flatnonzero(similar[here] & waiting)
            waiting[found] = False
            links += [(int(ids[here]), int(ids[k])) for k in found]
            reached += found.tolist()
    return links


def _without_contained(members: DataFrame) -> DataFrame:
    """members (hub, set_id) without groups that lie within another one, whose comparison covers them.

    The sets of a family of near copies share many lists, each with a smallest set of its own.
    """
    tops = members.groupBy(F.col("set_id").alias("member")).agg(F.min("hub").alias("top"))
    spread = members.join(tops, F.col("set_id") == F.col("member")).groupBy(F.col("hub").alias("group")).agg(F.min("top").alias("low"), F.max("top").alias("high"))
    whole = spread.where((F.col("low") < F.col("high")) | (F.col("low") == F.col("group"))).select("group")
    return members.join(whole, F.col("hub") == F.col("group"), "left_semi")


def _groups(keyed: DataFrame) -> DataFrame:
    """(hub, set_id, i, j): the blocks of groups in which each set is compared; keyed has set_id and keys."""
    # The keys are by far the most rows here: a window shuffles them once, a join with their smallest sets twice.
    on_list = Window.partitionBy("key")
    lists = keyed.select(F.explode("keys").alias("key"), "set_id").select("set_id", F.min("set_id").over(on_list).alias("hub"), F.max("set_id").over(on_list).alias("last"))
    members = _without_contained(stored(lists.where("last > hub").select("hub", "set_id").distinct(), "groups"))
    sizes = members.groupBy("hub").agg(F.ceil(F.count("*") / F.lit(BLOCK_SETS)).alias("blocks")).withColumnRenamed("hub", "group")
    block = F.pmod(F.xxhash64("set_id"), "blocks")
    dealt = members.join(sizes, members["hub"] == sizes["group"]).select("hub", "set_id", block.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    return dealt.select("hub", "set_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def _worth_comparing(groups: DataFrame, keyed: DataFrame, percent: int) -> DataFrame:
    """The rows of groups whose sets can be similar to another one of their block."""
    profiles = keyed.select(F.col("set_id").alias("profiled"), "n", "profile")
    blocks = groups.join(profiles, F.col("set_id") == F.col("profiled")).groupBy("hub", "i", "j").agg(F.collect_list(F.struct("set_id", "n", "profile")).alias("sets"))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for row in batch.column("sets"):
                fields = row.values
                profiles = [np.frombuffer(b.as_buffer(), np.uint8) for b in fields.field("profile")]
                kept.append(fields.field("set_id").filter(pa.array(possibly_similar(fields.field("n").to_numpy(), profiles, percent))))
            ends = np.cumsum([0, *map(len, kept)], dtype=np.int32)
            sets = pa.ListArray.from_arrays(ends, pa.concat_arrays([pa.array([], pa.int64()), *kept]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("hub", "i", "j")), sets], names=["hub", "i", "j", "sets"])

    return blocks.mapInArrow(possible, "hub long, i long, j long, sets array<long>").select("hub", F.explode("sets").alias("set_id"), "i", "j")


def similar_links(documents: DataFrame, keyed: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Links (node, other) that connect all similar sets; keyed has one row (set_id, n, profile, keys) per different set."""
    groups = stored(_worth_comparing(_groups(keyed), keyed, percent), "blocks")
    wanted = groups.select(F.col("set_id").alias("wanted")).distinct()
    texts = documents.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("wanted"), "left_semi")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([s.tobytes() for s in _sets(batch.column("text"), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed], names=["doc_id", "packed"])

    schema = id_and(texts, "packed binary")
    sets = texts.mapInArrow(with_sets, schema)
    blocks = groups.join(sets, F.col("set_id") == F.col("doc_id")).groupBy("hub", "i", "j").agg(F.collect_list(F.struct("set_id", "packed")).alias("sets"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for row in batch.column("sets"):
                fields = row.values
                ids = fields.field("set_id").to_numpy(zero_copy_only=False)
                links += connecting_links(ids, [np.frombuffer(b.as_buffer(), np.uint64) for b in fields.field("packed")], percent)
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in links], pa.int64()) for k in (0, 1)], names=["node", "other"])

    return blocks.select("sets").mapInArrow(compared, "node long, other long")


def similar_groups(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over links, for each document row.

    Two documents link if their sets of n-grams of words have a Jaccard similarity of
    percent or more. A text of fewer words than that, but not none, has its whole
    sequence as one n-gram; a null text or one without words links with nothing. doc_id
    is an integer; rows without one are returned with a null component_id. Rows that
    repeat an id count as texts of the same document. Other columns are ignored.
    percent must be 50 or more.
    """
    if percent < 50:
        raise ValueError("sets are compared from a similarity of 50 percent on")
    signed = stored(signed_sets(documents, words, percent), "sets")
    filled = signed.where("n > 0 and doc_id is not null")
    classes = stored(filled.groupBy("one", "two").agg(F.min("doc_id").cast("long").alias("set_id")), "classes")
    same = filled.select(F.col("doc_id").cast("long").alias("doc"), "one", "two").join(classes, ["one", "two"]).where("doc != set_id")
    # The keys take no part in finding equal sets, as they are most of what a set has.
    first = [filled["one"] == classes["one"], filled["two"] == classes["two"], filled["doc_id"].cast("long") == classes["set_id"]]
    keyed = filled.join(classes, first, "left_semi").select(F.col("doc_id").cast("long").alias("set_id"), "n", "profile", "keys")
    links = similar_links(documents, keyed, words, percent)
    found = components(links.union(same.select(F.col("doc").alias("node"), F.col("set_id").alias("other"))))
    return signed.join(found, signed["doc_id"] == found["node"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", F.col("doc_id").cast("long")).alias("component_id")
    )


def one_of_each_group(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """documents without those that a document with a smaller doc_id represents; words and percent as in similar_groups()."""
    copies = similar_groups(documents, words, percent).where("component_id != doc_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return documents.join(copies, documents["doc_id"] == copies["copy_id"], "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of n-grams and the group of near copies it belongs to."""
    return similar_groups(table(spark, data_dir, "documents"))
