"""The trie of conversation prefixes: where conversations share their first turns, and what sharing saves.

Conversations, as sequences of turn hashes, are dealt to tasks in sorted order, so a node of
the trie is a run of neighbours. A task lays its sequences out as a padded matrix, sorts its
rows by all columns and marks the rows at which a column changes. Or-ing the marks from the
first column on shows where the nodes of each depth start, and sums and minima over the rows
between two starts describe a node.

A node at the edge of a task's range can go on in the next one. Such nodes lie on the paths
of the range's first and last row, so they are few. Their parts are put together afterwards:
counts add up, less what two parts both counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewire.llm.tables import stored
from tapewire.llm.wordhash import PRIME, mixed

#: Turns in one task's range, and entries of the matrix it sorts at once.
RANGE_TURNS = 1 << 20
MATRIX_CELLS = 1 << 22
WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256().hexdigest()
ROOT_KEY = 0
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
PART = (
    "range int, first boolean, last boolean, key long, parent long, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, words long, ends_sha256 string"
)


def gathered(messages: DataFrame) -> DataFrame:
    """conv_id and turns, structs of role and text, from one row (conv_id, turn, role, text) per turn.

    Rows are ordered by turn, null first, and those of the same turn by role and text. A null
    role or text is empty; repeated rows count.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


class Level:
    """The nodes of one depth within a range: arrays with an entry per node, in sorted order."""

    def __init__(self, rows: np.ndarray, starts: np.ndarray, convs: np.ndarray, all_rows: int):
        self.starts, self.ends = starts, np.append(starts[1:], len(rows))
        self.n_convs = self.ends - starts
        self.conv_id = np.minimum.reduceat(convs[rows], starts)
        self.first, self.last = rows[starts] == 0, rows[self.ends - 1] == all_rows - 1


def sorted_rows(turns: np.ndarray, offsets: np.ndarray, convs: np.ndarray) -> np.ndarray:
    """The order of the sequences by their turns, then by conv_id; a sequence comes before those it begins.

    turns are numbers above 0, of all sequences one after another. The matrix is taken in
    blocks of columns, from the last to the first; only sequences that reach a block are in it.
    """
    lengths, order = np.diff(offsets), np.argsort(convs, kind="stable")
    blocks, start = [], 0
    while start < lengths.max(initial=0):
        width = max(1, min(int(lengths.max()) - start, MATRIX_CELLS // int((lengths > start).sum())))
        blocks.append(np.arange(start, start + width))
        start += width
    for columns in reversed(blocks):
        reaching = lengths[order] > columns[0]
        rows = order[reaching]
        at = np.minimum(offsets[rows][:, None] + columns, len(turns) - 1)
        matrix = np.where(columns < lengths[rows][:, None], turns[at], 0)
        order = np.concatenate([order[~reaching], rows[np.lexsort(matrix.T[::-1])]])
    return order


def range_nodes(number: int, hashes: np.ndarray, words: np.ndarray, offsets: np.ndarray, convs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of sequences as rows of PART.

    Nodes at the edges have their key, and rows of only key and conv_id for the
    conversations that end at them. Children of such nodes have their parent's key.
    """
    order = sorted_rows(np.unique(hashes, return_inverse=True)[1] + 1, offsets, convs)
    lengths, begins, convs = np.diff(offsets)[order], offsets[:-1][order], convs[order]
    rows = np.arange(len(order))
    level = Level(rows, np.zeros(1, np.int64), convs, len(order))
    level.key, level.parent, level.words = np.array([ROOT_KEY], np.uint64), np.array([-1]), np.zeros(1, np.int64)
    levels, node = [], np.zeros(len(rows), np.int64)
    while True:
        level.rows = rows
        levels.append(level)
        deeper = lengths[rows] >= len(levels)
        rows, node = rows[deeper], node[deeper]
        if not len(rows):
            break
        turn = hashes[begins[rows] + len(levels) - 1]
        changes = np.append(True, (node[1:] != node[:-1]) | (turn[1:] != turn[:-1]))
        starts = np.flatnonzero(changes)
        level = Level(rows, starts, convs, len(order))
        level.parent = node[starts]
        level.key = mixed(levels[-1].key[level.parent] * np.uint64(PRIME) + turn[starts].view(np.uint64))
        level.words = words[begins[rows[starts]] + len(levels) - 1]
        node = np.cumsum(changes) - 1
    below = None
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        size = len(level.starts)
        level.saved, level.children, level.leaves = (level.n_convs - 1) * level.words, np.zeros(size, np.int64), np.zeros(size, np.int64)
        if below is not None:
            level.children = np.bincount(below.parent, minlength=size)
            np.add.at(level.saved, below.parent, below.saved)
            np.add.at(level.leaves, below.parent, below.leaves)
        level.leaves += level.children == 0
        below = level
    for depth, level in enumerate(levels):
        yield from _rows(number, depth, level, levels[depth - 1] if depth else None, convs, lengths)


def _rows(number: int, depth: int, level: Level, above: Level | None, convs: np.ndarray, lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    edge, size = level.first | level.last, len(level.starts)
    # Sequences that end at a node are the first of its rows, by ascending conv_id.
    ending = np.add.reduceat(lengths[level.rows] == depth, level.starts, dtype=np.int64)
    ends = [convs[level.rows[a : a + n]] for a, n in zip(level.starts, ending)]
    digests = [hashlib.sha256(",".join(map(str, e.tolist())).encode()).hexdigest() if len(e) else NO_ENDS for e in ends]
    under_edge = (above.first | above.last)[level.parent] if above else np.zeros(size, bool)
    columns = {
        "range": np.full(size, number, np.int32),
        "first": level.first,
        "last": level.last,
        "key": pa.array(level.key.view(np.int64), mask=~edge),
        "parent": pa.array(above.key[level.parent].view(np.int64) if above else np.zeros(size, np.int64), mask=~under_edge),
        "depth": np.full(size, depth, np.int64),
        "conv_id": level.conv_id,
        "parent_conv_id": pa.array(above.conv_id[level.parent] if above else np.zeros(size, np.int64), mask=np.full(size, above is None)),
        "n_convs": level.n_convs,
        "n_children": level.children,
        "n_leaves": level.leaves,
        "saved_tokens": level.saved,
        "words": level.words,
        "ends_sha256": digests,
    }
    yield pa.RecordBatch.from_pydict({name: pa.array(c) if not isinstance(c, pa.Array) else c for name, c in columns.items()})
    for k in np.flatnonzero(edge & (ending > 0)):
        given = {"key": pa.array(np.full(len(ends[k]), level.key[k]).view(np.int64)), "conv_id": pa.array(ends[k])}
        yield pa.RecordBatch.from_pydict({name: given.get(name, pa.nulls(len(ends[k]), c.type if isinstance(c, pa.Array) else pa.array(c).type)) for name, c in columns.items()})


def _digested(ends: DataFrame) -> DataFrame:
    """(key, digest): the hash of each key's conv_ids, read in order as a stream."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            keys, ids = (batch.column(c).to_numpy() for c in ("key", "conv_id"))
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
            for a, b in zip(starts, [*starts[1:], len(keys)]):
                text = ",".join(map(str, ids[a:b].tolist())).encode()
                if keys[a] == key:
                    state.update(b"," + text)
                    continue
                if state:
                    yield pa.RecordBatch.from_pydict({"key": [key], "digest": [state.hexdigest()]})
                key, state = int(keys[a]), hashlib.sha256(text)
        if state:
            yield pa.RecordBatch.from_pydict({"key": [key], "digest": [state.hexdigest()]})

    return ends.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(digest, "key long, digest string")


def _joined_parts(parts: DataFrame) -> DataFrame:
    """One row per node that lies at the edge of some range.

    A node that an earlier range holds as well is before this part of it, so the part's
    node counted once too often as a child, and its words once too seldom as saved. A range's
    last sequence ends at a leaf, unless the next range goes on with it.
    """
    ranges, path = Window.partitionBy("key"), Window.partitionBy("range")
    edges = parts.where("first or last").withColumn("before", F.col("first") & (F.min("range").over(ranges) < F.col("range")))
    edges = edges.withColumn("after", F.col("last") & (F.max("range").over(ranges) > F.col("range")))
    deeper = path.orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, 0)
    shared_words = F.sum(F.when(F.col("before"), F.col("words")).otherwise(0)).over(deeper)
    counted_child = F.max(F.when(F.col("before"), F.col("depth"))).over(path) > F.col("depth")
    counted_leaf = F.max(F.when(F.col("after"), F.col("depth"))).over(path) == F.max(F.when(F.col("last"), F.col("depth"))).over(path)
    whole = edges.select(
        "key", "parent", "depth", "conv_id", "n_convs",
        (F.col("n_children") - F.when(F.col("first") & counted_child, 1).otherwise(0)).alias("n_children"),
        (F.col("n_leaves") - F.when(F.col("last") & counted_leaf, 1).otherwise(0)).alias("n_leaves"),
        (F.col("saved_tokens") + F.when(F.col("first"), shared_words).otherwise(0)).alias("saved_tokens"),
    )
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    return whole.groupBy("key", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)


def prefix_nodes(conversations: DataFrame, range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row per different sequence of first turns, from the root, which has none.

    conversations has conv_id, an integer, and turns, an array of structs of role and text.
    Per node: the smallest conv_id beginning with it, and that of its parent; its depth; how
    many conversations begin with it; its children, and the leaves below it (itself, if it
    has no children); saved_tokens, the words that need no second reading if each node of its
    subtree is read once for all conversations; and the SHA-256 of the conv_ids that end there,
    ascending and joined by commas. Conversations without turns, or with null, end at the root.
    Null roles and texts are empty. Rows without conv_id are left out, those that share one are
    conversations of their own; without any row there is no root. Other columns are ignored.
    """
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    sequences = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform(turns, lambda t: F.xxhash64(role(t), text(t))).alias("hashes"),
        F.transform(turns, lambda t: F.regexp_count(text(t), F.lit(WORD)).cast("long")).alias("words"),
    )
    sequences = stored(sequences, "sequences")
    ranges = (sequences.agg(F.sum(F.size("hashes") + 1)).first()[0] or 0) // range_turns + 1

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if held is not None and len(held):
            held = held.combine_chunks()
            hashes, words = (pa.concat_arrays(held.column(c).chunks) for c in ("hashes", "words"))
            offsets = np.concatenate([[0], np.cumsum(np.diff(hashes.offsets.to_numpy()))])
            yield from range_nodes(TaskContext.get().partitionId(), hashes.flatten().to_numpy(), words.flatten().to_numpy(), offsets, held.column("conv_id").to_numpy())

    # Equal conversations are told apart by conv_id, so that many copies spread over ranges.
    parts = stored(sequences.repartitionByRange(ranges, "hashes", "conv_id").mapInArrow(nodes, PART), "parts")
    digests = _digested(parts.where("depth is null").select("key", "conv_id"))
    edges = stored(_joined_parts(parts).join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_ENDS))).drop("digest"), "edges")
    known = edges.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    inner = parts.where("not first and not last")
    # Most nodes know their parent; only children of nodes at an edge look it up.
    below = inner.where("parent is not null").drop("parent_conv_id").unionByName(edges.where("depth > 0"), allowMissingColumns=True)
    root = edges.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return inner.where("parent is null").select(NODE).union(below.join(known, "parent").select(NODE)).union(root.select(NODE))
