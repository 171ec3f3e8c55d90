"""Prefix trie, lexical search and sharding against brute-force versions, on small rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tapewire.llm import lexical_search, prefix_trie, sharding

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CONVERSATION = "conv_id long, turns array<struct<role: string, text: string>>, range int, words string"


def trie_nodes(conversations):
    """The nodes of the trie over {conv_id: turns}, built prefix by prefix."""
    members, children = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    leaves, saved = Counter(), Counter()
    for prefix in sorted(members, key=len, reverse=True):
        below = children.get(prefix, [])
        leaves[prefix] = sum(leaves[c] for c in below) or 1
        saved[prefix] = sum(saved[c] for c in below) + (len(members[prefix]) - 1) * (len(SPACED.findall(prefix[-1][1])) if prefix else 0)
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    return {
        (
            min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), len(children.get(prefix, [])), leaves[prefix], saved[prefix],
            hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix)).encode()).hexdigest(),
        )
        for prefix, convs in members.items()
    }


@pytest.mark.parametrize("range_turns", [8, 60, 1 << 20])
def test_prefix_nodes_whatever_the_ranges(spark, range_turns):
    dice = random.Random(3)
    texts = ["", "a b", "a  b c", "é", "x" * 50_000]
    turn = lambda: (dice.choice(["user", "assistant", ""]), dice.choice(texts))
    # A third are copies of one conversation, and one is very long.
    conversations = {k: [("user", "a b"), ("assistant", "é")] if k % 3 == 0 else [turn() for _ in range(dice.randrange(5))] for k in range(-3, 90)}
    conversations[90] = [turn() for _ in range(300)]
    rows = [(k, t, 1, "x") for k, t in conversations.items()] + [(None, [("user", "lost")], 1, "x")]
    rows[1] = (rows[1][0], None, 1, "x")
    conversations[rows[1][0]] = []
    found = [tuple(r) for r in prefix_trie.prefix_nodes(spark.createDataFrame(rows, CONVERSATION), range_turns).collect()]
    assert set(found) == trie_nodes(conversations) and len(found) == len(set(found))


def test_conversations_without_rows_or_turns(spark):
    none = spark.createDataFrame([], CONVERSATION)
    assert prefix_trie.prefix_nodes(none).count() == 0
    empty = prefix_trie.prefix_nodes(spark.createDataFrame([(12, [], 1, ""), (5, None, 1, "")], CONVERSATION)).collect()
    assert [tuple(r) for r in empty] == [(5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,12").hexdigest())]


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 2, "assistant", "b"), (1, 2, "user", "c")]
    turns = prefix_trie.gathered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first().turns
    assert [tuple(t) for t in turns] == [("", "a"), ("user", ""), ("assistant", "b"), ("user", "c"), ("user", "c")]


def ranked(documents, queries, size):
    """(item, rank, doc_id, score) by scoring every document."""
    lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    counts = [(k, Counter(TERM.findall(lower(text)))) for k, text in documents]
    held, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    frequency = Counter(term for _, c in counts for term in c)
    for item in {i for i, _ in queries}:
        terms = {t for i, text in queries if i == item for t in TERM.findall(lower(text))}
        weight = {t: math.floor(1000 * math.log((2 * held + 2) / (2 * frequency[t] + 1))) for t in terms}
        scored = []
        for k, c in counts:
            m = 50 + 50 * c.total() * held // max(length, 1)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            scored += [(-score, k)] if score > 0 else []
        yield from ((item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scored)[:size], 1))


def test_best_documents_equal_scoring_all(spark, monkeypatch):
    dice = np.random.default_rng(4)
    text = lambda words: " ".join(f"W{k}" for k in dice.zipf(1.4, words) % 300)
    documents = [(k, text(int(n))) for k, n in enumerate(dice.integers(0, 60, 400))]
    # Many copies, so that scores tie at the last rank; and odd and very long texts.
    documents += [(k, "w1 w2 w3 copy") for k in range(1000, 1100)] + [(2000, None), (2001, ""), (2002, "é-漢字_w7"), (2003, text(40_000))]
    queries = [(1, text(30)), (2, "copy W3"), (3, None), (4, "nowhere"), (5, "漢字 w7"), (5, "w9"), (6, text(2_000))]
    rows = spark.createDataFrame([(k, t, "x", 1) for k, t in documents] + [(None, "copy", "x", 1)], "doc_id long, text string, terms string, n int")
    asked = spark.createDataFrame([*queries, (None, "copy")], "item_id long, text string")
    want = set(ranked(documents, queries, 20))
    for block, parts in ((1 << 20, 1), (40, 3)):
        found = lexical_search.ranked_documents(rows.repartition(parts), asked, 20, block)
        assert {tuple(r) for r in found.collect()} == want
    assert lexical_search.ranked_documents(rows.where("false"), asked).count() == 0
    assert lexical_search.ranked_documents(rows, asked.where("false")).count() == 0


def test_segments_find_what_one_index_finds():
    dice = np.random.default_rng(8)
    term, doc = np.divmod(np.unique(dice.integers(0, 40 * 500, 6000)), 500)
    impact = dice.integers(1, 50, len(term))
    totals = np.zeros((40, 500), np.int64)
    totals[term, doc] = impact
    terms = np.arange(0, 40, 3)
    scores = totals[terms].sum(0)
    want = np.lexsort((np.arange(500), -scores))[:25]
    best = lexical_search.Best(25)
    for low in range(0, 500, 100):
        held = (doc >= low) & (doc < low + 100)
        lexical_search.Segment(np.arange(low, low + 100), term[held], doc[held] - low, impact[held]).search(terms, best)
    assert best.ids.tolist() == want.tolist() and best.scores.tolist() == scores[want].tolist()


def test_shards_match_the_mixture_whatever_the_partitions(spark):
    # One source holds half of the rows; ids repeat or are missing, and names clash with those used inside.
    rows = [(k % 700 if k % 50 else None, ["hot", None, "b", "", "hot", "hot"][k % 6], f"t{k}", 1, "x") for k in range(1000)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, place int, shard string")
    place = lambda df: {r.text: (r.shard, r.slot) for r in df.collect()}
    found = place(sharding.interleaved(documents, 7))
    assert found == place(sharding.interleaved(documents.repartition(5, "text"), 7, bin_rows=30))
    sizes = Counter(shard for shard, _ in found.values())
    assert len(found) == 1000 and set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert set(found.values()) == {(s, k) for s, n in sizes.items() for k in range(n)}
    mixture = Counter((row[1], found[row[2]][0]) for row in rows)
    for source, total in Counter(row[1] for row in rows).items():
        assert all(abs(mixture[source, s] - total / 7) <= 2 for s in range(7))
    assert found != place(sharding.interleaved(documents, 7, seed=1))
    assert sharding.interleaved(documents.where("false")).count() == 0


def test_written_shards_keep_their_order(spark, scratch_dir):
    documents = spark.createDataFrame([(k, "ab"[k % 2], f"t{k}") for k in range(60)], "doc_id long, source string, text string")
    sharding.write_shards(documents, f"{scratch_dir}/shards", 4)
    written = spark.read.parquet(f"{scratch_dir}/shards")
    assert {tuple(r) for r in written.select("text", "shard", "slot").collect()} == {tuple(r) for r in sharding.interleaved(documents, 4).select("text", "shard", "slot").collect()}
    assert [r.slot for r in spark.read.parquet(f"{scratch_dir}/shards/shard=2").collect()] == list(range(15))
