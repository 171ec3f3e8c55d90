"""Benchmark decontamination against a direct search, and with a passage that many items and documents share."""

import random
import re
import resource

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tapewire.llm import decontamination
from tapewire.llm.decontamination import BenchmarkBlock, _search


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items, window=13):
    """(words, words hit, items) by trying every window of every item at every place."""
    words, hit, found = _words(text), set(), set()
    for item, item_text in items:
        sought = _words(item_text)
        n = min(window, len(sought))
        wanted = {tuple(sought[k : k + n]) for k in range(len(sought) - n + 1)} if n and item is not None else set()
        for at in range(len(words) - n + 1):
            if tuple(words[at : at + n]) in wanted:
                hit.update(range(at, at + n))
                found.add(item)
    return len(words), len(hit), sorted(found)


def test_equals_a_direct_search(spark):
    # Made-up texts over few words, so that items share windows, overlap and repeat.
    draw = random.Random(5)
    phrase = lambda n: " ".join(draw.choice(["Ab", "cd", "é"]) for _ in range(n))
    passages = [phrase(n) for n in (3, 12, 13, 14, 20, 40)]
    items = [(f"i{k}", " ".join(draw.sample(passages, 2))) for k in range(12)] + [("i1", passages[5]), ("s", "cd"), (None, "Ab"), ("n", None), ("e", "?!")]
    texts = [" x ".join(draw.sample(passages, draw.randint(1, 4))) for _ in range(40)] + [None, "", "...", phrase(3000), passages[5] * 2]
    rows = [(k // 2, t, "extra") for k, t in enumerate(texts)]  # ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = sorted((k, *_expected(t, items)) for k, t, _ in rows)
    for block_bytes in (1 << 20, 200):
        found = decontamination.benchmark_matches(docs, benchmark, block_bytes=block_bytes)
        covered = F.size(F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m["first"], m["past"] - 1)))))
        assert sorted((r.doc_id, r.n_words, r.n, r["items"]) for r in found.withColumn("n", covered).collect()) == want
    got = decontamination.contamination(docs, benchmark).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == want


def test_matches_are_verbatim_and_reach_as_far_as_the_item(spark):
    passage = [f"w{k}" for k in range(60)]
    # An earlier item holds part of the passage; the match still runs through the whole of it.
    items = {"a": passage[20:35], "b": ["before", *passage, "after"]}
    benchmark = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id string, text string")
    docs = spark.createDataFrame([(1, " ".join(["other", *passage, "words"]))], "doc_id long, text string")
    row = decontamination.benchmark_matches(docs, benchmark).first()
    assert [tuple(m) for m in row.matches] == [(1, 61, "b", 1)] and row["items"] == ["a", "b"]


def test_shared_passage_takes_bounded_memory():
    # A thousand items and ten thousand documents share one passage of 25 words.
    passage = " ".join(f"p{k}" for k in range(25))
    block = BenchmarkBlock([f"item{k}" for k in range(1000)], [f"a{k} {passage} b{k}" for k in range(1000)], 13)
    n = 10_000
    schema = pa.schema(
        [
            ("text", pa.string()),
            ("n_words", pa.int64()),
            ("matches", pa.list_(pa.struct([("first", pa.int32()), ("past", pa.int32()), ("item", pa.string()), ("item_first", pa.int32())]))),
            ("items", pa.list_(pa.string())),
        ]
    )
    batch = pa.RecordBatch.from_arrays([pa.array([f"x {passage} y{k}" for k in range(n)]), pa.array(np.zeros(n, np.int64)), pa.array([[]] * n, schema.field("matches").type), pa.array([[]] * n, schema.field("items").type)], schema=schema)
    holder = type("Holder", (), {"value": block})
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    rows = 0
    for found in _search(holder)(iter([batch])):
        assert all(len(m) == 1 for m in found.column("matches").to_pylist())
        assert len(found.column("items").flatten()) == 1000 * len(found)
        rows += len(found)
    assert rows == n
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 500_000  # KB
