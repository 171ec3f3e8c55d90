"""Byte-pair encoding with an automaton over tokens, and decoding.

The automaton accepts exactly the token sequences that the merge list produces.
It starts with the single symbols, any of which may follow any other. Each merge
of u and v then adds one gadget: the arc for v is removed from the state behind
u; a new arc for the merged token leads from every state that has an arc for u
to a copy of the state behind v. For every word there is then one path, whatever
its length, and it is found from left to right without trying merges again.

Written out, the removed arcs of a 50,000-merge vocabulary number over 10**8,
nearly all of them inherited by copies. So a gadget stores only what it copied
and when, and an arc is looked up through the copies once, then kept in a table.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewire.llm.tables import id_and, table

START = -1
CACHED_PIECES = 1 << 18
CACHED_ARCS = 1 << 21
LONGEST_CACHED = 40


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class TokenAutomaton:
    """States are the tokens just read; arcs are the tokens that may follow."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.vocabulary, self.word_end = vocabulary, word_end
        self.starting: dict[str, list[int]] = {}  # by its first three symbols, or all if fewer: the lengths of tokens
        for token in vocabulary:
            symbols = token.removesuffix(word_end)
            self.starting.setdefault(symbols[:3], []).append(len(symbols))
        self.lengths: dict[str, list[int]] = {}
        self.removed = {}  # (token, next token): the gadget that removed this arc
        self.made = {}  # token: the gadget that made it, and the two tokens it copied from
        for gadget, (first, second) in enumerate(merges):
            u, v, merged = vocabulary[first], vocabulary[second], vocabulary[first + second]
            if merged not in self.made and self._arc(u, v, gadget):
                self.removed[u, v] = gadget
                self.made[merged] = gadget, u, v
        self.arcs: dict[tuple[int, int], bool] = {}

    def _arc(self, state: int, token: int, before: int) -> bool:
        """Whether the state had an arc for the token before the given gadget."""
        while True:
            if self.removed.get((state, token), before) < before:
                return False
            state_made, token_made = self.made.get(state), self.made.get(token)
            if token_made and (not state_made or token_made[0] >= state_made[0]):
                # The arc was added wherever there was one for the token's first part.
                before, token = min(before, token_made[0] + 1), token_made[1]
            elif state_made:
                # The state is a copy of the one behind its last part.
                before, state = min(before, state_made[0]), state_made[2]
            else:
                return True

    def follows(self, state: int, token: int) -> bool:
        key = state, token
        known = self.arcs.get(key)
        if known is None:
            if len(self.arcs) >= CACHED_ARCS:
                self.arcs.clear()
            known = self.arcs[key] = self._arc(state, token, len(self.removed) + len(self.made) + 1)
        return known

    def _lengths(self, start: str) -> list[int]:
        """Lengths of the tokens that can begin a text with these three symbols, longest first."""
        found = {n for k in range(1, len(start) + 1) for n in self.starting.get(start[:k], ())}
        self.lengths[start] = ordered = sorted(found, reverse=True)
        return ordered

    def encode(self, word: str) -> list[int]:
        """Token ids of one pre-split word, given in byte symbols.

        The longest arc is tried first. A place in the word can be reached in one
        state only, so one from which no arc leads on is never tried again.
        """
        n, vocabulary, arcs, lengths = len(word), self.vocabulary, self.arcs, self.lengths
        path, begins, closed = [], [], set()
        state, at, shorter_than = START, 0, n + 1
        while at < n:
            start = word[at : at + 3]
            for length in lengths.get(start) or self._lengths(start):
                end = at + length
                if end > n or end >= shorter_than or end in closed:
                    continue
                token = vocabulary.get(word[at:end] if end < n else word[at:] + self.word_end)
                if token is None:
                    continue
                allowed = state == START or arcs.get((state, token))
                if allowed or (allowed is None and self.follows(state, token)):
                    path.append(token)
                    begins.append(at)
                    state, at, shorter_than = token, end, n + 1
                    break
            else:
                closed.add(at)
                shorter_than, at = at, begins.pop()
                path.pop()
                state = path[-1] if path else START
        return path


class WordTokenizer:
    """Lower-casing word tokenizer read from a tokenizer.json with BPE merges and a word-end mark."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.labels = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        split = next(p for p in settings["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.symbols = dict(enumerate(byte_symbols()))
        self.known: dict[str, tuple[int, ...]] = {}

    def _piece(self, piece: str) -> tuple[int, ...]:
        """Token ids of normalized text, usually a word with its punctuation."""
        ids: tuple[int, ...] = ()
        for word in self.words.findall(piece):
            symbols = word if word.isascii() and word.isprintable() else word.encode("utf-8").decode("latin-1").translate(self.symbols)
            ids += tuple(self.automaton.encode(symbols))
        if len(piece) <= LONGEST_CACHED:
            if len(self.known) >= CACHED_PIECES:
                self.known.clear()
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the special tokens' own strings in it become these tokens."""
        ids: list[int] = []
        known, extend = self.known, ids.extend
        for k, part in enumerate(self.specials.split(text)):
            if k % 2:
                ids.append(self.special[part])
                continue
            # Capital sigma first: str.lower() would make it depend on its place in the word.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for piece in part.replace("\n", " ").split(" "):
                extend(known[piece] if piece in known else self._piece(piece))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The labels on the path of these ids, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, ids))


def _labels(tokenizer: WordTokenizer) -> pa.Array:
    return pa.array([tokenizer.labels.get(i) for i in range(max(tokenizer.labels) + 1)], pa.string())


def _encoded(tokenizer: WordTokenizer, texts: pa.Array) -> pa.Array:
    found = [np.array(tokenizer.encode(text.as_py() or ""), np.int32) for text in texts]
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))


def _decoded(labels: pa.Array, ids: pa.Array) -> pa.Array:
    spelled = pa.ListArray.from_arrays(ids.offsets, labels.take(ids.values))
    return pc.fill_null(pc.binary_join(spelled, " "), "")


def encoded(documents: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """doc_id and ids, the token ids of each whole text.

    A null or empty text has none. Repeated rows stay; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _encoded(shared.value, batch.column("text"))], names=["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, id_and(documents, "ids array<int>"))


def decoded(tokens: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """doc_id and text: the labels on the path of each row's ids, separated by spaces. Null or no ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(_labels(tokenizer))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _decoded(shared.value, batch.column("ids"))], names=["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, id_and(tokens, "text string"))


def encoded_and_decoded(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """doc_id, ids and the text decoded from them, for every document, in one pass.

    tokenizer_file defaults to word_bpe_49k.json in the folder named by TOKENIZER_DIR.
    """
    tokenizer = WordTokenizer(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    shared = documents.sparkSession.sparkContext.broadcast((tokenizer, _labels(tokenizer)))

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _encoded(shared.value[0], batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, _decoded(shared.value[1], ids)], names=["doc_id", "ids", "text"])

    return documents.select("doc_id", "text").mapInArrow(both, id_and(documents, "ids array<int>, text string"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them."""
    return encoded_and_decoded(table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
