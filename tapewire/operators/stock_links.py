"""Links between news stories and the stocks they name, and what themes and stocks have in common.

Both sides grow: every story of the market meets every quoted stock. Neither side is
tried against the other. A story gives out the pieces of its text that could be a stock's
name or code, and an equi-join on these pieces finds the stocks. Nearly all pieces are no
name at all, so a filter of fixed size drops them before they become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewire.functions.text import ustrip
from tapewire.operators.ranking import SIX_DIGITS

#: A six-digit number that no digit touches. Looking back only after six digits is faster than before them.
LONE_CODE = r"[0-9]{6}(?<![0-9]{7})(?![0-9])"
#: The name filter has 2**SLOT_BITS flags, however many names there are.
SLOT_BITS = 22
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: So many characters are searched at once, which keeps their hashes in the processor's cache.
BLOCK_CHARS = 1 << 16


def stock_terms(names: DataFrame) -> DataFrame:
    """(term, by, code, name): the texts that name each stock, its stripped name and its six-digit code."""
    stocks = names.select("code", ustrip(F.col("name")).alias("name"))
    terms = F.array(
        F.struct(F.col("name").alias("term"), F.lit("name").alias("by")), F.struct(F.when(F.col("code").rlike(SIX_DIGITS), F.col("code")).alias("term"), F.lit("code").alias("by"))
    )
    # A filter on rows would make Spark test the same on every piece of every story.
    return stocks.select(F.inline(F.filter(terms, lambda t: t["term"] != "")), "code", "name")


def runs_of(text: Column, lengths: list[int]) -> Column:
    """Every run of characters of text that has one of these lengths, each once."""
    # Looking ahead takes the run, and the match itself only one character, so runs overlap.
    runs = [F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}})).")) for n in lengths]
    return F.array_distinct(F.concat(F.array().cast("array<string>"), *runs))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def _next_hashes(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """The hashes of runs that each grow by one character."""
    return (hashes + chars) * MULTIPLIER


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two flags of the filter that belong to each hash."""
    first, second = hashes >> np.uint64(64 - SLOT_BITS), (hashes >> np.uint64(64 - 2 * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)
    return first.view(np.int64), second.view(np.int64)


def _text_slots(texts: pd.Series) -> pd.Series:
    found = []
    for text in texts:
        hashes = np.zeros(1, np.uint64)
        for char in _code_points(text):
            hashes = _next_hashes(hashes, char)
        found.append(np.concatenate(_slots(hashes)))
    return pd.Series(found, dtype=object)


def _flags(slots: np.ndarray) -> np.ndarray:
    flags = np.zeros(1 << SLOT_BITS, bool)
    flags[slots] = True
    return flags


def _search(lengths: list[int], head: int, head_slots: np.ndarray, name_slots: np.ndarray) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    """A function that gives each text's distinct runs of these lengths that pass the filter.

    Every place of a text is tried with the first head characters only, in a table small
    enough for the cache: whether any of 16 neighbouring flags is set. Few places remain
    for the whole names.
    """

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        heads, names = _flags(head_slots).reshape(-1, 16).any(axis=1), _flags(name_slots)
        for texts in batches:
            texts = texts.fillna("").tolist()
            ends = np.cumsum([len(t) for t in texts])
            found: list[set[str]] = [set() for _ in texts]
            whole = "".join(texts)
            for block in range(0, len(whole) if lengths else 0, BLOCK_CHARS):
                # The next block's first characters end the runs that start here.
                chars = _code_points(whole[block : block + BLOCK_CHARS + lengths[-1] - 1])
                hashes = np.zeros(max(0, min(BLOCK_CHARS, len(chars) - head + 1)), np.uint64)
                for k in range(head):
                    hashes = _next_hashes(hashes, chars[k : k + len(hashes)])
                starts = np.flatnonzero(heads.take((hashes >> np.uint64(68 - SLOT_BITS)).view(np.int64)))
                hashes = hashes[starts]
                for n in range(head, lengths[-1] + 1):
                    if n > head:
                        inside = starts + n <= len(chars)
                        starts, hashes = starts[inside], hashes[inside]
                        hashes = _next_hashes(hashes, chars[starts + n - 1])
                    if n in lengths:
                        first, second = _slots(hashes)
                        places = starts[names[first] & names[second]] + block
                        holders = np.searchsorted(ends, places, side="right")
                        one_text = places + n <= ends[holders]
                        for place, holder in zip(places[one_text].tolist(), holders[one_text].tolist()):
                            found[holder].add(whole[place : place + n])
            yield pd.Series([list(runs) for runs in found], dtype=object)

    return search


def possible_names(text: Column, names: DataFrame) -> Column:
    """The distinct runs of text that may be one of the stripped names: all that are, and a few that only look so to the filter."""
    stripped = names.select(ustrip(F.col("name")).alias("name")).where("name != ''").distinct()
    lengths = sorted(r.n for r in stripped.select(F.length("name").alias("n")).distinct().collect())
    head = min([2, *lengths])
    slots_of = F.pandas_udf(_text_slots, "array<long>")
    # However many names there are, only as many slots as the filter has come back.
    texts = stripped.select(F.lit(True).alias("is_head"), F.substring("name", 1, head).alias("text")).union(stripped.select(F.lit(False), "name")).distinct()
    taken = texts.select("is_head", F.explode(slots_of("text")).alias("slot")).distinct().toArrow()
    is_head, slots = taken["is_head"].to_numpy(), taken["slot"].to_numpy()
    return F.pandas_udf(_search(lengths, head, slots[is_head], slots[~is_head]), "array<string>")(text)


def stock_news_links(stories: DataFrame, names: DataFrame) -> DataFrame:
    """One row per story and stock that its digest names: by name, by code or both.

    A name counts wherever it occurs, also inside a longer one, and for every stock that
    bears it. A code counts if no digit touches it. Stories give out hardly more pieces
    than they name stocks, so the story's key columns travel with them. A stock that a
    third of all stories name is a skewed join key, which Spark splits.
    """
    story = ["day", "news_id", "seq", "pos", "poll_ts"]
    tagged = lambda runs, by: F.transform(runs, lambda r: F.struct(r.alias("term"), F.lit(by).alias("by")))
    codes = F.array_distinct(F.regexp_extract_all("digest", F.lit(LONE_CODE), F.lit(0)))
    searched = stories.select(*story, possible_names(F.col("digest"), names).alias("runs"), codes.alias("codes"))
    pieces = searched.select(*story, F.inline(F.concat(tagged(F.col("runs"), "name"), tagged(F.col("codes"), "code"))))
    named = pieces.join(stock_terms(names), ["term", "by"]).groupBy(*story, "code", "name").agg(F.min("by").alias("least"), F.max("by").alias("most"))
    matched_by = F.when(F.col("least") != F.col("most"), F.lit("both")).otherwise(F.col("least"))
    return named.select(*story, "code", "name", matched_by.alias("matched_by"))


def story_themes(stories: DataFrame, keywords: list[str]) -> DataFrame:
    """(day, seq, pos, keyword): each story with every keyword it holds, not only the first."""
    themes = list(dict.fromkeys(keywords))

    def held(texts: pd.Series) -> pd.Series:
        return pd.Series([[k for k in themes if k in text] for text in texts.fillna("")], dtype=object)

    return stories.select("day", "seq", "pos", F.explode(F.pandas_udf(held, "array<string>")("digest")).alias("keyword"))


def theme_stocks_daily(themed: DataFrame, links: DataFrame) -> DataFrame:
    """Per day and keyword the stocks named in its stories, most named first. themed is read twice."""
    totals = themed.groupBy("day", "keyword").agg(F.count(F.lit(1)).alias("theme_stories"))
    named = themed.join(links.select("seq", "pos", "code", "name"), ["seq", "pos"]).groupBy("day", "keyword", "code", "name").agg(F.count(F.lit(1)).alias("stories"))
    place = F.row_number().over(Window.partitionBy("day", "keyword").orderBy(F.desc("stories"), "code"))
    return named.withColumn("position", place).join(totals, ["day", "keyword"]).select("day", "keyword", "position", "code", "name", "stories", "theme_stories")
