"""Secret scans with an inverted index of trigrams.

From each rule's regular expression follows a Boolean query: which runs of three
characters a text must hold for the expression to match at all. The index lists,
for every trigram of these queries, the documents that hold it. Intersecting its
lists gives each rule's candidates, and only these are searched with the
expression. A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _constants as syntax
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewire.llm.tables import table

MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret; matches whose given group is shorter than least characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Formats that vendors publish for their keys, and two common containers.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = (*BASE_RULES, *MORE_RULES)

#: A query is a set of alternatives, each a set of trigrams that must all occur; the empty set occurs always.
Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset([frozenset()])


def _of_strings(strings: set[str]) -> Query:
    return frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)


def _both(a: Query, b: Query) -> Query:
    """Alternatives that meet a and b; those that ask for more than another one does are left out."""
    met = {x | y for x in a for y in b}
    return frozenset(x for x in met if not any(y < x for y in met))


def _strings(node) -> set[str] | None:
    """The few lower-case strings that a part of an expression stands for, or None if they are many."""
    kind, value = node
    if kind is syntax.LITERAL:
        return {chr(value).lower()}
    if kind is syntax.IN:
        found = set()
        for what, x in value:
            if what is syntax.LITERAL:
                found.add(chr(x).lower())
            else:
                return None
        return found
    if kind is syntax.SUBPATTERN:
        return _sequence(value[-1])[0]
    if kind is syntax.BRANCH:
        parts = [_sequence(part)[0] for part in value[1]]
        return None if None in parts else set().union(*parts)
    if kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[1] == 1:
        inner = _sequence(value[2])[0]
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _sequence(nodes) -> tuple[set[str] | None, Query]:
    """All strings of a sequence if they are few, and the trigrams that any match of it holds."""
    query, run, whole = ANYTHING, {""}, True
    for node in nodes:
        strings = _strings(node)
        if strings is not None and len(strings) * len(run) <= MOST_STRINGS:
            run = {a + b for a in run for b in strings}
            continue
        query, run, whole = _both(query, _of_strings(run)), {""}, False
        kind, value = node
        if kind is syntax.SUBPATTERN:
            query = _both(query, _sequence(value[-1])[1])
        elif kind is syntax.BRANCH:
            query = _both(query, frozenset().union(*(_sequence(part)[1] for part in value[1])))
        elif kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[0] > 0:
            query = _both(query, _sequence(value[2])[1])
    return (run if whole else None), _both(query, _of_strings(run))


def trigram_query(pattern: str) -> Query:
    """Lower-case trigrams of which any text that matches the pattern holds at least one alternative."""
    return _sequence(parser.parse(pattern))[1]


def trigram_index(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """One row (trigram, doc_id) for each of the trigrams and each document whose text holds it in any case."""
    lowered = documents.select("doc_id", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Per document the kinds whose query the index lists meet; documents that meet none are left out."""

    def met(query: Query) -> Column:
        return reduce(or_, [reduce(and_, [F.bool_or(F.col("trigram") == t) for t in sorted(every)]) for every in query])

    kinds = F.array_compact(F.array(*[F.when(met(query), F.lit(kind)) for kind, query in queries.items()]))
    return index.groupBy("doc_id").agg(kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(rule: Rule, order: int, text: str) -> Column:
    """Leftmost matches that do not overlap, as structs of first, order, kind and past, in code points."""
    between = F.transform(F.split(text, rule.pattern, -1), lambda x: F.length(x))
    found = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), lambda x: F.length(x))
    measured = found if not rule.group else F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), lambda x: F.length(x))
    none = F.expr("cast(array() as array<struct<first: int, order: int, kind: string, past: int>>)")

    def add(a: Column, m: Column) -> Column:
        first = a["at"] + m["between"]
        past = first + m["found"]
        span = F.struct(first.alias("first"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), past.alias("past"))
        return F.struct(past.alias("at"), F.when(m["measured"] >= rule.least, F.concat(a["spans"], F.array(span))).otherwise(a["spans"]).alias("spans"))

    matches = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("found"), measured.alias("measured"))
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), F.aggregate(matches, start, add, lambda a: a["spans"])).otherwise(none)


def secret_spans(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and spans of every document row: structs of first, order, kind and past, sorted.

    order is the rule's place in rules; first and past count code points. A null or
    empty text has no spans. Rows with the same or no id are each searched by themselves.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    selective = {kind: query for kind, query in queries.items() if frozenset() not in query}
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    index = trigram_index(texts, sorted({t for query in selective.values() for every in query for t in every}))
    chosen = candidates(index, selective).withColumnRenamed("doc_id", "candidate_id")
    searched = texts.join(chosen, texts["doc_id"].eqNullSafe(chosen["candidate_id"]), "left")
    spans = [
        _spans(rule, order, "text")
        if rule.kind not in selective
        else F.when(F.array_contains("kinds", rule.kind), _spans(rule, order, "text"))
        for order, rule in enumerate(rules)
    ]
    return searched.select("doc_id", F.sort_array(F.flatten(F.array_compact(F.array(*spans)))).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["past"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by kind, a digest of the base kinds' spans, and all spans."""
    found = secret_spans(table(spark, data_dir, "documents"))
    counts = {f"n_{r.kind}": F.size(F.filter("spans", lambda s: s["kind"] == r.kind)).cast("long") for r in BASE_RULES}
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    return found.select("doc_id", *[c.alias(n) for n, c in counts.items()], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
