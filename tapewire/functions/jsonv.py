"""Strict JSON reading on top of Spark's VARIANT type.

``try_parse_json`` rejects single quotes, NaN, leading zeros and duplicate
keys, but stops at the end of the first value and ignores what follows.
``strict_json`` closes that gap: it parses the text as the value of a
wrapper object followed by a sentinel key, so trailing text either breaks
the wrapper or adds or removes keys, and requires the wrapper to hold
exactly its two keys.  The text is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END_KEY = "__tapewire_value_end__"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_json(text) -> Column:
    """VARIANT of ``text`` if it is exactly one strict JSON value, else null."""
    keys = F.try_variant_get(_wrapped(text), "$", "map<string,variant>")
    return let(keys, lambda m: F.element_at(F.when(F.size(m) == 2, m), F.lit("v")))


def strict_json_part(text, path: str, kind: str) -> Column:
    """The part of ``strict_json(text)`` at ``path`` (such as ``.data``) as Spark type ``kind``, null if it is no such thing.

    It is read where the parser put it; ``strict_json`` copies the whole value first.
    """
    keys = lambda w: F.try_variant_get(w, "$", "map<string,boolean>")
    return let(_wrapped(text), lambda w: F.when(F.size(keys(w)) == 2, F.try_variant_get(w, "$.v" + path, kind)))


def _wrapped(text) -> Column:
    return F.try_parse_json(F.concat(F.lit('{"v":'), _col(text), F.lit(',"' + _END_KEY + '":0}')))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def variant_kind(v) -> Column:
    """Upper-case kind of a variant: OBJECT, ARRAY, STRING, BIGINT, ... or VOID for JSON null."""
    return F.regexp_extract(F.schema_of_variant(_col(v)), r"^([A-Z]+)", 1)


def with_parsed(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns computed once per row, even when later filters test them several times.

    Catalyst substitutes projected expressions into filters pushed below
    them, which would repeat an expensive parse once per reference.  A
    one-element ``inline`` is a generator, which filters on its output
    cannot cross, so the parse runs exactly once per row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))
