"""Stock code expressions: exchange letters and exchange symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exchange_of(code) -> Column:
    """Exchange of a mainland code by its first digit: 6 is sh; 0 or 3 is sz; 4 or 8 is bj; else null."""
    first = F.substring(_col(code), 1, 1)
    return (
        F.when(first == "6", F.lit("sh"))
        .when(first.isin("0", "3"), F.lit("sz"))
        .when(first.isin("4", "8"), F.lit("bj"))
    )


def symbol_of(code) -> Column:
    """Exchange letters followed by the code, or the bare code when there is no exchange."""
    c = _col(code)
    return F.coalesce(F.concat(exchange_of(c), c), c)


def padded_code(code) -> Column:
    """Zero-fill a code to six characters; longer codes are kept whole, never cut."""
    c = _col(code)
    return F.when(F.length(c) < 6, F.lpad(c, 6, "0")).otherwise(c)


def code_of_symbol(symbol) -> Column:
    """Code of an exchange symbol: the symbol without sh, sz or bj in front, else the symbol."""
    s = _col(symbol)
    return F.when(F.substring(s, 1, 2).isin("sh", "sz", "bj"), F.substring(s, 3, 1 << 30)).otherwise(s)
