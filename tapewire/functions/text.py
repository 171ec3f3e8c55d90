"""Text expressions: Unicode strip, pipe-CSV quoting and HTML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: every code point whose
# str.isspace() is true (ASCII controls 9-13 and 28-31, space, U+0085,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000).
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

UNKNOWN_STOCK = "未知股票"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Strip leading and trailing Unicode white space (U+FEFF is kept)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def csv_field(c) -> Column:
    """One field of a pipe-separated file.

    A field holding ``|``, a double quote, CR or LF is wrapped in double
    quotes with inner quotes doubled; anything else is written as is.
    Null becomes the empty field.
    """
    x = _col(c)
    needs_quotes = x.rlike('[|"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(x), F.lit(""))


def html_escape(c) -> Column:
    """Escape ``&``, ``<`` and ``>`` for inclusion in a page; null stays null."""
    x = _col(c)
    x = F.replace(x, F.lit("&"), F.lit("&amp;"))
    x = F.replace(x, F.lit("<"), F.lit("&lt;"))
    return F.replace(x, F.lit(">"), F.lit("&gt;"))
