"""Number formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewire.functions.jsonv import let


def _shift_point(digits: Column, point: Column) -> Column:
    """Place a decimal point after ``point`` digits of ``digits``, padding with zeros either side."""
    n = F.length(digits)
    return (
        F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .otherwise(F.concat(F.substring(digits, 1, point), F.lit("."), F.substring(digits, point + 1, n)))
    )


def _plain(body: Column) -> Column:
    """Unsigned JVM double text without an exponent, trailing zeros removed."""
    mant = F.split_part(body, F.lit("E"), F.lit(1))
    exp = F.split_part(body, F.lit("E"), F.lit(2)).try_cast("int")
    int_part = F.split_part(mant, F.lit("."), F.lit(1))
    digits = F.concat(int_part, F.split_part(mant, F.lit("."), F.lit(2)))
    plain = F.when(body.contains("E"), _shift_point(digits, F.length(int_part) + exp)).otherwise(body)
    return let(
        plain,
        lambda p: F.regexp_replace(
            F.when(p.contains("."), F.regexp_replace(p, r"\.?0*\z", "")).otherwise(p), r"^0+(?=[0-9])", ""
        ),
    )


def plain_double_text(x: Column) -> Column:
    """Decimal text of a double without an exponent that reads back as the same double.

    Starts from the JVM's round-trip text (for example ``2.4887454E7``)
    and moves the decimal point by the exponent; trailing fractional zeros
    and a bare point are removed (``0.0`` becomes ``0``).  NaN and the
    infinities keep their names; null stays null.
    """

    def fmt(s: Column) -> Column:
        neg = s.startswith("-")
        body = F.when(neg, F.substring(s, 2, 1 << 30)).otherwise(s)
        return let(
            _plain(body),
            lambda t: F.when(s.isin("NaN", "Infinity", "-Infinity"), s)
            .when(neg & (t != "0"), F.concat(F.lit("-"), t))
            .otherwise(t),
        )

    return let(x.cast("string"), fmt)
