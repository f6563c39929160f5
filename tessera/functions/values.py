"""Value functions: missing markers, strict typing, currency, report text."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts a CSV reader with default settings treats as missing (pandas' defaults).
MISSING_MARKERS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Fixed exchange rate from US dollars to Brazilian reais.
USD_TO_BRL = Decimal("5.20")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_missing(c: Column | str) -> Column:
    """Null when the text is one of the missing markers (exact match)."""
    c = _col(c)
    return F.when(~c.isin(MISSING_MARKERS), c)


def strict_long(c: Column | str) -> Column:
    """64-bit integer when the text is an optional sign and ASCII digits."""
    c = _col(c)
    return F.when(c.rlike("^[+-]?[0-9]+\\z"), c.try_cast("bigint"))


def strict_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Exact decimal when the text is a plain number: sign, digits, point, digits."""
    c = _col(c)
    return F.when(
        c.rlike("^[+-]?[0-9]+([.][0-9]+)?\\z"), c.try_cast(f"decimal({precision},{scale})")
    )


def positive_whole(c: Column | str) -> Column:
    """64-bit integer when the text is only ASCII digits with a value above 0."""
    c = _col(c)
    v = F.when(c.rlike("^[0-9]+\\z"), c.try_cast("bigint"))
    return F.when(v > 0, v)


def convert_currency(c: Column | str, rate: Decimal = USD_TO_BRL) -> Column:
    """Multiply by a fixed exchange rate, exactly, with no rounding per row."""
    return _col(c) * F.lit(rate)


def thousands_dots(c: Column | str) -> Column:
    """A whole number with '.' between groups of three digits ('-1.234')."""
    c = _col(c)
    grouped = F.regexp_replace(F.format_number(F.abs(c), 0), ",", ".")
    return F.when(c < 0, F.concat(F.lit("-"), grouped)).otherwise(grouped)


def money_text(c: Column | str, prefix: str = "R$ ") -> Column:
    """Money as 'R$ 51,000.00': ',' thousands and two decimals."""
    return F.concat(F.lit(prefix), F.format_number(_col(c).cast("decimal(38,2)"), 2))


def share_hundredths(numerator: Column | str, denominator: Column | str) -> Column:
    """100 x n / d in hundredths, halves rounded up, in exact integer arithmetic.

    Both arguments are non-negative counts; (20000 n + d) div 2d is the share
    in hundredths of a percent rounded half up, with no floating point.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    a, b = n * 20000 + d, d * 2
    return F.when(d > 0, ((a - F.pmod(a, b)) / b).cast("long"))


def percent_value(numerator: Column | str, denominator: Column | str) -> Column:
    """100 x n / d rounded to two places, halves away from zero, as a double."""
    return (share_hundredths(numerator, denominator).cast("decimal(38,0)") / 100).cast("double")


def percent_text(numerator: Column | str, denominator: Column | str) -> Column:
    """100 x n / d with exactly two decimals and a '%' sign ('93.25%')."""
    h = share_hundredths(numerator, denominator)
    whole = ((h - F.pmod(h, F.lit(100))) / 100).cast("long")
    cents = F.lpad(F.pmod(h, F.lit(100)).cast("string"), 2, "0")
    return F.concat(whole.cast("string"), F.lit("."), cents, F.lit("%"))
