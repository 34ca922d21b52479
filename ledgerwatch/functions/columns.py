"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO = Decimal("0.00")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def net_amount(debit: str | Column = "debit", credit: str | Column = "credit") -> Column:
    """Debit minus credit, a missing side counting as zero; exact decimal."""
    return F.coalesce(col(debit), F.lit(ZERO)) - F.coalesce(col(credit), F.lit(ZERO))


def days_before(as_of: datetime, days: int) -> datetime:
    """``as_of`` minus whole days, keeping the clock time."""
    return as_of - timedelta(days=days)


def years_before(as_of: datetime, years: int = 1) -> datetime:
    """``as_of`` minus calendar years, keeping month, day and clock time.

    29 February maps to 28 February of a year without a leap day, so the window
    is one day longer than 365 days when it spans a leap day.
    """
    year = as_of.year - years
    day = as_of.day
    if as_of.month == 2 and day == 29:
        try:
            date(year, 2, 29)
        except ValueError:
            day = 28
    return as_of.replace(year=year, day=day)


def exact_decimal(value: float) -> Decimal:
    """The shortest decimal that reads back as ``value``, without exponent."""
    d = Decimal(repr(float(value)))
    if d.as_tuple().exponent > 0:
        d = d.quantize(Decimal(1))
    return d


def flag_test(amount: Column, txn_count: Column, total: Column, threshold: float) -> Column:
    """Exact form of ``(amount - mean) / mean * 100 >= threshold``.

    With ``mean = total / txn_count`` and a positive mean this is
    ``amount * txn_count * 100 >= total * (100 + threshold)``, evaluated in
    decimal arithmetic so no rounding error can move a row across the line and
    the result does not depend on how rows were partitioned.  Both sides are
    multiplied by the power of ten that makes the threshold a whole number;
    Spark would round products with more decimals.
    """
    scale, (factor,) = whole_factors([threshold])
    return (amount * txn_count * F.lit(100 * scale)) >= (total * F.lit(factor))


def whole_factors(thresholds: list[float]) -> tuple[Decimal, list[Decimal]]:
    """A power of ten, and each ``100 + threshold`` times it, as whole numbers."""
    factors = [Decimal(100) + exact_decimal(t) for t in thresholds]
    scale = Decimal(10 ** max(0, *(-f.as_tuple().exponent for f in factors)))
    return scale, [(f * scale).quantize(Decimal(1)) for f in factors]


def html_escape(c: str | Column) -> Column:
    """Escape ``& < > " '`` for HTML; NULL becomes an empty string."""
    out = F.coalesce(col(c), F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def money_text(c: str | Column) -> Column:
    """``$`` and the value with thousands commas and two decimals.

    ``format_number`` rounds the exact binary value half to even, as Python's
    ``format(x, ',.2f')`` does; a negative value prints as ``$-1,234.50``.
    """
    return F.concat(F.lit("$"), F.format_number(col(c), 2))


def percent_text(c: str | Column) -> Column:
    """The value with two decimals and no separators, then ``%``."""
    return F.concat(F.regexp_replace(F.format_number(col(c), 2), ",", ""), F.lit("%"))


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round a double from its exact binary value, ties to even.

    Spark's ``bround`` rounds the shortest decimal form instead, which differs
    for values such as 1.015 whose binary value lies below the tie.
    """
    return F.regexp_replace(F.format_number(col(c), places), ",", "").cast("double")


def round_half_up(c: str | Column, places: int, to_type: str) -> Column:
    """Round half away from zero and cast to a storage decimal (ANSI: overflow raises)."""
    return F.round(col(c), places).cast(to_type)


def text_length(c: str | Column) -> Column:
    """Length in Unicode characters, blanks included."""
    return F.char_length(col(c))
