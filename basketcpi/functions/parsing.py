"""Strict, JVM-side parsing and rounding expressions.

Everything here is a plain ``Column`` expression, so it stays inside
whole-stage code generation. ANSI mode is assumed: every cast that can fail is
guarded by an exact-form regular expression and done with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A purchase time is ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss``.
PURCHASE_TIME_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A decimal number: optional sign, digits, optionally a point and more digits.
DECIMAL_FORM = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Text a missing card number or category code becomes, so that the row stays
# joinable instead of vanishing from equi-joins on null keys.
MISSING_TEXT = "nan"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_purchase_time(c: str | Column) -> Column:
    """Time without zone, or null when the text is not an exact, real calendar time."""
    c = _col(c)
    return F.when(c.rlike(PURCHASE_TIME_FORM), c.try_cast("timestamp_ntz"))


def parse_decimal_text(c: str | Column) -> Column:
    """Finite double from plain decimal text, else null.

    ``NaN``, infinities, exponents, thousands separators and currency signs
    all fail, as do numbers too large to be finite.
    """
    c = _col(c)
    value = F.when(c.rlike(DECIMAL_FORM), c.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def is_purchase_time(c: str | Column) -> Column:
    """True exactly when :func:`parse_purchase_time` gives a time (never null)."""
    c = _col(c)
    return F.coalesce(c.rlike(PURCHASE_TIME_FORM) & c.try_cast("timestamp_ntz").isNotNull(), F.lit(False))


def is_decimal_text(c: str | Column) -> Column:
    """True exactly when :func:`parse_decimal_text` gives a value (never null)."""
    c = _col(c)
    return F.coalesce(c.rlike(DECIMAL_FORM) & (F.abs(c.try_cast("double")) < F.lit(float("inf"))), F.lit(False))


def parse_amount(c: str | Column) -> Column:
    """Transaction amount; refunds (negative) and zero amounts parse."""
    return parse_decimal_text(c)


def text_or_nan(c: str | Column) -> Column:
    """Keep text verbatim; a null becomes ``'nan'``."""
    return F.coalesce(_col(c), F.lit(MISSING_TEXT))


def month_of(c: str | Column) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(_col(c), "month")


def round_half_away(c: str | Column, places: int = 2) -> Column:
    """Round a double half away from zero.

    The value goes through a wide decimal first, so float noise from summation
    order (below 1e-10) cannot tip a half-way value either way.
    """
    return F.round(_col(c).cast("decimal(38,10)"), places).cast("double")
