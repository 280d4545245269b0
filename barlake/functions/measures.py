"""Numeric expressions for bar measures.

The JSON feed delivers every value as text.  A price must be a decimal number
(``12``, ``-0.5``, ``1.25e3``); a volume must be an integer.  ``'NaN'``, ``'1d'`` or
``'12.5'`` for a volume are rejected, which a plain cast would accept or round.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """Missing prices are SQL NULL, never NaN."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def decimal_or_null(text) -> Column:
    """The number written in ``text``, null when absent or not a finite decimal number."""
    t = _col(text)
    x = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return F.when(F.abs(x) < F.lit(float("inf")), x)  # a number too large for a double is none


def integer_or_null(text) -> Column:
    """The integer written in ``text``, null when absent, fractional or out of range."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))


def bad_decimal(text) -> Column:
    """A present text that is not a decimal number."""
    t = _col(text)
    return t.isNotNull() & decimal_or_null(t).isNull()


def bad_integer(text) -> Column:
    """An absent text, or one that is not an integer."""
    return integer_or_null(text).isNull()


def below_zero(c) -> Column:
    """True only for values below zero; zero, -0.0, null and NaN are not."""
    x = _col(c)
    return F.coalesce(x < F.lit(0), F.lit(False))
