"""Scalar column helpers.

All of them are compositions of built-in Spark functions, so they stay inside
whole-stage code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written exactly as four digits, dash, two digits, dash, two digits.
DATE_KEY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
#: Optional sign, digits with an optional decimal point.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_symbol(c: Column | str) -> Column:
    """Trim surrounding white space and upper-case a ticker symbol."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def date_key_to_date(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text as a date; null for any other form or an impossible day."""
    c = _col(c)
    return F.when(c.rlike(DATE_KEY_PATTERN), c.try_cast("date"))


def numeric(c: Column | str) -> Column:
    """Decimal text read as a double; null for any other text, ``NaN``, ``1d`` and ``0x1p3`` included."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``, null when either side is null or ``den`` is zero."""
    return F.try_divide(_col(num), _col(den))
