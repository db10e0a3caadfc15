"""Field parsing for text uploads and JSON bodies.

A field is an *integer* when, blanks around it ignored, it is an optional sign and digits; it is a
*number* when it is a plain decimal number (``4``, ``4.0``, ``3.5``, ``.5``).  Anything else, such
as ``n/a``, ``12.0`` for an id, ``NaN`` or ``Infinity``, is not.  ``try_cast`` keeps an integer that
overflows 64 bits from failing the job: it becomes null like any other unreadable field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip_blanks(c: Column) -> Column:
    """Remove whitespace at both ends (``trim`` alone removes only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_integer_text(c: Column) -> Column:
    return F.coalesce(strip_blanks(c).rlike(INTEGER_PATTERN), F.lit(False))


def is_number_text(c: Column) -> Column:
    return F.coalesce(strip_blanks(c).rlike(NUMBER_PATTERN), F.lit(False))


def integer_field(c: Column) -> Column:
    """The field as BIGINT, or null when it is missing or not an integer."""
    return F.when(is_integer_text(c), strip_blanks(c).try_cast("bigint"))


def number_field(c: Column) -> Column:
    """The field as DOUBLE, or null when it is missing or not a decimal number."""
    return F.when(is_number_text(c), strip_blanks(c).try_cast("double"))


def integer_text(t: Column) -> Column:
    """An already trimmed field as BIGINT, or null when it is missing or not an integer."""
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def number_text(t: Column) -> Column:
    """An already trimmed field as DOUBLE, or null when it is missing or not a decimal number."""
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
