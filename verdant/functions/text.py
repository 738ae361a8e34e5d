"""Text rules for the sample metadata's ``yield_location`` field.

The field holds a yield number, one separator out of ``,`` ``;`` ``_``, and a
location code, e.g. ``55.1;L0042``. Only the leading number is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal literal: optional sign, digits with optional point and
# fraction (or a bare fraction), optional exponent. Spark's own cast would also
# take suffixes such as ``2f`` or ``1.5d`` and hex floats, which are not numbers here.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_EDGE_SPACE = r"^\s+|\s+$"


def normalize_delimiters(text: Column) -> Column:
    """Turn every ``;`` and ``_`` into ``,``; nulls stay null."""
    return F.translate(text, ";_", ",,")


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs and newlines too)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def leading_token(text: Column) -> Column:
    """The text before the first separator, after normalising separators."""
    return F.substring_index(normalize_delimiters(text), ",", 1)


def parse_decimal(token: Column) -> Column:
    """A trimmed decimal literal as a finite double; anything else gives null."""
    trimmed = strip_space(token)
    value = F.when(trimmed.rlike(DECIMAL_LITERAL), trimmed.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def leading_number(text: Column) -> Column:
    """The yield read from a yield-location text: ``12,5;L1`` gives 12.0."""
    return parse_decimal(leading_token(text))
