"""Strict parsing of date, timestamp and decimal literals held as text.

Only the declared forms are accepted: ``YYYY-MM-DD`` dates and
``YYYY-MM-DD HH:MM:SS`` timestamps that name real calendar values, and plain
decimals (optional sign, digits, optional point with digits, surrounding
spaces allowed) rounded half away from zero to the target scale. Anything
else is null, so a caller can tell a bad value from a missing one by
checking the raw text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_FORM = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
DECIMAL_FORM = r"^\s*([+-]?)([0-9]+)(\.([0-9]+))?\s*\z"


def strict_date(text: Column) -> Column:
    return F.when(text.rlike(DATE_FORM), F.try_to_date(text, "yyyy-MM-dd"))


def strict_timestamp(text: Column) -> Column:
    """A timestamp without time zone, built from validated parts (no zone shift possible)."""
    day = F.try_to_date(F.regexp_extract(text, TIMESTAMP_FORM, 1), "yyyy-MM-dd")
    h = F.regexp_extract(text, TIMESTAMP_FORM, 2).try_cast("int")
    mi = F.regexp_extract(text, TIMESTAMP_FORM, 3).try_cast("int")
    s = F.regexp_extract(text, TIMESTAMP_FORM, 4).try_cast("int")
    ok = text.rlike(TIMESTAMP_FORM) & day.isNotNull() & (h < 24) & (mi < 60) & (s < 60)
    return F.when(ok, F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), h, mi, s))


def decimal_well_formed(text: Column) -> Column:
    return text.rlike(DECIMAL_FORM)


def strict_decimal(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """The decimal rounded half away from zero to ``scale``; null when malformed or too large.

    Rounding half away from zero at ``scale`` places depends only on the next
    digit, so the fraction is cut to ``scale + 1`` digits before the exact
    decimal rounding; no digit string is ever too long to read.
    """
    sign = F.regexp_extract(text, DECIMAL_FORM, 1)
    whole = F.regexp_extract(text, DECIMAL_FORM, 2)
    frac = F.regexp_extract(text, DECIMAL_FORM, 4)
    cut = F.rpad(F.substring(frac, 1, scale + 1), scale + 1, "0")
    exact = F.concat(sign, whole, F.lit("."), cut).try_cast(f"decimal(38,{scale + 1})")
    rounded = F.round(exact, scale)
    limit = F.lit(10 ** (precision - scale))
    return F.when(decimal_well_formed(text) & (F.abs(rounded) < limit),
                  rounded.cast(f"decimal({precision},{scale})"))


def decimal_overflows(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """True when the text is a well-formed decimal that does not fit after rounding."""
    return decimal_well_formed(text) & strict_decimal(text, precision, scale).isNull()
