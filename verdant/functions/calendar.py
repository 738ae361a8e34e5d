"""Calendar helpers: pickup months, file months and year ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monthly trip files are named trips_YYYY-MM_NNN.parquet.
FILE_MONTH_PATTERN = r"^trips_([0-9]{4})-([0-9]{2})_"


def file_year(name: Column) -> Column:
    return F.regexp_extract(name, FILE_MONTH_PATTERN, 1).try_cast("int")


def file_month(name: Column) -> Column:
    return F.regexp_extract(name, FILE_MONTH_PATTERN, 2).try_cast("int")


def ntz(text: str) -> Column:
    """A timestamp-without-time-zone literal, folded to a constant by the optimizer."""
    return F.lit(text).cast("timestamp_ntz")


def in_year(ts: Column, year: int) -> Column:
    """``ts`` within the calendar year, written as a range so Parquet can skip row groups."""
    return (ts >= ntz(f"{year:04d}-01-01 00:00:00")) & (ts < ntz(f"{year + 1:04d}-01-01 00:00:00"))


def in_month(ts: Column, year: int, month: int) -> Column:
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    return (ts >= ntz(f"{year:04d}-{month:02d}-01 00:00:00")) & (ts < ntz(f"{ny:04d}-{nm:02d}-01 00:00:00"))


def month_index(yy: Column, mm: Column) -> Column:
    """Months since year 0, for ordering and comparing (year, month) pairs."""
    return yy * 12 + mm
