"""Year-month (``anomes``, text ``yyyyMM``) helpers as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid period: six digits, a year, then a month from 01 to 12.
YYYYMM_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])\z"


def is_valid_yyyymm(col: Column) -> Column:
    """True when the text is six digits ``yyyyMM`` with month 01..12 (no trimming)."""
    return F.coalesce(col.rlike(YYYYMM_PATTERN), F.lit(False))


def yyyymm(col: Column) -> Column:
    """Year-month text of a date or timestamp (timestamps are read as UTC wall time)."""
    return F.date_format(col, "yyyyMM")


def int_month_text(col: Column) -> Column:
    """``202411`` stored as a number, as six-digit text."""
    return F.lpad(col.cast("string"), 6, "0")


def month_index(col: Column) -> Column:
    """Months since year 0 of a ``yyyyMM`` text, so consecutive months differ by 1."""
    return F.substring(col, 1, 4).cast("int") * 12 + F.substring(col, 5, 2).cast("int") - 1


def month_from_index(col: Column) -> Column:
    """Inverse of :func:`month_index`."""
    return F.concat(
        F.lpad(F.floor(col / 12).cast("string"), 4, "0"),
        F.lpad(((col % 12) + 1).cast("string"), 2, "0"),
    )


def month_start(col: Column) -> Column:
    """First day (a date) of a ``yyyyMM`` text."""
    return F.to_date(col, "yyyyMM")


def add_months_yyyymm(col: Column, n: int) -> Column:
    return month_from_index(month_index(col) + F.lit(n))


def month_bounds(period: str) -> tuple[str, str]:
    """``('2024-11-01', '2024-12-01')`` for ``'202411'``: half-open bounds that a
    range filter can push down to a Parquet scan, unlike a formatted month."""
    y, m = int(period[:4]), int(period[4:])
    ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
    return f"{y:04d}-{m:02d}-01", f"{ny:04d}-{nm:02d}-01"


def in_month(col: Column, period: str) -> Column:
    """Range predicate for one month on a date or timestamp column (pushdown friendly)."""
    lo, hi = month_bounds(period)
    # A date literal compares correctly with date and timestamp_ntz columns alike.
    return (col >= F.lit(lo).cast("date")) & (col < F.lit(hi).cast("date"))


def in_months(col: Column, periods: list[str]) -> Column:
    """Disjunction of :func:`in_month` ranges; the Parquet reader receives each range."""
    cond = F.lit(False)
    for p in sorted(set(periods)):
        cond = cond | in_month(col, p)
    return cond
