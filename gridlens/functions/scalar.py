"""Column expressions shared by the jobs: rounding, null handling, time.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves to even, after scaling.

    Matches ``numpy.round`` on the scaled value: ``rint(x * 10^n) / 10^n``.
    Spark's own ``round`` rounds halves up on the decimal value instead.
    """
    scale = float(10 ** digits)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; every other value, null included, is unchanged.

    ``NaN > x`` is true in Spark, so NaN must never reach a comparison.
    """
    c = col_(c)
    return F.when(~F.isnan(c), c)


def utc_year_start(year: str | Column) -> Column:
    """First instant (UTC) of a calendar year."""
    return F.make_timestamp(col_(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def utc_month_start(year: str | Column, month: str | Column) -> Column:
    """First instant (UTC) of a calendar month."""
    return F.make_timestamp(col_(year), col_(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is zero or null."""
    return F.try_divide(num, den)


def finite(c: str | Column) -> Column:
    """NaN and infinite values become null."""
    c = col_(c)
    return F.when(F.abs(c) < F.lit(float("inf")), c)
