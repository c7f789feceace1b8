"""Small column expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str, places: int = 4) -> Column:
    """num / den as a double rounded half-even; NULL when den is 0 or NULL."""
    return F.bround(F.try_divide(_col(num).cast("double"), _col(den)), places)


def percent(num: Column | str, den: Column | str, places: int = 4) -> Column:
    """100 * num / den, rounded half-even; NULL when den is 0 or NULL."""
    return F.bround(F.try_divide(F.lit(100.0) * _col(num), _col(den)), places)


def year(ts: Column | str) -> Column:
    """Calendar year of a zone-free timestamp."""
    return F.year(_col(ts)).cast("int")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in hours as a double, negative when end comes first."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3600.0 * 1e6)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def count_if(cond: Column) -> Column:
    """Number of rows where cond is true (0, never NULL)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
