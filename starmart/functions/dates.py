"""Date keys and elapsed time between timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0
MICROS_PER_HOUR = 3_600_000_000.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """The YYYYMMDD integer key of a timestamp's day; NULL stays NULL."""
    ts = _col(c)
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def _elapsed(start: str | Column, end: str | Column, unit_micros: float) -> Column:
    # timestamp_diff counts exact microseconds and ignores the session zone, so
    # fractions survive and daylight saving never shifts a duration.
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(
        unit_micros
    )


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Signed fractional days from start to end; NULL if either is NULL."""
    return _elapsed(start, end, MICROS_PER_DAY)


def elapsed_hours(start: str | Column, end: str | Column) -> Column:
    """Signed fractional hours from start to end; NULL if either is NULL."""
    return _elapsed(start, end, MICROS_PER_HOUR)


def year_month(year: str | Column, month: str | Column) -> Column:
    """Zero-padded 'YYYY-MM' text, NULL when the year or month is NULL."""
    y, m = _col(year), _col(month)
    return F.when(y.isNotNull() & m.isNotNull(), F.format_string("%04d-%02d", y, m))
