"""Calendar arithmetic on ``yyyymm`` month keys, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    make_date,
    sequence,
    timestamp_seconds,
    transform,
    unix_date,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400


def check_month(month: int) -> int:
    """Return ``month`` if it is a valid YYYYMM key such as 202501, else raise ``ValueError``."""
    year, month_of_year = divmod(month, 100)
    if not (1 <= year <= 9999 and 1 <= month_of_year <= 12):
        raise ValueError(f"{month} is not a month in the form YYYYMM")
    return month


def previous_month(month: int | None) -> int | None:
    """Return the previous calendar month, or None if ``month`` is None (e.g. an empty table)."""
    if month is None:
        return None
    year, month_offset = divmod(month // 100 * 12 + month % 100 - 2, 12)
    return year * 100 + month_offset + 1


def month_label(month: int | None) -> str | None:
    """Format a month key as YYYY-MM, e.g. 202501 as '2025-01'."""
    return None if month is None else "{:04d}-{:02d}".format(*divmod(month, 100))


def month_index(yyyymm: Column) -> Column:
    """Convert a month key to months since year 0, an index contiguous across year boundaries."""
    return floor(yyyymm / 100) * 12 + yyyymm % 100 - 1


def month_key(index: Column) -> Column:
    """Convert a ``month_index`` value back to a month key."""
    return floor(index / 12) * 100 + index % 12 + 1


def month_range(start: Column, end: Column) -> Column:
    """Return an array of month keys from ``start`` to ``end`` inclusive; null if end < start."""
    indexes = sequence(month_index(start), month_index(end))
    return when(start <= end, transform(indexes, month_key))


def month_start(yyyymm: Column) -> Column:
    """Return the timestamp of the start of the month in UTC."""
    first_day = make_date(floor(yyyymm / 100), yyyymm % 100, lit(1))
    return timestamp_seconds(unix_date(first_day).cast("long") * _SECONDS_PER_DAY)


def month_of(date: Column) -> Column:
    """Return the month key of a date."""
    return (F.year(date) * 100 + F.month(date)).cast("long")


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / _SECONDS_PER_DAY))
