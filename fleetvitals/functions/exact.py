"""Exact decimal arithmetic on measurements using fixed-point values stored as doubles.

Measurements are doubles representing decimals with at most four places, and they often fall
exactly on a threshold or a rounding tie. Summing them directly makes a mean depend on row order,
and 0.1, 0.1 and 0.1 would average to more than 0.1. Scaled by 10,000 they become integers, which
doubles sum exactly up to 2**53 and to sixteen significant digits beyond that, without overflow
or the per-row cost of ``DecimalType``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, rint, try_divide

FIXED_POINT_SCALE = 10_000.0

# Decimal ties are rarely exact in binary, so the double may fall just short of the midpoint.
# This factor corrects for that and is too small to affect any other value of up to 14 digits.
_ROUNDING_GUARD_FACTOR = 1 + 2.0**-49


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def units(value: Column | str) -> Column:
    """Convert a measurement to fixed-point units (whole ten-thousandths)."""
    return rint(_to_column(value) * FIXED_POINT_SCALE)


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round ``value`` to ``decimals`` places, with ties away from zero. Never returns -0.0."""
    scale = 10.0**decimals
    return rint(_to_column(value) * (scale * _ROUNDING_GUARD_FACTOR)) / scale + 0.0


def difference(
    minuend: Column | str, subtrahend: Column | str, decimals: int
) -> Column:
    """Return the exact difference of two measurements, rounded to ``decimals`` places."""
    return round_half_up(
        (units(minuend) - units(subtrahend)) / FIXED_POINT_SCALE, decimals
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage to one decimal, or null if ``denominator`` is zero."""
    return round_half_up(try_divide(_to_column(numerator) * 100.0, denominator), 1)


def rate(condition: Column) -> Column:
    """Aggregate: percentage of rows that satisfy ``condition``. Null counts as false."""
    return percent(count_if(condition), count("*"))


def total(value: Column | str) -> Column:
    """Aggregate: the exact sum of the non-null measurements."""
    return F.sum(units(value)) / FIXED_POINT_SCALE


def mean(value: Column | str) -> Column:
    """Aggregate: the double nearest to the exact mean of the non-null measurements.

    Equal means produce identical doubles, so the result is safe to rank and compare to thresholds.
    """
    return try_divide(F.sum(units(value)), count(value) * FIXED_POINT_SCALE)


def mean_of_ratios(ratio: Column | str) -> Column:
    """Aggregate: the mean of ratios, which may be non-terminating decimals.

    The first four decimal places are summed exactly and the remainders are summed separately,
    so a million copies of a row still average to that row's value.
    """
    scaled = _to_column(ratio) * FIXED_POINT_SCALE
    rounded = rint(scaled)
    return try_divide(
        F.sum(rounded) + F.sum(scaled - rounded), count(ratio) * FIXED_POINT_SCALE
    )
