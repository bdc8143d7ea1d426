"""Exact arithmetic helpers.

Averages in the reports must be the exact mean rounded half away from zero.
Floating-point division followed by ``round`` can land on the wrong side of a
half, so the rounding is done with integer-valued decimals and an exact
integral quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _int_quotient(a: Column, b: Column) -> Column:
    # Exact floor(a / b) for non-negative integer-valued decimals: the
    # remainder is exact, and (a - r) / b is an integer, so no digit is lost.
    return ((a - a % b) / b).cast(_INT)


def round_ratio_half_away(numerator, denominator, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded to ``scale`` decimals, halves away from zero.

    ``numerator`` must be integer valued (long, int or decimal with scale 0) and
    ``denominator`` a count.  The result is ``decimal(38, scale)``; NULL when
    the denominator is 0 or either input is NULL.
    """
    num = _c(numerator).cast(_INT)
    den = _c(denominator).cast(_INT)
    factor = F.lit(10 ** scale).cast(_INT)
    two = F.lit(2).cast(_INT)
    # floor((2 * |num| * 10^scale + den) / (2 * den)) is |num / den| * 10^scale
    # rounded half up; the sign is applied afterwards (away from zero).
    q = _int_quotient(two * F.abs(num) * factor + den, two * den)
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(den > 0, (signed / factor).cast(f"decimal(38,{scale})"))


def exact_mean_rounded(sum_col, count_col, value_scale: int = 0, scale: int = 2) -> Column:
    """Exact mean of values that have ``value_scale`` decimals, rounded to ``scale``.

    ``sum_col`` is the exact sum (integer or decimal) and ``count_col`` the number
    of summed values.
    """
    unit = F.lit(10 ** value_scale).cast(_INT)
    scaled_sum = (_c(sum_col) * unit).cast(_INT)
    scaled_count = _c(count_col).cast(_INT) * unit
    return round_ratio_half_away(scaled_sum, scaled_count, scale)


def try_parse_bigint(col) -> Column:
    """Parse ASCII decimal digit text to bigint; anything else gives NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))
