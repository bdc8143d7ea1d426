"""Calendar parts, durations and ages.

Every expression here is independent of the session time zone: epoch
milliseconds are turned into zone-less timestamps or dates with integer
arithmetic, and durations come from ``timestampdiff`` between zone-less
timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60_000_000

# English weekday names in the order of the digit the warehouse stores,
# Sunday = '0' through Saturday = '6'.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
INVALID_DAY = "Invalid Day"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds to a zone-less timestamp of the same UTC wall clock."""
    return F.timestamp_add("MILLISECOND", _c(ms), F.expr(_EPOCH_NTZ))


def epoch_ms_to_date(ms) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(_c(ms) / F.lit(MS_PER_DAY)).cast("int"))


def epoch_ms_hour(ms) -> Column:
    """UTC hour of day, 0-23, of an epoch-milliseconds value."""
    return F.pmod(F.floor(_c(ms) / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def month_start(col) -> Column:
    """First day of the calendar month of a date or zone-less timestamp."""
    return F.trunc(F.to_date(_c(col)), "month")


def weekday_digit(col) -> Column:
    """Weekday as one character, '0' for Sunday through '6' for Saturday."""
    return (F.dayofweek(F.to_date(_c(col))) - 1).cast("string")


def decode_weekday(digit) -> Column:
    """Decode a weekday digit to its English name; anything else is 'Invalid Day'."""
    d = _c(digit)
    expr = F.when(d == F.lit("0"), F.lit(WEEKDAY_NAMES[0]))
    for i, name in enumerate(WEEKDAY_NAMES[1:], start=1):
        expr = expr.when(d == F.lit(str(i)), F.lit(name))
    return expr.otherwise(F.lit(INVALID_DAY))


def weekday_name(col) -> Column:
    """Full English weekday name ('Monday') of a date or zone-less timestamp."""
    return F.date_format(F.to_date(_c(col)), "EEEE")


def month_name(col) -> Column:
    """Full English month name ('January') of a date or zone-less timestamp."""
    return F.date_format(F.to_date(_c(col)), "MMMM")


def elapsed_micros(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def _epoch_micros(ts) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _c(ts))


def minutes_rounded(start, end) -> Column:
    """Elapsed seconds / 60 rounded to an integer, halves away from zero."""
    us = elapsed_micros(start, end)
    whole = F.floor((F.abs(us) + F.lit(MICROS_PER_MINUTE // 2)) / F.lit(MICROS_PER_MINUTE))
    return (F.signum(us).cast("long") * whole).cast("int")


def minutes_boundaries(start, end) -> Column:
    """Number of minute boundaries crossed between two timestamps."""
    return (F.floor(_epoch_micros(end) / F.lit(MICROS_PER_MINUTE))
            - F.floor(_epoch_micros(start) / F.lit(MICROS_PER_MINUTE))).cast("long")


def _whole_seconds(start, end) -> Column:
    # Elapsed whole seconds, truncated toward zero: the remainder keeps the
    # sign of the dividend, so subtracting it cuts toward zero exactly.
    us = elapsed_micros(start, end)
    return ((us - us % F.lit(MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND)).cast("long")


def minutes_fractional(start, end) -> Column:
    """Whole elapsed seconds / 60 rounded to 2 decimals, halves away from zero."""
    w = _whole_seconds(start, end).cast("decimal(20,0)")
    return F.round(w / F.lit(60).cast("decimal(20,0)"), 2).cast("decimal(12,2)")


def minutes_truncated(start, end) -> Column:
    """``minutes_fractional`` truncated toward zero to an integer."""
    return minutes_fractional(start, end).cast("int")


def age_completed(birth, at) -> Column:
    """Completed years from ``birth`` to ``at``; NULL when either is NULL.

    A 29 February birthday completes a year on 1 March in non-leap years.
    """
    return F.timestamp_diff("YEAR", _c(birth), _c(at)).cast("int")


def age_year_difference(birth, at) -> Column:
    """Calendar year of ``at`` minus that of ``birth``, a NULL date counting as 0."""
    return (F.coalesce(F.year(_c(at)), F.lit(0)) - F.coalesce(F.year(_c(birth)), F.lit(0))).cast("int")
