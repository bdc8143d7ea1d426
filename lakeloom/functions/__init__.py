"""Column expressions shared by the jobs.

All functions take and return ``pyspark.sql.Column`` objects built from
Spark's own SQL functions, so they stay inside whole-stage code generation.
"""

from lakeloom.functions.numeric import (
    exact_mean_rounded,
    round_ratio_half_away,
    try_parse_bigint,
)
from lakeloom.functions.temporal import (
    age_completed,
    age_year_difference,
    decode_weekday,
    elapsed_micros,
    epoch_ms_to_date,
    epoch_ms_to_timestamp,
    epoch_ms_hour,
    minutes_boundaries,
    minutes_fractional,
    minutes_rounded,
    minutes_truncated,
    month_name,
    month_start,
    weekday_digit,
    weekday_name,
)
