"""Column functions on hand-made rows, including edge cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakeloom.functions import (age_completed, age_year_difference, decode_weekday, epoch_ms_hour, epoch_ms_to_date,
                                epoch_ms_to_timestamp, exact_mean_rounded, minutes_boundaries, minutes_fractional,
                                minutes_rounded, minutes_truncated, month_name, round_ratio_half_away,
                                try_parse_bigint, weekday_digit, weekday_name)


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_duration_formulas(spark):
    rows = [
        (ts("2024-01-01 10:00:10"), ts("2024-01-01 10:01:50")),   # 100 s
        (ts("2024-01-01 10:00:59"), ts("2024-01-01 10:01:01")),   # 2 s across a minute boundary
        (ts("2024-01-01 10:01:50"), ts("2024-01-01 10:00:10")),   # ends before it starts
        (ts("2024-01-01 10:00:00.500"), ts("2024-01-01 10:00:30")),  # half second: rounds from 29.5 s
        (ts("2024-01-01 10:00:00"), None),                        # no end
    ]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    out = df.select(minutes_rounded("s", "e"), minutes_boundaries("s", "e"), minutes_truncated("s", "e"),
                    minutes_fractional("s", "e")).collect()
    assert [tuple(r) for r in out] == [
        (2, 1, 1, Decimal("1.67")),
        (0, 1, 0, Decimal("0.03")),
        (-2, -1, -1, Decimal("-1.67")),
        (0, 0, 0, Decimal("0.48")),
        (None, None, None, None),
    ]


def test_rounded_minutes_halves_go_away_from_zero(spark):
    df = spark.createDataFrame([(ts("2024-01-01 10:00:00"), ts("2024-01-01 10:00:30")),
                                (ts("2024-01-01 10:00:30"), ts("2024-01-01 10:00:00"))],
                               "s timestamp_ntz, e timestamp_ntz")
    assert [r[0] for r in df.select(minutes_rounded("s", "e")).collect()] == [1, -1]


def test_ages_with_leap_day_and_missing_birthday(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2021, 2, 28)), (dt.date(2000, 2, 29), dt.date(2021, 3, 1)),
            (dt.date(2000, 2, 29), dt.date(2024, 2, 29)), (None, dt.date(2021, 5, 1))]
    df = spark.createDataFrame(rows, "b date, a date")
    out = [tuple(r) for r in df.select(age_completed("b", "a"), age_year_difference("b", "a")).collect()]
    assert out == [(20, 21), (21, 21), (24, 24), (None, 2021)]


def test_epoch_parts_do_not_depend_on_session_zone(spark):
    ms = 1709337599999   # 2024-03-01 23:59:59.999 UTC
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = spark.range(1).select(epoch_ms_to_date(F.lit(ms)).alias("d"), epoch_ms_hour(F.lit(ms)).alias("h"),
                                      epoch_ms_to_timestamp(F.lit(ms)).alias("t"),
                                      weekday_name(epoch_ms_to_date(F.lit(ms))).alias("w")).first()
            assert (r.d, r.h, r.t, r.w) == (dt.date(2024, 3, 1), 23, dt.datetime(2024, 3, 1, 23, 59, 59, 999000),
                                            "Friday")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_weekday_digit_names_and_decoding(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 3),), (dt.date(2024, 3, 9),)], "d date")
    assert [tuple(r) for r in df.select(weekday_digit("d"), weekday_name("d"), month_name("d")).collect()] == [
        ("0", "Sunday", "March"), ("6", "Saturday", "March")]
    codes = spark.createDataFrame([("0",), ("6",), ("7",), (None,), ("",)], "c string")
    assert [r[0] for r in codes.select(decode_weekday("c")).collect()] == [
        "Sunday", "Saturday", "Invalid Day", "Invalid Day", "Invalid Day"]


def test_exact_rounding_of_means(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (1, 3), (2, 3), (5, 0), (None, 2)], "s long, n long")
    out = [r[0] for r in df.select(round_ratio_half_away("s", "n")).collect()]
    assert out == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.33"), Decimal("0.67"), None, None]
    money = spark.createDataFrame([(Decimal("10.0150"), 1), (Decimal("-0.0050"), 1), (Decimal("0.0100"), 3)],
                                  "s decimal(29,4), n long")
    assert [r[0] for r in money.select(exact_mean_rounded("s", "n", 4, 2)).collect()] == [
        Decimal("10.02"), Decimal("-0.01"), Decimal("0.00")]


def test_digit_parsing_rejects_padding_and_signs(spark):
    df = spark.createDataFrame([("12",), (" 12",), ("-3",), ("",), (None,), ("007",)], "v string")
    assert [r[0] for r in df.select(try_parse_bigint("v")).collect()] == [12, None, None, None, None, 7]


def test_durations_ignore_daylight_saving_of_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(ts("2021-03-14 01:30:00"), ts("2021-03-14 03:30:00"))],
                                   "s timestamp_ntz, e timestamp_ntz")
        assert tuple(df.select(minutes_rounded("s", "e"), minutes_boundaries("s", "e")).first()) == (120, 120)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_numbers_with_a_line_break_or_too_many_digits_are_none(spark):
    from lakeloom.functions import try_parse_bigint

    rows = spark.createDataFrame([("12",), ("12\n",), ("9" * 25,), (" 12",), ("",), (None,)], "t string")
    assert [r[0] for r in rows.select(try_parse_bigint("t")).collect()] == [12, None, None, None, None, None]
