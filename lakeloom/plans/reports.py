"""Reports over the bike-share star.

Every report aggregates the facts *before* joining dimensions: sums and
counts per key (per station pair, per rider, per rider and month) are
exact, and a join of those partial aggregates multiplies them exactly as a
join of the raw fact rows would multiply rows.  The shuffles therefore carry
one row per key instead of one row per trip or payment, and hot keys (a busy
station, a fleet account) are absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions import decode_weekday, exact_mean_rounded, round_ratio_half_away
from lakeloom.plans.bikeshare import STAR_SQL_CTES, BikeshareStar


def _duration_stats(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("duration_minutes").alias("duration_sum"),
        F.count("duration_minutes").alias("duration_n"))


def _rounded_mean(sum_col: str = "duration_sum", n_col: str = "duration_n"):
    return round_ratio_half_away(sum_col, n_col, 2).cast("double")


def duration_by_weekday_hour(star: BikeshareStar) -> DataFrame:
    """Average ride minutes per weekday and hour of start, Sunday first.

    The weekday comes from the fact's ``ride_date``; every fact date is in the
    date dimension exactly once, so the join with it changes nothing and is
    left out.
    """
    facts = star.trip_rows.select(
        F.dayofweek("ride_date").alias("weekday_number"),
        F.hour("start_at_timestamp").alias("hour_of_day"),
        "duration_minutes")
    stats = _duration_stats(facts, ["weekday_number", "hour_of_day"])
    return (stats
            .select(decode_weekday((F.col("weekday_number") - 1).cast("string")).alias("day_of_week"),
                    F.col("hour_of_day").cast("int").alias("hour_of_day"),
                    _rounded_mean().alias("average_duration"),
                    "weekday_number")
            .orderBy("weekday_number", "hour_of_day")
            .drop("weekday_number"))


def duration_by_station_pair(star: BikeshareStar) -> DataFrame:
    """Average ride minutes per start and end station *name*, same-name pairs left out."""
    by_ids = _duration_stats(star.trip_rows, ["start_station_id", "end_station_id"])
    names = star.station_dim.select("station_id", "station_name")
    joined = (by_ids
              .join(names.withColumnRenamed("station_id", "start_station_id")
                    .withColumnRenamed("station_name", "start_station"), "start_station_id")
              .join(names.withColumnRenamed("station_id", "end_station_id")
                    .withColumnRenamed("station_name", "end_station"), "end_station_id"))
    stats = joined.groupBy("start_station", "end_station").agg(
        F.sum("duration_sum").alias("duration_sum"), F.sum("duration_n").alias("duration_n"))
    return (stats.where(F.col("start_station") != F.col("end_station"))
            .select("start_station", "end_station", _rounded_mean().alias("average_duration"))
            .orderBy("start_station", "end_station"))


def _trip_stats_by_rider_attribute(star: BikeshareStar, attribute: str) -> DataFrame:
    per_rider = _duration_stats(star.trip_rows, ["rider_id"])
    joined = per_rider.join(star.rider_dim.select("rider_id", attribute), "rider_id")
    return joined.groupBy(attribute).agg(
        F.sum("duration_sum").alias("duration_sum"), F.sum("duration_n").alias("duration_n"))


def duration_by_age(star: BikeshareStar) -> DataFrame:
    """Unrounded average ride minutes per age at account start, NULL age last."""
    stats = _trip_stats_by_rider_attribute(star, "age_at_ride_time")
    mean = F.when(F.col("duration_n") > 0,
                  F.col("duration_sum").cast("double") / F.col("duration_n").cast("double"))
    return (stats.select(F.col("age_at_ride_time").cast("int").alias("age_at_ride_time"),
                         mean.alias("average_duration"))
            .orderBy(F.asc_nulls_last("age_at_ride_time")))


def duration_by_membership(star: BikeshareStar) -> DataFrame:
    """Average ride minutes of members versus casual riders, rounded to cents of a minute."""
    stats = _trip_stats_by_rider_attribute(star, "is_member")
    return stats.select("is_member", _rounded_mean().alias("average_duration"))


def spend_by_period(star: BikeshareStar) -> DataFrame:
    """Money spent per year, quarter and month of payment."""
    p = star.payment_rows
    return (p.groupBy(F.year("payment_date").alias("payment_year"),
                      F.quarter("payment_date").alias("payment_quarter"),
                      F.month("payment_date").alias("payment_month"))
            .agg(F.sum("amount").cast("decimal(29,4)").alias("total_amount"))
            .orderBy("payment_year", "payment_quarter", "payment_month"))


def _payment_stats_by_rider(star: BikeshareStar) -> DataFrame:
    return star.payment_rows.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_n"))


def spend_by_age_membership(star: BikeshareStar) -> DataFrame:
    """Money spent per age at account start and membership; casual riders included."""
    per_rider = _payment_stats_by_rider(star)
    joined = per_rider.join(star.rider_dim.select("rider_id", "age_at_ride_time", "is_member"), "rider_id")
    return (joined.groupBy("age_at_ride_time", "is_member")
            .agg(F.sum("amount_sum").cast("decimal(29,4)").alias("total_amount"))
            .select(F.col("age_at_ride_time").cast("int").alias("age_at_ride_time"), "is_member", "total_amount")
            .orderBy(F.asc_nulls_last("age_at_ride_time"), F.asc_nulls_last("is_member")))


def _average_amount():
    return exact_mean_rounded("amount_sum", "amount_n", value_scale=4, scale=2).cast("decimal(19,2)")


def spend_vs_rides(star: BikeshareStar, fanout: bool = True) -> DataFrame:
    """Rides against average payment per rider.

    With ``fanout`` (the published report) every (payment, rider row, trip)
    triple of a rider counts as a ride, so rides are multiplied by the
    rider's payment and dimension rows; without it, rides are the rider's
    trip-fact rows.  The average payment is the same either way.
    """
    payments = _payment_stats_by_rider(star)
    trips = star.trip_rows.groupBy("rider_id").agg(F.count(F.lit(1)).alias("trip_rows"))
    dims = star.rider_dim.groupBy("rider_id").agg(F.count(F.lit(1)).alias("dim_rows"))
    joined = payments.join(dims, "rider_id").join(trips, "rider_id")
    rides = (F.col("payment_rows") * F.col("dim_rows") * F.col("trip_rows")) if fanout else F.col("trip_rows")
    return (joined.select(F.col("rider_id"), rides.cast("long").alias("total_rides"),
                          _average_amount().alias("average_amount"))
            .orderBy(F.desc("total_rides"), F.asc("rider_id")))


def spend_vs_monthly_minutes(star: BikeshareStar, fanout: bool = True) -> DataFrame:
    """Minutes ridden per rider and month of year against the rider's average payment.

    The month ignores the year.  With ``fanout`` each trip's minutes count
    once per payment row and dimension row of the rider, as in the published
    report; without it they count once.
    """
    payments = _payment_stats_by_rider(star)
    dims = star.rider_dim.groupBy("rider_id").agg(F.count(F.lit(1)).alias("dim_rows"))
    monthly = star.trip_rows.groupBy("rider_id", F.month("ride_date").alias("ride_month")).agg(
        F.sum("duration_minutes").alias("duration_sum"))
    joined = payments.join(dims, "rider_id").join(monthly, "rider_id")
    total = (F.col("duration_sum") * F.col("payment_rows") * F.col("dim_rows")) if fanout else F.col("duration_sum")
    return (joined.select("rider_id", F.col("ride_month").cast("int").alias("ride_month"),
                          total.cast("long").alias("total_duration"),
                          _average_amount().alias("average_amount"))
            .orderBy("rider_id", "ride_month"))


# Entry points: (spark, data folder) -> DataFrame.

def _star(spark: SparkSession, root: str) -> BikeshareStar:
    return BikeshareStar.from_folder(spark, root)


def duration_by_weekday_hour_query(spark: SparkSession, root: str) -> DataFrame:
    return duration_by_weekday_hour(_star(spark, root))


def duration_by_station_pair_query(spark: SparkSession, root: str) -> DataFrame:
    return duration_by_station_pair(_star(spark, root))


def duration_by_age_query(spark: SparkSession, root: str) -> DataFrame:
    return duration_by_age(_star(spark, root))


def duration_by_membership_query(spark: SparkSession, root: str) -> DataFrame:
    return duration_by_membership(_star(spark, root))


def spend_by_period_query(spark: SparkSession, root: str) -> DataFrame:
    return spend_by_period(_star(spark, root))


def spend_by_age_membership_query(spark: SparkSession, root: str) -> DataFrame:
    return spend_by_age_membership(_star(spark, root))


def spend_vs_rides_query(spark: SparkSession, root: str) -> DataFrame:
    return spend_vs_rides(_star(spark, root), fanout=True)


def spend_vs_rides_true_totals_query(spark: SparkSession, root: str) -> DataFrame:
    return spend_vs_rides(_star(spark, root), fanout=False)


def spend_vs_monthly_minutes_query(spark: SparkSession, root: str) -> DataFrame:
    return spend_vs_monthly_minutes(_star(spark, root), fanout=True)


def spend_vs_monthly_minutes_true_totals_query(spark: SparkSession, root: str) -> DataFrame:
    return spend_vs_monthly_minutes(_star(spark, root), fanout=False)


# DuckDB oracles, written the direct way (full joins of fact rows) so that
# they also check the aggregate-before-join rewrites above.

def _sql_round2(sum_expr: str, n_expr: str) -> str:
    # exact mean of integers, rounded to 2 decimals half away from zero, as DOUBLE
    return (f"CASE WHEN {n_expr} > 0 THEN sign({sum_expr}) * ((200 * abs({sum_expr}) + {n_expr}) "
            f"// (2 * {n_expr})) / 100.0 END")


def _sql_money_mean(amount_expr: str) -> str:
    # exact mean of amounts with 4 decimals, rounded to cents half away from zero
    s = f"CAST(sum({amount_expr} * 10000) AS HUGEINT)"
    n = f"count({amount_expr})"
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST(sign({s}) * ((2 * abs({s}) + 100 * {n}) // (200 * {n})) "
            f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(19,2)) END")


DURATION_BY_WEEKDAY_HOUR_SQL = STAR_SQL_CTES + f"""
SELECT CASE d.day_of_week WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday'
         WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday'
         ELSE 'Invalid Day' END AS day_of_week,
  CAST(hour(f.start_at_timestamp) AS INTEGER) AS hour_of_day,
  {_sql_round2('sum(f.duration_minutes)', 'count(f.duration_minutes)')} AS average_duration
FROM trip_fact f JOIN (SELECT ride_date, dayofweek(ride_date) AS day_of_week FROM date_dim) d
  ON d.ride_date = f.ride_date
GROUP BY d.day_of_week, hour(f.start_at_timestamp)
ORDER BY d.day_of_week, hour(f.start_at_timestamp)
"""

DURATION_BY_STATION_PAIR_SQL = STAR_SQL_CTES + f"""
SELECT s1.station_name AS start_station, s2.station_name AS end_station,
  {_sql_round2('sum(f.duration_minutes)', 'count(f.duration_minutes)')} AS average_duration
FROM trip_fact f
JOIN station_dim s1 ON s1.station_id = f.start_station_id
JOIN station_dim s2 ON s2.station_id = f.end_station_id
GROUP BY s1.station_name, s2.station_name
HAVING s1.station_name <> s2.station_name
ORDER BY start_station, end_station
"""

DURATION_BY_AGE_SQL = STAR_SQL_CTES + """
SELECT r.age_at_ride_time, avg(f.duration_minutes) AS average_duration
FROM trip_fact f JOIN rider_dim r ON r.rider_id = f.rider_id
GROUP BY r.age_at_ride_time ORDER BY r.age_at_ride_time NULLS LAST
"""

DURATION_BY_MEMBERSHIP_SQL = STAR_SQL_CTES + f"""
SELECT r.is_member, {_sql_round2('sum(f.duration_minutes)', 'count(f.duration_minutes)')} AS average_duration
FROM trip_fact f JOIN rider_dim r ON r.rider_id = f.rider_id
GROUP BY r.is_member
"""

SPEND_BY_PERIOD_SQL = STAR_SQL_CTES + """
SELECT CAST(year(payment_date) AS INTEGER) AS payment_year, CAST(quarter(payment_date) AS INTEGER) AS payment_quarter,
  CAST(month(payment_date) AS INTEGER) AS payment_month, CAST(sum(amount) AS DECIMAL(29,4)) AS total_amount
FROM payment_fact GROUP BY ALL ORDER BY 1, 2, 3
"""

SPEND_BY_AGE_MEMBERSHIP_SQL = STAR_SQL_CTES + """
SELECT r.age_at_ride_time, r.is_member, CAST(sum(p.amount) AS DECIMAL(29,4)) AS total_amount
FROM payment_fact p JOIN rider_dim r ON r.rider_id = p.rider_id
GROUP BY r.age_at_ride_time, r.is_member
ORDER BY r.age_at_ride_time NULLS LAST, r.is_member
"""

SPEND_VS_RIDES_SQL = STAR_SQL_CTES + f"""
SELECT p.rider_id, CAST(count(*) AS BIGINT) AS total_rides, {_sql_money_mean('p.amount')} AS average_amount
FROM payment_fact p JOIN rider_dim r ON r.rider_id = p.rider_id JOIN trip_fact t ON t.rider_id = p.rider_id
GROUP BY p.rider_id ORDER BY total_rides DESC, p.rider_id
"""

SPEND_VS_RIDES_TRUE_TOTALS_SQL = STAR_SQL_CTES + f"""
, rides AS (SELECT rider_id, count(*) AS total_rides FROM trip_fact GROUP BY rider_id)
, spend AS (SELECT rider_id, {_sql_money_mean('amount')} AS average_amount FROM payment_fact GROUP BY rider_id)
SELECT s.rider_id, CAST(r.total_rides AS BIGINT) AS total_rides, s.average_amount
FROM spend s JOIN rides r ON r.rider_id = s.rider_id
WHERE s.rider_id IN (SELECT rider_id FROM rider_dim)
ORDER BY total_rides DESC, s.rider_id
"""

SPEND_VS_MONTHLY_MINUTES_SQL = STAR_SQL_CTES + f"""
SELECT t.rider_id, CAST(month(t.ride_date) AS INTEGER) AS ride_month,
  CAST(sum(t.duration_minutes) AS BIGINT) AS total_duration, {_sql_money_mean('p.amount')} AS average_amount
FROM trip_fact t JOIN rider_dim r ON r.rider_id = t.rider_id JOIN payment_fact p ON p.rider_id = t.rider_id
GROUP BY t.rider_id, month(t.ride_date) ORDER BY 1, 2
"""

SPEND_VS_MONTHLY_MINUTES_TRUE_TOTALS_SQL = STAR_SQL_CTES + f"""
, spend AS (SELECT rider_id, {_sql_money_mean('amount')} AS average_amount FROM payment_fact GROUP BY rider_id)
, minutes AS (SELECT rider_id, month(ride_date) AS ride_month, sum(duration_minutes) AS total_duration
              FROM trip_fact GROUP BY rider_id, month(ride_date))
SELECT m.rider_id, CAST(m.ride_month AS INTEGER) AS ride_month, CAST(m.total_duration AS BIGINT) AS total_duration,
  s.average_amount
FROM minutes m JOIN spend s ON s.rider_id = m.rider_id
WHERE m.rider_id IN (SELECT rider_id FROM rider_dim)
ORDER BY 1, 2
"""
