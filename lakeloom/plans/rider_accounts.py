"""Riders as they were on the day of a ride."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions import age_completed
from lakeloom.tables import read_table


def trip_rider_as_of(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Each trip with the account that its rider held that day, and the rider's age.

    Of several accounts that cover the day, the latest one counts, then that of
    a member, then the earliest birthday.  A trip that no account covers stays,
    with NULLs.

    Accounts are looked up once for each rider and day, so the join between days
    and accounts doesn't grow with the trips of a busy shared account.
    """
    rides = trips.select("trip_id", "rider_id", F.to_date("start_at").alias("ride_date")).distinct()
    days = rides.select("rider_id", "ride_date").distinct()
    accounts = riders.select("rider_id", "account_start_date", "account_end_date", "is_member", "birthday").distinct()
    covers = ((F.col("account_start_date") <= F.col("ride_date"))
              & (F.col("account_end_date").isNull() | (F.col("account_end_date") >= F.col("ride_date"))))
    # In a maximum NULLs lose, and the smallest birthday wins by its negative day number.
    held = days.join(accounts, "rider_id").where(covers).groupBy("rider_id", "ride_date").agg(
        F.max(F.struct("account_start_date", "is_member", (-F.unix_date("birthday")).alias("born"))).alias("account"))
    birthday = F.date_from_unix_date(-F.col("account.born"))
    return rides.join(held, ["rider_id", "ride_date"], "left").select(
        "trip_id", "rider_id", "ride_date", "account.account_start_date", "account.is_member",
        F.when(birthday <= F.col("ride_date"), age_completed(birthday, F.col("ride_date"))).alias("age_at_ride"))


def trip_rider_as_of_query(spark: SparkSession, root: str) -> DataFrame:
    return trip_rider_as_of(read_table(spark, root, "trips"), read_table(spark, root, "riders"))


# DuckDB statement, used as a test oracle.
TRIP_RIDER_AS_OF_SQL = """
WITH t AS (SELECT DISTINCT trip_id, rider_id, CAST(start_at AS DATE) AS ride_date FROM trips), ranked AS (
  SELECT t.*, r.account_start_date, r.is_member, r.birthday, row_number() OVER (PARTITION BY t.trip_id, t.rider_id, t.ride_date
    ORDER BY r.account_start_date DESC NULLS LAST, r.is_member DESC NULLS LAST, r.birthday NULLS LAST) AS place
  FROM t LEFT JOIN riders r ON r.rider_id = t.rider_id AND r.account_start_date <= t.ride_date
    AND coalesce(r.account_end_date >= t.ride_date, true)
)
SELECT trip_id, rider_id, ride_date, account_start_date, is_member,
  CASE WHEN birthday <= ride_date THEN CAST(year(ride_date) - year(birthday)
    - CASE WHEN strftime(ride_date, '%m%d') < strftime(birthday, '%m%d') THEN 1 ELSE 0 END AS INTEGER) END AS age_at_ride
FROM ranked WHERE place = 1
"""
