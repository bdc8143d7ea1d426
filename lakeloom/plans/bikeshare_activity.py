"""Activity reports over the raw bike-share sources.

Trips are identified by ``trip_id`` (repeats are identical rows), so
counting distinct trip ids, or deduplicating whole rows, removes repeats.
Each source is aggregated per rider or per station before any join, so
no join fans out rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions import elapsed_micros, month_start
from lakeloom.tables import read_table

MICROS_PER_MINUTE = 60_000_000.0


def _valid_micros():
    us = elapsed_micros("start_at", "ended_at")
    return F.when(F.col("ended_at").isNotNull() & (us >= 0), us)


def station_monthly_activity(trips: DataFrame) -> DataFrame:
    """Trips started and ended per station and month, with distinct riders."""
    roles = trips.select(
        "trip_id", "rider_id", month_start("start_at").alias("month"),
        F.explode(F.array(
            F.struct(F.col("start_station_id").alias("station_id"), F.lit(True).alias("is_start")),
            F.struct(F.col("end_station_id").alias("station_id"), F.lit(False).alias("is_start")),
        )).alias("role")).select("trip_id", "rider_id", "month", "role.*")
    return roles.groupBy("station_id", "month").agg(
        F.count_distinct(F.when(F.col("is_start"), F.col("trip_id"))).alias("starts"),
        F.count_distinct(F.when(~F.col("is_start"), F.col("trip_id"))).alias("ends"),
        F.count_distinct("rider_id").alias("riders"))


def rideable_type_monthly_usage(trips: DataFrame) -> DataFrame:
    """Monthly trips, riders, valid trips and average minutes per bike type."""
    distinct = trips.select("trip_id", "rideable_type", "rider_id", "start_at", "ended_at").distinct()
    us = _valid_micros()
    return distinct.groupBy(month_start("start_at").alias("month"), "rideable_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("rider_id").alias("riders"),
        F.count(us).alias("valid_trips"),
        (F.sum(us).cast("double") / F.count(us) / F.lit(MICROS_PER_MINUTE)).alias("average_minutes"))


def duplicate_payment_report(payments: DataFrame) -> DataFrame:
    """Payment ids sent more than once: harmless repeats versus conflicting versions."""
    grouped = payments.groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("date", "amount", "rider_id")).alias("versions"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"))
    return grouped.where(F.col("rows") > 1).select(
        "payment_id", "rows", "versions", (F.col("versions") > 1).alias("conflicting"),
        "min_amount", "max_amount")


def rider_activity_summary(riders: DataFrame, trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Per rider: trips, minutes, first and last ride, payments and money paid."""
    people = riders.groupBy("rider_id").agg(F.bool_or("is_member").alias("is_member"))
    rides = (trips.select("trip_id", "rider_id", "start_at", "ended_at").distinct()
             .groupBy("rider_id").agg(
                 F.count(F.lit(1)).alias("trips"),
                 F.sum(_valid_micros()).alias("_us"),
                 F.min("start_at").alias("first_ride"),
                 F.max("start_at").alias("last_ride")))
    paid = (payments.select("payment_id", "date", "amount", "rider_id").distinct()
            .groupBy("rider_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("_paid")))
    joined = people.join(rides, "rider_id", "left").join(paid, "rider_id", "left")
    return joined.select(
        "rider_id", "is_member",
        F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"),
        F.coalesce(F.col("_us").cast("double") / F.lit(MICROS_PER_MINUTE), F.lit(0.0)).alias("minutes"),
        "first_ride", "last_ride",
        F.coalesce(F.col("payments"), F.lit(0)).cast("long").alias("payments"),
        F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(29,4)").alias("total_paid"))


# Entry points: (spark, data folder) -> DataFrame.

def station_monthly_activity_query(spark: SparkSession, root: str) -> DataFrame:
    return station_monthly_activity(read_table(spark, root, "trips"))


def rideable_type_monthly_usage_query(spark: SparkSession, root: str) -> DataFrame:
    return rideable_type_monthly_usage(read_table(spark, root, "trips"))


def duplicate_payment_report_query(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_payment_report(read_table(spark, root, "payments"))


def rider_activity_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return rider_activity_summary(read_table(spark, root, "riders"), read_table(spark, root, "trips"),
                                  read_table(spark, root, "payments"))


# DuckDB statements, used as test oracles.
STATION_MONTHLY_ACTIVITY_SQL = """
WITH t AS (SELECT DISTINCT * FROM trips), roles AS (
  SELECT start_station_id AS station_id, CAST(date_trunc('month', start_at) AS DATE) AS month, trip_id, rider_id,
    true AS is_start FROM t
  UNION ALL
  SELECT end_station_id, CAST(date_trunc('month', start_at) AS DATE), trip_id, rider_id, false FROM t
)
SELECT station_id, month, CAST(count(DISTINCT CASE WHEN is_start THEN trip_id END) AS BIGINT) AS starts,
  CAST(count(DISTINCT CASE WHEN NOT is_start THEN trip_id END) AS BIGINT) AS ends,
  CAST(count(DISTINCT rider_id) AS BIGINT) AS riders
FROM roles GROUP BY 1, 2
"""

RIDEABLE_TYPE_MONTHLY_USAGE_SQL = """
WITH t AS (SELECT DISTINCT trip_id, rideable_type, rider_id, start_at, ended_at FROM trips), v AS (
  SELECT *, CASE WHEN ended_at IS NOT NULL AND ended_at >= start_at
    THEN epoch_us(ended_at) - epoch_us(start_at) END AS us FROM t
)
SELECT CAST(date_trunc('month', start_at) AS DATE) AS month, rideable_type, CAST(count(*) AS BIGINT) AS trips,
  CAST(count(DISTINCT rider_id) AS BIGINT) AS riders, CAST(count(us) AS BIGINT) AS valid_trips,
  CAST(sum(us) AS DOUBLE) / count(us) / 60000000.0 AS average_minutes
FROM v GROUP BY 1, 2
"""

DUPLICATE_PAYMENT_REPORT_SQL = """
SELECT payment_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT {'date': date, 'amount': amount, 'rider_id': rider_id}) AS BIGINT) AS versions,
  count(DISTINCT {'date': date, 'amount': amount, 'rider_id': rider_id}) > 1 AS conflicting,
  min(amount) AS min_amount, max(amount) AS max_amount
FROM payments GROUP BY payment_id HAVING count(*) > 1
"""

RIDER_ACTIVITY_SUMMARY_SQL = """
WITH people AS (SELECT rider_id, bool_or(is_member) AS is_member FROM riders GROUP BY rider_id),
rides AS (
  SELECT rider_id, count(*) AS trips,
    sum(CASE WHEN ended_at IS NOT NULL AND ended_at >= start_at THEN epoch_us(ended_at) - epoch_us(start_at) END) AS us,
    min(start_at) AS first_ride, max(start_at) AS last_ride
  FROM (SELECT DISTINCT trip_id, rider_id, start_at, ended_at FROM trips) GROUP BY rider_id
), paid AS (
  SELECT rider_id, count(*) AS payments, sum(amount) AS paid
  FROM (SELECT DISTINCT payment_id, date, amount, rider_id FROM payments) GROUP BY rider_id
)
SELECT p.rider_id, p.is_member, CAST(coalesce(r.trips, 0) AS BIGINT) AS trips,
  coalesce(CAST(r.us AS DOUBLE) / 60000000.0, 0.0) AS minutes, r.first_ride, r.last_ride,
  CAST(coalesce(q.payments, 0) AS BIGINT) AS payments, CAST(coalesce(q.paid, 0) AS DECIMAL(29,4)) AS total_paid
FROM people p LEFT JOIN rides r ON r.rider_id = p.rider_id LEFT JOIN paid q ON q.rider_id = p.rider_id
"""
