"""Where bikes go and how many a station must hold: reports for rebalancing.

Repeats of a trip are identical rows, so distinct rows are distinct trips.
Movements are totalled per station and minute before any running sum, so a
window partition holds one minute of one station or the minutes of one day,
however busy the station is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions import elapsed_micros
from lakeloom.tables import read_table

MICROS_PER_MINUTE = 60_000_000.0


def station_pair_flows(trips: DataFrame) -> DataFrame:
    """Trips per ordered pair of different stations and hour of day, with average minutes.

    The average leaves out trips without an end or with one before the start;
    it is NULL where no other trip is left.
    """
    between = trips.where(F.col("start_station_id") != F.col("end_station_id")).select(
        "trip_id", "start_station_id", "end_station_id", "start_at", "ended_at").distinct()
    us = elapsed_micros("start_at", "ended_at")
    usable = F.when(us >= 0, us)
    return between.groupBy("start_station_id", "end_station_id", F.hour("start_at").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum(usable).cast("double") / F.count(usable) / F.lit(MICROS_PER_MINUTE)).alias("average_minutes"))


def station_bikes_needed(trips: DataFrame) -> DataFrame:
    """Bikes a station must hold when a day begins so that it never runs out that day.

    That is the largest lead of departures over arrivals at any moment of the
    day, at least 0.  Movements of one moment count together, and a trip over
    midnight leaves on one day and arrives on the next.
    """
    distinct = trips.select("trip_id", "start_station_id", "start_at", "end_station_id", "ended_at").distinct()
    movements = distinct.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_at").alias("moment"),
                 F.lit(1).alias("leaves")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("moment"),
                 F.lit(0).alias("leaves")))).alias("m")).select("m.*").where(F.col("moment").isNotNull())
    moments = movements.groupBy("station_id", "moment").agg(
        F.sum("leaves").alias("departures"), F.sum(1 - F.col("leaves")).alias("arrivals")).select(
        "*", F.to_date("moment").alias("day"), F.date_trunc("minute", "moment").alias("minute"))

    lead = F.col("departures") - F.col("arrivals")
    within = Window.partitionBy("station_id", "day", "minute").orderBy("moment")
    minutes = (moments.withColumn("lead", F.sum(lead).over(within))
               .groupBy("station_id", "day", "minute")
               .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
                    F.max("lead").alias("highest")))
    earlier = Window.partitionBy("station_id", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    led = minutes.withColumn("highest", F.col("highest") + F.coalesce(F.sum(lead).over(earlier), F.lit(0)))
    return led.groupBy("station_id", "day").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
        F.greatest(F.max("highest"), F.lit(0)).alias("bikes_needed"))


# Entry points: (spark, data folder) -> DataFrame.

def station_pair_flows_query(spark: SparkSession, root: str) -> DataFrame:
    return station_pair_flows(read_table(spark, root, "trips"))


def station_bikes_needed_query(spark: SparkSession, root: str) -> DataFrame:
    return station_bikes_needed(read_table(spark, root, "trips"))


# DuckDB statements, used as test oracles.
STATION_PAIR_FLOWS_SQL = """
WITH t AS (
  SELECT DISTINCT trip_id, start_station_id, end_station_id, start_at, ended_at FROM trips
  WHERE start_station_id <> end_station_id
)
SELECT start_station_id, end_station_id, CAST(hour(start_at) AS INTEGER) AS hour_of_day,
  CAST(count(*) AS BIGINT) AS trips,
  avg(CASE WHEN ended_at >= start_at THEN epoch_us(ended_at) - epoch_us(start_at) END) / 60000000.0 AS average_minutes
FROM t GROUP BY 1, 2, 3
"""

STATION_BIKES_NEEDED_SQL = """
WITH t AS (SELECT DISTINCT trip_id, start_station_id, start_at, end_station_id, ended_at FROM trips), moves AS (
  SELECT start_station_id AS station_id, start_at AS moment, 1 AS leaves FROM t
  UNION ALL SELECT end_station_id, ended_at, 0 FROM t WHERE ended_at IS NOT NULL
), led AS (
  SELECT station_id, CAST(moment AS DATE) AS day, leaves,
    sum(2 * leaves - 1) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lead
  FROM moves
)
SELECT station_id, day, CAST(sum(leaves) AS BIGINT) AS departures, CAST(sum(1 - leaves) AS BIGINT) AS arrivals,
  CAST(greatest(max(lead), 0) AS BIGINT) AS bikes_needed
FROM led GROUP BY 1, 2
"""
