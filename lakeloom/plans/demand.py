"""How many trips will start at each station in each hour of the coming week."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.tables import read_table

CUTOFF = datetime(2022, 12, 5)
HOURS = 168


def station_demand_forecast(trips: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Expected and true starts per station and hour of the week from ``cutoff`` (a full hour).

    A station's mean per hour is scaled by how busy that hour of the week is in
    the whole network.  Part of an hour's lead over the mean is chance, so leads
    are shrunk: they count in full only as far as the 168 hours differ by more
    than random arrivals would.  Only trips before the cutoff are learned from.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    first = int((cutoff - datetime(1970, 1, 1)).total_seconds()) // 3600
    starts = trips.where(F.col("start_station_id").isNotNull()).select(
        "trip_id", F.col("start_station_id").alias("station_id"), F.timestamp_diff("HOUR", epoch, F.col("start_at")).alias("hour")).distinct()
    hourly = starts.where(F.col("hour") < first + HOURS).groupBy("station_id", "hour").agg(F.count(F.lit(1)).alias("trips"))
    past = hourly.where(F.col("hour") < first)

    calendar = past.agg(F.min("hour").alias("since")).select(F.explode(F.sequence("since", F.lit(first - 1).cast("long"))).alias("hour"))
    of_week = (F.col("hour") % HOURS).alias("of_week")
    seen = past.groupBy(of_week).agg(F.sum("trips").alias("seen"))
    every = Window.partitionBy()  # 168 rows
    share = F.sum(F.coalesce("seen", F.lit(0))).over(every) / F.sum("hours").over(every)
    week = (calendar.groupBy(of_week).agg(F.count(F.lit(1)).alias("hours")).join(seen, "of_week", "left")
            .select("of_week", F.coalesce("seen", F.lit(0)).alias("seen"), (F.col("hours") * share).alias("usual"), F.sum("hours").over(every).alias("all_hours")))
    excess = F.sum(F.pow(F.col("seen") - F.col("usual"), 2) / F.col("usual")).over(every) - (F.count(F.lit(1)).over(every) - 1)
    spread = F.greatest(excess, F.lit(0.0)) / F.sum("usual").over(every)
    week = week.select("of_week", "all_hours", ((1 + F.col("seen") * spread) / (1 + F.col("usual") * spread)).alias("factor"))

    coming = past.groupBy("station_id").agg(F.sum("trips").alias("before")).withColumn(
        "hour", F.explode(F.sequence(F.lit(first).cast("long"), F.lit(first + HOURS - 1).cast("long"))))
    # A history of less than a week lacks some hours; they count as usual ones.
    coming = coming.withColumn("of_week", of_week).join(week.select("of_week", "factor"), "of_week", "left").join(
        week.agg(F.max("all_hours").alias("all_hours")), how="cross")
    return coming.join(hourly, ["station_id", "hour"], "left").select(
        "station_id", F.timestamp_add("HOUR", F.col("hour"), epoch).alias("hour_start"),
        (F.col("before") / F.col("all_hours") * F.coalesce("factor", F.lit(1.0))).alias("expected_trips"), F.coalesce("trips", F.lit(0)).cast("long").alias("trips"))


def station_demand_forecast_query(spark: SparkSession, root: str) -> DataFrame:
    return station_demand_forecast(read_table(spark, root, "trips"))
