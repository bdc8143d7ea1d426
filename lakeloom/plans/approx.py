"""Approximate distinct counts and quantiles for catalogues too large for exact answers.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``):
they keep small sets exactly (list and set modes) and switch to registers
only for large groups, so the many small groups of a long-tailed catalogue
come out exact and the large ones within the sketch's error.  Quantiles use
``percentile_approx`` (a Greenwald-Khanna summary).  All are mergeable
sketches, partially aggregated on the map side, so memory per group is
fixed however large the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions import elapsed_micros
from lakeloom.plans.music import plays
from lakeloom.tables import read_table

# log2 of the HLL sketch registers: 2^14 registers give a relative standard
# error near 0.8%, and at most 16 KiB per group however many values it sees.
HLL_LG_K = 14


def approx_distinct(col):
    """Estimated number of distinct non-NULL values of ``col`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("double")
# Quantile sketch accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 100_000


def approx_listeners_per_song(log: DataFrame) -> DataFrame:
    """Exact plays and approximate distinct listeners per (song, artist)."""
    p = plays(log)
    return p.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        approx_distinct(F.when(F.col("userId") != F.lit(""), F.col("userId"))).alias("listeners_estimate"))


def approx_duration_quantiles_by_station(trips: DataFrame) -> DataFrame:
    """Approximate median and 90th-percentile minutes of valid trips per start station."""
    distinct = trips.select("trip_id", "start_station_id", "start_at", "ended_at").distinct()
    us = elapsed_micros("start_at", "ended_at")
    valid = distinct.where(F.col("ended_at").isNotNull() & (us >= 0)).withColumn(
        "minutes", us.cast("double") / F.lit(60_000_000.0))
    return valid.groupBy("start_station_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("minutes", 0.5, QUANTILE_ACCURACY).alias("median_minutes"),
        F.percentile_approx("minutes", 0.9, QUANTILE_ACCURACY).alias("p90_minutes"))


def approx_daily_riders(trips: DataFrame) -> DataFrame:
    """Exact distinct trips and approximate distinct riders per day and bike type.

    Repeated trips are identical rows, so deduplicating the few columns used
    makes ``count(*)`` the exact number of distinct trip ids.
    """
    distinct = trips.select("trip_id", F.to_date("start_at").alias("day"), "rideable_type", "rider_id").distinct()
    return distinct.groupBy("day", "rideable_type").agg(
        F.count(F.lit(1)).alias("trips"),
        approx_distinct(F.col("rider_id")).alias("riders_estimate"))


def approx_listeners_per_song_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_listeners_per_song(read_table(spark, root, "listen_events"))


def approx_duration_quantiles_by_station_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_duration_quantiles_by_station(read_table(spark, root, "trips"))


def approx_daily_riders_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_riders(read_table(spark, root, "trips"))
