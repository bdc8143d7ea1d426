"""Validation of the bike-share sources and the warehouse variants' formulas.

Key, reference and width checks report violating rows instead of failing,
so a load can show what it would drop.  The variant queries put the
formulas of the different warehouse builds side by side per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions import temporal as T
from lakeloom.tables import read_table

# Declared text widths of the warehouse tables: (table, column, width).
DECLARED_WIDTHS = [
    ("stations", "station_id", 50),
    ("stations", "name", 75),
    ("trips", "trip_id", 50),
    ("trips", "start_station_id", 50),
    ("trips", "end_station_id", 50),
    ("trips", "rideable_type", 75),
]

# Primary keys of the sources: (table, key column).
SOURCE_KEYS = [("riders", "rider_id"), ("stations", "station_id"), ("trips", "trip_id"),
               ("payments", "payment_id")]


def trip_duration_variants(trips: DataFrame) -> DataFrame:
    """Trip minutes under the four warehouse formulas, one row per trip id."""
    distinct = trips.select("trip_id", "start_at", "ended_at").distinct()
    return distinct.select(
        "trip_id",
        T.minutes_rounded("start_at", "ended_at").alias("minutes_rounded"),
        T.minutes_boundaries("start_at", "ended_at").alias("minutes_boundaries"),
        T.minutes_truncated("start_at", "ended_at").alias("minutes_truncated"),
        T.minutes_fractional("start_at", "ended_at").alias("minutes_fractional"))


def rider_age_variants(riders: DataFrame) -> DataFrame:
    """Age at account start as completed years and as calendar-year difference."""
    distinct = riders.select("rider_id", "birthday", "account_start_date").distinct()
    return distinct.select(
        "rider_id", "birthday", "account_start_date",
        T.age_completed("birthday", "account_start_date").alias("age_completed"),
        T.age_year_difference("birthday", "account_start_date").alias("age_year_difference"))


def trip_reference_orphans(trips: DataFrame, stations: DataFrame, riders: DataFrame) -> DataFrame:
    """References of trips to stations or riders that do not exist (NULL passes)."""
    station_refs = trips.select(
        "trip_id",
        F.explode(F.array(
            F.struct(F.lit("start_station_id").alias("column_name"), F.col("start_station_id").alias("value")),
            F.struct(F.lit("end_station_id").alias("column_name"), F.col("end_station_id").alias("value")),
        )).alias("ref")).select("trip_id", "ref.column_name", "ref.value").where(F.col("value").isNotNull())
    station_keys = stations.select(F.col("station_id").alias("value")).distinct()
    missing_stations = station_refs.join(station_keys, "value", "left_anti")
    rider_refs = trips.where(F.col("rider_id").isNotNull()).select("trip_id", "rider_id")
    rider_keys = riders.select("rider_id").distinct()
    missing_riders = rider_refs.join(rider_keys, "rider_id", "left_anti").select(
        "trip_id", F.lit("rider_id").alias("column_name"), F.col("rider_id").cast("string").alias("value"))
    return (missing_stations.select("trip_id", "column_name", "value")
            .unionByName(missing_riders)
            .distinct()
            .select("trip_id", "column_name", F.col("value").alias("missing_value")))


def payment_rider_orphans(payments: DataFrame, riders: DataFrame) -> DataFrame:
    """Payments of rider ids that no rider row has, per rider id."""
    orphans = payments.where(F.col("rider_id").isNotNull()).join(
        riders.select("rider_id").distinct(), "rider_id", "left_anti")
    return orphans.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(29,4)").alias("total_amount"))


def key_conflicts(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values that are NULL or carried by rows that are not all identical."""
    grouped = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"))
    return grouped.where(F.col(key).isNull() | (F.col("distinct_rows") > 1)).select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
        "rows", "distinct_rows")


def source_key_conflicts(sources: dict[str, DataFrame]) -> DataFrame:
    """Primary-key conflicts of all four sources, stacked."""
    parts = [key_conflicts(sources[table], table, key) for table, key in SOURCE_KEYS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def warehouse_length_check(stations: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct text values longer than their declared width (trailing spaces ignored)."""
    sources = {"stations": stations, "trips": trips}
    parts = []
    for table, column, width in DECLARED_WIDTHS:
        value = F.col(column)
        length = F.length(F.rtrim(value))
        parts.append(sources[table].where(length > F.lit(width)).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), value.alias("value"),
            length.cast("int").alias("length"), F.lit(width).alias("width")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


# Entry points: (spark, data folder) -> DataFrame.

def trip_duration_variants_query(spark: SparkSession, root: str) -> DataFrame:
    return trip_duration_variants(read_table(spark, root, "trips"))


def rider_age_variants_query(spark: SparkSession, root: str) -> DataFrame:
    return rider_age_variants(read_table(spark, root, "riders"))


def trip_reference_orphans_query(spark: SparkSession, root: str) -> DataFrame:
    return trip_reference_orphans(read_table(spark, root, "trips"), read_table(spark, root, "stations"),
                                  read_table(spark, root, "riders"))


def payment_rider_orphans_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_rider_orphans(read_table(spark, root, "payments"), read_table(spark, root, "riders"))


def source_key_conflicts_query(spark: SparkSession, root: str) -> DataFrame:
    return source_key_conflicts({t: read_table(spark, root, t) for t, _ in SOURCE_KEYS})


def warehouse_length_check_query(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_length_check(read_table(spark, root, "stations"), read_table(spark, root, "trips"))


# DuckDB statements, used as test oracles.
TRIP_DURATION_VARIANTS_SQL = """
WITH t AS (
  SELECT DISTINCT trip_id, start_at, ended_at, epoch_us(ended_at) - epoch_us(start_at) AS us FROM trips
), w AS (
  SELECT *, CASE WHEN us >= 0 THEN us // 1000000 ELSE -((-us) // 1000000) END AS secs FROM t
)
SELECT trip_id,
  CAST(sign(us) * ((abs(us) + 30000000) // 60000000) AS INTEGER) AS minutes_rounded,
  CAST(floor(epoch_us(ended_at) / 60000000) - floor(epoch_us(start_at) / 60000000) AS BIGINT) AS minutes_boundaries,
  CAST(trunc(CAST(sign(secs) * ((200 * abs(secs) + 60) // 120) AS DECIMAL(20,0)) / 100) AS INTEGER)
    AS minutes_truncated,
  CAST(CAST(sign(secs) * ((200 * abs(secs) + 60) // 120) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(12,2))
    AS minutes_fractional
FROM w
"""

RIDER_AGE_VARIANTS_SQL = """
SELECT DISTINCT rider_id, birthday, account_start_date,
  CAST(year(account_start_date) - year(birthday)
    - CASE WHEN month(account_start_date) < month(birthday)
             OR (month(account_start_date) = month(birthday) AND day(account_start_date) < day(birthday))
           THEN 1 ELSE 0 END AS INTEGER) AS age_completed,
  CAST(coalesce(year(account_start_date), 0) - coalesce(year(birthday), 0) AS INTEGER) AS age_year_difference
FROM riders
"""

TRIP_REFERENCE_ORPHANS_SQL = """
SELECT DISTINCT trip_id, 'start_station_id' AS column_name, start_station_id AS missing_value FROM trips
WHERE start_station_id IS NOT NULL AND start_station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
UNION
SELECT DISTINCT trip_id, 'end_station_id', end_station_id FROM trips
WHERE end_station_id IS NOT NULL AND end_station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
UNION
SELECT DISTINCT trip_id, 'rider_id', CAST(rider_id AS VARCHAR) FROM trips
WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL)
"""

PAYMENT_RIDER_ORPHANS_SQL = """
SELECT rider_id, CAST(count(*) AS BIGINT) AS payments, CAST(sum(amount) AS DECIMAL(29,4)) AS total_amount
FROM payments WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL)
GROUP BY rider_id
"""

SOURCE_KEY_CONFLICTS_SQL = """
SELECT 'riders' AS table_name, CAST(rider_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT riders) AS BIGINT) AS distinct_rows
FROM riders GROUP BY rider_id HAVING rider_id IS NULL OR count(DISTINCT riders) > 1
UNION ALL
SELECT 'stations', station_id, count(*), count(DISTINCT stations) FROM stations GROUP BY station_id
HAVING station_id IS NULL OR count(DISTINCT stations) > 1
UNION ALL
SELECT 'trips', trip_id, count(*), count(DISTINCT trips) FROM trips GROUP BY trip_id
HAVING trip_id IS NULL OR count(DISTINCT trips) > 1
UNION ALL
SELECT 'payments', CAST(payment_id AS VARCHAR), count(*), count(DISTINCT payments) FROM payments GROUP BY payment_id
HAVING payment_id IS NULL OR count(DISTINCT payments) > 1
"""

WAREHOUSE_LENGTH_CHECK_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'stations' AS table_name, 'station_id' AS column_name, station_id AS value,
    CAST(length(rtrim(station_id)) AS INTEGER) AS length, 50 AS width FROM stations WHERE length(rtrim(station_id)) > 50
  UNION ALL SELECT 'stations', 'name', name, length(rtrim(name)), 75 FROM stations WHERE length(rtrim(name)) > 75
  UNION ALL SELECT 'trips', 'trip_id', trip_id, length(rtrim(trip_id)), 50 FROM trips WHERE length(rtrim(trip_id)) > 50
  UNION ALL SELECT 'trips', 'start_station_id', start_station_id, length(rtrim(start_station_id)), 50 FROM trips
    WHERE length(rtrim(start_station_id)) > 50
  UNION ALL SELECT 'trips', 'end_station_id', end_station_id, length(rtrim(end_station_id)), 50 FROM trips
    WHERE length(rtrim(end_station_id)) > 50
  UNION ALL SELECT 'trips', 'rideable_type', rideable_type, length(rtrim(rideable_type)), 75 FROM trips
    WHERE length(rtrim(rideable_type)) > 75)
"""
