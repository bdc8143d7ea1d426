"""Bike-share star schema: three dimensions and two facts.

Sources: ``riders``, ``stations``, ``trips`` and ``payments``.  The star is
the input of the reports in :mod:`lakeloom.plans.reports`.

Scale notes
-----------
* Dimensions are ``DISTINCT`` projections; the aggregation is partial on the
  map side, so only distinct values cross the network.
* Facts join their dimensions on key columns only.  Station and date
  dimensions are bounded by the domain (stations in service, calendar days);
  the rider dimension grows with the data, so no join is forced to broadcast:
  adaptive execution measures each side at runtime and broadcasts it only
  when it is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``, falling
  back to a sort-merge join (with skew splitting) otherwise.
* Surrogate keys use :func:`lakeloom.operators.keys.assign_dense_ids`, which
  numbers rows per (date, id prefix) bucket instead of in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions import temporal as T
from lakeloom.operators.keys import assign_dense_ids
from lakeloom.tables import read_table

DURATION_FORMULAS = {
    "rounded": T.minutes_rounded,        # relational warehouse: INTEGER assignment rounds
    "boundaries": T.minutes_boundaries,  # cloud warehouse: minute boundaries crossed
    "truncated": T.minutes_truncated,    # lakehouse notebook 1: truncated to an integer
    "fractional": T.minutes_fractional,  # lakehouse notebook 2: two decimals
}

AGE_FORMULAS = {
    "completed": T.age_completed,
    "year_difference": T.age_year_difference,
}


def ride_date_dimension(trips: DataFrame) -> DataFrame:
    """One row per date on which a trip started, with calendar parts.

    ``day_of_week`` is the weekday digit, '0' for Sunday.
    """
    dates = trips.select(F.to_date("start_at").alias("ride_date")).distinct()
    return dates.select(
        "ride_date",
        F.year("ride_date").alias("year_of_date"),
        F.quarter("ride_date").alias("quarter_of_year"),
        F.month("ride_date").alias("month_of_date"),
        T.weekday_digit("ride_date").alias("day_of_week"),
    )


def ride_date_dimension_named(trips: DataFrame) -> DataFrame:
    """Date dimension storing the month and weekday as full English names."""
    dates = trips.select(F.to_date("start_at").alias("ride_date")).distinct()
    return dates.select(
        "ride_date",
        F.year("ride_date").alias("year_of_date"),
        F.quarter("ride_date").alias("quarter_of_year"),
        F.month("ride_date").alias("month_of_date"),
        T.month_name("ride_date").alias("month_name"),
        T.weekday_name("ride_date").alias("day_of_week"),
    )


def station_dimension(stations: DataFrame) -> DataFrame:
    """Distinct station id, name and coordinates (names kept exactly)."""
    return stations.select(
        "station_id", F.col("name").alias("station_name"), "latitude", "longitude").distinct()


def rider_dimension(riders: DataFrame, age: str = "completed") -> DataFrame:
    """Distinct account dates, membership and age at account start.

    ``age_at_ride_time`` keeps its historical name but is the age when the
    account started.  ``age`` selects the formula: ``completed`` years
    (default) or ``year_difference`` of calendar years.
    """
    return riders.select(
        "rider_id", "account_start_date", "account_end_date", "is_member",
        AGE_FORMULAS[age]("birthday", "account_start_date").alias("age_at_ride_time"),
    ).distinct()


def _trip_id_buckets() -> dict:
    # Order-consistent buckets for (ride_date, trip_id): the date and the
    # first two characters of the id.  Sixteen-hex-digit ids spread a busy
    # day over 256 window partitions.
    return {"_ride_date_bucket": F.col("ride_date"),
            "_trip_prefix_bucket": F.substring("trip_id", 1, 2)}


def trip_fact_rows(trips: DataFrame, station_dim: DataFrame, rider_dim: DataFrame,
                   date_dim: DataFrame | None = None, duration: str = "rounded") -> DataFrame:
    """Trips whose date, rider and both stations resolve, without the surrogate key.

    Inner joins on key columns only: a NULL or unknown key drops the trip and
    a dimension key with two rows multiplies it, as in SQL.  When
    ``date_dim`` is None the date join is skipped, which is exact when the
    date dimension is built from the same trips (every start date is in it).
    Reports read these rows directly and never pay for numbering.
    """
    facts = trips.select(
        "trip_id", "rider_id", "start_station_id", "end_station_id", "rideable_type",
        DURATION_FORMULAS[duration]("start_at", "ended_at").alias("duration_minutes"),
        F.col("start_at").alias("start_at_timestamp"),
        F.to_date("start_at").alias("ride_date"),
    )
    if date_dim is not None:
        facts = facts.join(date_dim.select("ride_date"), "ride_date")
    station_keys = station_dim.select("station_id")
    facts = (facts
             .join(station_keys.withColumnRenamed("station_id", "start_station_id"), "start_station_id")
             .join(station_keys.withColumnRenamed("station_id", "end_station_id"), "end_station_id")
             .join(rider_dim.select("rider_id"), "rider_id"))
    return facts


def trip_fact(trips: DataFrame, station_dim: DataFrame, rider_dim: DataFrame,
              date_dim: DataFrame | None = None, duration: str = "rounded") -> DataFrame:
    """The trip fact: resolved trips numbered ``ride_id`` in (ride_date, trip_id) order."""
    return number_trip_fact(trip_fact_rows(trips, station_dim, rider_dim, date_dim, duration))


def number_trip_fact(facts: DataFrame) -> DataFrame:
    """Add ``ride_id`` 1..N in (ride_date, trip_id) order, bucket by bucket."""
    numbered = assign_dense_ids(facts, "ride_id", ["ride_date", "trip_id"], _trip_id_buckets())
    return numbered.select(
        "ride_id", "trip_id", "rider_id", "start_station_id", "end_station_id", "rideable_type",
        "duration_minutes", "start_at_timestamp", "ride_date")


def payment_fact_rows(payments: DataFrame, rider_dim: DataFrame) -> DataFrame:
    """Distinct payments of riders present in the rider dimension, without the key.

    Exact repeats collapse; a payment id sent with two amounts stays as two rows.
    """
    known = payments.join(rider_dim.select("rider_id"), "rider_id", "left_semi")
    return known.select(
        "payment_id", "rider_id", F.col("date").alias("payment_date"),
        F.col("amount").cast("decimal(19,4)").alias("amount")).distinct()


def payment_fact(payments: DataFrame, rider_dim: DataFrame) -> DataFrame:
    """The payment fact, numbered after deduplication (so repeats never survive
    by carrying different keys)."""
    return number_payment_fact(payment_fact_rows(payments, rider_dim))


def number_payment_fact(distinct: DataFrame) -> DataFrame:
    """Add ``pay_ride_id`` 1..N in (payment_date, payment_id, rider_id, amount) order."""
    numbered = assign_dense_ids(
        distinct, "pay_ride_id",
        ["payment_date", "payment_id", "rider_id", F.asc_nulls_first("amount")],
        {"_pay_date_bucket": F.col("payment_date"),
         "_pay_id_bucket": F.floor(F.col("payment_id") / F.lit(4096))})
    return numbered.select("pay_ride_id", "payment_id", "rider_id", "payment_date", "amount")


class BikeshareStar:
    """The five star tables built from the four sources, lazily."""

    def __init__(self, riders: DataFrame, stations: DataFrame, trips: DataFrame, payments: DataFrame,
                 duration: str = "rounded", age: str = "completed"):
        self.date_dim = ride_date_dimension(trips)
        self.station_dim = station_dimension(stations)
        self.rider_dim = rider_dimension(riders, age)
        self.trip_rows = trip_fact_rows(trips, self.station_dim, self.rider_dim, duration=duration)
        self.payment_rows = payment_fact_rows(payments, self.rider_dim)

    @property
    def trip_fact(self) -> DataFrame:
        return number_trip_fact(self.trip_rows)

    @property
    def payment_fact(self) -> DataFrame:
        return number_payment_fact(self.payment_rows)

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, **kwargs) -> "BikeshareStar":
        return cls(read_table(spark, root, "riders"), read_table(spark, root, "stations"),
                   read_table(spark, root, "trips"), read_table(spark, root, "payments"), **kwargs)

    def tables(self) -> dict[str, DataFrame]:
        """Star tables under their warehouse names, dimensions first."""
        return {
            "time_dimension": self.date_dim,
            "station_dimension": self.station_dim,
            "rider_dimension": self.rider_dim,
            "fact_time_spent": self.trip_fact,
            "fact_amount_spent": self.payment_fact,
        }


# Entry points: (spark, data folder) -> DataFrame.

def ride_date_dimension_query(spark: SparkSession, root: str) -> DataFrame:
    return ride_date_dimension(read_table(spark, root, "trips"))


def ride_date_dimension_named_query(spark: SparkSession, root: str) -> DataFrame:
    return ride_date_dimension_named(read_table(spark, root, "trips"))


def station_dimension_query(spark: SparkSession, root: str) -> DataFrame:
    return station_dimension(read_table(spark, root, "stations"))


def rider_dimension_query(spark: SparkSession, root: str) -> DataFrame:
    return rider_dimension(read_table(spark, root, "riders"))


def trip_fact_query(spark: SparkSession, root: str) -> DataFrame:
    return BikeshareStar.from_folder(spark, root).trip_fact


def payment_fact_query(spark: SparkSession, root: str) -> DataFrame:
    riders = read_table(spark, root, "riders")
    return payment_fact(read_table(spark, root, "payments"), rider_dimension(riders))


def trip_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense ride ids in (ride_date, trip_id) order, numbered bucket by bucket."""
    return BikeshareStar.from_folder(spark, root).trip_fact.select("ride_id", "trip_id", "ride_date")


# DuckDB statements of the star, used as test oracles.  Each is a CTE list
# over the source tables; reports append their final SELECT.
STAR_SQL_CTES = """
WITH date_dim AS (
  SELECT DISTINCT CAST(start_at AS DATE) AS ride_date FROM trips
), station_dim AS (
  SELECT DISTINCT station_id, name AS station_name, latitude, longitude FROM stations
), rider_dim AS (
  SELECT DISTINCT rider_id, account_start_date, account_end_date, is_member,
    CAST(year(account_start_date) - year(birthday)
      - CASE WHEN month(account_start_date) < month(birthday)
               OR (month(account_start_date) = month(birthday) AND day(account_start_date) < day(birthday))
             THEN 1 ELSE 0 END AS INTEGER) AS age_at_ride_time
  FROM riders
), trip_base AS (
  SELECT t.*, epoch_us(t.ended_at) - epoch_us(t.start_at) AS us FROM trips t
), trip_fact AS (
  SELECT t.trip_id, t.rider_id, t.start_station_id, t.end_station_id, t.rideable_type,
    CAST(sign(t.us) * ((abs(t.us) + 30000000) // 60000000) AS INTEGER) AS duration_minutes,
    t.start_at AS start_at_timestamp, CAST(t.start_at AS DATE) AS ride_date
  FROM trip_base t
  JOIN date_dim d ON d.ride_date = CAST(t.start_at AS DATE)
  JOIN station_dim s1 ON s1.station_id = t.start_station_id
  JOIN station_dim s2 ON s2.station_id = t.end_station_id
  JOIN rider_dim r ON r.rider_id = t.rider_id
), payment_fact AS (
  SELECT DISTINCT p.payment_id, p.rider_id, p.date AS payment_date, CAST(p.amount AS DECIMAL(19,4)) AS amount
  FROM payments p WHERE p.rider_id IN (SELECT rider_id FROM rider_dim)
)
"""

RIDE_DATE_DIMENSION_SQL = """
SELECT ride_date, CAST(year(ride_date) AS INTEGER) AS year_of_date,
  CAST(quarter(ride_date) AS INTEGER) AS quarter_of_year, CAST(month(ride_date) AS INTEGER) AS month_of_date,
  CAST(dayofweek(ride_date) AS VARCHAR) AS day_of_week
FROM (SELECT DISTINCT CAST(start_at AS DATE) AS ride_date FROM trips)
"""

RIDE_DATE_DIMENSION_NAMED_SQL = """
SELECT ride_date, CAST(year(ride_date) AS INTEGER) AS year_of_date,
  CAST(quarter(ride_date) AS INTEGER) AS quarter_of_year, CAST(month(ride_date) AS INTEGER) AS month_of_date,
  monthname(ride_date) AS month_name, dayname(ride_date) AS day_of_week
FROM (SELECT DISTINCT CAST(start_at AS DATE) AS ride_date FROM trips)
"""

STATION_DIMENSION_SQL = STAR_SQL_CTES + "SELECT * FROM station_dim"

RIDER_DIMENSION_SQL = STAR_SQL_CTES + "SELECT * FROM rider_dim"

TRIP_FACT_SQL = STAR_SQL_CTES + """
SELECT CAST(row_number() OVER (ORDER BY ride_date, trip_id) AS BIGINT) AS ride_id, trip_id, rider_id,
  start_station_id, end_station_id, rideable_type, duration_minutes, start_at_timestamp, ride_date
FROM trip_fact
"""

PAYMENT_FACT_SQL = STAR_SQL_CTES + """
SELECT CAST(row_number() OVER (ORDER BY payment_date, payment_id, rider_id, amount NULLS FIRST) AS BIGINT)
  AS pay_ride_id, payment_id, rider_id, payment_date, amount
FROM payment_fact
"""

TRIP_SURROGATE_KEYS_SQL = STAR_SQL_CTES + """
SELECT CAST(row_number() OVER (ORDER BY ride_date, trip_id) AS BIGINT) AS ride_id, trip_id, ride_date
FROM trip_fact
"""
