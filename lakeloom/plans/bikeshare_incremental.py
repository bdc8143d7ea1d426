"""The bike-share star, loaded month by month without rewriting what is stored.

Each load takes the months that aren't recorded yet, writes their share of every table into a
new folder and then records the months.  The record is the last step and all readers go by it, so a
load that stops halfway leaves nothing behind that counts, and a month that is offered again is skipped.

Trips and payments can come before their rider.  All arrived rows are kept, and
when a rider's row comes, the rows of that rider from earlier months join the facts
with it.  Rows equal to one another share their date, hence their month, so no
load needs to compare its rows with those stored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.keys import assign_serial_ids
from lakeloom.plans.bikeshare import payment_fact_rows, ride_date_dimension, rider_dimension, station_dimension, trip_fact_rows
from lakeloom.sources.writers import write_version
from lakeloom.tables import read_table

DATES = {"trips": "start_at", "payments": "date", "riders": "account_start_date"}
RIDE_COLUMNS = ["ride_id", "trip_id", "rider_id", "start_station_id", "end_station_id", "rideable_type", "duration_minutes",
                "start_at_timestamp", "ride_date"]


class MonthlyStar:
    """The stored star of one database: its record of months, and its tables as far as they are recorded."""

    def __init__(self, spark: SparkSession, database: str):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        self.spark, self.record = spark, f"{database}.loaded_months"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.record} (month DATE, part STRING) USING parquet")
        self.folder = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/_parts"

    def table(self, name: str) -> DataFrame | None:
        """All recorded parts of a table; None before the first load."""
        parts = [r["part"] for r in self.spark.table(self.record).select("part").distinct().collect()]
        return self.spark.read.parquet(*(f"{self.folder}/{part}/{name}" for part in parts)) if parts else None

    def load(self, sources: dict[str, DataFrame], until: dt.date | None = None) -> int:
        """Add all months of ``sources`` before ``until`` that aren't recorded; returns how many there were.

        ``sources`` has riders, stations, trips and payments, with whole months.  All stations come with the first load.
        """
        dated = {name: sources[name].withColumn("month", F.trunc(F.to_date(column), "month")) for name, column in DATES.items()}
        offered = dated["trips"].select("month").union(dated["payments"].select("month")).union(dated["riders"].select("month")).distinct()
        new = offered.join(self.spark.table(self.record), "month", "left_anti")
        months = [r["month"] for r in (new.where(F.col("month") < F.lit(until)) if until else new).collect()]
        if not months:
            return 0
        trips, payments, riders = (dated[name].where(F.col("month").isin(months)).drop("month") for name in DATES)
        known = {name: self.table(name) for name in ("stations", "riders", "arrived_trips", "arrived_payments", "trips", "payments")}

        part = uuid.uuid4().hex[:12]
        stations = known["stations"] if known["stations"] is not None else station_dimension(sources["stations"])
        dims = write_version(self.spark, {
            "dates": ride_date_dimension(trips), "riders": rider_dimension(riders),
            "stations": station_dimension(sources["stations"]) if known["stations"] is None else stations.limit(0)}, f"{self.folder}/{part}")
        # A trip is resolved but for its rider, who may come later.
        anyone = trips.select("rider_id").where("rider_id is not null").distinct()
        arrived = write_version(self.spark, {
            "arrived_trips": trip_fact_rows(trips, stations, anyone), "arrived_payments": payments.distinct()}, f"{self.folder}/{part}")

        riders = dims["riders"]
        everyone = riders if known["riders"] is None else riders.unionByName(known["riders"])
        rides = arrived["arrived_trips"].join(everyone.select("rider_id"), "rider_id")
        paid = payment_fact_rows(arrived["arrived_payments"], everyone)
        if known["riders"] is not None:
            # Earlier rows of riders who come now: a trip counts for each row of its rider, a payment once.
            rides = rides.unionByName(known["arrived_trips"].join(riders.select("rider_id"), "rider_id"))
            first = riders.join(known["riders"].select("rider_id"), "rider_id", "left_anti")
            paid = paid.unionByName(payment_fact_rows(known["arrived_payments"], first))
        joined = write_version(self.spark, {"_trips": rides, "_payments": paid}, f"{self.folder}/{part}")
        ride_buckets = {"_day": F.col("ride_date"), "_prefix": F.substring("trip_id", 1, 2)}
        pay_buckets = {"_day": F.col("payment_date"), "_ids": F.floor(F.col("payment_id") / 4096)}
        write_version(self.spark, {
            "trips": assign_serial_ids(joined["_trips"], known["trips"], "ride_id", ["ride_date", "trip_id"], ride_buckets).select(*RIDE_COLUMNS),
            "payments": assign_serial_ids(joined["_payments"], known["payments"], "pay_ride_id", [
                "payment_date", "payment_id", "rider_id", F.asc_nulls_first("amount")], pay_buckets)}, f"{self.folder}/{part}")
        rows = self.spark.createDataFrame([(month, part) for month in months], "month date, part string")
        rows.coalesce(1).write.insertInto(self.record)
        return len(months)

    def waiting(self) -> DataFrame:
        """Trips and payments whose rider hasn't come: ``table_name`` and ``rows``."""
        riders = self.table("riders").select("rider_id")
        left = [self.table(f"arrived_{name}").join(riders, "rider_id", "left_anti").agg(F.count("*").alias("rows"))
                .select(F.lit(name).alias("table_name"), "rows") for name in ("trips", "payments")]
        return left[0].unionByName(left[1])


# Entry point: (spark, data folder) -> DataFrame.

def bikeshare_incremental_load_query(spark: SparkSession, root: str) -> DataFrame:
    """Load a fresh star in five steps, the months of each half-year together, and return its trips."""
    star = MonthlyStar(spark, f"bikeshare_monthly_{uuid.uuid4().hex[:8]}")
    sources = {name: read_table(spark, root, name) for name in ("riders", "stations", "trips", "payments")}
    for until in (dt.date(2021, 1, 1), dt.date(2021, 7, 1), dt.date(2022, 1, 1), dt.date(2022, 7, 1), None):
        star.load(sources, until)
    return star.table("trips")
