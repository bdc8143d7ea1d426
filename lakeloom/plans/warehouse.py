"""Whole bike-share jobs: the checked warehouse load, the external-table
export and the bronze/silver/gold lake.

Each job writes its tables and returns a small DataFrame of row counts read
back from what it wrote.  Tables are replaced, never appended to, so a
rerun gives the same result.  Facts are built from the dimension tables as
written, and every step is a distributed write or read: nothing passes
through the driver except the per-table counts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.checks import primary_key_violations
from lakeloom.plans.bikeshare import (STAR_SQL_CTES, BikeshareStar, number_payment_fact, number_trip_fact, payment_fact_rows,
                                      ride_date_dimension, rider_dimension, station_dimension, trip_fact_rows)
from lakeloom.schemas import BIKESHARE_SOURCES, as_text, conform
from lakeloom.session import warehouse_root
from lakeloom.sources.writers import export_external_table, new_version_folder, publish_version, write_version
from lakeloom.tables import read_table

STAR_ORDER = ["time_dimension", "station_dimension", "rider_dimension", "fact_time_spent", "fact_amount_spent"]
STATION_NAME_WIDTH = 75


def _counts(spark: SparkSession, names: dict[str, str], label: str | None = None) -> DataFrame:
    """(table_name, row_count) of written tables; ``names`` maps label -> table."""
    parts = []
    for short, table in names.items():
        part = spark.table(table).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        cols = [F.lit(short).alias("table_name"), "row_count"]
        if label is not None:
            cols.insert(0, F.lit(label).alias("layer"))
        parts.append(part.select(*cols))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _load_report(star_tables: dict[str, DataFrame], trips: DataFrame, payments: DataFrame,
                 stations: DataFrame) -> DataFrame:
    """Duplicate dimension keys, rows dropped by unresolved references, long names."""
    dims = [("time_dimension", "ride_date"), ("station_dimension", "station_id"),
            ("rider_dimension", "rider_id")]
    parts = []
    for table, key in dims:
        dup = primary_key_violations(star_tables[table], [key]).where(F.col("rows") > 1)
        parts.append(dup.agg(F.count(F.lit(1)).cast("long").alias("value")).select(
            F.lit("duplicate_dimension_keys").alias("check_name"), F.lit(table).alias("table_name"),
            F.lit(key).alias("column_name"), "value"))
    # One pass over trips resolves all three references (left joins to the
    # parents' distinct keys); a NULL or unknown key leaves the parent column
    # NULL, which is exactly what the fact's inner joins drop.
    station_keys = star_tables["station_dimension"].select("station_id").distinct()
    rider_keys = star_tables["rider_dimension"].select("rider_id").distinct()
    resolved = trips.select("start_station_id", "end_station_id", "rider_id")
    trip_refs = [("start_station_id", station_keys, "station_id"), ("end_station_id", station_keys, "station_id"),
                 ("rider_id", rider_keys, "rider_id")]
    for column, keys, key in trip_refs:
        parent = keys.select(F.col(key).alias(f"_{column}_found"))
        resolved = resolved.join(parent, resolved[column] == parent[f"_{column}_found"], "left")
    dropped = resolved.agg(*[F.count(F.when(F.col(f"_{c}_found").isNull(), F.lit(1))).cast("long").alias(c)
                             for c, _, _ in trip_refs])
    parts.append(dropped.unpivot([], [c for c, _, _ in trip_refs], "column_name", "value").select(
        F.lit("dropped_unresolved_reference").alias("check_name"), F.lit("fact_time_spent").alias("table_name"),
        "column_name", "value"))
    unpaid = payments.join(rider_keys, "rider_id", "left_anti")
    parts.append(unpaid.agg(F.count(F.lit(1)).cast("long").alias("value")).select(
        F.lit("dropped_unresolved_reference").alias("check_name"), F.lit("fact_amount_spent").alias("table_name"),
        F.lit("rider_id").alias("column_name"), "value"))
    long_names = stations.where(F.length(F.rtrim("name")) > STATION_NAME_WIDTH).select("name").distinct()
    parts.append(long_names.agg(F.count(F.lit(1)).cast("long").alias("value")).select(
        F.lit("value_too_long").alias("check_name"), F.lit("station_dimension").alias("table_name"),
        F.lit("station_name").alias("column_name"), "value"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def bikeshare_warehouse_load(spark: SparkSession, sources: dict[str, DataFrame],
                             database: str = "bikeshare_warehouse", fmt: str = "parquet") -> DataFrame:
    """Typed staging, then the star (dimensions before facts), then checks.

    The tables of an earlier load are replaced only after everything is
    written, so a value that doesn't convert leaves them readable.

    Returns (table_name, row_count) of the five star tables; the checks are
    written to ``<database>.load_report``.
    """
    version = new_version_folder(spark, database)
    staged = write_version(spark, {f"staging_{name}": conform(sources[name], schema)
                                   for name, schema in BIKESHARE_SOURCES.items()}, version, fmt)
    trips, payments, stations = (staged[f"staging_{name}"] for name in ("trips", "payments", "stations"))
    dims = write_version(spark, {"time_dimension": ride_date_dimension(trips),
                                 "station_dimension": station_dimension(stations),
                                 "rider_dimension": rider_dimension(staged["staging_riders"])}, version, fmt)

    # Numbering counts the rows and then reads them again, so the joins are written first.
    joined = write_version(spark, {
        "_trips": trip_fact_rows(trips, dims["station_dimension"], dims["rider_dimension"],
                                 date_dim=dims["time_dimension"]),
        "_payments": payment_fact_rows(payments, dims["rider_dimension"])}, version, fmt)
    write_version(spark, {"fact_time_spent": number_trip_fact(joined["_trips"]),
                          "fact_amount_spent": number_payment_fact(joined["_payments"]),
                          "load_report": _load_report(dims, trips, payments, stations)}, version, fmt)
    publish_version(spark, database, version, [*staged, *STAR_ORDER, "load_report"], fmt)
    return _counts(spark, {t: f"{database}.{t}" for t in STAR_ORDER})


def bikeshare_external_export(spark: SparkSession, star: BikeshareStar, export_root: str,
                              database: str = "bikeshare_export", sep: str = "|") -> DataFrame:
    """Publish the five star tables as delimited external tables, one folder each."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    tables = star.tables()
    for name in STAR_ORDER:
        export_external_table(spark, tables[name], f"{database}.{name}", os.path.join(export_root, name), sep)
    return _counts(spark, {t: f"{database}.{t}" for t in STAR_ORDER})


def bikeshare_medallion_load(spark: SparkSession, sources: dict[str, DataFrame], lake_root: str,
                             prefix: str = "bikeshare", gold_format: str = "parquet") -> DataFrame:
    """Bronze text copies, silver typed views over them, gold star tables.

    Bronze keeps every source row with every column as text (Parquet, so text
    with line breaks survives and later reads take only the columns they
    need); silver casts it to the declared types in views, copying nothing;
    gold is the star built from silver's values.  All layers change over once
    everything is written, so a load that fails leaves the earlier ones readable.
    """
    bronze_db, silver_db, gold_db = f"{prefix}_bronze", f"{prefix}_silver", f"{prefix}_gold"
    for db in (bronze_db, silver_db, gold_db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    bronze_folder = os.path.join(lake_root, "bronze", uuid.uuid4().hex[:12])
    bronze = write_version(spark, {name: as_text(sources[name].select(*schema.fieldNames()))
                                   for name, schema in BIKESHARE_SOURCES.items()}, bronze_folder)
    typed = {name: [f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields]
             for name, schema in BIKESHARE_SOURCES.items()}
    star = BikeshareStar(*(bronze[name].selectExpr(*typed[name]) for name in ("riders", "stations", "trips", "payments")))
    gold_folder = new_version_folder(spark, gold_db)
    write_version(spark, star.tables(), gold_folder, gold_format)

    publish_version(spark, bronze_db, bronze_folder, BIKESHARE_SOURCES)
    for name, columns in typed.items():
        spark.sql(f"CREATE OR REPLACE VIEW {silver_db}.{name} AS SELECT {', '.join(columns)} FROM {bronze_db}.{name}")
    publish_version(spark, gold_db, gold_folder, STAR_ORDER, gold_format)
    sources_names = list(BIKESHARE_SOURCES)
    return (_counts(spark, {n: f"{bronze_db}.{n}" for n in sources_names}, "bronze")
            .unionByName(_counts(spark, {n: f"{silver_db}.{n}" for n in sources_names}, "silver"))
            .unionByName(_counts(spark, {n: f"{gold_db}.{n}" for n in STAR_ORDER}, "gold")))


def warehouse_pipeline(spark: SparkSession, csv_root: str, database: str = "bikeshare_warehouse",
                       sep: str = ",", fmt: str = "parquet") -> DataFrame:
    """The warehouse job over its original feeds: headerless, unquoted files in
    ``<csv_root>/<source>/`` read strictly with the declared types, so one bad
    value fails the load when staging writes it."""
    from lakeloom.sources.readers import load_csv_strict

    sources = {name: load_csv_strict(spark, os.path.join(csv_root, name), schema, sep)
               for name, schema in BIKESHARE_SOURCES.items()}
    return bikeshare_warehouse_load(spark, sources, database, fmt)


# Entry points: (spark, data folder) -> DataFrame.

def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in BIKESHARE_SOURCES}


def bikeshare_warehouse_load_query(spark: SparkSession, root: str) -> DataFrame:
    return bikeshare_warehouse_load(spark, _sources(spark, root))


def bikeshare_external_export_query(spark: SparkSession, root: str) -> DataFrame:
    export_root = os.path.join(warehouse_root(spark), "bikeshare_export_files")
    return bikeshare_external_export(spark, BikeshareStar.from_folder(spark, root), export_root)


def bikeshare_medallion_load_query(spark: SparkSession, root: str) -> DataFrame:
    lake_root = os.path.join(warehouse_root(spark), "bikeshare_lake")
    return bikeshare_medallion_load(spark, _sources(spark, root), lake_root)


# DuckDB statements, used as test oracles.


STAR_ROW_COUNTS_SQL = STAR_SQL_CTES + """
SELECT 'time_dimension' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM date_dim
UNION ALL SELECT 'station_dimension', count(*) FROM station_dim
UNION ALL SELECT 'rider_dimension', count(*) FROM rider_dim
UNION ALL SELECT 'fact_time_spent', count(*) FROM trip_fact
UNION ALL SELECT 'fact_amount_spent', count(*) FROM payment_fact
"""

BIKESHARE_WAREHOUSE_LOAD_SQL = STAR_ROW_COUNTS_SQL
BIKESHARE_EXTERNAL_EXPORT_SQL = STAR_ROW_COUNTS_SQL

BIKESHARE_MEDALLION_LOAD_SQL = STAR_SQL_CTES + """
SELECT 'bronze' AS layer, 'riders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM riders
UNION ALL SELECT 'bronze', 'stations', count(*) FROM stations
UNION ALL SELECT 'bronze', 'trips', count(*) FROM trips
UNION ALL SELECT 'bronze', 'payments', count(*) FROM payments
UNION ALL SELECT 'silver', 'riders', count(*) FROM riders
UNION ALL SELECT 'silver', 'stations', count(*) FROM stations
UNION ALL SELECT 'silver', 'trips', count(*) FROM trips
UNION ALL SELECT 'silver', 'payments', count(*) FROM payments
UNION ALL SELECT 'gold', 'time_dimension', count(*) FROM date_dim
UNION ALL SELECT 'gold', 'station_dimension', count(*) FROM station_dim
UNION ALL SELECT 'gold', 'rider_dimension', count(*) FROM rider_dim
UNION ALL SELECT 'gold', 'fact_time_spent', count(*) FROM trip_fact
UNION ALL SELECT 'gold', 'fact_amount_spent', count(*) FROM payment_fact
"""
