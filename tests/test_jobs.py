"""Whole jobs: what they write, reruns, failures and lookups on the written layout."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from lakeloom.plans import warehouse
from lakeloom.plans.bikeshare import BikeshareStar
from lakeloom.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_warehouse_load_is_idempotent_and_reports_defects(spark, odd_root):
    first = {r.table_name: r.row_count for r in warehouse.bikeshare_warehouse_load_query(spark, odd_root).collect()}
    again = {r.table_name: r.row_count for r in warehouse.bikeshare_warehouse_load_query(spark, odd_root).collect()}
    assert first == again and set(first) == set(warehouse.STAR_ORDER)
    report = {(r.check_name, r.table_name, r.column_name): r.value
              for r in spark.table("bikeshare_warehouse.load_report").collect()}
    assert report[("duplicate_dimension_keys", "station_dimension", "station_id")] > 0
    import duckdb

    t, st, r, p = (f"read_parquet('{odd_root}/{n}.parquet')" for n in ("trips", "stations", "riders", "payments"))
    expected = duckdb.sql(f"""SELECT
        (SELECT count(*) FROM {t} WHERE start_station_id IS NULL OR start_station_id NOT IN (SELECT station_id FROM {st})),
        (SELECT count(*) FROM {t} WHERE end_station_id IS NULL OR end_station_id NOT IN (SELECT station_id FROM {st})),
        (SELECT count(*) FROM {t} WHERE rider_id IS NULL OR rider_id NOT IN (SELECT rider_id FROM {r})),
        (SELECT count(*) FROM {p} WHERE rider_id IS NULL OR rider_id NOT IN (SELECT rider_id FROM {r}))""").fetchall()[0]
    dropped = "dropped_unresolved_reference"
    assert (report[(dropped, "fact_time_spent", "start_station_id")], report[(dropped, "fact_time_spent", "end_station_id")],
            report[(dropped, "fact_time_spent", "rider_id")], report[(dropped, "fact_amount_spent", "rider_id")]) == expected
    star = BikeshareStar.from_folder(spark, odd_root)
    assert _rows(spark.table("bikeshare_warehouse.fact_time_spent")) == _rows(star.trip_fact)
    spark.catalog.setCurrentDatabase("default")


def test_warehouse_load_fails_on_a_value_that_does_not_convert(spark, small_root):
    sources = {name: read_table(spark, small_root, name) for name in ["riders", "stations", "trips", "payments"]}
    sources["riders"] = sources["riders"].withColumn("rider_id", F.lit("not a number"))
    with pytest.raises(Exception):
        warehouse.bikeshare_warehouse_load(spark, sources, database="bikeshare_bad_load")
    spark.catalog.setCurrentDatabase("default")


def test_external_export_reads_back_equal_to_the_star(spark, odd_root):
    star = BikeshareStar.from_folder(spark, odd_root)
    root = tempfile.mkdtemp(prefix="lakeloom-export-")
    warehouse.bikeshare_external_export(spark, star, root, database="export_test")
    for name, df in star.tables().items():
        assert _rows(spark.table(f"export_test.{name}")) == _rows(df), name


def test_medallion_gold_equals_the_star_and_silver_copies_nothing(spark, odd_root):
    lake = tempfile.mkdtemp(prefix="lakeloom-lake-")
    counts = warehouse.bikeshare_medallion_load(spark, warehouse._sources(spark, odd_root), lake, prefix="lake_test")
    assert counts.count() == 13
    star = BikeshareStar.from_folder(spark, odd_root)
    for name, df in star.tables().items():
        assert _rows(spark.table(f"lake_test_gold.{name}")) == _rows(df), name
    assert sorted(os.listdir(lake)) == ["bronze"]
    bronze = spark.table("lake_test_bronze.riders")
    assert {f.dataType.simpleString() for f in bronze.schema.fields} == {"string"}


def test_failed_medallion_load_leaves_the_earlier_layers(spark, odd_root):
    lake, sources = tempfile.mkdtemp(prefix="lakeloom-lake-"), warehouse._sources(spark, odd_root)
    before = _rows(warehouse.bikeshare_medallion_load(spark, sources, lake, prefix="lake_fail"))
    # Made-up damage: the amounts can't be read any more once the star is written.
    broken = sources | {"payments": sources["payments"].withColumn("amount", F.lit("a lot"))}
    with pytest.raises(Exception):
        warehouse.bikeshare_medallion_load(spark, broken, lake, prefix="lake_fail")
    layers = {"bronze": warehouse.BIKESHARE_SOURCES, "silver": warehouse.BIKESHARE_SOURCES, "gold": warehouse.STAR_ORDER}
    assert sorted((layer, name, spark.table(f"lake_fail_{layer}.{name}").count()) for layer, names in layers.items() for name in names) == sorted(
        tuple(r) for r in before)


def test_a_failed_reload_leaves_the_earlier_tables(spark, small_root):
    sources = {name: read_table(spark, small_root, name) for name in ["riders", "stations", "trips", "payments"]}
    warehouse.bikeshare_warehouse_load(spark, sources, database="bikeshare_reload")
    before = {name: spark.table(f"bikeshare_reload.{name}").count() for name in warehouse.STAR_ORDER}
    sources["payments"] = sources["payments"].withColumn("amount", F.lit("not a number"))
    with pytest.raises(Exception):
        warehouse.bikeshare_warehouse_load(spark, sources, database="bikeshare_reload")
    assert before == {name: spark.table(f"bikeshare_reload.{name}").count() for name in warehouse.STAR_ORDER}


def test_text_with_line_breaks_survives_the_lake_and_the_export(spark, small_root):
    # Made-up names holding line breaks, the separator and a common NULL marker.
    sources = {name: read_table(spark, small_root, name) for name in ["riders", "stations", "trips", "payments"]}
    odd = F.concat(F.lit('a\nb\r\nc\rd|"e",\\N '), F.col("station_id"))
    sources["stations"] = sources["stations"].withColumn("name", odd)
    sources["riders"] = sources["riders"].withColumn("address", F.lit("1\n2"))
    counts = warehouse.bikeshare_medallion_load(spark, sources, tempfile.mkdtemp(prefix="lakeloom-lake-"), "breaks")
    rows = {(r.layer, r.table_name): r.row_count for r in counts.collect()}
    for name, df in sources.items():
        assert rows["bronze", name] == rows["silver", name] == df.count()
        assert _rows(spark.table(f"breaks_silver.{name}")) == _rows(df)
    star = BikeshareStar(*[sources[n] for n in ("riders", "stations", "trips", "payments")])
    warehouse.bikeshare_external_export(spark, star, tempfile.mkdtemp(prefix="lakeloom-export-"), "breaks_export")
    assert _rows(spark.table("breaks_export.station_dimension")) == _rows(star.tables()["station_dimension"])
