"""Smaller helpers of the public API, on hand-made rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeloom.operators import checks
from lakeloom.operators.joins import project_positions, role_playing_join
from lakeloom.session import sized_conf
from lakeloom.sources import readers, writers
from lakeloom.tables import register_views


def test_role_playing_join_names_each_role(spark):
    trips = spark.createDataFrame([(1, "a", "b"), (2, "b", "b"), (3, "a", "zz")], "id int, s string, e string")
    stations = spark.createDataFrame([("a", "Alpha"), ("b", "Beta")], "sid string, name string")
    got = role_playing_join(trips, stations, "sid", {"s": {"name": "start_name"}, "e": {"name": "end_name"}})
    assert sorted((r.id, r.start_name, r.end_name) for r in got.collect()) == [(1, "Alpha", "Beta"),
                                                                              (2, "Beta", "Beta")]


def test_project_positions_picks_and_renames(spark):
    df = spark.createDataFrame([("x", 1, True)], "a string, `b c` int, d boolean")
    assert project_positions(df, [2, 1], ["flag", "n"]).collect()[0].asDict() == {"flag": True, "n": 1}


def test_counting_checks_and_strict_failure(spark):
    df = spark.createDataFrame([(1, "ab", None), (1, "abc ", 5), (None, "a", -1)], "k int, s string, v int")
    parent = spark.createDataFrame([(1,)], "k int")
    specs = [("primary_key", "t", "k", checks.count_primary_key_violations(df, ["k"])),
             ("foreign_key", "t", "k", checks.count_foreign_key_violations(df, ["k"], parent, ["k"])),
             ("not_null", "t", "v", checks.count_not_null_violations(df, ["v"])),
             ("check", "t", "v", checks.count_predicate_violations(df, F.col("v") >= 0)),
             ("length", "t", "s", checks.count_length_violations(df, "s", 2))]
    report = checks.union_counts(specs)
    assert {(r.check_type, r.violations) for r in report.collect()} == {
        ("primary_key", 3), ("foreign_key", 0), ("not_null", 1), ("check", 1), ("length", 1)}
    with pytest.raises(checks.IntegrityError):
        checks.raise_if_violations(report)
    checks.raise_if_violations(report.where(F.col("check_type") == "foreign_key"))


def test_path_writes_appends_scans_and_concatenation(spark):
    folder = tempfile.mkdtemp(prefix="lakeloom-api-")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    writers.overwrite_path(df, os.path.join(folder, "t"))
    writers.overwrite_path(df.union(df), os.path.join(folder, "t"))
    assert spark.read.parquet(os.path.join(folder, "t")).count() == 2
    writers.reset_namespace(spark, "api_test")
    writers.overwrite_table(df, "api_test.t")
    writers.append_rows(df, "api_test.t")
    assert readers.scan_table(spark, "API_TEST.T").count() == 2     # names are case-insensitive
    assert readers.concat_batches(df, df, df).count() == 3
    spark.catalog.setCurrentDatabase("default")


def test_typed_csv_folder_with_header(spark):
    folder = tempfile.mkdtemp(prefix="lakeloom-api-")
    with open(os.path.join(folder, "2024-01-02-events.csv"), "w", encoding="utf-8") as fh:
        fh.write('n,s\n1,"say ""hi"""\n2,\n')
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    schema = StructType([StructField("n", IntegerType()), StructField("s", StringType())])
    got = sorted(map(tuple, readers.read_csv_dir(spark, folder, schema).collect()), key=repr)
    assert got == [(1, 'say "hi"', "2024-01-02-events.csv"), (2, None, "2024-01-02-events.csv")]


def test_views_and_partition_sizing(spark, small_root):
    register_views(spark, small_root, ["stations"])
    assert spark.sql("SELECT count(*) AS n FROM stations").first().n > 0
    terabyte = 1024 ** 4
    conf = sized_conf(100 * terabyte)
    assert int(conf["spark.sql.shuffle.partitions"]) == 20_000
    assert 100 * terabyte / int(conf["spark.sql.files.maxPartitionBytes"]) <= 100_000
    assert int(sized_conf(terabyte, terabyte)["spark.sql.shuffle.partitions"]) == 4096
    assert sized_conf(1)["spark.sql.shuffle.partitions"] == "1"


def test_conform_fails_on_a_bad_value_even_without_ansi(spark):
    from pyspark.sql.types import LongType, StructField, StructType

    from lakeloom.schemas import conform

    schema = StructType([StructField("id", LongType())])
    good = spark.createDataFrame([("12",), (None,)], "id string")
    bad = spark.createDataFrame([("12",), ("x1",)], "id string")
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            assert [r.id for r in conform(good, schema).collect()] == [12, None]
            with pytest.raises(Exception, match="cannot convert id value 'x1'"):
                conform(bad, schema).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
