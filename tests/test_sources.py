"""Readers and writers: round trips through fresh folders."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pyspark.sql.types import IntegerType, StructField, StructType

from lakeloom.schemas import SONG_RECORD
from lakeloom.sources import readers, writers

INT_PAIR = StructType([StructField("id", IntegerType()), StructField("n", IntegerType())])
INT_PAIR_AB = StructType([StructField("a", IntegerType()), StructField("b", IntegerType())])


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="lakeloom-io-")


def test_json_tree_reads_every_file_with_its_relative_path(spark, folder):
    # Made-up song records for the test.
    records = {
        "A/B/C/TRA1.json": {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_location": "",
                            "artist_longitude": None, "artist_name": "Böse \"Band\"", "song_id": "SO1",
                            "title": "One, two", "duration": 123.45678, "year": 0},
        "A/B/D/TRA2.json": {"num_songs": 1, "artist_id": "AR2", "artist_latitude": 1.5, "artist_location": "X",
                            "artist_longitude": -2.25, "artist_name": "Two", "song_id": "SO2",
                            "title": "夜", "duration": 1.0, "year": 1999},
    }
    for rel, rec in records.items():
        os.makedirs(os.path.dirname(os.path.join(folder, rel)), exist_ok=True)
        with open(os.path.join(folder, rel), "w", encoding="utf-8") as fh:
            fh.write(json.dumps(rec, ensure_ascii=False) + "\n")
    with open(os.path.join(folder, "A", "notes.txt"), "w") as fh:
        fh.write("not a record\n")
    df = readers.read_json_tree(spark, folder, SONG_RECORD)
    got = {r.source_file: (r.artist_name, r.title, r.artist_location) for r in df.collect()}
    assert got == {"A/B/C/TRA1.json": ('Böse "Band"', "One, two", ""), "A/B/D/TRA2.json": ("Two", "夜", "X")}


def test_quoted_csv_round_trip_keeps_text_exactly(spark, folder):
    # Made-up text values, including a mis-encoded name, for the test.
    rows = [(" lead", "trail ", 'say "hi", ok', "MÃ¼ller", ""), (None, "x", "", "", None),
            ("a\nb", "c\r\nd", "e\rf", "\\N", '"'), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    writers.write_csv_quoted(df, os.path.join(folder, "out"))
    back = writers.read_csv_quoted(spark, os.path.join(folder, "out"), df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    text = "".join(open(os.path.join(folder, "out", f), encoding="utf-8").read()
                   for f in os.listdir(os.path.join(folder, "out")) if f.endswith(".csv"))
    assert '"say ""hi"", ok"' in text


def test_csv_text_reader_keeps_empty_fields_as_empty_strings(spark, folder):
    path = os.path.join(folder, "2024-03-01-events.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('artist,userId,length\n"A, B","12","1.5"\n"",, 7\n')
    df = readers.read_csv_text(spark, folder, ["artist", "userId", "length"])
    assert sorted(map(tuple, df.collect())) == [("", "", " 7", "2024-03-01-events.csv"),
                                                ("A, B", "12", "1.5", "2024-03-01-events.csv")]


def test_rejects_are_kept_apart_with_their_file(spark, folder):
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("id,n\n1,2\nx,3\n4,5\n")
    good, bad = readers.read_with_rejects(spark, folder, INT_PAIR)
    assert sorted(r.id for r in good.collect()) == [1, 4]
    rejected = bad.collect()
    assert len(rejected) == 1 and rejected[0].line == "x,3" and rejected[0].source_file.endswith("a.csv")
    assert (good.count(), bad.count()) == (2, 1) and [r.n for r in good.select("n").orderBy("n").collect()] == [2, 5]
    assert not good.is_cached and "InMemoryTableScan" not in good._jdf.queryExecution().executedPlan().toString()


def test_strict_load_fails_on_a_bad_value(spark, folder):
    with open(os.path.join(folder, "s.csv"), "w") as fh:
        fh.write("1|2\nnot-a-number|3\n")
    df = readers.load_csv_strict(spark, folder, INT_PAIR_AB, sep="|")
    with pytest.raises(Exception):
        df.write.format("noop").mode("overwrite").save()


def test_external_table_round_trip_keeps_nulls_separators_and_types(spark, folder):
    spark.sql("CREATE DATABASE IF NOT EXISTS io_test")
    df = spark.createDataFrame(
        [(1, "a|b", None, "2021-01-01 10:00:00.5"), (2, "", 2.5, None)], "id long, s string, x double, t string"
    ).withColumn("t", F.col("t").cast("timestamp_ntz"))
    writers.export_external_table(spark, df, "io_test.export", os.path.join(folder, "export"), "|")
    writers.export_external_table(spark, df.limit(1), "io_test.export", os.path.join(folder, "export"), "|")
    assert spark.table("io_test.export").count() == 1      # replaced, not appended
    writers.export_external_table(spark, df, "io_test.export", os.path.join(folder, "export"), "|")
    back = spark.table("io_test.export")
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_reset_tables_and_insert_by_name(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    writers.reset_namespace(spark, "io_reset")
    dim = StructType([StructField("k", LongType()), StructField("name", StringType())])
    writers.reset_tables(spark, [("io_reset.dim", dim)])
    writers.insert_select(spark, spark.createDataFrame([("x", 1)], "name string, k int"), "io_reset.dim")
    assert [tuple(r) for r in spark.table("io_reset.dim").collect()] == [(1, "x")]
    spark.catalog.setCurrentDatabase("default")


def test_csv_text_reader_rejects_files_with_other_column_order(spark, folder):
    with open(os.path.join(folder, "2024-03-01-events.csv"), "w", encoding="utf-8") as fh:
        fh.write('artist,userId\n"A","1"\n')
    assert [tuple(r) for r in readers.read_csv_text(spark, folder, ["artist", "userId"]).collect()] == [
        ("A", "1", "2024-03-01-events.csv")]
    with open(os.path.join(folder, "2024-03-02-events.csv"), "w", encoding="utf-8") as fh:
        fh.write('userId,artist\n"2","B"\n')
    # Bound by position the second file would swap the two columns; it must fail instead.
    with pytest.raises(Exception):
        readers.read_csv_text(spark, folder, ["artist", "userId"]).collect()


def test_external_table_types_existing_files_and_fills_short_lines(spark, folder):
    with open(os.path.join(folder, "part-0.txt"), "w") as fh:
        fh.write("1|2\n3\n")
    spark.sql("CREATE DATABASE IF NOT EXISTS io_external")
    readers.external_table(spark, "io_external.pairs", INT_PAIR_AB, folder)
    assert sorted(map(tuple, spark.table("io_external.pairs").collect())) == [(1, 2), (3, None)]


def test_csv_reader_keeps_line_breaks_inside_quotes(spark, folder):
    with open(os.path.join(folder, "2024-03-01-events.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write('artist,userId\n"A\nB","1"\n"C\r\nD","2"\n')
    rows = readers.read_csv_text(spark, folder, ["artist", "userId"], with_source=False).collect()
    assert sorted(map(tuple, rows)) == [("A\nB", "1"), ("C\r\nD", "2")]


def test_file_names_keep_spaces_accents_and_signs(spark, folder):
    place = os.path.join(folder, "my data", "50% é+ü")
    os.makedirs(place)
    with open(os.path.join(place, "T 1+2.json"), "w") as file:
        file.write('{"a": 1}')
    with open(os.path.join(place, "day 1%20.csv"), "w") as file:
        file.write("a\n1\n")
    schema = StructType([StructField("a", IntegerType())])
    tree = readers.read_json_tree(spark, os.path.join(folder, "my data"), schema)
    assert [r["source_file"] for r in tree.collect()] == ["50% é+ü/T 1+2.json"]
    assert [r["source_file"] for r in readers.read_csv_dir(spark, place, schema).collect()] == ["day 1%20.csv"]
