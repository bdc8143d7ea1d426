"""The jobs over their original file formats give the same tables as over Parquet."""

import csv
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from lakeloom.plans import event_jobs, music, warehouse
from lakeloom.plans.bikeshare import BikeshareStar
from lakeloom.schemas import BIKESHARE_SOURCES


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _records(root, table):
    return pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()


def test_music_pipeline_over_json_trees(spark, small_root):
    base = tempfile.mkdtemp(prefix="lakeloom-json-")
    for table in ["song_files", "listen_events"]:
        by_file = {}
        for rec in _records(small_root, table):
            by_file.setdefault(rec.pop("source_file"), []).append(rec)
        for rel, recs in by_file.items():
            os.makedirs(os.path.dirname(os.path.join(base, rel)), exist_ok=True)
            with open(os.path.join(base, rel), "a", encoding="utf-8") as fh:
                for rec in recs:
                    fh.write(json.dumps(rec, ensure_ascii=False) + "\n")
    from lakeloom.plans.music_jobs import music_pipeline

    got = music_pipeline(spark, base, database="music_from_json")
    expected = music.MusicStar.from_folder(spark, small_root)
    assert _rows(got) == _rows(expected.songplays)
    assert _rows(spark.table("music_from_json.users")) == _rows(expected.users)
    assert _rows(spark.table("music_from_json.songs")) == _rows(expected.songs)
    spark.catalog.setCurrentDatabase("default")


def test_event_tables_over_csv_files(spark, small_root):
    base = tempfile.mkdtemp(prefix="lakeloom-csv-")
    by_file = {}
    for rec in _records(small_root, "event_rows"):
        by_file.setdefault(rec.pop("source_file"), []).append(rec)
    for name, recs in by_file.items():
        with open(os.path.join(base, name), "w", encoding="utf-8", newline="") as fh:
            writer = csv.DictWriter(fh, fieldnames=list(recs[0]), quoting=csv.QUOTE_ALL)
            writer.writeheader()
            writer.writerows(recs)
    out = tempfile.mkdtemp(prefix="lakeloom-lookup-")
    got = {r.table_name: r.row_count for r in event_jobs.event_tables_from_csv(spark, base, out, buckets=8).collect()}
    parquet_out = tempfile.mkdtemp(prefix="lakeloom-lookup-")
    from lakeloom.tables import read_table

    expected = {r.table_name: r.row_count for r in event_jobs.event_query_tables_load(
        spark, read_table(spark, small_root, "event_rows"), parquet_out, buckets=8).collect()}
    assert got == expected
    for name in ["session_item", "user_session", "song_user"]:
        assert _rows(spark.read.parquet(os.path.join(out, name))) == \
            _rows(spark.read.parquet(os.path.join(parquet_out, name)))


def test_warehouse_pipeline_over_headerless_feeds(spark, small_root):
    base = tempfile.mkdtemp(prefix="lakeloom-feeds-")
    for name, schema in BIKESHARE_SOURCES.items():
        os.makedirs(os.path.join(base, name))
        with open(os.path.join(base, name, "part-0.csv"), "w", encoding="utf-8") as fh:
            for rec in _records(small_root, name):
                fh.write("|".join("" if rec[f.name] is None else
                                  rec[f.name].isoformat(sep=" ") if hasattr(rec[f.name], "hour") else
                                  str(rec[f.name]).lower() if isinstance(rec[f.name], bool) else str(rec[f.name])
                                  for f in schema.fields) + "\n")
    got = {r.table_name: r.row_count for r in
           warehouse.warehouse_pipeline(spark, base, database="warehouse_from_feeds", sep="|").collect()}
    star = BikeshareStar.from_folder(spark, small_root)
    assert got == {name: df.count() for name, df in star.tables().items()}
    assert _rows(spark.table("warehouse_from_feeds.fact_time_spent")) == _rows(star.trip_fact)
    spark.catalog.setCurrentDatabase("default")


def test_warehouse_pipeline_fails_on_a_bad_feed_value(spark):
    base = tempfile.mkdtemp(prefix="lakeloom-feeds-")
    for name in BIKESHARE_SOURCES:
        os.makedirs(os.path.join(base, name))
        open(os.path.join(base, name, "part-0.csv"), "w").close()
    with open(os.path.join(base, "payments", "part-0.csv"), "w") as fh:
        fh.write("1|2021-01-01|12.5000|7\nnot-an-id|2021-01-02|1.0000|7\n")
    with pytest.raises(Exception):
        warehouse.warehouse_pipeline(spark, base, database="warehouse_bad_feed", sep="|")
    spark.catalog.setCurrentDatabase("default")
