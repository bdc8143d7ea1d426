"""Streaming jobs over files landed in rounds, with restarts and compaction."""

import os
import tempfile

from pyspark.sql import functions as F

from lakeloom.plans import music
from lakeloom.plans.listening_habits import listening_sessions_by_gap
from lakeloom.streaming import ingest, sessions
from lakeloom.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _day():
    return F.to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1))


def test_users_stream_survives_restarts_repeats_and_compaction(spark, small_root):
    log = read_table(spark, small_root, "listen_events")
    base = tempfile.mkdtemp(prefix="lakeloom-stream-")
    landing, sink, checkpoint = (os.path.join(base, p) for p in ("landing", "users", "checkpoint"))
    early = log.where(_day() < F.lit("2024-04-15").cast("date"))
    rounds = [early, log.where(_day() >= F.lit("2024-04-15").cast("date")), early]   # last round re-offers files
    for i, part in enumerate(rounds):
        part.write.mode("append").parquet(landing)
        ingest.users_stream_upsert(spark, landing, log.schema, sink, checkpoint)   # a fresh start each round
        if i == 1:
            ingest.compact(spark, sink, ingest.reduce_users)
    assert _rows(ingest.stored_users(spark, sink)) == _rows(music.users_dimension(log))


def test_trips_landing_years_late_are_counted(spark, tmp_path):
    """Files land newest first, one trip arrives twice: made-up trips over three runs."""
    import datetime as dt

    schema = "trip_id string, start_at timestamp_ntz, start_station_id string, rider_id long"
    source, sink = str(tmp_path / "landing"), str(tmp_path / "starts")
    for day in (dt.datetime(2022, 5, 1, 9), dt.datetime(2021, 3, 1, 9), dt.datetime(2022, 5, 1, 9)):
        spark.createDataFrame([(f"t{day.year}", day, "s", 1), (f"u{day.year}", day, "s", None)], schema).write.mode("append").parquet(source)
        ingest.station_starts_stream(spark, source, spark.read.parquet(source).schema, sink, str(tmp_path / "checkpoint"))
    ingest.compact(spark, sink, ingest.reduce_station_starts)
    rows = sorted(tuple(r) for r in ingest.stored_station_starts(spark, sink).collect())
    assert rows == [("s", dt.date(2021, 3, 1), 2, 1), ("s", dt.date(2022, 5, 1), 2, 1)]


def test_plays_landing_months_late_are_stored_once(spark, small_root, tmp_path):
    """Files land newest first and the newest ones twice."""
    log = read_table(spark, small_root, "listen_events")
    song_files = read_table(spark, small_root, "song_files")
    songs, artists = music.songs_dimension(song_files), music.artists_dimension(song_files)
    source, sink = str(tmp_path / "landing"), str(tmp_path / "songplays")
    early = _day() < F.lit("2024-04-15").cast("date")
    for part in (log.where(~early), log.where(early), log.where(~early)):
        part.write.mode("append").parquet(source)
        ingest.songplays_stream_ingest(spark, source, log.schema, songs, artists, sink, str(tmp_path / "checkpoint"))
    once = log.dropDuplicates([c for c in log.columns if c != "source_file"])
    stored = ingest.stored_songplays(spark, sink)
    assert _rows(stored.drop("songplay_id")) == _rows(music.songplays_rows(once, songs, artists))
    assert stored.select("songplay_id").distinct().count() == stored.count()


def test_hourly_counts_are_final_once_and_late_plays_are_counted(spark, tmp_path):
    """Made-up plays: one 3 days late, one a month late."""
    hour = 3_600_000
    source, sink = str(tmp_path / "landing"), str(tmp_path / "hourly")
    schema = "page string, ts long, sessionId long, itemInSession int, userId string"
    for rows in ([(0, 1), (72, 2)], [(0, 3), (800, 4)], [(1, 5), (800, 4)]):
        spark.createDataFrame([("NextSong", h * hour, n, 0, "u") for h, n in rows], schema).write.mode("append").parquet(source)
        ingest.plays_per_hour_stream(spark, source, spark.read.parquet(source).schema, sink, str(tmp_path / "checkpoint"))
    counts = {r.window_start.timestamp() % 1e9: r.plays for r in ingest.stored_hourly_plays(spark, sink).collect()}
    assert sorted(counts.values()) == [1, 1, 2] and len(counts) == 3
    assert ingest.final_hourly_plays(spark, sink).count() == 2
    assert ingest.too_late_plays(spark, sink) == 1


def test_a_wrong_future_time_closes_no_hour(spark, tmp_path):
    """Made-up plays: the first file holds one timed 300 days ahead."""
    day = 24 * 3_600_000
    source, sink = str(tmp_path / "landing"), str(tmp_path / "hourly")
    schema = "page string, ts long, sessionId long, itemInSession int, userId string, source_file string"
    for file, rows in (("1970-01-02", [(1, 1), (300, 2)]), ("1970-01-03", [(1, 3), (2, 4)])):
        spark.createDataFrame([("NextSong", d * day, n, 0, "u", f"log/{file}-events.json") for d, n in rows], schema).write.mode("append").parquet(source)
        ingest.plays_per_hour_stream(spark, source, spark.read.parquet(source).schema, sink, str(tmp_path / "checkpoint"))
    assert sorted(r.plays for r in ingest.stored_hourly_plays(spark, sink).collect()) == [1, 1, 2]
    assert ingest.too_late_plays(spark, sink) == 0


def test_live_sessions_equal_those_of_the_whole_log(spark, small_root, tmp_path):
    """Four rounds with a restart after each.  One made-up play is timed decades ahead."""
    log = read_table(spark, small_root, "listen_events")
    source, sink = str(tmp_path / "landing"), str(tmp_path / "sessions")
    wrong = log.where("page = 'NextSong' and userId != ''").orderBy("source_file").limit(1).withColumn("ts", F.lit(4_000_000_000_000))
    log = log.unionAll(wrong).cache()
    bounds, reported = ["2000-01-01", "2024-03-20", "2024-04-05", "2024-05-02", "2100-01-01"], 0
    for since, until in zip(bounds, bounds[1:]):
        log.where(_day().between(since, F.date_sub(F.lit(until).cast("date"), 1))).write.mode("append").parquet(source)
        sessions.live_listening_sessions(spark, source, log.schema, sink, str(tmp_path / "checkpoint"), max_files_per_trigger=3)
        finished = sessions.finished_sessions(spark, sink).count()
        assert finished > reported
        reported = finished
    expected = _rows(listening_sessions_by_gap(log).select(*sessions.SESSION))
    log.unpersist()
    assert _rows(sessions.all_sessions(spark, sink)) == expected
    held = spark.read.parquet(os.path.join(sink, "open"))
    assert held.where(f"batch = {held.agg(F.max('batch')).first()[0]}").agg(F.min("ts")).first()[0] > 1_714_500_000_000
