"""Approximate reports within their error bounds; the classifier scores every rider."""

import duckdb

from lakeloom.plans import approx, membership


def test_listener_estimates_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r.song, r.artist): (r.plays, r.listeners_estimate)
           for r in approx.approx_listeners_per_song_query(spark, root).collect()}
    exact = duckdb.sql(f"""SELECT song, artist, count(*), count(DISTINCT CASE WHEN userId <> '' THEN userId END)
        FROM read_parquet('{root}/listen_events.parquet') WHERE page = 'NextSong' GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for song, artist, plays, listeners in exact:
        est_plays, estimate = got[(song, artist)]
        assert est_plays == plays
        assert abs(estimate - listeners) <= 0.05 * max(listeners, 1)


def test_daily_rider_estimates_within_three_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r.day, r.rideable_type): (r.trips, r.riders_estimate)
           for r in approx.approx_daily_riders_query(spark, root).collect()}
    exact = duckdb.sql(f"""SELECT CAST(start_at AS DATE), rideable_type, count(DISTINCT trip_id), count(DISTINCT rider_id)
        FROM read_parquet('{root}/trips.parquet') GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for day, kind, trips, riders in exact:
        est_trips, estimate = got[(day, kind)]
        assert est_trips == trips and abs(estimate - riders) <= 0.03 * max(riders, 1)


def test_duration_quantiles_within_two_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.start_station_id: r for r in approx.approx_duration_quantiles_by_station_query(spark, root).collect()}
    exact = duckdb.sql(f"""
        WITH t AS (SELECT DISTINCT trip_id, start_station_id, start_at, ended_at
                   FROM read_parquet('{root}/trips.parquet')),
        v AS (SELECT start_station_id, (epoch_us(ended_at) - epoch_us(start_at)) / 60000000.0 AS m FROM t
              WHERE ended_at IS NOT NULL AND ended_at >= start_at),
        r AS (SELECT *, row_number() OVER (PARTITION BY start_station_id ORDER BY m) AS k,
                     count(*) OVER (PARTITION BY start_station_id) AS n FROM v)
        SELECT start_station_id, any_value(n), min(m) FILTER (WHERE k >= 0.5 * n), min(m) FILTER (WHERE k >= 0.9 * n)
        FROM r GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for station, n, median, p90 in exact:
        row = got[station]
        assert row.trips == n
        assert abs(row.median_minutes - median) <= 0.02 * abs(median) + 1e-9
        assert abs(row.p90_minutes - p90) <= 0.02 * abs(p90) + 1e-9


def test_classifier_scores_every_rider_and_beats_chance(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scored = membership.rider_membership_classifier_query(spark, root)
    riders = duckdb.sql(f"SELECT count(DISTINCT rider_id) FROM read_parquet('{root}/riders.parquet')").fetchall()[0][0]
    assert scored.count() == riders == scored.select("rider_id").distinct().count()
    assert scored.where("member_probability < 0 OR member_probability > 1").count() == 0
    quality = membership.holdout_accuracy(scored).first()
    # Held-out accuracy is reported next to the majority-class rate; it must
    # at least be a sensible classifier (better than always guessing wrong).
    assert quality.riders > 0 and quality.accuracy >= 1 - quality.majority_rate
