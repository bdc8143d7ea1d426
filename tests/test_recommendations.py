"""Recommended songs: new to the listener, of their taste, and as useful as the most popular ones."""

import numpy as np

from lakeloom.plans import recommendations
from lakeloom.tables import read_table

LOG = "userId string, ts long, song string, artist string, page string"


def test_listeners_get_songs_of_their_taste(spark):
    """Two made-up circles of listeners share no song."""
    rows = [(f"{circle}{u}", 5, f"{circle} song {i}", "band", "NextSong") for circle in "ab" for u in range(12) for i in range(15) if (u + i) % 4]
    rows += [("a0", recommendations.CUTOFF_MS, "too late", "band", "NextSong"), ("", 5, "no user", "band", "NextSong"),
             ("a1", 5, "left page", "band", "Home"), ("a1", 5, None, None, "NextSong")]
    log = spark.createDataFrame(rows, LOG)
    got = recommendations.song_recommendations(log, songs_each=3).collect()
    assert len(got) == 24 * 3
    assert all(r["song"].startswith(r["user_id"][0]) for r in got)
    assert recommendations.song_recommendations(log.limit(0)).collect() == []


def test_recommendations_on_the_log(spark, data_dir):
    log = read_table(spark, f"{data_dir}/sf0.01", "listen_events")
    best = recommendations.song_recommendations(log).toPandas()
    before = recommendations.listener_plays(log).where(f"ts < {recommendations.CUTOFF_MS}").toPandas()
    assert set(best["user_id"]) == set(before["user_id"])
    assert best.groupby("user_id")["rank"].apply(lambda r: sorted(r) == list(range(1, 11))).all()
    assert best.sort_values("rank").groupby("user_id")["score"].apply(lambda s: s.is_monotonic_decreasing).all()
    key = ["user_id", "song", "artist"]
    assert not best.duplicated(key).any() and best.merge(before, on=key).empty
    assert set(zip(best["song"], best["artist"])) <= set(zip(before["song"], before["artist"]))

    # The ten songs with most listeners, among those that a listener hasn't played.
    listened = before.drop_duplicates(key)
    popular = list(listened.groupby(["song", "artist"]).size().sort_values(ascending=False).index)
    rows = []
    for user, own in listened.groupby("user_id"):
        known = set(zip(own["song"], own["artist"]))
        rows += [(user, *s) for s in [s for s in popular if s not in known][:10]]
    plain = spark.createDataFrame(rows, "user_id string, song string, artist string")
    served = recommendations.listeners_served(log, spark.createDataFrame(best[key]))
    assert served >= 0.75 * recommendations.listeners_served(log, plain) > 0


def test_search_by_length_equals_all_products(spark, tmp_path, monkeypatch):
    """Made-up vectors, some very long, some of no length; one listener has played nearly everything, another nothing."""
    monkeypatch.setattr(recommendations, "SONGS_A_PART", 70)
    monkeypatch.setattr(recommendations, "FIRST_CROWD", 8)
    monkeypatch.setattr(recommendations, "SECOND_CROWD", 16)
    chance = np.random.default_rng(5)
    listeners, songs = (chance.normal(size=(n, 4)).astype(np.float32) for n in (40, 900))
    songs *= chance.exponential(size=(900, 1)).astype(np.float32) ** 2
    songs[::50] = 0
    played = {(u, i) for u in range(1, 40) for i in chance.integers(0, 900, 30).tolist()} | {(1, i) for i in range(897)}

    def stored(frame, name):
        frame.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    vectors = [spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "id int, features array<float>") for rows in (listeners, songs)]
    found = recommendations._best_unplayed(*vectors, spark.createDataFrame(sorted(played), "user int, item int"), 5, stored).collect()
    for user, scores in enumerate(listeners @ songs.T):
        best = sorted(((-s, i) for i, s in enumerate(scores.tolist()) if (user, i) not in played))[:5]
        got = sorted((-r.score, r.item) for r in found if r.user == user)[:5]
        assert [i for _, i in got] == [i for _, i in best]
        assert np.allclose([s for s, _ in got], [s for s, _ in best], atol=1e-5)
