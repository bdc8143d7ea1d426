"""Lookups by time, distance, spelling and several keys, against brute-force versions."""

import itertools
import math
import random
from datetime import date, datetime

from lakeloom.operators.nearby import pairs_within
from lakeloom.operators.typos import LONGEST_WHOLE, within_two_edits
from lakeloom.plans.demand import station_demand_forecast
from lakeloom.plans.lookalikes import title_typo_matches
from lakeloom.plans.music import MusicStar, song_catalogue, unmatched_plays
from lakeloom.plans.rider_accounts import trip_rider_as_of
from lakeloom.tables import read_table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_accounts_on_the_day_of_the_ride(spark):
    trips = spark.createDataFrame(
        [("a", 1, datetime(2021, 3, 1, 9)), ("a", 1, datetime(2021, 3, 1, 9)), ("b", 1, datetime(2021, 2, 28, 23)), ("c", 1, datetime(2020, 5, 1)),
         ("d", 2, datetime(2021, 3, 1)), ("e", None, datetime(2021, 3, 1)), ("f", 3, datetime(2021, 3, 1)), ("g", 1, None)],
        "trip_id string, rider_id long, start_at timestamp_ntz")
    riders = spark.createDataFrame(
        [(1, date(2021, 1, 1), date(2021, 3, 1), False, date(2000, 2, 29)), (1, date(2021, 1, 1), None, True, None),
         (1, date(2021, 1, 1), None, True, date(2000, 2, 29)), (1, date(2021, 3, 2), None, True, date(1990, 1, 1)),
         (2, date(2021, 3, 1), date(2021, 3, 1), None, date(2021, 3, 2)), (3, None, None, True, None)],
        "rider_id long, account_start_date date, account_end_date date, is_member boolean, birthday date")
    got = {r[0]: tuple(r)[3:] for r in trip_rider_as_of(trips, riders).collect()}
    none = (None, None, None)
    assert got == {"a": (date(2021, 1, 1), True, 21), "b": (date(2021, 1, 1), True, 20), "c": none,
                   "d": (date(2021, 3, 1), None, None), "e": none, "f": none, "g": none}


def test_places_nearby_equal_all_pairs(spark):
    """Points crowd around a pole, the 180th meridian and an ordinary town."""
    chance = random.Random(5)
    rows = [(f"p{i % 110}", lat + chance.uniform(-.003, .003), (lon + chance.uniform(-.003, .003) + 180) % 360 - 180)
            for i in range(120) for lat, lon in [((41.9, -87.6), (0.0, 180.0), (89.9995, chance.uniform(-180, 180)))[i % 3]]]
    rows += [("x", None, 3.0), (None, 41.9, -87.6), rows[0]]

    def metres(a, b):
        at = [(math.cos(math.radians(y)) * math.cos(math.radians(x)), math.cos(math.radians(y)) * math.sin(math.radians(x)), math.sin(math.radians(y)))
              for _, y, x in (a, b)]
        return 2 * 6_371_000 * math.asin(math.dist(*at) / 2)

    expected = {}
    for a, b in itertools.permutations([r for r in rows if None not in r], 2):
        if a[0] < b[0] and (m := metres(a, b)) <= 100:
            expected[a[0], b[0]] = min(m, expected.get((a[0], b[0]), m))
    found = {(r.id_a, r.id_b): r.metres for r in pairs_within(
        spark.createDataFrame(rows, "id string, latitude double, longitude double"), "id", 100).collect()}
    assert found.keys() == expected.keys() and len(found) > 30
    assert all(abs(found[k] - expected[k]) < 1e-3 for k in found)


def test_typos_equal_all_pairs(spark):
    chance = random.Random(7)

    def text(n):
        return "".join(chance.choice("abé 😀") for _ in range(n))

    def damaged(t):
        for _ in range(chance.randrange(4)):
            i = chance.randrange(len(t) + 1)
            t = t[:i] + chance.choice(["", "x", "b"]) + t[i + chance.randrange(2):]
        return t

    titles = ["", "a", "ab", "abcd", None] + [text(n) for n in [3, 5, 9, 20] * 4 + [*range(LONGEST_WHOLE - 4, LONGEST_WHOLE + 6)] * 4 + [300]]
    songs = ["", "b", "ba", None] + [damaged(t) for t in titles if t for _ in range(3)]
    got = {tuple(r) for r in within_two_edits(spark.createDataFrame([(s,) for s in songs], "song string"),
                                              spark.createDataFrame([(t,) for t in titles], "title string")).collect()}
    assert got == {(s, t, e) for s in songs for t in titles if s is not None and t is not None and 1 <= (e := edits(s, t)) <= 2}
    assert len({s for s, _, _ in got if len(s) > LONGEST_WHOLE + 2}) > 20


def test_keys_of_typos_are_not_broadcast(spark):
    pairs = within_two_edits(spark.createDataFrame([("Helo",)], "song string"), spark.createDataFrame([("Hello",)], "title string"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_titles_with_typos(spark, small_root):
    log, star = read_table(spark, small_root, "listen_events"), MusicStar.from_folder(spark, small_root)
    catalogue = {(r.title, r.name) for r in song_catalogue(star.songs, star.artists).collect()}
    missed = [r for r in unmatched_plays(log, star).collect() if r.song is not None]
    titles = {t for t, _ in catalogue if t is not None}
    expected = set()
    for song in {r.song for r in missed} - titles:
        rows = [r for r in missed if r.song == song]
        expected |= {(song, t, e, len(rows), any((t, r.artist) in catalogue and r.artist is not None for r in rows))
                     for t in titles if abs(len(t) - len(song)) < 3 and (e := edits(song, t)) < 3}
    assert {tuple(r) for r in title_typo_matches(log, star).collect()} == expected


def test_forecast_beats_last_week(spark, data_dir):
    trips = read_table(spark, f"{data_dir}/sf0.1", "trips")
    got = station_demand_forecast(trips).toPandas()
    assert not got.duplicated(["station_id", "hour_start"]).any() and len(got) == 168 * got["station_id"].nunique()
    assert (got["expected_trips"] >= 0).all() and got["trips"].sum() >= 400
    past = trips.where("start_station_id is not null and start_at < timestamp_ntz'2022-12-05'").select("trip_id", "start_station_id", "start_at").distinct().toPandas()
    last = past.assign(hour_start=past["start_at"].dt.floor("h") + (datetime(2022, 12, 12) - datetime(2022, 12, 5))).groupby(
        ["start_station_id", "hour_start"]).size().rename("last").reset_index().rename(columns={"start_station_id": "station_id"})
    got = got.merge(last, how="left", on=["station_id", "hour_start"]).fillna({"last": 0})
    hours = (datetime(2022, 12, 5) - past["start_at"].min()).total_seconds() / 3600
    mean = got["station_id"].map(past.groupby("start_station_id").size() / hours)
    error, weekly, flat = (((got["trips"] - x) ** 2).sum() for x in (got["expected_trips"], got["last"], mean))
    assert error < weekly and error <= 1.05 * flat


def test_forecast_of_a_busy_hour(spark):
    """Made-up trips, all of them at nine o'clock; later trips don't count."""
    rows = [(f"{d}-{i}", "s", datetime(2022, 11, d, 9, i)) for d in range(1, 29) for i in range(20)] + [("late", "new", datetime(2022, 12, 6, 9))]
    trips = spark.createDataFrame(rows, "trip_id string, start_station_id string, start_at timestamp_ntz")
    got = station_demand_forecast(trips, datetime(2022, 11, 29)).collect()
    assert len(got) == 168 and {r.station_id for r in got} == {"s"}
    assert all((r.expected_trips > 15) == (r.hour_start.hour == 9) for r in got)
    assert station_demand_forecast(trips.limit(0)).collect() == []
