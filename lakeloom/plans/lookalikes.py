"""Entries that may mean the same thing: stations side by side, titles with typing errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.nearby import pairs_within
from lakeloom.operators.typos import within_two_edits
from lakeloom.plans.music import MusicStar, song_catalogue, unmatched_plays
from lakeloom.session import new_run_folder
from lakeloom.tables import read_table


def stations_close_by(stations: DataFrame, metres: float = 100.0) -> DataFrame:
    """Pairs of station ids at most ``metres`` apart, which may be one station listed twice."""
    return pairs_within(stations, "station_id", metres).withColumnsRenamed({"id_a": "station_id", "id_b": "other_station_id"})


def title_typo_matches(log: DataFrame, star: MusicStar) -> DataFrame:
    """Catalogue titles one or two typing errors away from a played title that the catalogue lacks.

    ``plays`` counts the unmatched plays of the song.  ``same_artist`` tells whether one of them
    names an artist who has a song of that title.
    """
    spark = log.sparkSession
    folder = new_run_folder(spark, "title-typos")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    catalogue = stored(song_catalogue(star.songs, star.artists).select("title", F.col("name").alias("artist")).distinct(), "catalogue")
    titles = catalogue.select("title")
    missed = unmatched_plays(log, star).where("song is not null").groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    missed = stored(missed.join(titles, F.col("song") == F.col("title"), "left_anti"), "missed")
    pairs = stored(within_two_edits(missed.select("song"), titles), "pairs")
    theirs = pairs.join(missed.select("song", "artist"), "song").join(catalogue, ["title", "artist"], "left_semi").select("song", "title").distinct()
    return (pairs.join(missed.groupBy("song").agg(F.sum("plays").alias("plays")), "song")
            .join(theirs.withColumn("same_artist", F.lit(True)), ["song", "title"], "left")
            .select("song", "title", "edits", "plays", F.coalesce("same_artist", F.lit(False)).alias("same_artist")))


def stations_close_by_query(spark: SparkSession, root: str) -> DataFrame:
    return stations_close_by(read_table(spark, root, "stations"))


def title_typo_matches_query(spark: SparkSession, root: str) -> DataFrame:
    return title_typo_matches(read_table(spark, root, "listen_events"), MusicStar.from_folder(spark, root))


# DuckDB statement, used as a test oracle.
STATIONS_CLOSE_BY_SQL = """
WITH apart AS (
  SELECT a.station_id, b.station_id AS other_station_id, 2 * 6371000 * asin(sqrt(
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS metres
  FROM stations a JOIN stations b ON a.station_id < b.station_id
)
SELECT station_id, other_station_id, min(metres) AS metres FROM apart WHERE metres <= 100 GROUP BY 1, 2
"""
