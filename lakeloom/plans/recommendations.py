"""Songs to recommend to each listener, learned from what listeners with similar taste play.

Play counts before a cutoff are factorised as implicit feedback: every
listener and every song gets a short vector, and the product of two vectors says how
likely the listener is to play the song.  No table of all listeners times all
songs arises.  Each listener gets the unplayed songs with the largest products.

A product is at most that of the two vectors' lengths.  So listeners are first compared with the
songs that have the longest vectors, and after that only with songs long
enough to beat what they have found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.operators.keys import assign_dense_ids
from lakeloom.session import new_run_folder
from lakeloom.tables import read_table

SONGS_EACH = 10
# 2024-05-01 00:00 UTC.
CUTOFF_MS = 1_714_521_600_000
SONG = ["song", "artist"]
# Songs, and listeners in the first and the second search, that are compared in one group.
SONGS_A_PART = 1 << 16
FIRST_CROWD, SECOND_CROWD = 1 << 11, 1 << 15


def listener_plays(log: DataFrame) -> DataFrame:
    """Plays of known users with a song and its artist."""
    return log.where("page = 'NextSong' and userId <> '' and song is not null and artist is not null").select(
        F.col("userId").alias("user_id"), "ts", *SONG)


def _numbered(keys: DataFrame, name: str) -> DataFrame:
    """Dense numbers from 0 on, as the factorisation wants them."""
    part: Column = F.pmod(F.xxhash64(*keys.columns), F.lit(4096))
    dense = assign_dense_ids(keys, name, [part, *keys.columns], {"part": part}, start=0)
    return dense.withColumn(name, F.col(name).cast("int"))


def _vectors(rows: pa.Table) -> np.ndarray:
    return rows.column("features").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _search(songs_each: int):
    """The best unplayed songs of one part for each listener of one crowd, where they reach the listener's ``least`` score."""
    def best(listeners: pa.Table, songs: pa.Table) -> pa.Table:
        songs = songs.sort_by("item")
        items, vectors, found = songs.column("item").to_numpy(), _vectors(songs).T, []
        for start in range(0, len(listeners) if len(items) else 0, 256):
            some = listeners.slice(start, 256).combine_chunks()
            scores = _vectors(some) @ vectors
            heard = some.column("heard").combine_chunks()
            scores[np.repeat(np.arange(len(some)), heard.value_lengths().to_numpy()), np.searchsorted(items, heard.flatten().to_numpy())] = -np.inf
            least = some.column("least").to_numpy().astype(np.float32)
            # As many groups of songs as are wanted have a song at this score or above.
            groups = len(items) // 64
            if groups >= songs_each:
                tops = scores[:, :groups * 64].reshape(len(some), groups, 64).max(2)
                least = np.maximum(least, np.partition(tops, groups - songs_each, axis=1)[:, groups - songs_each])
            row, at = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            order = np.lexsort((at, -scores[row, at], row))
            row, at = row[order], at[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < songs_each
            row, at = row[kept], at[kept]
            found.append((some.column("user").to_numpy()[row], items[at], scores[row, at].astype(np.float64)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, (pa.int32(), pa.int32(), pa.float64()), strict=True)], ["user", "item", "score"])
    return best


def _best_unplayed(listeners: DataFrame, songs: DataFrame, played: DataFrame, songs_each: int, stored) -> DataFrame:
    """At least the ``songs_each`` best unplayed songs of every listener, with their scores."""
    def length() -> Column:
        return F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))

    songs = songs.select(F.col("id").alias("item"), "features", length().alias("length"))
    shorter = F.floor(-64 * F.log2(F.greatest("length", F.lit(1e-30))))
    songs = stored(assign_dense_ids(songs, "place", [F.desc("length"), "item"], {"shorter": shorter}, start=0)
                   .withColumn("part", F.floor(F.col("place") / SONGS_A_PART)), "song_vectors")
    parts = stored(songs.groupBy("part").agg(F.max("length").alias("longest")), "parts")
    heard = stored(played.join(songs.select("item", "part"), "item").groupBy("user", "part").agg(F.collect_list("item").alias("heard")), "heard")
    listeners = listeners.select(F.col("id").alias("user"), "features", length().alias("reach"))
    crowds, tasks = listeners.count(), int(played.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def search(who: DataFrame, which: DataFrame, crowd_size: int) -> DataFrame:
        n = -(-crowds // crowd_size)
        group = ["part", "crowd"]
        left = (who.join(heard, ["user", "part"], "left").withColumn("crowd", F.pmod(F.xxhash64("user"), F.lit(n)))
                .select("user", "features", "least", F.coalesce("heard", F.array().cast("array<int>")).alias("heard"), *group))
        right = which.select("item", "features", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("crowd"))
        left, right = (side.repartition(tasks, *group).groupBy(*group) for side in (left, right))
        return left.cogroup(right).applyInArrow(_search(songs_each), "user int, item int, score double")

    first = stored(search(listeners.withColumns({"part": F.lit(0).cast("long"), "least": F.lit(float("-inf"))}), songs.where("part = 0"), FIRST_CROWD), "first")
    least = first.groupBy("user").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") >= songs_each)
    # A little more than the bound, as the products are rounded.
    open_ = (listeners.join(least.drop("n"), "user", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
             .crossJoin(F.broadcast(parts.where("part > 0"))).where(F.col("reach") * F.col("longest") * 1.0001 >= F.col("least")))
    return first.unionByName(search(open_, songs.where("part > 0"), SECOND_CROWD))


def song_recommendations(log: DataFrame, cutoff_ms: int = CUTOFF_MS, songs_each: int = SONGS_EACH, rank: int = 8) -> DataFrame:
    """Ranks 1 to ``songs_each`` for every listener with a play before the cutoff: unplayed songs, best first.

    A listener who has played nearly everything gets what is left.  Up to two billion
    listeners and as many songs can be numbered.
    """
    spark = log.sparkSession
    folder = new_run_folder(spark, "recommendations")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = stored(listener_plays(log).where(F.col("ts") < cutoff_ms).groupBy("user_id", *SONG).agg(F.count("*").alias("plays")), "counts")
    users = stored(_numbered(counts.select("user_id").distinct(), "user"), "users")
    songs = stored(_numbered(counts.select(*SONG).distinct(), "item"), "songs")
    played = stored(counts.join(users, "user_id").join(songs, SONG).select("user", "item", F.log1p("plays").alias("weight")), "played")
    if played.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, song string, artist string, score double")

    model = ALS(rank=rank, maxIter=10, regParam=0.1, alpha=5.0, implicitPrefs=True, seed=7,
                userCol="user", itemCol="item", ratingCol="weight").fit(played)
    found = _best_unplayed(model.userFactors, model.itemFactors, played, songs_each, stored)
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= songs_each)
    return top.join(users, "user").join(songs, "item").select("user_id", "rank", *SONG, "score")


def listeners_served(log: DataFrame, recommended: DataFrame, cutoff_ms: int = CUTOFF_MS) -> int:
    """How many listeners play a song recommended to them from the cutoff on."""
    later = listener_plays(log).where(F.col("ts") >= cutoff_ms).select("user_id", *SONG)
    return recommended.join(later, ["user_id", *SONG], "left_semi").select("user_id").distinct().count()


# Entry point: (spark, data folder) -> DataFrame.

def song_recommendations_query(spark: SparkSession, root: str) -> DataFrame:
    return song_recommendations(read_table(spark, root, "listen_events"))
