"""Whole music jobs: the one-shot star load and the resumable incremental load.

Both write the five star tables (songs, artists, users, time, songplays).
Songs and artists are written before the log is processed, so every play is
matched against the complete, stored catalogue.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.merge import insert_ignore
from lakeloom.plans.music import (SONGPLAYS_FACT_SQL, artists_dimension, integrity_report, merge_user_plays,
                                  number_songplays, play_time_dimension, songplays_rows, songs_dimension,
                                  users_dimension)
from lakeloom.sources.writers import new_version_folder, publish_version, write_version
from lakeloom.tables import read_table


def _with(schema, field):
    from pyspark.sql.types import StructType

    return StructType(list(schema.fields) + [field])


class StoredStar:
    """The five music tables as stored, with the attribute names of the builders."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.songs, self.artists = tables["songs"], tables["artists"]
        self.users, self.time, self.songplays = tables["users"], tables["time"], tables["songplays"]


def music_star_load(spark: SparkSession, song_files: DataFrame, log: DataFrame,
                    database: str = "music", fmt: str = "parquet") -> DataFrame:
    """Reset the schema, load songs and artists, then users, time and songplays.

    Both inputs are bound to their declared schemas first (ANSI casts, so a
    value of the wrong type fails the load).  The tables of an earlier load are
    replaced only after everything is written.

    Integrity counts of the written tables go to ``<database>.integrity_report``;
    a violation is reported, not fatal.  Returns the written songplays table.
    """
    from pyspark.sql.types import StringType, StructField

    from lakeloom.schemas import LOG_EVENT, SONG_RECORD, conform

    source = StructField("source_file", StringType(), True)
    song_files = conform(song_files, _with(SONG_RECORD, source))
    log = conform(log, _with(LOG_EVENT, source))
    version = new_version_folder(spark, database)
    stored = write_version(spark, {"songs": songs_dimension(song_files), "artists": artists_dimension(song_files)},
                           version, fmt)
    # Numbering counts the plays and then reads them again, so the matched plays are written first.
    stored |= write_version(spark, {"users": users_dimension(log), "time": play_time_dimension(log),
                                    "_plays": songplays_rows(log, stored["songs"], stored["artists"])}, version, fmt)
    stored |= write_version(spark, {"songplays": number_songplays(stored["_plays"])}, version, fmt)
    write_version(spark, {"integrity_report": integrity_report(StoredStar(stored))}, version, fmt)
    publish_version(spark, database, version, ["songs", "artists", "users", "time", "songplays", "integrity_report"], fmt)
    return spark.table(f"{database}.songplays")


class MusicIncrementalLoader:
    """Load log files into a stored music star in batches, resumable at any point.

    State lives in ``root``:

    * ``catalogue/version=N`` - songs and artists; ``catalogue_versions`` names the complete ones;
    * ``songplays/batch=N``, ``time/batch=N`` - plays and new play times appended by batch N;
    * ``users/batch=N``       - the full users table as of batch N;
    * ``loaded_files``        - (source_file, batch, largest songplay id) of every committed file.

    A batch is committed when its file names are appended to
    ``loaded_files``; that append is the last write of the batch.  Files
    already recorded are skipped, so offering a file again changes nothing.
    A batch interrupted before its commit is redone under the same batch
    number, overwriting its partial output, so nothing is lost or doubled.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark, self.root, self.fmt = spark, root, fmt

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._path(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self._path(name))

    def _catalogue(self, name: str) -> DataFrame:
        version = self._read("catalogue_versions").agg(F.max("version")).first()[0]
        return self._read(f"catalogue/version={version}/{name}")

    def load_catalogue(self, song_files: DataFrame) -> None:
        """Store songs and artists (first record wins), merged into any stored catalogue.

        The merged catalogue is a new version, in use once its number is
        recorded; a load cut short leaves the earlier version in place.
        """
        songs, artists, version = songs_dimension(song_files), artists_dimension(song_files), 1
        if self._exists("catalogue_versions"):
            songs = insert_ignore(self._catalogue("songs"), songs, ["song_id"], ["song_id"])
            artists = insert_ignore(self._catalogue("artists"), artists, ["artist_id"], ["artist_id"])
            version += self._read("catalogue_versions").agg(F.max("version")).first()[0]
        for name, df in (("songs", songs), ("artists", artists)):
            df.write.mode("overwrite").format(self.fmt).save(self._path(f"catalogue/version={version}/{name}"))
        self.spark.range(1).select(F.lit(version).alias("version")).write.mode("append").format(self.fmt).save(
            self._path("catalogue_versions"))

    def committed(self) -> tuple[int, DataFrame | None]:
        """Last committed batch number and the loaded-files table."""
        if not self._exists("loaded_files"):
            return 0, None
        files = self._read("loaded_files")
        last = files.agg(F.max("batch")).first()[0]
        return int(last or 0), files

    def load_batch(self, batch_log: DataFrame) -> int:
        """Load the rows of files not loaded before; returns the batch number used."""
        last, files = self.committed()
        batch = last + 1
        new_rows = batch_log if files is None else batch_log.join(
            files.select("source_file"), "source_file", "left_anti")
        new_rows = new_rows.persist()
        base = files.agg(F.max("max_id")).first()[0] if last else 0
        plays = number_songplays(songplays_rows(new_rows, self._catalogue("songs"), self._catalogue("artists")),
                                 start=base + 1)
        plays.write.mode("overwrite").format(self.fmt).save(self._path(f"songplays/batch={batch}"))

        users, time = users_dimension(new_rows), play_time_dimension(new_rows)
        if last:
            users = merge_user_plays(self._read(f"users/batch={last}"), new_rows)
            stored_times = self._read("time").where(F.col("batch") <= last).select("start_time")
            time = time.join(stored_times, "start_time", "left_anti")
        users.write.mode("overwrite").format(self.fmt).save(self._path(f"users/batch={batch}"))
        time.write.mode("overwrite").format(self.fmt).save(self._path(f"time/batch={batch}"))

        max_id = self._read(f"songplays/batch={batch}").agg(F.max("songplay_id")).first()[0] or base
        loaded = new_rows.select("source_file").distinct().withColumns(
            {"batch": F.lit(batch), "max_id": F.lit(max_id).cast("long")})
        loaded.write.mode("append").format(self.fmt).save(self._path("loaded_files"))
        new_rows.unpersist()
        return batch

    def tables(self) -> dict[str, DataFrame]:
        """The committed star: songplays and times of committed batches, users as of the last one."""
        last, _ = self.committed()
        return {
            "songs": self._catalogue("songs"),
            "artists": self._catalogue("artists"),
            "users": self._read(f"users/batch={last}"),
            "time": self._read("time").where(F.col("batch") <= last).drop("batch"),
            "songplays": self._read("songplays").where(F.col("batch") <= last).drop("batch"),
        }


def music_pipeline(spark: SparkSession, data_root: str, database: str = "music", fmt: str = "parquet") -> DataFrame:
    """The music job over its original files: ``<data_root>/song_data`` (one JSON
    song record per file, any depth) and ``<data_root>/log_data`` (JSON-lines
    log files).  File paths relative to ``data_root`` become ``source_file``.
    """
    from lakeloom.schemas import LOG_EVENT, SONG_RECORD
    from lakeloom.sources.readers import read_json_tree

    songs = read_json_tree(spark, os.path.join(data_root, "song_data"), SONG_RECORD, relative_to=data_root)
    log = read_json_tree(spark, os.path.join(data_root, "log_data"), LOG_EVENT, relative_to=data_root)
    return music_star_load(spark, songs, log, database, fmt)


def music_star_load_query(spark: SparkSession, root: str) -> DataFrame:
    return music_star_load(spark, read_table(spark, root, "song_files"), read_table(spark, root, "listen_events"))


# DuckDB statement of the returned table (the songplays fact), used as a test oracle.
MUSIC_STAR_LOAD_SQL = SONGPLAYS_FACT_SQL
