"""Listening analytics over the activity log (``listen_events``).

A play is a row with ``page = 'NextSong'``; its identity is (sessionId,
itemInSession), so an event delivered twice counts once.  Distinct counts
are planned by Spark as an expand plus two aggregation levels, each
partially aggregated before the shuffle, so a hot user or song never
gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions import epoch_ms_hour, epoch_ms_to_date
from lakeloom.operators.changes import value_changes
from lakeloom.operators.topk import top_k_per_group
from lakeloom.plans.music import plays
from lakeloom.tables import read_table


def _play_identity():
    return F.struct("sessionId", "itemInSession")


def _known_user():
    return F.when(F.col("userId") != F.lit(""), F.col("userId"))


def plays_by_hour_and_level(log: DataFrame) -> DataFrame:
    """Plays and distinct listeners per UTC hour of day and subscription level."""
    p = plays(log)
    return p.groupBy(epoch_ms_hour("ts").alias("hour_of_day"), "level").agg(
        F.count_distinct(_play_identity()).alias("plays"),
        F.count_distinct(_known_user()).alias("listeners"))


def most_played_songs(log: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` (song, artist) of each UTC month by distinct plays."""
    p = plays(log).withColumn("month", F.trunc(epoch_ms_to_date("ts"), "month"))
    counts = p.groupBy("month", "song", "artist").agg(
        F.count_distinct(_play_identity()).alias("plays"),
        F.count_distinct(_known_user()).alias("listeners"))
    order = [F.desc("plays"), F.asc_nulls_last("song"), F.asc_nulls_last("artist")]
    ranked = top_k_per_group(counts, ["month"], ["song", "artist"], order, k)
    return ranked.select("month", "rank", "song", "artist", "plays", "listeners")


def level_change_events(log: DataFrame) -> DataFrame:
    """Each switch of a user between levels, seen between consecutive plays."""
    p = plays(log).where(F.col("userId") != F.lit("")).select(
        "userId", "ts", "sessionId", "itemInSession", "level")
    # Minute chunks: even a shared account holding a tenth of all plays has
    # only its plays of one minute in a window partition.
    changes = value_changes(p, "userId", ["ts", "sessionId", "itemInSession"], "level",
                            F.floor(F.col("ts") / F.lit(60_000)), distinct=True)
    return changes.select(F.col("userId").alias("user_id"), F.col("ts").alias("change_ts"),
                          F.col("from_value").alias("from_level"), F.col("to_value").alias("to_level"))


def session_summary(log: DataFrame) -> DataFrame:
    """One line per session: user, first and last time, events, plays, songs, seconds."""
    events = log.groupBy("sessionId", "itemInSession").agg(
        F.max(F.struct("userId", "ts", "page", "song", "artist", "length")).alias("e"))
    e = events.select("sessionId", "itemInSession", "e.*")
    is_play = F.col("page") == F.lit("NextSong")
    return e.groupBy("sessionId").agg(
        F.max("userId").alias("user_id"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_play, F.lit(1))).alias("plays"),
        F.count_distinct(F.when(is_play, F.struct("song", "artist"))).alias("distinct_songs"),
        F.coalesce(F.sum(F.when(is_play, F.col("length"))), F.lit(0.0)).alias("listening_seconds"))


def daily_active_listeners(log: DataFrame) -> DataFrame:
    """Listeners, paying listeners and plays per UTC day of play."""
    p = plays(log).where(F.col("userId") != F.lit(""))
    return p.groupBy(epoch_ms_to_date("ts").alias("day")).agg(
        F.count_distinct("userId").alias("listeners"),
        F.count_distinct(F.when(F.col("level") == F.lit("paid"), F.col("userId"))).alias("paid_listeners"),
        F.count_distinct(_play_identity()).alias("plays"))


def late_log_rows(log: DataFrame) -> DataFrame:
    """Rows filed under a later day than their own UTC date, per file."""
    file_date = F.to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    rows = log.select("source_file", file_date.alias("file_date"), epoch_ms_to_date("ts").alias("row_date"))
    late = rows.where(F.col("row_date") < F.col("file_date"))
    return late.groupBy("source_file", "file_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.min("row_date").alias("min_row_date"),
        F.max(F.datediff("file_date", "row_date")).cast("int").alias("max_days_late"))


# Entry points: (spark, data folder) -> DataFrame.

def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listen_events")


def plays_by_hour_and_level_query(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_hour_and_level(_log(spark, root))


def most_played_songs_query(spark: SparkSession, root: str) -> DataFrame:
    return most_played_songs(_log(spark, root))


def level_change_events_query(spark: SparkSession, root: str) -> DataFrame:
    return level_change_events(_log(spark, root))


def session_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return session_summary(_log(spark, root))


def daily_active_listeners_query(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_listeners(_log(spark, root))


def late_log_rows_query(spark: SparkSession, root: str) -> DataFrame:
    return late_log_rows(_log(spark, root))


# DuckDB statements, used as test oracles.
PLAYS_BY_HOUR_AND_LEVEL_SQL = """
SELECT CAST((ts // 3600000) % 24 AS INTEGER) AS hour_of_day, level,
  CAST(count(DISTINCT (sessionId, itemInSession)) AS BIGINT) AS plays,
  CAST(count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS BIGINT) AS listeners
FROM listen_events WHERE page = 'NextSong' GROUP BY 1, 2
"""

MOST_PLAYED_SONGS_SQL = """
WITH counts AS (
  SELECT CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS month, song, artist,
    CAST(count(DISTINCT (sessionId, itemInSession)) AS BIGINT) AS plays,
    CAST(count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS BIGINT) AS listeners
  FROM listen_events WHERE page = 'NextSong' GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY plays DESC, song NULLS LAST, artist NULLS LAST)
    AS INTEGER) AS rank FROM counts
)
SELECT month, rank, song, artist, plays, listeners FROM ranked WHERE rank <= 10
"""

LEVEL_CHANGE_EVENTS_SQL = """
WITH p AS (
  SELECT DISTINCT userId, ts, sessionId, itemInSession, level FROM listen_events
  WHERE page = 'NextSong' AND userId <> ''
), w AS (
  SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS prev FROM p
)
SELECT userId AS user_id, ts AS change_ts, prev AS from_level, level AS to_level FROM w
WHERE prev IS NOT NULL AND prev <> level
"""

SESSION_SUMMARY_SQL = """
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY userId DESC NULLS LAST,
      ts DESC NULLS LAST, page DESC NULLS LAST, song DESC NULLS LAST, artist DESC NULLS LAST,
      length DESC NULLS LAST) AS rn
    FROM listen_events) WHERE rn = 1
)
SELECT sessionId, max(userId) AS user_id, min(ts) AS first_ts, max(ts) AS last_ts,
  CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays,
  CAST(count(DISTINCT CASE WHEN page = 'NextSong' THEN {'song': song, 'artist': artist} END) AS BIGINT)
    AS distinct_songs,
  coalesce(sum(CASE WHEN page = 'NextSong' THEN length END), 0.0) AS listening_seconds
FROM f GROUP BY sessionId
"""

DAILY_ACTIVE_LISTENERS_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS day, CAST(count(DISTINCT userId) AS BIGINT) AS listeners,
  CAST(count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS BIGINT) AS paid_listeners,
  CAST(count(DISTINCT (sessionId, itemInSession)) AS BIGINT) AS plays
FROM listen_events WHERE page = 'NextSong' AND userId <> '' GROUP BY 1
"""

LATE_LOG_ROWS_SQL = """
WITH r AS (
  SELECT source_file, CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date,
    CAST(epoch_ms(ts) AS DATE) AS row_date FROM listen_events
)
SELECT source_file, file_date, CAST(count(*) AS BIGINT) AS late_rows, min(row_date) AS min_row_date,
  CAST(max(date_diff('day', row_date, file_date)) AS INTEGER) AS max_days_late
FROM r WHERE row_date < file_date GROUP BY 1, 2
"""
