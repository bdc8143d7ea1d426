"""Listening sessions rebuilt from gaps between plays, and weekly retention of listeners.

A play is a ``NextSong`` row of a known user, once per (userId, ts,
sessionId, itemInSession).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions import epoch_ms_to_date
from lakeloom.plans.music import plays
from lakeloom.tables import read_table


def _known_plays(log: DataFrame) -> DataFrame:
    return plays(log).where(F.col("userId") != F.lit(""))


def listening_sessions_by_gap(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of plays no more than ``gap_minutes`` apart, beside the app's own session ids.

    Time is cut into slots as long as the gap: no session can end between two
    plays of one slot, so only each slot's first and last play are put in
    order.  A user has at most 48 slots of 30 minutes a day, however many
    people share the account.
    """
    gap = gap_minutes * 60_000
    distinct = _known_plays(log).select(
        F.col("userId").alias("user_id"), "ts", "sessionId", "itemInSession").distinct()
    parts = distinct.groupBy("user_id", F.floor(F.col("ts") / F.lit(gap)).alias("slot"), "sessionId").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("plays"))

    in_order = Window.partitionBy("user_id").orderBy("slot")
    slots = parts.groupBy("user_id", "slot").agg(F.min("first_ts").alias("from_ts"), F.max("last_ts").alias("to_ts"))
    before = F.lag("to_ts").over(in_order)
    opens = F.when(before.isNull() | (F.col("from_ts") - before > gap), F.col("from_ts"))
    slots = slots.withColumn("opens", opens).select("user_id", "slot", F.max("opens").over(in_order).alias("session"))

    shares = parts.join(slots, ["user_id", "slot"]).groupBy("user_id", "session", "sessionId").agg(
        F.max("last_ts").alias("last_ts"), F.sum("plays").alias("plays"))
    # An app session is whole in a rebuilt one if it has no plays in any other.
    shares = shares.withColumn("whole", F.count(F.lit(1)).over(Window.partitionBy("user_id", "sessionId")) == 1)
    return shares.groupBy("user_id", F.col("session").alias("first_ts")).agg(
        F.max("last_ts").alias("last_ts"), F.sum("plays").alias("plays"), F.count("sessionId").alias("app_sessions"),
        ((F.count("sessionId") == 1) & F.every("whole")).alias("same_as_app"))


def listener_retention(log: DataFrame) -> DataFrame:
    """Listeners by the week they started in and the weeks since, weeks starting on Monday (UTC)."""
    weeks = _known_plays(log).select("userId", F.trunc(epoch_ms_to_date("ts"), "week").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("userId"))
    started = weeks.withColumn("first_week", first)
    return started.groupBy("first_week", (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("listeners"))


# Entry points: (spark, data folder) -> DataFrame.

def listening_sessions_by_gap_query(spark: SparkSession, root: str) -> DataFrame:
    return listening_sessions_by_gap(read_table(spark, root, "listen_events"))


def listener_retention_query(spark: SparkSession, root: str) -> DataFrame:
    return listener_retention(read_table(spark, root, "listen_events"))


# DuckDB statements, used as test oracles.
LISTENING_SESSIONS_BY_GAP_SQL = """
WITH p AS (
  SELECT DISTINCT userId, ts, sessionId, itemInSession FROM listen_events WHERE page = 'NextSong' AND userId <> ''
), flagged AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800000, true) AS opens FROM p
), numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS n FROM flagged
), app AS (SELECT userId, sessionId, count(*) AS plays FROM p GROUP BY ALL)
SELECT n.userId AS user_id, min(n.ts) AS first_ts, max(n.ts) AS last_ts, CAST(count(*) AS BIGINT) AS plays,
  CAST(count(DISTINCT n.sessionId) AS BIGINT) AS app_sessions,
  count(DISTINCT n.sessionId) = 1 AND count(*) = max(app.plays) AS same_as_app
FROM numbered n JOIN app ON app.userId = n.userId AND app.sessionId = n.sessionId GROUP BY n.userId, n.n
"""

LISTENER_RETENTION_SQL = """
WITH w AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
  FROM listen_events WHERE page = 'NextSong' AND userId <> ''
), f AS (SELECT userId, min(week) AS first_week FROM w GROUP BY userId)
SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, CAST(count(*) AS BIGINT) AS listeners
FROM w JOIN f USING (userId) GROUP BY 1, 2
"""
