"""Listening sessions reported while the activity log still arrives.

Log files arrive in the order of their dates, and a play comes in a file dated
at most ``LATE_DAYS`` after it.  So the date of the newest file tells which
plays can still come, and a wrong play time far ahead closes nothing.  A
session ends for good once even the earliest of those plays would be too far
from its last one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.plans.listening_habits import listening_sessions_by_gap
from lakeloom.plans.music import PLAY_PAGE, plays
from lakeloom.streaming.ingest import _batch_path, _run, file_day, read_batches, read_stream

LATE_DAYS = 3
DAY_MS = 86_400_000
SESSION = ["user_id", "first_ts", "last_ts", "plays"]


def _sessions(held: DataFrame, gap_minutes: int) -> DataFrame:
    return listening_sessions_by_gap(held.withColumn("page", F.lit(PLAY_PAGE)), gap_minutes).select(*SESSION)


def _newest(progress: DataFrame | None) -> tuple[int | None, int]:
    """The last finished batch and the earliest time of plays that could still come after it."""
    batch, since = (None, None) if progress is None else progress.agg(F.max("batch"), F.max("since")).first()
    return batch, -(1 << 62) if since is None else since


def live_listening_sessions(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str, gap_minutes: int = 30,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None, fmt: str = "parquet"):
    """Write each session once to ``<sink>/final``, in the batch after which it can't change any more.

    The distinct plays of all other sessions go to ``<sink>/open``, of which only the
    newest batch is ever read.  ``<sink>/progress`` is written last, so a batch that
    was cut short is done again from the state before it.  Plays that come later
    than promised are left out.
    """
    finals, waiting, progress = (os.path.join(sink, name) for name in ("final", "open", "progress"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = read_batches(spark, progress, fmt)
        last, since = _newest(None if done is None else done.where(F.col("batch") < batch_id))
        held = plays(batch).where((F.col("userId") != "") & (F.col("ts") >= since)).select("userId", "ts", "sessionId", "itemInSession")
        if last is not None:
            held = held.unionByName(spark.read.format(fmt).load(_batch_path(waiting, last)))
        newest = batch.agg(F.max(F.unix_date(file_day()))).first()[0]
        since = since if newest is None else max(since, (newest - LATE_DAYS) * DAY_MS)

        _sessions(held, gap_minutes).where(F.col("last_ts") + gap_minutes * 60_000 < since).write.mode("overwrite").format(fmt).save(
            _batch_path(finals, batch_id))
        # A listener's finished sessions all come before the open ones.
        ended = spark.read.format(fmt).load(_batch_path(finals, batch_id)).groupBy(F.col("user_id").alias("userId")).agg(F.max("last_ts").alias("ended"))
        (held.distinct().join(ended, "userId", "left").where("ended is null or ts > ended").drop("ended")
         .write.mode("overwrite").format(fmt).save(_batch_path(waiting, batch_id)))
        spark.range(1).select(F.lit(since).cast("long").alias("since")).write.mode("overwrite").format(fmt).save(_batch_path(progress, batch_id))

    return _run(read_stream(spark, source, schema, fmt, max_files_per_trigger), handle, checkpoint, trigger)


def finished_sessions(spark: SparkSession, sink: str, fmt: str = "parquet") -> DataFrame:
    """Sessions that can't change any more."""
    return read_batches(spark, os.path.join(sink, "final"), fmt).select(*SESSION)


def all_sessions(spark: SparkSession, sink: str, gap_minutes: int = 30, fmt: str = "parquet") -> DataFrame:
    """Every session once the stream has ended: the finished ones, and the open ones as they are."""
    last, _ = _newest(read_batches(spark, os.path.join(sink, "progress"), fmt))
    held = spark.read.format(fmt).load(_batch_path(os.path.join(sink, "open"), last))
    return finished_sessions(spark, sink, fmt).unionByName(_sessions(held, gap_minutes))
