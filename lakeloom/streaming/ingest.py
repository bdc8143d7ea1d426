"""Structured Streaming jobs over arriving log and trip files.

Every job reads new files of a folder with a declared schema and writes each
micro-batch's output to its own folder ``<sink>/batch=<id>`` with overwrite,
inside ``foreachBatch``.  Spark records each batch's input files in the
checkpoint before running it and replays an unfinished batch with the same
id and the same files, so a replay overwrites its own partial output: every
event lands exactly once, and a stopped job resumes where it left off.

The maintained tables are merge-on-read: a key's current row is the winner
over all batch folders under the job's own ordering rule (first-seen name,
latest level, latest file).  Because the rule orders by the data (file name,
timestamps), not by arrival, the result does not depend on how files were
split into batches, on restarts, or on files being offered twice.

Jobs run with ``trigger(availableNow=True)`` by default (process what has
arrived, then stop); pass ``trigger={"processingTime": "1 minute"}`` to keep
one running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeloom.functions import epoch_ms_to_timestamp
from lakeloom.operators.merge import last_per_key
from lakeloom.plans.events import event_extract, with_reject_reason
from lakeloom.plans.music import (first_play_order, last_play_order, match_songplays, number_songplays, plays,
                                  song_catalogue, user_plays)

LATE_HOURS = 4 * 24    # rows arrive up to 3 days after their time; one day of slack


def file_day():
    """The date in the name of a row's source file, NULL without one."""
    return F.expr(r"try_cast(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) as date)")


def _batch_path(sink: str, batch_id: int) -> str:
    return os.path.join(sink, f"batch={batch_id}")


def read_stream(spark: SparkSession, source: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def _run(stream: DataFrame, handler, checkpoint: str, trigger: dict | None, output_mode: str = "append"):
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})))
    query = writer.start()
    if not trigger or trigger.get("availableNow"):
        query.awaitTermination()
    return query


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _latest_snapshot(spark: SparkSession, sink: str) -> int | None:
    """Batch id of the newest complete compaction snapshot of ``sink``, if any.

    A snapshot counts only once Spark's commit marker ``_SUCCESS`` is in its
    folder, so a compaction cut short is ignored.
    """
    root, fs = _fs_path(spark, sink.rstrip("/") + "_snapshots")
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            n = int(name[len("upto="):])
            best = n if best is None or n > best else best
    return best


def read_batches(spark: SparkSession, sink: str, fmt: str = "parquet") -> DataFrame | None:
    """The rows a sink's current table is merged from, with a ``batch`` column:
    the newest compaction snapshot (as batch N) plus every batch after N.
    None before the first batch."""
    path, fs = _fs_path(spark, sink)
    if not fs.exists(path):
        return None
    batches = spark.read.format(fmt).load(sink)
    upto = _latest_snapshot(spark, sink)
    if upto is None:
        return batches
    snapshot = spark.read.format(fmt).load(f"{sink.rstrip('/')}_snapshots/upto={upto}")
    return snapshot.withColumn("batch", F.lit(upto)).unionByName(batches.where(F.col("batch") > upto))


def compact(spark: SparkSession, sink: str, reduce, fmt: str = "parquet") -> int | None:
    """Write the merged state of ``sink`` as a snapshot, so later reads merge
    one snapshot plus the newer batches instead of every batch ever written.

    ``reduce`` turns merge rows into merge rows (the job's rule without its
    final renaming), so a snapshot has the shape of a batch.  Returns the
    batch id the snapshot covers.
    """
    parts = read_batches(spark, sink, fmt)
    if parts is None:
        return None
    upto = parts.agg(F.max("batch")).first()[0]
    reduce(parts).drop("batch").write.mode("overwrite").format(fmt).save(
        f"{sink.rstrip('/')}_snapshots/upto={upto}")
    return int(upto)


# Songplays: each event once, appended with serial ids.

def songplays_stream_ingest(spark: SparkSession, source: str, schema: StructType, songs: DataFrame,
                            artists: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                            fmt: str = "parquet"):
    """Append the plays of arriving log files to the songplays table, each event once.

    An event's identity is all its columns but ``source_file``.  Plays are kept
    as they arrived beside the table, by day, with a hash of their identity; a
    batch is compared with the stored plays of its own days.  So a repeat is
    recognised and a late play is stored, however late either comes.  Ids
    continue above the largest id of the batches before this one.
    """
    identity = [c for c in schema.fieldNames() if c != "source_file"]
    # The catalogue is static: written once beside the sink and read by every
    # micro-batch instead of being rebuilt from the song records each time.
    catalogue_path = sink.rstrip("/") + "_catalogue"
    song_catalogue(songs, artists).write.mode("overwrite").format(fmt).save(catalogue_path)
    catalogue = spark.read.format(fmt).load(catalogue_path)
    arrivals, id_summary = sink.rstrip("/") + "_arrivals", sink.rstrip("/") + "_max_ids"
    arrived = StructType([*schema.fields, StructField("identity", StringType()), StructField("event_day", LongType()),
                          StructField("batch", LongType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Shuffled as bytes, half as long as the stored text.  Equal events have one day, so
        # dealing them out by both columns serves the comparison with stored plays too.
        marked = plays(batch).withColumns({
            "identity": F.unhex(F.sha2(F.to_json(F.struct(*identity), {"ignoreNullFields": "false"}), 256)),
            "event_day": F.coalesce(F.floor(F.col("ts") / F.lit(86_400_000)), F.lit(-1)),
        })
        new = marked.dropDuplicates(["event_day", "identity"])
        path, fs = _fs_path(spark, arrivals)
        if fs.exists(path):
            days = [row.event_day for row in marked.select("event_day").distinct().collect()]
            stored = spark.read.schema(arrived).format(fmt).load(arrivals).where(
                (F.col("batch") < batch_id) & F.col("event_day").isin(days)).select("event_day", F.unhex("identity").alias("identity"))
            new = new.join(stored, ["event_day", "identity"], "left_anti")
        (new.hint("rebalance", "event_day").withColumn("identity", F.lower(F.hex("identity")))
         .write.mode("overwrite").format(fmt).partitionBy("event_day").save(_batch_path(arrivals, batch_id)))
        new = spark.read.schema(arrived).format(fmt).load(_batch_path(arrivals, batch_id))

        # The largest id of earlier batches comes from a one-row-per-batch
        # summary, so a micro-batch never rescans the table it appends to.
        summary = read_batches(spark, id_summary, fmt)
        base = 0
        if summary is not None:
            base = summary.where(F.col("batch") < batch_id).agg(F.max("max_id")).first()[0] or 0
        rows = number_songplays(match_songplays(new, catalogue), start=int(base) + 1)
        rows.write.mode("overwrite").format(fmt).save(_batch_path(sink, batch_id))
        written = spark.read.format(fmt).load(_batch_path(sink, batch_id))
        (written.agg(F.coalesce(F.max("songplay_id"), F.lit(int(base))).alias("max_id"))
         .write.mode("overwrite").format(fmt).save(_batch_path(id_summary, batch_id)))

    return _run(read_stream(spark, source, schema, fmt), handle, checkpoint, trigger)


def stored_songplays(spark: SparkSession, sink: str, fmt: str = "parquet") -> DataFrame:
    return read_batches(spark, sink, fmt).drop("batch")


# Users: first-seen name and gender, latest level.

def users_stream_upsert(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                        trigger: dict | None = None, fmt: str = "parquet"):
    """Upsert each micro-batch's users: per user the batch's first and last play
    (in arrival order) are stored; reading takes the first and last over all
    batches, which is the users dimension of all files."""
    events = read_stream(spark, source, schema, fmt)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        names = F.struct("firstName", "lastName", "gender")
        partial = user_plays(batch).groupBy("user_id").agg(
            F.min(F.struct(first_play_order().alias("order"), names.alias("names"))).alias("first"),
            F.max(F.struct(last_play_order().alias("order"), F.col("level").alias("level"))).alias("last"))
        partial.write.mode("overwrite").format(fmt).save(_batch_path(sink, batch_id))

    return _run(events, handle, checkpoint, trigger)


def reduce_users(parts: DataFrame) -> DataFrame:
    """Merge rule of the users table: first-seen and last-seen per user."""
    return parts.groupBy("user_id").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                        F.max("batch").alias("batch"))


def stored_users(spark: SparkSession, sink: str, fmt: str = "parquet") -> DataFrame:
    """The current users table: first-seen name and gender, last-seen level."""
    current = reduce_users(read_batches(spark, sink, fmt))
    return current.select("user_id", F.col("first.names.firstName").alias("first_name"),
                          F.col("first.names.lastName").alias("last_name"),
                          F.col("first.names.gender").alias("gender"), F.col("last.level").alias("level"))


# Session items: last write per key, rejects quarantined.

SESSION_ITEM_ORDER = ["source_file", "artist", "song", "length"]


def session_item_stream_upsert(spark: SparkSession, source: str, schema: StructType, sink: str,
                               rejects_sink: str, checkpoint: str, trigger: dict | None = None,
                               fmt: str = "parquet"):
    """Keep the session-item lookup current from arriving CSV event rows.

    Unparsable rows go to ``rejects_sink``; each batch stores its latest row
    per key, and reading keeps the latest over all batches.
    """
    raw = read_stream(spark, source, schema, fmt)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        flagged = with_reject_reason(batch)
        (flagged.where(F.col("reject_reason").isNotNull())
         .select("source_file", F.col("reject_reason").alias("reason"), F.col("reject_value").alias("raw_value"))
         .write.mode("overwrite").format(fmt).save(_batch_path(rejects_sink, batch_id)))
        latest = last_per_key(event_extract(batch), ["sessionId", "itemInSession"], SESSION_ITEM_ORDER,
                              ["source_file", "artist", "song", "length"])
        latest.write.mode("overwrite").format(fmt).save(_batch_path(sink, batch_id))
        batch.unpersist()

    return _run(raw, handle, checkpoint, trigger)


def reduce_session_items(parts: DataFrame) -> DataFrame:
    """Merge rule of the session-item table: the latest row per key."""
    return last_per_key(parts, ["sessionId", "itemInSession"], SESSION_ITEM_ORDER,
                        ["source_file", "artist", "song", "length", "batch"])


def stored_session_items(spark: SparkSession, sink: str, fmt: str = "parquet") -> DataFrame:
    current = reduce_session_items(read_batches(spark, sink, fmt))
    return current.select("sessionId", "itemInSession", "artist", "song", "length")


# Hourly counts with late data.

def _hourly_counts(hourly: DataFrame) -> DataFrame:
    """Plays and listeners per hour from the stored rows of :func:`plays_per_hour_stream`."""
    return hourly.groupBy("hour").agg(
        F.count_distinct(F.struct("sessionId", "itemInSession")).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != F.lit(""), F.col("userId"))).alias("listeners")).select(
        epoch_ms_to_timestamp(F.col("hour") * F.lit(3_600_000)).alias("window_start"), "plays", "listeners")


def _open_from(progress: DataFrame | None) -> int:
    """First hour that can still change after the batches of ``progress``."""
    first = None if progress is None else progress.agg(F.max("open_from")).first()[0]
    return -(1 << 62) if first is None else first


def plays_per_hour_stream(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                          trigger: dict | None = None, fmt: str = "parquet"):
    """Plays and listeners per event-time hour, counting rows up to 3 days late.

    Each batch stores its distinct plays by hour.  An hour is closed once a play
    ``LATE_HOURS`` newer was seen in an earlier batch or this one; its counts
    are then written, once, to ``<sink>_final``.  A play timed later than the date
    of its file counts as one of that day there, so a wrong time closes nothing.  Plays of hours closed by
    earlier batches come too late: they are left out and their number is kept
    in ``<sink>_progress``.
    """
    finals, progress = sink.rstrip("/") + "_final", sink.rstrip("/") + "_progress"

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = read_batches(spark, progress, fmt)
        start = _open_from(None if done is None else done.where(F.col("batch") < batch_id))
        hourly = plays(batch).select(F.floor(F.col("ts") / F.lit(3_600_000)).alias("hour"), "sessionId",
                                     "itemInSession", "userId").distinct()
        hourly.where(F.col("hour") >= start).write.mode("overwrite").format(fmt).save(_batch_path(sink, batch_id))
        late = hourly.where(F.col("hour") < start).count()
        seen = F.floor(F.col("ts") / F.lit(3_600_000))
        if "source_file" in batch.columns:
            seen = F.least(seen, F.unix_date(file_day()).cast("long") * 24 + 23)  # ignores a NULL date
        newest = plays(batch).agg(F.max(seen)).first()[0]
        end = start if newest is None else max(start, newest - LATE_HOURS)
        closing = read_batches(spark, sink, fmt).where(
            (F.col("batch") <= batch_id) & (F.col("hour") >= start) & (F.col("hour") < end))
        _hourly_counts(closing).write.mode("overwrite").format(fmt).save(_batch_path(finals, batch_id))
        spark.range(1).select(F.lit(end).cast("long").alias("open_from"), F.lit(late).cast("long").alias("too_late")
                              ).write.mode("overwrite").format(fmt).save(_batch_path(progress, batch_id))

    return _run(read_stream(spark, source, schema, fmt), handle, checkpoint, trigger)


def reduce_hourly_plays(parts: DataFrame) -> DataFrame:
    """Merge rule of the stored plays: each distinct row once."""
    return parts.select("hour", "sessionId", "itemInSession", "userId").distinct()


def final_hourly_plays(spark: SparkSession, sink: str, fmt: str = "parquet") -> DataFrame:
    """Hours whose counts can no longer change, each written once."""
    return read_batches(spark, sink.rstrip("/") + "_final", fmt).drop("batch")


def stored_hourly_plays(spark: SparkSession, sink: str, fmt: str = "parquet") -> DataFrame:
    """Every hour: final counts, and the counts so far of the hours still open."""
    start = _open_from(read_batches(spark, sink.rstrip("/") + "_progress", fmt))
    still_open = read_batches(spark, sink, fmt).where(F.col("hour") >= start)
    return final_hourly_plays(spark, sink, fmt).unionByName(_hourly_counts(still_open))


def too_late_plays(spark: SparkSession, sink: str, fmt: str = "parquet") -> int:
    """Number of plays left out because their hour was closed already."""
    return read_batches(spark, sink.rstrip("/") + "_progress", fmt).agg(F.sum("too_late")).first()[0]


def station_starts_stream(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                          trigger: dict | None = None, fmt: str = "parquet"):
    """Store who started which trip at each station and day, to be counted when read.

    Batches hold distinct rows rather than counts, so a trip may arrive however
    late and however often without being lost or counted twice.
    """
    trips = read_stream(spark, source, schema, fmt).select(
        "start_station_id", F.to_date("start_at").alias("day"), "trip_id", "rider_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").format(fmt).save(_batch_path(sink, batch_id))

    return _run(trips, handle, checkpoint, trigger)


def reduce_station_starts(parts: DataFrame) -> DataFrame:
    """Merge rule of the stored starts: each distinct row once."""
    return parts.select("start_station_id", "day", "trip_id", "rider_id").distinct()


def stored_station_starts(spark: SparkSession, sink: str, fmt: str = "parquet") -> DataFrame:
    """Daily trips started and distinct riders per start station."""
    return (reduce_station_starts(read_batches(spark, sink, fmt)).groupBy("start_station_id", "day")
            .agg(F.countDistinct("trip_id").alias("starts"), F.countDistinct("rider_id").alias("riders")))
