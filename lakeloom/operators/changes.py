"""Changes of a value between consecutive events of an entity.

``lag() OVER (PARTITION BY entity ORDER BY t)`` puts an entity's whole
history in one task; a very active entity (a shared account holding a tenth
of all events) would then dominate the stage.  Here the history is cut
into time chunks: consecutive pairs inside a chunk are compared by a window
over (entity, chunk).  The same window pass also emits, per chunk, its
first event with the chunk's last value; pairs that straddle chunk
boundaries are compared by a per-entity window over those records and the
in-chunk changes only, which stays small for the busiest entity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_changes(df: DataFrame, entity: str, order_cols: Sequence[str], value: str, chunk: Column,
                  distinct: bool = False) -> DataFrame:
    """Rows (entity, <order_cols of the later event>, from_value, to_value), one
    per pair of consecutive events whose ``value`` differs.

    ``chunk`` must be non-decreasing in ``order_cols`` (for example the minute
    of a timestamp).  ``order_cols`` plus ``value`` must order the events
    totally.  With ``distinct`` repeated events are collapsed first, by an
    aggregation that combines copies on the map side before any shuffle, so
    even a huge group of copies of one event reaches the shuffle as one row.
    The distinct events are then shuffled by (entity, chunk) for the window
    inside each chunk and the chunk summary.
    """
    order = list(order_cols) + [value]
    staged = df.select(entity, *order_cols, value, chunk.alias("_chunk"))
    if distinct:
        staged = staged.distinct()
    staged = staged.repartition(entity, "_chunk")
    inside = Window.partitionBy(entity, "_chunk").orderBy(*order)
    whole_chunk = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    windowed = staged.select(
        entity, "_chunk", *order_cols, value,
        F.lag(value).over(inside).alias("_prev"),
        F.row_number().over(inside).alias("_rn"),
        F.last(value).over(whole_chunk).alias("_chunk_last"))
    # One pass emits two kinds of record: a change inside a chunk (kind 0),
    # and per chunk its first event with the chunk's last value (kind 1).
    record = F.struct(F.lit(0).alias("kind"), *[F.col(c).alias(c) for c in order_cols],
                      F.col("_prev").alias("from_value"), F.col(value).alias("to_value"),
                      F.lit(None).cast(staged.schema[value].dataType).alias("chunk_last"))
    first = F.struct(F.lit(1).alias("kind"), *[F.col(c).alias(c) for c in order_cols],
                     F.lit(None).cast(staged.schema[value].dataType).alias("from_value"),
                     F.col(value).alias("to_value"), F.col("_chunk_last").alias("chunk_last"))
    is_change = F.col("_prev").isNotNull() & (F.col("_prev") != F.col(value))
    records = windowed.select(entity, "_chunk", F.explode(F.array(
        F.when(is_change, record), F.when(F.col("_rn") == 1, first))).alias("r")).where(F.col("r").isNotNull())
    records = records.select(entity, "_chunk", "r.*")
    # Per entity only change records and one record per active chunk remain,
    # so this window is small even for the busiest entity.
    earlier = Window.partitionBy(entity).orderBy("_chunk", "kind").rowsBetween(Window.unboundedPreceding, -1)
    previous_last = F.last(F.when(F.col("kind") == 1, F.col("chunk_last")), ignorenulls=True).over(earlier)
    resolved = records.withColumn("from_value", F.when(F.col("kind") == 1, previous_last)
                                  .otherwise(F.col("from_value")))
    changes = resolved.where(F.col("from_value").isNotNull() & (F.col("from_value") != F.col("to_value")))
    return changes.select(entity, *order_cols, "from_value", "to_value")
