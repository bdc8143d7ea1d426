"""Surrogate and serial keys without funnelling a table through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition.  Here rows are grouped into ordered buckets: the bucket of a row
must be a non-decreasing function of its sort order (for example the date
plus a prefix of the id).  Rows per bucket are counted (a small table with
one row per bucket), a running total over that small table gives each
bucket's offset, and ``row_number`` runs within each bucket only.  The result
equals ``row_number() OVER (ORDER BY order_cols)``, and every step is a
function of the data, not of partition layout, so a recomputed task after an
executor loss produces the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


_DEFAULTS = {"string": "", "date": "1970-01-01", "timestamp": "1970-01-01 00:00:00",
             "timestamp_ntz": "1970-01-01 00:00:00", "boolean": "false"}


def _non_null(expr: Column, dtype: DataType) -> tuple[Column, Column]:
    """A bucket as (presence flag, value with NULL replaced by a constant).

    NULL sorts first, as ``asc_nulls_first`` does, because the flag is false
    for it; both parts are never NULL, so plain equality joins them.
    """
    name = dtype.simpleString()
    default = F.lit(_DEFAULTS.get(name, 0)).cast(dtype)
    return expr.isNotNull(), F.coalesce(expr, default)


def assign_dense_ids(df: DataFrame, id_col: str, order_cols: Sequence, buckets: dict[str, Column],
                     start: int | Column = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_cols`` order.

    ``buckets`` maps helper column names to expressions that are
    non-decreasing in ``order_cols`` (NULLs first); they bound the size of
    each window partition.  The offsets table has one row per bucket value.
    It is not forced to broadcast: its size grows with the bucket domain
    (days or minutes covered), so adaptive execution measures it and
    broadcasts it when it is small, and otherwise joins it by sort-merge on
    the bucket columns, whose partitioning the numbering window then reuses
    (the rows are shuffled once).
    """
    staged = df
    bucket_names = []
    for name, expr in buckets.items():
        staged = staged.withColumn(name, expr)
        present, value = _non_null(F.col(name), staged.schema[name].dataType)
        staged = staged.withColumn(f"{name}_present", present).withColumn(name, value)
        bucket_names += [f"{name}_present", name]
    counts = staged.groupBy(*bucket_names).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    offsets = _bucket_offsets(counts, bucket_names[:2], bucket_names[2:])
    within = Window.partitionBy(*bucket_names).orderBy(*_cols(order_cols))
    start_col = start if isinstance(start, Column) else F.lit(start)
    joined = staged.join(offsets, on=bucket_names)
    numbered = joined.withColumn(
        id_col, (F.col("_bucket_offset") + F.row_number().over(within) + start_col - F.lit(1)).cast("long"))
    return numbered.drop("_bucket_offset", *bucket_names)


def _bucket_offsets(counts: DataFrame, coarse: list[str], fine: list[str]) -> DataFrame:
    """Rows before each bucket, from the per-bucket counts.

    Two levels, so no single task sees more than the coarse buckets: rows
    before each coarse bucket come from a running total over the per-coarse
    sums (one row per coarse value, for example per day), and rows before a
    fine bucket inside its coarse bucket from a running total partitioned by
    the coarse bucket.
    """
    coarse_sums = counts.groupBy(*coarse).agg(F.sum("_bucket_rows").alias("_coarse_rows"))
    before_coarse = Window.orderBy(*coarse).rowsBetween(Window.unboundedPreceding, -1)
    coarse_offsets = coarse_sums.select(
        *coarse, F.coalesce(F.sum("_coarse_rows").over(before_coarse), F.lit(0)).alias("_coarse_offset"))
    if fine:
        before_fine = Window.partitionBy(*coarse).orderBy(*fine).rowsBetween(Window.unboundedPreceding, -1)
        fine_offset = F.coalesce(F.sum("_bucket_rows").over(before_fine), F.lit(0))
    else:
        fine_offset = F.lit(0).cast("long")
    within = counts.select(*coarse, *fine, fine_offset.alias("_fine_offset"))
    return within.join(coarse_offsets, coarse).select(
        *coarse, *fine, (F.col("_coarse_offset") + F.col("_fine_offset")).alias("_bucket_offset"))


def max_stored_id(stored: DataFrame | None, id_col: str) -> int:
    """Largest id already stored (0 for an empty or missing table).

    One aggregate value travels to the driver; the table itself does not.
    """
    if stored is None:
        return 0
    value = stored.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def assign_serial_ids(batch: DataFrame, stored: DataFrame | None, id_col: str, order_cols: Sequence,
                      buckets: dict[str, Column]) -> DataFrame:
    """Serial ids for a new batch that continue after the stored maximum.

    Like a database sequence: the batch gets ``max + 1 .. max + N`` and the
    stored table is not rewritten.
    """
    base = max_stored_id(stored, id_col)
    return assign_dense_ids(batch, id_col, order_cols, buckets, start=base + 1)
