"""Key-based merges with database conflict semantics, as set operations.

Parquet tables have no MERGE, so each merge is one aggregation over the
union of the stored rows and the batch.  ``min_by`` / ``max_by`` over a
struct keep every column of the winning row together, and both are
partially aggregated on the map side, so a hot key does not pile its rows
into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SOURCE = "_merge_source"   # 0 for stored rows, 1 for the batch


def _order_struct(order_cols: Sequence) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_cols])


def first_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence,
                  value_cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that comes first in ``order_cols`` order, whole."""
    value_cols = [c for c in (value_cols or df.columns) if c not in keys]
    packed = F.struct(*value_cols)
    out = df.groupBy(*keys).agg(F.min_by(packed, _order_struct(order_cols)).alias("_row"))
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in value_cols])


def last_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence,
                 value_cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that comes last in ``order_cols`` order, whole."""
    value_cols = [c for c in (value_cols or df.columns) if c not in keys]
    packed = F.struct(*value_cols)
    out = df.groupBy(*keys).agg(F.max_by(packed, _order_struct(order_cols)).alias("_row"))
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in value_cols])


def insert_ignore(stored: DataFrame, batch: DataFrame, keys: Sequence[str], order_cols: Sequence) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``.

    Stored rows are never changed.  Batch keys that are not stored are added
    once, the first batch row in ``order_cols`` order winning.
    """
    cols = stored.columns
    new_rows = first_per_key(batch, keys, order_cols, cols).join(
        stored.select(*keys), on=list(keys), how="left_anti")
    return stored.unionByName(new_rows.select(*cols))


def upsert_columns(stored: DataFrame, batch: DataFrame, keys: Sequence[str], update_cols: Sequence[str],
                   order_cols: Sequence) -> DataFrame:
    """``INSERT ... ON CONFLICT DO UPDATE SET <update_cols> = EXCLUDED.<col>``.

    Listed columns take the value of the last batch row of the key; every
    other column keeps its first value (the stored one if the key is stored,
    else the first batch row's).  Keys absent from the batch are unchanged.
    """
    cols = stored.columns
    keep_cols = [c for c in cols if c not in keys and c not in update_cols]
    both = (stored.select(*cols).withColumn(_SOURCE, F.lit(0))
            .unionByName(batch.select(*cols, *[c for c in _order_names(order_cols) if c not in cols])
                         .withColumn(_SOURCE, F.lit(1)), allowMissingColumns=True))
    order = _order_struct([F.col(_SOURCE)] + list(order_cols))
    merged = both.groupBy(*keys).agg(
        F.min_by(F.struct(*keep_cols), order).alias("_kept") if keep_cols else F.lit(None).alias("_kept"),
        F.max_by(F.struct(*update_cols), order).alias("_updated"))
    select = []
    for c in cols:
        if c in keys:
            select.append(F.col(c))
        elif c in update_cols:
            select.append(F.col("_updated")[c].alias(c))
        else:
            select.append(F.col("_kept")[c].alias(c))
    return merged.select(*select)


def upsert_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str], order_cols: Sequence) -> DataFrame:
    """Last write wins per key (a key-value store ``INSERT``): the batch's last
    row of a key replaces the stored row whole; other stored rows stay."""
    cols = stored.columns
    latest = last_per_key(batch, keys, order_cols, cols).select(*cols)
    kept = stored.join(latest.select(*keys), on=list(keys), how="left_anti")
    return kept.select(*cols).unionByName(latest)


def _order_names(order_cols: Sequence) -> list[str]:
    return [c for c in order_cols if isinstance(c, str)]
