"""Query-first table layout: one table per lookup, laid out by its key.

A key-value store answers "rows of partition key k, in clustering order"
from one partition.  On files the same effect comes from a hash directory:
``kb=<bucket>of<buckets>`` is written as a directory partition column and
each file is sorted by (partition key, clustering key).  A lookup computes the
directory from the literal key, so the scan is pruned to it, and filters on
the key itself, which Parquet row-group statistics narrow further.  The
directory names tell how many buckets there are, so readers need no setting.

Lookup literals must be cast to the stored key types: an ``int`` hashes
differently from a ``bigint``, and a mistyped literal would silently find
nothing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_COLUMN = "kb"
BUCKET_BYTES = 256 * 1024 * 1024
MAX_BUCKETS = 4096    # directories a lookup's planning can list quickly; larger tables get more files in each


def _bucket(keys: Sequence[Column], buckets: Column) -> Column:
    return F.concat(F.pmod(F.xxhash64(*keys), buckets).cast("string"), F.lit("of"), buckets.cast("string"))


def bucket_count(df: DataFrame) -> int:
    """Directories for ``df``, from Spark's estimate of its size."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return min(MAX_BUCKETS, max(1, -(-size // BUCKET_BYTES)))


def write_query_table(df: DataFrame, path: str, partition_key: Sequence[str], cluster_key: Sequence[str],
                      buckets: int | None = None, fmt: str = "parquet") -> None:
    """Write ``df`` so that a lookup by ``partition_key`` reads one directory,
    with rows sorted by the clustering key inside each file.

    ``buckets`` defaults to :func:`bucket_count`.  Writer tasks follow the
    measured sizes: adaptive execution joins small directories in one task and
    splits a large one, such as that of a very popular key, over several tasks
    and files.  The write replaces all earlier contents of ``path`` (static
    overwrite, so no hash directory of an older version survives).
    """
    bucket = _bucket([F.col(c) for c in partition_key], F.lit(buckets or bucket_count(df)))
    (df.withColumn(BUCKET_COLUMN, bucket).hint("rebalance", BUCKET_COLUMN)
     .sortWithinPartitions(BUCKET_COLUMN, *partition_key, *cluster_key)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .format(fmt).partitionBy(BUCKET_COLUMN).save(path))


def read_query_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All rows of a query table, without its directory column."""
    return spark.read.format(fmt).load(path).drop(BUCKET_COLUMN)


def lookup_by_key(spark: SparkSession, path: str, key: dict, key_types: dict[str, str],
                  cluster_key: Sequence[str] = (), fmt: str = "parquet") -> DataFrame:
    """Rows of a query table whose partition key equals ``key``, in clustering order.

    ``key`` maps partition-key columns to literal values, in the column order
    the table was written with; ``key_types`` gives their stored types.
    """
    literals = [F.lit(v).cast(key_types[c]) for c, v in key.items()]
    buckets = F.substring_index(F.col(BUCKET_COLUMN), "of", -1).cast("int")
    table = spark.read.format(fmt).load(path).where(F.col(BUCKET_COLUMN) == _bucket(literals, buckets))
    out = filter_by_key(table, key, key_types).drop(BUCKET_COLUMN)
    return out.orderBy(*cluster_key) if cluster_key else out


def filter_by_key(df: DataFrame, key: dict, key_types: dict[str, str]) -> DataFrame:
    """The same lookup on an in-memory DataFrame (no layout to prune)."""
    cond = F.lit(True)
    for c, v in key.items():
        cond = cond & (F.col(c) == F.lit(v).cast(key_types[c]))
    return df.where(cond)


# One table for lookups by any of several keys: the directories form a grid with an axis per key.

def write_shared_table(df: DataFrame, path: str, keys: Sequence[str], cells: int | None = None, fmt: str = "parquet") -> None:
    """Write ``df`` once so that a lookup by any single one of ``keys`` reads one slice of a grid of directories.

    ``cells`` is the number of slices along each key; by default it follows the
    size of ``df``, and is 1 or at least 4.  With two keys a lookup then reads
    a quarter of the directories or less.
    """
    if cells is None:
        count = bucket_count(df)
        cells = 1 if count == 1 else max(4, math.ceil(count ** (1 / len(keys))))
    grid = [f"{BUCKET_COLUMN}_{key}" for key in keys]
    (df.withColumns({cell: _bucket([F.col(key)], F.lit(cells)) for cell, key in zip(grid, keys, strict=True)})
     .hint("rebalance", *grid).sortWithinPartitions(*grid, *keys)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt).partitionBy(*grid).save(path))


def read_shared_table(spark: SparkSession, path: str, key: dict | None = None, key_types: dict[str, str] | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """All rows of a shared table, or those whose keys equal the literals in ``key`` (see :func:`lookup_by_key`)."""
    table = spark.read.format(fmt).load(path)
    for column, value in (key or {}).items():
        cell = F.col(f"{BUCKET_COLUMN}_{column}")
        table = table.where(cell == _bucket([F.lit(value).cast(key_types[column])], F.substring_index(cell, "of", -1).cast("int")))
    return filter_by_key(table, key or {}, key_types or {}).drop(*(c for c in table.columns if c.startswith(f"{BUCKET_COLUMN}_")))
