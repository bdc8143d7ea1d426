"""Access to the source tables of a data folder.

A data folder holds one Parquet dataset per source table, named
``<table>.parquet``.  Readers are lazy: Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def register_views(spark: SparkSession, root: str, names) -> None:
    """Register source tables as temporary views for SQL users."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
