"""Whole CSV-event jobs: the lookup-table load and the quoted CSV hand-off."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.layout import read_shared_table, write_query_table, write_shared_table
from lakeloom.plans.events import EVENT_SQL_CTES, EXTRACT_COLUMNS, QUERY_TABLES, event_csv_rejects, event_extract
from lakeloom.session import warehouse_root
from lakeloom.sources.readers import text_schema
from lakeloom.sources.writers import read_csv_quoted, write_csv_quoted
from lakeloom.tables import read_table


def event_query_tables_load(spark: SparkSession, raw: DataFrame, root: str,
                            buckets: int | None = None) -> DataFrame:
    """Quarantine bad rows, extract plays and write the three lookup tables.

    ``raw`` holds the CSV rows with every field as text (see
    :func:`lakeloom.sources.readers.read_csv_text`).  Each table replaces its
    folder under ``root``, laid out by its partition key and sorted by its
    clustering key.  Returns (table_name, row_count) read back from the files.
    """
    from concurrent.futures import ThreadPoolExecutor

    # The checks on every text field run once; the three tables then read only
    # the typed columns they need.
    extract_path = os.path.join(root, "extract")
    event_extract(raw).write.mode("overwrite").parquet(extract_path)
    extract = spark.read.parquet(extract_path)

    def write(name: str) -> None:
        builder, partition_key, cluster_key = QUERY_TABLES[name]
        write_query_table(builder(extract), os.path.join(root, name), partition_key, cluster_key, buckets)

    # The quarantine and the three tables are independent: write them as
    # concurrent jobs.
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [pool.submit(lambda: event_csv_rejects(raw).write.mode("overwrite").parquet(
            os.path.join(root, "rejects")))]
        futures += [pool.submit(write, name) for name in QUERY_TABLES]
        for future in futures:
            future.result()
    counts = [spark.read.parquet(os.path.join(root, name)).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in QUERY_TABLES]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def event_tables_from_csv(spark: SparkSession, csv_root: str, root: str, buckets: int | None = None) -> DataFrame:
    """The lookup-table load over its original input: every ``*.csv`` file under
    ``csv_root`` (daily event files with a header), all fields read as text."""
    from lakeloom.plans.events import EVENT_TEXT_COLUMNS
    from lakeloom.sources.readers import read_csv_text

    raw = read_csv_text(spark, csv_root, EVENT_TEXT_COLUMNS)
    return event_query_tables_load(spark, raw, root, buckets)


def event_extract_csv_export(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Write the extract (without source_file) as a quoted CSV folder with a
    header and return what reads back from it, every column as text."""
    write_csv_quoted(event_extract(raw).select(*EXTRACT_COLUMNS), path)
    return read_csv_quoted(spark, path, text_schema(EXTRACT_COLUMNS))


EVENT_KEYS = {"sessionId": "bigint", "userId": "bigint"}


def event_lookup_by_any_key(spark: SparkSession, raw: DataFrame, path: str, cells: int | None = None) -> DataFrame:
    """Store all plays once, for lookups by session and by user alike; returns the stored rows.

    :func:`plays_with_key` does the lookups.
    """
    write_shared_table(event_extract(raw), path, list(EVENT_KEYS), cells)
    return read_shared_table(spark, path)


def plays_with_key(spark: SparkSession, path: str, **key: int) -> DataFrame:
    """Stored plays of one session (``sessionId=...``), one user (``userId=...``) or both."""
    return read_shared_table(spark, path, key, EVENT_KEYS)


def event_query_tables_load_query(spark: SparkSession, root: str) -> DataFrame:
    out = os.path.join(warehouse_root(spark), "event_lookup_tables")
    return event_query_tables_load(spark, read_table(spark, root, "event_rows"), out)


def event_lookup_by_any_key_query(spark: SparkSession, root: str) -> DataFrame:
    return event_lookup_by_any_key(spark, read_table(spark, root, "event_rows"), os.path.join(warehouse_root(spark), "event_plays"))


def event_extract_csv_export_query(spark: SparkSession, root: str) -> DataFrame:
    out = os.path.join(warehouse_root(spark), "event_extract_csv")
    return event_extract_csv_export(spark, read_table(spark, root, "event_rows"), out)


# DuckDB statements, used as test oracles.

EVENT_QUERY_TABLES_LOAD_SQL = EVENT_SQL_CTES + """
SELECT 'session_item' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM session_item
UNION ALL SELECT 'user_session', count(*) FROM user_session
UNION ALL SELECT 'song_user', count(*) FROM song_user
"""

EVENT_EXTRACT_CSV_EXPORT_SQL = EVENT_SQL_CTES + """
SELECT artist, firstName, gender, CAST(itemInSession AS VARCHAR) AS itemInSession, lastName,
  CAST(length AS VARCHAR) AS length, level, location, CAST(sessionId AS VARCHAR) AS sessionId, song,
  CAST(userId AS VARCHAR) AS userId
FROM extract
"""
