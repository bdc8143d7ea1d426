"""Writers and catalog operations.

Parquet is the default format; ``fmt`` passes any other source (``delta``
where its connector is installed).  Parquet has no transactions, so jobs
that rewrite a table write a complete new copy and re-register it instead of
overwriting files that are being read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_CSV_TEXT_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Rows per delimited file.  Quoted text may hold line breaks, so a reader
# takes each file whole, in one task.
ROWS_PER_FILE = 1_000_000


def csv_write_options(sep: str = ",", header: bool = False) -> dict[str, str]:
    """Lossless delimited text: an empty field is NULL, a quoted empty one the empty string."""
    return {**_CSV_TEXT_OPTIONS, "sep": sep, "header": str(header).lower(), "nullValue": "", "emptyValue": '""',
            "maxRecordsPerFile": str(ROWS_PER_FILE)}


def csv_read_options(sep: str = ",", header: bool = False) -> dict[str, str]:
    """Options that read back what :func:`csv_write_options` wrote.

    The parser hands over empty fields as ``nullValue``; a fresh random word
    can't be mistaken for text of the file.
    """
    return {**_CSV_TEXT_OPTIONS, "sep": sep, "header": str(header).lower(), "nullValue": uuid.uuid4().hex,
            "emptyValue": "", "multiLine": "true"}


# Where every field is quoted, NULL needs a marker of its own.  Text that looks
# like it, with any number of backslashes, is written with one more.
NULL_MARKER = "\\N"


def _map_text(df: DataFrame, pattern: str, change) -> DataFrame:
    """Apply ``change`` to the text values that match ``pattern``."""
    return df.select(*[F.when(F.col(f"`{f.name}`").rlike(pattern), change(F.col(f"`{f.name}`"))).otherwise(
        F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields])


def write_csv_quoted(df: DataFrame, path: str) -> None:
    """A CSV folder with a header and every field quoted (quotes doubled); NULL is written as ``\\N``."""
    marked = _map_text(df, r"\A\\+N\z", lambda text: F.concat(F.lit("\\"), text))
    options = {**csv_write_options(",", header=True), "nullValue": NULL_MARKER}
    marked.write.mode("overwrite").options(**options, quoteAll="true").csv(path)


def read_csv_quoted(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back what :func:`write_csv_quoted` wrote."""
    options = {**csv_read_options(",", header=True), "nullValue": NULL_MARKER}
    return _map_text(spark.read.options(**options).schema(schema).csv(path), r"\A\\{2,}N\z",
                     lambda text: F.substring(text, 2, 1 << 30))


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def export_external_table(spark: SparkSession, df: DataFrame, name: str, path: str, sep: str = "|") -> None:
    """Publish ``df`` as delimited text files in ``path``, registered as table ``name``.

    An earlier export of the same name is dropped and its files replaced,
    never appended to.  The table is declared with ``df``'s types, so reading
    it back gives typed rows; text holding the separator, quotes or line
    breaks is quoted.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").options(**csv_write_options(sep)).csv(path)
    rendered = ", ".join(f"'{k}' '{_sql_string(v)}'" for k, v in csv_read_options(sep).items())
    spark.sql(f"CREATE TABLE {name} ({_ddl(df.schema)}) USING csv OPTIONS ({rendered}) "
              f"LOCATION '{_sql_string(path)}'")


def _sql_string(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


def table_location(spark: SparkSession, name: str) -> str:
    """Folder of table ``db.table`` inside its database's location."""
    db, _, table = name.rpartition(".")
    db = db or spark.catalog.currentDatabase()
    return spark.catalog.getDatabase(db).locationUri.rstrip("/") + "/" + table


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None) -> None:
    """Replace table ``name``: write a complete new copy of its folder, then
    register the folder under the name.

    Writing the folder with overwrite mode replaces files left by an earlier
    run even when the catalog no longer knows the table.  ``df`` must not read
    the table it replaces.
    """
    spark = df.sparkSession
    path = path or table_location(spark, name)
    df.write.format(fmt).mode("overwrite").save(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt)


def overwrite_path(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the dataset at ``path``."""
    df.write.format(fmt).mode("overwrite").save(path)


def overwrite_tables(spark: SparkSession, tables: dict[str, DataFrame], fmt: str = "parquet",
                     max_parallel: int = 4) -> None:
    """Replace several independent tables at once.

    The writes are submitted as concurrent Spark jobs, so small tables (a
    dimension, a report) fill executors that one job alone would leave idle;
    the tables are registered afterwards, one by one.  A failed write raises
    before any table is registered.
    """
    from concurrent.futures import ThreadPoolExecutor

    paths = {name: table_location(spark, name) for name in tables}

    def write(name: str) -> None:
        tables[name].write.format(fmt).mode("overwrite").save(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tables)))) as pool:
        for future in [pool.submit(write, name) for name in tables]:
            future.result()
    for name, path in paths.items():
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source=fmt)


def write_version(spark: SparkSession, tables: dict[str, DataFrame], folder: str, fmt: str = "parquet",
                  max_parallel: int = 4) -> dict[str, DataFrame]:
    """Write independent tables below ``folder`` as concurrent jobs; returns them as stored."""
    from concurrent.futures import ThreadPoolExecutor

    def write(name: str) -> None:
        tables[name].write.format(fmt).save(os.path.join(folder, name))

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tables)))) as pool:
        for future in [pool.submit(write, name) for name in tables]:
            future.result()
    return {name: spark.read.format(fmt).load(os.path.join(folder, name)) for name in tables}


def new_version_folder(spark: SparkSession, database: str) -> str:
    """A fresh folder beside the tables of ``database`` (created if absent) for one load."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/_versions/{uuid.uuid4().hex[:12]}"


def publish_version(spark: SparkSession, database: str, folder: str, names: Iterable[str],
                    fmt: str = "parquet") -> None:
    """Point the tables ``names`` of ``database`` at the complete copies in ``folder``.

    Called once a load has written and checked everything, so a load that
    fails leaves the earlier tables as they were.  Folders of earlier versions
    stay, for readers still using them; a retention job may remove them.
    """
    for name in names:
        register_location(spark, f"{database}.{name}", os.path.join(folder, name), fmt)


def register_location(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                      schema: StructType | None = None, options: dict | None = None) -> DataFrame:
    """Expose existing files as table ``name`` without copying them."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **(options or {}))


def insert_select(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table`` matching columns by name (order may differ),
    with the table's types applied as assignment casts."""
    view = f"_insert_{abs(hash(table))}"
    df.createOrReplaceTempView(view)
    spark.sql(f"INSERT INTO {table} BY NAME SELECT * FROM {view}")
    spark.catalog.dropTempView(view)


def append_rows(df: DataFrame, table: str) -> None:
    """Plain append that keeps duplicates."""
    df.write.mode("append").saveAsTable(table)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, mode: str = "overwrite",
               batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Load a relational database table over JDBC with batched inserts.

    ``partitions`` bounds the number of concurrent connections.
    """
    out = df.coalesce(partitions) if partitions else df
    out.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties)


def reset_namespace(spark: SparkSession, name: str, drop: bool = True, location: str | None = None,
                    make_current: bool = True) -> None:
    """Create (or drop and recreate) a database and, by default, make it current.

    Jobs pass ``make_current=False`` and qualify every table name, so running
    a job never changes the caller's current database.
    """
    if spark.catalog.currentDatabase() == name:
        spark.catalog.setCurrentDatabase("default")
    if drop:
        spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")
    if make_current:
        spark.catalog.setCurrentDatabase(name)


def reset_tables(spark: SparkSession, specs: Iterable[tuple[str, StructType]], fmt: str = "parquet") -> None:
    """Drop tables (last first, so facts go before dimensions) and create them
    empty (first first, so dimensions come before facts)."""
    specs = list(specs)
    for name, _ in reversed(specs):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    for name, schema in specs:
        spark.catalog.createTable(name, source=fmt, schema=schema)
