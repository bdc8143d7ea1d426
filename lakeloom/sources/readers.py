"""Readers with declared schemas.

Every reader takes a root path and a schema; inference would scan the data
twice and guess types per file.  ``source_file`` is taken from the hidden
``_metadata.file_path`` column, so it costs no extra pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_COLUMN = "_corrupt_record"


def _file_path():
    """The path of a row's file as it is named; Spark's own column has spaces and accents percent-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _relative_source(base: str):
    """File path relative to ``base`` (as the logs name their files)."""
    # A path with a scheme, such as a bucket's, is absolute already.
    prefix = (base if "://" in base else os.path.abspath(base)).rstrip("/") + "/"
    path = F.regexp_replace(_file_path(), r"^file:(//)?", "")
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 20)).otherwise(path)


def read_json_tree(spark: SparkSession, root: str, schema: StructType, with_source: bool = True,
                   relative_to: str | None = None) -> DataFrame:
    """Every ``*.json`` file under ``root``, as JSON lines bound to ``schema`` by name.

    ``source_file`` is the file's path relative to ``relative_to`` (default
    ``root``).
    """
    df = (spark.read.schema(schema)
          .options(recursiveFileLookup="true", pathGlobFilter="*.json", mode="PERMISSIVE")
          .json(root))
    return df.withColumn("source_file", _relative_source(relative_to or root)) if with_source else df


def read_csv_dir(spark: SparkSession, path: str, schema: StructType, with_source: bool = True,
                 multi_line: bool = True) -> DataFrame:
    """Quoted UTF-8 CSV files with a header line; a doubled quote is a quote.

    Every file's header must name the schema's columns in order
    (``enforceSchema=false``), so a reordered file fails instead of being
    read into the wrong columns.

    Quoted fields may hold line breaks, so each file is read whole by one
    task; pass ``multi_line=False`` for huge files known to have none.
    """
    df = spark.read.csv(path, schema=schema, header=True, enforceSchema=False, escape='"', multiLine=multi_line,
                        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                        pathGlobFilter="*.csv", recursiveFileLookup=True)
    return df.withColumn("source_file", F.element_at(F.split(_file_path(), "/"), -1)) \
        if with_source else df


def text_schema(columns) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_csv_text(spark: SparkSession, path: str, columns, header: bool = True,
                  with_source: bool = True, multi_line: bool = True) -> DataFrame:
    """CSV files with every field read as text: nothing is inferred, trimmed or
    turned into NULL (an empty field stays the empty string).

    With a header, every file's header is checked against ``columns``
    (``enforceSchema=false``): a file whose columns are named or ordered
    differently fails the read instead of being bound by position to the
    wrong names.  Without a header, fields are taken by position.
    ``multi_line`` is as in :func:`read_csv_dir`.
    """
    df = spark.read.csv(path, schema=text_schema(columns), header=header, enforceSchema=not header, escape='"',
                        multiLine=multi_line,
                        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, emptyValue="",
                        pathGlobFilter="*.csv", recursiveFileLookup=True)
    df = df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns])
    return df.withColumn("source_file", F.element_at(F.split(_file_path(), "/"), -1)) \
        if with_source else df


def load_csv_strict(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Typed bulk load: no header, no quoting, empty is NULL, and one bad row
    fails the whole load when the data is read (``FAILFAST``).

    CSV parsing is lazy and column-pruned, so the caller must materialise
    every column (for example by writing the table) for the check to bite.
    """
    return spark.read.csv(path, schema=schema, header=False, sep=sep, quote="", mode="FAILFAST")


def read_with_rejects(spark: SparkSession, path: str, schema: StructType, header: bool = True):
    """Split typed CSV rows into (good, rejects); rejects name their file.

    The load carries on past malformed rows instead of failing.  Nothing is
    cached: each of the two results reads the files when it is used.
    """
    full = StructType(list(schema.fields) + [StructField(CORRUPT_COLUMN, StringType(), True)])
    df = (spark.read.csv(path, schema=full, header=header, escape='"', mode="PERMISSIVE",
                         columnNameOfCorruptRecord=CORRUPT_COLUMN)
          .withColumn("source_file", _file_path()))
    # A row is checked only in the fields that a query asks for.  This condition always holds and asks for all.
    df = df.where(F.xxhash64(*schema.fieldNames()) >= F.lit(-(1 << 63)))
    good = df.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    bad = df.where(F.col(CORRUPT_COLUMN).isNotNull()).select("source_file", F.col(CORRUPT_COLUMN).alias("line"))
    return good, bad


def external_table(spark: SparkSession, name: str, schema: StructType, path: str, sep: str = "|",
                   null_value: str | None = None) -> DataFrame:
    """Declare typed table ``name`` over delimited files in ``path`` (no copy).

    Fields missing at the end of a line read as NULL.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    options = {"sep": sep, "header": "false", "mode": "PERMISSIVE"}
    if null_value is not None:
        options["nullValue"] = null_value
    return spark.catalog.createTable(name, path=path, source="csv", schema=schema, **options)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table (names are case-insensitive)."""
    return spark.table(name)


def file_manifest(df: DataFrame) -> DataFrame:
    """Rows ingested per input file of a file-based DataFrame."""
    return df.groupBy(_file_path().alias("file_path")).agg(F.count(F.lit(1)).alias("rows"))


def concat_batches(*dfs: DataFrame) -> DataFrame:
    """Stack batches by column name, keeping duplicates (``UNION ALL``)."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
