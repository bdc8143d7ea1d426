"""Declared schemas of the sources and staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_S, _L, _I, _D, _B, _F = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType(), DateType()

BIKESHARE_SOURCES = {
    "riders": _schema(("rider_id", _L), ("first", _S), ("last", _S), ("address", _S), ("birthday", _F),
                      ("account_start_date", _F), ("account_end_date", _F), ("is_member", _B)),
    "stations": _schema(("station_id", _S), ("name", _S), ("latitude", _D), ("longitude", _D)),
    "trips": _schema(("trip_id", _S), ("rideable_type", _S), ("start_at", TimestampNTZType()),
                     ("ended_at", TimestampNTZType()), ("start_station_id", _S), ("end_station_id", _S),
                     ("rider_id", _L)),
    "payments": _schema(("payment_id", _L), ("date", _F), ("amount", DecimalType(19, 4)), ("rider_id", _L)),
}

SONG_RECORD = _schema(
    ("num_songs", _I), ("artist_id", _S), ("artist_latitude", _D), ("artist_location", _S),
    ("artist_longitude", _D), ("artist_name", _S), ("song_id", _S), ("title", _S), ("duration", _D), ("year", _I))

LOG_EVENT = _schema(
    ("artist", _S), ("auth", _S), ("firstName", _S), ("gender", _S), ("itemInSession", _I), ("lastName", _S),
    ("length", _D), ("level", _S), ("location", _S), ("method", _S), ("page", _S), ("registration", _D),
    ("sessionId", _L), ("song", _S), ("status", _I), ("ts", _L), ("userAgent", _S), ("userId", _S))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns with its types; a value that does not
    convert fails the job instead of silently becoming NULL.

    The check is explicit (``try_cast`` then ``raise_error``), so it holds
    whether or not the session runs with ANSI casts.
    """
    cols = []
    for f in schema.fields:
        src = F.col(f.name)
        if df.schema[f.name].dataType == f.dataType:
            cols.append(src.alias(f.name))
            continue
        converted = src.try_cast(f.dataType)
        bad = src.isNotNull() & converted.isNull()
        message = F.concat(F.lit(f"cannot convert {f.name} value '"), src.cast("string"),
                           F.lit(f"' to {f.dataType.simpleString()}"))
        cols.append(F.when(bad, F.raise_error(message)).otherwise(converted).alias(f.name))
    return df.select(*cols)


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to text, names kept."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
