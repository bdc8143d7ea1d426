"""Integrity checks as queries.

Parquet tables accept ``PRIMARY KEY``, ``FOREIGN KEY`` and ``CHECK`` only as
documentation, so each constraint is a query that returns the violating rows
(or their count).  A strict load calls :func:`raise_if_violations` before
writing.  Every check is one aggregation or one anti join: no driver loops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class IntegrityError(ValueError):
    """Raised by a strict load when a check finds violating rows."""


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL or carried by more than one row, with their row count."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(_any_null(keys) | (F.col("rows") > 1))


def count_primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row, ``violations``: rows whose key is NULL or shared with another row."""
    return primary_key_violations(df, keys).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("violations"))


def foreign_key_violations(child: DataFrame, cols: Sequence[str], parent: DataFrame,
                           parent_cols: Sequence[str]) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row (NULL passes)."""
    keys = parent.select(*[F.col(p).alias(f"_parent_{i}") for i, p in enumerate(parent_cols)]).distinct()
    present = child.dropna(subset=list(cols))
    cond = [present[c] == keys[f"_parent_{i}"] for i, c in enumerate(cols)]
    return present.join(keys, on=cond, how="left_anti")


def count_foreign_key_violations(child: DataFrame, cols: Sequence[str], parent: DataFrame,
                                 parent_cols: Sequence[str]) -> DataFrame:
    return foreign_key_violations(child.select(*cols), cols, parent, parent_cols).agg(
        F.count(F.lit(1)).cast("long").alias("violations"))


def not_null_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where a required column is NULL."""
    return df.where(_any_null(cols))


def count_not_null_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.agg(F.count(F.when(_any_null(cols), F.lit(1))).cast("long").alias("violations"))


def predicate_violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where a CHECK predicate is false; NULL passes, as in SQL."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def count_predicate_violations(df: DataFrame, predicate: Column) -> DataFrame:
    return df.agg(F.count(F.when(~F.coalesce(predicate, F.lit(True)), F.lit(1))).cast("long").alias("violations"))


def length_violations(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Rows with a text value longer than its declared width (trailing spaces ignored)."""
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | (F.length(F.rtrim(F.col(c))) > F.lit(n))
    return df.where(cond)


def count_length_violations(df: DataFrame, col: str, width: int) -> DataFrame:
    return df.agg(F.count(F.when(F.length(F.rtrim(F.col(col))) > F.lit(width), F.lit(1)))
                  .cast("long").alias("violations"))


def union_counts(specs) -> DataFrame:
    """Stack (check_type, table_name, column_name, one-row count frame) specs."""
    frames = [counts.select(F.lit(kind).alias("check_type"), F.lit(table).alias("table_name"),
                            F.lit(column).alias("column_name"), "violations")
              for kind, table, column, counts in specs]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def raise_if_violations(report: DataFrame, what: str = "integrity check") -> None:
    """Fail a strict load when any count in a (…, violations) report is positive.

    Only the failing report rows (one per constraint) reach the driver.
    """
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        raise IntegrityError(f"{what} failed: " + "; ".join(str(r.asDict()) for r in bad))
