"""Join shapes used by the star builders.

Every join here is an equi-join left to Catalyst and adaptive execution to
plan: a side is broadcast only when its measured size is under the
threshold, otherwise both sides are shuffled and skewed partitions split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(facts: DataFrame, lookup: DataFrame, fact_keys: Sequence[Column], lookup_keys: Sequence[str],
                values: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """Attach at most one lookup row to every fact row; a miss gives NULLs.

    The lookup is first reduced to one row per key (the smallest by
    ``order``, default the values themselves) so the join can never
    multiply facts: the row count of the result always equals that of
    ``facts``.  A NULL key never matches.
    """
    order_cols = list(order or values)
    reduced = lookup.groupBy(*[F.col(k).alias(f"_lk_{i}") for i, k in enumerate(lookup_keys)]).agg(
        F.min_by(F.struct(*values), F.struct(*order_cols)).alias("_lookup"))
    cond = None
    for i, key in enumerate(fact_keys):
        part = key == reduced[f"_lk_{i}"]
        cond = part if cond is None else cond & part
    joined = facts.join(reduced, cond, "left")
    return joined.select(*facts.columns, *[F.col(f"_lookup.{v}").alias(v) for v in values])


def role_playing_join(fact: DataFrame, dim: DataFrame, dim_key: str, roles: dict[str, dict[str, str]]) -> DataFrame:
    """Join one dimension several times under different roles.

    ``roles`` maps a fact column to {dimension column: output name}; for
    example a station dimension joined as start and as end station.
    """
    out = fact
    for fact_col, renames in roles.items():
        side = dim.select(F.col(dim_key).alias(f"_{fact_col}_key"),
                          *[F.col(c).alias(name) for c, name in renames.items()])
        out = out.join(side, out[fact_col] == side[f"_{fact_col}_key"]).drop(f"_{fact_col}_key")
    return out


def project_positions(df: DataFrame, indexes: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Pick columns by position and name them, as fields of a headerless file are picked."""
    return df.select(*[F.col(f"`{df.columns[i]}`").alias(n) for i, n in zip(indexes, names)])
