"""Exact top-k per group without sorting a whole group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY m)`` sends every row of
a group to one task.  Here each item is first assigned to one of ``splits``
sub-groups by a hash of its identity; the top k of every sub-group are kept
(at most ``splits * k`` candidates per group) and the final ranking runs over
the candidates only.  Every member of the true top k is in the top k of its
own sub-group, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], identity_cols: Sequence[str],
                    order: Sequence[Column], k: int, rank_col: str = "rank", splits: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order), with ``rank_col``."""
    split = F.pmod(F.xxhash64(*[F.col(c) for c in identity_cols]), F.lit(splits))
    staged = df.withColumn("_split", split)
    local = Window.partitionBy(*group_cols, "_split").orderBy(*order)
    candidates = staged.withColumn("_local_rank", F.row_number().over(local)).where(F.col("_local_rank") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = candidates.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)
    return ranked.drop("_split", "_local_rank")
