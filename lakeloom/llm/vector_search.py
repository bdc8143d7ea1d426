"""Exact top-k search over a pivot-distance index.

Each vector is keyed by its nearest pivot and the distance to it, and vectors of
one pivot are stored in order of distance, in blocks: annuli around the pivot.
For a query at distance d of the pivot, no vector of an annulus from r1 to r2 is
nearer than the gap between d and that range (the triangle inequality), which
bounds its inner product from above.  Annuli are searched from the smallest gap
outwards, and skipped once the bound lies below the k-th best score so far.

Queries meet the index in blocks of bounded size, so no task holds either whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.session import new_run_folder
from lakeloom.tables import read_table

SCALE = 64
PIVOTS = 64
BLOCK = 1024
PACKED = "pivot int, low double, high double, norm double, ids binary, vectors binary"
PACKED_TYPES = pa.schema([("pivot", pa.int32()), ("low", pa.float64()), ("high", pa.float64()), ("norm", pa.float64()),
                          ("ids", pa.binary()), ("vectors", pa.binary())])


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Whole-number vectors; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), dimensions))
    out[np.arange(dimensions) < sizes[:, None]] = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(float))
    return out


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of at most BLOCK rows that follow each other and share a pivot."""
    for batch in batches:
        pivot, distance, ids = (batch.column(i).to_numpy() for i in range(3))
        vectors = np.frombuffer(b"".join(batch.column(3).to_pylist()), float).reshape(len(ids), -1)
        edges = np.flatnonzero(np.concatenate(([True], pivot[1:] != pivot[:-1], [True]))) if len(ids) else []
        rows = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            for low in range(a, b, BLOCK):
                part = slice(low, min(low + BLOCK, b))
                rows.append({"pivot": int(pivot[low]), "low": distance[part].min(), "high": distance[part].max(),
                             "norm": (vectors[part] ** 2).sum(axis=1).max(), "ids": ids[part].tobytes(), "vectors": vectors[part].tobytes()})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, PACKED_TYPES)


def _merge(best: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row, ties to the smaller id, padded with -inf."""
    scores = np.concatenate((best[0], scores), axis=1)
    ids = np.concatenate((best[1], np.broadcast_to(ids, (len(scores), len(ids)))), axis=1)
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[row, column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    top = np.full((len(scores), k), -np.inf), np.zeros((len(scores), k), np.int64)
    row, column, place = row[place < k], column[place < k], place[place < k]
    top[0][row, place], top[1][row, place] = scores[row, column], ids[row, column]
    return top


def search(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, itself left out.

    Components are scaled by SCALE and rounded down, so scores are whole numbers.
    ``is_query`` is a condition on the columns of ``vectors``.  Returns
    ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the smaller id; a query has
    fewer rows where there are fewer others.  Rows without an id, and vectors that are null, empty or
    hold null or non-finite components, take no part.  Missing components count
    as zero.  Pivots are at most PIVOTS rows, picked by a hash of the id; every row is indexed.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "vector-index")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
             .where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite))
    dimensions = clean.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = clean.orderBy(F.xxhash64("id"), "id").select("vector").limit(PIVOTS).toArrow().column("vector").combine_chunks()
    pivots = _matrix(sample, dimensions) if len(sample) else np.zeros((1, dimensions))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), dimensions)
            away = _distances(x, pivots)
            yield pa.record_batch([pa.array(away.argmin(axis=1), pa.int32()), pa.array(away.min(axis=1)), batch.column(0),
                                   pa.array([v.tobytes() for v in x], pa.binary()), batch.column(2)], ["pivot", "distance", "id", "vector", "asks"])

    (clean.mapInArrow(keyed, "pivot int, distance double, id long, vector binary, asks boolean")
     .repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id").write.parquet(f"{folder}/keyed"))
    sorted_rows = spark.read.parquet(f"{folder}/keyed")
    sorted_rows.drop("asks").mapInArrow(_pack, PACKED).write.parquet(f"{folder}/annuli")
    # Queries of all pivots share blocks: they are packed as if around one.
    (sorted_rows.where("asks").select(F.lit(0).alias("pivot"), "distance", "id", "vector").coalesce(max(1, sorted_rows.rdd.getNumPartitions() // 4))
     .mapInArrow(_pack, PACKED).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")).write.parquet(f"{folder}/queries"))

    def answered(ids: np.ndarray, best: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        row, place = np.nonzero(best[0] > -np.inf)
        return pa.record_batch([pa.array(ids[row]), pa.array(best[1][row, place]), pa.array(best[0][row, place].astype(np.int64))], ["query_id", "vec_id", "score"])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, queries, norms, away, best = None, None, None, None, None, None
        for batch in batches:
            low, high, norm, pivot = (batch.column(batch.schema.names.index(c)).to_numpy() for c in ("low", "high", "norm", "pivot"))
            column = {c: batch.column(batch.schema.names.index(c)) for c in ("query_ids", "queries", "ids", "vectors")}
            names = column["query_ids"].to_pylist()
            starts = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]]
            for a, b in zip(starts, [*starts[1:], len(names)], strict=True):
                if names[a] != current:
                    if current is not None:
                        yield answered(ids, best)
                    current, ids = names[a], np.frombuffer(names[a], np.int64)
                    queries = np.frombuffer(column["queries"][a].as_buffer(), float).reshape(len(ids), -1)
                    norms, away = (queries * queries).sum(axis=1), _distances(queries, pivots)
                    best = np.full((len(ids), k), -np.inf), np.zeros((len(ids), k), np.int64)
                at = away[:, pivot[a:b]]
                gap = np.maximum(np.maximum(low[a:b] - at, at - high[a:b]), 0)
                # Rounding of distances must never hide a vector.
                bound = (norms[:, None] + norm[a:b] - np.maximum(gap * (1 - 1e-9) - 1e-6, 0) ** 2) / 2 + 1e-6
                for i in np.argsort(gap.mean(axis=0), kind="stable"):
                    open_ = np.flatnonzero(bound[:, i] >= best[0][:, -1])
                    if len(open_):
                        there = np.frombuffer(column["ids"][a + int(i)].as_buffer(), np.int64)
                        scores = queries[open_] @ np.frombuffer(column["vectors"][a + int(i)].as_buffer(), float).reshape(len(there), -1).T
                        scores[ids[open_][:, None] == there] = -np.inf
                        top = _merge((best[0][open_], best[1][open_]), scores, there, k)
                        best[0][open_], best[1][open_] = top
        if current is not None:
            yield answered(ids, best)

    # A fixed set of queries against all rows, block by block.
    blocks = spark.read.parquet(f"{folder}/queries").crossJoin(spark.read.parquet(f"{folder}/annuli"))
    found = blocks.mapInArrow(expand, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches among all ``embeddings`` for every twentieth of them."""
    return search(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
