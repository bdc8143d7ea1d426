"""Benchmark passages inside training documents, found by winnowing.

Every text is reduced to fingerprints: of each window of consecutive words,
the least hash of its runs of five words.  Two texts that share a window share
its fingerprint, so joining fingerprints finds every shared window, and only the
words around a joined fingerprint are compared, word by word, to extend the hit.

Documents yield very many fingerprints, benchmarks few.  A bit map of fixed
size, filled from the benchmark's fingerprints, drops most others where they are
made; a benchmark too large for it makes the join larger, never wrong.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.textscan import (ALPHANUMERIC, UPPER_TO_LOWER, Slice, gram_hashes, mix, slices, sliding_minimum,
                                   span_hashes, words)
from lakeloom.session import new_run_folder
from lakeloom.tables import read_table

WINDOW_WORDS = 13
GRAM_WORDS = 5
BITS = 1 << 22

ANCHOR = pa.struct([("size", pa.int32()), ("position", pa.int32()), ("hash", pa.int64()), ("before", pa.int32()), ("context", pa.string())])
SCANNED = "n_words long, anchors array<struct<size:int,position:int,hash:long,before:int,context:string>>"


def fingerprints(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the least runs of words in each window of ``size`` words; windows don't cross rows."""
    k = min(GRAM_WORDS, size)
    width = size - k + 1
    grams = mix(gram_hashes(hashes, k) + np.uint64(size))
    least = sliding_minimum(grams, width)[:max(0, len(hashes) - size + 1)]
    row_ends = np.repeat(rows[1:], np.diff(rows))
    whole = np.arange(len(least)) + size <= row_ends[:len(least)]
    # A run is kept if it is the least of any whole window around it.
    around = np.full(len(grams) + width - 1, np.uint64(0))
    around[width - 1:width - 1 + len(least)] = np.where(whole, least, np.uint64(0))
    most = ~sliding_minimum(~around, width)[:len(grams)]
    kept = np.flatnonzero(most == grams)
    return kept, grams[kept]


def _scan(sizes_of: Callable[[np.ndarray], list[tuple[int, np.ndarray]]], known: dict[int, np.ndarray] | None):
    """A function from (id, text) batches to (id, number of words, fingerprints with the words around them)."""
    def anchors(part: Slice) -> tuple[np.ndarray, list[dict], np.ndarray]:
        folded = UPPER_TO_LOWER[part.data]
        found = words(part, ALPHANUMERIC)
        hashes = span_hashes(folded, found.starts, found.ends)
        counts, rows, at = np.diff(found.rows), [], []
        for size, wanted in sizes_of(counts):
            places, grams = fingerprints(hashes, found.rows, size)
            owner = np.searchsorted(found.rows, places, "right") - 1
            keep = wanted[owner]
            if known is not None:
                keep &= known[size][(grams & np.uint64(BITS - 1)).astype(np.int64)]
            reach = size - min(GRAM_WORDS, size)
            for i, h, row in zip(places[keep].tolist(), grams[keep].view(np.int64).tolist(), owner[keep].tolist(), strict=True):
                low, high = max(i - reach, int(found.rows[row])), min(i + size, int(found.rows[row + 1]))
                context = b" ".join(folded[s:e].tobytes() for s, e in zip(found.starts[low:high], found.ends[low:high], strict=True))
                rows.append({"size": size, "position": i - int(found.rows[row]), "hash": h, "before": i - low, "context": context.decode()})
                at.append(row)
        order = np.argsort(at, kind="stable")
        return counts, [rows[i] for i in order], np.bincount(np.asarray(at, np.int64), minlength=len(counts))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                counts, rows, per_row = anchors(part)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(per_row))), pa.int32()), pa.array(rows, ANCHOR))
                yield pa.record_batch([batch.column(0).slice(part.first, len(counts)), pa.array(counts, pa.int64()), lists], ["id", "n_words", "anchors"])
    return scan


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend joined fingerprints to the left and right; keep those that reach a whole window."""
    for batch in batches:
        row, item, size, position, before, context, item_before, item_context = (c.to_pylist() for c in batch.columns)
        out = []
        for i in range(len(row)):
            a, b = context[i].split(" "), item_context[i].split(" ")
            x, y = before[i], item_before[i]
            low = 0
            while low < min(x, y) and a[x - low - 1] == b[y - low - 1]:
                low += 1
            high = 0
            while high < min(len(a) - x, len(b) - y) and a[x + high] == b[y + high]:
                high += 1
            if low + high >= size[i]:
                out.append((row[i], item[i], position[i] - low, position[i] + high))
        columns = list(zip(*out, strict=True)) or [[]] * 4
        yield pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int32()),
                               pa.array(columns[3], pa.int32())], ["row", "item", "first", "until"])


def find_contamination(docs: DataFrame, items: DataFrame, share: float = 0.05, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark item.

    A passage is 13 consecutive words of an item, or all words of a shorter one.
    Words are runs of letters and digits with A-Z lower-cased; everything outside ASCII counts as a letter.

    Returns a row per row of ``docs``: the id, ``n_words``, ``n_hit``,
    ``item_ids`` (as sorted, distinct strings) and ``contaminated``: some word is
    hit, and at least ``share`` of them are.  Null texts have no words; repeated
    or null ids are judged row by row; items without an id or words find nothing.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    by_size = lambda counts: [(size, np.minimum(counts, WINDOW_WORDS) == size) for size in np.unique(np.minimum(counts, WINDOW_WORDS)).tolist() if size]
    wanted = (items.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).where("id is not null")
              .mapInArrow(_scan(by_size, None), f"id string, {SCANNED}").select("id", F.explode("anchors").alias("a")))

    known: dict[int, np.ndarray] = {}
    bits = wanted.select("a.size", F.col("a.hash").bitwiseAND(BITS - 1).cast("int").alias("bit")).distinct().toPandas()
    for size, group in bits.groupby("size"):
        known[int(size)] = np.zeros(BITS, bool)
        known[int(size)][group["bit"].to_numpy()] = True
    packed = spark.sparkContext.broadcast({size: np.packbits(bit) for size, bit in known.items()})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps = {size: np.unpackbits(bit).view(bool) for size, bit in packed.value.items()}
        yield from _scan(lambda counts: [(size, counts >= size) for size in maps], maps)(batches)

    path = new_run_folder(spark, "fingerprints")
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(scan, f"id {kind}, {SCANNED}")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    scanned = spark.read.parquet(path)

    mine = scanned.select("row", F.explode("anchors").alias("m")).select("row", "m.*")
    theirs = wanted.select(F.col("id").alias("item"), "a.size", "a.hash", F.col("a.before").alias("item_before"), F.col("a.context").alias("item_context"))
    hits = (mine.join(theirs, ["size", "hash"])
            .select("row", "item", "size", "position", "before", "context", "item_before", "item_context")
            .mapInArrow(_extend, "row long, item string, first int, until int"))
    # Spans in order of their first word; each adds what lies beyond those before it.
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["until"] - F.greatest(s["end"], x["first"]))).alias("n"),
                              F.greatest(s["end"], x["until"]).alias("end")))["n"]
    found = (hits.groupBy("row").agg(F.collect_set(F.struct("first", "until")).alias("spans"), F.array_sort(F.collect_set("item")).alias("item_ids"))
             .select("row", covered.cast("long").alias("n_hit"), "item_ids"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (scanned.select("row", "id", "n_words").join(found, "row", "left")
            .select(F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((n_hit > 0) & (n_hit >= F.lit(share) * F.col("n_words") - F.lit(1e-9))).alias("contaminated")))


def contamination_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which ``documents`` hold passages of ``benchmark``, and how much of each is covered."""
    found = find_contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
