"""Recurring lines dropped by template, found with a log-template tree.

A line's path down the tree is fixed in depth: its number of tokens, then its
leading tokens, where a token with a digit counts as a variable.  A leaf
holds templates: the remaining tokens, of which one stretch may vary, such as a
name or a date in words.  A template that recurs in enough documents is
boilerplate, and its lines are dropped, except in the first of these documents.

A line that recurs to the letter loses nothing by that, so a long one needs two
documents only.  Where something varies, more documents must show that it is a form.

Tasks turn lines into template keys; Spark counts documents per key with partial
sums, so a line found everywhere is one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.textscan import BASE, NOT_SPACE, Slice, mix, powers, slices, span_hashes, words
from lakeloom.session import new_run_folder
from lakeloom.tables import read_table

LEADING_TOKENS = 3
STRETCHES = 3
# Shorter lines must recur as they are, digits aside.
LEAST_GENERAL_TOKENS = 9
LEAST_DOCUMENTS = 10
# Bytes of constant text times documents that make an exact line recur.
LEAST_REPEATED_BYTES = 200
# Ordinary short lines are equal by chance: in a share of all documents that halves with so many bytes.
HALVING_BYTES = 2


def template_keys(part: Slice) -> tuple[np.ndarray, ...]:
    """Row, line number in the row, template key, bytes of constant words and whether anything varies, for each template of each line that has tokens."""
    found = words(part, NOT_SPACE)
    if not len(found.starts):
        return (*(np.zeros(0, np.int64),) * 4, np.zeros(0, bool))
    hashes = span_hashes(part.data, found.starts, found.ends)
    digits = np.concatenate(([0], np.cumsum((part.data >= 48) & (part.data <= 57))))
    letters = np.concatenate(([0], np.cumsum((part.data >= 128) | ((part.data | 32) >= 97) & ((part.data | 32) <= 122))))
    numbered = digits[found.ends] > digits[found.starts]
    worded = np.where(letters[found.ends] > letters[found.starts], found.ends - found.starts, 0)
    breaks = np.flatnonzero(part.data == 10)
    row = np.repeat(np.arange(len(found.rows) - 1), np.diff(found.rows))
    line = np.searchsorted(breaks, found.starts)
    first = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (line[1:] != line[:-1]))))
    size = np.diff(np.append(first, len(row)))
    place = np.arange(len(row)) - np.repeat(first, size)
    places = place.astype(np.uint64) * np.uint64(BASE)
    exact = np.add.reduceat(mix(hashes + places), first)
    terms = mix(np.where(numbered, np.uint64(1), hashes) + places)
    whole = np.add.reduceat(terms, first)
    constant = np.where(numbered, 0, worded)
    # Which stretch of the tail a token lies in; the leading tokens are in none.
    tail = np.maximum(size - LEADING_TOKENS, 1)
    stretch = np.where(place < LEADING_TOKENS, -1, (place - LEADING_TOKENS) * STRETCHES // np.repeat(tail, size))
    salts = powers(BASE, STRETCHES + 2)
    some = np.flatnonzero(np.logical_or.reduceat(numbered, first))
    keys, lines = [mix(exact + size.astype(np.uint64)), mix(whole + size.astype(np.uint64) + salts[STRETCHES + 1])[some]], [np.arange(len(first)), some]
    known = [np.add.reduceat(worded, first), np.add.reduceat(constant, first)[some]]
    general = np.flatnonzero(size >= LEAST_GENERAL_TOKENS)
    for k in range(STRETCHES):
        without = whole - np.add.reduceat(np.where(stretch == k, terms, np.uint64(0)), first)
        keys.append(mix(without + size.astype(np.uint64) + salts[k + 1])[general])
        lines.append(general)
        known.append(np.add.reduceat(np.where(stretch == k, 0, constant), first)[general])
    keys, lines, known = np.concatenate(keys), np.concatenate(lines), np.concatenate(known)
    before = np.searchsorted(breaks, part.offsets[:-1])
    return row[first][lines], (line[first] - before[row[first]])[lines], keys.view(np.int64), known, np.arange(len(keys)) >= len(first)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            row, line, key, constant, varies = template_keys(part)
            at = pa.array(row + part.first)
            yield pa.record_batch([batch.column(0).take(at), batch.column(2).take(at), pa.array(line, pa.int32()), pa.array(key), pa.array(constant, pa.int32()), pa.array(varies)],
                                  ["row", "id", "line", "template", "constant", "varies"])


def drop_recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, the text without lines whose template recurs.

    A template recurs in ``least_documents`` or more; for lines equal to the letter, fewer are
    enough the longer they are, down to two.  Short templates must also hold a share of all
    documents, and lines without a constant word never recur.  The document with the smallest id keeps its lines
    of the template.  Rows that share an id don't count as earlier than each other.

    Of a group of copies the first stays whole, and the others keep what only they have,
    which may be nothing.  Adds ``n_lines`` and ``n_dropped``, replacing columns of these names.  Null and empty
    texts stay as they are.  Equal rows count as one document.
    """
    spark = docs.sparkSession
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    path = new_run_folder(spark, "line-templates")
    (docs.where(F.length(text_col) > 0).select(row.alias("row"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
     .mapInArrow(_keys, f"row long, id {docs.schema[id_col].dataType.simpleString()}, line int, template long, constant int, varies boolean").write.parquet(path))
    lines = spark.read.parquet(path)
    # A document counts once for a template, however often it repeats the line.
    templates = (lines.where("constant > 0").select("template", "row", "id", "constant", "varies").distinct().groupBy("template")
                 .agg(F.count("*").alias("n"), F.min("id").alias("first"), F.max("constant").alias("constant"), F.max("varies").alias("varies")))
    enough = F.when(F.col("varies"), least_documents).otherwise(
        F.greatest(F.lit(2), F.least(F.lit(least_documents), F.ceil(LEAST_REPEATED_BYTES / F.col("constant")))))
    by_chance = lines.select("row").distinct().count() * F.pow(F.lit(0.5), F.col("constant") / HALVING_BYTES)
    recurring = templates.where((F.col("n") >= enough) & (F.col("n") >= by_chance)).select("template", "first")
    # A line that is the first of any of its templates stays.
    first = F.col("id").eqNullSafe(F.col("first"))
    dropped = (lines.select("template", "row", "id", "line").join(recurring, "template").groupBy(F.col("row").alias("_row"))
               .agg(F.array_except(F.collect_set(F.when(~first, F.col("line"))), F.collect_set(F.when(first, F.col("line")))).alias("_dropped"))
               .where(F.size("_dropped") > 0))

    def kept(text: Column) -> Column:
        return F.array_join(F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains("_dropped", i)), "\n")

    text = F.col(text_col)
    joined = docs.withColumn("_row", row).join(dropped, "_row", "left")
    changed = F.col("_dropped").isNotNull()
    return (joined.withColumns({
        "n_lines": F.when(text.isNull(), 0).otherwise(F.length(text) - F.length(F.translate(text, "\n", "")) + 1),
        "n_dropped": F.when(changed, F.size("_dropped")).otherwise(0),
        text_col: F.when(changed, kept(text)).otherwise(text)}).drop("_row", "_dropped"))


def recurring_lines_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` without recurring lines."""
    return drop_recurring_lines(read_table(spark, sf_dir, "documents")).select("doc_id", "n_lines", "n_dropped", "text")
