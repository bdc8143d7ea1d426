"""Stretches of a text that repeat themselves word by word, found and collapsed.

Generated or broken pages often say the same few words over and over.  Such a
run has a period: words that many places apart are identical.  All runs of
a text come from its dictionary of basic factors, which names the stretches of 1, 2,
4, 8, ... words so that equal ones share a name:

1. A run whose period lies between two and four times a power of two holds, within its
   first period, a factor of that length that begins at a multiple of it.
2. The factor comes back one period later.  Its occurrences at such distances form
   arithmetic progressions, and each distance in them is proposed as a period.
3. A proposed pair of places is extended to both sides, by factors of falling
   length, until the words differ.  Equal stretches are one run, with the smallest period.

Factors that occur once in their document propose nothing and cannot be extended over, so
only repeated ones are named, and most texts are done after a few lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.textscan import NOT_SPACE, Slice, mix, slices, span_hashes, words

LEAST_WORDS = 12
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Runs(NamedTuple):
    """Runs from ``starts`` up to ``ends``, in order of start and period."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray


def factor_names(codes: np.ndarray) -> list[np.ndarray]:
    """For each power-of-two length, a number for the factor at each place.

    Repeated factors share a number from 0 on; a factor that occurs once has a
    negative one of its own.  Codes below 0 mark borders, which no factor spans.
    """
    single = -1 - np.arange(len(codes) + 1)
    at, names = np.flatnonzero(codes >= 0), []
    keys, width = codes[at], 1
    while len(at):
        _, name, uses = np.unique(keys, return_inverse=True, return_counts=True)
        again = uses[name] > 1
        at, name = at[again], name[again]
        level = single.copy()
        level[at] = name
        names.append(level)
        after = level[np.minimum(at + width, len(codes))]
        both = after >= 0
        at, keys = at[both], name[both] * len(codes) + after[both]
        width *= 2
    return names


def _proposals(level: np.ndarray, length: int, nearest: int, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of aligned factors, each with one of its occurrences from ``nearest`` up to twice as many words later.

    Pairs within a known run of a period up to ``length`` are left out: the distance is a multiple of that period.
    """
    at = np.flatnonzero(level[:-1] >= 0)
    keys = np.sort(level[at] * len(level) + at)
    anchors = at[at % length == 0]
    first, last = (np.searchsorted(keys, level[anchors] * len(level) + np.minimum(anchors + d, len(level) - 1)) for d in (nearest, 2 * nearest))
    found = last - first
    a = np.repeat(anchors, found)
    b = keys[np.arange(len(a)) + np.repeat(first - np.cumsum(found) + found, found)] % len(level)
    new = b + length > covered[a]
    return a[new], b[new]


def _extended(names: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> Runs:
    """The widest stretches around pairs of places in which words ``b - a`` apart are identical."""
    right, left = a.copy(), a.copy()
    period = b - a
    for k in range(len(names) - 1, -1, -1):
        step = 1 << k
        right += step * (names[k][right] == names[k][right + period])
        before = np.maximum(left - step, 0)
        left -= step * ((left >= step) & (names[k][before] == names[k][before + period]))
    return Runs(left, right + period, period)


def find_runs(codes: np.ndarray) -> Runs:
    """All stretches of at least two periods that no neighbour extends, each with its smallest period.

    Equal words have equal codes; codes below 0 are borders.
    """
    names = factor_names(codes)
    starts, ends, periods = (np.zeros(0, np.int64) for _ in range(3))
    nearest = 1
    while True:
        # Factors of half the smallest period sought.
        k = max(0, nearest.bit_length() - 2)
        if k >= len(names):
            break
        length = 1 << k
        covered = np.zeros(len(codes) + 1, np.int64)
        short = periods <= length
        np.maximum.at(covered, starts[short], ends[short])
        found = _extended(names, *_proposals(names[k], length, nearest, np.maximum.accumulate(covered)))
        whole = found.ends - found.starts >= 2 * found.periods
        starts, ends, periods = (np.concatenate((x, y[whole])) for x, y in zip((starts, ends, periods), found, strict=True))
        order = np.lexsort((periods, ends, starts))
        starts, ends, periods = starts[order], ends[order], periods[order]
        new = np.ones(len(starts), bool)
        new[1:] = (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1])
        starts, ends, periods = starts[new], ends[new], periods[new]
        nearest *= 2
    order = np.lexsort((periods, starts))
    return Runs(starts[order], ends[order], periods[order])


def _collapse(part: Slice, least_words: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each row of a slice, and its text without their later periods."""
    found = words(part, NOT_SPACE)
    n, n_rows = len(found.starts), len(found.rows) - 1
    row = np.repeat(np.arange(n_rows), np.diff(found.rows))
    # A border before each row, and names that differ between rows.
    place = np.arange(n) + row + 1
    codes = np.full(n + n_rows + 1, -1, np.int64)
    hashes = mix(span_hashes(part.data, found.starts, found.ends) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    codes[place] = (hashes >> np.uint64(1)).astype(np.int64)
    runs = find_runs(codes)
    long = runs.ends - runs.starts >= least_words
    starts, ends, periods = (x[long] for x in runs)

    borders = found.rows[:-1] + np.arange(n_rows)
    owner = np.searchsorted(borders, starts) - 1
    values = pa.StructArray.from_arrays([starts - borders[owner] - 1, ends - starts, periods], fields=list(RUN))
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n_rows + 1)), pa.int32()), values)

    depth = np.bincount(starts + periods, minlength=len(codes) + 1) - np.bincount(ends, minlength=len(codes) + 1)
    kept = np.cumsum(depth)[place] == 0
    begins, sizes, row = found.starts[kept], (found.ends - found.starts)[kept] + 1, row[kept]
    # Each word with the byte after it, which becomes a space, or goes after a row's last word.
    to = np.cumsum(sizes)
    source = np.arange(int(sizes.sum())) + np.repeat(begins - to + sizes, sizes)
    text = np.append(part.data, np.uint8(32))[source]
    text[to - 1] = 32
    last = np.ones(len(row), bool)
    last[:-1] = row[1:] != row[:-1]
    text = np.delete(text, to[last] - 1)
    offsets = np.concatenate(([0], np.cumsum(np.bincount(row, sizes - last, n_rows)))).astype(np.int32)
    return lists, pa.Array.from_buffers(pa.string(), n_rows, [None, pa.py_buffer(offsets), pa.py_buffer(text)])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Find where each text repeats itself, and keep one period of each run.

    Words are separated by ASCII white space.  Returns a row per row of ``docs``: the
    id, ``runs`` (array of ``start`` in words from 0, ``length`` and ``period``, by start and
    period) and ``collapsed``, the words left, joined by one space.  A run has at
    least ``least_words`` words and two whole periods.  A word goes if it lies behind the first period of
    any run.  Null and empty texts have no runs and collapse to the empty text.  Rows
    are judged one by one, repeated rows and rows without an id too; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                lists, texts = _collapse(part, least_words)
                yield pa.record_batch([batch.column(0).slice(part.first, len(lists)), lists, texts], ["id", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
            .select(F.col("id").alias(id_col), "runs", "collapsed"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and SHA-256 digests of all runs and of the collapsed text.

    Of runs of equal length the first counts, then the one with the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return (collapse_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
