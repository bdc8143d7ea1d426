"""Vectorised scans over the text column of an Arrow batch.

The operators of this package read whole texts inside Spark tasks.  These
helpers view a text column as one array of UTF-8 bytes and find words,
hash them and hash runs of them with numpy, so that no Python code runs per
word.  A slice of rows is scanned at a time, which bounds a task's memory by
``SLICE_BYTES`` or by its longest text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scans hold some fifty times a slice, and a Python worker keeps much of what it once held.
SLICE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

UPPER_TO_LOWER = np.arange(256, dtype=np.uint8)
UPPER_TO_LOWER[65:91] += 32

# Letters, digits and everything outside ASCII.
ALPHANUMERIC = np.ones(256, bool)
ALPHANUMERIC[0x00:0x30] = ALPHANUMERIC[0x3A:0x41] = ALPHANUMERIC[0x5B:0x61] = ALPHANUMERIC[0x7B:0x80] = False
# Everything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

_powers = {}


class Slice(NamedTuple):
    """Consecutive rows of a batch: their bytes end to end, and where each row begins (one more entry than rows)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice in order; row ``i`` owns those from ``rows[i]`` up to ``rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def powers(base: int, n: int) -> np.ndarray:
    """At least ``n`` successive powers of ``base`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """The rows of a string or binary column, a bounded number of bytes at a time; null counts as empty."""
    kind = pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else pa.large_string()
    column = pc.fill_null(column.cast(kind), b"" if kind == pa.large_binary() else "")
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield Slice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all the others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def words(part: Slice, kept: np.ndarray) -> Words:
    """Maximal runs of the byte values marked in ``kept``, never across rows."""
    inside = kept[part.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[part.offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1] if len(inside) else inside
    after = np.concatenate((inside[1:], [False])) & ~edge[1:] if len(inside) else inside
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, part.offsets))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data))[:len(data)], out=sums[1:])
    return sums


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal bytes give equal hashes wherever they lie."""
    sums = prefix_sums(data)
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` consecutive hashes (none for fewer)."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    grams = hashes[:n].copy()
    for j in range(1, k):
        grams *= np.uint64(BASE)
        grams += hashes[j:j + n]
    return mix(grams)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    least, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:len(least) - step], least[step:])
        covered += step
    return least
