"""Passages that occur in an earlier document, removed byte by byte.

A byte goes if it lies in a string of ``SPAN`` bytes that also starts in a document
with a smaller id.  Suffix sorting brings equal strings together, in shards:

1. Each text is cut into pieces by content: every start of a string belongs to
   the piece of the least hash within that string, so equal strings fall into
   pieces of the same hash wherever they occur.
2. Hashes seen in one text only are dropped.  Of the pieces left, a group of texts
   sends each distinct one once, with its smallest document.
3. Per shard of hashes, the distinct pieces' suffixes are sorted by induction.
   Neighbours that share ``SPAN`` bytes form a group with a smallest document.
4. A piece goes whole from all but its smallest document, and from that one where
   another piece's document is smaller still.

A passage found everywhere is one piece in its shard, however many texts have it.
Texts are shuffled once, into groups, and each step cuts them again: that takes less
time than storing the places of all pieces takes disk.  What groups and shards tell each other is packed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.induced_sort import suffix_order
from lakeloom.llm.textscan import INVERSE, Slice, mix, powers, prefix_sums, slices, sliding_minimum, span_hashes
from lakeloom.tables import read_table

SPAN = 50
GRAM = 16
LONGEST_PIECE = 250
# Bytes of text for each group, each shard of pieces and each shard of bare hashes.
GROUP_BYTES = 4 << 20
SHARD_BYTES = 4 << 20
HASH_SHARD_BYTES = 64 << 20

HASHES = pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("hashes", pa.binary())])
CONTENTS = pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("ids", pa.binary()), ("hashes", pa.binary()), ("sizes", pa.binary()), ("content", pa.binary())])
FOUND = pa.schema([("part", pa.int64()), ("whole", pa.binary()), ("codes", pa.binary()), ("firsts", pa.binary()), ("ends", pa.binary())])
KEPT = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def pieces(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first string start (in the slice) and number of string starts of each piece; strings don't cross rows."""
    n = len(part.data) - SPAN + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    sums = prefix_sums(part.data)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * powers(INVERSE, len(part.data) + 1)[:len(part.data) - GRAM + 1])
    least = sliding_minimum(grams, SPAN - GRAM + 1)
    left = np.repeat(part.offsets[1:], np.diff(part.offsets))[:n] - np.arange(n)
    row_start = np.zeros(n + SPAN, bool)
    row_start[part.offsets] = True
    cut = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | row_start[1:n])))
    sizes = np.diff(np.append(cut, n))
    # Starts too near the end of their row come last in it, and are taken off.
    sizes = np.minimum(sizes, left[cut] - SPAN + 1)
    cut, sizes = cut[sizes > 0], sizes[sizes > 0]
    parts = -(-sizes // LONGEST_PIECE)
    again = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(cut, parts) + again * LONGEST_PIECE
    # The least of many hashes is small; mixed again, pieces spread evenly over shards.
    return mix(least[starts]), starts, np.minimum(np.repeat(sizes, parts) - again * LONGEST_PIECE, LONGEST_PIECE)


class Pieces(NamedTuple):
    """Pieces of a group's texts: hash, digest of the bytes, document, and where they lie in the texts put end to end."""

    keys: np.ndarray
    codes: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _cut(texts: pa.Table) -> tuple[list[Slice], Pieces]:
    """The slices of a group's texts and the pieces of those that have an id."""
    ids = texts.column("id").combine_chunks()
    known, ids = ids.is_valid().to_numpy(zero_copy_only=False), pc.fill_null(ids, 0).to_numpy()
    parts, found, base = list(slices(texts.column("text").combine_chunks())), [], 0
    for part in parts:
        keys, starts, sizes = pieces(part)
        row = np.searchsorted(part.offsets, starts, "right") - 1 + part.first
        keys, starts, ends, row = (x[known[row]] for x in (keys, starts, starts + sizes + SPAN - 1, row))
        found.append((keys, span_hashes(part.data, starts, ends), ids[row], starts + base, ends + base))
        base += len(part.data)
    return parts, Pieces(*(np.concatenate(x) for x in zip(*found, strict=True)))


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the end."""
    return np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])) if len(values) else np.zeros(1, np.int64)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _places(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash, and 32 bits of it, which rarely let different hashes of a shard pass as equal."""
    return (keys & np.uint64(0xFFFFFFFF)) % np.uint64(shards) << np.uint64(32) | keys >> np.uint64(32)


def _hashes(texts: pa.Table, shards: int) -> pa.Table:
    """The hashes of a group's pieces by shard, those of several documents twice."""
    found = _cut(texts)[1]
    places = _places(found.keys, shards)
    order = np.lexsort((found.ids, places))
    edges = _runs(places[order])
    several = found.ids[order[edges[:-1]]] < found.ids[order[edges[1:] - 1]]
    places = np.repeat(places[order[edges[:-1]]], 1 + several)
    edges = _runs(places >> np.uint64(32))
    held = places.astype(np.uint32)
    return pa.table([pa.array((places[edges[:-1]] >> np.uint64(32)).astype(np.int64)), pa.array(np.full(len(edges) - 1, texts.column("part")[0].as_py())),
                     pa.array([held[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())], schema=HASHES)


def _shared(table: pa.Table) -> pa.Table:
    """Of each group's hashes, those that other documents have too."""
    held = _joined(table.column("hashes"), np.uint32)
    order = np.argsort(held, kind="stable")
    again = held[order[1:]] == held[order[:-1]]
    shared = np.zeros(len(held), bool)
    shared[order[1:][again]] = shared[order[:-1][again]] = True
    ends = np.cumsum(pc.binary_length(table.column("hashes")).to_numpy() // 4)
    hashes = [np.unique(x[s]).tobytes() for x, s in zip(np.split(held, ends[:-1]), np.split(shared, ends[:-1]), strict=True)]
    return pa.table([table.column("shard"), table.column("part"), pa.array(hashes, pa.binary())], schema=HASHES)


def _contents(texts: pa.Table, shared: pa.Table, hash_shards: int, shards: int) -> pa.Table:
    """The bytes of a group's distinct shared pieces by shard, each with its smallest document."""
    if not texts.num_rows or not shared.num_rows:
        return CONTENTS.empty_table()
    parts, found = _cut(texts)
    known = [np.frombuffer(x, np.uint32) | np.uint64(shard) << np.uint64(32) for shard, x in zip(*(shared.column(c).to_pylist() for c in ("shard", "hashes")), strict=True)]
    found = Pieces(*(x[np.isin(_places(found.keys, hash_shards), np.concatenate(known))] for x in found))
    order = np.lexsort((found.ids, found.codes))
    least = order[_runs(found.codes[order])[:-1]]
    shard = (found.keys[least] % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    least, shard = least[order], shard[order]
    data = np.concatenate([part.data for part in parts]).tobytes()
    ids, hashes, sizes = found.ids[least], (found.keys[least] >> np.uint64(32)).astype(np.uint32), (found.ends - found.starts)[least].astype(np.uint16)
    starts, ends, edges = found.starts[least].tolist(), found.ends[least].tolist(), _runs(shard)
    packed = [(*(x[a:b].tobytes() for x in (ids, hashes, sizes)), b"".join([data[x:y] for x, y in zip(starts[a:b], ends[a:b], strict=True)]))
              for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
    return pa.table([pa.array(shard[edges[:-1]]), pa.array(np.full(len(packed), texts.column("part")[0].as_py())),
                     *(pa.array([x[k] for x in packed], pa.binary()) for k in range(4))], schema=CONTENTS)


def _earlier(table: pa.Table) -> pa.Table:
    """What each group loses of its pieces in a shard: some whole, of others the runs of bytes that a document before their smallest has too."""
    ids, hashes, sizes = (_joined(table.column(c), kind) for c, kind in (("ids", np.int64), ("hashes", np.uint32), ("sizes", np.uint16)))
    where = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    contents = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(where), pa.py_buffer(b"".join(table.column("content").to_pylist()))])
    encoded = contents.dictionary_encode()
    distinct, piece = encoded.dictionary.to_pylist(), encoded.indices.to_numpy()
    order = np.lexsort((ids, piece))
    least = order[_runs(piece[order])[:-1]]
    # Only pieces of one hash can share strings; those that are alone with theirs come last and aren't sorted.
    _, number, count = np.unique(hashes[least], return_inverse=True, return_counts=True)
    order = np.argsort(count[number] == 1, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    distinct, piece, smallest, compared = [distinct[i] for i in order.tolist()], place[piece], ids[least[order]], int((count[number] > 1).sum())
    lengths = np.array([len(x) for x in distinct], np.int64)
    text = np.frombuffer(b"\0".join(distinct) + b"\0", np.uint8)
    begins = np.cumsum(lengths + 1) - lengths - 1
    owner = np.repeat(np.arange(len(distinct)), lengths + 1)
    order = suffix_order(text[:begins[compared - 1] + lengths[compared - 1] + 1], SPAN) if compared else np.zeros(0, np.int64)
    inside = np.arange(len(text)) <= np.repeat(begins + lengths - SPAN, lengths + 1)
    order = order[inside[order]]  # strings that end within their piece
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    eight = np.lib.stride_tricks.as_strided(padded, (len(text), 8), (1, 1)).copy().view(np.uint64)[:, 0]
    new = np.zeros(len(order), bool)
    new[:1] = True
    for shift in [*range(0, SPAN - 8, 8), SPAN - 8]:
        words = eight[order + shift]
        new[1:] |= words[1:] != words[:-1]
    group = np.flatnonzero(new)
    hit = np.zeros(len(text) + 1, bool)
    first = smallest[owner[order]]
    hit[order] = np.repeat(np.minimum.reduceat(first, group), np.diff(np.append(group, len(order)))) < first

    # No string starts at a piece's last bytes, so runs end within their piece.
    opening = np.flatnonzero(hit & ~np.concatenate(([False], hit[:-1])))
    closing = np.flatnonzero(hit & ~np.append(hit[1:], False))
    firsts, ends = ((x - begins[owner[opening]]).astype(np.int32) for x in (opening, closing + SPAN))
    edges = np.searchsorted(owner[opening], np.arange(len(distinct) + 1))
    codes, whole = span_hashes(text, begins, begins + lengths), ids > smallest[piece]
    found, last = [], 0
    for part, size in zip(table.column("part").to_pylist(), (pc.binary_length(table.column("ids")).to_numpy() // 8).tolist(), strict=True):
        mine, gone = piece[last:last + size], whole[last:last + size]
        last += size
        rest = mine[~gone]
        rest = rest[edges[rest + 1] > edges[rest]]
        runs = np.concatenate([np.arange(edges[x], edges[x + 1]) for x in rest.tolist()]) if len(rest) else np.zeros(0, np.int64)
        if gone.any() or len(runs):
            found.append((part, *(x.tobytes() for x in (codes[mine[gone]], codes[owner[opening[runs]]], firsts[runs], ends[runs]))))
    return pa.table([pa.array([x[k] for x in found], f.type) for k, f in enumerate(FOUND)], schema=FOUND)


def _strip(texts: pa.Table, lost: pa.Table) -> pa.Table:
    """A group's texts without what earlier documents have, in the group or outside."""
    if not texts.num_rows:
        return KEPT.empty_table()
    parts, found = _cut(texts)
    order = np.lexsort((found.ids, found.codes))
    edges = _runs(found.codes[order])
    whole = np.isin(found.codes, _joined(lost.column("whole"), np.uint64))
    whole[order] |= found.ids[order] > np.repeat(found.ids[order[edges[:-1]]], np.diff(edges))
    # The other pieces lose runs of bytes, each piece all runs of its digest.
    codes, firsts, ends = (_joined(lost.column(c), kind) for c, kind in (("codes", np.uint64), ("firsts", np.int32), ("ends", np.int32)))
    order, rest = np.argsort(codes, kind="stable"), np.flatnonzero(~whole)
    low, high = (np.searchsorted(codes[order], found.codes[rest], side) for side in ("left", "right"))
    count = high - low
    run = order[np.arange(int(count.sum())) + np.repeat(low - np.cumsum(count) + count, count)]
    begin = np.repeat(found.starts[rest], count)
    firsts, ends = np.concatenate((found.starts[whole], begin + firsts[run])), np.concatenate((found.ends[whole], begin + ends[run]))

    stripped, base = [], 0
    for part in parts:
        n = len(part.data)
        here = (firsts >= base) & (firsts < base + n)
        gone = np.cumsum(np.bincount(firsts[here] - base, minlength=n + 1) - np.bincount(ends[here] - base, minlength=n + 1))[:n] > 0
        base += n
        row_start = np.zeros(n + 1, bool)
        row_start[part.offsets] = True
        opening = gone & (row_start[:n] | ~np.concatenate(([False], gone[:-1])))
        removed, spans = (np.diff(np.concatenate(([0], np.cumsum(x)))[part.offsets]) for x in (gone, opening))
        sizes = np.diff(part.offsets)
        where = np.concatenate(([0], np.cumsum(sizes - removed))).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(where), pa.py_buffer(part.data[~gone].tobytes())])
        ids = texts.column("id").combine_chunks().slice(part.first, len(sizes))
        stripped.append(pa.record_batch([ids, pa.array(sizes), pa.array(removed), pa.array(spans), kept], schema=KEPT))
    return pa.Table.from_batches(stripped, KEPT)


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'long'}" for f in schema)


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove from each text the strings of SPAN bytes that a document with a smaller id has too.

    Strings are those of the texts as given, in UTF-8.  Returns a row per row of
    ``docs``: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept`` (the bytes left).
    A null text is empty.  Rows without an id stay whole and make no other row lose
    anything; rows that share an id don't count as earlier than each other.  Ids are whole numbers.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups, shards, hash_shards = (max(8, -(-size // most)) for most in (GROUP_BYTES, SHARD_BYTES, HASH_SHARD_BYTES))
    # All steps read the same groups, which Spark shuffles once.
    texts = docs.select(F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(groups)).alias("part"), F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text")).groupBy("part")
    shared = (texts.applyInArrow(lambda part: _hashes(part, hash_shards), _ddl(HASHES))
              .groupBy("shard").applyInArrow(_shared, _ddl(HASHES)))
    lost = (texts.cogroup(shared.groupBy("part")).applyInArrow(lambda part, known: _contents(part, known, hash_shards, shards), _ddl(CONTENTS))
            .groupBy("shard").applyInArrow(_earlier, _ddl(FOUND)))
    return texts.cogroup(lost.groupBy("part")).applyInArrow(_strip, _ddl(KEPT)).withColumnRenamed("id", id_col)


def repeated_spans_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each of ``documents`` repeats earlier ones, and a digest of what is left."""
    return (remove_repeated_spans(read_table(spark, sf_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
