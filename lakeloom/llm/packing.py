"""Token sequences of fixed length for training, packed with minimum bin slack.

Documents become tokens with an end mark.  Whole sequences' worth of a long document are cut
off at once; the rests wait in a window.  Each next sequence starts with the longest rest that waits.
A subset sum over the other lengths, with one bit for each possible filling, finds the multiset
of rests that comes closest to the capacity, and how many of each length it takes is traced
back.  With thousands of rests in the window nearly every sequence is filled exactly.  What
a sequence still lacks is cut off the longest rest, so nothing is padded.

Every task packs its own documents as they stream by.  Its last tokens go into sequences of a
power of two, which need no padding either.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.bpe import WORDS, arc_labels, read_tokenizer
from lakeloom.tables import read_table

SEQUENCE_TOKENS = 1024
WINDOW_TOKENS = 1 << 22
END_MARK = 0
HELD_TOKENS = 1 << 20
ROWS_AT_ONCE = 256


class Piece(NamedTuple):
    """Consecutive tokens of a document, from its token ``start`` on; ``whole`` is how many it has."""

    doc: object
    start: int
    tokens: np.ndarray
    whole: int


def closest_filling(lengths: list[tuple[int, int]], room: int) -> list[int]:
    """The lengths, each used up to its count, whose sum comes closest to ``room`` without exceeding it."""
    # Bit s of ``reached`` says that some multiset of the lengths seen so far adds up to s.
    reached, within, stages = 1, (2 << room) - 1, []
    for length, count in lengths:
        stages.append((length, reached))
        more = reached
        for _ in range(min(count, room // length)):
            more = more << length & within
            reached |= more
        if reached >> room:
            break
    at, chosen = reached.bit_length() - 1, []
    for length, before in reversed(stages):
        while not before >> at & 1:
            chosen.append(length)
            at -= length
    return chosen


class Window:
    """Pieces that wait for a sequence, by length."""

    def __init__(self) -> None:
        self.waiting: dict[int, list[Piece]] = {}
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        self.waiting.setdefault(len(piece.tokens), []).append(piece)
        self.tokens += len(piece.tokens)

    def _take(self, length: int) -> Piece:
        same = self.waiting[length]
        piece = same.pop()
        if not same:
            del self.waiting[length]
        self.tokens -= length
        return piece

    def sequence(self, capacity: int) -> list[Piece]:
        """Pieces of exactly ``capacity`` tokens; at least as many must wait."""
        room, taken = capacity, []
        longest = max(self.waiting)
        if longest <= room:
            taken.append(self._take(longest))
            room -= longest
        others = sorted(((n, len(same)) for n, same in self.waiting.items() if n <= room), reverse=True)
        for length in closest_filling(others, room):
            taken.append(self._take(length))
            room -= length
        if room:
            # Whatever still waits is longer than the gap, or it would have filled it.
            piece = self._take(max(self.waiting))
            taken.append(piece._replace(tokens=piece.tokens[:room]))
            self.add(piece._replace(start=piece.start + room, tokens=piece.tokens[room:]))
        return taken


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> Callable[[str], np.ndarray]:
    """Text to vocabulary ids for a byte-level BPE file in JSON whose ids follow the order of its merges."""
    special = {t["content"]: t["id"] for t in json.loads(tokenizer)["added_tokens"]}
    labels, begins = arc_labels(tokenizer)
    data = labels.tobytes()
    ranks = {data[a:b]: i for i, (a, b) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)) if i not in special.values()}
    fast = tiktoken.Encoding("packing", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=special)
    whole = tokenizers.Tokenizer.from_str(tokenizer)

    def encode(text: str) -> np.ndarray:
        try:
            return np.asarray(fast.encode_to_numpy(text, allowed_special="all"), np.uint32)
        except ValueError:  # its pattern search gives up on white space of very many signs
            return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)
    return encode


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document's tokens, with an end mark after the last, into sequences of SEQUENCE_TOKENS.

    Returns a row per piece: the id, ``start`` (the document's tokens before it), ``tokens`` (their ids as
    little-endian unsigned 32-bit numbers), ``doc_tokens`` (of the whole document, with its end mark), ``sequence_id`` and ``offset``
    (place in the sequence).  A sequence is full, or at the end of a task's rows a smaller power of two.  A null text
    counts as empty and is an end mark alone.  Repeated rows, and rows without an id, are packed like any other.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, window = encoder(spec.value), Window()
        sequence = TaskContext.get().partitionId() << 40
        columns, held = tuple([] for _ in range(6)), 0

        def place(pieces: list[Piece]) -> None:
            nonlocal sequence, held
            offset = 0
            for piece in pieces:
                row = piece.doc, piece.start, piece.tokens.tobytes(), piece.whole, sequence, offset
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
                offset += len(piece.tokens)
            sequence += 1
            held += offset

        def full() -> pa.RecordBatch:
            nonlocal held
            kinds = id_kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()
            out = pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                                  ["id", "start", "tokens", "doc_tokens", "sequence_id", "offset"])
            for column in columns:
                column.clear()
            held = 0
            return out

        id_kind = pa.null()
        for batch in batches:
            id_kind = batch.schema.field(0).type
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                for doc, text in zip(*(batch.column(c).slice(first, ROWS_AT_ONCE).to_pylist() for c in (0, 1)), strict=True):
                    tokens = np.append(encode(text or ""), np.uint32(END_MARK))
                    cut = len(tokens) - len(tokens) % SEQUENCE_TOKENS
                    for start in range(0, cut, SEQUENCE_TOKENS):
                        place([Piece(doc, start, tokens[start:start + SEQUENCE_TOKENS], len(tokens))])
                    if cut < len(tokens):
                        window.add(Piece(doc, cut, tokens[cut:].copy(), len(tokens)))
                    if window.tokens > WINDOW_TOKENS:
                        while window.tokens > WINDOW_TOKENS // 2:
                            place(window.sequence(SEQUENCE_TOKENS))
                    if held > HELD_TOKENS:
                        yield full()
        while window.tokens:
            place(window.sequence(min(SEQUENCE_TOKENS, 1 << window.tokens.bit_length() - 1)))
        if held:
            yield full()

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, start long, tokens binary, doc_tokens long, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))


def packed_sequences_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of ``documents`` lies in the packed sequences, with a checksum of its tokens."""
    return pack(read_table(spark, sf_dir, "documents"), read_tokenizer()).select(
        "doc_id", "start", F.expr("octet_length(tokens) div 4").alias("length"), F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
