"""Numbers of word pieces from a longest-match automaton, without building the pieces.

The automaton is a trie of the vocabulary with failure links.  Where a word can't
go on from a node, the link leads to what remains after the longest pieces are cut
off the front, and the node knows how many those are.  So a word is read once,
from left to right, and only numbers are added up.  All distinct words of a
slice of text move through the automaton together.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.bpe import BYTE_OF, read_tokenizer
from lakeloom.llm.textscan import ALPHANUMERIC, NOT_SPACE, UPPER_TO_LOWER, Slice, slices, span_hashes, words
from lakeloom.llm.trie import Trie
from lakeloom.tables import read_table

WORD_END = b"\xff"  # never part of UTF-8
NOWHERE = 0


class PieceCounter:
    """Counts the pieces of words under greedy longest match; a word that can't be covered is one unknown piece."""

    def __init__(self, pieces: list[bytes]):
        self.trie = trie = Trie(pieces)
        self.link, self.popped = np.zeros(trie.size, np.int64), np.zeros(trie.size, np.int64)
        level = np.flatnonzero(trie.parent == 1)
        children = np.argsort(trie.parent, kind="stable")
        first = np.searchsorted(trie.parent[children], np.arange(trie.size + 1))
        while len(level):
            node, popped = self.link[trie.parent[level]], self.popped[trie.parent[level]].copy()
            node, popped = self._move(node, popped, trie.byte[level])
            ends = trie.piece[level] >= 0
            self.link[level], self.popped[level] = np.where(ends, 1, node), np.where(ends, 1, popped)
            sizes = first[level + 1] - first[level]
            level = children[np.repeat(first[level] - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))]

    def _move(self, node: np.ndarray, popped: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one byte in each lane, following links as far as needed; NOWHERE if no piece fits."""
        following = self.trie.step(node, byte).astype(np.int64)
        stuck = np.flatnonzero((following == 0) & (node != NOWHERE))
        node = node.copy()
        while len(stuck):
            popped[stuck] += self.popped[node[stuck]]
            node[stuck] = self.link[node[stuck]]
            following[stuck] = self.trie.step(node[stuck], byte[stuck])
            stuck = stuck[(following[stuck] == 0) & (node[stuck] != NOWHERE)]
        return following, popped

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each span of ``data``, a mark for the word's end appended."""
        node, popped = np.ones(len(starts), np.int64), np.zeros(len(starts), np.int64)
        lane, step = np.arange(len(starts)), 0
        while len(lane):
            at = starts[lane] + step
            over = at >= ends[lane]
            byte = np.where(over, WORD_END[0], data[np.minimum(at, len(data) - 1)])
            node[lane], popped[lane] = self._move(node[lane], popped[lane], byte)
            lane, step = lane[~over & (node[lane] != NOWHERE)], step + 1
        lane = np.flatnonzero(node > 1)
        while len(lane):
            popped[lane] += self.popped[node[lane]]
            node[lane] = self.link[node[lane]]
            lane = lane[node[lane] > 1]
        return np.where(node == NOWHERE, 1, popped)


def vocabulary(tokenizer: str) -> list[bytes]:
    """Pieces of a tokenizer file whose words end in ``</w>``, as bytes."""
    spec = json.loads(tokenizer)
    special = {t["content"] for t in spec["added_tokens"]}
    names = [name for name in spec["model"]["vocab"] if name not in special]
    return [bytes(BYTE_OF[c] for c in name.removesuffix("</w>")) + (WORD_END if name.endswith("</w>") else b"") for name in names]


@lru_cache(maxsize=2)
def piece_counter(tokenizer: str) -> PieceCounter:
    return PieceCounter(vocabulary(tokenizer))


def _count(part: Slice, counter: PieceCounter) -> tuple[np.ndarray, np.ndarray]:
    folded = UPPER_TO_LOWER[part.data]
    n_words = n_pieces = np.zeros(len(part.offsets) - 1, np.int64)
    for kept in (ALPHANUMERIC, NOT_SPACE & ~ALPHANUMERIC):
        found = words(part, kept)
        _, first, code = np.unique(span_hashes(folded, found.starts, found.ends), return_index=True, return_inverse=True)
        pieces = np.concatenate(([0], np.cumsum(counter.count(folded, found.starts[first], found.ends[first])[code])))
        n_words, n_pieces = n_words + np.diff(found.rows), n_pieces + np.diff(pieces[found.rows])
    return n_words, n_pieces


def count_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_words`` and ``n_pieces`` of every row.

    Words are runs of letters and digits, and runs of other signs, with A-Z lower-cased.
    Null and empty texts have none.  ``tokenizer`` is the text of the vocabulary's file.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                n_words, n_pieces = _count(part, piece_counter(spec.value))
                yield pa.record_batch([batch.column(0).slice(part.first, len(n_words)), pa.array(n_words), pa.array(n_pieces)], ["id", "n_words", "n_pieces"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, n_words long, n_pieces long")
            .select(F.col("id").alias(id_col), "n_words", "n_pieces"))


def piece_counts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Numbers of words and word pieces of all ``documents``."""
    return count_pieces(read_table(spark, sf_dir, "documents"), read_tokenizer("word_bpe_49k.json"))
