"""Byte-pair encoding by a finite automaton instead of repeated merging.

The automaton reads tokens.  At first its only tokens are bytes and any may
follow any.  Each merge (u, v) in turn adds a gadget: wherever an arc u leads to
an arc v, a new arc uv bypasses both, and v may no longer follow that u.  In the end
exactly one path spells each text, and its arcs are the text's tokens.

A state is known by the last token read.  The arcs that the gadgets
removed from it aren't stored for all pairs of tokens: ``Automaton.follows`` takes
the gadgets of two tokens apart, latest first, and remembers the answer in a
transition table.  Words are encoded together, each taking its longest next token
that the table allows and stepping back where none fits.  Decoding writes out the
labels of the arcs.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.textscan import mix, slices
from lakeloom.llm.trie import Trie
from lakeloom.tables import read_table

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Vocabulary files write bytes as printable characters: those printable in Latin-1 stand for themselves, the rest follow from U+0100.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
TABLE_SIZE = 1 << 20
REMEMBERED_WORDS = 150_000


class Automaton:
    """Tokens are numbered by age: bytes first, then merges in order.  ``ids`` has their numbers in the vocabulary."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        letters = sorted(BYTE_OF, key=BYTE_OF.get)
        names = letters + [a + b for a, b in merges]
        number = {name: i for i, name in enumerate(names)}
        if len(number) < len(names):
            raise ValueError("two merges make the same token")
        self.ids = np.array([vocabulary[name] for name in names], np.int32)
        labels = [bytes(BYTE_OF[c] for c in name) for name in names]
        self.left = np.array([*range(256), *(number[a] for a, _ in merges)], np.int64)
        self.right = np.array([*range(256), *(number[b] for _, b in merges)], np.int64)
        self.lengths = np.array([len(x) for x in labels], np.int64)
        pairs = self.left[256:] << 32 | self.right[256:]
        order = np.argsort(pairs)
        self.pairs, self.made = np.append(pairs[order], 1 << 62), np.append(order + 256, 1 << 62)
        self.trie = Trie(labels)
        # The longest token that is a proper prefix of each.
        nodes = self.trie.parent[np.flatnonzero(self.trie.piece >= 0)]
        shorter = np.full(len(names), -1, np.int64)
        owner = self.trie.piece[self.trie.piece >= 0].astype(np.int64)
        while len(nodes):
            found = self.trie.piece[nodes]
            shorter[owner[found >= 0]] = found[found >= 0]
            going = (found < 0) & (nodes > 1)
            nodes, owner = self.trie.parent[nodes[going]], owner[going]
        self.shorter = shorter
        self.known, self.allowed = np.full(TABLE_SIZE, -1, np.int64), np.zeros(TABLE_SIZE, bool)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_words = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._forget()

    def _unwind(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Whether v may follow u, from the gadgets of the tokens on either side of their border."""
        allowed = np.ones(len(u), bool)
        at, u, v, limit = np.arange(len(u)), u.copy(), v.copy(), np.full(len(u), 1 << 61)
        while len(at):
            pair = u << 32 | v
            place = np.searchsorted(self.pairs, pair)
            merged = np.where(self.pairs[place] == pair, self.made[place], 1 << 62)
            removed = merged < limit
            allowed[at[removed]] = False
            # Undo the younger token's merge; of bytes nothing is left to undo.
            first = (u > v) & (u >= 256) | (v < 256)
            done = removed | (u < 256) & (v < 256)
            limit = np.where(first, u, v + 1)
            u, v = np.where(first, self.right[u], u), np.where(first, v, self.left[v])
            at, u, v, limit = at[~done], u[~done], v[~done], limit[~done]
        return allowed

    def follows(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Whether the automaton has an arc v in the state after u."""
        pair = u << 32 | v
        place = (mix(pair.view(np.uint64)) & np.uint64(TABLE_SIZE - 1)).astype(np.int64)
        new = np.flatnonzero(self.known[place] != pair)
        allowed = self.allowed[place]
        if len(new):
            allowed[new] = self._unwind(u[new], v[new])
            self.known[place[new]] = pair[new]
            # Two new pairs can share a place; the one whose key stayed sets the value.
            mine = self.known[place[new]] == pair[new]
            self.allowed[place[new][mine]] = allowed[new][mine]
        return allowed

    def encode_words(self, data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words that lie end to end in ``data``, and how many each has."""
        ends, starts = begins[1:], begins[:-1]
        longest = self.trie.longest(data, np.repeat(ends, ends - starts)).astype(np.int64)
        tokens, counts = np.zeros(len(data), np.int64), np.zeros(len(starts), np.int64)
        closed = np.zeros(len(data) + 1, bool)  # where no path continues; a word's own end is always open
        lane = np.flatnonzero(ends > starts)
        at = starts[lane].copy()
        token = longest[at]
        while len(lane):
            depth = starts[lane] + counts[lane]
            behind = counts[lane] > 0
            last = np.where(behind, tokens[depth - 1], -1)
            after = at + self.lengths[token]
            fits = (after == ends[lane]) | ~closed[after]
            check = np.flatnonzero(fits & behind)
            fits[check] = self.follows(last[check], token[check])
            tokens[depth[fits]] = token[fits]
            counts[lane[fits]] += 1
            shorter = self.shorter[token]
            back = ~fits & (shorter < 0)
            closed[at[back]] = True
            counts[lane[back]] -= 1
            at = np.where(fits, after, np.where(back, at - self.lengths[last], at))
            going = at < ends[lane]
            # After a step back the token that led to the dead end is tried again, and found closed.
            token = np.where(back, last, shorter)
            token[fits & going] = longest[at[fits & going]]
            lane, at, token = lane[going], at[going], token[going]
        kept = np.arange(len(data)) - np.repeat(starts, ends - starts) < np.repeat(counts, ends - starts)
        return tokens[kept], counts

    def _forget(self) -> None:
        """Start the table of known words anew, with the special tokens alone."""
        self.index = defaultdict(count().__next__)
        for text in self.special:
            self.index[text]
        self.spelt = np.fromiter(self.special.values(), np.int32, len(self.special))
        self.sizes = np.ones(len(self.special), np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Vocabulary ids of all texts end to end, and how many each has."""
        if len(self.index) > REMEMBERED_WORDS:
            self._forget()
        code, codes = self.index.__getitem__, []
        for text in texts:
            if self.special_words and self.special_words.search(text):
                split = [w for part in self.special_words.split(text) for w in ([part] if part in self.special else WORDS.findall(part))]
            else:
                split = WORDS.findall(text)
            codes.append(np.fromiter(map(code, split), np.int64, len(split)))
        new = [w.encode() for w in islice(self.index, len(self.sizes), None)]
        tokens, sizes = self.encode_words(np.frombuffer(b"".join(new), np.uint8), np.cumsum([0, *map(len, new)]))
        self.spelt, self.sizes = np.concatenate((self.spelt, self.ids[tokens])), np.concatenate((self.sizes, sizes))
        starts = np.cumsum(self.sizes) - self.sizes
        per_text = np.array([self.sizes[c].sum() for c in codes], np.int64)
        codes = np.concatenate([np.zeros(0, np.int64), *codes])
        return self.spelt[_runs(starts[codes], self.sizes[codes])], per_text


@lru_cache(maxsize=2)
def arc_labels(tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of every vocabulary id end to end, and where each begins; decoding needs no more of the automaton."""
    spec = json.loads(tokenizer)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    labels = {i: bytes(BYTE_OF[c] for c in name) for name, i in spec["model"]["vocab"].items() if name not in special}
    labels |= {i: text.encode() for text, i in special.items()}
    known = [labels.get(i, b"") for i in range(max(labels) + 1)]
    return np.frombuffer(b"".join(known), np.uint8), np.concatenate(([0], np.cumsum([len(x) for x in known])))


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


class Compiled:
    """The text of a tokenizer file, and its automaton once a Python worker needs it.

    Broadcast, it serves all tasks of a job in that worker, and leaves it with the broadcast.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = tokenizer

    @cached_property
    def automaton(self) -> Automaton:
        return Automaton(self.tokenizer)


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``tokens`` (array of vocabulary ids) of every row; a null text counts as empty.

    ``tokenizer`` is the text of a byte-level BPE file in JSON.  Its added
    tokens are recognised in the text; none are added.
    """
    compiled = docs.sparkSession.sparkContext.broadcast(Compiled(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                n = len(part.offsets) - 1
                ids, counts = compiled.value.automaton.encode([x or "" for x in batch.column(1).slice(part.first, n).to_pylist()])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(ids, pa.int32()))
                yield pa.record_batch([batch.column(0).slice(part.first, n), lists], ["id", "tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, tokens array<int>")
            .select(F.col("id").alias(id_col), "tokens"))


def decode(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id") -> DataFrame:
    """The id, ``tokens`` and decoded ``text`` of every row; null tokens give an empty text.

    Bytes that aren't UTF-8, as when a sequence was cut, become U+FFFD.  Ids outside the vocabulary are an error.
    """
    spec = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, begins = arc_labels(spec.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                lists = rows.column(1)
                ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                lengths = begins[ids + 1] - begins[ids]
                data = labels[_runs(begins[ids], lengths)].tobytes()
                sizes = [0 if n is None else n for n in lists.value_lengths().to_pylist()]
                ends = np.concatenate(([0], np.cumsum(lengths)))[np.cumsum([0, *sizes])].tolist()
                texts = [data[a:b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.record_batch([rows.column(0), lists, pa.array(texts, pa.string())], ["id", "tokens", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return (encoded.select(F.col(id_col).alias("id"), "tokens").mapInArrow(run, f"id {kind}, tokens array<int>, text string")
            .select(F.col("id").alias(id_col), "tokens", "text"))


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of the ids and of the decoded text."""
    return decode(encode(docs, tokenizer), tokenizer).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def read_tokenizer(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    import os

    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokens_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every one of ``documents``."""
    return round_trip(read_table(spark, sf_dir, "documents"), read_tokenizer())
