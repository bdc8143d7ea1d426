"""Packed sequences: every token once, nothing padded, few documents cut."""

import itertools
import random

import numpy as np
import pytest
import tokenizers

from lakeloom.llm import bpe, packing
from lakeloom.llm.packing import SEQUENCE_TOKENS, closest_filling, pack


def test_closest_filling_against_all_subsets():
    pick = random.Random(6)
    for _ in range(400):
        lengths = [pick.randrange(1, 30) for _ in range(pick.randrange(9))]
        room = pick.randrange(60)
        best = max(sum(s) for k in range(len(lengths) + 1) for s in itertools.combinations(lengths, k) if sum(s) <= room)
        counts = sorted(((n, lengths.count(n)) for n in set(lengths) if n <= room), reverse=True)
        chosen = closest_filling(counts, room)
        assert sum(chosen) == best
        assert all(chosen.count(n) <= lengths.count(n) for n in chosen)


def test_few_pieces_are_cut():
    pick, window = random.Random(9), packing.Window()
    for i in range(5000):
        n = min(SEQUENCE_TOKENS - 1, int(pick.lognormvariate(5.5, 1)) + 1)
        window.add(packing.Piece(i, 0, np.zeros(n, np.uint32), n))
    whole, n_sequences = window.tokens, 0
    while window.tokens > whole // 2:  # as in a window that new pieces fill up again
        window.sequence(SEQUENCE_TOKENS)
        n_sequences += 1
    assert sum(p.start > 0 for same in window.waiting.values() for p in same) < n_sequences / 50


@pytest.fixture(scope="module")
def texts():
    """Odd texts and many of ordinary length."""
    pick = random.Random(8)
    odd = [None, "", " ", "one", "before <|endoftext|> after", "漢字 🙂 " * 20, " " * 200_000, "x" * 50_000, "a b\n" * 30_000]
    return odd + [" ".join(pick.choice(["tree", "größe", "12,5", "ing"]) for _ in range(pick.randrange(1, 1500))) for _ in range(500)]


def test_pack(spark, texts, monkeypatch):
    monkeypatch.setattr(packing, "WINDOW_TOKENS", 60_000)
    rows = [(i, t, 3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3, "doc_id")
    pieces = pack(docs, bpe.read_tokenizer()).collect()
    whole = tokenizers.Tokenizer.from_str(bpe.read_tokenizer())

    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for i, text in enumerate(texts):
        want = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        mine = sorted(by_doc.pop(i), key=lambda p: p["start"])
        assert [p["start"] for p in mine] == [0, *itertools.accumulate(len(p["tokens"]) // 4 for p in mine)][:-1]
        assert np.frombuffer(b"".join(p["tokens"] for p in mine), "<u4").tolist() == want
        assert {p["doc_tokens"] for p in mine} == {len(want)}
    assert not by_doc

    short = 0
    for mine in by_sequence.values():
        mine.sort(key=lambda p: p["offset"])
        ends = [0, *itertools.accumulate(len(p["tokens"]) // 4 for p in mine)]
        assert [p["offset"] for p in mine] == ends[:-1]
        assert ends[-1] <= SEQUENCE_TOKENS and ends[-1].bit_count() == 1
        short += ends[-1] < SEQUENCE_TOKENS
    assert short <= 3 * 10


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text")], "doc_id long, text string").coalesce(1)
    pieces = pack(docs, bpe.read_tokenizer()).collect()
    assert sum(len(p["tokens"]) for p in pieces) == 3 * 3 * 4
    assert len({p["sequence_id"] for p in pieces}) == 2
    assert pack(docs.limit(0), bpe.read_tokenizer()).count() == 0
