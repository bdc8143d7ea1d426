"""Text operators against brute force, on rows made up for the tests."""

import gc
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lakeloom.llm import bpe, contamination, induced_sort, line_templates, near_duplicates, piece_counts, repeated_spans, toxicity
from lakeloom.llm.trie import Trie

SCHEMA = "doc_id long, text string, id string, row int, tokens string, score double, lang string"


@pytest.fixture(scope="module")
def texts():
    """Odd texts: null, empty, blank, very long, repeated, near copies, signs outside ASCII."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioustrñé") for _ in range(rng.randint(1, 7)))
    base = [" ".join(word() for _ in range(120)) for _ in range(6)]
    near = [b.replace(b.split(" ")[60], "changed", 1) for b in base]
    half = [b[:len(b) // 2] + " " + " ".join(word() for _ in range(60)) for b in base]
    return [None, "", "  \n\t ", "one", "One", "a b", *base, *near, *half, base[0], base[0], "x" * 5000, "A,b\n" * 300, "漢字 🙂 " * 20,
            "before <|endoftext|> after", " ".join(word() for _ in range(20000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, None, None, None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {r[0]: tuple(r)[1:] for r in frame.collect()}


def lower(text):
    return (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def test_tokens_equal_the_library_and_decode_to_the_text(docs, nothing, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    spec = bpe.read_tokenizer()
    found = by_id(bpe.decode(bpe.encode(docs, spec), spec))
    for i, text in enumerate(texts):
        assert found[i] == (library.encode(text or "", add_special_tokens=False).ids, text or "")
    assert bpe.decode(bpe.encode(nothing, spec), spec).count() == 0


def test_workers_let_go_of_the_automaton_after_encoding(spark, docs):
    bpe.encode(docs, bpe.read_tokenizer()).collect()

    def held(batches):
        for _ in batches:
            yield pa.record_batch([pa.array([sum(isinstance(x, bpe.Automaton) for x in gc.get_objects())])], ["n"])

    assert {r.n for r in spark.range(8).repartition(8).mapInArrow(held, "n long").collect()} == {0}


def test_a_trie_of_long_strings_is_small():
    """Strings of 200 bytes that part from each other at their beginning."""
    rng = random.Random(6)
    strings = [bytes(rng.randrange(256) for _ in range(200)) for _ in range(100)]
    found = Trie([*strings, strings[0][:50]])
    assert sum(x.nbytes for x in vars(found).values() if isinstance(x, np.ndarray)) < 1_000_000
    data = np.frombuffer(b"".join(strings) + strings[0][:199], np.uint8)
    longest = found.longest(data, np.full(len(data), len(data)))
    assert longest[:20000:200].tolist() == list(range(100)) and longest[20000] == 100
    assert (np.delete(longest, [*range(0, 20000, 200), 20000]) == -1).all()


def test_near_duplicates_equal_all_pairs(docs, nothing, texts):
    sets = []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = min(group[i], group[j])
    assert by_id(near_duplicates.near_duplicates(docs)) == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(sets))}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_similar_pairs_across_components_reach_the_proof():
    """Three in five equal values are few for a similar pair, but possible; the whole sets then decide."""
    rng = np.random.default_rng(3)
    left = rng.integers(0, 1 << 32, near_duplicates.HASHES, dtype=np.uint32)
    right = left.copy()
    right[np.arange(near_duplicates.HASHES) % 5 >= 3] += np.uint32(1)
    right[:near_duplicates.BAND_ROWS] = left[:near_duplicates.BAND_ROWS]
    shingles = np.sort(rng.integers(0, 1 << 63, 100, dtype=np.uint64))

    def links(common):
        """What a block finds of a set of 87 shingles and one of 88 that shares ``common`` of them."""
        sets = shingles[:87], np.concatenate((shingles[:common], rng.integers(0, 1 << 63, 88 - common, dtype=np.uint64)))
        members = [{"id": i, "component": i, "nearest": 0.2, "farthest": 0.3, "band": 0, "i": 0, "j": 0, "signature": x.tobytes(),
                    "shingles": near_duplicates._packed(y)} for i, (x, y) in enumerate(zip((left, right), sets))]
        cell = pd.DataFrame([m | {"side": side} for m in members for side in (0, 1)])
        return [sorted(pair) for pair in near_duplicates._join_components(cell).to_numpy().tolist()]

    assert links(75) == [[0, 1]]  # 75 of 100 in both
    assert links(74) == []


def test_a_large_group_is_not_copied_for_each_of_its_blocks(spark):
    """A bucket of 4,000 members in eight blocks, 40 of them strangers, who meet everybody."""
    contested = spark.range(4000).selectExpr("7L bucket", "0 band", "id", "if(id < 40, id, 40L) component", "0D nearest", "1D farthest",
                                             "1 strangers", "8 members", "id < 40 stranger")
    cells = near_duplicates._cells(contested).collect()
    assert len(cells) == 4000 + 40 * 7
    visitors, hosts = (near_duplicates.VISITS, near_duplicates.VISITS_AND_HOSTS), (near_duplicates.HOSTS, near_duplicates.BELONGS, near_duplicates.VISITS_AND_HOSTS)
    members = {j: [r.id for r in cells if r.j == j and r.side in hosts] for j in range(8)}
    met = {r: sorted(i for c in cells if c.id == r and c.side in visitors for i in members[c.j]) for r in range(40)}
    assert all(ids == list(range(4000)) for ids in met.values())


def test_near_copies_are_found_in_a_crowd_that_leads_their_buckets(spark):
    """Two near copies in a crowd of texts that resemble them less, which lead their buckets."""
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    shared = prose(300)
    rows = [(i, f"{shared} {prose(40 if i < 2 else 90)}") for i in range(80)]
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: v[1] for i, v in found.items()} == {i: 0 if i < 2 else i for i in range(80)}


def test_contamination_equals_all_windows(spark, docs, nothing, texts):
    items = [(1, " ".join(texts[6].split(" ")[10:40])), (2, "one"), (3, None), (4, ""), (None, "a b"), (5, "A B"), (6, texts[7]), (7, texts[7])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = [(str(k), tuple(w[i:i + 13])) for k, t in items if k is not None for w in [cut(t)] if w for i in range(max(1, len(w) - 12))]
    found = by_id(contamination.find_contamination(docs, benchmark))
    for i, text in enumerate(texts):
        words, hit, names = cut(text), set(), set()
        for name, window in windows:
            for j in range(len(words) - len(window) + 1):
                if tuple(words[j:j + len(window)]) == window:
                    hit.update(range(j, j + len(window)))
                    names.add(name)
        assert found[i] == (len(words), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(words))
    assert contamination.find_contamination(nothing, benchmark).count() == 0
    assert not any(r.contaminated for r in contamination.find_contamination(docs, benchmark.limit(0)).collect())


def test_repeated_spans_equal_all_strings(docs, nothing, texts):
    first, expected = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for j in range(len(data) - 49):
            if first.setdefault(data[j:j + 50], i) < i:
                gone[j:j + 50] = b"\1" * 50
        expected[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(data, gone, strict=True) if not g))
    assert {k: (*v[:3], bytes(v[3])) for k, v in by_id(repeated_spans.remove_repeated_spans(docs)).items()} == expected
    assert repeated_spans.remove_repeated_spans(nothing).count() == 0


def test_passage_found_everywhere_is_sorted_once(spark, monkeypatch):
    rng = random.Random(11)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage, earlier = prose(400), repeated_spans._earlier

    def small(table):
        assert table.nbytes < 20_000
        return earlier(table)

    monkeypatch.setattr(repeated_spans, "_earlier", small)
    rows = [(i, passage) for i in range(5000)]
    found = repeated_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in found.select("doc_id", "n_removed").collect()} == {i: 400 if i else 0 for i in range(5000)}


def test_repeated_spans_shuffle_the_texts_once(docs):
    found = repeated_spans.remove_repeated_spans(docs)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("ReusedExchange") == 2
    assert len(re.findall(r"- Exchange hashpartitioning\(part", plan)) == 3  # texts, and what either step found for them


def test_suffixes_sorted_with_queues_on_disk(monkeypatch):
    monkeypatch.setattr(induced_sort.ByteQueues.__init__, "__defaults__", (64,))
    rng = random.Random(2)
    for alphabet in (b"a", b"ab", b"abcde"):
        text = bytes(rng.choice(alphabet) for _ in range(500))
        order = induced_sort.suffix_order(np.frombuffer(text, np.uint8), 50).tolist()
        assert sorted(order) == list(range(500))
        assert [text[i:i + 50] for i in order] == sorted(text[i:i + 50] for i in range(500))


def test_recurring_templates_go_and_the_first_copy_stays(spark, nothing):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    rows = [(i, f"{prose(60)}\nPage {i} of 30\nshared by all of us here and edited last by {prose(1)} on the same day\n{prose(60)}") for i in range(30)]
    rows += [(i, "a copy\nof short lines") for i in range(30, 60)] + [(60, None), (61, ""), (62, "Page 7 of 30")]
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [lines[0], lines[3]] if 0 < i < 30 else [] if 30 < i < 60 or i == 62 else lines
        assert found[i].text == (None if text is None else "\n".join(left))
        assert found[i].n_dropped == len(lines) - len(left)
    assert line_templates.drop_recurring_lines(nothing).count() == 0


def test_long_line_goes_from_the_second_document_on(spark):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    passage, own = prose(50), [prose(70) for _ in range(4)]
    rows = [(i, f"{own[i]}\n{passage if i else prose(50)}\nshort line") for i in (3, 2, 1, 0)]
    found = by_id(line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text"))
    assert found == {i: (f"{own[i]}\nshort line" if i > 1 else text,) for i, text in rows}


def test_numbers_and_ordinary_short_lines_stay(spark):
    rng = random.Random(10)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    rows = [(i, "\n".join([prose(20), f"{i} {i * 7}.5 | {i % 9}", *(["Le.", "All rights reserved."] if i % 10 == 0 else [])])) for i in range(200)]
    found = by_id(line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text"))
    assert found == {i: (text.replace("\nAll rights reserved.", "") if i else text,) for i, text in rows}


def test_piece_counts_equal_greedy_longest_match(docs, nothing, texts):
    spec = piece_counts.read_tokenizer("word_bpe_49k.json")
    pieces = set(piece_counts.vocabulary(spec))

    def count(word):
        data, at, n = word.encode() + piece_counts.WORD_END, 0, 0
        while at < len(data):
            at = next(j for j in range(min(len(data), at + 200), at, -1) if data[at:j] in pieces)
            n += 1
        return n

    found = by_id(piece_counts.count_pieces(docs, spec))
    for i, text in enumerate(texts):
        words = Counter(re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+|[\x00-\x08\x0e-\x1f\x21-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))
        assert found[i] == (words.total(), sum(n * count(w) for w, n in words.items()))
    assert piece_counts.count_pieces(nothing, spec).count() == 0
    assert piece_counts.PieceCounter([b"ab"]).count(np.frombuffer(b"abc", np.uint8), np.array([0]), np.array([3])).tolist() == [1]


def test_toxicity_learns_inflected_words_held_out(spark):
    """Insults are made up; the test forms of the stem do not occur in training."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice(("ta", "ro", "mi", "len", "su", "ki")) for _ in range(rng.randint(1, 4)))
    text = lambda bad, endings: " ".join([*(word() for _ in range(40)), *(["zwoffel" + rng.choice(endings)] * bad)])
    labels = [i % 2 for i in range(600)]
    model = toxicity.train(pa.array([text(y, ("ta", "ro", "mi")) for y in labels]), np.array(labels))
    rows = [(i, text(i % 2, ("len", "su", "ki")), "x") for i in range(200)] + [(200, None, None), (201, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string")
    scores = by_id(toxicity.score_toxicity(frame, model))
    assert np.mean([(scores[i][0] >= 0.5) == i % 2 for i in range(200)]) >= 0.9
    assert scores[200] == scores[201] and 0 <= scores[200][0] < 0.5
    assert {r.doc_id for r in toxicity.reject_toxic(frame, model).collect()} == {i for i, s in scores.items() if s[0] < 0.5}
    assert toxicity.train(pa.array([], pa.string()), np.array([], np.int64)).bias < 0


def test_long_text_is_one_slice():
    from lakeloom.llm.textscan import slices

    column = pa.array(["a" * 10, None, "b" * 100, ""])
    assert [(s.first, len(s.data)) for s in slices(column, 20)] == [(0, 10), (2, 100), (3, 0)]
    assert hashlib.sha1(b"".join(s.data.tobytes() for s in slices(column, 20))).digest() == hashlib.sha1(b"a" * 10 + b"b" * 100).digest()


def test_near_duplicates_in_a_chain(spark, monkeypatch):
    """Neighbours in the chain are alike, its ends are not, and a bucket takes several blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    said = [str(random.Random(i).random()) for i in range(700)]
    texts = [" ".join(said[5 * i:5 * i + 100]) for i in range(60)] + [" ".join(said[400 + 25 * i:500 + 25 * i]) for i in range(6)]
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [{tuple(t.split(" ")[i:i + 5]) for i in range(96)} for t in texts]
    labels = {100 - i: 100 - i for i in range(len(texts))}
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if 4 * len(x & y) >= 3 * len(x | y):
                low, high = sorted((labels[100 - i], labels[100 - j]))
                labels = {k: low if v == high else v for k, v in labels.items()}
    assert len(set(labels.values())) < 10
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == labels
