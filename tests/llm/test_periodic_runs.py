"""Periodic runs against a search of every period at every place."""

import hashlib
import random

import numpy as np
import pytest

from lakeloom.llm.periodic_runs import collapse_runs, find_runs, run_report


def every_run(words, least=2):
    """All maximal stretches of at least two smallest periods, by comparing words directly."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                runs.setdefault((start, end + period), period)
            start = end + 1
    return sorted((a, b - a, p) for (a, b), p in runs.items() if b - a >= least)


def collapsed(words, runs):
    gone = {i for a, n, p in runs for i in range(a + p, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_all_runs_of_short_random_texts(letters):
    pick = random.Random(letters)
    for _ in range(1500):
        text = [pick.randrange(letters) for _ in range(pick.randrange(60))]
        if pick.random() < 0.5:  # a stretch that repeats with a longer period
            part = text[:pick.randrange(1, 20)]
            text += part * pick.randrange(4)
        runs = find_runs(np.array([-1, *text, -1]))
        got = sorted(zip((runs.starts - 1).tolist(), (runs.ends - runs.starts).tolist(), runs.periods.tolist()))
        assert got == every_run(text)


def test_long_text_of_one_word():
    runs = find_runs(np.array([-1, *[7] * 300_000, -1]))
    assert [x.tolist() for x in runs] == [[1], [300_001], [1]]


def test_runs_and_collapsed_texts(spark):
    pick = random.Random(4)
    texts = [None, "", " \t\n", "word", "a " * 11, "a " * 12, "é b\x0bc\r" * 9, "x y z " * 4 + "x y", "no run in here at all"]
    texts += ["  ".join(pick.choice(["ja", "nein", "übel"]) for _ in range(pick.randrange(80))) for _ in range(60)]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(5, texts[5], "other"), (None, "b " * 20, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got}
    for id_, text in [*enumerate(texts), (None, "b " * 20)]:
        words = [w for w in (text or "").translate({i: " " for i in range(9, 14)}).split(" ") if w]
        runs = every_run(words, 12)
        assert [tuple(r) for r in by_id[id_]["runs"]] == runs
        assert by_id[id_]["collapsed"] == collapsed(words, runs)


def test_report(spark):
    docs = spark.createDataFrame([(1, "a b " * 8 + "- " + "c d " * 8), (2, None)], "doc_id long, text string")
    first, second = run_report(docs).orderBy("doc_id").collect()

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(first) == (1, 2, 0, 16, 2, 8000, digest("0,16,2\n17,16,2\n"), digest("a b - c d"))
    assert tuple(second) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert run_report(docs.limit(0)).count() == 0
