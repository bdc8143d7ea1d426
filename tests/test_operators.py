"""Operators against brute-force models on small generated inputs."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeloom.operators.changes import value_changes
from lakeloom.operators.checks import (count_primary_key_violations, foreign_key_violations, length_violations,
                                       not_null_violations, predicate_violations, primary_key_violations)
from lakeloom.operators.keys import assign_dense_ids, assign_serial_ids
from lakeloom.operators.merge import insert_ignore, last_per_key, upsert_columns, upsert_rows
from lakeloom.operators.topk import top_k_per_group

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.integers(min_value=0, max_value=5)
rows = st.lists(st.tuples(keys, st.integers(0, 9), st.sampled_from(["a", "b", None])), max_size=25)


@SLOW
@given(stored=rows, batch=rows)
def test_insert_ignore_matches_a_dictionary(spark, stored, batch):
    stored_model = {}
    for k, v, _ in stored:
        stored_model.setdefault(k, v)
    stored_rows = sorted(stored_model.items())
    s = spark.createDataFrame(stored_rows or [(0, 0)], "k int, v int").where(F.lit(bool(stored_rows)))
    b = spark.createDataFrame([(k, v, i) for i, (k, v, _) in enumerate(batch)] or [(0, 0, 0)],
                              "k int, v int, seq int").where(F.lit(bool(batch)))
    model = dict(stored_model)
    for k, v, _ in batch:
        model.setdefault(k, v)
    got = sorted(tuple(r) for r in insert_ignore(s, b, ["k"], ["seq"]).collect())
    assert got == sorted(model.items())


@SLOW
@given(stored=rows, batch=rows)
def test_upsert_columns_keeps_first_and_updates_listed(spark, stored, batch):
    stored_model = {}
    for k, v, w in stored:
        stored_model.setdefault(k, (v, w))
    s_rows = [(k, v, w) for k, (v, w) in sorted(stored_model.items())]
    s = spark.createDataFrame(s_rows or [(0, 0, None)], "k int, keep int, upd string").where(F.lit(bool(s_rows)))
    b = spark.createDataFrame([(k, v, w, i) for i, (k, v, w) in enumerate(batch)] or [(0, 0, None, 0)],
                              "k int, keep int, upd string, seq int").where(F.lit(bool(batch)))
    model = {k: list(vw) for k, vw in stored_model.items()}
    for k, v, w in batch:
        if k in model:
            model[k][1] = w
        else:
            model[k] = [v, w]
    got = sorted(tuple(r) for r in upsert_columns(s, b, ["k"], ["upd"], ["seq"]).collect())
    assert got == sorted((k, v, w) for k, (v, w) in model.items())


@SLOW
@given(stored=rows, batch=rows)
def test_upsert_rows_last_write_wins(spark, stored, batch):
    stored_model = {}
    for k, v, _ in stored:
        stored_model[k] = v
    s_rows = sorted(stored_model.items())
    s = spark.createDataFrame(s_rows or [(0, 0)], "k int, v int").where(F.lit(bool(s_rows)))
    b = spark.createDataFrame([(k, v, i) for i, (k, v, _) in enumerate(batch)] or [(0, 0, 0)],
                              "k int, v int, seq int").where(F.lit(bool(batch)))
    model = dict(stored_model)
    for k, v, _ in batch:
        model[k] = v
    assert sorted(tuple(r) for r in upsert_rows(s, b, ["k"], ["seq"]).collect()) == sorted(model.items())


@SLOW
@given(values=st.lists(st.tuples(st.integers(0, 30), st.text("abc", max_size=2)), min_size=1, max_size=60),
       partitions=st.integers(1, 5))
def test_dense_ids_equal_a_global_row_number(spark, values, partitions):
    df = spark.createDataFrame(values, "d int, t string").repartition(partitions)
    got = assign_dense_ids(df, "id", ["d", "t"], {"_b1": F.col("d"), "_b2": F.substring("t", 1, 1)})
    expected = df.withColumn("id", F.row_number().over(Window.orderBy("d", "t")))
    assert sorted(tuple(r) for r in got.select("d", "t", "id").collect()) == \
        sorted(tuple(r) for r in expected.select("d", "t", "id").collect())


def test_serial_ids_continue_after_the_stored_maximum(spark):
    stored = spark.createDataFrame([(1,), (2,), (7,)], "id long")
    batch = spark.createDataFrame([(5,), (3,), (9,)], "x int")
    got = sorted(r.id for r in assign_serial_ids(batch, stored, "id", ["x"], {"_b": F.lit(0)}).collect())
    assert got == [8, 9, 10]
    empty = stored.where(F.lit(False))
    assert sorted(r.id for r in assign_serial_ids(batch, empty, "id", ["x"], {"_b": F.lit(0)}).collect()) == [1, 2, 3]


@SLOW
@given(items=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), st.integers(0, 5)), max_size=80))
def test_top_k_per_group_equals_a_full_sort(spark, items):
    dedup = {}
    for g, item, score in items:
        dedup[(g, item)] = score
    data = [(g, item, score) for (g, item), score in dedup.items()]
    df = spark.createDataFrame(data or [(0, 0, 0)], "g int, item int, score int").where(F.lit(bool(data)))
    got = top_k_per_group(df, ["g"], ["item"], [F.desc("score"), F.asc("item")], 3, splits=4)
    expected = []
    for g in {d[0] for d in data}:
        ranked = sorted([d for d in data if d[0] == g], key=lambda d: (-d[2], d[1]))[:3]
        expected += [(g, rank + 1, d[1]) for rank, d in enumerate(ranked)]
    assert sorted((r.g, r.rank, r.item) for r in got.collect()) == sorted(expected)


def test_value_changes_across_chunk_boundaries(spark):
    rng = random.Random(7)
    events = []
    for user in ["u1", "u2", "u3"]:
        level = "free"
        for i in range(60):
            if rng.random() < 0.2:
                level = "paid" if level == "free" else "free"
            events.append((user, i * 7, level))
    df = spark.createDataFrame(events, "u string, t long, level string")
    got = value_changes(df, "u", ["t"], "level", F.floor(F.col("t") / 20))
    expected = []
    for user in ["u1", "u2", "u3"]:
        seq = sorted(e for e in events if e[0] == user)
        expected += [(user, b[1], a[2], b[2]) for a, b in zip(seq, seq[1:]) if a[2] != b[2]]
    assert sorted(tuple(r) for r in got.select("u", "t", "from_value", "to_value").collect()) == sorted(expected)


def test_integrity_checks(spark):
    parent = spark.createDataFrame([(1, "x"), (2, "yy"), (2, "zz"), (None, "a   ")], "k int, name string")
    child = spark.createDataFrame([(1,), (3,), (None,)], "ref int")
    found = primary_key_violations(parent, ["k"]).collect()
    assert sorted((-1 if r.k is None else r.k, r.rows) for r in found) == [(-1, 1), (2, 2)]
    assert count_primary_key_violations(parent, ["k"]).first().violations == 3
    assert [r.ref for r in foreign_key_violations(child, ["ref"], parent, ["k"]).collect()] == [3]
    assert not_null_violations(parent, ["k"]).count() == 1
    assert predicate_violations(child, F.col("ref") >= 2).count() == 1      # NULL passes, 1 fails
    assert [r.name for r in length_violations(parent, {"name": 1}).collect()] == ["yy", "zz"]


def test_last_per_key_keeps_the_whole_winning_row(spark):
    df = spark.createDataFrame([(1, "a", None, 1), (1, "b", 5, 2), (2, "c", 3, 1)], "k int, s string, n int, o int")
    got = sorted(tuple(r) for r in last_per_key(df, ["k"], ["o"], ["s", "n"]).collect())
    assert got == [(1, "b", 5), (2, "c", 3)]


@SLOW
@given(facts=st.lists(st.tuples(st.integers(0, 4), st.integers(0, 3)), max_size=30),
       lookup=st.lists(st.tuples(st.integers(0, 4), st.integers(0, 3), st.integers(0, 9)), max_size=30))
def test_lookup_join_keeps_every_fact_once(spark, facts, lookup):
    from lakeloom.operators.joins import lookup_join

    f = spark.createDataFrame(facts or [(0, 0)], "a int, b int").where(F.lit(bool(facts)))
    lk = spark.createDataFrame(lookup or [(0, 0, 0)], "a int, b int, v int").where(F.lit(bool(lookup)))
    got = lookup_join(f, lk, [F.col("a"), F.col("b")], ["a", "b"], ["v"])
    smallest = {}
    for a, b, v in lookup:
        smallest[(a, b)] = min(v, smallest.get((a, b), v))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(((a, b, smallest.get((a, b))) for a, b in facts),
                                                                   key=repr)


def test_dense_ids_with_null_bucket_values(spark):
    rows = [(None, "b"), (3, "a"), (None, "a"), (1, None), (1, "c"), (3, "a")]
    df = spark.createDataFrame(rows, "d int, t string")
    order = [F.asc_nulls_first("d"), F.asc_nulls_first("t")]
    got = assign_dense_ids(df, "id", order, {"_b1": F.col("d"), "_b2": F.substring("t", 1, 1)})
    expected = df.withColumn("id", F.row_number().over(Window.orderBy(*order)))
    assert sorted(map(tuple, got.select("d", "t", "id").collect()), key=repr) == \
        sorted(map(tuple, expected.select("d", "t", "id").collect()), key=repr)
