"""Churn probabilities: calibrated, blind to the future, and about the right listeners."""

import pytest
from pyspark.sql import functions as F

from lakeloom.plans import churn
from lakeloom.tables import read_table
from tests.oracle import compare


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_who_is_scored_and_who_churned(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert compare(churn.paid_listener_churn_query(spark, root).drop("probability"), root, churn.PAID_LISTENERS_SQL) == []


def test_probabilities_are_useful_and_calibrated(spark, data_dir):
    got = churn.paid_listener_churn_query(spark, f"{data_dir}/sf0.1").toPandas()
    assert len(got) >= 500 and got["probability"].between(0, 1).all()
    gone, stayed = got[got["churned"]], got[~got["churned"]]
    assert gone["probability"].mean() > stayed["probability"].mean() + 0.01
    share = got["churned"].mean()
    assert ((got["probability"] - got["churned"]) ** 2).mean() <= 1.05 * share * (1 - share)


def test_later_rows_change_no_probability(spark, data_dir):
    log = read_table(spark, f"{data_dir}/sf0.1", "listen_events")
    known = {r["user_id"]: r["probability"] for r in churn.paid_listener_churn(log).collect()}
    changed = log.where(F.col("ts") < churn.CUTOFF_MS).unionByName(
        log.where(F.col("ts") >= churn.CUTOFF_MS).withColumn("level", F.lit("free")))
    other = churn.paid_listener_churn(changed).collect()
    assert {r["user_id"]: round(r["probability"], 9) for r in other} == {u: round(p, 9) for u, p in known.items()}
    assert all(r["churned"] for r in other)


def test_few_examples_give_everyone_the_same(spark):
    rows = [("a", churn.CUTOFF_MS - 1, "paid", "NextSong"), ("b", churn.CUTOFF_MS - 1, "free", "NextSong"), ("a", churn.CUTOFF_MS, "paid", "NextSong")]
    log = spark.createDataFrame(rows, "userId string, ts long, level string, page string")
    assert [tuple(r) for r in churn.paid_listener_churn(log).collect()] == [("a", 0.5, False)]
    assert churn.paid_listener_churn(log.limit(0)).collect() == []
