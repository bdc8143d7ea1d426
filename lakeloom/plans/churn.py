"""How likely each paying listener is to stop listening as a paying user within 30 days.

The model learns from the past as it looked at the time.  For some days before the
cutoff, each at least 30 days back, it takes the listeners who paid then, describes
them by their plays up to that day, and sees who paid in the 30 days after it.  So a
probability depends on nothing at or after the cutoff.  Plays are summed once per listener and
day; all these views of the past are built from the daily sums.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.tables import read_table

# 2024-05-01 00:00 UTC.
CUTOFF_MS = 1_714_521_600_000
DAY_MS = 86_400_000
WINDOW_DAYS = 30
# Days before the cutoff at which the past is looked at.
LEARNED_FROM = [30, 35, 40]
FEATURES = ["days_away", "active_days", "plays", "paid_share"]
# With fewer examples of either kind, every listener gets the overall share.
LEAST_EXAMPLES = 50


def daily_plays(log: DataFrame, cutoff_ms: int) -> DataFrame:
    """Plays per user and ``day``, the number of whole days that a play lies before the cutoff (below 0: from it on)."""
    day = F.floor((F.lit(cutoff_ms - 1) - F.col("ts")) / DAY_MS).cast("int")
    paid = F.col("level") == "paid"
    return (log.where("page = 'NextSong' and userId <> ''").groupBy(F.col("userId").alias("user_id"), day.alias("day"))
            .agg(F.count("*").alias("plays"), F.count_if(paid).alias("paid_plays"), F.max(F.struct("ts", paid.alias("paid"))).alias("last")))


def paying_listeners(days: DataFrame, ago: list[int]) -> DataFrame:
    """For each number of days ``ago``, users whose last play until then was paid, with features and ``churned``."""
    seen = days.withColumn("ago", F.explode(F.array(*map(F.lit, ago))))
    before, recent = F.col("day") >= F.col("ago"), F.col("day") < F.col("ago") + WINDOW_DAYS
    after = (F.col("day") < F.col("ago")) & (F.col("day") >= F.col("ago") - WINDOW_DAYS)

    def total(column: str):
        return F.coalesce(F.sum(F.when(before & recent, F.col(column))), F.lit(0))

    users = seen.groupBy("ago", "user_id").agg(
        F.max(F.when(before, F.col("last"))).alias("last"), F.log1p(F.min(F.when(before, F.col("day") - F.col("ago")))).alias("days_away"),
        F.log1p(F.count_if(before & recent)).alias("active_days"), F.log1p(total("plays")).alias("plays"),
        (total("paid_plays") / F.greatest(total("plays"), F.lit(1))).alias("paid_share"),
        (F.coalesce(F.sum(F.when(after, F.col("paid_plays"))), F.lit(0)) == 0).alias("churned"))
    return users.where("last.paid").drop("last")


def paid_listener_churn(log: DataFrame, cutoff_ms: int = CUTOFF_MS) -> DataFrame:
    """``user_id``, ``probability`` and what happened, ``churned``, for every listener who paid at the cutoff."""
    days = daily_plays(log, cutoff_ms)
    known = paying_listeners(days.where("day >= 0"), LEARNED_FROM).withColumn("label", F.col("churned").cast("double"))
    now = paying_listeners(days, [0])
    labels = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    gone, stayed = labels.get(1.0, 0), labels.get(0.0, 0)
    if min(gone, stayed) < LEAST_EXAMPLES:
        return now.select("user_id", F.lit((gone + 1) / (gone + stayed + 2)).alias("probability"), "churned")
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=0.02)]).fit(known)
    return model.transform(now).select("user_id", vector_to_array("probability")[1].alias("probability"), "churned")


# Entry point: (spark, data folder) -> DataFrame.

def paid_listener_churn_query(spark: SparkSession, root: str) -> DataFrame:
    return paid_listener_churn(read_table(spark, root, "listen_events"))


# Who is scored and who churned; DuckDB statement, used as a test oracle for these two columns.
PAID_LISTENERS_SQL = f"""
WITH plays AS (SELECT userId, ts, level FROM listen_events WHERE page = 'NextSong' AND userId <> ''),
latest AS (SELECT userId, max(ts) AS ts FROM plays WHERE ts < {CUTOFF_MS} GROUP BY userId)
SELECT userId AS user_id, userId NOT IN (
  SELECT userId FROM plays WHERE level = 'paid' AND ts >= {CUTOFF_MS} AND ts < {CUTOFF_MS + WINDOW_DAYS * DAY_MS}) AS churned
FROM latest WHERE EXISTS (SELECT 1 FROM plays p WHERE p.userId = latest.userId AND p.ts = latest.ts AND p.level = 'paid')
"""
