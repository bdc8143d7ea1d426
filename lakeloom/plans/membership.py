"""Tell members from casual riders by how they ride and pay.

Per-rider features are aggregated from trips and payments (one shuffle per
source, no join fan-out), then a logistic regression from Spark ML is fitted
with distributed gradient steps.  Riders are split into training and
held-out sets by a hash of their id, so the split is stable across runs and
needs no driver-side sampling.  Every rider is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions import elapsed_micros
from lakeloom.tables import read_table

FEATURES = ["trips", "avg_minutes", "weekend_share", "commute_share", "round_trip_share", "classic_share",
            "electric_share", "payments", "avg_amount", "refund_share", "tenure_days"]
HOLDOUT_PERCENT = 20


def rider_features(riders: DataFrame, trips: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per rider: label ``is_member`` and the behaviour features."""
    people = riders.groupBy("rider_id").agg(
        F.bool_or("is_member").alias("is_member"),
        F.min("account_start_date").alias("account_start_date"))
    t = trips.select("trip_id", "rider_id", "rideable_type", "start_at", "ended_at", "start_station_id",
                     "end_station_id").distinct()
    us = elapsed_micros("start_at", "ended_at")
    valid_minutes = F.when(F.col("ended_at").isNotNull() & (us >= 0), us.cast("double") / F.lit(60_000_000.0))
    hour = F.hour("start_at")
    weekend = F.dayofweek("start_at").isin(1, 7)
    ride = t.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(valid_minutes).alias("avg_minutes"),
        F.avg(weekend.cast("double")).alias("weekend_share"),
        F.avg((~weekend & (hour.between(7, 9) | hour.between(16, 18))).cast("double")).alias("commute_share"),
        F.avg((F.col("start_station_id") == F.col("end_station_id")).cast("double")).alias("round_trip_share"),
        F.avg((F.col("rideable_type") == "classic_bike").cast("double")).alias("classic_share"),
        F.avg((F.col("rideable_type") == "electric_bike").cast("double")).alias("electric_share"),
        F.max("start_at").alias("last_ride"))
    pay = payments.select("payment_id", "date", "amount", "rider_id").distinct().groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg(F.col("amount").cast("double")).alias("avg_amount"),
        F.avg((F.col("amount") < 0).cast("double")).alias("refund_share"))
    joined = people.join(ride, "rider_id", "left").join(pay, "rider_id", "left")
    tenure = F.datediff(F.to_date("last_ride"), F.col("account_start_date")).cast("double")
    out = joined.withColumn("tenure_days", tenure)
    return out.select("rider_id", F.col("is_member").cast("double").alias("label"), "is_member",
                      *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def _holdout():
    return F.pmod(F.xxhash64("rider_id"), F.lit(100)) < F.lit(HOLDOUT_PERCENT)


def rider_membership_classifier(riders: DataFrame, trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Fit on 80% of riders, score all: rider_id, is_member, member_probability,
    predicted_member and whether the rider was held out of training."""
    features = rider_features(riders, trips, payments).withColumn("held_out", _holdout())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(features.where(~F.col("held_out")))
    scored = model.transform(features)
    return scored.select(
        "rider_id", "is_member",
        vector_to_array("probability")[1].alias("member_probability"),
        (F.col("prediction") > 0.5).alias("predicted_member"),
        "held_out")


def holdout_accuracy(scored: DataFrame) -> DataFrame:
    """Accuracy on held-out riders next to the majority-class rate."""
    held = scored.where(F.col("held_out"))
    return held.agg(
        F.count(F.lit(1)).alias("riders"),
        F.avg((F.col("predicted_member") == F.col("is_member")).cast("double")).alias("accuracy"),
        F.greatest(F.avg(F.col("is_member").cast("double")),
                   1 - F.avg(F.col("is_member").cast("double"))).alias("majority_rate"))


def rider_membership_classifier_query(spark: SparkSession, root: str) -> DataFrame:
    return rider_membership_classifier(read_table(spark, root, "riders"), read_table(spark, root, "trips"),
                                       read_table(spark, root, "payments"))
