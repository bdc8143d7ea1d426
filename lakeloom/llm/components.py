"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import new_run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has the columns ``a`` and ``b``, one row per undirected link, in
    any order and with repeats.  Returns ``id, component`` for every id in it; ids
    without a link are the caller's.  Each turn an id looks at its neighbours' labels of
    labels and takes the smallest.  It also hands it on to its old label, which takes everyone below along,
    so turns grow with the logarithm of the longest path.  Labels are written to the shared folder after each turn.
    """
    spark = links.sparkSession
    folder = new_run_folder(spark, "components")
    links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")) \
        .select("x.a", "x.b").where("a <> b").distinct().write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    labels = links.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    turn = 0
    while True:
        labels.write.parquet(f"{folder}/{turn}")
        labels = spark.read.parquet(f"{folder}/{turn}")
        above = labels.join(labels.select(F.col("id").alias("component"), F.col("component").alias("above")), "component")
        near = links.join(above.select(F.col("id").alias("b"), "above"), "b").groupBy(F.col("a").alias("id")).agg(F.min("above").alias("near"))
        seen = above.join(near, "id").select("id", "component", F.least("above", "near").alias("lowest"))
        if seen.where("lowest < component").isEmpty():
            return labels
        labels = (seen.select(F.explode(F.array(F.struct("id", F.least("component", "lowest").alias("component")),
                                                F.struct(F.col("component").alias("id"), F.col("lowest").alias("component")))).alias("x"))
                  .groupBy("x.id").agg(F.min("x.component").alias("component")))
        turn += 1
