"""Raw documents to training tokens, in five stages.

Each stage works on all that the one before it kept, reads it from Parquet and
hands on the columns of ``documents``; the last returns tokens:

1. ``toxicity`` takes out documents that the classifier calls toxic.
2. ``line_dedup`` takes boilerplate lines out of the texts, and texts that held nothing else.
3. ``near_dedup`` keeps one document of each group of near copies.
4. ``decontamination`` takes out documents with benchmark passages.
5. ``tokens`` encodes the texts and decodes them again.

A null text counts as empty and stays.  Documents without an id stay too, and ones that share
an id are kept or dropped together by stages 3 and 4.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import bpe, contamination, line_templates, near_duplicates, toxicity
from lakeloom.llm.components import connected_components
from lakeloom.session import new_run_folder
from lakeloom.tables import read_table


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose ``doc_id`` is not among ``ids``; rows without an id stay."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.reject_toxic(docs, toxicity.fit(docs, labels))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Copies of which no line is left go altogether."""
    left = line_templates.drop_recurring_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").isNull() | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are copies of each other if their texts are alike, now or before lines were taken out.

    Of a near copy, little more than the changed words may be left by now.  The smallest id of a group stays.
    """
    folder = new_run_folder(spark, "near-copies")
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    for name, texts in (("now", docs), ("before", read_table(spark, sf_dir, "documents"))):
        (near_duplicates.near_duplicates(texts).where("not kept").select(F.col("doc_id").alias("a"), F.col("component_id").alias("b"))
         .join(ids.withColumnRenamed("doc_id", "a"), "a", "left_semi").write.parquet(f"{folder}/{name}"))
    groups = connected_components(spark.read.parquet(f"{folder}/now", f"{folder}/before")).withColumnRenamed("id", "doc_id")
    # The smallest id of a group may be that of a document that is gone already.
    groups = groups.join(ids, "doc_id", "left_semi")
    first = groups.groupBy("component").agg(F.min("doc_id").alias("first"))
    return without(docs, groups.join(first, "component").where("doc_id > first"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without(docs, contamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated"))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``tokens`` and the ``text`` that they decode to."""
    tokenizer, folder = bpe.read_tokenizer(), new_run_folder(spark, "tokens")
    # Written in between, so that no executor holds the tables for both directions at once.
    bpe.encode(docs, tokenizer).write.parquet(folder)
    return bpe.decode(spark.read.parquet(folder), tokenizer)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
