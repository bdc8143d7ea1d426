"""The tree of shared beginnings of conversations.

Conversations that start with the same turns need those turns only once, for
instance in an inference cache or a training sequence.  Each distinct beginning is a node
of a tree; its members are the conversations that start with it.

Most beginnings belong to one conversation only, and those are recognised without grouping them:

1. Every turn gets a digest of all turns up to it.  Only digests are shuffled, never texts.
2. The digests are counted in a count-min sketch.  The sketch never counts too low, so a cell
   that counts 1 proves that its beginning belongs to one conversation.
3. Such beginnings become nodes where they stand.  Only those that may be shared are
   shuffled and grouped exactly.

The sketch has at most MOST_CELLS cells, of which one bit each is handed to the tasks.  Where it is
too small for a corpus, more beginnings are grouped exactly, with the same result.

Sums over subtrees need no walk over the tree.  A node is owned by its smallest member, so what the
nodes of a subtree add up to is what its members add up to over the nodes that they own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.session import new_run_folder

CELLS_PER_TURN = 8
MOST_CELLS = 1 << 27
# Ids that end at one node are joined to text in pieces: those equal but for so many last bits.
PIECE_BITS = 14
DIGEST = ["high", "low"]
PARENT = ["parent_high", "parent_low"]


def prefix_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row per conversation and depth from 0 on, with digests of its first turns and of all but the last of these."""
    said = turns.select("conv_id", F.lit(True).alias("said"), "turn", F.length("text").alias("size"), *(
        F.xxhash64(F.lit(half), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias(half) for half in DIGEST))
    tops = conversations.select("conv_id", F.lit(False).alias("said")).distinct()
    order = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), *DIGEST)
    placed = (said.unionByName(tops, allowMissingColumns=True).where("conv_id is not null")
              .withColumns({"depth": F.row_number().over(order) - 1, "ends": F.lead("said").over(order).isNull()}))
    # A turn counts with its place, so that equal turns in another order make another beginning.
    own = {f"own_{half}": F.when(F.col("said"), F.xxhash64(half, "depth")).otherwise(F.lit(0)) for half in DIGEST}
    up_to = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = placed.withColumns(own).withColumns({f"to_{half}": F.bit_xor(f"own_{half}").over(up_to) for half in DIGEST})
    return sums.select("conv_id", "depth", "ends", F.coalesce("size", F.lit(0)).alias("size"), *(F.col(f"to_{half}").alias(half) for half in DIGEST),
                       *(F.col(f"to_{half}").bitwiseXOR(F.col(f"own_{half}")).alias(f"parent_{half}") for half in DIGEST))


def repeated_cells(digests: DataFrame, width: int) -> np.ndarray:
    """Count the digests in two rows of ``width`` cells; returns a bit per cell, set where it counted more than one."""
    # Spark's bitmaps number their bits from 1.
    cells = F.explode(F.array(*(F.pmod(half, F.lit(width)) + i * width + 1 for i, half in enumerate(DIGEST))))
    counted = digests.where("depth > 0").select(cells.alias("cell")).groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    pages = (counted.groupBy(F.bitmap_bucket_number("cell").alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")).collect())
    found = np.zeros(2 * width // 8, np.uint8)
    for page in pages:
        bits = np.frombuffer(page["bits"], np.uint8)
        part = found[(page["page"] - 1) * len(bits):page["page"] * len(bits)]
        part[:] = bits[:len(part)]
    return found


def _screen(digests: DataFrame, cells: np.ndarray) -> DataFrame:
    """Mark the beginnings, and their parents, that the sketch doesn't prove to belong to one conversation."""
    sketch, width = digests.sparkSession.sparkContext.broadcast(cells), 4 * len(cells)

    def shared(high: pa.Array, low: pa.Array, depth: np.ndarray) -> np.ndarray:
        marked = depth <= 0
        marked |= np.logical_and.reduce([sketch.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 for at in (
            np.mod(half.to_numpy(), width) + i * width for i, half in enumerate((high, low)))]).astype(bool)
        return marked

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depth = batch.column("depth").to_numpy()
            marks = [pa.array(shared(batch.column(a), batch.column(b), depth - up)) for up, (a, b) in enumerate((DIGEST, PARENT))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *marks], [*batch.schema.names, "shared", "parent_shared"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in digests.schema)
    return digests.mapInArrow(run, f"{fields}, shared boolean, parent_shared boolean")


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which come in order, joined by commas."""
    node, text = None, hashlib.sha256()
    for batch in batches:
        done = []
        for high, low, ids in zip(*(batch.column(c).to_pylist() for c in (*DIGEST, "ids")), strict=True):
            if (high, low) == node:
                text.update(b",")
            else:
                if node:
                    done.append((*node, text.hexdigest()))
                node, text = (high, low), hashlib.sha256()
            text.update(ids.encode())
        yield _ends(done)
    if node:
        yield _ends([(*node, text.hexdigest())])


def _ends(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], [*DIGEST, "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per node of the tree of beginnings.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are ordered
    by ``turn``, null first, then by content; a repeated row is said twice.  A null role or text counts as empty, and rows
    without ``conv_id`` are left out.  ``conversations`` lists the ids of all conversations, where some
    may have no turn; by default they are those of ``turns``.

    Returns ``conv_id`` (the smallest member), ``depth`` (0 for the root, which holds no text),
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the
    subtree), ``saved_tokens`` (over the subtree, characters of each node's last text for every member but one) and
    ``ends_sha256``, a digest of the ids that end here, ascending and comma-joined.  No conversations give no rows.
    """
    spark = turns.sparkSession
    folder = new_run_folder(spark, "prefix-tree")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    digests = stored(prefix_digests(turns, turns if conversations is None else conversations), "digests")
    width = min(MOST_CELLS, 1 << max(16, (CELLS_PER_TURN * digests.count()).bit_length()))
    screened = _screen(digests, repeated_cells(digests, width))
    shared, single = screened.where("shared"), screened.where("not shared")

    # Owners of shared nodes, and from which depth on a conversation owns all its nodes.
    first = stored(shared.groupBy(*DIGEST, "depth").agg(F.min("conv_id").alias("owner"), F.bool_and("ends").alias("leaf")), "first")
    owned = (first.select(F.col("owner").alias("conv_id"), "depth", "leaf")
             .unionByName(single.where("parent_shared").select("conv_id", "depth", F.lit(True).alias("leaf")))
             .groupBy("conv_id").agg(F.min("depth").alias("since"), F.bool_or("leaf").alias("leaf")))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    repeated = F.when(F.col("since").isNull() | (F.col("depth") < F.col("since")), F.col("size")).otherwise(0)
    child = ~F.col("ends") & F.coalesce(F.col("since") <= F.col("depth") + 1, F.lit(False))
    nodes = (shared.join(owned, "conv_id", "left").withColumn("saved", F.sum(repeated).over(below))
             .groupBy(*DIGEST, "depth", *PARENT).agg(
                 F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if(child).alias("n_children"),
                 F.count_if("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    pieces = (shared.where("ends").groupBy(*DIGEST, F.shiftright("conv_id", PIECE_BITS).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ends = (pieces.repartition(*DIGEST).sortWithinPartitions(*DIGEST, "piece").select(*DIGEST, "ids")
            .mapInArrow(_hash_ends, "high long, low long, ends_sha256 string"))
    nothing = F.sha2(F.lit(""), 256)
    nodes = nodes.join(ends, DIGEST, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)).drop(*DIGEST)
    tails = single.select("conv_id", "depth", "parent_shared", *PARENT, F.lit(1).alias("n_convs"), F.when(F.col("ends"), 0).otherwise(1).alias("n_children"),
                          F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
                          F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"))

    # Only where a tail leaves the shared tree is its parent another conversation's.  The root's children, who may be
    # very many, know their parent; their keys are spread and find no partner.  A parent that the sketch proved to
    # belong to one conversation finds none either: it is the node's own conversation's.
    root = first.where("depth = 0").select("owner").first()
    above = first.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("owner").alias("above"))
    forks = (nodes.unionByName(tails.where("parent_shared").drop("parent_shared"))
             .withColumn("parent_high", F.when(F.col("depth") > 1, F.col("parent_high")).otherwise(F.xxhash64("conv_id")))
             .join(above, PARENT, "left")
             .withColumn("parent_conv_id", F.when(F.col("depth") > 1, F.coalesce("above", "conv_id")).when(F.col("depth") == 1, F.lit(root and root["owner"]))))
    numbers = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    parts = [p.select(*(F.col(c).cast("long").alias(c) for c in numbers), "ends_sha256")
             for p in (forks, tails.where("not parent_shared").withColumn("parent_conv_id", F.col("conv_id")))]
    return parts[0].unionByName(parts[1])
