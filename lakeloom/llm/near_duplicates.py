"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact proof.

Documents are compared as sets of five-word shingles.  Texts with equal sets
are one class, which one document represents, so thousands of copies cost no
more than one.  Representatives that agree in a band of their MinHash
signatures are candidates.  A candidate pair's signatures are compared a batch at
a time, and the pair is dropped once the posterior chance that it is similar
enough falls below a chosen miss probability.  The survivors' whole sets decide.

A bucket of a band is not expanded into all its pairs.  First each member is
compared with the bucket's leader, which gathers groups of copies.  Members of buckets that
still hold several components are then compared across components, in blocks of
bounded size.  The largest component of a bucket has nothing to learn about itself, so
only the strangers, who belong to others, are taken to every block.  Whole sets come
along, so that pairs are proven on the spot and only links that join two components
leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.components import connected_components
from lakeloom.llm.textscan import NOT_SPACE, UPPER_TO_LOWER, gram_hashes, mix, slices, span_hashes, words
from lakeloom.session import MAX_SHUFFLE_PARTITIONS, new_run_folder
from lakeloom.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
BATCH = 32
SHINGLES_AT_ONCE = 500_000
# Chance of losing a similar pair before its proof.
MISS_PROBABILITY = 1e-9
# Members and shingles of a bucket that are compared at once, and pairs and shingles for each task.
BLOCK, BLOCK_SHINGLES = 512, 1 << 21
TASK_PAIRS, TASK_SHINGLES = 1 << 20, 1 << 21
# What a member does where blocks meet: a stranger visits, hosts or, where its own two blocks meet, does both; others only host.
VISITS, HOSTS, BELONGS, VISITS_AND_HOSTS = range(4)
LEADERS = 2
BROADCAST_ROWS = 1_000_000
MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = np.random.default_rng(12).integers(0, 1 << 32, HASHES, dtype=np.uint32)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; a text of fewer words is one shingle, one of none is empty."""
    for part in slices(column):
        found = words(part, NOT_SPACE)
        hashes = span_hashes(UPPER_TO_LOWER[part.data], found.starts, found.ends)
        grams = gram_hashes(hashes, SHINGLE_WORDS)
        for low, high in zip(found.rows[:-1].tolist(), found.rows[1:].tolist(), strict=True):
            if high - low >= SHINGLE_WORDS:
                yield np.unique(grams[low:high - SHINGLE_WORDS + 1])
            else:
                yield gram_hashes(hashes[low:high], high - low) if high > low else np.zeros(0, np.uint64)


def _some_sets(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The shingle sets of consecutive texts, a bounded number of shingles at a time, with the place of the first."""
    sets, first, held = [], 0, 0
    for x in shingle_sets(column):
        sets.append(x)
        held += len(x)
        if held > SHINGLES_AT_ONCE:
            yield first, sets
            first, sets, held = first + len(sets), [], 0
    if sets:
        yield first, sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of MinHash values for each set; none may be empty."""
    values = np.concatenate(sets).astype(np.uint32)
    starts = np.concatenate(([0], np.cumsum([len(x) for x in sets])[:-1]))
    out = np.empty((len(sets), HASHES), np.uint32)
    for k in range(HASHES):
        mixed = (values ^ OFFSETS[k]) * MULTIPLIERS[k]
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        out[:, k] = np.minimum.reduceat(mixed, starts)
    return out


def fewest_matches(compared: int, miss: float) -> int:
    """Fewest equal values among ``compared`` that leave a chance of ``miss`` for a similar pair.

    With a uniform prior the similarity's posterior is a beta distribution,
    whose upper tail is a binomial sum.
    """
    t, total = SIMILARITY_PERCENT / 100, 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * t ** m * (1 - t) ** (compared + 1 - m)
        if total >= miss:
            return m
    return compared


FEWEST = [(n, fewest_matches(n, MISS_PROBABILITY)) for n in range(BATCH, HASHES + 1, BATCH)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def out(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        full = [i for i, x in enumerate(sets) if len(x)]
        signed: list[bytes | None] = [None] * len(sets)
        whole: list[bytes | None] = [None] * len(sets)
        if full:
            for i, row in zip(full, signatures([sets[i] for i in full]), strict=True):
                signed[i] = row.tobytes()
                # Equal sets have equal sums of two different scramblings of their members.
                whole[i] = b"".join(x.sum(dtype=np.uint64).tobytes() for x in (mix(sets[i]), mix(sets[i] ^ np.uint64(0x5555555555555555))))
        return pa.record_batch([ids, pa.array([len(x) for x in sets], pa.int64()), pa.array(whole, pa.binary()), pa.array(signed, pa.binary())],
                               ["id", "n_shingles", "set_hash", "signature"])

    for batch in batches:
        for first, sets in _some_sets(batch.column(1)):
            yield out(batch.column(0).slice(first, len(sets)), sets)


def _promising(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows of two arrays of signatures survive the comparison batch by batch."""
    alive = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    for n, fewest in FEWEST:
        matches[alive] += (left[alive, n - BATCH:n] == right[alive, n - BATCH:n]).sum(axis=1)
        alive = alive[matches[alive] >= fewest]
    return alive


def _signed(values) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint32).reshape(-1, HASHES)


def _prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keep = pa.array(_promising(_signed(batch.column(2).to_pylist()), _signed(batch.column(3).to_pylist())))
            yield pa.record_batch([batch.column(0).take(keep), batch.column(1).take(keep)], ["a", "b"])


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The exact similarity of each pair's whole sets, and whether it is enough for a link."""
    for batch in batches:
        similarity, linked = [], []
        for x, y in zip(batch.column(2), batch.column(3), strict=True):
            both = np.concatenate((_unpacked(x.as_buffer()), _unpacked(y.as_buffer())))
            both.sort(kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            similarity.append(common / (len(both) - common))
            linked.append(100 * common >= SIMILARITY_PERCENT * (len(both) - common))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(similarity, pa.float64()), pa.array(linked, pa.bool_())], ["a", "b", "similarity", "linked"])


def _packed(shingles: np.ndarray) -> bytes:
    """48 bits of each hash: a chance of under 1 in 10^8 that two texts of a thousand words gain a common shingle."""
    return (shingles >> np.uint64(16)).astype(np.uint32).tobytes() + (shingles >> np.uint64(48)).astype(np.uint16).tobytes()


def _unpacked(data: pa.Buffer) -> np.ndarray:
    n = data.size // 6
    return np.frombuffer(data, np.uint32, n).astype(np.uint64) | np.frombuffer(data, np.uint16, n, 4 * n).astype(np.uint64) << np.uint64(32)


class Sets:
    """The shingle sets of some documents, each shingle a small number."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray):
        self.codes, self.sizes, self.starts = codes, sizes, np.cumsum(sizes) - sizes

    def common(self, marked: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How many shingles of each of ``rows`` are marked."""
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        hits = marked[self.codes[np.arange(int(sizes.sum())) + np.repeat(self.starts[rows] - ends + sizes, sizes)]]
        return np.diff(np.concatenate(([0], np.cumsum(hits)))[np.concatenate(([0], ends))])


def _join_components(cell: pd.DataFrame) -> pd.DataFrame:
    """Links between components, from a block of a bucket's strangers to a block of its members.

    There are no more of them than it takes to join the components.
    One minus the similarity is a metric, so two members whose distances to the
    bucket's leader differ by more than a link allows need no comparison.
    """
    most = 1 - SIMILARITY_PERCENT / 100 + 1e-9
    x, y = (cell[cell["side"].isin(sides)].reset_index(drop=True) for sides in ((VISITS, VISITS_AND_HOSTS), (HOSTS, BELONGS, VISITS_AND_HOSTS)))
    sizes = [np.array([len(s) // 6 for s in side["shingles"]], np.int64) for side in (x, y)]
    _, codes = np.unique(np.concatenate([_unpacked(pa.py_buffer(s)) for side in (x, y) for s in side["shingles"]] or [np.zeros(0, np.uint64)]), return_inverse=True)
    mine, other = Sets(codes[:sizes[0].sum()], sizes[0]), Sets(codes[sizes[0].sum():], sizes[1])
    marked = np.zeros(len(codes), bool)
    signed, others = _signed(x["signature"]), _signed(y["signature"])
    component, nearest, farthest, ids = (y[c].to_numpy() for c in ("component", "nearest", "farthest", "id"))
    belongs = y["side"].to_numpy() == BELONGS
    joined, links = {c: c for c in pd.concat((x["component"], y["component"])).unique()}, []
    now = component.copy()
    for i, row in enumerate(x.itertuples(index=False)):
        n = mine.sizes[i]
        there = np.flatnonzero((now != joined[row.component]) & (row.nearest - farthest <= most) & (nearest - row.farthest <= most)
                               & (100 * np.minimum(other.sizes, n) >= SIMILARITY_PERCENT * np.maximum(other.sizes, n))
                               # Two strangers visit each other; one of the visits is enough.
                               & (belongs | (component < row.component)))
        there = there[_promising(np.broadcast_to(signed[i], (len(there), HASHES)), others[there])]
        # A pair that shares several bands is met in the first of them alone.
        shared = (others[there] == signed[i]).reshape(-1, BANDS, BAND_ROWS).all(axis=2)
        there = there[shared.argmax(axis=1) == row.band]
        if not len(there):
            continue
        shingles = mine.codes[mine.starts[i]:mine.starts[i] + n]
        marked[shingles] = True
        common = other.common(marked, there)
        marked[shingles] = False
        there = there[100 * common >= SIMILARITY_PERCENT * (n + other.sizes[there] - common)]
        for label, at in zip(*np.unique(now[there], return_index=True), strict=True):
            links.append((row.id, ids[there[at]]))
            target = joined[row.component]
            joined = {c: target if now_ == label else now_ for c, now_ in joined.items()}
            now[now == label] = target
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def _blocks(members: Column, shingles: Column) -> Column:
    """How many blocks so many members and shingles take."""
    return F.greatest(F.ceil(members / BLOCK), F.ceil(shingles / BLOCK_SHINGLES)).cast("int")


def _cells(contested: DataFrame) -> DataFrame:
    """The cells in which each member of a bucket is needed.

    In a cell, a block of strangers meets a block of members.  ``strangers`` and ``members``
    are the numbers of such blocks in the member's bucket.
    """
    i, j = (F.pmod(F.xxhash64("id"), F.col(c)).cast("int") for c in ("strangers", "members"))
    hosts = F.transform(F.sequence(F.lit(0), F.col("strangers") - 1), lambda k: F.struct(k.alias("i"), j.alias("j")))
    visits = F.transform(F.sequence(F.lit(0), F.col("members") - 1), lambda k: F.struct(i.alias("i"), k.alias("j")))
    side = (F.when(~F.col("stranger"), BELONGS).when((F.col("cell.i") == i) & (F.col("cell.j") == j), VISITS_AND_HOSTS)
            .when(F.col("cell.j") == j, HOSTS).otherwise(VISITS))
    return (contested.withColumn("cell", F.explode(F.when(F.col("stranger"), F.array_union(hosts, visits)).otherwise(hosts)))
            .select("bucket", "band", "id", "component", "nearest", "farthest", side.alias("side"), "cell.*"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by at least three quarters of their union.

    Words are separated by ASCII white space, with A-Z lower-cased.  Returns a row
    per row of ``docs``: the id, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, itself included) and ``kept`` (it is that smallest id).
    Texts without words, null ones included, are linked with nothing.  Rows
    without an id are linked with nothing and kept.  Rows that share an id count as one
    document.  Ids are whole numbers.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def small(keys: DataFrame) -> DataFrame:
        """A stored table of keys, to be broadcast if it has few rows; otherwise joins shuffle."""
        return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys

    sketches = stored(texts.mapInArrow(_sketch, "id long, n_shingles long, set_hash binary, signature binary"), "sketches")
    filled = sketches.where("id is not null and n_shingles > 0")
    classes = filled.groupBy("set_hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    copies = stored(filled.select("id", "set_hash").join(classes.where("first < last"), "set_hash").where("id > first"), "copies")
    single = filled.join(small(copies.select("id", "set_hash")), ["id", "set_hash"], "left_anti").select("id", "n_shingles", "signature")

    width = 4 * BAND_ROWS
    keys = F.array(*[F.xxhash64(F.lit(k), F.substring("signature", k * width + 1, width)) for k in range(BANDS)])
    # Each bucket has a leader; bands choose theirs by one of LEADERS orders, so that the
    # members of a large group, who are not all like one another, meet several.
    bands = single.select("id", "n_shingles", F.posexplode(keys).alias("band", "bucket"))
    buckets = (bands.groupBy("bucket").agg(F.min_by("id", F.xxhash64("id", F.col("band") % LEADERS)).alias("leader"), F.count("*").alias("n"))
               .where("n > 1"))
    members = stored(bands.join(buckets, "bucket").select(
        "bucket", "band", "id", "n_shingles", "n", "leader", F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")), "members")

    # Only documents that share a bucket are looked at again, most often a small part of all.
    met = small(stored(members.select("id").distinct(), "met"))
    signed = stored(single.join(met, "id", "left_semi").select("id", "signature"), "signed")
    sets = stored(texts.join(met, "id", "left_semi").mapInArrow(_whole_sets, "id long, shingles binary"), "sets")

    def sides(pairs: DataFrame, known: DataFrame) -> DataFrame:
        """Pairs with what is known of either document."""
        left, right = (known.toDF(c, side) for c, side in (("a", "x"), ("b", "y")))
        return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")

    stars = members.where("a < b").select("a", "b").distinct()
    tried = stored(sides(stars, signed).mapInArrow(_prune, "a long, b long"), "tried")
    compared = stored(sides(tried, sets).mapInArrow(_prove, "a long, b long, similarity double, linked boolean"), "compared")
    links = stored(compared.where("linked").select("a", "b").union(copies.select("first", "id")), "links")
    components = connected_components(links)

    # Buckets whose members were all compared with the leader, and still fall apart.
    # A pair dropped before its proof is farther apart than a link allows, by how much is unknown.
    away, leads = 1 - F.col("similarity"), F.col("id") == F.col("leader")
    labelled = (members.where("n > 2").join(compared, ["a", "b"], "left").join(components, "id", "left")
                .select("bucket", "band", "id", "n", "n_shingles", F.coalesce("component", "id").alias("component"),
                        F.when(leads, 0.0).otherwise(F.coalesce(away, F.lit(1 - SIMILARITY_PERCENT / 100))).alias("nearest"),
                        F.when(leads, 0.0).otherwise(F.coalesce(away, F.lit(1.0))).alias("farthest")))
    parts = labelled.groupBy("bucket", "component").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("shingles"))
    largest = F.max(F.struct("size", "component", "shingles"))
    apart = (parts.groupBy("bucket").agg(largest.alias("largest"), F.sum("size").alias("size"), F.sum("shingles").alias("shingles"), F.count("*").alias("parts"))
             .where("parts > 1")
             .select("bucket", F.col("largest.component").alias("main"), _blocks(F.col("size"), F.col("shingles")).alias("members"),
                     _blocks(F.col("size") - F.col("largest.size"), F.col("shingles") - F.col("largest.shingles")).alias("strangers")))
    contested = stored(labelled.join(apart, "bucket").withColumn("stranger", F.col("component") != F.col("main")).drop("main"), "contested")
    copied = F.col("strangers") + F.when(F.col("stranger"), F.col("members") - 1).otherwise(0)
    pairs, shingles = contested.agg(F.sum(F.when(F.col("stranger"), F.col("n"))), F.sum(F.col("n_shingles") * copied)).first()
    if pairs:
        again = contested.select("id").distinct()
        whole = signed.join(again, "id", "left_semi").join(sets.join(again, "id", "left_semi").distinct(), "id").distinct()
        tasks = min(MAX_SHUFFLE_PARTITIONS, max(8, pairs // TASK_PAIRS, shingles // TASK_SHINGLES))
        across = (_cells(contested).join(whole, "id").repartition(tasks, "bucket", "i", "j")
                  .groupBy("bucket", "i", "j").applyInPandas(_join_components, "a long, b long"))
        components = connected_components(stored(links.unionByName(across), "all-links"))

    component = F.coalesce("component", "id")
    return (sketches.select("id", "n_shingles").join(components, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in _some_sets(batch.column(1)):
            yield pa.record_batch([batch.column(0).slice(first, len(sets)), pa.array([_packed(x) for x in sets], pa.binary())], ["id", "shingles"])


def near_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every one of ``documents``."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
