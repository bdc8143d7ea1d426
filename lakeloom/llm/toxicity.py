"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the bag of its character n-grams, each with an embedding; a
document is the average of its distinct words.  Embeddings and the softmax
layer are trained together, in numpy, on a bounded sample of labelled
documents.  As misspelt or inflected words share most n-grams with the
ones seen, they land near them.

Training sees a few thousand texts whatever the size of the corpus; scoring reads
every text in Spark tasks, with one number per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.textscan import ALPHANUMERIC, UPPER_TO_LOWER, Slice, slices, span_hashes, words
from lakeloom.tables import read_table

BUCKETS = 1 << 18
GRAMS = (3, 4, 5)
DIMENSIONS = 2
TOXIC_SAMPLE, CLEAN_SAMPLE = 1000, 2000
LEAST_USES = 5
TRAINING_SLICE = 1 << 19
SUMMED_AT_ONCE = 1 << 20
# Neutral words added to each text, so that one odd word does not decide over a short one.
NEUTRAL_WORDS = 3
CAUTION = 4


class Bags(NamedTuple):
    """Distinct words of some rows: the n-grams of each word, and the words of each row, both end to end."""

    words: np.ndarray
    grams: np.ndarray
    gram_starts: np.ndarray
    members: np.ndarray
    rows: np.ndarray


class Model(NamedTuple):
    """What each n-gram adds to the log-odds, the bias, and the weight of a neutral word."""

    weights: np.ndarray
    bias: float
    neutral: float = 0.0


def bags(part: Slice) -> Bags:
    """Words and n-grams of a slice; ``rows`` has the row of each entry of ``members``, in order."""
    folded = UPPER_TO_LOWER[part.data]
    found = words(part, ALPHANUMERIC)
    distinct, first, code = np.unique(span_hashes(folded, found.starts, found.ends), return_index=True, return_inverse=True)
    row = np.repeat(np.arange(len(found.rows) - 1), np.diff(found.rows))
    pairs = np.unique(row * max(1, len(first)) + code)
    # Each distinct word once, between marks for its beginning and end.
    starts, ends = found.starts[first], found.ends[first]
    begin = np.concatenate(([0], np.cumsum(ends - starts + 2)))
    text = np.full(begin[-1], ord("<"), np.uint8)
    text[begin[1:] - 1] = ord(">")
    inner = np.arange(int((ends - starts).sum())) + np.repeat(starts - np.concatenate(([0], np.cumsum(ends - starts)[:-1])), ends - starts)
    text[(text != ord(">")) & ~np.isin(np.arange(len(text)), begin[:-1])] = folded[inner]
    owner = np.repeat(np.arange(len(first)), np.diff(begin))
    grams, owners = [], []
    for n in GRAMS:
        at = np.flatnonzero(owner[:max(0, len(text) - n + 1)] == owner[n - 1:])
        grams.append((span_hashes(text, at, at + n) % np.uint64(BUCKETS)).astype(np.int32))
        owners.append(owner[at])
    grams.append((span_hashes(text, begin[:-1], begin[1:]) % np.uint64(BUCKETS)).astype(np.int32))
    owners.append(np.arange(len(first)))
    grams, owners = np.concatenate(grams), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return Bags(distinct, grams[order], np.searchsorted(owners[order], np.arange(len(first))), pairs % max(1, len(first)), pairs // max(1, len(first)))


def sample_bags(texts: pa.Array) -> Bags:
    """The bags of a whole sample, scanned a slice at a time; a word of several slices is kept once."""
    known, grams, sizes, said, rows = np.zeros(0, np.uint64), [], [], [], []
    for part in slices(texts, TRAINING_SLICE):
        bag = bags(part)
        new, size = np.isin(bag.words, known, invert=True), np.diff(np.append(bag.gram_starts, len(bag.grams)))
        known = np.concatenate((known, bag.words[new]))
        grams.append(bag.grams[np.repeat(new, size)])
        sizes.append(size[new])
        said.append(bag.words[bag.members])
        rows.append(bag.rows + part.first)
    sizes, order = np.concatenate(sizes), np.argsort(known)
    members = order[np.searchsorted(known, np.concatenate(said), sorter=order)]
    return Bags(known, np.concatenate(grams), np.cumsum(sizes) - sizes, members, np.concatenate(rows))


def _sums(values: np.ndarray, at: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """The sum of ``values[at]`` in each of ``n`` groups, a bounded number of entries at a time."""
    total = np.zeros((values.shape[1], n))
    for first in range(0, len(at), SUMMED_AT_ONCE):
        part = slice(first, first + SUMMED_AT_ONCE)
        for column, sums in zip(values.T, total, strict=True):
            sums += np.bincount(groups[part], column[at[part]], n)
    return total.T


def train(texts: pa.Array, toxic: np.ndarray, turns: int = 80, rate: float = 0.5, sparsity: float = 0.7, seed: int = 5) -> Model:
    """Fit embeddings and softmax together by scaled gradient steps over the whole sample.

    ``sparsity`` pulls every embedding towards zero at each step, which leaves
    only n-grams that tell the labels apart.  N-grams used fewer than LEAST_USES
    times stay at zero.  With one label only, every score is that label's.
    """
    share = float(np.mean(toxic)) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return Model(np.zeros(BUCKETS, np.float32), 20.0 * share - 10.0)
    bag = sample_bags(texts)
    n_words, n_rows = len(bag.gram_starts), len(texts)
    sizes = np.diff(np.append(bag.gram_starts, len(bag.grams)))
    owner = np.repeat(np.arange(n_words, dtype=np.int32), sizes)
    uses = _sums(np.bincount(bag.members, minlength=n_words)[:, None], owner, bag.grams, BUCKETS)[:, 0]
    common = uses[bag.grams] >= LEAST_USES
    used = np.flatnonzero(np.bincount(bag.grams[common], minlength=BUCKETS))
    place = np.zeros(BUCKETS, np.int32)
    place[used] = np.arange(len(used))
    grams, owner = place[bag.grams[common]], owner[common]
    sizes, per_row = sizes[:, None], NEUTRAL_WORDS + np.bincount(bag.rows, minlength=n_rows)[:, None]
    rng = np.random.default_rng(seed)
    embedding, layer, bias = rng.normal(0, 0.01, (len(used), DIMENSIONS)), rng.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)
    target = np.stack([1 - toxic, toxic], axis=1).astype(float)
    balance = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share))[:, None] / n_rows
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in (embedding, layer, bias)]
    for turn in range(1, turns + 1):
        vectors = _sums(embedding, grams, owner, n_words) / sizes
        mean = _sums(vectors, bag.members, bag.rows, n_rows) / per_row
        logits = mean @ layer + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - target) * balance
        back = _sums(error @ layer.T / per_row, bag.rows, bag.members, n_words) / sizes
        steps = _sums(back, owner, grams, len(used)), mean.T @ error, error.sum(axis=0)
        pace = rate * (1 - (turn - 1) / turns)
        for value, step, (first, second) in zip((embedding, layer, bias), steps, moments, strict=True):
            # One step size for all entries of a layer, so n-grams that only tell single rows apart stay small.
            first += 0.1 * (step - first)
            second += 0.1 * (np.mean(step * step) - second)
            value -= pace * first / (np.sqrt(second) + 1e-12)
        length = np.sqrt((embedding * embedding).sum(axis=1, keepdims=True))
        embedding *= np.maximum(0, 1 - pace * sparsity / np.maximum(length, 1e-12))
    # Shrinking also pulls the odds together: move the bias to where it parts the sample best.
    # Clean texts are the rule, so a false alarm counts CAUTION times.
    odds = mean @ (layer[:, 1] - layer[:, 0])
    # Neutral words speak as the ordinary clean text does, so that an empty text is a clean one.
    neutral = float(np.median(odds[toxic == 0]))
    odds = odds + NEUTRAL_WORDS * neutral / per_row[:, 0]
    order = np.argsort(odds)
    right = np.cumsum(np.where(toxic[order] == 1, -1 / share, CAUTION / (1 - share)))[:-1]
    cut = int(np.argmax(np.where(np.diff(odds[order]) > 0, right, -np.inf)))
    threshold = float(odds[order][cut:cut + 2].mean())
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = embedding @ (layer[:, 1] - layer[:, 0])
    return Model(weights, -threshold, neutral)


def score(part: Slice, model: Model) -> np.ndarray:
    """Chance of label 1 for each row of a slice; a text without words counts as neutral words alone."""
    n = len(part.offsets) - 1
    bag = bags(part)
    size = NEUTRAL_WORDS + np.bincount(bag.rows, minlength=n)
    logit = model.bias + NEUTRAL_WORDS * model.neutral / size
    if len(bag.grams):
        sizes = np.diff(np.append(bag.gram_starts, len(bag.grams)))
        word = np.add.reduceat(model.weights[bag.grams].astype(float), bag.gram_starts) / sizes
        logit += np.bincount(bag.rows, word[bag.members], n) / size
    return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Train on at most TOXIC_SAMPLE and CLEAN_SAMPLE labelled documents, picked by a hash of their ids.

    Labels other than 0 and 1, and documents without text, take no part.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    picked = [known.where(F.col("label") == label).join(texts.select("id"), "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(most)
              for label, most in ((0, CLEAN_SAMPLE), (1, TOXIC_SAMPLE))]
    rows = texts.join(F.broadcast(picked[0].unionByName(picked[1])), "id").orderBy("id").select("text", F.col("label").cast("int")).toArrow()
    return train(rows.column("text").combine_chunks(), rows.column("label").to_numpy().astype(np.int64))


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every row with its ``score`` from 0 to 1.  A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score(part, shared.value) for part in slices(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(scored, f"id {kind}, score double")
            .select(F.col("id").alias(id_col), "score"))


def reject_toxic(docs: DataFrame, model: Model, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """Rows whose score lies below the threshold, with all their columns."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([np.zeros(0), *(score(part, shared.value) for part in slices(batch.column(place)))])
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(clean, docs.schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of the id, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all ``documents`` with a model trained on the labels of those not held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit(docs, read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))
