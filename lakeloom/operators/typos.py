"""Join of texts that are one or two typing errors apart.

Two texts within two edits become equal once at most two characters are taken
out of each, so the texts left after that are the keys of an ordinary join.  A
long text has too many such keys.  It is halved: one of its halves holds at
most one of the errors, so half texts with at most one character taken out do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_WHOLE = 40


def _less_one(text: Column) -> Column:
    """Hashes of the text as it is and with any one character taken out."""
    n = F.length(text)
    return F.transform(F.sequence(F.lit(1), n + 1), lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, n))))


def _less_two(text: Column) -> Column:
    """Hashes of the text with up to two characters taken out."""
    n = F.length(text)
    # Places after the end take nothing out.
    return F.flatten(F.transform(F.sequence(F.lit(1), n + 1), lambda i: F.transform(F.sequence(i + 1, n + 2), lambda k: F.xxhash64(F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, k - i - 1), F.substring(text, k + 1, n))))))


def _keys(texts: DataFrame, column: str, slack: int) -> DataFrame:
    """One row per text and key.  ``slack`` is how far the other text's length, and the place that fits its middle, may be off."""
    text, n = F.col(column), F.length(column)
    whole = texts.where(n <= LONGEST_WHOLE + slack).select(column, F.lit(0).alias("part"), F.explode(F.array_distinct(_less_two(text))).alias("key"))
    long = texts.where(n > LONGEST_WHOLE - slack)
    moves = range(-slack, slack + 1)
    for part, half in ((1, lambda m: F.substring(text, F.lit(1), F.floor(n / 2).cast("int") + m)),
                       (2, lambda m: F.substring(text, F.floor(n / 2).cast("int") + m + 1, n))):
        keys = F.array_distinct(F.flatten(F.array(*(_less_one(half(m)) for m in moves))))
        whole = whole.unionByName(long.select(column, F.lit(part).alias("part"), F.explode(keys).alias("key")))
    return whole


def within_two_edits(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of a text of ``left`` and one of ``right`` that one or two edits turn into each other, with ``edits``.

    Each input has one text column; the two names differ.  An edit inserts, deletes or replaces
    one character.  Repeats count once, NULLs and equal texts give no pair.
    """
    (a,), (b,) = left.columns, right.columns
    # A text has hundreds of keys, which Spark's size estimates don't see.  Without a fixed number of
    # partitions one task may make them all, and without the hint they may all be broadcast.
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = [side.dropna().repartition(parts, *side.columns).distinct() for side in (left, right)]
    pairs = _keys(texts[0], a, 2).join(_keys(texts[1], b, 0).hint("merge"), ["part", "key"]).select(a, b).distinct()
    return pairs.withColumn("edits", F.levenshtein(a, b, 2)).where("edits between 1 and 2")
