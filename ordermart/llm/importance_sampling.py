"""Importance resampling of documents towards a target text collection.

Words and word pairs are hashed into a fixed number of buckets.  How much more
often a bucket occurs in the target than in the corpus is its gain; a
document's weight is the mean gain of its features.  Adding Gumbel noise to the
weights and taking the highest sums draws documents without replacement, with
chances in proportion to their weights.

All texts of a batch are joined, with a separator between them, so one pass of
a regular expression finds the words of all of them.  A search of the word
positions in the text offsets gives each word's text, and masks the word pairs
that reach over a separator.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import repeat
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.tables import map_texts, written

_LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
#: Letters and digits, and every byte of a character beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_IN_WORD = np.array([bool(_WORD.fullmatch(bytes([b]))) for b in range(256)])
_SEPARATOR = b"\n"
#: Bytes of text whose words are held at once.
_JOINED_BYTES = 1_000_000


def features(texts: list[str | None], buckets: int, max_words: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of 1 to max_words words of the texts: its text and its bucket; and the number of words of each text.

    A run's bucket is the CRC-32 of its lower-case words, joined by one
    space, modulo buckets.
    """
    encoded = [(text or "").encode().translate(_LOWER) for text in texts]
    joined = _SEPARATOR.join(encoded)
    words = _WORD.findall(joined)
    inside = _IN_WORD[np.frombuffer(_SEPARATOR + joined, np.uint8)]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    offsets = np.cumsum([0, *(len(text) + 1 for text in encoded[:-1])])
    owner = np.searchsorted(offsets, starts, "right") - 1

    owners, hashes = [], []
    codes = list(map(crc32, words))
    for length in range(1, max_words + 1):
        if length > 1:
            codes = list(map(crc32, words[length - 1 :], map(crc32, repeat(b" "), codes)))
        first, last = owner[: len(codes)], owner[length - 1 :]
        whole = first == last
        owners.append(first[whole])
        hashes.append(np.fromiter(codes, np.int64, len(codes))[whole] % buckets)
    return np.concatenate(owners), np.concatenate(hashes), np.bincount(owner, minlength=len(texts))


def _parts(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Slices of a batch whose texts have about _JOINED_BYTES together; a longer text is a slice of its own."""
    sizes = batch["text"].str.len().fillna(0).to_numpy(dtype=np.int64)
    number = np.cumsum(sizes) // _JOINED_BYTES
    edges = [0, *(np.flatnonzero(np.diff(number)) + 1), len(batch)]
    for first, last in zip(edges, edges[1:]):
        if last > first:
            yield batch.iloc[first:last]


def bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends one row per bucket at most."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _parts(batch):
                counts += np.bincount(features(part["text"].tolist(), buckets)[1], minlength=buckets)
        held = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": held, "n": counts[held]})

    counts = np.zeros(buckets, np.int64)
    for row in map_texts(docs.select("text"), run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more often the target uses each bucket, with one feature added to each."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def gumbel_noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel variate that depends on the seed and the id alone; a null id counts as ''."""
    named = f"{seed}:{'' if doc_id is None else doc_id}"
    drawn = int(hashlib.sha256(named.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def weigh(spark: SparkSession, docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """doc_id, n_words, n_features, weight (mean gain, rounded down) and score (weight plus noise) of every row."""
    shared = spark.sparkContext.broadcast(gains)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _parts(batch):
                owner, bucket, n_words = features(part["text"].tolist(), len(shared.value))
                n = np.bincount(owner, minlength=len(part))
                order = np.argsort(owner, kind="stable")
                sums = np.concatenate([[0], np.cumsum(shared.value[bucket[order]])])
                ends = np.cumsum(n)
                weight = (sums[ends] - sums[ends - n]) // np.maximum(n, 1)
                noise = [gumbel_noise(None if pd.isna(i) else int(i), seed) for i in part["doc_id"]]
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"].array, "n_words": n_words, "n_features": n, "weight": weight, "score": weight + noise}
                )

    schema = "doc_id long, n_words long, n_features long, weight long, score long"
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), run, schema)


def draw(spark: SparkSession, weighed: DataFrame, percent: int, min_words: int) -> DataFrame:
    """weighed with rank: 1, 2, 3, ... for the percent of documents with the highest scores, null for the others.

    Only documents of min_words words or more take part; ties go to the
    smaller id, then to the row with fewer features.  The rows are sorted over
    all tasks, and each task's ranks are shifted by the sizes of those before.
    """
    takes_part = F.col("n_words") >= min_words
    order = [takes_part.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("n_features")]
    ordered = written(
        spark,
        weighed.repartitionByRange(*order).sortWithinPartitions(*order).select(
            "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")
        ),
        "weighed-documents",
    )
    sizes = ordered.groupBy("part").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(takes_part).alias("taking_part"), F.min("place").alias("first")
    )
    # One row for each task.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = sizes.select(
        "part", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"),
        F.floor(F.sum("taking_part").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    rank = F.col("place") + F.col("shift")
    ranked = ordered.join(F.broadcast(shifts), "part").withColumn("rank", F.when(rank <= F.col("drawn"), rank))
    return ranked.select(*weighed.columns, "rank")


def resample(
    spark: SparkSession, docs: DataFrame, target: DataFrame, buckets: int = 10_000, percent: int = 25,
    min_words: int = 20, seed: int = 7,
) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every document; rank is null where it was not drawn.

    docs has doc_id and text, target has text; other columns are ignored.  A
    null or empty text has no features and weight 0.  Repeated rows are
    documents of their own and take ranks of their own.  An empty target makes
    rare features count more, an empty corpus gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    # Sorting reads its input twice; the texts are not weighed twice for that.
    return draw(spark, written(spark, weigh(spark, docs, gains, seed), "weights"), percent, min_words)
