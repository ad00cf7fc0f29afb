"""Removal of lines that many documents share.

Every line long enough to matter becomes one small row: a 128-bit hash of its
key, its document and its position.  The rows are range-partitioned by hash
and document and sorted, so each key's documents pass by one after the other
and a task only ever holds the few documents that it cannot judge yet.  A very
common line spans many partitions; what the borders leave open is settled by
one summary row per border.

The result is not text but a compressed bitmap per document, telling which
lines stay.  It is applied where the text is needed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.tables import map_texts, written

_STRIPPED = " \t\n\x0b\f\r"
#: What the streaming pass returns: lines to drop, lines of keys at a border, and one summary per key at a border.
_JUDGED = "kind string, high long, low long, doc_id long, text_key long, place int, documents long"
_NO_ID = np.iinfo(np.int64).min


def line_key(line: Column) -> Column:
    """What makes two lines equal: no white space at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_STRIPPED)), ascii_uppercase, ascii_lowercase)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """high, low, doc_id, text_key and place (from 0) of every line whose key has min_chars code points or more."""
    lines = docs.where(F.length("text") >= min_chars).select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    keyed = lines.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
    return keyed.select(F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"), "doc_id", "text_key", "place")


class _Lines:
    """Sorted line rows as arrays."""

    def __init__(self, columns: list[np.ndarray]):
        self.columns = columns
        self.high, self.low, self.doc_id, self.text_key, self.place = columns

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _Lines:
        return cls([(c.fill_null(_NO_ID) if c.null_count else c).to_numpy() for c in batch.columns])

    def __len__(self) -> int:
        return len(self.high)

    def where(self, chosen) -> _Lines:
        return _Lines([c[chosen] for c in self.columns])

    def after(self, other: _Lines | None) -> _Lines:
        return self if other is None else _Lines([np.concatenate(pair) for pair in zip(other.columns, self.columns)])

    def have_key(self, key: tuple[int, int] | None) -> np.ndarray:
        return (self.high == key[0]) & (self.low == key[1]) if key else np.zeros(len(self), bool)

    def starts(self) -> tuple[np.ndarray, np.ndarray]:
        """Which rows start a key, and which a document within a key; without an id, each text is a document."""
        keys, documents = np.ones(len(self), bool), np.ones(len(self), bool)
        keys[1:] = (np.diff(self.high) != 0) | (np.diff(self.low) != 0)
        other_text = (self.doc_id[1:] == _NO_ID) & (np.diff(self.text_key) != 0)
        documents[1:] = keys[1:] | (np.diff(self.doc_id) != 0) | other_text
        return keys, documents

    def record(self, kind: str, documents: int | None = None) -> pa.RecordBatch:
        n = len(self)
        columns = [pa.array(c) for c in self.columns]
        columns[2] = pa.array(self.doc_id, mask=self.doc_id == _NO_ID)
        return pa.RecordBatch.from_arrays(
            [pa.array([kind] * n, pa.string()), *columns, pa.array([documents] * n, pa.int64())],
            names=["kind", "high", "low", "doc_id", "text_key", "place", "documents"],
        )


def _judge(min_documents: int):
    """The streaming pass over one partition, sorted by key and then by document, largest first.

    A key at the start or end of a partition may go on in the next one.  Its
    largest document and the number of its documents (exact up to
    min_documents) are returned as "border", its undecided lines as "open".
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None  # The key that the partition starts with.
        common = None  # The newest key, once min_documents documents are known to hold it.
        waiting = None  # Lines of the newest key before that: those of a few documents.
        tail = None  # The border row of the newest key.
        for batch in chain(batches, [None]):
            if batch is None and waiting is None:
                break
            rows = waiting if batch is None else _Lines.of(batch).after(waiting)
            waiting = None
            again = rows.have_key(common)
            yield rows.where(again).record("open" if common == first else "drop")
            rows = rows.where(~again)
            if not len(rows):
                continue

            keys, documents = rows.starts()
            heads, key = np.flatnonzero(keys), np.cumsum(keys) - 1
            total, nth = np.add.reduceat(documents.astype(np.int64), heads), np.cumsum(documents)
            dropped = (total[key] >= min_documents) & (nth > nth[heads][key])
            newest = (int(rows.high[-1]), int(rows.low[-1]))
            common = newest if total[-1] >= min_documents else None
            if batch is not None and not common:
                waiting = rows.where(key == key[-1])
            settled = key < key[-1] if waiting else np.ones(len(rows), bool)
            if not settled.any():
                continue

            if first is None:
                first = (int(rows.high[0]), int(rows.low[0]))
                yield rows.where(heads[:1]).record("border", int(total[0]))
            tail = None if waiting or newest == first else rows.where(heads[-1:]).record("border", int(total[-1]))
            undecided = rows.have_key(first)
            if batch is None:
                undecided |= (key == key[-1]) & (total[-1] < min_documents)
            yield rows.where(settled & undecided).record("open")
            yield rows.where(settled & dropped & ~undecided).record("drop")
        if tail:
            yield tail

    return run


def dropped_lines(spark: SparkSession, docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """doc_id, text_key and place of every line to drop; text_key is xxhash64 of the text.

    A line goes if min_documents documents or more hold its key and its own
    document is not the one with the largest id among them.
    """
    without_id = F.when(F.col("doc_id").isNull(), F.col("text_key"))
    order = [F.col("high"), F.col("low"), F.col("doc_id").desc_nulls_last(), without_id.desc_nulls_last()]
    # Sorting reads its input twice; the texts are not split and hashed twice for that.
    lines = written(spark, line_hashes(docs, min_chars), "line-hashes")
    ordered = lines.repartitionByRange(*order).sortWithinPartitions(*order, "text_key", "place")
    judged = written(spark, ordered.mapInArrow(_judge(min_documents), _JUDGED), "judged-lines")
    key, document = ["high", "low"], F.struct("doc_id", without_id.alias("text_key"))
    # Two rows for each partition at most, so this is small at any size of the corpus.
    borders = judged.where("kind = 'border'").groupBy(*key).agg(
        F.sum("documents").alias("total"), F.max(document).alias("largest")
    ).where(F.col("total") >= min_documents)
    open_lines = judged.where("kind = 'open'").join(F.broadcast(borders), key).where(document != F.col("largest"))
    return judged.where("kind = 'drop'").unionByName(open_lines.select(judged.columns)).select("doc_id", "text_key", "place")


def pack_places(places: np.ndarray) -> bytes:
    """A compressed bitmap with a 0 for each of the places and a 1 before and between them; lines after it stay."""
    keep = np.ones(places.max() // 8 * 8 + 8, bool)
    keep[places] = False
    return zlib.compress(np.packbits(keep).tobytes())


def kept_lines(lines: list[str], bitmap: bytes | None) -> list[str]:
    """The lines that a bitmap of pack_places() keeps; without a bitmap all of them."""
    if bitmap is None:
        return lines
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[: len(lines)].astype(bool)
    return [line for line, stays in zip(lines, keep) if stays] + lines[len(keep) :]


def keep_bitmaps(spark: SparkSession, docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """doc_id, text_key and keep (a compressed bitmap of the lines) of each document that loses a line.

    Rows with equal doc_id count as one document, whatever their texts.
    Without an id, every different text is a document of its own, smaller
    than all those that have one.
    """
    places = dropped_lines(spark, docs, min_chars, min_documents).groupBy("doc_id", "text_key").agg(
        F.collect_set("place").alias("places")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(keep=[pack_places(p) for p in batch["places"]]).drop(columns="places")

    return map_texts(places, run, "doc_id long, text_key long, keep binary")


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """docs without the lines that many documents share, and with n_lines (before) and n_dropped.

    A null or empty text is one empty line and comes back as ''.  Repeated
    rows give repeated results, an empty table gives an empty one, and other
    columns are kept; columns named n_lines or n_dropped are replaced.
    """
    kept = docs.drop("n_lines", "n_dropped")
    bitmaps = keep_bitmaps(spark, docs, min_chars, min_documents).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_text_key"), F.col("keep").alias("_keep")
    )
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text_key"))
    joined = kept.join(bitmaps, same, "left").drop("_id", "_text_key")
    schema = kept.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = [(text or "").split("\n") for text in batch["text"]]
            left = [kept_lines(*pair) for pair in zip(lines, batch["_keep"])]
            yield batch.drop(columns="_keep").assign(
                text=["\n".join(x) for x in left], n_lines=[len(x) for x in lines],
                n_dropped=[len(a) - len(b) for a, b in zip(lines, left)],
            )

    return map_texts(joined, run, schema)
