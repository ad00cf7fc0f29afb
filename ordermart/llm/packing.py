"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents are cut only where they are longer than a sequence.  The pieces are
packed by minimum bin slack: for every sequence, a subset-sum search over the
available piece lengths (a bit set of reachable totals) finds the fullest
feasible combination, which is then taken away.

Only the number of pieces of each length matters for that search, and there
are no more lengths than tokens in a sequence, so it runs on the Spark driver
at any corpus size: a combination is used as often as the counts allow.  The
pieces themselves are placed by Spark, each by its rank among those of its
length.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.tables import map_texts, written
from ordermart.llm.tokens import id_encoder

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(
    spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Token ids of every document, end_id last, in pieces of at most capacity tokens.

    Returns doc_id, piece (from 0), start (tokens of the document before the
    piece), length and ids (little-endian unsigned 32-bit).  Only documents
    longer than capacity are cut: their first piece is what is left over, all
    others are full.  A null or empty text is one piece holding end_id alone;
    repeated rows are documents of their own; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = id_encoder(shared.value)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                rows = []
                for doc_id, text in batch.iloc[first : first + 1000].itertuples(index=False):
                    ids = encode(text) + end
                    total, at, number = len(ids) // 4, 0, 0
                    while at < total:
                        size = (total - at - 1) % capacity + 1
                        rows.append((doc_id, number, at, size, ids[4 * at : 4 * (at + size)]))
                        at, number = at + size, number + 1
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), run, PIECES)


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each available length fill a sequence best.

    The longest available piece is always in, so that long pieces are not
    left to the end; among equally full combinations longer pieces win.
    """
    lengths = sorted((length for length, n in counts.items() if n), reverse=True)
    first = lengths[0]
    room = capacity - first
    full = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in lengths:
        left = min(counts[length] - (length == first), room // length)
        steps.append((length, left, reached))
        part = 1
        while left > 0:
            take = min(part, left)
            reached |= (reached << take * length) & full
            left, part = left - take, part * 2
        if reached >> room & 1:
            break
    total = reached.bit_length() - 1
    taken = {first: 1}
    for length, _, before in reversed(steps):
        while not before >> total & 1:
            taken[length] = taken.get(length, 0) + 1
            total -= length
    return taken


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths with the number of sequences that use each, together using up counts."""
    left = {length: n for length, n in counts.items() if n}
    plan = []
    while left:
        taken = fullest_combination(left, capacity)
        times = min(left[length] // n for length, n in taken.items())
        plan.append((taken, times))
        for length, n in taken.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return plan


def _slots(plan: list[tuple[dict[int, int], int]]) -> pd.DataFrame:
    """For each length, which ranks go to which combination, and where in its sequences they lie."""
    rows, ranks, sequence = [], {}, 0
    for taken, times in plan:
        offset = 0
        for length, n in sorted(taken.items(), reverse=True):
            first = ranks.get(length, 0)
            rows.append((length, first, first + n * times, times, sequence, offset))
            ranks[length] = first + n * times
            offset += n * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "low", "high", "times", "first_sequence", "first_offset"], dtype="int64")


def _ranked(pieces: DataFrame, groups: int) -> DataFrame:
    """pieces with rank, a number from 0 among the pieces of the same length.

    Numbers are given within hash groups of each length and shifted by the
    sizes of the groups before, so a length that many pieces share is no
    single task.
    """
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = grouped.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = grouped.withColumn("nth", F.row_number().over(within) - 1)
    return numbered.join(shifts, ["length", "part"]).withColumn("rank", F.col("nth") + F.col("shift"))


def pack(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """Place every piece: pieces with sequence_id and offset.

    pieces has doc_id, piece, length (1 to capacity) and ids_crc32, which
    orders pieces that are otherwise alike; other columns pass through.  It
    is read more than once, so it should be a written table.  Pieces lie one
    after the other in their sequence, without gaps.  An empty table gives an
    empty result.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = F.broadcast(spark.createDataFrame(_slots(plan_sequences(counts, capacity)), schema=(
        "length long, low long, high long, times long, first_sequence long, first_offset long"
    )))
    groups = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = _ranked(pieces, groups).join(slots, "length").where("rank >= low and rank < high")
    nth = F.col("rank") - F.col("low")
    return ranked.select(
        *pieces.columns,
        (F.col("first_sequence") + nth % F.col("times")).alias("sequence_id"),
        (F.col("first_offset") + F.floor(nth / F.col("times")) * F.col("length")).alias("offset"),
    )


def packed_documents(
    spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Cut, tokenise and pack all documents: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    ids_crc32 identifies the token ids that token_pieces() gives for the piece.
    """
    pieces = token_pieces(spark, docs, tokenizer_path, capacity, end_id)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(spark, written(spark, digests, "token-pieces"), capacity)
