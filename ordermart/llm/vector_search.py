"""Exact top-k search by inner product with vector approximations.

A vector-approximation file stores, for every vector, the small cell that
holds it in each dimension.  The cells give bounds of every score: a search
scans them first, drops what cannot reach the best k, and then reads exact
vectors in the order of their bounds until the next bound is below the kth
score, which makes the result certain.

Every task builds the cells of the vectors it holds and searches them for a
block of queries, keeping the best k of each query as it goes on; these are
merged at the end.  Queries are broadcast in blocks of bounded size, so a
larger query set takes more passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Cells per dimension.
CELLS = 32

#: Queries that one pass over the vectors answers.
QUERIES_AT_ONCE = 8192

_ROWS_AT_ONCE = 8192
_QUERY_ROWS = 256
_READ = 32
_EXACT = 2.0**52


class ApproximationFile:
    """Cells and exact values of vectors of one length, with their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, copies: int):
        """Keep at most copies rows of each distinct vector, those with the smallest ids."""
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        fresh = np.ones(len(ids), bool)
        fresh[1:] = (vectors[1:] != vectors[:-1]).any(axis=1)
        again = np.concatenate(([False], ~fresh[1:] & (ids[1:] == ids[:-1])))
        ids, vectors, fresh = ids[~again], vectors[~again], fresh[~again]
        place = np.arange(len(ids))
        keep = place - np.maximum.accumulate(np.where(fresh, place, 0)) < copies
        self.ids, self.vectors = ids[keep], vectors[keep]
        low, high = self.vectors.min(axis=0), self.vectors.max(axis=0)
        self.width = np.maximum((high - low) / CELLS, 1e-12)
        cells = ((self.vectors - low) / self.width).clip(0, CELLS - 1).astype(np.uint8)
        self.middles = low + (cells + 0.5) * self.width
        self.largest = np.abs(self.vectors).max(axis=0)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of every query (rows) with every vector (columns)."""
        about = queries @ self.middles.T
        spread = np.abs(queries) @ (self.width * 0.5)
        spread += 1e-9 * (np.abs(queries) @ (self.largest + self.width)) + 1e-6
        return about - spread[:, None], about + spread[:, None]

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact integer scores; beyond 64 bits they stop at the largest long."""
        if self.largest @ np.abs(query) < _EXACT:
            return (self.vectors[rows] @ query).astype(np.int64)
        exact = [sum(int(a) * int(b) for a, b in zip(self.vectors[row], query)) for row in rows]
        return np.array([max(-(2**63), min(2**63 - 1, score)) for score in exact], np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of all pairs, ties to the smaller id, every id once."""
    order = np.lexsort((ids, ~scores))
    ids, scores = ids[order], scores[order]
    _, first = np.unique(ids, return_index=True)
    first = np.sort(first)[:k]
    return ids[first], scores[first]


def search(file: ApproximationFile, query_ids: np.ndarray, queries: np.ndarray, found: list, k: int) -> None:
    """Update found, the best ids and scores of each query so far, with the vectors of a file."""
    for first in range(0, len(queries), _QUERY_ROWS):
        block = slice(first, first + _QUERY_ROWS)
        least, most = file.bounds(queries[block])
        if len(file.ids) > k:
            # One more than k, as the query's own row may be among them.
            sure = -np.partition(-least, k, axis=1)[:, k]
        else:
            sure = np.full(len(least), -np.inf)
        for i, query_id in enumerate(query_ids[block].tolist()):
            ids, scores = found[first + i]
            floor = max(sure[i], scores[-1]) if len(ids) == k else sure[i]
            left = np.flatnonzero((most[i] >= floor) & (file.ids != query_id))
            left = left[np.argsort(-most[i][left], kind="stable")]
            for at in range(0, len(left), _READ):
                if len(ids) == k and most[i][left[at]] < scores[-1]:
                    break
                rows = left[at : at + _READ]
                ids, scores = _best(
                    np.concatenate([ids, file.ids[rows]]),
                    np.concatenate([scores, file.scores(rows, queries[first + i])]), k,
                )
            found[first + i] = (ids, scores)


def _searcher(shared, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_length = {length: (ids, rows, [(np.zeros(0, np.int64),) * 2] * len(ids)) for length, (ids, rows) in shared.value.items()}
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.iloc[start : start + _ROWS_AT_ONCE]
                lengths = part["vector"].map(len).to_numpy()
                for length, (ids, rows, found) in by_length.items():
                    mine = part[lengths == length]
                    if len(mine):
                        vectors = np.stack(mine["vector"].to_numpy()).astype(float).reshape(len(mine), length)
                        search(ApproximationFile(mine["vec_id"].to_numpy(), vectors, k + 1), ids, rows, found, k)
        for ids, _, found in by_length.values():
            yield pd.DataFrame(
                {
                    "query_id": np.repeat(ids, [len(f[0]) for f in found]),
                    "vec_id": np.concatenate([f[0] for f in found]),
                    "score": np.concatenate([f[1] for f in found]),
                }
            )

    return run


def _query_blocks(queries: DataFrame, size: int) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray]]]:
    """The queries by vector length, about size of them at a time."""
    blocks = -(-queries.count() // size)
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).dropDuplicates(["vec_id"]).toPandas()
        lengths = rows["vector"].map(len)
        yield {
            length: (group["vec_id"].to_numpy(), np.stack(group["vector"].to_numpy()).astype(float).reshape(-1, length))
            for length, group in rows.groupby(lengths)
        }


def top_k(spark: SparkSession, vectors: DataFrame, is_query, k: int = 5, queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """The k vectors with the greatest inner product with each query.

    vectors has vec_id (long) and vector (an array of whole numbers); rows for
    which the condition is_query holds are the queries, and all rows but the
    query's own are searched.  Returns query_id, rank (from 1), vec_id and
    score; equal scores are ranked by vec_id, and a query has fewer rows only
    when there are fewer vectors.  Rows without id or vector, or with a null,
    infinite or NaN component, take no part; vectors of another length than
    the query's are not compared with it.  Of rows that share an id the best
    counts.  Other columns are ignored.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"))
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & sound)
    schema = "query_id long, vec_id long, score long"
    passes = [
        vectors.mapInPandas(_searcher(spark.sparkContext.broadcast(block), k), schema)
        for block in _query_blocks(vectors.where(is_query), queries_at_once)
    ]
    found = reduce(DataFrame.unionByName, passes, spark.createDataFrame([], schema))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
