"""SimHash near-duplicates: fingerprints linked through BK-trees.

Every text gets a 64-bit fingerprint, the bitwise majority of the hashes of
its word shingles.  Two fingerprints link when they differ in few bits.

Finding the links.  With r bits allowed, the fingerprint is cut into r + 2
blocks; r differing bits can touch at most r of them, so two linked
fingerprints agree in two whole blocks at least.  Each pair of blocks with
its value is a shard, and every link lies inside a shard.  A shard's
fingerprints form a BK-tree, whose children are keyed by their integer
Hamming distance to the parent; a search follows only the edges within r of
its own distance.  A shard with many members is split into several trees, and
the members of each tree visit every other tree as a group of their own.  So
no group holds more than two trees' members, and no link is lost.

Only links that join what a tree has not joined yet are returned (a spanning
forest), never all pairs of a group; components are found from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.tables import map_texts, written

#: Fingerprints that one BK-tree holds at most, about.
TREE_SIZE = 4096

#: Seed of the shingle hash.
HASH_SEED = 42

_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as an unsigned integer; 0 for a text without words.

    A to Z are lower-cased and words are runs of anything but ASCII white
    space.  A text of fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for first in range(0, len(starts), _HASHES_AT_ONCE):
        part = slice(first, first + _HASHES_AT_ONCE)
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts[part], ends[part])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.int32)
    majority = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(majority.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every row of docs; a null text is empty."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": marks.view(np.int64)})

    return map_texts(
        docs.select(F.col("doc_id").cast("long"), "text"), compute, "doc_id long, fingerprint long"
    )


class BkTree:
    """A BK-tree over distinct fingerprints; nodes are positions in the given array."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.children: list[dict[int, int]] = [{} for _ in marks]
        waiting = [(0, np.arange(1, len(marks)))] if len(marks) else []
        while waiting:
            node, below = waiting.pop()
            if not len(below):
                continue
            distances = np.bitwise_count(marks[below] ^ marks[node])
            for distance in np.unique(distances).tolist():
                branch = below[distances == distance]
                self.children[node][distance] = int(branch[0])
                waiting.append((int(branch[0]), branch[1:]))

    def matches(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each node with the positions of the queries within radius of it, for all queries at once."""
        waiting = [(0, np.arange(len(queries)))] if len(self.marks) else []
        while waiting:
            node, asking = waiting.pop()
            distances = np.bitwise_count(queries[asking] ^ self.marks[node]).astype(np.int16)
            near = asking[distances <= radius]
            if len(near):
                yield node, near
            for edge, child in self.children[node].items():
                follow = asking[np.abs(distances - edge) <= radius]
                if len(follow):
                    waiting.append((child, follow))


def _forest(marks: np.ndarray, members: int, radius: int) -> list[tuple[int, int]]:
    """Links joining the first members marks with the visitors after them or, without visitors, with each other."""
    if len(marks) == 2:
        return [(1, 0)] if int(marks[0] ^ marks[1]).bit_count() <= radius else []
    label = np.arange(len(marks))
    asking = label[members:].copy() if members < len(marks) else label.copy()
    links = []
    for node, found in BkTree(marks[:members]).matches(marks[asking], radius):
        near = asking[found]
        joined = np.unique(label[near])
        if len(joined) > 1 or joined[0] != label[node]:
            joined = np.union1d(joined, label[node : node + 1])
            links += [(int(other), int(joined[0])) for other in joined[1:]]
            label[np.isin(label, joined[1:])] = joined[0]
    return links


def _link_shards(radius: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = [], []
            for marks, nodes, visits in zip(batch["marks"], batch["nodes"], batch["visits"]):
                order = np.argsort(visits, kind="stable")
                marks, nodes = np.asarray(marks).view(np.uint64)[order], np.asarray(nodes)[order]
                for i, j in _forest(marks, int(len(order) - np.sum(visits)), radius):
                    a.append(nodes[i])
                    b.append(nodes[j])
            yield pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})

    return link


def similar_links(marks: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links a, b that connect all rows of marks (distinct fingerprint, node) within radius bits of each other."""
    edges = np.linspace(0, 64, radius + 3).astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [np.array([x | y], np.uint64).view(np.int64)[0].item() for x, y in combinations(blocks, 2)]
    shards = [
        F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value"))
        for i, m in enumerate(masks)
    ]
    rows = marks.select("fingerprint", "node", F.inline(F.array(*shards)))
    large = (
        rows.groupBy("pair", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > tree_size)
        .select("pair", "value", F.ceil(F.col("n") / tree_size).cast("int").alias("trees"))
    )
    rows = rows.join(large, ["pair", "value"], "left").withColumn("trees", F.coalesce("trees", F.lit(1)))
    home = F.pmod(F.xxhash64("fingerprint"), F.col("trees")).cast("int")
    rows = rows.withColumn("home", home).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
    rows = rows.withColumn("tree", F.least("home", "other")).withColumn("visitors", F.greatest("home", "other"))
    grouped = (
        rows.groupBy("pair", "value", "tree", "visitors")
        .agg(
            F.collect_list(F.struct("fingerprint", "node", (F.col("home") != F.col("tree")).alias("visits"))).alias("r"),
        )
        .where(F.size("r") > 1)
        .select(F.col("r.fingerprint").alias("marks"), F.col("r.node").alias("nodes"), F.col("r.visits").alias("visits"))
    )
    return grouped.mapInPandas(_link_shards(radius), "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and group of every document.

    Returns doc_id, fingerprint (16 lowercase hex digits) and component_id,
    the smallest doc_id reachable over fingerprints that differ in at most
    max_bits bits, for every row of docs (columns doc_id and text; others are
    ignored).  Null and empty texts have fingerprint zero and link like any
    other.  Repeated rows give repeated results.  A row without doc_id gets
    the group of its fingerprint, which is null if no document of the group
    has an id.  An empty table gives an empty result.
    """
    printed = written(spark, fingerprints(docs, shingle_words), "fingerprints")
    marks = written(
        spark, printed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints"
    )
    groups = connected_components(spark, similar_links(marks.where("node is not null"), max_bits))
    of_mark = marks.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return printed.join(of_mark, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
