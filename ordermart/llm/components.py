"""Connected components of a link table.

Every task joins the links that it holds with union-find and leaves one link
from each node to the smallest node it is tied to.  While the links need more
than one task, a large-star and a small-star step (a grouping and a join
each) carry the smallest nodes on between the tasks, and the links are joined
again, until nothing changes.  No task holds more than LINKS_PER_TASK links,
about, and the links are written out after every round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.tables import written

LINKS_PER_TASK = 500_000


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the links of a task: one link per node, to the smallest node of its part."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while (above := parent.setdefault(top, top)) != top:
            top = above
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for u, v in zip(batch["u"].tolist(), batch["v"].tolist()):
            a, b = root(u), root(v)
            parent[max(a, b)] = min(a, b)
    nodes = [node for node in parent if root(node) != node]
    yield pd.DataFrame({"u": np.array(nodes, np.int64), "v": np.array([root(n) for n in nodes], np.int64)})


def _with_smallest(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(smallest.select("u", F.least("u", "m").alias("m")), "u")


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    down = _with_smallest(links)
    own = down.select("u", F.col("m").alias("v"))
    rest = down.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return own.unionByName(rest).distinct()


def connected_components(spark: SparkSession, links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Give every linked node the smallest node that it can reach.

    links has the columns a and b (long).  Returns node and component, one
    row per node that has a link to another node and is not itself the
    smallest of its component.  Null ends, repeated links and links of a
    node to itself say nothing and are left out.
    """
    oriented = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    current, before = written(spark, oriented, "links"), None
    while True:
        count, state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if (count, state) == before:
            break
        before = (count, state)
        tasks = -(-count // links_per_task) or 1
        joined = current.coalesce(tasks).mapInPandas(_joined, "u long, v long")
        if tasks == 1:
            current = written(spark, joined, "links")
            break
        current = written(spark, _small_star(_large_star(joined)), "links")
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
