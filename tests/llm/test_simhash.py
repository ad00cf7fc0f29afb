"""SimHash groups and connected components against brute-force versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from ordermart.llm.components import connected_components
from ordermart.llm.simhash import BkTree, fingerprint, near_duplicates, similar_links


def smallest_reachable(nodes, linked):
    """Component of each node by search over all pairs."""
    component = {}
    for node in sorted(nodes):
        if node in component:
            continue
        waiting = [node]
        while waiting:
            at = waiting.pop()
            if at not in component:
                component[at] = node
                waiting += [other for other in nodes if other not in component and linked(at, other)]
    return component


def slow_fingerprint(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize(
    "text",
    [None, "", " \t\n", "One", "one two THREE", "a b c d e f a b c d", "É é x\x1cy\x85 z K \v ß", "w " * 5000],
)
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert fingerprint(text, 4) == slow_fingerprint(text, 4)


def test_tree_search_finds_every_close_pair():
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 2**63, 20, dtype=np.uint64)
    marks = np.unique(np.concatenate([centres, *(centres ^ np.uint64(1 << b | 1 << (b + 7)) for b in range(20))]))
    found = {(node, q) for node, near in BkTree(marks).matches(marks, 3) for q in near.tolist()}
    want = {(i, j) for i in range(len(marks)) for j in range(len(marks)) if int(marks[i] ^ marks[j]).bit_count() <= 3}
    assert found == want


@pytest.mark.parametrize("tree_size", [4096, 7])
def test_links_connect_all_fingerprints_within_the_radius(spark, tree_size):
    draw = random.Random(3)
    marks = {0, 1, 3, 7, 15, 31, 63, 127, 255, (1 << 64) - 1}
    for _ in range(15):
        mark = draw.getrandbits(64)
        for _ in range(draw.randint(1, 12)):
            marks.add(mark)
            for bit in draw.sample(range(64), draw.randint(1, 6)):
                mark ^= 1 << bit
    marks = sorted(marks)
    rows = [(int(np.uint64(m).astype(np.int64)), i) for i, m in enumerate(marks)]
    links = similar_links(spark.createDataFrame(rows, "fingerprint long, node long"), 4, tree_size)
    got = {r["node"]: r["component"] for r in connected_components(spark, links).collect()}
    want = smallest_reachable(range(len(marks)), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 4)
    assert {n: got.get(n, n) for n in want} == want


@pytest.mark.parametrize("links_per_task", [500_000, 10])
def test_components_reach_the_smallest_node(spark, links_per_task):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(1, i) for i in range(200, 230)]
    links = [*chain, *star, (7, 7), (300, 301), (301, 300), (None, 5), (9, None), (229, 228)]
    got = connected_components(spark, spark.createDataFrame(links, "a long, b long").repartition(5), links_per_task)
    want = {i: 100 for i in range(101, 141)} | {i: 1 for i in range(200, 230)} | {301: 300}
    assert {r["node"]: r["component"] for r in got.collect()} == want
    assert got.count() == len(want)


def test_groups_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [
        (5, text, "x"), (3, text.upper(), "x"), (9, text + " end", "x"), (4, None, "x"), (2, "", None),
        (8, "one other text", "x"), (8, "one other text", "x"), (None, text, "x"), (None, "no id here", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = near_duplicates(spark, docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in got if r["component_id"]) == [
        (0, 3), (2, 2), (3, 3), (4, 2), (5, 3), (8, 8), (8, 8), (9, 3),
    ]
    assert len(got) == len(rows)
    assert {r["fingerprint"] for r in got if r["doc_id"] in (2, 4)} == {"0" * 16}
    assert near_duplicates(spark, docs.limit(0)).count() == 0
