"""Removal of lines that many documents share, against a version that holds everything in dictionaries."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm import line_dedup


def key_of(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))


def slow_version(rows, min_chars, min_documents):
    """Text, lines before and lines dropped of every row; rows are (doc_id, text)."""
    def document(doc_id, text):
        return (doc_id is not None, doc_id if doc_id is not None else text)

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(document(doc_id, text))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [
            line for line in lines
            if len(key_of(line)) < min_chars or len(holders[key_of(line)]) < min_documents
            or document(doc_id, text) == max(holders[key_of(line)])
        ]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    common = [f"shared line number {i}" for i in range(12)]
    rows = [(i, "\n".join(draw.choices(common, k=draw.randint(1, 6)) + [f"line of its own {i}"])) for i in range(300)]
    # One line that all documents hold, in several spellings, and an id that comes back with another text.
    rows = [(i, f"{text}\n \tTHE line that ALL hold é\r\n\x0b") for i, text in rows]
    very_long = "\n".join([*common, "the line that all hold é"] * 2000)
    return [*rows, rows[7], (8, "The line that all hold é"), (None, common[0]), (None, None), (40, ""), (41, "\n"), (299, very_long)]


@pytest.mark.parametrize(("partitions", "batch_rows"), [(1, 10_000), (7, 10_000), (60, 3)])
def test_lines_of_many_documents_stay_in_one(spark, rows, partitions, batch_rows):
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, keep string, high string")
    settings = {"spark.sql.shuffle.partitions": partitions, "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        got = line_dedup.without_repeated_lines(spark, docs, min_chars=10, min_documents=5).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {(r["keep"], r["high"]) for r in got} == {("x", "y")}
    found = sorted((tuple(r[c] for c in ("doc_id", "text", "n_lines", "n_dropped")) for r in got), key=repr)
    assert found == sorted(slow_version(rows, 10, 5), key=repr)


def test_no_documents_and_no_repeated_lines(spark):
    docs = spark.createDataFrame([(1, "a line that nobody else has")], "doc_id long, text string")
    assert line_dedup.without_repeated_lines(spark, docs.limit(0)).collect() == []
    assert [tuple(r) for r in line_dedup.without_repeated_lines(spark, docs, 5, 2).collect()] == [(1, "a line that nobody else has", 1, 0)]


def test_a_partition_with_any_batches_gives_the_same_lines():
    draw = np.random.default_rng(1)
    n = 400
    table = sorted(zip(draw.integers(0, 9, n), -draw.integers(0, 12, n), range(n)))
    names, columns = ["high", "low", "doc_id", "text_key", "place"], list(zip(*table))
    arrays = [pa.array(columns[0]), pa.array([5] * n), pa.array([-int(d) for d in columns[1]]), pa.array([0] * n), pa.array(columns[2], pa.int32())]
    batch = pa.RecordBatch.from_arrays(arrays, names=names)

    def judged(size):
        pieces = [batch.slice(i, size) for i in range(0, n, size)]
        out = pa.Table.from_batches(line_dedup._judge(5)(iter(pieces))).to_pylist()
        kinds = {kind: sorted(r["place"] for r in out if r["kind"] == kind) for kind in ("drop", "open")}
        return kinds, sorted((r["high"], r["doc_id"]) for r in out if r["kind"] == "border")

    assert judged(n) == judged(1) == judged(7) == judged(64)


def test_bitmaps_are_small_and_exact():
    places = np.array([3, 900_000])
    bitmap = line_dedup.pack_places(places)
    lines = [str(i) for i in range(1_000_000)]
    assert len(bitmap) < 1000
    assert set(lines) - set(line_dedup.kept_lines(lines, bitmap)) == {"3", "900000"}
    assert line_dedup.kept_lines(["a"], None) == ["a"]
