"""Keyed tables: merges against a dictionary, which files they leave alone, and what they report as changed."""

from __future__ import annotations

import os
import random

import pytest

from ordermart.session import new_folder
from ordermart.sinks.versions import BUCKET, PendingVersion, changed_since, committed_tables, committed_version, read_committed
from ordermart.sinks.working import temporary_copies, written

SCHEMA = "k string, part int, v double"


def merge(spark, root, rows, buckets=16):
    pending = PendingVersion(spark, root, buckets)
    added = pending.merge("t", spark.createDataFrame(rows, SCHEMA), ["k", "part"])
    found = {tuple(r) for r in added.collect()}
    pending.commit()
    return found


def content(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_merges_equal_a_dictionary(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ordermart.sinks.versions.MOST_FOLDERS", 3)
    root, draw, state = str(tmp_path), random.Random(5), {}
    history = []
    for _ in range(7):
        keys = {(draw.choice(["a", "b", "c", "", None]), draw.choice([None, *range(12)])) for _ in range(draw.randint(0, 25))}
        batch = {key: draw.choice([None, 1.0, 2.0]) for key in keys}
        changed = {(*key, v) for key, v in batch.items() if key not in state or state[key] != v}
        assert merge(spark, root, [(*key, v) for key, v in batch.items()], buckets=4) == changed
        state |= batch
        history.append(changed)
        assert content(read_committed(spark, root)["t"]) == {(*key, v) for key, v in state.items()}
    for version in range(1, 8):
        since = {tuple(r) for r in changed_since(spark, root, version, "t").collect()}
        assert since == set().union(*history[version:])
    assert changed_since(spark, root, None, "t") is None and changed_since(spark, root, 99, "t") is None
    assert max(map(len, committed_tables(spark, root)["t"]["folders"].values())) <= 4


def test_only_the_bucket_of_a_replaced_row_is_written_again(spark, tmp_path):
    root = str(tmp_path)
    merge(spark, root, [(f"k{i}", 0, 1.0) for i in range(200)])
    before = files(root)
    merge(spark, root, [("k7", 0, 2.0), ("k8", 0, 1.0)])
    new = files(root) - before
    assert len({f.split(f"{BUCKET}=")[1].split("/")[0] for f in new}) == 1 and before <= files(root)

    # New keys add files, but no bucket is written again.
    merge(spark, root, [("other", 0, 2.0)])
    assert not [f for f in files(root) if "/v3/t/kept" in f]

    # The same rows once more change nothing.
    tables = committed_tables(spark, root)
    assert merge(spark, root, [("other", 0, 2.0), ("k7", 0, 2.0)]) == set()
    assert committed_tables(spark, root) == tables


def test_a_version_that_was_not_committed_is_never_read(spark, tmp_path):
    root = str(tmp_path)
    merge(spark, root, [("a", 1, 1.0)])
    PendingVersion(spark, root).merge("t", spark.createDataFrame([("a", 1, 9.0)], SCHEMA), ["k", "part"])
    assert committed_version(spark, root) == 1
    assert merge(spark, root, [("b", 1, 1.0)]) == {("b", 1, 1.0)}
    assert content(read_committed(spark, root)["t"]) == {("a", 1, 1.0), ("b", 1, 1.0)}
    assert {tuple(r) for r in changed_since(spark, root, 1, "t").collect()} == {("b", 1, 1.0)}


def test_lookups_read_only_buckets_that_can_hold_the_keys(spark, tmp_path):
    pending = PendingVersion(spark, str(tmp_path), 16)
    pending.merge("t", spark.createDataFrame([(f"k{i}", i) for i in range(500)], "k string, v int"), ["k"])
    near = pending.near("t", spark.createDataFrame([("k3",), ("k3",), (None,)], "k string"))
    assert near.where("k = 'k3'").count() == 1 and near.count() < 120


@pytest.mark.parametrize("fails", [False, True])
def test_working_copies_of_a_block_are_deleted(spark, fails):
    kept = new_folder(spark, "other")
    spark.range(3).write.parquet(kept)
    try:
        with temporary_copies(spark):
            copy = written(spark.range(5), "copies")
            (path,) = {os.path.dirname(f) for f in copy.inputFiles()}
            assert copy.count() == 5 and os.path.exists(path.removeprefix("file://"))
            if fails:
                raise ValueError
    except ValueError:
        assert fails
    assert not os.path.exists(path.removeprefix("file://"))
    assert spark.read.parquet(kept).count() == 3
    assert written(spark.range(2), "copies").count() == 2
