"""Test items that share an opening phrase; items and documents are made up for these tests."""

from __future__ import annotations

import pytest

from ordermart.llm.decontamination import find_test_items

QUESTION = "which of the following statements about {} is correct"


@pytest.mark.parametrize("block_chars", [32_000_000, 40_000])
def test_a_phrase_that_many_items_share_is_no_leak(spark, block_chars):
    items = [(i, QUESTION.format(f"topic{i}")) for i in range(3000)]
    # One text under many ids, and an item without an n-gram of its own.
    items += [(5000 + i, "seven wise owls sat quietly on a mossy branch") for i in range(20)]
    items += [(6000, "which of the following statements")]
    docs = [
        (1, "Tell me: which of the following statements about gardening is correct? I do not know."),
        (2, "An exam asked which of the following statements about topic77 is correct, and nobody knew."),
        (3, "In the story seven wise owls sat quietly on one mossy branch."),
        (4, None),
        (5, ""),
    ]
    found = find_test_items(
        spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), block_chars=block_chars
    )
    pairs = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert pairs == {(2, 77), *((3, 5000 + i) for i in range(20)), (1, 6000), (2, 6000)}
