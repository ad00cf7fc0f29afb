"""Large ids stay exact beside null ones, and texts with very long runs of white space are packed."""

from __future__ import annotations

import os
import struct

import pytest

import corpus_pipeline
from ordermart.llm import decontamination, language_id, packing, secret_scan, simhash, tokens, toxicity

LARGE = (1 << 60) + 1
TEXT = "these few words are one item of a benchmark that somebody copied"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(LARGE, TEXT, "en", LARGE), (None, TEXT, "en", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, other long").coalesce(1)


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def ids(result) -> set:
    return {r["doc_id"] for r in result.select("doc_id").collect()}


def test_ids_beside_a_null_one(spark, docs):
    items = spark.createDataFrame([(LARGE, TEXT)], "item_id long, text string")
    leaks = decontamination.find_test_items(spark, docs, items)
    assert {r["item_id"] for r in leaks.collect()} == {LARGE}
    for result in (
        secret_scan.scan(spark, docs, secret_scan.train([])),
        leaks,
        toxicity.score_texts(spark, docs, toxicity.ToxicityModel()),
        simhash.near_duplicates(spark, docs, shingle_words=4, max_bits=4),
        language_id.identify(spark, docs, language_id.fit([TEXT], ["en"])),
    ):
        assert ids(result) == {LARGE, None}


def test_ids_of_token_operators(spark, docs, tokenizer_path):
    assert ids(tokens.count_tokens(spark, docs, tokenizer_path)) == {LARGE, None}
    assert ids(packing.packed_documents(spark, docs, tokenizer_path)) == {LARGE, None}


def test_ids_through_the_pipeline_stages(spark, docs):
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.mask_secrets):
        kept = stage(spark, docs, "")
        assert ids(kept) == {LARGE, None} and {r["other"] for r in kept.collect()} == {LARGE, None}
    assert ids(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == {LARGE}


def test_long_white_space_is_encoded_as_the_library_does(tokenizer_path):
    from tokenizers import Tokenizer

    with open(tokenizer_path, encoding="utf-8") as file:
        encode = tokens.id_encoder(file.read())
    library = Tokenizer.from_file(tokenizer_path)
    run = " " * 20_000
    for text in (
        "a" + " " * 3_000_000, run + "b", run + "\n", "\n" * 20_000 + "b 1" + run + "\t!", run + "<|endoftext|>" + run,
        "x　" + "　\t\r\n " * 5_000 + " é",
    ):
        got = encode(text)
        assert list(struct.unpack(f"<{len(got) // 4}I", got)) == library.encode(text, add_special_tokens=False).ids
