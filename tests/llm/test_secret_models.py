"""The models behind the secret scan: letter pairs counted over all texts, and what they tell apart."""

import random
import re

import numpy as np
import pytest

from ordermart.llm import secret_scan

LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
TEXTS = [None, "", "a", " ab  Cde f", "one1two\nTHREE", "né au soleil", "word " * 50, "x" * 3000, "日本語 only"]


def pairs_by_hand(text):
    counts = np.zeros((3, 52, 52), int)
    words = re.findall("[A-Za-z]+", text or "")
    for word in words:
        for at, (a, b) in enumerate(zip(word, word[1:])):
            counts[min(at, 1), LETTERS.index(a), LETTERS.index(b)] += 1
    for left, right in zip(words, words[1:]):
        counts[2, LETTERS.index(left[-1]), LETTERS.index(right[0])] += 1
    return counts


@pytest.mark.parametrize("block", [7, 1_000_000])
def test_letter_pairs_equal_a_count_by_hand(monkeypatch, block):
    monkeypatch.setattr(secret_scan, "_BLOCK", block)
    for text in TEXTS:
        assert (secret_scan.letter_pairs(text) == pairs_by_hand(text)).all(), text


def test_identifier_followers_equal_those_of_written_identifiers():
    words = ["read", "Every", "file", "to", "end"]
    pairs = secret_scan.letter_pairs(" ".join(words))
    camel = words[0] + "".join(w.title() for w in words[1:])
    written = ["_".join(words), "-".join(words), "/".join(words), "".join(words), "_".join(words).upper()]
    expected = secret_scan._followers(written)
    got = secret_scan.identifier_followers(pairs)
    # Camel case writes the first word as it is; the counts give it a capital as well.
    expected += secret_scan._followers([camel[0].upper() + camel[1:]])
    expected[52:62, 52:62] += 1
    assert (got == expected).all()


def test_models_learn_from_all_texts_and_hold_at_every_size(spark):
    prose = "the reader opens every file of the given folder and writes the name of each table to the report "
    rows = [(i, prose) for i in range(40)] + [(None, None), (41, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model, larger = secret_scan.fit_on(docs), secret_scan.fit_on(docs.union(docs).union(docs))
    assert np.allclose(model.ratios, larger.ratios)
    draw = random.Random(5)
    # The keys are made up for the test.
    keys = ["".join(draw.choices(LETTERS + "0123456789", k=32)) for _ in range(200)]
    names = ["name_of_the_given_table", "writeEveryFileToFolder", "the/reader/opens/files", "READ_THE_FOLDER_NAME", "12345678901234567"]
    assert min(map(model.score, keys)) > secret_scan.MIN_RATIO > max(map(model.score, names))
    assert np.isfinite(secret_scan.fit_on(docs.limit(0)).ratios).all()
