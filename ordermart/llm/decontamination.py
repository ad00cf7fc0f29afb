"""Benchmark decontamination: find test items inside training texts, edited copies too.

Rare word n-grams of the test items are the seeds: of every few neighbouring
n-grams of an item the one with the rarest words is kept, so a copy that has
a short stretch left unedited holds one.  An n-gram that many test items share,
such as the opening of a question, says nothing about any of them and is no
seed, unless an item has no others.  Where a training text holds
a seed, the words around it are aligned with the test item (Smith-Waterman),
which scores changed, added and missing words.

The index of the test items is broadcast in blocks of bounded size; a larger
benchmark takes more passes, never a larger index.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.tables import map_texts

SEED_WORDS = 3
#: Of so many neighbouring n-grams of an item, the rarest is a seed.
SEED_WINDOW = 3
#: An n-gram in more different test items than this is no seed.
SHARED_BY = 10
#: Least alignment score, as a share of the score of an unedited copy.
MIN_SCORE = 0.5
#: Characters of test items that one broadcast index covers at most, about.
BLOCK_CHARS = 32_000_000

MATCH, MISMATCH, GAP = 1, -1, -1

_WORD = re.compile(r"\w+")
_CELLS_AT_ONCE = 2_000_000
_WORDS_AT_ONCE = 500_000


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


@dataclass
class TestIndex:
    """Test items as word numbers (from 1; 0 is any other word) with their seeds, sorted by key."""

    item_ids: np.ndarray
    vocabulary: dict[str, int]
    items: list[np.ndarray] = field(default_factory=list)
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    owners: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    places: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))


def _ngram_keys(numbers: np.ndarray) -> np.ndarray:
    """A hash per window of SEED_WORDS numbers."""
    count = max(0, len(numbers) - SEED_WORDS + 1)
    keys = np.zeros(count, np.uint64)
    for i in range(SEED_WORDS):
        keys = (keys ^ numbers[i : i + count].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys


def _ngrams(words: list[str]) -> list[str]:
    return [" ".join(words[i : i + SEED_WORDS]) for i in range(len(words) - SEED_WORDS + 1)]


def shared_ngrams(items: DataFrame) -> DataFrame:
    """The n-grams that more than SHARED_BY different texts of items hold, each with the item_id of all that hold it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [sorted(set(_ngrams(words_of(text)))) for text in batch["text"]]
            yield batch.drop(columns="text").assign(ngram=held).explode("ngram").dropna(subset="ngram")

    ngrams = map_texts(items.select("item_id", F.xxhash64("text").alias("text_key"), "text"), run, "item_id long, text_key long, ngram string")
    shared = ngrams.groupBy("ngram").agg(F.countDistinct("text_key").alias("texts")).where(F.col("texts") > SHARED_BY)
    return ngrams.join(shared, "ngram", "left_semi").select("item_id", "ngram")


def build_index(items: list[tuple[int, str | None]], shared: Container[str] = ()) -> TestIndex:
    """Index (item_id, text) pairs; shared holds the n-grams that are no seeds if an item has others."""
    lists = [words_of(text) for _, text in items]
    counts = Counter(word for words in lists for word in words)
    index = TestIndex(np.array([i for i, _ in items], np.int64), {})
    for words in lists:
        for word in words:
            index.vocabulary.setdefault(word, len(index.vocabulary) + 1)
    keys, owners, places = [], [], []
    for owner, words in enumerate(lists):
        numbers = np.array([index.vocabulary[word] for word in words], np.int64)
        index.items.append(numbers)
        if len(words) < SEED_WORDS:
            continue
        common = np.log([counts[word] for word in words])
        common = np.convolve(common, np.ones(SEED_WORDS), "valid")
        size = min(SEED_WINDOW, len(common))
        own = np.array([ngram not in shared for ngram in _ngrams(words)])
        common = np.where(own | ~own.any(), common, np.inf)
        windows = np.lib.stride_tricks.sliding_window_view(common, size)
        chosen = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
        chosen = chosen[np.isfinite(common[chosen])]
        keys.append(_ngram_keys(numbers)[chosen])
        owners.append(np.full(len(chosen), owner))
        places.append(chosen)
    if keys:
        flat = np.concatenate(keys)
        order = np.argsort(flat, kind="stable")
        index.keys, index.owners, index.places = (
            flat[order], np.concatenate(owners)[order], np.concatenate(places)[order],
        )
    return index


def align(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each item with its window, and where in the window it ends.

    Rows are padded with -1 (items) and 0 (windows), which match nothing.  All
    pairs advance together, one word of the items at a time.
    """
    steps = np.arange(windows.shape[1] + 1) * -GAP
    above = np.zeros((len(items), windows.shape[1] + 1), np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for column in items.T:
        row = np.zeros_like(above)
        same = windows == column[:, None]
        row[:, 1:] = np.maximum(above[:, :-1] + np.where(same, MATCH, MISMATCH), above[:, 1:] + GAP).clip(0)
        row = np.maximum.accumulate(row + steps, axis=1) - steps
        top = row.argmax(axis=1)
        score = row[np.arange(len(row)), top]
        end = np.where(score > best, top - 1, end)
        best = np.maximum(best, score)
        above = row
    return best, end


def _padded(rows: list[np.ndarray], fill: int) -> np.ndarray:
    out = np.full((len(rows), max(map(len, rows))), fill, np.int32)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _seeded_windows(index: TestIndex, numbers: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Rows of text, item and first word of the stretch to align, from the seeds found in numbers."""
    keys = _ngram_keys(numbers)
    usable = np.ones(len(keys), bool)
    for i in range(SEED_WORDS):
        usable &= numbers[i : i + len(keys)] > 0
    at = np.flatnonzero(usable)
    low = np.searchsorted(index.keys, keys[at], "left")
    found = np.searchsorted(index.keys, keys[at], "right") - low
    at, low, found = at[found > 0], low[found > 0], found[found > 0]
    seed = np.repeat(low, found) + np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
    at = np.repeat(at, found)
    owner, begin = index.owners[seed], at - index.places[seed]
    # Seeds of one copy begin at about the same word; a quarter of an item's length tells copies apart.
    grain = np.maximum(1, np.array([len(x) for x in index.items])[owner] // 4)
    rows = np.stack([text_of[at], owner, begin // grain, begin], axis=1)
    rows = rows[np.lexsort(rows.T[::-1])]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
    return rows[first][:, [0, 1, 3]]


def _matches(index: TestIndex, lists: list[list[str]], min_score: float) -> Iterator[tuple[int, int, float, int, int]]:
    """Text position, item position, score, first and last word of the best copy of each item in each text."""
    lengths = np.array([len(words) + 1 for words in lists])
    known = index.vocabulary.get
    numbers = np.zeros(lengths.sum(), np.int64)  # a zero after each text keeps n-grams inside it
    starts = np.cumsum(lengths) - lengths
    for start, words in zip(starts.tolist(), lists):
        numbers[start : start + len(words)] = [known(word, 0) for word in words]
    if len(numbers) < SEED_WORDS or not len(index.keys):
        return
    windows = _seeded_windows(index, numbers, np.repeat(np.arange(len(lists)), lengths))
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    sizes = np.array([len(x) for x in index.items])[windows[:, 1]]
    windows = windows[np.argsort(sizes, kind="stable")]
    sizes = np.sort(sizes, kind="stable")
    begin = 0
    while begin < len(windows):
        count = max(1, int(_CELLS_AT_ONCE // (2 * sizes[min(begin + 1000, len(sizes) - 1)])))
        part = windows[begin : begin + min(count, 1000)]
        begin += len(part)
        items, texts, lefts = [], [], []
        for text, owner, first in part.tolist():
            item = index.items[owner]
            spare = len(item) // 2 + SEED_WORDS
            left = max(starts[text], first - spare)
            items.append(item)
            lefts.append(int(left))
            texts.append(numbers[left : min(starts[text] + lengths[text] - 1, first + len(item) + spare)])
        score, last = align(_padded(items, -1), _padded(texts, 0))
        share = score / (MATCH * np.array([len(x) for x in items]))
        hit = np.flatnonzero(share >= min_score)
        if not len(hit):
            continue
        _, back = align(_padded([items[i][::-1] for i in hit], -1), _padded([texts[i][::-1] for i in hit], 0))
        for i, reverse_end in zip(hit.tolist(), back.tolist()):
            text, owner = int(part[i, 0]), int(part[i, 1])
            offset = lefts[i] - int(starts[text])
            place = (float(share[i]), offset + len(texts[i]) - 1 - reverse_end, offset + int(last[i]))
            if (text, owner) not in best or place[0] > best[text, owner][0]:
                best[text, owner] = place
    for (text, owner), place in sorted(best.items()):
        yield text, owner, *place


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[tuple[list[tuple[int, str | None]], set[str]]]:
    """The test items, block by block, with those of their n-grams that many items of the benchmark share."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_chars + 1
    shared = shared_ngrams(items)
    for block in range(blocks):
        in_block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block
        rows = items.where(in_block).distinct().collect()
        ngrams = {r["ngram"] for r in shared.where(in_block).select("ngram").distinct().collect()}
        yield sorted((r["item_id"], r["text"]) for r in rows), ngrams


def find_test_items(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    min_score: float = MIN_SCORE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Test items found in training texts.

    Returns one row per document and item: doc_id, item_id, score (the
    alignment score as a share of an unedited copy's, min_score to 1), and
    first_word and last_word of the copy in the document (from 0).  Null and
    empty texts, and items of fewer than three words, match nothing; repeated
    rows of docs give repeated rows; an item that repeats another under its
    own id is found under both ids.  Other columns are ignored.
    """

    def search(shared):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = shared.value
            for batch in batches:
                ids, texts = batch["doc_id"].array, batch["text"].tolist()
                lists, held, total = [], [], 0
                for place, text in enumerate(texts):
                    lists.append(words_of(text))
                    held.append(place)
                    total += len(lists[-1])
                    if total >= _WORDS_AT_ONCE or place == len(texts) - 1:
                        found = list(_matches(index, lists, min_score))
                        yield pd.DataFrame(
                            {
                                "doc_id": pd.array([ids[held[t]] for t, *_ in found], "Int64"),
                                "item_id": np.array([index.item_ids[o] for _, o, *_ in found], np.int64),
                                "score": np.array([s for _, _, s, _, _ in found], float),
                                "first_word": np.array([a for *_, a, _ in found], np.int64),
                                "last_word": np.array([b for *_, b in found], np.int64),
                            }
                        )
                        lists, held, total = [], [], 0

        return run

    schema = "doc_id long, item_id long, score double, first_word long, last_word long"
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = [
        map_texts(rows, search(spark.sparkContext.broadcast(build_index(*block))), schema)
        for block in _blocks(benchmark, block_chars)
    ]
    return reduce(DataFrame.unionByName, found)
