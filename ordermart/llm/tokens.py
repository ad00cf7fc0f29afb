"""Byte-level BPE token counts and token ids.

A tokenizer file never lets a token reach over the start of white space, so
a text falls into chunks (a word with the space before it, or a run of white
space) whose tokens do not depend on their neighbours.  Chunks repeat a lot:
each is tokenised once per task and remembered.

Counting does not call a tokenizer library.  All new pre-tokens of a batch
lie in one ragged numpy array, and in each round every pre-token merges the
pair with its lowest rank, all at the same time; what survives is counted.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.tables import map_texts

#: Chunks that a task remembers before it starts anew.
KNOWN_CHUNKS = 200_000

#: White space as Unicode has it, for use inside a character class.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: The split pattern of byte-level BPE vocabularies.
_PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space that is encoded apart: the split pattern backtracks over each run, and a very long one exhausts its stack.
_LONG_SPACE = re.compile(rf"[{_SPACE}]{{10000,}}")
_NEVER = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class RankMerger:
    """Merges of a byte-level BPE file, applied to many pre-tokens at once."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        self.letters = np.array([vocabulary[letter] for letter in _byte_letters()], np.int64)
        self.size = max(vocabulary.values()) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NEVER)

    def count(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Number of tokens of each pre-token; none may be empty."""
        counts = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        symbols = self.letters[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        owner = np.repeat(np.arange(len(pre_tokens)), counts)
        inside = owner[:-1] == owner[1:]
        rank = np.full(len(symbols), _NEVER)
        rank[:-1][inside] = self._rank(symbols[:-1][inside], symbols[1:][inside])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lengths = np.diff(np.append(starts, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            counts[owner[starts]] = lengths
            going = lowest != _NEVER
            symbols, owner, rank, lowest = symbols[going], owner[going], rank[going], lowest[going]
            if not len(symbols):
                break
            chosen = rank == lowest
            # In a run such as "aaa" the chosen pairs overlap: take every other one from the left.
            at = np.flatnonzero(chosen)
            fresh = np.concatenate(([True], (np.diff(at) > 1) | (owner[at[1:]] != owner[at[:-1]])))
            run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            changed[np.maximum(at - 1, 0)] = True
            symbols, owner, rank, changed = symbols[keep], owner[keep], rank[keep], changed[keep]
            # The symbol before a merged one may itself have been merged away, so look one place back again.
            changed[:-1] |= changed[1:]
            last = np.append(owner[1:] != owner[:-1], True)
            rank[last] = _NEVER
            again = np.flatnonzero(changed & ~last)
            rank[again] = self._rank(symbols[again], symbols[again + 1])
        return counts


class _Chunks(dict):
    """Numbers chunks as they are first seen."""

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        return number


def _added_tokens(tokenizer_json: str):
    """Pattern of the special strings that the file's library takes out of a text first, or None."""
    contents = [token["content"] for token in json.loads(tokenizer_json).get("added_tokens", [])]
    return re.compile("|".join(map(re.escape, sorted(contents, key=len, reverse=True)))) if contents else None


class TokenCounter:
    """Counts the tokens of texts for one byte-level BPE file."""

    def __init__(self, tokenizer_json: str):
        self.merger = RankMerger(tokenizer_json)
        self.special = _added_tokens(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self.chunks = _Chunks()
        self.sizes = np.zeros(0, np.int64)

    def _learn(self) -> None:
        new = list(self.chunks)[len(self.sizes) :]
        if new:
            parts = [_PRE_TOKEN.findall(chunk) for chunk in new]
            pieces = _Chunks()
            places = np.array([pieces[piece] for part in parts for piece in part])
            counts = self.merger.count([piece.encode() for piece in pieces])[places]
            starts = np.cumsum([0, *map(len, parts[:-1])])
            self.sizes = np.concatenate([self.sizes, np.add.reduceat(counts, starts)])

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Number of tokens of each text; null counts as empty."""
        if len(self.chunks) > KNOWN_CHUNKS:
            self._forget()
        number, rows, extra = self.chunks.__getitem__, [], np.zeros(len(texts), np.int64)
        for place, text in enumerate(texts):
            text = text or ""
            parts = [text]
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                extra[place] = len(parts) - 1
            chunks = [chunk for part in parts for chunk in _CHUNK.findall(part)]
            rows.append(np.fromiter(map(number, chunks), np.int64, len(chunks)))
        self._learn()
        return extra + np.array([self.sizes[row].sum() for row in rows], np.int64)


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Size of every text: doc_id, n_bytes (UTF-8), n_tokens, and over_limit (more than limit tokens).

    tokenizer_path names a byte-level BPE file on the driver; the tasks get
    its content.  Special strings inside a text count as their one token, as
    the file's own library has it.  A null or empty text has zero of both.
    Rows are taken one by one; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(shared.value)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.iloc[first : first + 1000]
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"], "n_bytes": part["n_bytes"], "n_tokens": counter.count(part["text"].tolist())}
                )

    sized = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    )
    counted = map_texts(sized, run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def id_encoder(tokenizer_json: str) -> Callable[[str | None], bytes]:
    """A function giving the token ids of a text as little-endian unsigned 32-bit integers.

    The ids are those that the tokenizers library gives for the file, without
    added special tokens; the file's vocabulary is run by tiktoken, which
    needs a quarter of the time.
    """
    import tiktoken

    spec = json.loads(tokenizer_json)
    special = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
    byte_of = {letter: byte for byte, letter in enumerate(_byte_letters())}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
    encoding = tiktoken.Encoding("corpus", pat_str=_PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens=special)
    unsplit = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
    marked = _added_tokens(tokenizer_json)

    def parts(text: str) -> Iterator[list[int]]:
        """The ids of text, piece by piece, with each long run of white space as one piece."""
        at = 0
        for run in _LONG_SPACE.finditer(text):
            # The last character before a word belongs to what follows, unless a special string starts there.
            last = run.end() == len(text) or (marked and marked.match(text, run.end()))
            end = run.end() if last else run.end() - 1
            yield encoding.encode(text[at : run.start()], allowed_special="all")
            yield unsplit.encode(text[run.start() : end])
            at = end
        yield encoding.encode(text[at:], allowed_special="all")

    def encode(text: str | None) -> bytes:
        if not text:
            return b""
        ids = array("I", chain.from_iterable(parts(text)))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    return encode
