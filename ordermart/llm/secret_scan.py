"""Secret scan: known credential shapes, and random strings found by character Markov models.

Three plain patterns find assigned credentials, access keys and long
hexadecimal strings.  Beside them, every long unbroken token is read by two
character Markov models, one trained on random strings and one on ordinary
identifiers made of the words of all texts; a token that the first explains better by a wide enough
log-likelihood ratio is reported as random.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.tables import map_texts

#: Kinds of findings, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")

#: Share of each character's followers that both models leave to followers they have not seen.
UNSEEN = 0.01

#: Least mean log-likelihood ratio per character of a random string.
MIN_RATIO = 0.5

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_CODES = np.full(128, len(_ALPHABET), np.int64)
_CODES[[ord(c) for c in _ALPHABET]] = np.arange(len(_ALPHABET))
_SIZE = len(_ALPHABET) + 1

#: The letters come first in _ALPHABET, lower case before upper case; here every other byte has the code _OTHER.
_OTHER = 52
_LETTERS = np.full(256, _OTHER, np.uint16)
_LETTERS[:128] = np.minimum(_CODES, _OTHER)
_LOWER = np.arange(_OTHER) % 26
_UPPER = _LOWER + 26
#: Letter pairs counted at once.
_BLOCK = 1_000_000


def _codes(text: str) -> np.ndarray:
    return _CODES[np.frombuffer(text.encode("ascii"), np.uint8)]


@dataclass
class RandomnessModel:
    """Log-likelihood ratio (random against ordinary) of each character after each other one."""

    ratios: np.ndarray

    def score(self, token: str) -> float:
        """Mean log-likelihood ratio per character; above zero the token looks random."""
        codes = _codes(token)
        return float(self.ratios[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def _followers(tokens: Iterable[str]) -> np.ndarray:
    """How often each character follows each other one in ASCII tokens."""
    counts = np.zeros((_SIZE, _SIZE))
    for token in tokens:
        codes = _codes(token)
        np.add.at(counts, (codes[:-1], codes[1:]), 1.0)
    return counts


def _model(ordinary: np.ndarray, random: np.ndarray) -> RandomnessModel:
    """Compare two Markov models given by their follower counts; only the shares within a row matter, not its size."""

    def chances(counts: np.ndarray) -> np.ndarray:
        rows = counts.sum(axis=1, keepdims=True)
        seen = np.where(rows > 0, counts / np.maximum(rows, 1), 1 / _SIZE)
        return (1 - UNSEEN) * seen + UNSEEN / _SIZE

    return RandomnessModel(np.log(chances(random)) - np.log(chances(ordinary)))


def train(samples: Iterable[tuple[str, bool]]) -> RandomnessModel:
    """Train both Markov models on (token, is_random) pairs of ASCII tokens."""
    labelled = list(samples)
    return _model(*(_followers(token for token, is_random in labelled if is_random == label) for label in (False, True)))


def random_strings(seed: int = 7) -> Iterator[str]:
    """Strings drawn at random from the alphabets of common keys."""
    draw = np.random.default_rng(seed)
    for alphabet in (_ALPHABET[:62], _ALPHABET[:64], _ALPHABET[26:62], "0123456789abcdef"):
        for row in draw.integers(0, len(alphabet), (4000, 32)):
            yield "".join(alphabet[i] for i in row)


def letter_pairs(text: str | None) -> np.ndarray:
    """Counts of three kinds of letter pairs in the ASCII words of a text, as an array [kind, first, second].

    Kind 0 are the first two letters of a word, kind 1 the later neighbours
    in a word, and kind 2 the last letter of a word with the first of the next.
    """
    side = _OTHER + 1
    codes = np.full(len(encoded := (text or "").encode()) + 2, _OTHER, np.uint16)
    codes[1:-1] = _LETTERS[np.frombuffer(encoded, np.uint8)]
    is_letter = codes != _OTHER
    starts = np.flatnonzero(is_letter[1:] & ~is_letter[:-1]) + 1
    ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:])

    def table(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        cells = first * np.uint16(side) + second
        blocks = (np.bincount(cells[at : at + _BLOCK], minlength=side * side) for at in range(0, len(cells), _BLOCK))
        return sum(blocks, np.zeros(side * side, np.int64)).reshape(side, side)[:_OTHER, :_OTHER]

    initial = table(codes[starts], codes[starts + 1])
    return np.stack([initial, table(codes[:-1], codes[1:]) - initial, table(codes[ends[:-1]], codes[starts[1:]])])


def identifier_followers(pairs: np.ndarray) -> np.ndarray:
    """Follower counts of the identifiers that join the words behind letter_pairs() in the usual ways.

    These are snake, kebab and path style, words run together, upper case
    with underscores, and camel case; long numbers are ordinary too.
    """
    initial, later, between = pairs
    counts = np.zeros((_SIZE, _SIZE))
    as_is = np.arange(_OTHER)

    def add(table: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
        np.add.at(counts, (first[:, None], second[None, :]), table)

    for joiner, case in (("_", as_is), ("-", as_is), ("/", as_is), ("_", _UPPER)):
        add(initial + later, case, case)
        sign = np.array([_ALPHABET.index(joiner)])
        add(between.sum(axis=1, keepdims=True), case, sign)
        add(between.sum(axis=0, keepdims=True), sign, case)
    add(initial + later, as_is, as_is)
    add(between, as_is, as_is)
    add(initial, _UPPER, _LOWER)
    add(later, _LOWER, _LOWER)
    add(between, _LOWER, _UPPER)
    digits = slice(_ALPHABET.index("0"), _ALPHABET.index("9") + 1)
    counts[digits, digits] += 1
    return counts


@dataclass(frozen=True)
class Finding:
    """A secret at text[start:end], whose value begins at value_start."""

    kind: str
    start: int
    end: int
    value_start: int

    def __str__(self) -> str:
        return f"{self.kind}:{self.start}:{self.end}"


def find_secrets(text: str | None, model: RandomnessModel | None = None) -> list[Finding]:
    """All findings of a text by start, then kind; without a model only those of the plain patterns.

    Positions are code points.  A random string is reported only where no
    plain pattern has found something.
    """
    if not text:
        return []
    found = [
        Finding("assign", m.start(), m.end(), m.start(1)) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 6
    ]
    found += [Finding("access", m.start(), m.end(), m.start()) for m in _ACCESS.finditer(text)]
    found += [Finding("hex", m.start(), m.end(), m.start()) for m in _HEX.finditer(text)]
    if model:
        covered = sorted((f.start, f.end) for f in found)
        at, reach = 0, 0
        for m in _TOKEN.finditer(text):
            while at < len(covered) and covered[at][0] < m.end():
                reach = max(reach, covered[at][1])
                at += 1
            if reach <= m.start() and model.score(m[0]) >= MIN_RATIO:
                found.append(Finding("random", m.start(), m.end(), m.start()))
    return sorted(found, key=lambda f: (f.start, KINDS.index(f.kind)))


def fit_on(docs: DataFrame) -> RandomnessModel:
    """Train the models: ordinary identifiers from the words of all texts of docs, random strings from draws.

    Tasks add up the letter pairs of their texts, so that Spark brings
    together at most 3 * 52 * 52 sums, whatever the size of docs.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((3, _OTHER, _OTHER), np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += letter_pairs(text)
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "pairs": total.ravel()[cells]})

    sums = map_texts(docs.select("text"), run, "cell long, pairs long").groupBy("cell").agg(F.sum("pairs").alias("pairs"))
    pairs = np.zeros(3 * _OTHER * _OTHER)
    for row in sums.collect():
        pairs[row["cell"]] = row["pairs"]
    return _model(identifier_followers(pairs.reshape(3, _OTHER, _OTHER)), _followers(random_strings()))


_FOUND = "array<struct<kind:string,start:int,end:int,value:string>>"


def scan(spark: SparkSession, docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """doc_id and secrets (kind, start, end and value of each finding, by start) of every row of docs.

    A null or empty text has an empty list.  Rows are taken one by one, so
    repeated rows give repeated results; other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            secrets = [
                [(f.kind, f.start, f.end, text[f.value_start : f.end]) for f in find_secrets(text, shared.value)]
                for text in batch["text"]
            ]
            named = [[dict(zip(("kind", "start", "end", "value"), f)) for f in found] for found in secrets]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "secrets": named})

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), run, f"doc_id long, secrets {_FOUND}")


def _listed(secrets) -> F.Column:
    return F.array_join(F.transform(secrets, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def summary(found: DataFrame) -> DataFrame:
    """Counts per kind, digest of the plain findings and list of all findings for each row of scan()."""
    plain = F.filter("secrets", lambda f: f["kind"] != "random")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:3]],
        F.sha2(_listed(plain).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
        count("random"),
    )


def redact(text: str | None, model: RandomnessModel) -> str | None:
    """The text with the value of every finding replaced by its kind in angle brackets."""
    out, at = [], 0
    for f in find_secrets(text, model):
        if f.end > at:
            out += [text[at : max(at, f.value_start)], f"<{f.kind}>"]
            at = f.end
    return "".join([*out, text[at:]]) if out else text


def redacted(spark: SparkSession, docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """docs with the secrets of every text masked and n_chars, where there is one, set to the new length."""
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[redact(text, shared.value) for text in batch["text"]])

    masked = map_texts(docs, run, docs.schema)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)
