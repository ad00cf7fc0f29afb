"""Language identification of code-switched text with a linear-chain conditional random field.

Every word gets a score per language from its letter n-grams (those at its
edges are its affixes) and from the word itself (a lexicon); learned
transition scores tie neighbouring words together.  Forward-backward gives
each word's probability of each language, so a text that changes language
half-way is labelled word by word, and its main language is the one that
holds most of it.

The model is fitted on a bounded number of labelled documents per language;
labelling covers every word of every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.tables import map_texts

#: Label of texts in which no language can be seen.
UNKNOWN = "und"

#: Labelled documents per language that the model is fitted on, about.
DOCUMENTS_PER_LANGUAGE = 250

_WORD = re.compile(r"[^\W\d_]+")
_FEATURES = 1 << 17
_SEGMENT = 64
_WORDS_AT_ONCE = 100_000
_KNOWN_WORDS = 200_000


@dataclass
class LanguageModel:
    """Languages with the weights of their word features and the scores of a change between two words."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    return _WORD.findall(text.lower()) if text else []


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the words, each with the position of its word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    codes = np.frombuffer("".join(f"\1{w}\2" for w in words).encode("utf-32-le", "surrogatepass"), "<u4")
    codes = codes.astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), lengths)
    numbers, owners = [], []
    rolling = codes.copy()
    for size in (2, 3, 4):
        rolling = rolling[:-1] * np.uint64(1_000_003) + codes[size - 1 :]
        inside = owner[: len(rolling)] == owner[size - 1 :]
        numbers.append(rolling[inside] ^ np.uint64(size))
        owners.append(owner[: len(rolling)][inside])
    starts = np.cumsum(lengths) - lengths
    place = (np.arange(len(codes)) - np.repeat(starts, lengths)).astype(np.uint64)
    spread = (codes + np.uint64(7)) * (place * np.uint64(2_654_435_761) + np.uint64(40_503))
    numbers.append(np.add.reduceat(spread * spread, starts))
    owners.append(np.arange(len(words)))
    mixed = np.concatenate(numbers) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - 17)).astype(np.int64), np.concatenate(owners)


def _word_scores(weights: np.ndarray, words: list[str]) -> np.ndarray:
    """Score per word and language: the mean weight of the word's features."""
    if not words:
        return np.zeros((0, weights.shape[1]))
    features, owner = _features(words)
    count = np.bincount(owner, minlength=len(words))
    sums = [np.bincount(owner, weights[features, k], len(words)) for k in range(weights.shape[1])]
    return np.stack(sums, axis=1) / count[:, None]


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, pairs: bool = False):
    """Forward-backward over many texts at once.

    scores has a row per word, texts one after the other; lengths are their
    word counts, all above zero.  Texts are cut into short segments whose
    transfer matrices are multiplied side by side and then chained, so a long
    text needs no loop over its words.  Returns each word's probability of
    each language and, with pairs, the expected number of each transition.
    """
    size = scores.shape[1]
    emitted = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
    moves = np.exp(transitions)
    pieces = -(-lengths // _SEGMENT)
    first_piece = np.cumsum(pieces) - pieces
    nth = np.arange(pieces.sum()) - np.repeat(first_piece, pieces)
    start = np.repeat(np.cumsum(lengths) - lengths, pieces) + nth * _SEGMENT
    held = np.minimum(_SEGMENT, np.repeat(lengths, pieces) - nth * _SEGMENT)
    order = np.argsort(-held, kind="stable")
    start, held = start[order], held[order]
    active = [int(np.searchsorted(-held, -t)) for t in range(_SEGMENT)]

    entering = np.full((len(order), size), 1.0 / size)
    leaving = np.ones((len(order), size))
    if len(order) > len(lengths):
        transfer = np.tile(np.eye(size), (len(order), 1, 1))
        for t, n in enumerate(active):
            step = (transfer[:n] @ moves) * emitted[start[:n] + t][:, None, :]
            transfer[:n] = step / step.sum(axis=(1, 2), keepdims=True)
        unsorted = np.empty_like(transfer)
        unsorted[order] = transfer
        for j in range(1, int(pieces.max())):
            at = first_piece[pieces > j] + j
            entering[at] = _scaled((entering[at - 1][:, None, :] @ unsorted[at - 1])[:, 0, :])
            at = (first_piece + pieces)[pieces > j] - 1 - j
            leaving[at] = _scaled((unsorted[at + 1] @ leaving[at + 1][:, :, None])[:, :, 0])

    forward = np.empty_like(emitted)
    current = entering[order]
    for t, n in enumerate(active):
        current[:n] = _scaled((current[:n] @ moves) * emitted[start[:n] + t])
        forward[start[:n] + t] = current[:n]
    chance = np.empty_like(emitted)
    current, expected = leaving[order], np.zeros((size, size))
    entered = entering[order]
    for t in range(_SEGMENT - 1, -1, -1):
        at = start[: active[t]] + t
        chance[at] = _scaled(forward[at] * current[: active[t]])
        arriving = emitted[at] * current[: active[t]]
        if pairs:
            before = forward[at - 1] if t else entered[: active[t]]
            joint = before[:, :, None] * moves * arriving[:, None, :]
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        current[: active[t]] = _scaled(arriving @ moves.T)
    return chance, expected


def fit(texts: list[str], labels: list[str], rounds: int = 25) -> LanguageModel:
    """Fit the random field on texts whose words all count as the text's language, by gradient ascent."""
    languages = sorted(set(labels))
    known = [(words, languages.index(label)) for t, label in zip(texts, labels) if (words := words_of(t))]
    model = LanguageModel(languages, np.zeros((_FEATURES, len(languages))), np.zeros((len(languages),) * 2))
    if not known:
        return LanguageModel([], np.zeros((_FEATURES, 0)), np.zeros((0, 0)))
    lengths = np.array([len(words) for words, _ in known])
    truth = np.repeat([label for _, label in known], lengths)
    vocabulary, ids = np.unique(np.concatenate([np.array(words, object) for words, _ in known]), return_inverse=True)
    features, owner = _features(vocabulary.tolist())
    share = 1.0 / np.bincount(owner)[owner]
    goal = np.eye(len(languages))[truth]
    weight = 1.0 / np.bincount(truth, minlength=len(languages)).clip(1)[truth] * len(truth) / len(languages)
    seen_moves = np.bincount(truth[1:] * len(languages) + truth[:-1], minlength=len(languages) ** 2).reshape(goal.shape[1], -1).T
    past, past_moves = np.full(model.weights.shape, 1e-8), np.full(model.transitions.shape, 1e-8)
    for _ in range(rounds):
        scores = _word_scores(model.weights, vocabulary.tolist())[ids]
        chance, expected = marginals(scores, lengths, model.transitions, pairs=True)
        # A word's own evidence teaches the features; the chain alone would soon explain every label.
        alone = np.exp(scores - scores.max(axis=1, keepdims=True))
        miss = (goal - (_scaled(alone) + chance) / 2) * weight[:, None]
        for k in range(len(languages)):
            by_word = np.bincount(ids, miss[:, k], len(vocabulary))
            slope = np.bincount(features, by_word[owner] * share, _FEATURES)
            past[:, k] += slope**2
            model.weights[:, k] += 2.0 * slope / np.sqrt(past[:, k])
        slope = (seen_moves - expected) / len(truth) - 0.01 * model.transitions
        past_moves += slope**2
        model.transitions += 0.3 * slope / np.sqrt(past_moves)
    model.weights = model.weights.astype(np.float32)
    return model


class _Lexicon(dict):
    """Numbers words as they are first seen."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Labeller:
    """Applies a model to lists of texts, keeping the scores of words that it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Lexicon()
        self.scores = np.zeros((0, len(self.model.languages)))

    def label(self, texts: list[list[str]]) -> np.ndarray:
        """Probability of each language for each word of the given word lists, none of them empty."""
        if len(self.numbers) > _KNOWN_WORDS:
            self._forget()
        ids = np.array([self.numbers[word] for words in texts for word in words])
        if new := list(self.numbers)[len(self.scores) :]:
            self.scores = np.concatenate([self.scores, _word_scores(self.model.weights, new)])
        return marginals(self.scores[ids], np.array([len(words) for words in texts]), self.model.transitions)[0]


def _grouped(texts: list[str | None]) -> Iterator[tuple[list[int], list[list[str]]]]:
    """Positions and words of the texts that have letters, some hundred thousand words at a time."""
    places, lists, total = [], [], 0
    for place, text in enumerate(texts):
        words = words_of(text)
        if any(any(map(str.isalpha, word)) for word in words):
            places.append(place)
            lists.append(words)
            total += len(words)
        if total >= _WORDS_AT_ONCE:
            yield places, lists
            places, lists, total = [], [], 0
    if places:
        yield places, lists


def language_runs(text: str | None, labeller: Labeller) -> list[tuple[int, int, str]]:
    """First word, last word and language of each stretch of one language in a text."""
    words = words_of(text)
    if not words or not labeller.model.languages:
        return []
    best = labeller.label([words]).argmax(axis=1)
    edges = np.flatnonzero(np.diff(best)) + 1
    return [
        (int(a), int(b) - 1, labeller.model.languages[best[a]])
        for a, b in zip([0, *edges], [*edges, len(best)])
    ]


def identify(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Main language of every text.

    Returns every column of docs with lang_pred and score (the share of the
    text that the language holds, 0 to 1) set.  A text that is null or has no
    letter is `und` with score 0, and so is every text when the model knows
    no language.  Rows are taken one by one, so repeated rows, an empty table
    and extra columns need no care; columns named lang_pred and score are
    replaced.
    """
    shared = spark.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score")
    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(shared.value)
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            for places, lists in _grouped(batch["text"].tolist()) if len(names) > 1 else ():
                starts = np.cumsum([0, *map(len, lists[:-1])])
                held = _scaled(np.add.reduceat(labeller.label(lists), starts))
                best[places], score[places] = held.argmax(axis=1), held.max(axis=1)
            yield batch.assign(lang_pred=names[best], score=score.clip(0, 1))

    return map_texts(kept, label, schema)


def training_rows(docs: DataFrame, allowed, per_language: int = DOCUMENTS_PER_LANGUAGE) -> DataFrame:
    """About per_language documents of each language, spread evenly by a hash of their id.

    allowed is a condition on docs; rows that miss it are never learned from.
    """
    usable = docs.where(allowed & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = usable.groupBy("lang").count().collect()
    if not counts:
        return usable.select("text", "lang").limit(0)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    share = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], per_language / row["count"])])
    return usable.where(place < share[F.col("lang")]).select("text", "lang")


def fit_on(docs: DataFrame, allowed, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on the labelled rows of docs (doc_id, text, lang) that meet the condition allowed."""
    rows = training_rows(docs, allowed, per_language).collect()
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])
