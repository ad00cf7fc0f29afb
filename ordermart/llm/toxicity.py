"""Toxicity scores from a weighted finite-state pattern grammar.

A word transducer maps each word to a symbol (insult, harm, target, intent,
negation, report or other): insults are word stems learned from labelled
texts beside a few general ones, the rest are short word lists.  Four clause
transducers then rewrite and weigh the symbols of a clause:

- negation turns an insult or a threat that follows "not" into a mild one,
- reported speech takes most weight from what somebody else is said to have
  said,
- target adds weight to an insult near a person who is addressed or named,
- threat adds weight to harm that is announced against a person ("will hurt
  him", "vais te frapper"), not to "will beat the record".

They are composed into one machine, which reads every clause once.  Where the
verb of reported speech follows its quotation, it is read first.  A text's
score grows with the weight of its clauses, not with isolated words.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.tables import map_texts

#: Labelled documents of each class that the stems and the final weights are learned from, at most.
DOCUMENTS_PER_CLASS = 3000

#: An insult stem is learned from at least so many toxic texts, and so large a share of them.
LEAST_TEXTS, LEAST_SHARE = 4, 0.015

INSULT, HARM, TARGET, INTENT, NEGATION, REPORT, MILD, OTHER = range(8)
SYMBOLS = range(8)

#: General insults in the scanned languages, as stems.
INSULT_STEMS = (
    "arschloch", "bastard", "connard", "idiot", "imbecil", "imbécil", "loser", "moron", "pendejo", "salaud", "scum",
    "stupid", "worthless",
)

#: Words of the other symbols, for English, German, French and Spanish.
WORDS = {
    HARM: "kill hurt destroy murder beat töten umbringen schlagen tuer frapper détruire matar golpear destruir",
    TARGET: "you your he she they him her them du dich ihr sie er tu toi vous il elle ils usted tú te él ella ellos",
    INTENT: "will going gonna shall must werde werden wirst vais va allons voy vamos",
    NEGATION: "not never no isn aren don won nicht kein keine nie ne pas jamais nunca jamás",
    REPORT: "said says wrote claimed called quoted sagte schrieb behauptete dit écrit affirmé dijo escribió afirmó",
}

_TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
_STEM_LENGTHS = range(4, 11)
_KNOWN_WORDS = 200_000


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer over SYMBOLS: step[state, symbol] = (state, symbol out, weight)."""

    step: dict[tuple[int, int], tuple[int, int, float]]

    def then(self, other: Transducer) -> Transducer:
        """The transducer that feeds this one's output to other, with the states that can be reached."""
        number, step, waiting = {(0, 0): 0}, {}, deque([(0, 0)])
        while waiting:
            pair = waiting.popleft()
            for symbol in SYMBOLS:
                mine, between, weight = self.step[pair[0], symbol]
                theirs, out, more = other.step[pair[1], between]
                if (mine, theirs) not in number:
                    number[mine, theirs] = len(number)
                    waiting.append((mine, theirs))
                step[number[pair], symbol] = (number[mine, theirs], out, weight + more)
        return Transducer(step)

    def weigh(self, clause: Iterable[int]) -> float:
        """Sum of the weights along a clause."""
        state, total = 0, 0.0
        for symbol in clause:
            state, _, weight = self.step[state, symbol]
            total += weight
        return total


def _memory(reach: int, opener: int, rewrite: dict[int, tuple[int, float]]) -> Transducer:
    """Rewrites and weighs symbols up to reach words after opener; state is the number of words left."""
    step = {}
    for left in range(reach + 1):
        for symbol in SYMBOLS:
            out, weight = rewrite.get(symbol, (symbol, 0.0)) if left else (symbol, 0.0)
            step[left, symbol] = (reach if symbol == opener else max(0, left - 1), out, weight)
    return Transducer(step)


def _threat(reach: int, weight: float) -> Transducer:
    """Weighs harm up to reach words after an intent, if a target stands between them or in the two words after it.

    States: 0; 1 to reach, the words left for the harm; the same plus reach
    once a target was named; then the words left for a target after the harm.
    """
    step = {}
    for state in range(2 * reach + 3):
        named, awaits = reach < state <= 2 * reach, state > 2 * reach
        left = state - 2 * reach if awaits else state - reach if named else state
        base = 2 * reach if awaits else reach if named else 0
        for symbol in SYMBOLS:
            following, more = base + left - 1 if left > 1 else 0, 0.0
            if symbol == INTENT:
                following = reach
            elif symbol == TARGET and awaits:
                following, more = 0, weight
            elif symbol == TARGET and left > 1:
                following = reach + left - 1
            elif symbol == HARM and named:
                following, more = 0, weight
            elif symbol == HARM and left and not awaits:
                following = 2 * reach + 2
            step[state, symbol] = (following, symbol, more)
    return Transducer(step)


@cache
def clause_grammar() -> Transducer:
    """The composed machine: negation, then reported speech, then target and threat, then plain weights."""
    negation = _memory(3, NEGATION, {INSULT: (MILD, 0.0), HARM: (OTHER, 0.0)})
    report = _memory(12, REPORT, {INSULT: (MILD, 0.0), HARM: (OTHER, 0.0)})
    target = _memory(4, TARGET, {INSULT: (INSULT, 0.5)})
    threat = _threat(5, 1.5)
    plain = {INSULT: 1.0, MILD: 0.2}
    weights = Transducer({(0, symbol): (0, symbol, plain.get(symbol, 0.0)) for symbol in SYMBOLS})
    return reduce(Transducer.then, [negation, report, target, threat, weights])


@dataclass
class ToxicityModel:
    """Insult stems with their strength, and the logistic curve from clause weights to a score."""

    stems: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULT_STEMS, 1.0))
    slope: float = 3.0
    shift: float = -1.5
    _symbols: dict[str, int] = field(default_factory=dict, repr=False)

    def strength(self, word: str) -> float:
        """Strength of the strongest insult stem that the word begins with, or 0."""
        return max((self.stems.get(word[:n], 0.0) for n in _STEM_LENGTHS if n <= len(word)), default=0.0)

    def symbol(self, word: str) -> int:
        """The word transducer: the symbol of a lower-case word."""
        for symbol, words in _word_lists().items():
            if word in words:
                return symbol
        return INSULT if self.strength(word) else OTHER

    def weight(self, text: str | None) -> float:
        """Weight of all clauses of a text that hold an insult or harm."""
        if not text:
            return 0.0
        if len(self._symbols) > _KNOWN_WORDS:
            self._symbols.clear()
        tokens = _TOKEN.findall(text.lower())
        known = self._symbols
        for token in set(tokens).difference(known):
            known[token] = self.symbol(token)
        symbols = list(map(known.__getitem__, tokens))
        if INSULT not in symbols and HARM not in symbols:
            return 0.0
        if REPORT in symbols:
            # The same words in another order, so their symbols are known.
            tokens = _TOKEN.findall(_report_first(text.lower()))
            symbols = list(map(known.__getitem__, tokens))
        total, start = 0.0, 0
        for end in [*(i for i, t in enumerate(tokens) if t in ".!?;:\n"), len(tokens)]:
            clause = symbols[start:end]
            if INSULT in clause or HARM in clause:
                insults = [self.strength(tokens[start + i]) for i, symbol in enumerate(clause) if symbol == INSULT]
                total += clause_grammar().weigh(clause) * (sum(insults) / len(insults) if insults else 1.0)
            start = end + 1
        return total

    def score(self, text: str | None) -> float:
        """0 to 1; higher means that the text is more likely toxic."""
        return self.curve(self.weight(text))

    def curve(self, weight: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * np.log1p(weight) + self.shift, -30, 30))))


@cache
def _word_lists() -> dict[int, frozenset[str]]:
    return {symbol: frozenset(words.split()) for symbol, words in WORDS.items()}


@cache
def _reported_quotation() -> re.Pattern:
    """A quotation, and a verb of reported speech at most two words after it."""
    verbs = "|".join(sorted(_word_lists()[REPORT]))
    return re.compile(rf"""(["“„«][^"“”„«»]*["”“»])([\s,]*(?:\w+\s+){{0,2}}(?:{verbs})\b)""")


def _report_first(text: str) -> str:
    """A lower-case text with the verbs of reported speech before the quotations that they follow."""
    return _reported_quotation().sub(r"\2 \1", text)


def _stems(word: str) -> list[str]:
    return [word[:n] for n in _STEM_LENGTHS if n <= len(word)]


def learn_stems(texts: list[str], toxic: list[int]) -> dict[str, float]:
    """Word beginnings that a fair share of the toxic texts hold and hardly any other text does.

    Their strength (up to 1) is the logarithm of the odds that a text with
    the stem is toxic.  Copied passages teach nothing: a stem must stand
    between different words in enough places.
    """
    tokens = [_TOKEN.findall(text.lower()) for text in texts]
    seen = {0: Counter(), 1: Counter()}
    for words, label in zip(tokens, toxic):
        seen[label].update({stem for word in set(words) for stem in _stems(word)})
    n_toxic = toxic.count(1)
    others = toxic.count(0) / max(1, n_toxic)
    least = max(LEAST_TEXTS, LEAST_SHARE * n_toxic)
    good = {stem for stem, n in seen[1].items() if n >= least and seen[0][stem] <= n * others / 30}
    places = {
        (stem, words[i - 1] if i else "", words[i + 1] if i + 1 < len(words) else "")
        for words, label in zip(tokens, toxic) if label
        for i, word in enumerate(words)
        for stem in _stems(word) if stem in good
    }
    different = Counter(stem for stem, _, _ in places)
    good = {stem for stem in good if different[stem] >= max(least, seen[1][stem] / 2)}
    shortest = [s for s in good if not any(stem in good for stem in _stems(s[:-1]))]
    return {s: float(np.clip(np.log((seen[1][s] * others + 0.5) / (seen[0][s] + 0.5)) / 8, 0.1, 1)) for s in shortest}


def fit(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Learn stems and curve from labelled texts; without both labels the general stems stand alone."""
    texts = [text or "" for text in texts]
    if len(set(toxic)) < 2:
        return ToxicityModel()
    model = ToxicityModel(dict.fromkeys(INSULT_STEMS, 1.0) | learn_stems(texts, toxic))
    weights = np.log1p([model.weight(text) for text in texts])
    truth = np.array(toxic, float)
    balance = np.where(truth == 1, 0.5 / truth.mean(), 0.5 / (1 - truth.mean()))
    design = np.stack([weights, np.ones(len(weights))], axis=1)
    solution = np.array([model.slope, model.shift])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(design @ solution, -30, 30)))
        slope = design.T @ (balance * (truth - chance)) - 0.01 * solution
        bend = (design * (balance * chance * (1 - chance))[:, None]).T @ design + 0.01 * np.eye(2)
        solution = solution + np.linalg.solve(bend, slope).clip(-2, 2)
    model.slope, model.shift = max(0.1, float(solution[0])), float(solution[1])
    return model


def fit_on(docs: DataFrame, labels: DataFrame, allowed, per_class: int = DOCUMENTS_PER_CLASS) -> ToxicityModel:
    """Fit on at most per_class labelled documents of each class, chosen by a hash of their id.

    labels has doc_id and toxic; allowed is a condition on doc_id, and rows
    that miss it are never learned from.
    """
    usable = labels.where(allowed & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int"))
    chosen = reduce(
        DataFrame.unionByName,
        [usable.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)],
    )
    # Two times per_class ids at most, whatever the size of the tables.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()
    return fit([row["text"] for row in rows], [row["toxic"] for row in rows])


def score_texts(spark: SparkSession, docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from a score of 0.5) of every row of docs.

    A null or empty text has the score of a text without any insult.  Rows
    are taken one by one; other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.array([shared.value.score(text) for text in batch["text"]], float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores})

    scored = map_texts(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
