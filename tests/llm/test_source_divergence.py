"""The divergence audit against a version that sums over every term of every pair."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ordermart.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def slow_version(rows, min_documents, top):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source, text = lang or "", source or "", text or ""
        terms = TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    kept = {lang: sorted(t for t, n in c.items() if n >= min_documents) for lang, c in held.items()}

    def shares(count, terms):
        total = sum(count[t] for t in terms)
        return {t: 1 + 10**9 * (count[t] + 1) // (total + len(terms)) for t in terms}

    out = []
    for (lang, source), count in counts.items():
        terms = kept[lang]
        p = shares(count, terms)
        whole = sum((c for (other, _), c in counts.items() if other == lang), Counter())
        q = shares(whole, terms)
        found = {"pair": [], "term": [((p[t] - q[t]) ** 2 // q[t], t) for t in terms if count[t] and p[t] > q[t]]}
        for (other_lang, other), other_count in counts.items():
            if other_lang == lang and other != source:
                r = shares(other_count, terms)
                found["pair"].append((sum((p[t] - r[t]) ** 2 // r[t] for t in terms), other))
        for part, values in found.items():
            ordered = sorted(values, key=lambda v: (-v[0], v[1].encode()))[: top if part == "term" else None]
            out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)]
    return out


@pytest.mark.parametrize("block_cells", [1 << 17, 40])
def test_values_and_ranks_equal_the_slow_version(spark, monkeypatch, block_cells):
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", block_cells)
    draw = random.Random(4)
    vocabulary = [f"{a}{b}" for a in "abcdefgh" for b in "xyzXé"] + ["Ärger", "ÄRGER", "日本", "a1b", "🙂"]
    rows = []
    for i in range(300):
        source = draw.choice(["s0", "s0", "s0", "s1", "s2", "s3", "ß", None])
        words = vocabulary if source == "s0" else vocabulary[:: draw.choice([1, 3])]
        rows.append((draw.choice(["en", "en", "de", None]), source, " ".join(draw.choices(words, k=draw.randint(0, 25)))))
    rows += [("en", "silent", None), ("en", "digits", "1 2 3"), ("fr", "alone", "x y z"), ("it", "a", ""), ("it", "b", "once"), rows[0], rows[0]]
    rows += [("en", "s1", "long " * 100_000)]
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "lang string, source string, text string, n int, term string")
    got = source_divergence.audit(spark, docs.repartition(5), top_terms=10).collect()
    assert sorted(map(tuple, got)) == sorted(slow_version(rows, 3, 10))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.audit(spark, docs).collect() == []


@pytest.mark.parametrize("shape", [(1, 1), (2, 1), (3, 70), (33, 9), (40, 1)])
def test_the_walk_reaches_each_counted_column_of_a_pair_once(monkeypatch, shape):
    monkeypatch.setattr(source_divergence, "_QUADRANTS", 16)
    matrix = np.random.default_rng(2).integers(0, 4, shape) * (np.random.default_rng(3).random(shape) < 0.3)
    if shape[0] > 5:
        matrix[-5:] = 0
    matrix[0, -1] = 5
    rows, columns = np.nonzero(matrix)
    tree = source_divergence.CountTree(shape[0], rows, columns, matrix[rows, columns])
    reached = Counter()
    for a, b, ((has_a, at_a), (has_b, at_b)) in tree.cells_of_pairs():
        p, q = np.where(has_a, tree.cells[at_a], 0), np.where(has_b, tree.cells[at_b], 0)
        reached.update(zip(a.tolist(), b.tolist(), p.tolist(), q.tolist()))
    wanted = Counter(
        (a, b, int(p), int(q)) for a in range(shape[0]) for b in range(a + 1, shape[0]) for p, q in zip(matrix[a], matrix[b]) if p or q
    )
    assert reached == wanted
