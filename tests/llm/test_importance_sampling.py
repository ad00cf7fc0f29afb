"""Importance resampling against a version that looks at one word at a time."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from ordermart.llm import importance_sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def slow_features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words + [" ".join(pair) for pair in zip(words, words[1:])]


def bucket(feature, buckets):
    return zlib.crc32(feature.encode()) % buckets


def slow_version(rows, target, buckets, percent, min_words, seed):
    corpus = Counter(bucket(f, buckets) for _, text in rows for f in slow_features(text))
    wanted = Counter(bucket(f, buckets) for text in target for f in slow_features(text))
    gain = [
        math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + buckets) / ((corpus[b] + 1) * (wanted.total() + buckets))))
        for b in range(buckets)
    ]
    out = []
    for doc_id, text in rows:
        found = slow_features(text)
        weight = sum(gain[bucket(f, buckets)] for f in found) // len(found) if found else 0
        drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))])
    able = sorted((r for r in out if r[1] >= 2 * min_words - 1), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1]))
    ranks = {id(r): i for i, r in enumerate(able[: percent * len(able) // 100], 1)}
    return [(*r, ranks.get(id(r))) for r in out]


def test_weights_and_ranks_equal_the_slow_version(spark):
    draw = random.Random(1)
    vocabulary = [f"w{i}" for i in range(40)] + ["Über", "ÜBER", "x-y", "a_b", "İstanbul", "日本", "9", "🙂"]
    rows = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(0, 30)))) for i in range(400)]
    rows += [(None, None), (None, rows[3][1] * 4), (5, ""), (6, "\n\x00"), rows[7], rows[7], (2**60 + 1, "long " * 400_000), (9, "word")]
    target = ["w1 w2 w3 über", None, "", "W1 w2!"]
    docs = spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id long, text string, score double").repartition(5)
    benchmark = spark.createDataFrame([(t, 0) for t in target], "text string, rank int")
    got = importance_sampling.resample(spark, docs, benchmark, buckets=50, percent=25, min_words=4, seed=7)
    found = [tuple(r) for r in got.select("doc_id", "n_features", "weight", "score", "rank").collect()]
    assert sorted(found, key=repr) == sorted(slow_version(rows, target, 50, 25, 4, 7), key=repr)


def test_no_documents_and_no_target(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert importance_sampling.resample(spark, docs.limit(0), docs).collect() == []
    assert importance_sampling.resample(spark, docs, docs.limit(0)).count() == 1


def test_documents_like_the_target_are_drawn(spark):
    draw = random.Random(2)
    news, code = [f"n{i}" for i in range(50)], [f"c{i}" for i in range(50)]
    rows = [(i, " ".join(draw.choices(code if i % 10 == 0 else news, k=60))) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(" ".join(draw.choices(code, k=500)),)], "text string")
    drawn = importance_sampling.resample(spark, docs, target, percent=10).where("rank is not null").collect()
    # One document in ten is like the target, with a weight higher by 3.08: about 22 times the chance of the others.
    # Drawing 100 without replacement then takes 100 * (1 - exp(-22 x)) + 900 * (1 - exp(-x)) = 100 of them: 62 alike.
    assert len(drawn) == 100 and 52 < sum(r["doc_id"] % 10 == 0 for r in drawn) < 72
