"""License scan: license phrases and passages found by diagonal voting, in DataFrame operations only.

Every window of three words of a text is hashed and joined to the positions
at which the license templates have the same three words.  Matches of one
copy of a template lie on one diagonal (text position less template
position), so the votes per diagonal show where a template stands.  Added or
missing words shift the diagonal a little: neighbouring diagonals are merged,
and the span they cover is held against the template.

The windows never leave the scan: the templates are a fixed small table that
is broadcast, and only matches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WINDOW = 3

#: Phrases whose every word must stand in place: label and words.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

#: Longer passages, which may be edited: label and words.
PASSAGES = (
    ("all-rights-reserved", "all rights reserved"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("gpl", "gnu general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl-3", "gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)

#: Share of a passage's windows that its span must hold.
MIN_SHARE = 0.8

#: Diagonals at most this far apart belong to one copy.
DRIFT = 4

#: Hash under which every text has one row, so that texts without a match keep theirs.
_TEXT_ROW = 0


def words_of(text: str) -> Column:
    """Words of a text column: ASCII letters, in lower case, digits and everything beyond ASCII."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), F.lit(1))


def _window_hashes(words: str) -> Column:
    """A hash for each word and the two after it; the last two windows are short and match no template."""
    following = [lambda i, n=n: F.get(words, i + n) for n in range(1, WINDOW)]
    return F.transform(words, lambda word, i: F.xxhash64(word, *[get(i) for get in following]))


def templates(spark: SparkSession) -> DataFrame:
    """Windows of all templates: template, label, exact, windows (how many it has), hash, place and the words."""
    rows = [
        F.struct(F.lit(n).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"),
                 F.split(F.lit(words), " ").alias("words"))
        for n, (label, words, exact) in enumerate([(*p, True) for p in PHRASES] + [(*p, False) for p in PASSAGES])
    ]
    named = spark.range(1).select(F.inline(F.array(*rows)))
    return (
        named.withColumn("windows", F.size("words") - (WINDOW - 1))
        .select("template", "label", "exact", "windows", "words", F.posexplode(_window_hashes("words")).alias("place", "hash"))
        .where("place < windows")
        .withColumn("words", F.slice("words", F.col("place") + 1, WINDOW))
    )


def _votes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per text, with template null, and one per window that a template shares."""
    known = templates(spark).select(*[F.col(c).alias(f"t_{c}") for c in ("template", "label", "exact", "windows", "place", "words")], "hash")
    text_row = spark.range(1).select(*[F.lit(None).cast(known.schema[c].dataType).alias(c) for c in known.columns[:-1]],
                                     F.lit(_TEXT_ROW).cast("long").alias("hash"))
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), words_of("text").alias("words"))
    hashes = F.concat(F.array(F.lit(_TEXT_ROW).cast("long")), _window_hashes("words"))
    windows = texts.select("doc_id", "text_key", "words", F.posexplode(hashes).alias("at", "hash"))
    found = windows.join(F.broadcast(known.unionByName(text_row)), "hash")
    same = F.slice("words", F.greatest("at", F.lit(1)), WINDOW) == F.col("t_words")
    return found.where(F.when(F.col("at") == 0, F.col("t_template").isNull()).otherwise(same)).select(
        "doc_id", "text_key", F.size("words").cast("long").alias("n_words"),
        F.col("t_template").alias("template"), F.col("t_label").alias("label"), F.col("t_exact").alias("exact"),
        F.col("t_windows").alias("windows"), (F.col("at") - 1).alias("at"), (F.col("at") - 1 - F.col("t_place")).alias("diagonal"),
    )


def license_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every place of a license template.

    Returns doc_id, text_key, n_words, template, label, exact, first_word,
    last_word (from 0) and share (of the template's windows that the place
    holds).  A text without any place has one row with template null.
    """
    text = ["doc_id", "text_key"]
    lines = (
        _votes(spark, docs)
        .repartition(*text)
        .groupBy(*text, "template", "diagonal")
        .agg(
            *[F.first(c).alias(c) for c in ("n_words", "label", "exact", "windows")],
            F.size(F.collect_set("at")).alias("votes"),  # a repeated row votes once
            F.min("at").alias("first_word"),
            (F.max("at") + WINDOW - 1).alias("last_word"),
        )
    )
    # A phrase is whole on one diagonal or not there; the diagonals of a passage merge where they meet,
    # unless the later one goes back in the template: there the next copy begins.
    first_place = F.col("first_word") - F.col("diagonal")
    before = Window.partitionBy(*text, "template").orderBy("first_word", "diagonal")
    apart = (
        F.col("exact")
        | F.lag("diagonal").over(before).isNull()
        | (first_place <= F.lag(first_place).over(before))
        | (F.abs(F.col("diagonal") - F.lag("diagonal").over(before)) > DRIFT)
        | (F.col("first_word") - F.lag("last_word").over(before) > F.col("windows"))
    )
    copies = (
        lines.withColumn("apart", apart.cast("int"))
        .withColumn("copy", F.sum("apart").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*text, "template", "copy")
        .agg(
            *[F.first(c).alias(c) for c in ("n_words", "label", "exact", "windows")],
            F.sum("votes").alias("votes"), F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"),
        )
        .withColumn("share", F.least(F.lit(1.0), F.col("votes") / F.col("windows")))
    )
    length = F.col("last_word") - F.col("first_word") + 1
    fits = (F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(MIN_SHARE)) & (
        length * MIN_SHARE <= F.col("windows") + WINDOW - 1
    )
    return copies.where(F.col("template").isNull() | fits).drop("copy", "votes", "windows")


def license_labels(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Licenses named by every text.

    Returns doc_id, n_words, n_base (places of the exact phrases), first_word
    and last_word (the smallest and largest first word of those places, null
    without any), base_labels and labels (of the phrases, and of everything
    found; distinct, sorted, comma-joined) and score (0 to 1, the largest
    share of a template that was found).  A null or empty text has no words.
    Rows that repeat another's doc_id and text count as the same document;
    other columns are ignored.
    """
    exact = F.col("exact")

    def joined(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    return (
        license_spans(spark, docs)
        .groupBy("doc_id", "text_key")
        .agg(
            F.max("n_words").alias("n_words"),
            F.count_if(exact).alias("n_base"),
            F.min(F.when(exact, F.col("first_word"))).cast("long").alias("first_word"),
            F.max(F.when(exact, F.col("first_word"))).cast("long").alias("last_word"),
            joined(F.when(exact, F.col("label"))).alias("base_labels"),
            joined(F.col("label")).alias("labels"),
            F.coalesce(F.max(F.when(F.col("template").isNotNull(), F.col("share"))), F.lit(0.0)).alias("score"),
        )
        .drop("text_key")
    )
