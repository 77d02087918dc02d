"""License notices in texts by an exact set-similarity join.

A text block matches a notice if it holds at least a given share of the notice's words, and the names
in it by which similar notices differ. Blocks
are overlapping windows of words. All words of the notices have one order, from the rarest in the
corpus to the most frequent. A block that holds enough of a notice must share one of the notice's first few
words, and these are so rare that most texts are out after one look. The blocks of the others are joined with the
notices on those words. How many words each side has left from a shared one on bounds what they can
share, which rules out most pairs before the sets are compared.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases whose words, standing one after the other, name a license.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Sentences that licenses and license notices are known by. Short ones stand for short notices.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "released under the terms of the mit license"),
    ("apache-2", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("apache-2", "distributed under the license is distributed on an as is basis without warranties or conditions of any kind"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("lgpl", "under the terms of the gnu library general public license as published by the free software foundation"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution share alike 4 0 international license"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution non commercial 4 0 international license"),
    ("cc0", "the person who associated a work with this deed has dedicated the work to the public domain by waiving all rights"),
    ("all-rights-reserved", "no part of this publication may be reproduced distributed or transmitted in any form without the prior written permission of the publisher"),
)
# Names that tell a license from others with nearly the same notice. A block must hold those that the notice holds.
NAMES = ("mit", "apache", "gnu", "gnu lesser", "gnu library", "mozilla", "sharealike", "share alike", "noncommercial", "non commercial")
CONTAINMENT = 0.8
# Every passage of up to this many words lies within one block of twice as many.
BLOCK_STEP = 32
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    """A notice's label, its distinct words in the common order, how many of them a block must hold, and the names it must hold."""

    label: str
    words: list[str]
    least: int
    names: list[str]

    def prefix(self) -> list[str]:
        """The first words, one of which every matching block holds."""
        return self.words[: len(self.words) - self.least + 1]


def lower_case(text: str) -> Column:
    """A text in lower case; empty if it is null."""
    return F.lower(F.coalesce(text, F.lit("")))


def spaced_words(text: str) -> Column:
    """The lower-case words of a text, each between two blanks of its own; empty if there is none."""
    spaced = F.btrim(F.regexp_replace(lower_case(text), NO_WORD, "  "))
    # Unlike a CASE on ``spaced``, this cleans every text only once.
    return F.coalesce(F.concat(F.lit(" "), F.nullif(spaced, F.lit("")), F.lit(" ")), F.lit(""))


def listed_words(text: str) -> Column:
    """The lower-case words of a text in their order; the first and the last may be empty."""
    return F.split(lower_case(text), NO_WORD)


def count_words(spaced: Column) -> Column:
    """How many words a text of ``spaced_words`` has, from its blanks."""
    return ((F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))) / 2).cast("long")


def words_in_order(texts: DataFrame, notices: tuple[tuple[str, str], ...]) -> list[str]:
    """The notices' words from the rarest to the most frequent in the whole corpus.

    Only these words are counted, so at most as many rows as there are of them reach the driver.
    """
    own = sorted({word for _, text in notices for word in text.split()})
    words = texts.select(F.explode(listed_words("text")).alias("word")).where(F.col("word").isin(own))
    frequency = {row["word"]: row["n"] for row in words.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return sorted(own, key=lambda word: (frequency.get(word, 0), word))


def matching_blocks(texts: DataFrame, notices: tuple[tuple[str, str], ...], containment: float) -> DataFrame:
    """Every notice that a block holds enough of: ``key``, ``digest``, ``first_word``, ``label`` and ``containment``."""
    order = words_in_order(texts, notices)
    ordered = []
    for label, text in notices:
        distinct = sorted(set(text.split()), key=order.index)
        names = [name for name in NAMES if f" {name} " in f" {text} "]
        ordered.append(Notice(label, distinct, math.ceil(containment * len(distinct) - 1e-9), names))
    literal = lambda words: F.array(*map(F.lit, words))

    first_words = literal(sorted({word for notice in ordered for word in notice.prefix()}))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - BLOCK_STEP - 1, F.lit(0)), F.lit(BLOCK_STEP))
    listed = texts.select("key", "digest", F.array_remove(listed_words("text"), "").alias("words"))
    passages = listed.select("key", "digest", "words", F.explode(F.when(F.arrays_overlap("words", first_words), starts)).alias("first_word")).select(
        "key", "digest", "first_word", F.slice("words", F.col("first_word") + 1, 2 * BLOCK_STEP).alias("passage")
    )
    # An intersection keeps the order of its first array, so a block's words come out in the common order.
    blocks = passages.select(
        "key", "digest", "first_word",
        F.array_intersect(literal(order), "passage").alias("block"),
        F.concat(F.lit(" "), F.array_join("passage", " "), F.lit(" ")).alias("passage"),
    ).select("key", "digest", "first_word", "block", F.array(*(F.when(F.contains("passage", F.lit(f" {name} ")), name) for name in NAMES)).alias("held_names"))
    prefixes = texts.sparkSession.createDataFrame(
        [(n.label, n.words, n.least, n.names, word, place) for n in ordered for place, word in enumerate(n.prefix())],
        "label string, notice array<string>, least int, names array<string>, word string, place int",
    )
    shared = blocks.select("*", F.posexplode("block").alias("block_place", "word"))
    left = F.least(F.size("notice") - F.col("place"), F.size("block") - F.col("block_place"))
    held = F.size(F.array_intersect("notice", "block"))
    # Notices are given as a list, so their prefixes are a few dozen rows.
    return (
        shared.join(F.broadcast(prefixes), "word")
        .where(left >= F.col("least"))
        .where(held >= F.col("least"))
        .where(F.size(F.array_except("names", "held_names")) == 0)
        .select("key", "digest", "first_word", "label", (held / F.size("notice")).alias("containment"))
        .distinct()
    )


def scan_licenses(
    docs: DataFrame,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    containment: float = CONTAINMENT,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find license phrases and notices in every whole text, one row for each document.

    Columns: ``key``; ``n_words``; ``n_base``, how many places hold one of ``PHRASES``; ``first_word`` and
    ``last_word``, the smallest and the largest of their starts in words from 0, or null; ``base_labels``, theirs;
    ``labels``, with those of matching notices; ``score``, 1 for a phrase, else the largest share of a notice found, else 0.
    Labels are distinct, sorted and joined by commas.

    Null and empty texts have no words and no labels. Repeated rows get equal results, whatever their keys. Other
    columns are left out, so their names cannot clash.
    """
    texts = docs.select(docs[key].alias("key"), F.col(text).cast("string").alias("text")).withColumn("digest", F.xxhash64("text"))
    found = matching_blocks(texts, notices, containment).groupBy("key", "digest").agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("containment")
    )
    spaced, counts, first, last, labels = F.col("spaced"), [], [], [], []
    for phrase, label in PHRASES.items():
        wanted = "".join(f" {word} " for word in phrase.split())
        there = F.contains(spaced, F.lit(wanted))
        without = F.length(F.replace(spaced, F.lit(wanted), F.lit("")))
        counts.append(F.when(there, (F.length(spaced) - without) / len(wanted)).otherwise(0))
        first.append(F.when(there, count_words(F.substring_index(spaced, wanted, 1))))
        after = count_words(F.substring_index(spaced, wanted, -1))
        last.append(F.when(there, count_words(spaced) - after - len(phrase.split())))
        labels.append(F.when(there, F.lit(label)))
    base = texts.withColumn("spaced", spaced_words("text")).select(
        "key", "digest", count_words(spaced).alias("n_words"), sum(counts, F.lit(0)).cast("long").alias("n_base"),
        F.least(*first).alias("first_word"), F.greatest(*last).alias("last_word"), F.array(*labels).alias("base"),
    )
    joined = base.alias("b").join(found.alias("f"), F.col("b.key").eqNullSafe(F.col("f.key")) & (F.col("b.digest") == F.col("f.digest")), "left")
    in_order = lambda names: F.array_join(F.array_sort(F.array_distinct(F.array_compact(names))), ",")
    return joined.select(
        F.col("b.key").alias(key), "n_words", "n_base", "first_word", "last_word",
        in_order(F.col("base")).alias("base_labels"),
        in_order(F.concat("base", F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
