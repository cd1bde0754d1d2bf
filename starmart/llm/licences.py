"""Find licence notices: named phrases, and passages that hold most of a template's words.

Passages are overlapping windows of words a little longer than a notice, so line breaks do not
matter and words scattered over a text do not add up.  Passages and templates are sets of words, rarest first.
A passage matches a template if it holds at least `CONTAINMENT` of the template's words.  Such
a passage must hold one of the template's rarest words (a template of n words that needs k of them: one of
the n - k + 1 rarest), and enough words must follow the first shared one in both; only passages that
pass these filters are compared.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import freeze

CONTAINMENT = 0.8

#: Phrases that name a licence by themselves.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: (label, notice) as it is usually worded.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("zlib", "This software is provided as-is, without any express or implied warranty. In no event will the authors be"),
)

_GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"  # what stands between words


def _words(text: str) -> list[str]:
    return re.findall(f"[^{_GAP}]+", text.lower())


def _phrase_pattern(phrase: str) -> str:
    return rf"(?i)(?<![^{_GAP}])" + f"[{_GAP}]+".join(phrase.split()) + rf"(?![^{_GAP}])"


def _split(text: Column) -> Column:
    """The words of a text between two empty strings."""
    return F.split(F.concat(F.lit(" "), text, F.lit(" ")), f"[{_GAP}]+", -1)


def _count_words(text: Column) -> Column:
    return (F.size(_split(text)) - 2).cast("long")


def _phrases(text: Column, n_words: Column) -> tuple[Column, Column, Column, Column]:
    """Number of places, first and last start (in words), and labels of the phrases."""
    places, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        pattern = _phrase_pattern(phrase)
        found = text.rlike(pattern)
        places.append(F.when(found, F.regexp_count(text, F.lit(pattern))).otherwise(0).cast("long"))
        firsts.append(F.when(found, _count_words(F.split(text, pattern, 2)[0])))
        after = F.element_at(F.split(text, pattern, -1), -1)
        lasts.append(F.when(found, n_words - _count_words(after) - len(phrase.split())))
        labels.append(F.when(found, F.lit(label)))
    return (
        sum(places[1:], places[0]), F.least(*firsts), F.greatest(*lasts), F.array_compact(F.array(*labels)))


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def _vocabulary(templates) -> list[str]:
    return sorted({word for _, text in templates for word in _words(text)})


def _windows(words: Column, templates, containment: float) -> Column:
    """The template words of every window with enough of them for any template.

    Any run of words a quarter longer than the longest template lies in one window.
    """
    vocabulary = F.array(*[F.lit(w) for w in _vocabulary(templates)])
    step = math.ceil(1.25 * max(len(_words(text)) for _, text in templates))
    least = min(math.ceil(containment * len(set(_words(text)))) for _, text in templates)
    # Each window is two neighbouring parts of `step` words; a last part may stand alone.
    parts = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1)), F.lit(step)),
        lambda at: F.array_intersect(F.slice(words, at + 1, step), vocabulary))
    following = F.concat(F.slice(parts, 2, F.size(words)), F.array(F.array().cast("array<string>")))
    return F.filter(F.zip_with(parts, following, F.array_union), lambda known: F.size(known) >= least)


def template_matches(passages: DataFrame, templates=TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """(key, label, share) for every passage (key, known) that holds enough of a template's words.

    `known` are the distinct words of the passage that templates use.  Equal matches of one key are given once.
    """
    # One row per word of the templates tells their order, rarest first.
    uses = dict(passages.select(F.explode("known").alias("word")).groupBy("word").count().collect())
    order = sorted(_vocabulary(templates), key=lambda word: (uses.get(word, 0), word))
    rows = []
    for i, (label, text) in enumerate(templates):
        words = sorted(set(_words(text)), key=order.index)
        needed = math.ceil(containment * len(words))
        rows += [(i, label, words, needed, place, word) for place, word in enumerate(words[:len(words) - needed + 1])]
    prefixes = passages.sparkSession.createDataFrame(
        rows, "template int, label string, words array<string>, needed int, place int, word string")
    ordered = passages.select("key", F.array_intersect(F.array(*[F.lit(w) for w in order]), "known").alias("known"))
    # At most one row per word of a template, whatever the size of the data.
    candidates = ordered.select("key", "known", F.posexplode("known").alias("before", "word")).join(
        F.broadcast(prefixes), "word").filter(
        (F.size("known") >= F.col("needed"))  # shorter passages cannot hold enough words
        # Nor can those with too few words from the first shared one on.
        & (F.least(F.size("known") - F.col("before"), F.size("words") - F.col("place")) >= F.col("needed")))
    shared = F.size(F.array_intersect("known", "words"))
    return candidates.withColumn("shared", shared).filter("shared >= needed").groupBy("key", "label").agg(
        F.max(F.col("shared") / F.size("words")).alias("share"))


def find_licences(docs: DataFrame, templates=TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """Licence labels of every row of `docs` (doc_id, text).

    Returns doc_id, n_words, n_base (places of the phrases), first_word and last_word (their
    smallest and largest start, in words from 0), base_labels, labels (with those of
    matching passages; both sorted and joined by commas) and score (1 for a phrase,
    else the largest share of a template's words in one passage, 0 without a match).

    Words are in lower case (A-Z) and made of ASCII letters and digits and all other characters
    beyond ASCII.  NULL and empty texts have no words and no labels.  Equal
    rows get equal results.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64("doc_id", text).alias("key"), text.alias("text"))
    split = keyed.select("key", _split(F.lower("text")).alias("words"))
    scanned = freeze(split.select(
        "key", (F.size("words") - 2).cast("long").alias("n_words"),
        _windows(F.col("words"), templates, containment).alias("windows")), "licence-windows")
    found = template_matches(
        scanned.select("key", F.explode("windows").alias("known")), templates, containment).groupBy("key").agg(
        F.collect_set("label").alias("more"), F.max("share").alias("share"))

    # Few texts hold a phrase; a plain search for its rarest part finds them.
    lower = F.lower("text")
    hinted = keyed.filter(F.contains(lower, F.lit("license")) | lower.rlike(r"cc[^a-z0-9]"))
    hinted = freeze(hinted.dropDuplicates(["key"]).select("key", "text", _count_words(F.col("text")).alias("n_words")), "licence-texts")
    places, first, last, labels = _phrases(F.col("text"), F.col("n_words"))
    named = hinted.select(
        "key", places.alias("n_base"), first.alias("first_word"), last.alias("last_word"), labels.alias("base"))

    rows = keyed.groupBy("doc_id", "key").agg(F.count("*").alias("rows"))
    none = F.array().cast("array<string>")
    return (
        scanned.groupBy("key").agg(F.first("n_words").alias("n_words"))
        .join(rows, "key").join(named, "key", "left").join(found, "key", "left")
        .withColumn("base", F.coalesce("base", none))
        .select(
            "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
            "first_word", "last_word", _joined(F.col("base")).alias("base_labels"),
            _joined(F.concat("base", F.coalesce("more", none))).alias("labels"),
            F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
            F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))).alias("copy"))
        .drop("copy")
    )
