"""Find license notices in texts by an index of rare words with their positions.

Each notice is known by its words. The rarer a word is in all texts, the fewer places it leaves to look at, so a
text is only searched at the places of its rarest license words. Where two of them are as far apart as in the notice, the notice
may start; there its key phrase must stand word for word, and most other words must agree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INDEXED_WORDS = 4  # of each notice; a text is searched by the two rarest of them that it holds
#: Runs of ASCII letters and digits and of all characters beyond ASCII, in lower-case text.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A license notice. ``text`` is lower-case words with single spaces, and ``key`` a part of it that must stand word for word.

    Of all words, weighted by rarity, a share of ``least`` must agree.
    """

    label: str
    text: str
    key: str
    least: float = 0.8


def phrase(label: str, text: str) -> Notice:
    """A notice of which every word counts."""
    return Notice(label, text, text, 0.0)


#: Opening words of common licenses, and how texts refer to them.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license version 2"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    phrase("gpl", "gnu general public license"),
    phrase("lgpl", "gnu lesser general public license"),
    phrase("agpl", "gnu affero general public license"),
    phrase("mpl", "mozilla public license"),
    phrase("cc-by", "creative commons attribution"),
    phrase("cc-by-sa", "cc by sa"),
)


def _lowered(text: Column) -> Column:
    """``text`` with A-Z in lower case; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(_lowered(text), F.lit(WORD), F.lit(0))


def word_weights(docs: DataFrame, notices: Sequence[Notice]) -> dict[str, float]:
    """How rare each word of the notices is: the logarithm of all texts to those that hold it."""
    vocabulary = sorted({w for n in notices for w in n.text.split()})
    held = docs.select(F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, vocabulary))).alias("held"))
    counts = held.select(F.explode(F.array_append("held", F.lit(""))).alias("word")).groupBy("word").count()  # a row for each word of the notices
    found = {row["word"]: row["count"] for row in counts.collect()}
    return {w: math.log((found.get("", 0) + 1) / (found.get(w, 0) + 1)) + 1e-3 for w in vocabulary}


def _starts(number: int, notice: Notice, weights: dict[str, float]) -> Column:
    """Where a notice stands, as structs of its number, label, start and share of words; from columns ``words`` and ``hits``."""
    words = notice.text.split()
    indexed = sorted(set(words), key=lambda w: (-weights[w], w))[:INDEXED_WORDS]
    postings = F.array(*[F.struct(F.lit(w).alias("word"), F.lit(words.index(w)).alias("place")) for w in indexed])
    rarest = F.slice(F.filter(postings, lambda p: F.exists("hits", lambda h: h["word"] == p["word"])), 1, 2)
    shifted = lambda posting: F.transform(F.filter("hits", lambda h: h["word"] == posting["word"]), lambda h: h["place"] - posting["place"])
    starts = F.transform(F.array(rarest), lambda own: F.array_intersect(shifted(F.get(own, 0)), shifted(F.get(own, 1))))[0]

    at = lambda start, i: F.when(start + i >= 0, F.get("words", start + i))
    first = f" {notice.text} ".index(f" {notice.key} ")
    first = len(notice.text[:first].split())
    keyed = lambda start: reduce(and_, [F.coalesce(at(start, first + i) == w, F.lit(False)) for i, w in enumerate(notice.key.split())])
    total = sum(weights[w] for w in words)
    if notice.text == notice.key:
        share = lambda start: F.lit(1.0)
    else:
        share = lambda start: sum((F.when(at(start, i) == w, weights[w] / total).otherwise(0.0) for i, w in enumerate(words)), F.lit(0.0))
    found = F.transform(F.filter(starts, keyed), lambda s: F.struct(F.lit(number).alias("notice"), F.lit(notice.label).alias("label"), s.cast("long").alias("start"), F.least(share(s), F.lit(1.0)).alias("share")))
    # a text of which fewer than two indexed words are known has no place to look at
    return F.when(F.size(rarest) == 2, F.filter(found, lambda f: f["share"] >= notice.least))


def find_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Find every place of every notice in whole texts.

    Args:
        docs: ``doc_id`` and ``text``; further columns are ignored. A null text is empty. Each row is searched on its own, repeated ones too.
        notices: Each of two different words at least.

    Returns:
        ``doc_id``, ``n_words``, and ``found``: structs of the ``notice``'s number in ``notices``, its ``label``, the ``start`` in
        words from 0 and the ``share`` of its words that agree, weighted by rarity.
    """
    weights = word_weights(docs, notices)
    indexed = sorted({w for n in notices for w in sorted(set(n.text.split()), key=lambda w: (-weights[w], w))[:INDEXED_WORDS]})
    split = docs.select("doc_id", _words(F.col("text")).alias("words"))
    places = F.transform("words", lambda word, place: F.when(word.isin(indexed), F.struct(word.alias("word"), place.alias("place"))))
    hits = split.withColumn("hits", F.array_compact(places))
    found = F.flatten(F.array_compact(F.array(*[_starts(i, n, weights) for i, n in enumerate(notices)])))
    none = F.array().cast("array<struct<notice: int, label: string, start: bigint, share: double>>")
    return hits.select("doc_id", F.size("words").cast("long").alias("n_words"), F.when(F.size("hits") > 1, found).otherwise(none).alias("found"))
