"""License notices in texts, by an exact set-similarity join with known notices.

A text is cut into overlapping blocks of words.  A block matches a notice when it
holds at least a given share of the notice's distinct words.  All pairs that match
are found without comparing every block with every notice: the words of both are
put in one global order, rarest first, so a matching pair must share one of the
notice's few rarest words (prefix filter), the block must have enough words
(length filter), and enough words must follow in both (positional filter).
Short phrases match in the same way and must then also stand word for word.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that name a license: label and words.
PHRASES = (
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("gpl", "gnu general public license"),
    ("mit", "mit license"),
)
# Openings of the usual license notices: label and text.
NOTICES = (
    ("apache", "licensed under the apache license version 2.0 you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4.0 international license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4.0 international license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2.0"),
)
SHARE = 0.8  # of a notice's distinct words that a block must hold
STEP = 64  # words from one block to the next

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters (in lower case), digits and non-ASCII characters.

    The Kelvin sign is the only other character whose lower case is ASCII; it stays.
    """
    kelvin = F.lit("\u212a")
    lower = F.when(F.contains(text, kelvin), F.lower(F.replace(text, kelvin, F.lit("\u0138")))).otherwise(F.lower(text))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), _BETWEEN), "")


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _templates(phrases, notices, share: float) -> list[tuple]:
    """``(label, exact, words, least shared words)`` of each phrase and notice."""
    rows = []
    for exact, texts in ((True, phrases), (False, notices)):
        for label, text in texts:
            words = [w for w in re.split(_BETWEEN, text.lower()) if w]
            distinct = len(set(words))
            rows.append((label, exact, words, distinct if exact else max(1, math.ceil(share * distinct - 1e-9))))
    return rows


def license_matches(documents: DataFrame, phrases=PHRASES, notices=NOTICES, share: float = SHARE) -> DataFrame:
    """``(doc_id, label, exact, word, share)``: each phrase and each block that matches a notice.

    ``word`` is the number of the first word of the phrase or block, counted
    from 0; ``share`` is the part of the notice's distinct words that stand there.
    """
    spark = documents.sparkSession
    templates = _templates(phrases, notices, share)
    known = sorted({w for _, _, words, _ in templates for w in words})
    cut = documents.select("doc_id", words_of(F.col("text")).alias("words"))

    # One row for each word of the templates comes back: in how many texts it stands.
    texts = dict(cut.select(F.explode(F.array_intersect("words", _strings(known))).alias("word"))
                 .groupBy("word").count().collect())
    order = sorted(known, key=lambda w: (texts.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order)}
    rows = []
    for number, (label, exact, words, least) in enumerate(templates):
        distinct = sorted(set(words), key=rank.get)
        rows += [(word, at, number, label, exact, words, distinct, least)
                 for at, word in enumerate(distinct[: len(distinct) - least + 1])]
    prefixes = spark.createDataFrame(
        rows, "word string, at int, template int, label string, exact boolean, phrase array<string>, "
              "distinct array<string>, least int")

    least = min(t[3] for t in templates)
    span = STEP + max(len(t[2]) for t in templates) - 1  # what starts within a step also ends in its block
    blocks = (
        cut.where(F.size("words") > 0)
        .select("doc_id", "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1, F.lit(STEP))).alias("block"))
        .select("doc_id", "block", F.slice("words", F.col("block") + 1, span).alias("words"))
        .select("*", F.array_intersect(_strings(order), "words").alias("tokens"))
        .where(F.size("tokens") >= least)
    )
    # Tokens are in global order; the last ``least - 1`` of them can't be the first that a pair shares.
    starts = blocks.select("*", F.posexplode(F.slice("tokens", F.lit(1), F.size("tokens") - (least - 1))).alias("place", "word"))
    behind = F.least(F.size("distinct") - F.col("at"), F.size("tokens") - F.col("place"))
    shared = F.array_intersect("distinct", "tokens")
    pairs = (
        starts.join(F.broadcast(prefixes), "word")
        .where((F.size("tokens") >= F.col("least")) & (behind >= F.col("least")))
        .where((F.size(shared) >= F.col("least")) & (F.get(shared, F.lit(0)) == F.col("word")))  # each pair once
    )
    offsets = F.sequence(F.lit(0), F.lit(STEP - 1))
    places = F.when(F.col("exact"), F.filter(
        offsets, lambda i: F.slice("words", i + 1, F.size("phrase")) == F.col("phrase")
    )).otherwise(F.array(F.lit(0)))
    return pairs.select(
        "doc_id", "label", "exact", "block", (F.size(shared) / F.size("distinct")).alias("share"), F.explode(places).alias("place")
    ).select("doc_id", "label", "exact", (F.col("block") + F.col("place")).cast("long").alias("word"), "share")


def scan_licenses(documents: DataFrame, phrases=PHRASES, notices=NOTICES, share: float = SHARE) -> DataFrame:
    """``(doc_id, n_words, matches)`` of each document; ``matches`` as in ``license_matches``, by word.

    Whole texts are scanned, however long.  A NULL or empty text has no words and no
    matches.  Repeated rows give equal rows, as ``doc_id`` stands for one text;
    other columns are ignored.  An empty table gives no rows.
    """
    found = license_matches(documents, phrases, notices, share)
    match = F.struct("word", "label", "exact", "share")
    found = found.groupBy(F.col("doc_id").alias("found_id")).agg(F.sort_array(F.collect_set(match)).alias("matches"))
    counted = documents.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id", "n_words", F.coalesce("matches", F.array().cast(found.schema["matches"].dataType)).alias("matches")
    )
