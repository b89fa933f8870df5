"""Removing long word sequences that stand anywhere else, by recompression.

Texts are compressed in rounds: runs of one symbol get a new name, then
neighbouring pairs do.  A name is a hash of its parts, so it is the same in
every task, and equal passages get equal symbols but for their ends.  Symbols
whose making depended only on words nearby serve as anchors: windows are
compared only where an anchor, with the words that follow it, occurs again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.repeats import (
    BUCKET_BYTES, DEALT, FOUND, choose_anchors, covered, deal_all, map_with_found, marked, repeated, with_finds,
)
from cellpulse.llm.words import RangeHash, Words, mix, slices, split_words, text_buffers

WINDOW = 35
GRAM = 17  # words of an anchor, from its symbol's start on
REACH = 6  # words to the left that an anchor's symbol may depend on
ROUNDS = 2
SHARD_BYTES = 32 << 20  # text per shard, about


def _grouped(symbol, left, right, begins) -> tuple:
    """Join the symbols from each ``begins`` on; ``left`` and ``right`` bound what they depend on."""
    at = np.flatnonzero(begins)
    return at, np.minimum.reduceat(left, at), np.maximum.reduceat(right, at)


def symbol_starts(word: np.ndarray, text: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Words at which a symbol of the last round begins for reasons close by.

    True where the symbol depends on at most ``REACH`` words before its first word
    and fewer than ``GRAM`` from it on; what lies beyond a text's ends never counts.
    """
    n = len(word)
    if n == 0:
        return np.zeros(0, bool)
    symbol, start = word, np.arange(n)
    left = right = start
    for level in range(rounds):
        for pairs in (False, True):
            m = len(symbol)
            joint = text[start[1:]] == text[start[:-1]]  # neighbours within one text
            before = np.append(-n, np.where(joint, left[:-1], -n))
            after = np.append(np.where(joint, right[1:], 2 * n), 2 * n)
            if pairs:
                second = (mix(symbol + np.uint64(level)) & np.uint64(1)).astype(bool)
                glued = np.append(False, ~second[:-1] & second[1:] & joint)
                alone = ~glued & ~np.append(glued[1:], False)
                left = np.where(alone & second, np.minimum(left, before), left)
                right = np.where(alone & ~second, np.maximum(right, after), right)
            else:
                glued = np.append(False, (symbol[1:] == symbol[:-1]) & joint)
                left, right = np.minimum(left, before), np.maximum(right, after)
            at, left, right = _grouped(symbol, left, right, ~glued)
            count = np.diff(np.append(at, m)).astype(np.uint64)
            last = symbol[np.append(at[1:], m) - 1]
            named = mix(symbol[at] * np.uint64(3) + mix(last + count))
            symbol, start = np.where(count > 1, named, symbol[at]), start[at]
    near = (left >= start - REACH) & (right < start + GRAM)
    out = np.zeros(n, bool)
    out[start[near]] = True
    return out


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, anchor position and anchor key of every window."""
    n = len(words.hash)
    if n < WINDOW:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    at = np.arange(n - GRAM + 1)
    gram = RangeHash(words.hash).of(at, at + GRAM)
    later = ~symbol_starts(words.hash, words.text)[: len(gram)]
    anchor = choose_anchors(gram, later, REACH, WINDOW - GRAM - REACH + 1)
    start = np.arange(len(anchor))
    inside = words.text[start] == words.text[start + WINDOW - 1]
    return start[inside], anchor[inside], gram[anchor[inside]]


def _anchors(shards: int):
    def entries(batches):
        for batch in slices(batches):
            words = split_words(*text_buffers(batch.column("text")))
            _, anchor, key = _windows(words)
            new = np.append(True, anchor[1:] != anchor[:-1]) if len(anchor) else np.zeros(0, bool)
            yield batch.column("doc_id").to_numpy()[words.text[anchor[new]]], key[new], None

    return lambda batches: deal_all(entries(batches), shards)


def _suspects(shards: int):
    def entries(batches):
        for batch in slices(with_finds(batches)):
            words = split_words(*text_buffers(batch.column("text")))
            start, _, key = _windows(words)
            row = words.text[start]
            hit = marked(batch, row, key)
            start, row = start[hit], row[hit]
            window = RangeHash(words.hash).of(start, start + WINDOW)
            yield batch.column("doc_id").to_numpy()[row], window, start - words.first[row]

    return lambda batches: deal_all(entries(batches), shards)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("found").to_pylist()):
            words = (text or b"").split()
            gone = covered(len(words), spans) if spans else None
            left = words if gone is None else list(compress(words, ~gone))
            rows.append((len(words), len(words) - len(left), b" ".join(left)))
        size, removed, left = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_phrases(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: texts without repeated passages.

    A word goes if a run of ``WINDOW`` words around it also starts anywhere else, in
    the same document or another; all places lose it.  ``kept`` has the other
    words, joined by one space.  Words are compared as they stand, between white
    space, by 64-bit hashes.  A NULL text has no words.  doc_id must be unique.
    Other columns are ignored; an empty table gives no rows.
    """
    texts = documents.select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size // SHARD_BYTES + 1)
    buckets = int(size // BUCKET_BYTES + 1)
    anchors = texts.mapInArrow(_anchors(shards), DEALT).groupBy("shard").applyInArrow(repeated(shards, buckets), FOUND)
    suspects = map_with_found(texts, anchors, buckets, _suspects(shards), DEALT)
    spans = suspects.groupBy("shard").applyInArrow(repeated(shards, buckets, WINDOW), FOUND)
    return map_with_found(texts, spans, buckets, _kept, "doc_id long, n_words long, n_removed long, kept string")


def phrase_digests(documents: DataFrame) -> DataFrame:
    """The result of ``remove_repeated_phrases`` with ``kept`` as its SHA-256."""
    return remove_repeated_phrases(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
