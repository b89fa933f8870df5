"""Removing byte passages that an earlier document holds, with suffix arrays.

The text around anchors that several documents share is dealt to shards, so
that equal passages meet.  Each shard sorts the suffixes of its strings by
external induced sorting; suffixes that begin alike then stand together, and
all but those of the smallest doc_id are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.repeats import (
    BUCKET_BYTES, DEALT, FOUND, by_bucket, choose_anchors, covered, deal_all, flat, lists, map_with_found, marked, merged_spans,
    ranges, repeated, with_finds,
)
from cellpulse.llm.suffix_order import equal_groups, sort_words, suffix_order
from cellpulse.llm.words import byte_hashes, mix, slices, text_buffers

WINDOW = 50
GRAM = 24  # bytes of an anchor
ANCHOR_SHARD_BYTES = 48 << 20  # text per shard of anchors, about
STRING_SHARD_BYTES = 3 << 20  # text per shard of suspect strings, about
STRING_BYTES = 8 << 20  # suspect strings a task gathers before it deals them out
STRINGS = "shard int, docs array<long>, places array<long>, sizes array<long>, bytes binary"


def _windows(offsets: np.ndarray, data: np.ndarray):
    """Row, start, anchor position and anchor key of every window, and the byte hashes."""
    hashes = byte_hashes(data)
    if len(data) < WINDOW:
        none = np.zeros(0, np.int64)
        return none, none, none, np.zeros(0, np.uint64), hashes
    at = np.arange(len(data) - GRAM + 1)
    gram = hashes.of(at, at + GRAM)
    anchor = choose_anchors(gram, None, 0, WINDOW - GRAM + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start = np.arange(len(anchor))
    start = start[row[start] == row[start + WINDOW - 1]]
    anchor = anchor[start]
    return row[start], start, anchor, gram[anchor], hashes


def _changes(*columns: np.ndarray) -> np.ndarray:
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _anchors(shards: int):
    def entries(batches):
        for batch in slices(batches):
            row, _, anchor, key, _ = _windows(*text_buffers(batch.column("text")))
            new = _changes(anchor)
            row, key = row[new], key[new]
            order = np.lexsort((key, row))
            row, key = row[order], key[order]
            new = _changes(row, key)  # once per document
            yield batch.column("doc_id").to_numpy()[row[new]], key[new], None

    return lambda batches: deal_all(entries(batches), shards)


def _deal_strings(held: list[tuple], shards: int) -> Iterator[pa.RecordBatch]:
    """Strings by shard; copies in larger doc_ids are known to go, so only their spans travel."""
    doc, place, size, key, whole = (np.concatenate([h[i] for h in held]) for i in range(5))
    data = np.concatenate([h[5] for h in held])
    begin = np.cumsum(size) - size
    order = np.lexsort((doc, whole))
    new = np.zeros(len(doc), bool)
    new[_changes(whole[order])] = True
    first = doc[order][np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))]
    copy = np.zeros(len(doc), bool)
    copy[order] = doc[order] > first
    shard = (mix(np.where(copy, doc.view(np.uint64), key)) % np.uint64(shards)).astype(np.int64) + copy * shards
    order = np.lexsort((whole, shard))
    edge = np.append(_changes(shard[order]), len(order))
    sent, press = [], zstandard.ZstdCompressor(level=3)
    for a, b in zip(edge[:-1], edge[1:]):
        rows = order[a:b]
        known = copy[rows[0]]
        sent.append(b"" if known else press.compress(data[ranges(begin[rows], size[rows])].tobytes()))
    yield pa.RecordBatch.from_arrays(
        [pa.array(shard[order[edge[:-1]]].astype(np.int32)), lists(doc[order], edge), lists(place[order], edge),
         lists(size[order], edge), pa.array(sent, pa.binary())],
        ["shard", "docs", "places", "sizes", "bytes"],
    )


def _suspects(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in slices(with_finds(batches)):
            offsets, data = text_buffers(batch.column("text"))
            row, start, anchor, key, hashes = _windows(offsets, data)
            at = _changes(anchor)
            hit = marked(batch, row[at], key[at])
            last = np.append(at[1:], len(anchor)) - 1
            at, last = at[hit], last[hit]
            begin, end = start[at], start[last] + WINDOW
            size = end - begin
            held.append((batch.column("doc_id").to_numpy()[row[at]], begin - offsets[row[at]], size, key[at], hashes.of(begin, end), data[ranges(begin, size)]))
            count += int(size.sum())
            if count >= STRING_BYTES:
                yield from _deal_strings(held, shards)
                held, count = [], 0
        if count:
            yield from _deal_strings(held, shards)

    return run


def _once(doc, place, size, raw) -> tuple[tuple, tuple, np.ndarray]:
    """Each string in its smallest doc_id only; whole copies in others go at once."""
    begin = np.cumsum(size) - size
    whole = byte_hashes(raw).of(begin, begin + size)
    order = np.lexsort((doc, whole))
    new = np.zeros(len(doc), bool)
    new[_changes(whole[order])] = True
    first = doc[order][np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))]
    copy = np.zeros(len(doc), bool)
    copy[order] = doc[order] > first
    own = ~copy
    copies = doc[copy], place[copy] << 32 | size[copy]
    return copies, (doc[own], place[own], size[own]), raw[np.repeat(own, size)]


def _later_copies(shards: int, buckets: int):
    def run(group: pa.Table) -> pa.Table:
        doc, place, size = (flat(group.column(c)) for c in ("docs", "places", "sizes"))
        if group.column("shard")[0].as_py() >= shards:
            return by_bucket(doc, place << 32 | size, buckets)
        raw = np.frombuffer(b"".join(map(zstandard.ZstdDecompressor().decompress, group.column("bytes").to_pylist())), np.uint8)
        copies, (doc, place, size), raw = _once(doc, place, size, raw)
        string = np.repeat(np.arange(len(size), dtype=np.int32), size + 1)
        begin = np.cumsum(size + 1) - size - 1
        text = np.zeros(len(string), np.uint16)
        inside = np.ones(len(string), bool)
        inside[begin + size] = False
        text[inside] = raw.astype(np.uint16) + np.uint16(1)
        del raw, inside
        words = sort_words(text)
        at = suffix_order(text, words)
        at = at[at + WINDOW <= (begin + size)[string[at]]]
        if not len(at):
            return by_bucket(*copies, buckets)
        first = equal_groups(text, words, at, WINDOW)
        owner = doc[string[at]]
        least = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(at))))
        later = at[owner > least]
        found = merged_spans(doc[string[later]], place[string[later]] + later - begin[string[later]], WINDOW)
        return by_bucket(*map(np.concatenate, zip(copies, found)), buckets)

    return run


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("found").to_pylist()):
            text = text or b""
            gone = covered(len(text), spans) if spans else np.zeros(0, bool)
            left = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(text), len(text) - len(left), runs, left))
        size, removed, runs, left = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in (size, removed, runs)], pa.array(left, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_later_copies(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: texts without copied passages.

    A byte goes if any ``WINDOW`` bytes around it also stand in a document with a
    smaller doc_id; the first document keeps them.  ``kept`` has the other bytes
    and need not be valid UTF-8.  A NULL text has no bytes.  doc_id must be
    unique.  Other columns are ignored; an empty table gives no rows.
    """
    texts = documents.select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // BUCKET_BYTES + 1)
    shards = int(size // ANCHOR_SHARD_BYTES + 1)
    anchors = texts.mapInArrow(_anchors(shards), DEALT).groupBy("shard").applyInArrow(repeated(shards, buckets), FOUND)
    shards = int(size // STRING_SHARD_BYTES + 1)
    strings = map_with_found(texts, anchors, buckets, _suspects(shards), STRINGS)
    spans = strings.groupBy("shard").applyInArrow(_later_copies(shards, buckets), FOUND)
    kept = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return map_with_found(texts, spans, buckets, _kept, kept)


def passage_digests(documents: DataFrame) -> DataFrame:
    """The result of ``remove_later_copies`` with ``kept`` as its SHA-256."""
    return remove_later_copies(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
