"""Finding text that stands in several places, without comparing all places.

Every window of ``k`` units (bytes or words) chooses one anchor inside it by its
content alone, so equal windows choose equal anchors.  Anchors are dealt to
shards by hash; only windows whose anchor occurs again are then compared.

A task sends at most two entries of one key to its shard: when it holds more,
the others are known to be repeated and go straight back to their documents.
A passage found in a third of all documents thus costs its shard two entries
a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.words import mix

ENTRIES = 2 << 20  # entries a task gathers before it deals them out
BUCKET_BYTES = 8 << 20  # text per bucket of documents, about
DEALT = "shard int, docs array<long>, keys array<long>, places array<long>"
FOUND = "bucket int, docs array<long>, found array<long>"


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def choose_anchors(gram: np.ndarray, later: np.ndarray | None, first: int, width: int) -> np.ndarray:
    """For each window, the position of its anchor.

    ``gram`` holds a hash for each position; a window at ``s`` takes the least
    one from ``s + first`` on, ``width`` positions long.  Positions marked in
    ``later`` are taken only if there is no other.
    """
    bits = np.uint64(len(gram).bit_length())
    value = gram >> np.uint64(1)
    if later is not None:
        value = value | later.astype(np.uint64) << np.uint64(63)
    value = value >> bits << bits | np.arange(len(gram), dtype=np.uint64)
    least = sliding_min(value[first:], width) if len(value) >= first + width else value[:0]
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """An Arrow list column; ``first`` has one more entry than lists."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))


def deal(doc: np.ndarray, key: np.ndarray, place: np.ndarray | None, shards: int) -> pa.RecordBatch:
    """Entries by shard; repeats beyond the second of a key go to return groups."""
    order = np.argsort(key, kind="stable")
    sorted_key = key[order]
    new = np.ones(len(key), bool)
    new[1:] = sorted_key[1:] != sorted_key[:-1]
    start = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    known = np.zeros(len(key), bool)
    known[order] = np.arange(len(key)) - start >= 2
    shard = (mix(np.where(known, doc.view(np.uint64), key)) % np.uint64(shards)).astype(np.int64) + known * shards
    order = np.lexsort((doc, shard))
    shard = shard[order]
    at = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(shard) else np.zeros(0, np.int64)
    first = np.append(at, len(shard))
    places = place[order] if place is not None else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(shard[at].astype(np.int32)), lists(doc[order], first), lists(key[order], first),
         lists(places, first if place is not None else np.zeros(len(first), np.int64))],
        ["shard", "docs", "keys", "places"],
    )


def deal_all(entries: Iterator[tuple], shards: int) -> Iterator[pa.RecordBatch]:
    """Deal ``(doc, key, place)`` arrays in portions of about ``ENTRIES``."""
    held: list[tuple] = []
    count = 0
    for entry in entries:
        held.append(entry)
        count += len(entry[0])
        if count >= ENTRIES:
            yield deal(*_joined(held), shards)
            held, count = [], 0
    if count:
        yield deal(*_joined(held), shards)


def _joined(held: list[tuple]) -> list:
    return [None if part[0] is None else np.concatenate(part) for part in zip(*held)]


def bucket_of(doc, buckets: int):
    """The bucket of a document id, for a NumPy array or a Spark column alike."""
    if isinstance(doc, np.ndarray):
        low, high = doc & 0xFFFFFFFF, doc >> 32 & 0xFFFFFFFF
        return (((low ^ high) * 1640531527 >> 20) % buckets).astype(np.int32)
    low, high = doc.bitwiseAND(0xFFFFFFFF), F.shiftright(doc, 32).bitwiseAND(0xFFFFFFFF)
    return (F.shiftright(low.bitwiseXOR(high) * F.lit(1640531527).cast("long"), 20) % buckets).cast("int")


def by_bucket(doc: np.ndarray, value: np.ndarray, buckets: int) -> pa.Table:
    """One row per bucket of documents, with pairs of a document and a value."""
    bucket = bucket_of(doc, buckets)
    order = np.lexsort((value, doc, bucket))
    bucket = bucket[order]
    at = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(doc) else np.zeros(0, np.int64)
    first = np.append(at, len(doc))
    return pa.table({"bucket": pa.array(bucket[at], pa.int32()), "docs": lists(doc[order], first), "found": lists(value[order], first)})


def flat(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks] or [np.zeros(0, np.int64)])


def repeated(shards: int, buckets: int, length: int | None = None) -> Callable[[pa.Table], pa.Table]:
    """For one shard, the repeated entries: their keys, or the spans at their places."""

    def run(group: pa.Table) -> pa.Table:
        doc, key = flat(group.column("docs")), flat(group.column("keys"))
        again = np.ones(len(key), bool)
        if group.column("shard")[0].as_py() < shards:
            order = np.argsort(key, kind="stable")
            same = key[order][1:] == key[order][:-1]
            again[order] = np.append(False, same) | np.append(same, False)
        if length is None:
            return by_bucket(doc[again], key[again], buckets)
        return by_bucket(*merged_spans(doc[again], flat(group.column("places"))[again], length), buckets)

    return run


def merged_spans(doc: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge windows of ``length`` units into spans: documents, and start << 32 | length."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + length)) if len(doc) else np.zeros(0, bool)
    at = np.flatnonzero(new)
    last = start[np.append(at[1:], len(doc)) - 1] if len(at) else start[:0]
    return doc[at], start[at] << 32 | (last - start[at] + length)


def covered(size: int, spans: list[int]) -> np.ndarray:
    """Which of ``size`` units lie in any span."""
    spans = np.asarray(spans, np.int64)
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, spans >> 32, 1)
    np.add.at(change, (spans >> 32) + (spans & 0xFFFFFFFF), -1)
    return np.cumsum(change[:-1]) > 0


def map_with_found(
    texts: DataFrame, found: DataFrame, buckets: int, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``run`` to the texts of each bucket, with all that was found for each document.

    What a shard found travels as one row per bucket, not per document, and meets
    the bucket's texts there.  Both uses in one job share a single shuffle of the texts.
    """

    def group(own: pa.Table, packs: pa.Table) -> pa.Table:
        doc, value = flat(packs.column("docs")), flat(packs.column("found"))
        order = np.argsort(doc, kind="stable")
        doc, value = doc[order], value[order]
        ids = own.column("doc_id").to_numpy()
        begin = np.searchsorted(doc, ids)
        size = np.searchsorted(doc, ids, "right") - begin
        column = lists(value[ranges(begin, size)], np.append(0, np.cumsum(size)))
        joined = pa.table({"doc_id": own.column("doc_id"), "text": own.column("text"), "found": column})
        made = list(run(iter(joined.to_batches())))
        return pa.Table.from_batches(made) if made else pa.table({})

    keyed = texts.select(bucket_of(F.col("doc_id"), buckets).alias("bucket"), "doc_id", "text")
    return keyed.groupBy("bucket").cogroup(found.groupBy("bucket")).applyInArrow(group, schema)


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after another."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def with_finds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Only the rows for which something was found."""
    for batch in batches:
        yield batch.filter(pc.greater(batch.column("found").value_lengths(), 0))


def marked(batch: pa.RecordBatch, row: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Which ``(row, key)`` pairs are in the batch's ``found`` lists."""
    column = batch.column("found")
    held = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    owner = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
    wanted = np.unique(mix(held + mix(owner.astype(np.uint64))))
    asked = mix(key + mix(row.astype(np.uint64)))
    at = np.minimum(np.searchsorted(wanted, asked), max(len(wanted) - 1, 0))
    return wanted[at] == asked if len(wanted) else np.zeros(len(key), bool)
