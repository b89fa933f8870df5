"""Benchmark decontamination by greedy string tiling.

A document and a benchmark item that share runs of words are tiled: the
longest common run that overlaps no earlier tile is marked in both, again and
again, until no run of ``MATCH`` words is left.  Rolling Karp-Rabin hashes find
the runs.  An item is leaked when tiles cover enough of its words, wherever
and in whatever order they stand in the document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.words import NOT_LETTERS, slices, split_words, text_buffers

MATCH = 5  # words of the shortest tile
COVERAGE = 0.5  # share of an item's words in tiles from which it counts as leaked
BLOCK_BYTES = 8 << 20  # benchmark text compared in one pass over the documents


def common_runs(doc: np.ndarray, item: np.ndarray, match: int) -> list[tuple[int, int, int]]:
    """Longest common runs ``(length, start in document, start in item)``.

    ``doc`` and ``item`` are the paired positions of equal ``match``-word windows;
    windows that follow each other in both are one run.
    """
    order = np.lexsort((doc, doc - item))
    doc, item = doc[order], item[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1] + 1) | (item[1:] != item[:-1] + 1)
    at = np.flatnonzero(new)
    length = np.diff(np.append(at, len(doc))) + match - 1
    return list(zip(length.tolist(), doc[at].tolist(), item[at].tolist()))


def _free_parts(start: int, length: int, taken: set[int], other: int, other_taken: set[int]) -> Iterator[tuple[int, int]]:
    """Offset and length of each stretch of a run that no tile covers on either side."""
    first = None
    for i in range(length + 1):
        free = i < length and start + i not in taken and other + i not in other_taken
        if free and first is None:
            first = i
        elif not free and first is not None:
            yield first, i - first
            first = None


def tiled_words(runs: list[tuple[int, int, int]], match: int) -> int:
    """Words of the item covered by greedy tiles made from common runs."""
    heap = [(-length, d, i) for length, d, i in runs]
    heapq.heapify(heap)
    doc_taken: set[int] = set()
    item_taken: set[int] = set()
    while heap:
        length, d, i = heapq.heappop(heap)
        length = -length
        parts = list(_free_parts(d, length, doc_taken, i, item_taken))
        if parts == [(0, length)]:
            doc_taken.update(range(d, d + length))
            item_taken.update(range(i, i + length))
        else:
            for skip, rest in parts:
                if rest >= match:
                    heapq.heappush(heap, (-rest, d + skip, i + skip))
    return len(item_taken)


class ItemBlock:
    """The benchmark items of one block and the windows they share with documents."""

    def __init__(self, ids: list[int], texts: list[str | None], match: int, coverage: float):
        words = split_words(*text_buffers(pa.array(texts, pa.large_string())), lower=True, between=NOT_LETTERS)
        at, hashes = words.windows(match)
        order = np.argsort(hashes, kind="stable")
        self.hash, self.item, self.place = hashes[order], words.text[at][order], (at - words.first[words.text[at]])[order]
        self.ids, self.size = ids, np.diff(words.first)
        self.match, self.coverage = match, coverage

    def leaks(self, batch: pa.RecordBatch) -> Iterator[tuple[int, int, float]]:
        """Row, item_id and coverage of each leaked item."""
        words = split_words(*text_buffers(batch.column("text")), lower=True, between=NOT_LETTERS)
        at, hashes = words.windows(self.match)
        low, high = np.searchsorted(self.hash, hashes), np.searchsorted(self.hash, hashes, "right")
        hit = np.flatnonzero(high > low)
        times = high[hit] - low[hit]
        seed = np.repeat(low[hit] - np.cumsum(times) + times, times) + np.arange(times.sum())
        where = np.repeat(at[hit], times)
        row, item = words.text[where], self.item[seed]
        order = np.lexsort((item, row))
        row, item, where, place = row[order], item[order], where[order], self.place[seed][order]
        edge = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (item[1:] != item[:-1]))) if len(row) else []
        for a, b in zip(edge, np.append(edge[1:], len(row))):
            possible = np.zeros(self.size[item[a]] + self.match, np.int64)
            np.add.at(possible, place[a:b], 1)
            np.add.at(possible, place[a:b] + self.match, -1)
            if (np.cumsum(possible) > 0).sum() < self.coverage * self.size[item[a]]:
                continue  # even all common runs together cover too little
            covered = tiled_words(common_runs(where[a:b], place[a:b], self.match), self.match)
            share = covered / int(self.size[item[a]])
            if share >= self.coverage:
                yield int(row[a]), self.ids[item[a]], share

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = list(self.leaks(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([r for r, _, _ in found], pa.int64())),
                 pa.array([i for _, i, _ in found], pa.int64()), pa.array([c for _, _, c in found], pa.float64())],
                ["doc_id", "item_id", "coverage"],
            )


def leaked_items(documents: DataFrame, benchmark: DataFrame, match: int = MATCH, coverage: float = COVERAGE) -> DataFrame:
    """``(doc_id, item_id, coverage)`` for each benchmark item that a document holds.

    Words are runs of letters, in lower case; ``coverage`` is the share of the
    item's words in tiles.  The benchmark travels to the documents in blocks of
    about ``BLOCK_BYTES``, so neither side is bound in size and no document is
    shuffled.  NULL texts and items of fewer than ``match`` words match
    nothing; repeated rows repeat their matches; other columns are ignored; if
    either table is empty there are no rows.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES + 1)
    result = None
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        check = ItemBlock([r.item_id for r in held], [r.text for r in held], match, coverage)
        found = documents.select("doc_id", "text").mapInArrow(check, "doc_id long, item_id long, coverage double")
        result = found if result is None else result.unionByName(found)
    return result


def judge_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: whether it leaks the benchmark, and which items.

    Columns: ``doc_id``, ``contaminated``, ``coverage`` (of its best covered leaked
    item, else 0) and ``item_ids`` (sorted).
    """
    leaks = leaked_items(documents, benchmark).groupBy("doc_id").agg(
        F.max("coverage").alias("coverage"), F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    return documents.select("doc_id").join(leaks, "doc_id", "left").select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"),
    )
