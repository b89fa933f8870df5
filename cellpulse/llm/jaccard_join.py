"""Jaccard similarity join of documents with signature trees.

A document's set holds the hashes of its distinct word shingles.  Documents
that may be similar are gathered in groups; each group becomes a signature
tree whose nodes hold the OR of their members' token bitmaps and their range
of set sizes.  Two trees (or one with itself) are walked together: a pair of
nodes is dropped when even its greatest possible overlap is too small, and
pairs that survive down to two documents are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.components import components
from cellpulse.llm.tables import keep
from cellpulse.llm.words import RangeHash, Words, mix, slices, split_words, text_buffers

BITMAP_BYTES = 256
FANOUT = 8
BLOCK = 1024  # documents of one group compared in one task
PIVOTS = 8  # about so many members of a split group go to each of its blocks
# A pair of similarity s shares a band with probability 1 - (1 - s**ROWS)**BANDS;
# at 0.9 it misses all bands about once in 10**11 pairs, at 0.8 once in 10**8.
BANDS, ROWS = 24, 4
BANDS_LOW = 36


def shingle_sets(words: Words, texts: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's begin.

    A text of fewer than ``k`` words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    at, hashes = words.windows(k)
    owner = words.text[at]
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < k))
    whole = RangeHash(words.hash).of(words.first[short], words.first[short + 1])
    owner = np.concatenate([owner, short])
    hashes = np.concatenate([hashes, mix(whole + count[short].astype(np.uint64))])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    owner, hashes = owner[new], hashes[new]
    return hashes, np.searchsorted(owner, np.arange(texts + 1))


def _features(k: int, bands: int):
    seeds = mix(np.arange(1, bands * ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = shingle_sets(split_words(*text_buffers(batch.column("text")), lower=True), batch.num_rows, k)
            size = np.diff(first)
            full = np.flatnonzero(size)
            key = np.zeros(batch.num_rows, np.uint64)
            keys = np.zeros((len(full), bands), np.uint64)
            if len(full):
                key[full] = mix(np.add.reduceat(mix(hashes), first[full]) + size[full].astype(np.uint64))
                for i, seed in enumerate(seeds):
                    least = np.minimum.reduceat(hashes * seed, first[full])
                    keys[:, i // ROWS] = mix(keys[:, i // ROWS] + least + np.uint64(i))
            lists = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(np.where(size > 0, bands, 0))]).astype(np.int32),
                pa.array(keys.ravel().view(np.int64)),
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size.astype(np.int64)), pa.array(key.view(np.int64)), lists],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return run


def _sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = shingle_sets(split_words(*text_buffers(batch.column("text")), lower=True), batch.num_rows, k)
            members = [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("family"), batch.column("members"), pa.array(members, pa.binary())],
                ["node", "family", "members", "shingles"],
            )

    return run


class SignatureTree:
    """Sets in order of size under nodes of ``FANOUT`` children, level by level."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        size = np.array([len(s) for s in sets])
        bits = np.zeros((len(sets), BITMAP_BYTES), np.uint8)
        for row, s in zip(bits, sets):
            token = (s % np.uint64(8 * BITMAP_BYTES)).astype(np.int64)
            np.bitwise_or.at(row, token >> 3, (1 << (token & 7)).astype(np.uint8))
        # Tokens beyond the first on each bit, by which a bitmap undercounts.
        hidden = size - np.bitwise_count(bits).sum(1)
        self.levels = [(bits, size, size, hidden)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(bits), FANOUT)
            self.levels.append((
                np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at),
                np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at),
            ))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which node pairs may hold two sets of the wanted similarity."""
        bits, low, high, hidden = self.levels[level]
        overlap = np.bitwise_count(bits[a] & bits[b]).sum(1) + np.minimum(hidden[a], hidden[b])
        overlap = np.minimum(overlap, np.minimum(high[a], high[b]))
        return overlap * (100 + percent) >= percent * (low[a] + low[b])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, exactly."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def tree_links(sets: list[np.ndarray], label: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets into components.

    ``label`` marks sets known to be connected.  Pairs within one component
    are skipped, so a dense group costs about one comparison per member and
    every link between two components is still found.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    tree, label = SignatureTree([sets[i] for i in order]), label[order].copy()
    links = []

    def compare(a: int, b: int) -> None:
        if label[a] != label[b] and similar(tree.sets[a], tree.sets[b], percent):
            links.append((int(order[a]), int(order[b])))
            label[label == label[b]] = label[a]

    for i in range(len(sets) - 1):  # neighbours in size are often copies
        compare(i, i + 1)
    stack = [(len(tree.levels) - 1, 0, 0)]
    while stack:
        level, a, b = stack.pop()
        if level == 0:
            compare(a, b)
            continue
        span = FANOUT**level
        known = label[a * span : (a + 1) * span][0]
        if (label[a * span : (a + 1) * span] == known).all() and (label[b * span : (b + 1) * span] == known).all():
            continue
        n = len(tree.levels[level - 1][0])
        left = np.arange(a * FANOUT, min((a + 1) * FANOUT, n))
        right = np.arange(b * FANOUT, min((b + 1) * FANOUT, n))
        x, y = np.repeat(left, len(right)), np.tile(right, len(left))
        if a == b:
            x, y = x[x <= y], y[x <= y]
        if level == 1:
            differ = label[x] != label[y]
            x, y = x[differ], y[differ]
        keep_pair = tree.possible(level - 1, x, y, percent)
        stack.extend((level - 1, int(i), int(j)) for i, j in zip(x[keep_pair], y[keep_pair]))
    return links


def _group_links(percent: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.group_by("node").aggregate([("shingles", "min"), ("label", "min")])
        node = group.column("node").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles_min").to_pylist()]
        links = tree_links(sets, group.column("label_min").to_numpy(), percent)
        a, b = (node[[pair[i] for pair in links]] if links else node[:0] for i in (0, 1))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def similar_documents(documents: DataFrame, percent: int = 90, shingle: int = 3) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: documents joined by similar texts.

    Two documents are linked when the Jaccard similarity of their sets of
    ``shingle``-word shingles (A-Z in lower case) is at least ``percent``/100
    (80 at least); ``component_id`` is the smallest doc_id reachable by links.
    A NULL text, or one without words, has an empty set and is linked with
    nothing.  Repeated rows are returned as often as they occur.  Columns other
    than ``doc_id`` and ``text`` are ignored; an empty table gives no rows.

    Equal sets are one node, however many copies there are.  Nodes that share
    a band of min-hashes form a family; only families have their sets
    compared.  A family beyond ``BLOCK`` members is split: its blocks are
    compared each for itself, then the members outside the family's main
    component are compared with every block, so no link is lost.
    """
    text = documents.select("doc_id", "text")
    bands = BANDS if percent >= 90 else BANDS_LOW
    features = keep(
        text.mapInArrow(_features(shingle, bands), "doc_id long, n_shingles long, set_key long, bands array<long>"),
        "shingle-features",
    )
    filled = features.where("n_shingles > 0")
    band = filled.select(F.posexplode("bands").alias("i", "key"), F.col("set_key").alias("node"))
    band = band.select(F.xxhash64("i", "key").alias("key"), "node")
    shared = band.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a != b")
    families = components(band.join(shared.select("key", "a"), "key").select("a", F.col("node").alias("b")).distinct())

    size = families.groupBy("root").agg(F.count("*").alias("members"))
    family = families.join(size, "root").select("node", F.col("root").alias("family"), "members")
    chosen = filled.groupBy(F.col("set_key").alias("node")).agg(F.min("doc_id").alias("doc_id"))
    chosen = chosen.join(family, "node")
    sets = keep(
        text.join(chosen.hint("shuffle_hash"), "doc_id").mapInArrow(
            _sets(shingle), "node long, family long, members long, shingles binary"
        ),
        "shingle-sets",
    )
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    pivot = (blocks > 1) & (F.pmod(F.xxhash64("node", F.lit(1)), F.col("members")) < PIVOTS)
    in_blocks = sets.select(
        "node", F.col("node").alias("label"), "family", "shingles",
        F.explode(F.when(pivot, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))).alias("block"),
    )
    links = keep(
        in_blocks.groupBy("family", "block").applyInArrow(_group_links(percent), "a long, b long"), "set-links"
    )
    if sets.where(F.col("members") > BLOCK).limit(1).count():
        links = links.unionByName(_links_between_blocks(sets.where(F.col("members") > BLOCK), links, own, percent))

    joined = components(links)
    of_set = filled.select("set_key", "doc_id").join(joined, F.col("set_key") == F.col("node"), "left")
    group = F.coalesce("root", "set_key")
    least = of_set.groupBy(group.alias("group")).agg(F.min("doc_id").alias("component_id"))
    set_group = joined.select(F.col("node").alias("set_key"), F.col("root").alias("group"))
    result = features.select("doc_id", "n_shingles", "set_key").join(set_group, "set_key", "left")
    result = result.withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("group", "set_key")))
    return result.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _links_between_blocks(sets: DataFrame, links: DataFrame, own, percent: int) -> DataFrame:
    """Compare members outside a split family's main component with all its blocks."""
    found = components(links)
    labelled = keep(
        sets.join(found, "node", "left").select(
            "node", F.coalesce("root", "node").alias("label"), "family", "members", "shingles", own.alias("own")
        ),
        "labelled-sets",
    )
    parts = labelled.groupBy("family", "label").agg(F.count("*").alias("n"))
    main = parts.groupBy("family").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
    apart = labelled.join(main, "family").where("label != main").drop("main")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    each = F.explode(F.sequence(F.lit(0), blocks - 1))
    outside = apart.select("node", "label", "family", "shingles", F.col("own").alias("left"), each.alias("right"))
    sides = apart.select("family", F.col("own").alias("left")).distinct()
    inside = labelled.join(sides, "family").select(
        "node", "label", "family", "shingles", "left", F.col("own").alias("right")
    )
    return outside.unionByName(inside).groupBy("family", "left", "right").applyInArrow(
        _group_links(percent), "a long, b long"
    )
