"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.tables import keep


EDGES_AT_ONCE = 2**20


def _smallest_reachable(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some edges, and the smallest node that each reaches by them."""
    nodes, at = np.unique(np.concatenate([u, v]), return_inverse=True)
    u, v, root = at[: len(u)], at[len(u) :], np.arange(len(nodes))
    while (apart := root[u] != root[v]).any():
        a, b = root[u[apart]], root[v[apart]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _as_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges, ``EDGES_AT_ONCE`` or so together, by fewer ones that connect the same nodes."""
    some, edges = [], 0

    def stars() -> pa.RecordBatch:
        node, root = _smallest_reachable(*(np.concatenate([b.column(c).to_numpy() for b in some]) for c in ("u", "v")))
        return pa.RecordBatch.from_arrays([pa.array(x[node != root]) for x in (node, root)], ["u", "v"])

    for batch in batches:
        some.append(batch)
        edges += batch.num_rows
        if edges >= EDGES_AT_ONCE:
            yield stars()
            some, edges = [], 0
    if edges:
        yield stars()


def _towards_smallest(pairs: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours ``v`` of each ``u`` to the smallest node around ``u``."""
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = pairs.join(least, "u")
    moved = linked.select(F.col("v").alias("u"), F.col("m").alias("v"), F.col("u").alias("centre"))
    if only_larger:
        moved = moved.where("u > centre")
    else:
        moved = moved.unionByName(least.select("u", F.col("m").alias("v"), F.col("u").alias("centre")))
    return moved.where("u != v").select("u", "v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; the root is the smallest node.

    Each task first joins what its own edges connect, so that few rounds are left.
    Alternates the large-star and small-star steps, which shrink any
    component to a star in a logarithmic number of rounds.  Minima are partly
    aggregated before the shuffle, and the join back to a hub can be split,
    so a node with very many links is no bottleneck.  Edges with a NULL end
    and self-links are ignored; no edges give no rows.
    """
    graph = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    graph = graph.where("a is not null and b is not null and a != b").distinct()
    graph = keep(graph.mapInArrow(_as_stars, "u long, v long"), "links")
    state = None
    while True:
        new_state = graph.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new_state == state or new_state[0] == 0:
            break
        state = new_state
        both = graph.unionByName(graph.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_smallest(both, only_larger=True)
        downward = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        graph = keep(_towards_smallest(downward, only_larger=False), "links")
    roots = graph.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return graph.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
