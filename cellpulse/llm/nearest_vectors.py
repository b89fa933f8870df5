"""Approximate nearest neighbours with an adaptive scan of dimensions.

Vectors are rotated at random, so that any few coordinates estimate a whole
distance, and dealt to lists by their nearest centroid.  A query scans its
nearest lists column block by column block; after each block a hypothesis test
drops the candidates whose distance is by now surely too great.  Survivors get
their exact distance from the original values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.tables import keep

FIT_ROWS = 16384  # vectors the centroids are fitted on, at most
RECALL = 0.98  # wanted on the fitted sample; decides how many lists are probed
COLUMNS = 16  # coordinates per scan step
DOUBT = 2.1  # standard errors by which an estimate must exceed the threshold
BLOCK = 8192  # candidates, and queries, that one task scans together at most


def usable(vector: str) -> Column:
    """True for vectors with finite components that are not all zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


class ListIndex:
    """A random rotation, list centroids and the number of lists to probe."""

    def __init__(self, sample: np.ndarray, k: int, rows: int):
        random = np.random.default_rng(7)
        width = sample.shape[1]
        self.rotation = np.linalg.qr(random.standard_normal((width, width)))[0]
        x = sample @ self.rotation
        lists = int(np.clip(np.sqrt(rows) / 4, 1, min(4096, len(x) / 4 or 1)))
        self.centroids = x[random.choice(len(x), max(lists, 1), replace=False)]
        for _ in range(8):
            owner = self.order(x, 1)[:, 0]
            count = np.bincount(owner, minlength=len(self.centroids))
            total = np.zeros_like(self.centroids)
            np.add.at(total, owner, x)
            self.centroids = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], self.centroids)
        self.probes = self._probes_needed(x, k)

    def order(self, x: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest lists of each rotated vector, nearest first."""
        distance = (self.centroids**2).sum(1) - 2 * x @ self.centroids.T
        if n == 1:
            return distance.argmin(1)[:, None]
        return np.argsort(distance, axis=1, kind="stable")[:, :n]

    def _probes_needed(self, x: np.ndarray, k: int) -> int:
        some = x[:: max(1, len(x) // 256)]
        distance = (x**2).sum(1) - 2 * some @ x.T
        near = np.argsort(distance, axis=1)[:, 1 : k + 1]
        owner = self.order(x, 1)[:, 0]
        rank = np.argsort(self.order(some, len(self.centroids)), axis=1)
        needed = np.take_along_axis(rank, owner[near], 1).ravel() + 1
        return int(np.quantile(needed, RECALL, method="higher")) if len(needed) else 1

    def assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector")) @ self.rotation
            lists = self.order(x, 1)[:, 0] if len(x) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(lists.astype(np.int32))], ["vec_id", "vector", "list"]
            )

    def probe(self, held: np.ndarray, k: int):
        """Each query's lists: enough of the nearest to hold several times ``k`` vectors."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                order = self.order(_matrix(batch.column("vector")) @ self.rotation, len(held)) if batch.num_rows else np.zeros((0, 1), int)
                if order.shape[1] == 1:
                    order = order[:, :1]
                before = np.cumsum(held[order], axis=1) - held[order]
                chosen = [o[(np.arange(len(o)) < self.probes) | (b < 4 * k)].tolist() for o, b in zip(order, before)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), pa.array(chosen, pa.list_(pa.int32()))], ["query_id", "vector", "lists"]
                )

        return run


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def scan(query: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Rows of rotated ``candidates`` that may be among the ``k`` nearest."""
    width = candidates.shape[1]
    alive = np.arange(len(candidates))
    partial = np.zeros(len(candidates))
    limit = np.inf
    for first in range(0, width, COLUMNS):
        step = candidates[alive, first : first + COLUMNS] - query[first : first + COLUMNS]
        partial = partial + np.einsum("ij,ij->i", step, step)
        seen = min(first + COLUMNS, width)
        if len(alive) > 4 * k:
            likely = alive[np.argpartition(partial, 2 * k)[: 2 * k]]
            whole = ((candidates[likely] - query) ** 2).sum(1)
            limit = min(limit, np.partition(whole, k - 1)[k - 1])
        # Reject "the whole distance is within the limit" only beyond doubt.
        room = 1.0 if seen == width else (1 + DOUBT / np.sqrt(seen)) ** 2 * seen / width
        close = partial <= limit * room * (1 + 1e-9)
        alive, partial = alive[close], partial[close]
    return alive


def _search(index: ListIndex, k: int):
    def run(key, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(candidates):
            ids = candidates["vec_id"].to_numpy()
            original = np.stack(candidates["vector"].to_numpy()).astype(np.float64)
            rotated = original @ index.rotation
            for query_id, vector in zip(queries["query_id"], queries["vector"]):
                vector = np.asarray(vector, np.float64)
                near = scan(vector @ index.rotation, rotated, k + 1)
                distance = np.sqrt(((original[near] - vector) ** 2).sum(1))
                other = ids[near] != query_id
                best = np.lexsort((ids[near][other], distance[other]))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][other][best], "score": distance[other][best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})

    return run


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found per query.

    ``vectors(vec_id, vector)`` are the candidates; the rows for which ``queries``
    holds are searched for, each among all other rows.  ``score`` is the exact
    Euclidean distance in double precision; ties go to the smaller vec_id.
    Vectors that are NULL, zero, or hold a NULL or non-finite component take no
    part, nor do those of another length than most.  Of equal vectors only the
    ``k`` + 1 smallest ids can be found, so copies cost nothing.  Other columns are
    ignored; without a usable vector there are no rows.
    """
    rows = vectors.where(usable("vector")).select("vec_id", "vector", queries.alias("is_query"))
    lengths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == lengths["width"])
    copies = F.expr("row_number() over (partition by vector order by vec_id)")
    distinct = rows.select("vec_id", "vector").withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("vector").toPandas()
    index = ListIndex(np.unique(np.stack(sample["vector"].to_numpy()).astype(np.float64), axis=0), k, lengths["count"])

    kind = vectors.schema["vector"].dataType.simpleString()
    listed = keep(distinct.mapInArrow(index.assign, f"vec_id long, vector {kind}, list int"), "vector-lists")
    held = np.zeros(len(index.centroids), np.int64)
    for row in listed.groupBy("list").count().collect():
        held[row["list"]] = row["count"]
    asked = rows.where("is_query").select("vec_id", "vector").mapInArrow(
        index.probe(held, k), f"query_id long, vector {kind}, lists array<int>"
    )
    asked = keep(asked.select("query_id", "vector", F.explode("lists").alias("list")), "vector-queries")
    wanted = {r["list"]: r["count"] for r in asked.groupBy("list").count().collect()}
    parts = [(i, int(-(-held[i] // BLOCK)) or 1, -(-wanted.get(i, 0) // BLOCK) or 1) for i in range(len(held))]
    parts = F.broadcast(vectors.sparkSession.createDataFrame(parts, "list int, blocks int, turns int"))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    left = asked.join(parts, "list").withColumn("turn", F.pmod(F.xxhash64("query_id"), "turns").cast("int")).withColumn("block", every("blocks"))
    right = listed.join(parts, "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")).withColumn("turn", every("turns"))
    key = ["list", "block", "turn"]
    found = left.select(*key, "query_id", "vector").groupBy(*key).cogroup(right.select(*key, "vec_id", "vector").groupBy(*key)).applyInPandas(
        _search(index, k), "query_id long, vec_id long, score double"
    )
    rank = F.expr("row_number() over (partition by query_id order by score, vec_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
