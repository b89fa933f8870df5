"""Sharding by fixed virtual slots and a versioned slot-to-shard map.

Records are hashed into thousands of virtual slots that never change.  A
small map says which shard holds each slot; rebalancing or adding a shard
edits the map, so only the records of moved slots travel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.tables import keep

SLOTS = 4096
BLOCK_ROWS = 16384  # rows numbered together


def virtual_slot(*key: str | Column, slots: int = SLOTS) -> Column:
    """The fixed slot of a record."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def slot_weights(records: DataFrame, slot: str, size: str, slots: int = SLOTS) -> list[int]:
    """Total size per slot; at most ``slots`` rows reach the driver."""
    found = records.groupBy(slot).agg(F.sum(size).alias("size")).collect()
    weights = [0] * slots
    for row in found:
        weights[row[slot]] = int(row["size"] or 0)
    return weights


def rebalance(owner: Sequence[int], weights: Sequence[int], shards: int) -> list[int]:
    """The next version of a slot map: near-equal weights, few slots moved.

    Repeatedly takes the fullest and the emptiest shard and moves, from one to
    the other, the slot that brings them closest.  Stops when no single slot
    of the fullest shard improves the balance, so the two then differ by less
    than that shard's smallest non-empty slot.  ``shards`` may differ from the
    number in use: new shards start empty and are filled, and the slots of shards
    that go are dealt to the others first.
    """
    owner = [shard if shard < shards else slot % shards for slot, shard in enumerate(owner)]
    held: list[list[int]] = [[] for _ in range(shards)]
    loads = [0] * shards
    for slot, shard in enumerate(owner):
        loads[shard] += weights[slot]
        if weights[slot]:
            held[shard].append(slot)
    while True:
        full = max(range(shards), key=loads.__getitem__)
        empty = min(range(shards), key=loads.__getitem__)
        gap = loads[full] - loads[empty]
        usable = [s for s in held[full] if weights[s] < gap]
        if not usable:
            return owner
        slot = min(usable, key=lambda s: (abs(2 * weights[s] - gap), s))
        held[full].remove(slot)
        held[empty].append(slot)
        loads[full] -= weights[slot]
        loads[empty] += weights[slot]
        owner[slot] = empty


def map_table(spark, versions: Sequence[Sequence[int]], first: int = 1) -> DataFrame:
    """The stored form of the map: ``(version, slot, shard)``, oldest first."""
    rows = [(v, s, o) for v, owner in enumerate(versions, first) for s, o in enumerate(owner)]
    return spark.createDataFrame(rows, "version int, slot int, shard int")


def latest_map(slot_map: DataFrame) -> tuple[int, list[int]]:
    """The newest version of a stored map and each slot's shard in it, a few thousand numbers."""
    newest = slot_map.agg(F.max("version")).first()[0]
    rows = slot_map.where(F.col("version") == newest).orderBy("slot").collect()
    return newest, [r.shard for r in rows]


def number_rows(records: DataFrame, group: str, out: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps.

    ``records`` must be read from stored files, whose names and row positions
    fix the order.  Rows are numbered in blocks and the blocks' counts are
    summed up, so no group is ever gathered in one task.
    """
    columns = records.columns
    at = records.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    ).withColumn("_block", F.expr(f"_row div {BLOCK_ROWS}"))
    key = [group, "_file", "_block"]
    counts = at.groupBy(*key).agg(F.count("*").alias("_n"))
    before = F.expr(f"coalesce(sum(_n) over (partition by {group} order by _file, _block "
                    "rows between unbounded preceding and 1 preceding), 0)")
    within = F.expr(f"row_number() over (partition by {group}, _file, _block order by _row) - 1")
    starts = counts.select(*key, before.alias("_before"))
    return at.withColumn("_within", within).join(starts, key).select(
        *columns, (F.col("_before") + F.col("_within")).cast("long").alias(out)
    )


def shard_documents(documents: DataFrame, shards: int = 16, slot_map: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Deal ``documents(doc_id, text)`` into shards of near-equal bytes.

    Returns the documents' places ``(doc_id, size, text_crc32, shard, slot)``
    and the versioned map ``(version, slot, shard)``.  Given the stored
    ``slot_map`` of an earlier run, its newest version is edited for the present
    documents and number of shards, so only documents of moved slots change
    their shard; the map returned has one more version, or is the same if
    nothing moved.  Without one, a map of equal slot counts is the first version.
    A document's size is its
    UTF-8 bytes plus 1; a NULL text has none, so its size is 1.  ``slot`` in the
    first table is the place within the shard, from 0 without gaps.  Repeated
    rows are separate records of the same virtual slot unless their texts
    differ; other columns are ignored; an empty table gives no places and an
    even map.
    """
    text = F.coalesce("text", F.lit(""))
    version, held = latest_map(slot_map) if slot_map is not None else (1, [slot % shards for slot in range(SLOTS)])
    sized = keep(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ).withColumn("_virtual", virtual_slot("doc_id", "text_crc32", slots=len(held))),
        "sized-documents",
    )
    edited = rebalance(held, slot_weights(sized, "_virtual", "size", len(held)), shards)
    if slot_map is None:
        slot_map = map_table(documents.sparkSession, [held, edited])
    elif edited != held:
        slot_map = slot_map.select("version", "slot", "shard").unionByName(map_table(documents.sparkSession, [edited], version + 1))
    slot_map = keep(slot_map, "slot-map")
    owner = F.array(*[F.lit(o) for o in edited])
    placed = number_rows(
        sized.withColumn("shard", F.get(owner, F.col("_virtual"))), "shard", "slot"
    )
    return placed.drop("_virtual"), slot_map
