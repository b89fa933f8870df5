"""Which towers subscribers move between."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.timestamps import utc_date

CHUNK_SECONDS = 600


def subscriber_tower_handover(silver: DataFrame) -> DataFrame:
    """Per subscriber and UTC day, the towers in order of first sighting and the tower changes.

    Sightings follow the device's clock; events that share an ``event_id`` are one
    sighting.  Changes are first counted within ten-minute chunks of a
    subscriber's day and then between neighbouring chunks, so that a probe
    carrying much of the traffic is spread over many tasks.
    """
    order = F.struct("event_time", "publish_ts", "message_id", "tower_id")
    sightings = silver.groupBy("subscriber_id", "event_id").agg(F.min(order).alias("at")).select(
        "subscriber_id",
        utc_date(F.col("at.event_time")).alias("event_date"),
        F.floor(F.unix_seconds("at.event_time") / CHUNK_SECONDS).alias("chunk"),
        F.col("at.tower_id").alias("tower_id"),
        "at",
    )
    day = ["subscriber_id", "event_date"]
    before = F.lag("tower_id").over(Window.partitionBy(*day, "chunk").orderBy("at"))
    towers = sightings.withColumn("changed", before != F.col("tower_id")).groupBy(*day, "chunk", "tower_id").agg(
        F.count_if("changed").alias("changes"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    chunks = towers.groupBy(*day, "chunk").agg(
        F.sum("changes").alias("changes"),
        F.min("first")["tower_id"].alias("first_tower"),
        F.max("last")["tower_id"].alias("last_tower"),
        F.collect_list("first").alias("seen"),
    )
    entered = F.lag("last_tower").over(Window.partitionBy(*day).orderBy("chunk")) != F.col("first_tower")
    return chunks.withColumn("entered", entered).groupBy(*day).agg(
        F.array_distinct(F.array_sort(F.flatten(F.collect_list("seen")))["tower_id"]).alias("towers"),
        (F.sum("changes") + F.count_if("entered")).alias("tower_changes"),
    )
