"""Recovery of rejected messages into the stored tables.

Recovered rows are written beside the tables and then named in the file that all
readers follow: from then on Silver and Gold events hold them and the rejects do
not.  Bronze keeps the messages as they came.  KPIs count them from the next
backfill of their dates on.  Run it between runs of the stream and of backfills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.functions.timestamps import utc_date
from cellpulse.operators.enrich import SILVER_COLUMNS
from cellpulse.operators.recovery import recovered_messages
from cellpulse.streaming.medallion import (
    PARTITIONS,
    RECOVERED,
    Layout,
    commit_backfill,
    gold_events_rows,
    layer_schema,
    new_backfill,
    read_layer,
    silver_of,
)


def recover_rejects(spark: SparkSession, layout: Layout) -> DataFrame:
    """Move repairable rejects to Silver and Gold events; returns them with their ``reject_reason``.

    Lines of the text archive have no message id and are left as they are.
    """
    run = new_backfill(RECOVERED)
    rejects = read_layer(spark, layout, "rejects").where("message_id is not null")
    rows = recovered_messages(rejects).select(
        "*", F.lit(None).cast("string").alias("raw_text"), utc_date(F.col("publish_ts")).alias("publish_date"),
        F.lit("silver").alias("outcome"),
    )
    path = layout.backfilled(run, "judged")
    rows.write.partitionBy(*PARTITIONS["judged"]).parquet(path)
    stored = spark.read.schema(layer_schema(spark, "judged")).parquet(path)
    gold_events_rows(silver_of(stored)).write.partitionBy(*PARTITIONS["gold_events"]).parquet(layout.backfilled(run, "gold_events"))
    commit_backfill(spark, layout, run)
    return stored.select("reject_reason", *SILVER_COLUMNS)
