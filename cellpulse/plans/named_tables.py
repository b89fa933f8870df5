"""Gold as named tables of the catalog, loaded by date.

Each load appends the rows of whole dates to one stored table per name, and is then
entered in the table ``gold_loads``.  The names that analysts query are views: of
every date they show the latest load only.  All names change at once, when the entry
is written; what a load left behind that broke off before is never seen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.functions.timestamps import utc_date
from cellpulse.operators.windows import time_kpi, tower_kpi
from cellpulse.streaming.medallion import gold_events_frame

GOLD_NAMES = ("gold_events", "gold_tower_kpi", "gold_time_kpi")
LOADS = "gold_loads"


def gold_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """Gold events and both KPIs of Silver rows, each with its ``publish_date``."""
    dated = silver.withColumn("publish_date", utc_date(F.col("publish_ts")))
    kpi_date = utc_date(F.col("window_start"))
    return {
        "gold_events": gold_events_frame(dated, keep=("publish_date",)),
        "gold_tower_kpi": tower_kpi(silver).withColumn("publish_date", kpi_date),
        "gold_time_kpi": time_kpi(silver).withColumn("publish_date", kpi_date),
    }


def _latest(database: str) -> str:
    return (f"SELECT publish_date, max(revision) AS revision, max_by(load_id, revision) AS load_id "
            f"FROM {database}.{LOADS} GROUP BY publish_date")


def publish_gold(silver: DataFrame, database: str) -> None:
    """Load the dates of ``silver`` into the named tables of ``database``, as their next revision.

    ``silver`` must hold all rows of its dates.  Tables are created when absent and
    appended to otherwise; other dates keep their rows.  Run one load at a time.
    """
    spark, load = silver.sparkSession, uuid.uuid4().hex
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{LOADS} (load_id STRING, publish_date DATE, revision BIGINT) USING parquet")
    for name, rows in gold_tables(silver).items():
        stored = f"{database}.{name}_loads"
        rows.withColumn("load_id", F.lit(load)).write.mode("append").format("parquet").partitionBy(
            "publish_date", "load_id").saveAsTable(stored)
        columns = ", ".join(f"`{c}`" for c in rows.columns)
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{name} AS SELECT {columns} FROM {stored} "
                  f"LEFT SEMI JOIN ({_latest(database)}) USING (publish_date, load_id)")
    spark.catalog.refreshTable(f"{database}.gold_events_loads")
    dates = spark.table(f"{database}.gold_events_loads").where(F.col("load_id") == load).select("load_id", "publish_date").distinct()
    earlier = spark.table(f"{database}.{LOADS}").groupBy("publish_date").agg(F.max("revision").alias("_last"))
    entry = dates.join(earlier, "publish_date", "left").select(
        "load_id", "publish_date", (F.coalesce("_last", F.lit(0)) + 1).cast("bigint").alias("revision"))
    entry.coalesce(1).write.mode("append").insertInto(f"{database}.{LOADS}")


def gold_summary(spark: SparkSession, database: str) -> DataFrame:
    """Per named table and date: its revision, rows, and the events behind them."""
    parts = []
    for name in GOLD_NAMES:
        events = "count(*)" if name == "gold_events" else "sum(event_count)"
        parts.append(f"SELECT '{name}' AS table_name, publish_date, revision, count(*) AS row_count, {events} AS event_count "
                     f"FROM {database}.{name} JOIN ({_latest(database)}) USING (publish_date) GROUP BY publish_date, revision")
    return spark.sql(" UNION ALL ".join(parts))
