"""Streamed tower KPIs that late messages correct.

Each micro-batch adds the sums of its events per window and tower to a table.
When a window closes, or an event comes for a closed one, all its sums make a new
revision of its row; rows are only added.  A batch counts once it is in the log,
which takes one small file, so a batch that failed halfway and runs again neither
loses nor repeats a revision.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cellpulse.functions.measures import KPI_COLUMNS
from cellpulse.operators.summaries import means, merged_sums, sums
from cellpulse.operators.windows import window_of
from cellpulse.streaming.medallion import Layout, layer_schema, silver_of, stored_or_none, with_window_date

SUMS, REVISIONS, LOG = "tower_kpi_sums", "tower_kpi_revisions", "tower_kpi_revisions_log"
_KEYS = ("window_start", "window_end", "tower_id")
_SECOND = 1_000_000
_LOG_SCHEMA = "batch long, run string, latest long"  # latest: publish time up to this batch, in microseconds


def _log(spark: SparkSession, layout: Layout) -> DataFrame:
    log = stored_or_none(spark.read.schema(_LOG_SCHEMA).json, layout.table(LOG))
    return spark.createDataFrame([], _LOG_SCHEMA) if log is None else log


def _append(df: DataFrame, path: str) -> None:
    df.write.mode("append").partitionBy("window_date", "run").parquet(path)


def _day(micros: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(microseconds=micros)


def _revise(messages: DataFrame, batch: int, layout: Layout, delay_seconds: int) -> None:
    spark = messages.sparkSession
    log = _log(spark, layout)
    done = log.agg(F.max("batch").alias("batch"), F.max("latest").alias("latest")).first()
    newest = messages.agg(F.max(F.unix_micros("publish_ts"))).first()[0]
    if newest is None or (done.batch is not None and done.batch >= batch):
        return
    latest = max(newest, done.latest or newest)
    closed = latest - delay_seconds * _SECOND
    closed_before = None if done.latest is None else done.latest - delay_seconds * _SECOND

    run = uuid.uuid4().hex[:12]
    w = window_of()
    added = silver_of(messages).groupBy(w["start"].alias("window_start"), w["end"].alias("window_end"), "tower_id").agg(*sums())
    added = with_window_date(added).withColumn("run", F.lit(run))
    _append(added, layout.table(SUMS))
    counted = log.select("run").unionByName(spark.createDataFrame([(run,)], "run string"))
    stored = stored_or_none(spark.read.schema(added.schema).parquet, layout.table(SUMS))

    # Only days with new events or newly closed windows are read: a few dates, whatever the table holds.
    days = [r[0] for r in stored.where(F.col("run") == run).select("window_date").distinct().collect()]
    wanted = F.col("window_date").isin(days)
    if closed_before is not None:
        wanted = wanted | F.col("window_date").between(_day(closed_before - 60 * _SECOND), _day(closed))
    end = F.unix_micros("window_end")
    fresh = F.max(F.col("run") == run) if closed_before is None else F.max((F.col("run") == run) | (end > closed_before))
    rows = stored.where(wanted & (end <= closed)).join(F.broadcast(counted), "run", "left_semi").groupBy(*_KEYS).agg(
        *merged_sums(), fresh.alias("fresh")).where("fresh").select(*_KEYS, *means())
    earlier = _revisions(spark, layout, log)
    if earlier is None:
        rows = rows.withColumn("revision", F.lit(1).cast("long"))
    else:
        last = earlier.where(wanted).groupBy("window_start", "tower_id").agg(F.max("revision").alias("last"))
        rows = rows.join(last, ["window_start", "tower_id"], "left").withColumn(
            "revision", F.coalesce("last", F.lit(0).cast("long")) + 1).drop("last")
    _append(with_window_date(rows.select(*_KEYS, "revision", *KPI_COLUMNS)).withColumn("run", F.lit(run)), layout.table(REVISIONS))
    spark.createDataFrame([Row(batch=batch, run=run, latest=latest)], _LOG_SCHEMA).coalesce(1).write.mode("append").json(layout.table(LOG))


def start_tower_kpi_revisions(spark: SparkSession, layout: Layout, delay_seconds: int = 60,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Judged messages -> a row per closed window and tower, and a further one whenever late events change it."""
    reader = spark.readStream.schema(layer_schema(spark, "judged"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(layout.table("judged")).writeStream
        .foreachBatch(lambda messages, batch: _revise(messages, batch, layout, delay_seconds))
        .option("checkpointLocation", layout.checkpoint(REVISIONS)).trigger(availableNow=True).start()
    )


def _revisions(spark: SparkSession, layout: Layout, log: DataFrame) -> DataFrame | None:
    schema = T.StructType([*layer_schema(spark, "gold_tower_kpi"), T.StructField("revision", T.LongType()), T.StructField("run", T.StringType())])
    rows = stored_or_none(spark.read.schema(schema).parquet, layout.table(REVISIONS))
    return None if rows is None else rows.join(F.broadcast(log.select("run")), "run", "left_semi")


def tower_kpi_revisions(spark: SparkSession, layout: Layout, every: bool = False) -> DataFrame:
    """The latest revision of each closed window and tower, or ``every`` one written."""
    rows = _revisions(spark, layout, _log(spark, layout))
    columns = (*_KEYS, "revision", *KPI_COLUMNS)
    if rows is None:
        rows = spark.createDataFrame([], layer_schema(spark, "gold_tower_kpi")).withColumn("revision", F.lit(1).cast("long"))
    if every:
        return rows.select(*columns)
    rest = [c for c in columns if c not in _KEYS]
    return rows.groupBy(*_KEYS).agg(F.max_by(F.struct(*rest), "revision").alias("row")).select(*_KEYS, "row.*")
