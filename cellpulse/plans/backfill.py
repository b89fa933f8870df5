"""Batch backfills into the tables of the medallion flow.

The same transforms as the streaming flow, run as batch jobs.  A backfill adds
what the tables do not hold yet, whether the stream or an earlier backfill wrote
it: new messages, and the KPI rows of their dates that now cover more events,
late messages and the last window included.  So parts of a day can be filled in
one after another, and a rerun adds nothing.

Each backfill writes to a folder of its own and is then named in one small file
that all readers follow: they see all its tables or, after a crash, none.  No
stored file is ever replaced or removed.  Run one backfill at a time, between runs
of the stream.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.functions.measures import kpi_aggregates
from cellpulse.functions.timestamps import utc_date
from cellpulse.operators.archive import judge_archive, repeated_lines, split_replay
from cellpulse.operators.validation import unique_messages
from cellpulse.operators.windows import window_kpi
from cellpulse.streaming.medallion import (
    KPI_KEYS,
    PARTITIONS,
    Layout,
    bronze_frame,
    commit_backfill,
    committed_backfills,
    gold_events_rows,
    judged_frame,
    new_backfill,
    read_layer,
    silver_of,
    table_counts,
    table_parts,
    with_window_date,
)

_PLACE = ("file_name", "line_no")


def _write(df: DataFrame, layout: Layout, run: str, name: str) -> DataFrame:
    """``df`` as a table of this backfill, read back."""
    path = layout.backfilled(run, name)
    df.write.partitionBy(*PARTITIONS[name]).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _side_by_side(jobs: list[Callable[[], object]]) -> None:
    with ThreadPoolExecutor(len(jobs)) as pool:
        for done in [pool.submit(job) for job in jobs]:
            done.result()


def _fuller(kpi: DataFrame, held: DataFrame | None, name: str) -> DataFrame:
    """KPI rows that cover more events than those held for the same window and key."""
    if held is None:
        return kpi
    keys = ("window_start", *KPI_KEYS[name])
    held = held.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("event_count").alias("_events"))
    same = F.col("event_count") <= F.col("_events")
    for key in keys:
        same = same & (F.col(key) == F.col(f"_{key}"))
    return kpi.join(held, same, "left_anti")


def backfill(spark: SparkSession, messages: DataFrame, layout: Layout) -> DataFrame:
    """Merge messages into Bronze, rejects, Silver, Gold events and both KPI tables.

    Returns the row count of each table.
    """
    run = new_backfill("messages")
    arrived = bronze_frame(messages)
    dates = [r[0] for r in arrived.select("publish_date").distinct().collect()]  # one row a day
    known = [t for t in table_parts(spark, layout, "bronze") if t is not None]
    for table in known:
        ids = table.where(F.col("publish_date").isin(dates)).select("message_id")
        arrived = arrived.join(ids, "message_id", "left_anti").select(arrived.columns)
    bronze = _write(unique_messages(arrived), layout, run, "bronze")
    new = silver_of(_write(judged_frame(bronze), layout, run, "judged"))
    silver = new
    if known:
        silver = new.unionByName(read_layer(spark, layout, "silver").where(F.col("publish_date").isin(dates)))

    def write_kpi(name: str) -> Callable[[], object]:
        kpi = with_window_date(window_kpi(silver, list(KPI_KEYS[name])))
        held = read_layer(spark, layout, name) if known else None
        return lambda: _write(_fuller(kpi, held, name), layout, run, name)

    _side_by_side([lambda: _write(gold_events_rows(new), layout, run, "gold_events"), *map(write_kpi, KPI_KEYS)])
    commit_backfill(spark, layout, run)
    return table_counts(spark, layout)


def backfill_archive(spark: SparkSession, archive: DataFrame, layout: Layout) -> None:
    """Merge lines of the text archive into the same tables.

    A line has no message id and no publish time, only the window of its file; its
    date is that of the window.  Lines are told apart by file name and line number.
    KPI rows of a window show only while no message falls in it.  Bring all files of
    a window in one backfill.
    """
    # Repeats are judged against all lines, before those already held are left out.
    archive = archive.join(repeated_lines(archive), list(_PLACE), "left_anti").select(archive.columns)
    for run in committed_backfills(spark, layout, "archive"):
        known = spark.read.parquet(layout.backfilled(run, "bronze")).select(*_PLACE)
        archive = archive.join(known, list(_PLACE), "left_anti").select(archive.columns)
    run = new_backfill("archive")
    judged = judge_archive(archive).withColumn("outcome", F.when(F.col("reject_reason").isNull(), "silver").otherwise("rejects"))
    date = utc_date(F.col("window_start")).alias("publish_date")
    ids = F.lit(None).cast("bigint").alias("message_id"), F.lit(None).cast("timestamp").alias("publish_ts")
    path = layout.backfilled(run, "judged-lines")
    judged.write.parquet(path)
    judged = spark.read.schema(judged.schema).parquet(path)
    silver, rejects = split_replay(judged)
    lines = archive.join(judged.select(*_PLACE, "window_start"), list(_PLACE)).select(
        *ids, F.col("line").cast("binary").alias("data"), *_PLACE, date)
    silver = silver.select("*", date, F.lit("silver").alias("outcome"))
    rejects = rejects.select(*ids, *_PLACE, "window_start", "window_end", "reject_reason", "raw_text", date, F.lit("rejects").alias("outcome"))

    def write_kpi(name: str) -> Callable[[], object]:
        kpi = silver.groupBy("window_start", "window_end", *KPI_KEYS[name]).agg(*kpi_aggregates())
        return lambda: _write(with_window_date(kpi), layout, run, name)

    _side_by_side([
        lambda: _write(lines, layout, run, "bronze"),
        lambda: _write(silver.unionByName(rejects, allowMissingColumns=True), layout, run, "judged"),
        lambda: _write(gold_events_rows(silver), layout, run, "gold_events"),
        *map(write_kpi, KPI_KEYS),
    ])
    commit_backfill(spark, layout, run)
