"""The streaming medallion flow, one checkpointed query per output table.

::

    messages -> bronze -> judged -+-> gold events
                                  +-> gold tower KPI -> abnormal towers
                                  +-> gold time KPI
                                  +-> poor-quality alerts, reject counts, layer counts

The judged table holds every message once parsed: Silver rows and rejects are
its two ``outcome`` partitions, so both come from one parse, and one watermark
over it covers every message, valid or not.

Each arrow into a table is one streaming query with its own checkpoint and
an exactly-once file sink, chained through the tables it writes.  Reading a
table written by a file sink goes through that sink's commit log, so a
downstream query never sees files of an unfinished batch, and each query
restarts from its checkpoint without loss or duplicates.

Window aggregates use a watermark on ``publish_ts`` and append mode: a
window's rows are written once, when the watermark (largest publish time
seen minus ``delay``) passes the window end, and never updated.  Rows of an
already closed window are late and dropped from the aggregates only; they
still reach Bronze, Silver and Gold events.  Aggregation state is bounded by
the watermark.

Broker redeliveries are removed at Bronze with a state that holds every
``message_id`` seen, so a message is stored once however late a copy comes.
That state grows with the messages: keep it in the RocksDB state store (see
``cellpulse.settings``), which holds it on disk.

Backfills add to the same tables (``cellpulse.plans.backfill``).  Tables are
partitioned by UTC date; read them with ``read_layer``, which joins both parts.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cellpulse.functions.timestamps import CLOCK_EVENT_TIME, CLOCK_LOCAL, utc_date
from cellpulse.operators.enrich import SILVER_COLUMNS, enrich
from cellpulse.operators.quality import reconcile_layers
from cellpulse.operators.reports import alerts_from_counts
from cellpulse.operators.validation import VALID_COLUMNS, decode, judge, parse
from cellpulse.operators.windows import TIME_KEYS, window_kpi, window_of
from cellpulse.sources.tables import MESSAGE_SCHEMA, stream_messages

DELAY = "60 seconds"

GOLD_EVENT_COLUMNS = (
    "event_id", "subscriber_id", "tower_id", "province", "technology",
    "download_mb", "upload_mb", "latency_ms", "packet_loss", "signal_strength_dbm",
    "signal_level", "latency_category", "packet_loss_category", "network_quality",
    "throughput_ratio", "total_throughput", "upload_ratio",
    "hour", "day_of_week", "is_peak_hour", "timestamp",
)


@dataclass(frozen=True)
class Layout:
    """Table and checkpoint folders of one deployment of the flow under ``root``."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    @property
    def committed(self) -> str:
        """Names of the backfills that readers may see, one small file each."""
        return f"{self.root}/backfills/committed"

    def backfilled(self, run: str, name: str) -> str:
        return f"{self.root}/backfills/{run}/{name}"


def _start(df: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = (),
           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "10 seconds"))
    return writer.start(path)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


# -- schemas of the intermediate tables, derived from the transforms ---------

def _empty_messages(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], MESSAGE_SCHEMA)


def bronze_frame(messages: DataFrame) -> DataFrame:
    """Bronze rows: messages verbatim plus their UTC ``publish_date``."""
    return messages.select(
        "message_id", "publish_ts", "data", utc_date(F.col("publish_ts")).alias("publish_date")
    )


_IDS = ("message_id", "publish_ts")


def judged_frame(bronze: DataFrame) -> DataFrame:
    """Every Bronze message parsed once: its Silver columns, or why it is rejected and its text."""
    judged = judge(parse(decode(bronze)))
    valid = F.col("reject_reason").isNull()
    fields = [c for c in (*VALID_COLUMNS, CLOCK_LOCAL, CLOCK_EVENT_TIME) if c not in _IDS]
    known = judged.select(
        *_IDS, *[F.when(valid, F.col(c)).alias(c) for c in fields], "reject_reason", F.when(~valid, F.col("text")).alias("raw_text")
    )
    return enrich(known, keep=("reject_reason", "raw_text")).select(
        *_IDS, *[F.when(valid, F.col(c)).alias(c) for c in SILVER_COLUMNS if c not in _IDS], "reject_reason", "raw_text",
        utc_date(F.col("publish_ts")).alias("publish_date"), F.when(valid, "silver").otherwise("rejects").alias("outcome"),
    )


def silver_of(judged: DataFrame) -> DataFrame:
    """The Silver rows of a judged table."""
    return judged.where("outcome = 'silver'").select(*SILVER_COLUMNS, "publish_date")


def rejects_of(judged: DataFrame) -> DataFrame:
    """The rejected messages of a judged table, with the first rule they fail."""
    return judged.where("outcome = 'rejects'").select(*_IDS, "reject_reason", "raw_text", "publish_date")


def gold_events_frame(silver: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The Gold event table's 21 declared columns, in order, from Silver.

    ``timestamp`` is Silver's ``event_time``; columns in ``keep`` follow.
    """
    return silver.select(
        *[F.col("event_time").alias("timestamp") if c == "timestamp" else F.col(c)
          for c in GOLD_EVENT_COLUMNS],
        *keep,
    )


# What a table is partitioned by.
PARTITIONS = {
    "bronze": ("publish_date",), "judged": ("publish_date", "outcome"), "gold_events": ("publish_date",),
    "gold_tower_kpi": ("window_date",), "gold_time_kpi": ("window_date",),
}
KPI_KEYS = {"gold_tower_kpi": ("tower_id",), "gold_time_kpi": TIME_KEYS}


def gold_events_rows(silver: DataFrame) -> DataFrame:
    """Gold events as stored: the declared columns, and the message behind them."""
    return gold_events_frame(silver, keep=("message_id", "publish_date"))


_schemas: dict[str, T.StructType] = {}


def layer_schema(spark: SparkSession, name: str) -> T.StructType:
    """The declared columns of a written table, those it is partitioned by last.

    They follow from the transforms, whose analysis takes long, so each is derived once.
    """
    if name not in _schemas:
        _schemas[name] = _derived_schema(spark, name)
    return _schemas[name]


def _derived_schema(spark: SparkSession, name: str) -> T.StructType:
    bronze = bronze_frame(_empty_messages(spark))
    judged = judged_frame(bronze) if name == "judged" else None if name == "bronze" else spark.createDataFrame(
        [], layer_schema(spark, "judged"))
    frames = {
        "bronze": lambda: bronze,
        "judged": lambda: judged,
        "gold_events": lambda: gold_events_rows(silver_of(judged)),
        "gold_tower_kpi": lambda: with_window_date(window_kpi(silver_of(judged), ["tower_id"])),
        "gold_time_kpi": lambda: with_window_date(window_kpi(silver_of(judged), list(TIME_KEYS))),
        "reject_counts": lambda: spark.createDataFrame(
            [], "window_start timestamp, reject_reason string, rejected bigint"),
        "layer_counts": lambda: spark.createDataFrame(
            [], "window_start timestamp, bronze bigint, silver bigint, rejected bigint"),
        "poor_quality_alerts": lambda: alerts_from_counts(spark.createDataFrame(
            [], "window struct<start:timestamp,end:timestamp>, tower_id string, event_count bigint, poor_events bigint"), 1, 0.5),
        "abnormal_towers": lambda: spark.createDataFrame([], ABNORMAL_SCHEMA),
    }
    return frames[name]().schema


def stored_or_none(read, *paths: str) -> DataFrame | None:
    try:
        return read(*paths)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


# Backfills fill every table, from messages or from the text archive; a recovery replaces rejects.
FILLS = ("messages", "archive")
RECOVERED = "recovered"


def committed_backfills(spark: SparkSession, layout: Layout, kind: str | tuple[str, ...] = FILLS) -> list[str]:
    """Names of the finished backfills, a few short strings; ``kind`` starts their names."""
    runs = stored_or_none(spark.read.text, layout.committed)
    return [] if runs is None else sorted(r[0] for r in runs.distinct().collect() if r[0].startswith(kind))


def new_backfill(kind: str) -> str:
    return f"{kind}-{uuid.uuid4().hex[:12]}"


def commit_backfill(spark: SparkSession, layout: Layout, run: str) -> None:
    """Show all tables of a backfill to readers at once: one file, put in place by one rename."""
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").text(layout.committed)


def _backfilled(spark: SparkSession, layout: Layout, name: str, kind: str | tuple[str, ...]) -> DataFrame | None:
    reader, rows = spark.read.schema(layer_schema(spark, name)), None
    for run in committed_backfills(spark, layout, kind):  # each is read as a table of its own
        part = reader.parquet(layout.backfilled(run, name))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def table_parts(spark: SparkSession, layout: Layout, name: str,
                kind: str | tuple[str, ...] = FILLS) -> tuple[DataFrame | None, DataFrame | None]:
    """What the stream and what finished backfills wrote to a table; None where there is nothing."""
    streamed = stored_or_none(spark.read.schema(layer_schema(spark, name)).parquet, layout.table(name))
    return streamed, _backfilled(spark, layout, name, kind)


def _replaced(older: DataFrame | None, newer: DataFrame | None) -> DataFrame | None:
    """Both tables' rows; of a message in both, those of ``newer``."""
    if older is None or newer is None:
        return newer if older is None else older
    return older.join(newer.select("message_id"), "message_id", "left_anti").select(older.columns).unionByName(newer)


def read_layer(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """A written table under its declared columns, each row once; it may still be empty.

    Stream and backfills may both have brought a message: its copy from the
    backfill is read, and of a recovered message the recovered row.  KPI rows are
    those of ``kpi_history``.
    """
    if name in ("silver", "rejects"):
        return {"silver": silver_of, "rejects": rejects_of}[name](read_layer(spark, layout, "judged"))
    if name in KPI_KEYS:
        return kpi_history(spark, layout, name).drop("source")
    table = _replaced(*table_parts(spark, layout, name))
    if name in ("judged", "gold_events"):
        table = _replaced(table, _backfilled(spark, layout, name, RECOVERED))
    if table is None:
        table = spark.createDataFrame([], layer_schema(spark, name))
    return table.select(*GOLD_EVENT_COLUMNS) if name == "gold_events" else table


def kpi_history(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """The current row of each window and key, and its ``source``: messages or archive.

    Streams and backfills only add rows.  Messages are never taken away from a
    window, so of several rows the one over the most events is the latest.  A
    window with any message, valid or not, is taken from messages alone.
    """
    keys = ("window_start", "window_end", *KPI_KEYS[name])
    schema = layer_schema(spark, name)
    streamed, messages = table_parts(spark, layout, name, "messages")
    rows = spark.createDataFrame([], schema) if streamed is None else streamed
    if messages is not None:
        rest = [c for c in rows.columns if c not in keys]
        rows = rows.unionByName(messages).groupBy(*keys).agg(
            F.max_by(F.struct(*rest), "event_count").alias("row")).select(*keys, "row.*")
    rows = rows.withColumn("source", F.lit("messages"))
    _, archive = table_parts(spark, layout, name, "archive")
    if archive is not None:
        filled = read_layer(spark, layout, "bronze").select(window_of()["start"].alias("window_start")).distinct()
        rows = rows.unionByName(archive.join(filled, "window_start", "left_anti").withColumn("source", F.lit("archive")))
    return rows.select(*[c for c in schema.names if c != "window_date"], "source")


def _read_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.readStream.schema(schema).parquet(path)


# -- the queries --------------------------------------------------------------

def start_bronze(spark: SparkSession, source: str, layout: Layout,
                 max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Stored messages -> Bronze, verbatim, once per ``message_id``, by ``publish_date``."""
    return start_bronze_from(stream_messages(spark, source, max_files_per_trigger), layout, **trigger)


def start_bronze_from(messages: DataFrame, layout: Layout, **trigger) -> StreamingQuery:
    """Any stream of messages -> Bronze, such as a broker's rows through ``broker_messages``."""
    return _start(bronze_frame(messages.dropDuplicates(["message_id"])), layout.table("bronze"), layout.checkpoint("bronze"),
                  ("publish_date",), **trigger)


def start_refine(spark: SparkSession, layout: Layout, **trigger) -> list[StreamingQuery]:
    """Bronze -> judged messages: Silver and rejects, from one parse."""
    bronze = _read_stream(spark, layout.table("bronze"), layer_schema(spark, "bronze"))
    return [_start(judged_frame(bronze), layout.table("judged"), layout.checkpoint("judged"), PARTITIONS["judged"], **trigger)]


def _read_judged(spark: SparkSession, layout: Layout) -> DataFrame:
    return _read_stream(spark, layout.table("judged"), layer_schema(spark, "judged"))


def start_gold_events(spark: SparkSession, layout: Layout, **trigger) -> StreamingQuery:
    """Silver -> Gold events under the declared 21-column schema."""
    return _start(gold_events_rows(silver_of(_read_judged(spark, layout))), layout.table("gold_events"),
                  layout.checkpoint("gold_events"), PARTITIONS["gold_events"], **trigger)


def _messages_with_watermark(spark: SparkSession, layout: Layout, delay: str) -> DataFrame:
    """All judged messages, watermarked on ``publish_ts``.

    Silver rows and rejects come in the same order from one table, so no window
    closes before all its messages are counted, and windows close at the same
    point for every output.
    """
    return _read_judged(spark, layout).withWatermark("publish_ts", delay)


def with_window_date(kpi: DataFrame) -> DataFrame:
    """KPI rows with the UTC date their table is partitioned by."""
    return kpi.withColumn("window_date", utc_date(F.col("window_start")))


def start_tower_kpi(spark: SparkSession, layout: Layout, delay: str = DELAY, **trigger) -> StreamingQuery:
    """Silver -> Gold tower KPI, each closed window appended once."""
    kpi = window_kpi(_messages_with_watermark(spark, layout, delay), ["tower_id"])
    return _start(with_window_date(kpi), layout.table("gold_tower_kpi"), layout.checkpoint("gold_tower_kpi"),
                  PARTITIONS["gold_tower_kpi"], **trigger)


def start_time_kpi(spark: SparkSession, layout: Layout, delay: str = DELAY, **trigger) -> StreamingQuery:
    """Silver -> Gold time KPI, each closed window appended once."""
    kpi = window_kpi(_messages_with_watermark(spark, layout, delay), list(TIME_KEYS))
    return _start(with_window_date(kpi), layout.table("gold_time_kpi"), layout.checkpoint("gold_time_kpi"),
                  PARTITIONS["gold_time_kpi"], **trigger)


def start_poor_quality_alerts(spark: SparkSession, layout: Layout, delay: str = DELAY,
                              min_events: int = 10, threshold: float = 0.5, **trigger) -> StreamingQuery:
    """Silver -> poor-quality alerts as each window closes."""
    messages = _messages_with_watermark(spark, layout, delay)
    counted = messages.groupBy(window_of().alias("window"), "tower_id").agg(
        F.count_if(F.col("reject_reason").isNull()).alias("event_count"),
        F.count_if(F.col("network_quality") == "Poor").alias("poor_events"),
    )
    alerts = alerts_from_counts(counted, min_events, threshold)
    return _start(alerts, layout.table("poor_quality_alerts"),
                  layout.checkpoint("poor_quality_alerts"), **trigger)


def start_reject_counts(spark: SparkSession, layout: Layout, delay: str = DELAY, **trigger) -> StreamingQuery:
    """Rejects -> rejected messages per closed window and reason.

    Windows close under the watermark of all messages (Silver and rejects).
    """
    messages = _messages_with_watermark(spark, layout, delay)
    counted = messages.groupBy(window_of().alias("window"), "reject_reason").agg(
        F.count("reject_reason").alias("rejected")
    ).where("rejected > 0")
    out = counted.select(F.col("window.start").alias("window_start"), "reject_reason", "rejected")
    return _start(out, layout.table("reject_counts"), layout.checkpoint("reject_counts"), **trigger)


def start_layer_counts(spark: SparkSession, layout: Layout, delay: str = DELAY, **trigger) -> StreamingQuery:
    """Silver and rejects -> per closed window: messages in, Silver rows and rejects.

    Every message is in one of the two tables, and counted in its column and in
    ``bronze`` or, when late, in neither, so ``bronze = silver + rejected`` holds.
    """
    counts = reconcile_layers(_messages_with_watermark(spark, layout, delay)).select(
        "window_start", "bronze", "silver", "rejected"
    )
    return _start(counts, layout.table("layer_counts"), layout.checkpoint("layer_counts"), **trigger)


ABNORMAL_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("tower_id", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("baseline_mean", T.DoubleType()),
    T.StructField("baseline_stddev", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
])
_HISTORY_SCHEMA = T.StructType([
    T.StructField("latency", T.ArrayType(T.DoubleType())),
    T.StructField("packet_loss", T.ArrayType(T.DoubleType())),
])
_ABNORMAL_METRICS = (("latency", "avg_latency_ms"), ("packet_loss", "avg_packet_loss"))


def abnormal_tower_flags(lookback: int, z: float, min_history: int):
    """Per-tower state function: flag each new KPI row against the stored history.

    The state holds the tower's last ``lookback`` values of each metric, so
    it stays a few dozen numbers per tower however long the stream runs.
    """

    def sample_deviation(values: list[float]) -> float:
        """Standard deviation as Spark's ``stddev`` finds it, value by value; exactly 0 for equal values."""
        mean = squares = 0.0
        for n, value in enumerate(values, 1):
            change = value - mean
            mean += change / n
            squares += change * (change - change / n)
        return math.sqrt(squares / (len(values) - 1)) if len(values) > 1 else math.nan

    def flag(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (tower_id,) = key
        if state.exists:
            lat, loss = state.get
            history = {"latency": list(lat or []), "packet_loss": list(loss or [])}
        else:
            history = {"latency": [], "packet_loss": []}
        rows = pd.concat(list(batches), ignore_index=True).sort_values("window_start")
        out = []
        for window_start, lat_v, loss_v in zip(
            rows["window_start"], rows["avg_latency_ms"], rows["avg_packet_loss"]
        ):
            for name, value in (("latency", lat_v), ("packet_loss", loss_v)):
                past = [v for v in history[name] if v is not None]
                if len(past) >= min_history and pd.notna(value):
                    mean, sd = sum(past) / len(past), sample_deviation(past)
                    if sd > 0 and value > mean + z * sd:
                        out.append((window_start, tower_id, name, float(value), mean, sd,
                                    (float(value) - mean) / sd))
                history[name] = (history[name] + [None if pd.isna(value) else float(value)])[-lookback:]
        state.update((history["latency"], history["packet_loss"]))
        yield pd.DataFrame(out, columns=[f.name for f in ABNORMAL_SCHEMA.fields])

    return flag


def start_abnormal_towers(spark: SparkSession, layout: Layout, lookback: int = 10, z: float = 3.0,
                          min_history: int = 5, **trigger) -> StreamingQuery:
    """Gold tower KPI -> abnormal tower flags, each emitted once as its window closes.

    Reads the append-only tower KPI table, whose rows reach a tower in window
    order, and keeps each tower's recent values as checkpointed state.
    """
    kpi = _read_stream(spark, layout.table("gold_tower_kpi"), layer_schema(spark, "gold_tower_kpi")).select(
        "window_start", "tower_id", "avg_latency_ms", "avg_packet_loss"
    )
    flags = kpi.groupBy("tower_id").applyInPandasWithState(
        abnormal_tower_flags(lookback, z, min_history),
        ABNORMAL_SCHEMA,
        _HISTORY_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return _start(flags, layout.table("abnormal_towers"), layout.checkpoint("abnormal_towers"), **trigger)


def run_medallion(spark: SparkSession, source: str, layout: Layout, delay: str = DELAY,
                  max_files_per_trigger: int | None = None) -> None:
    """Run the whole flow over what ``source`` holds now.

    Each query is an ``availableNow`` run: it consumes everything new since
    its checkpoint and stops, so calling this again picks up where it ended.
    Gold events and both KPI tables read the same table and are made side by side.
    """
    _run(start_bronze(spark, source, layout, max_files_per_trigger=max_files_per_trigger))
    _run_all(start_refine(spark, layout))
    _run_all([
        start_gold_events(spark, layout),
        start_tower_kpi(spark, layout, delay),
        start_time_kpi(spark, layout, delay),
    ])


def _run_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


MEDALLION_TABLES = ("bronze", "rejects", "silver", "gold_events", "gold_tower_kpi", "gold_time_kpi")


def table_counts(spark: SparkSession, layout: Layout, tables=MEDALLION_TABLES) -> DataFrame:
    """``(table_name, rows)`` of the written tables (each read through its commit log)."""
    counts = None
    for name in tables:
        one = read_layer(spark, layout, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts
