"""The running stream archived as text, one folder per publish window.

Bronze goes out as raw payload text and Silver as JSON lines, each by a streaming
query with a text file sink: windows are named in the files' paths, each batch adds
files, and the sink's commit log keeps a batch that is written again after a failure
from showing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellpulse.operators.enrich import SILVER_COLUMNS
from cellpulse.operators.validation import decode
from cellpulse.operators.windows import window_of
from cellpulse.sources.sinks import LINE_SEPARATOR, read_text_by_window, to_json_line, window_label
from cellpulse.streaming.medallion import Layout, layer_schema, read_layer, silver_of

ARCHIVES = ("bronze", "silver")
FILES_PER_WINDOW = 4  # that one batch adds; a busy window is shared out among as many tasks


def _lines(messages: DataFrame, archive: str) -> DataFrame:
    """``(message_id, publish_ts, value)``: what a message leaves in an archive."""
    if archive == "silver":
        silver = silver_of(messages)
        return silver.select("message_id", "publish_ts", to_json_line(silver, list(SILVER_COLUMNS)).alias("value"))
    return decode(messages).where(F.col("text").isNotNull()).select("message_id", "publish_ts", F.col("text").alias("value"))


def _source(archive: str) -> str:
    return "judged" if archive == "silver" else "bronze"


def start_archives(spark: SparkSession, layout: Layout, files_per_window: int = FILES_PER_WINDOW) -> list[StreamingQuery]:
    """Bronze and judged messages -> text files by publish window, late messages included."""
    queries = []
    for archive in ARCHIVES:
        name = f"archive_{archive}"
        table = spark.readStream.schema(layer_schema(spark, _source(archive))).parquet(layout.table(_source(archive)))
        w = window_of()
        lines = _lines(table, archive).select("value", window_label(w["start"], w["end"]).alias("window"), "message_id")
        spread = lines.repartition("window", F.pmod("message_id", F.lit(files_per_window))).select("value", "window")
        queries.append(
            spread.writeStream.format("text").partitionBy("window").option("lineSep", LINE_SEPARATOR)
            .option("checkpointLocation", layout.checkpoint(name)).trigger(availableNow=True).start(layout.table(name))
        )
    return queries


def archive_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Per archive and publish window: messages archived, and lines read back from its files."""
    counts = None
    for archive in ARCHIVES:
        messages = _lines(read_layer(spark, layout, _source(archive)), archive)
        sent = messages.groupBy(window_of()["start"].alias("window_start")).agg(F.count(F.lit(1)).alias("message_count"))
        lines = read_text_by_window(spark, layout.table(f"archive_{archive}"))
        held = lines.groupBy("window_start").agg(F.count(F.lit(1)).alias("line_count"))
        one = sent.join(held, "window_start", "left").select(
            F.lit(archive).alias("archive"), "window_start", "message_count", F.coalesce("line_count", F.lit(0)).alias("line_count"))
        counts = one if counts is None else counts.unionByName(one)
    return counts
