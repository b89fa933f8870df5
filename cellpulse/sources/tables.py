"""Declared schemas and readers of the raw telemetry tables.

Nothing is inferred: every read, batch or stream, uses the declared schema,
so a malformed file fails loudly instead of silently changing types.
Tables are Parquet, one directory (or file) per table under a base folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Broker messages: one row per delivery.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("data", T.BinaryType()),
    ]
)

# Text archive of earlier Bronze files: one row per line.
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Tower master data: one row per version of a tower's attributes.
REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("tower_id", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("technology", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
    ]
)

# Rows as a Kafka source gives them.
BROKER_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

MESSAGES = "tower_messages"
ARCHIVE = "bronze_archive"
REGISTRY = "tower_registry"

SCHEMAS = {MESSAGES: MESSAGE_SCHEMA, ARCHIVE: ARCHIVE_SCHEMA, REGISTRY: REGISTRY_SCHEMA}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (``name.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one raw table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker messages ``(message_id, publish_ts, data)``, one row per delivery."""
    return read_table(spark, tables_dir, MESSAGES)


def read_messages_in_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with their position of arrival: ``file_path`` and ``row_index``.

    Arrival order is row order within each file of the table.
    """
    return (
        spark.read.schema(MESSAGE_SCHEMA)
        .parquet(table_path(tables_dir, MESSAGES))
        .select(
            "*",
            "_metadata.file_path",
            "_metadata.row_index",
        )
    )


def read_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive text lines ``(file_name, line_no, line)``."""
    return read_table(spark, tables_dir, ARCHIVE)


def read_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tower registry versions ``(tower_id, province, technology, valid_from)``."""
    return read_table(spark, tables_dir, REGISTRY)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (asked of Hadoop's file system API).

    Sessions without a local JVM gateway cannot ask; the path is then taken
    to be a folder.
    """
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()
    except Exception:
        return False


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of broker messages stored as Parquet under ``path``.

    ``path`` is a folder that receives new files, or a single file (then its
    folder is watched for that file name only).  Any broker source fits the
    same shape once normalised to ``(message_id, publish_ts, data)``, e.g.
    Kafka's offset, timestamp and value.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_broker_rows(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of broker rows stored as Parquet under the folder ``path``."""
    reader = spark.readStream.schema(BROKER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def broker_messages(rows: DataFrame, topic: str, partitions: int) -> DataFrame:
    """The messages of one topic, numbered by where the broker keeps them.

    ``rows`` has the columns of ``BROKER_SCHEMA``, as ``spark.readStream`` gives
    them for the format ``kafka``.  ``message_id`` is ``offset * partitions +
    partition``, so it is unique within the topic and leads back to both.
    ``partitions`` must stay the same for a deployment: choose the most the
    topic may ever have.  A higher partition number fails the query.  A NULL
    value is kept as an empty message.
    """
    known = F.when(F.col("partition") < partitions, F.col("partition")).otherwise(
        F.raise_error(F.lit(f"more than {partitions} partitions in topic {topic}")).cast("int"))
    return rows.where(F.col("topic") == topic).select(
        (F.col("offset") * partitions + known).alias("message_id"),
        F.col("timestamp").alias("publish_ts"),
        F.coalesce("value", F.lit(b"")).alias("data"),
    )


def broker_position(message_id: str, partitions: int) -> list[Column]:
    """``partition`` and ``offset`` of the message that ``broker_messages`` numbered."""
    return [
        F.pmod(F.col(message_id), F.lit(partitions)).cast("int").alias("partition"),
        F.expr(f"{message_id} div {partitions}").alias("offset"),
    ]
