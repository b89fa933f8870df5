"""Data-quality views of the message stream: rejects, drift, repeats, lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.payload import PAYLOAD_FIELDS
from cellpulse.functions.timestamps import (
    CLOCK_VALID,
    floor_to_hour,
    timestamp_form,
    with_payload_clock,
)
from cellpulse.functions.measures import KPI_COLUMNS, KPI_METRICS, exact_sum, kpi_aggregates, share
from cellpulse.operators.validation import (
    REJECT_REASONS,
    decode,
    judged_messages,
    outcomes,
    parse,
    unique_messages,
)
from cellpulse.operators.windows import window_of


def _reason_counts() -> list[Column]:
    return [F.count_if(F.col("reject_reason") == r).alias(r) for r in REJECT_REASONS]


def reject_summary(messages: DataFrame) -> DataFrame:
    """Rejected messages per UTC publish hour and reason, with their share."""
    per_hour = outcomes(messages).groupBy(
        floor_to_hour(F.col("publish_ts")).alias("publish_hour")
    ).agg(F.count(F.lit(1)).alias("messages"), *_reason_counts())
    stacked = per_hour.select(
        "publish_hour",
        "messages",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(r).alias("reject_reason"), F.col(r).alias("rejected"))
                    for r in REJECT_REASONS
                ]
            )
        ),
    )
    return stacked.where(F.col("rejected") > 0).select(
        "publish_hour",
        "reject_reason",
        "rejected",
        "messages",
        share(F.col("rejected"), F.col("messages")).alias("share"),
    )


def reconcile_layers(judged: DataFrame) -> DataFrame:
    """Per publish window: Bronze messages, Silver rows, rejects and reasons.

    Works on any frame of one row per message with ``publish_ts`` and
    ``reject_reason`` (batch or stream).
    """
    counted = judged.groupBy(window_of().alias("window")).agg(
        F.count(F.lit(1)).alias("bronze"),
        F.count_if(F.col("reject_reason").isNull()).alias("silver"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        *_reason_counts(),
    )
    return counted.select(
        F.col("window.start").alias("window_start"),
        "bronze",
        "silver",
        "rejected",
        *REJECT_REASONS,
    )


def layer_reconciliation(messages: DataFrame) -> DataFrame:
    """Per publish window, Bronze messages against Silver rows and rejects."""
    return reconcile_layers(outcomes(messages))


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Broker messages delivered more than once, with their delivery count."""
    return (
        messages.groupBy("message_id")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min("publish_ts").alias("publish_ts"))
        .where(F.col("deliveries") >= 2)
    )


def duplicate_event_ids(messages: DataFrame) -> DataFrame:
    """Event ids held by two or more valid messages, and whether the copies match.

    Payload bytes are compared through their SHA-256 digest, carried with
    the narrow event columns instead of the payload itself.
    """
    valid = judged_messages(messages).where(F.col("reject_reason").isNull())
    copies = unique_messages(
        valid.select(
            "message_id",
            "event_id",
            "publish_ts",
            F.unhex(F.sha2(F.col("data"), 256)).alias("_digest"),
        )
    )
    return (
        copies.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("publish_ts").alias("first_publish_ts"),
            F.max("publish_ts").alias("last_publish_ts"),
            (F.min("_digest") == F.max("_digest")).alias("same_payload"),
        )
        .where(F.col("copies") >= 2)
    )


def oversized_messages(messages: DataFrame, limit: int = 4096) -> DataFrame:
    """Messages whose payload is longer than ``limit`` bytes, with their outcome.

    The length test runs first, so only oversized payloads are parsed.
    """
    big = messages.where(F.octet_length("data") > limit)
    judged = judged_messages(big)
    return unique_messages(
        judged.select(
            "message_id",
            "publish_ts",
            F.octet_length("data").cast("bigint").alias("bytes"),
            "reject_reason",
        )
    )


def timestamp_forms(messages: DataFrame) -> DataFrame:
    """How many messages use each payload timestamp form."""
    parsed = parse(decode(messages)).where(
        F.col("is_object") & F.col("timestamp").isNotNull()
    )
    stamped = unique_messages(parsed.select("message_id", "timestamp"))
    clocked = with_payload_clock(stamped)
    return clocked.groupBy(
        timestamp_form(F.col("timestamp"), F.col(CLOCK_VALID)).alias("form")
    ).agg(F.count(F.lit(1)).alias("messages"))


def unknown_payload_keys(messages: DataFrame) -> DataFrame:
    """Top-level payload keys outside the eleven known fields, per message count.

    Keys are listed map-side and only the (short) unknown ones travel with
    the message id through the de-duplication.
    """
    parsed = parse(decode(messages)).where(F.col("is_object"))
    known = F.array(*[F.lit(f) for f in PAYLOAD_FIELDS])
    text = F.col("text")
    # json_object_keys rejects the bare NaN/Infinity tokens that payloads may
    # carry, so those values are replaced by 0 first (keys are unaffected).
    has_token = (F.instr(text, "NaN") > 0) | (F.instr(text, "Infinity") > 0)
    listable = F.when(
        has_token,
        F.regexp_replace(text, r"([:\[,]\s*)-?(NaN|Infinity)(?=\s*[,}\]])", "$10"),
    ).otherwise(text)
    keys = F.array_distinct(F.json_object_keys(listable))
    unknown = F.filter(keys, lambda k: ~F.array_contains(known, k))
    per_message = unique_messages(
        parsed.select("message_id", unknown.alias("_keys")).where(F.size("_keys") > 0)
    )
    return per_message.select(F.explode("_keys").alias("key_name")).groupBy("key_name").agg(
        F.count(F.lit(1)).alias("messages")
    )


def late_messages(
    positioned: DataFrame, delay_seconds: int = 60, chunk_rows: int = 1_000_000
) -> DataFrame:
    """Messages that arrive after the watermark has closed their 60-second window.

    ``positioned`` holds messages with ``file_path`` and ``row_index`` (their
    arrival order within a file).  Only the first delivery of a message counts,
    over all files.  The watermark at a counted row is the largest ``publish_ts``
    of the counted rows before it in its file, minus ``delay_seconds``.  It is a
    running maximum computed as a two-level prefix scan, so no task holds more
    than ``chunk_rows`` rows of one file.  Payloads are read again and judged
    for the late messages alone.
    """
    place = F.min(F.struct("file_path", "row_index")).alias("_first")
    rows = positioned.groupBy("message_id").agg(place, F.min("publish_ts").alias("publish_ts")).select(
        "message_id", "publish_ts", "_first.*",
        F.floor(F.col("_first.row_index") / chunk_rows).alias("_chunk"),
    )
    before = Window.partitionBy("file_path").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = rows.groupBy("file_path", "_chunk").agg(F.max("publish_ts").alias("_max")).select(
        "file_path", "_chunk", F.max("_max").over(before).alias("_earlier_chunks_max")
    )
    in_chunk = Window.partitionBy("file_path", "_chunk").orderBy("row_index").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running = rows.withColumn("_in_chunk_max", F.max("publish_ts").over(in_chunk)).join(
        earlier, ["file_path", "_chunk"]
    )
    seen_max = F.greatest("_earlier_chunks_max", "_in_chunk_max")
    w = window_of()
    late = running.select(
        "file_path",
        "row_index",
        w["start"].alias("window_start"),
        w["end"].alias("window_end"),
        (seen_max - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")).alias("watermark"),
    ).where(F.col("window_end") <= F.col("watermark"))
    judged = judged_messages(positioned.join(late, ["file_path", "row_index"]))
    return judged.select(
        "message_id", "publish_ts", "window_start", "watermark",
        F.col("reject_reason").isNull().alias("is_valid"),
    )


def tower_kpi_late_corrections(silver: DataFrame, late: DataFrame) -> DataFrame:
    """What late messages add to the tower KPIs, per closed window and tower.

    ``late`` is the result of ``late_messages``.  The ``late_`` sums are what a
    stream that drops late messages lacks; the KPI columns cover all events.
    """
    marks = late.where("is_valid").select("message_id", F.lit(True).alias("_late"))
    marked = silver.join(marks, "message_id", "left")
    w = F.col("window")
    return marked.groupBy(window_of().alias("window"), "tower_id").agg(
        F.count("_late").alias("late_event_count"),
        *[exact_sum(F.when(F.col("_late"), F.col(m))).alias(f"late_{m}") for m, _ in KPI_METRICS],
        *kpi_aggregates(),
    ).where(F.col("late_event_count") > 0).select(
        w["start"].alias("window_start"),
        w["end"].alias("window_end"),
        "tower_id",
        "late_event_count",
        *[f"late_{m}" for m, _ in KPI_METRICS],
        *KPI_COLUMNS,
    )
