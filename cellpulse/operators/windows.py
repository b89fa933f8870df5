"""Tumbling publish-time windows and the KPI tables built on them.

Windows follow the broker's publish time (``publish_ts``); the payload's own
clock only supplies the time-of-day keys.  Windows are epoch-aligned
``[start, start + 60 s)``, so 12:01:00 opens the window 12:01-12:02.

Every KPI is one ``groupBy(...).agg(...)``: Spark aggregates partially in
each task before the shuffle, so a hot key (one tower carrying a large share
of traffic, or the single time-of-day key of live traffic) never sends its
rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.measures import KPI_COLUMNS, kpi_aggregates
from cellpulse.functions.text import province_key, technology_key
from cellpulse.functions.timestamps import floor_to_hour

WINDOW = "60 seconds"
TIME_KEYS = ("hour", "day_of_week", "is_peak_hour")


def window_of(ts: str = "publish_ts", length: str = WINDOW) -> Column:
    """The tumbling window struct ``(start, end)`` of time column ``ts``."""
    return F.window(ts, length)


def tumbling_windows(valid: DataFrame, length: str = WINDOW) -> DataFrame:
    """``(message_id, tower_id, publish_ts, window_start, window_end)`` per valid event."""
    w = window_of("publish_ts", length)
    return valid.select(
        "message_id",
        "tower_id",
        "publish_ts",
        w["start"].alias("window_start"),
        w["end"].alias("window_end"),
    )


def window_kpi(silver: DataFrame, keys: list[Column | str], length: str = WINDOW) -> DataFrame:
    """The seven measures per publish window and ``keys``.

    ``silver`` may hold rejected messages too, told by their ``reject_reason`` and
    with NULL keys, so that a stream's watermark sees every message.  Their
    groups are dropped after the aggregation; a filter before it would be moved
    below the watermark.
    """
    if "reject_reason" in silver.columns:
        mixed = silver.groupBy(window_of("publish_ts", length).alias("window"), *keys).agg(
            *kpi_aggregates(), F.count("reject_reason").alias("_rejected")
        )
        return _window_columns(mixed.where("_rejected = 0").drop("_rejected"))
    grouped = silver.groupBy(window_of("publish_ts", length).alias("window"), *keys)
    return _window_columns(grouped.agg(*kpi_aggregates()))


def _window_columns(out: DataFrame) -> DataFrame:
    names = [c for c in out.columns if c != "window" and c not in KPI_COLUMNS]
    return out.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *names,
        *KPI_COLUMNS,
    )


def tower_kpi(silver: DataFrame, length: str = WINDOW) -> DataFrame:
    """Per publish window and ``tower_id`` (exact string), the seven measures."""
    return window_kpi(silver, ["tower_id"], length)


def time_kpi(silver: DataFrame, length: str = WINDOW) -> DataFrame:
    """Per publish window and payload time-of-day key, the seven measures."""
    return window_kpi(silver, list(TIME_KEYS), length)


def province_kpi(silver: DataFrame, length: str = WINDOW) -> DataFrame:
    """Per publish window and unified province spelling, the seven measures."""
    return window_kpi(
        silver, [province_key(F.col("province")).alias("province_key")], length
    ).drop("window_end")


def technology_kpi(silver: DataFrame, length: str = WINDOW) -> DataFrame:
    """Per publish window and unified radio technology, the seven measures."""
    return window_kpi(
        silver, [technology_key(F.col("technology")).alias("technology_key")], length
    ).drop("window_end")


def tower_hourly_kpi(silver: DataFrame) -> DataFrame:
    """Per tower and UTC publish hour, the seven measures over its events."""
    return silver.groupBy(
        floor_to_hour(F.col("publish_ts")).alias("publish_hour"), "tower_id"
    ).agg(*kpi_aggregates())


def day_hour_profile(silver: DataFrame) -> DataFrame:
    """The seven measures per payload weekday and hour over the whole input."""
    return silver.groupBy("day_of_week", "hour", "is_peak_hour").agg(*kpi_aggregates())
