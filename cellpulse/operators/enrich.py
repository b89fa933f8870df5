"""Silver: valid events enriched with quality classes and time features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.rounding import round_half_even
from cellpulse.functions.timestamps import CLOCK_EVENT_TIME, CLOCK_LOCAL, with_payload_clock
from cellpulse.operators.validation import judged_messages, unique_messages, valid_rows

# Class boundaries; in every ladder the first matching rung wins.
SIGNAL_LEVELS = ((-75.0, "Excellent"), (-90.0, "Good"))  # signal >= bound
LATENCY_CATEGORIES = ((20.0, "Low"), (50.0, "Medium"))  # latency < bound
LOSS_CATEGORIES = ((0.5, "Low"), (2.0, "Medium"))  # loss < bound
# network_quality: (class, min download, max latency, max loss)
QUALITY_CLASSES = (("Excellent", 300.0, 15.0, 0.5), ("Good", 100.0, 40.0, 1.0))
PEAK_HOURS = (18, 22)  # inclusive, on the payload's wall clock

SILVER_COLUMNS = (
    "message_id",
    "publish_ts",
    "event_id",
    "subscriber_id",
    "tower_id",
    "province",
    "technology",
    "download_mb",
    "upload_mb",
    "latency_ms",
    "packet_loss",
    "signal_strength_dbm",
    "signal_level",
    "latency_category",
    "packet_loss_category",
    "network_quality",
    "throughput_ratio",
    "total_throughput",
    "upload_ratio",
    "hour",
    "day_of_week",
    "is_peak_hour",
    "event_time",
)


def signal_level(signal: Column) -> Column:
    (b1, l1), (b2, l2) = SIGNAL_LEVELS
    return F.when(signal >= b1, l1).when(signal >= b2, l2).otherwise("Poor")


def latency_category(latency: Column) -> Column:
    (b1, l1), (b2, l2) = LATENCY_CATEGORIES
    return F.when(latency < b1, l1).when(latency < b2, l2).otherwise("High")


def packet_loss_category(loss: Column) -> Column:
    (b1, l1), (b2, l2) = LOSS_CATEGORIES
    return F.when(loss < b1, l1).when(loss < b2, l2).otherwise("High")


def network_quality(download: Column, latency: Column, loss: Column) -> Column:
    out = None
    for name, min_down, max_latency, max_loss in QUALITY_CLASSES:
        test = (download >= min_down) & (latency <= max_latency) & (loss <= max_loss)
        out = F.when(test, name) if out is None else out.when(test, name)
    return out.otherwise("Poor")


def enrich(valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add the ten derived Silver columns and ``event_time`` to valid events.

    Reads the payload clock columns when the frame carries them (see
    ``valid_events(..., keep_clock=True)``), else derives them.  Columns
    named in ``keep`` are carried in front of the Silver columns.
    """
    if CLOCK_LOCAL not in valid.columns:
        valid = with_payload_clock(valid)
    download, upload = F.col("download_mb"), F.col("upload_mb")
    local = F.col(CLOCK_LOCAL)
    hour = F.hour(local).cast("bigint")
    derived = {
        "signal_level": signal_level(F.col("signal_strength_dbm")),
        "latency_category": latency_category(F.col("latency_ms")),
        "packet_loss_category": packet_loss_category(F.col("packet_loss")),
        "network_quality": network_quality(download, F.col("latency_ms"), F.col("packet_loss")),
        "throughput_ratio": round_half_even(
            F.when(upload > 0, download / upload), 2
        ),
        "total_throughput": download + upload,
        "upload_ratio": round_half_even(F.when(download > 0, upload / download), 4),
        "hour": hour,
        "day_of_week": F.date_format(local, "EEEE"),
        "is_peak_hour": hour.between(*PEAK_HOURS),
        "event_time": F.col(CLOCK_EVENT_TIME),
    }
    return valid.select(
        *keep, *[derived[c].alias(c) if c in derived else F.col(c) for c in SILVER_COLUMNS]
    )


def silver_events(messages: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Silver rows, one per valid message, from raw broker messages.

    Enrichment runs map-side on every delivery; redeliveries are removed
    last, over ``message_id`` and the requested ``columns`` only (all Silver
    columns by default).  A report that needs five columns thus shuffles five
    columns through the de-duplication, not the whole Silver row.
    """
    judged = judged_messages(messages)
    enriched = enrich(valid_rows(judged, keep_clock=True))
    wanted = SILVER_COLUMNS if columns is None else ("message_id",) + tuple(
        c for c in columns if c != "message_id"
    )
    return unique_messages(enriched.select(*wanted))
