"""Payload timestamps and zone-independent time arithmetic.

Payload times are ISO-8601 text.  They are read on their own wall clock:
``hour`` and ``day_of_week`` come from the written local time, while
``event_time`` is the instant (local time minus the written offset; no
offset means UTC).  Accepted text matches ``TIMESTAMP_PATTERN`` and must be
a real calendar date and clock time with an offset below 24 hours.

The helpers for publish times work on epoch microseconds, so results never
depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted payload timestamp forms: a date, optionally a time with optional
# fraction, optionally ``Z`` or a ``+hh:mm``/``-hh:mm`` offset.  ``\z`` (not
# ``$``) so that a trailing line break does not slip through.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?\z"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MINUTE = 60 * _MICROS_PER_SECOND
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


CLOCK_VALID, CLOCK_LOCAL, CLOCK_EVENT_TIME = "_ts_valid", "_ts_local", "event_time"


def with_payload_clock(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add the reading of payload timestamp text column ``ts``.

    ``_ts_valid`` is true for an accepted timestamp, false for a bad one and
    NULL when ``ts`` is NULL; ``_ts_local`` is the written wall clock as
    TIMESTAMP_NTZ (midnight for a date alone); ``event_time`` is the instant.
    The last two are NULL unless the text is valid.

    The pieces are built in three stacked projections.  Each is used several
    times by the next one, and Spark does not share such work between the
    branches of a CASE, so a single nested expression would repeat the regular
    expressions and the cast for every use.
    """
    t = F.col(ts)
    staged = df.select(
        "*",
        t.rlike(TIMESTAMP_PATTERN).alias("_ts_shaped"),
        F.concat(
            F.substring(t, 1, 10),
            F.lit(" "),
            F.coalesce(
                F.nullif(F.regexp_extract(t, r"^.{10}[T ](\d{2}:\d{2}:\d{2})", 1), F.lit("")),
                F.lit("00:00:00"),
            ),
            F.regexp_replace(
                F.regexp_extract(t, r"^.{19}(\.\d{1,6})", 1), r"^\.$", ""
            ),
        ).alias("_ts_text"),
        F.regexp_extract(t, r"(Z|[+-]\d{2}:\d{2})\z", 1).alias("_ts_zone"),
    )
    zone = F.col("_ts_zone")
    offset_minutes = F.when(zone.isin("", "Z"), F.lit(0)).otherwise(
        F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int"))
    )
    read = staged.select(
        *df.columns,
        F.when(F.col("_ts_shaped"), F.col("_ts_text").try_cast("timestamp_ntz")).alias("_ts_cast"),
        offset_minutes.alias("_ts_offset"),
        (F.substring(t, 1, 4) != "0000").alias("_ts_year_ok"),
    )
    local = F.col("_ts_cast")
    valid = (
        local.isNotNull() & F.col("_ts_year_ok") & (F.abs(F.col("_ts_offset")) < 24 * 60)
    )
    judged = read.select(
        *df.columns,
        F.when(t.isNotNull(), valid).alias(CLOCK_VALID),
        F.when(valid, local).alias(CLOCK_LOCAL),
        F.when(valid, F.col("_ts_offset")).alias("_ts_offset"),
    )
    return judged.select(
        *df.columns,
        CLOCK_VALID,
        CLOCK_LOCAL,
        F.timestamp_micros(
            wall_clock_micros(F.col(CLOCK_LOCAL))
            - F.col("_ts_offset").cast("bigint") * _MICROS_PER_MINUTE
        ).alias(CLOCK_EVENT_TIME),
    )


def wall_clock_micros(local: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to TIMESTAMP_NTZ ``local``, zone-free.

    Used once per row on an already materialised column: its five field
    reads share that column instead of re-deriving it.
    """
    days = F.datediff(F.to_date(local), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), local)  # seconds with micro fraction
    return (
        days * _MICROS_PER_DAY
        + F.hour(local).cast("bigint") * _MICROS_PER_HOUR
        + F.minute(local).cast("bigint") * _MICROS_PER_MINUTE
        + (seconds * _MICROS_PER_SECOND).cast("bigint")
    )


def timestamp_form(ts: Column, valid: Column) -> Column:
    """Name of the form of payload timestamp text ``ts`` (first match wins)."""
    return (
        F.when(~valid, F.lit("invalid"))
        .when(ts.rlike(r"^.{10}T\d{2}:\d{2}:\d{2}Z\z"), F.lit("utc_seconds"))
        .when(ts.rlike(r"^.{10}[T ]\d{2}:\d{2}:\d{2}\.\d+Z\z"), F.lit("utc_fraction"))
        .when(ts.rlike(r"[+-]\d{2}:\d{2}\z"), F.lit("offset"))
        .when(ts.rlike(r"^.{10} "), F.lit("space_separated"))
        .when(F.length(ts) == 10, F.lit("date_only"))
        .otherwise(F.lit("no_zone"))
    )


def _floor_micros(ts: Column, unit: int) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit)))


def floor_to_hour(ts: Column) -> Column:
    """``ts`` cut to the whole UTC hour."""
    return _floor_micros(ts, _MICROS_PER_HOUR)


GRAINS = {"minute": _MICROS_PER_MINUTE, "hour": _MICROS_PER_HOUR, "day": _MICROS_PER_DAY}


def floor_to_grain(ts: Column, grain: str) -> Column:
    """``ts`` cut to a UTC ``minute``, ``hour`` or ``day``."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}, not {grain!r}")
    return _floor_micros(ts, GRAINS[grain])


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of instant ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / float(_MICROS_PER_SECOND)


def utc_iso_seconds(ts: Column) -> Column:
    """``ts`` as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, fractions dropped."""
    seconds = F.floor(F.unix_micros(ts) / _MICROS_PER_SECOND)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    of_day = F.pmod(seconds, F.lit(86400))
    return F.concat(
        day.cast("string"),
        F.lit("T"),
        F.format_string(
            "%02d:%02d:%02d",
            (of_day / 3600).cast("int"),
            F.pmod((of_day / 60).cast("int"), F.lit(60)),
            F.pmod(of_day, F.lit(60)).cast("int"),
        ),
        F.lit("Z"),
    )


def parse_offset_minutes(offset: str) -> int:
    """Minutes east of UTC for a fixed offset such as ``+07:00`` or ``-03:30``."""
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    return sign * (int(hours) * 60 + int(minutes))


def hour_at_offset(ts: Column, offset: str) -> Column:
    """Hour of day (0-23) of instant ``ts`` on the clock of a fixed offset."""
    shifted = F.unix_micros(ts) + parse_offset_minutes(offset) * _MICROS_PER_MINUTE
    return F.floor(F.pmod(shifted, F.lit(_MICROS_PER_DAY)) / _MICROS_PER_HOUR).cast("bigint")


def utc_text_to_timestamp(text: Column) -> Column:
    """Instant of ISO text ending in ``Z`` (e.g. ``2026-03-06T13:00:00.000Z``).

    Read as a zone-free wall clock and shifted by nothing, which is much
    cheaper per row than a zoned string cast.
    """
    local = F.regexp_replace(text, r"Z\z", "").try_cast("timestamp_ntz")
    return F.timestamp_micros(wall_clock_micros(local))
