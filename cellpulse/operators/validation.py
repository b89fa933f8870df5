"""Bronze to validated events: decode, parse, judge, and split.

The expensive step is parsing JSON, so it runs map-side on each delivery
and the result is narrowed to typed columns before anything is shuffled.
Broker redeliveries (rows repeating a ``message_id``) are identical, so they
are removed after narrowing, by an aggregate on ``message_id`` whose
map-side partial step already collapses copies that meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.payload import (
    METRIC_FIELDS,
    PAYLOAD_FIELDS,
    payload_array,
    payload_fields,
)
from cellpulse.functions.timestamps import CLOCK_EVENT_TIME, CLOCK_LOCAL, CLOCK_VALID, with_payload_clock

# Quality rules, in the order that decides a message's reject_reason.
REJECT_REASONS = (
    "malformed",
    "missing_field",
    "negative_value",
    "out_of_range",
    "non_finite",
    "bad_timestamp",
)
NON_NEGATIVE_METRICS = ("download_mb", "upload_mb", "latency_ms", "packet_loss")
LOSS_RANGE = (0.0, 100.0)
SIGNAL_RANGE = (-150.0, -30.0)

PARSED_COLUMNS = ("message_id", "publish_ts", "is_object") + PAYLOAD_FIELDS
VALID_COLUMNS = ("message_id", "publish_ts") + PAYLOAD_FIELDS


def unique_messages(df: DataFrame) -> DataFrame:
    """One row per ``message_id``.

    Rows sharing a ``message_id`` are identical copies, and so is everything
    derived from them, so a whole-row ``distinct`` removes them.  Unlike
    ``dropDuplicates(["message_id"])``, whose ``first()`` over strings forces a
    sort-based aggregate, it runs as a hash aggregate with a map-side step.
    """
    return df.distinct()


def decode(messages: DataFrame) -> DataFrame:
    """Add ``text``: ``data`` as strict UTF-8, NULL when not valid UTF-8.

    A byte-order mark stays as U+FEFF; nothing is trimmed or normalised.
    """
    return messages.withColumn("text", F.try_validate_utf8(F.col("data").cast("string")))


def decode_messages(messages: DataFrame) -> DataFrame:
    """``(message_id, publish_ts, text)``, one row per message."""
    return decode(unique_messages(messages.select("message_id", "publish_ts", "data"))).select(
        "message_id", "publish_ts", "text"
    )


def parse(decoded: DataFrame, text: str = "text") -> DataFrame:
    """Add ``is_object`` and the eleven typed payload fields parsed from ``text``.

    ``from_json`` runs once per row inside a generator: filters on the
    parsed fields cannot be pushed below a generator, so the optimizer never
    copies the parse into each predicate.  Fields are then read from the
    parsed array by a projection.
    """
    cols = [c for c in decoded.columns if c not in PAYLOAD_FIELDS and c != "is_object"]
    return decoded.select(
        *cols, F.explode(F.array(payload_array(F.col(text)))).alias("_payload")
    ).select(*cols, *payload_fields(F.col("_payload"), F.col(text)))


def parse_events(decoded: DataFrame) -> DataFrame:
    """Typed payload fields of each decoded message, validity not judged."""
    return parse(decoded).select(*PARSED_COLUMNS)


def _any(cols: list[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(c, F.lit(False))
    return out


def rule_flags(parsed: DataFrame, text: str = "text") -> dict[str, Column]:
    """The six quality rules as boolean columns over a parsed frame.

    The frame must carry the payload clock columns (``with_payload_clock``).
    """
    malformed = F.col(text).isNull() | ~F.col("is_object")
    missing = _any([F.col(f).isNull() for f in PAYLOAD_FIELDS])
    negative = _any([F.col(f) < 0 for f in NON_NEGATIVE_METRICS])
    loss, signal = F.col("packet_loss"), F.col("signal_strength_dbm")
    out_of_range = _any(
        [
            F.isnan(loss) | ~loss.between(*LOSS_RANGE),
            F.isnan(signal) | ~signal.between(*SIGNAL_RANGE),
        ]
    )
    non_finite = _any(
        [F.isnan(F.col(f)) | (F.abs(F.col(f)) == float("inf")) for f in METRIC_FIELDS]
    )
    bad_timestamp = F.coalesce(~F.col(CLOCK_VALID), F.lit(False))
    judged = {
        "missing_field": missing,
        "negative_value": negative,
        "out_of_range": out_of_range,
        "non_finite": non_finite,
        "bad_timestamp": bad_timestamp,
    }
    flags = {"malformed": malformed}
    for name, rule in judged.items():
        flags[name] = ~malformed & rule
    return flags


def reject_reason_of(flags: dict[str, Column]) -> Column:
    """First failing rule in ``REJECT_REASONS`` order, NULL for a valid message."""
    out = None
    for name in REJECT_REASONS:
        out = (F.when(flags[name], F.lit(name)) if out is None
               else out.when(flags[name], F.lit(name)))
    return out


def judge(parsed: DataFrame, text: str = "text") -> DataFrame:
    """Add the six rule flags, ``reject_reason`` and the payload clock columns.

    ``reject_reason`` comes out of a one-row generator.  A filter on it (such
    as keeping valid rows) therefore stays above the projections that read
    the timestamp and judge the rules, instead of being pushed below them
    with all of their expressions copied into its predicate.
    """
    parsed = with_payload_clock(parsed)
    flags = rule_flags(parsed, text)
    flagged = parsed.select("*", *[flags[n].alias(n) for n in REJECT_REASONS])
    reason = reject_reason_of({n: F.col(n) for n in REJECT_REASONS})
    return flagged.select("*", F.explode(F.array(reason)).alias("reject_reason"))


def validation_flags(parsed: DataFrame) -> DataFrame:
    """``message_id`` and the six rule flags, each judged on its own."""
    return judge(parsed).select("message_id", *REJECT_REASONS)


def judged_messages(messages: DataFrame) -> DataFrame:
    """Every delivery decoded, parsed and judged (redeliveries not yet removed)."""
    return judge(parse(decode(messages)))


def outcomes(messages: DataFrame) -> DataFrame:
    """``(message_id, publish_ts, reject_reason)`` per message; reason NULL if valid."""
    return unique_messages(
        judged_messages(messages).select("message_id", "publish_ts", "reject_reason")
    )


def reject_reasons(messages: DataFrame) -> DataFrame:
    """The reject table: ``(message_id, publish_ts, reject_reason, raw_text)``."""
    return unique_messages(
        judged_messages(messages)
        .where(F.col("reject_reason").isNotNull())
        .select("message_id", "publish_ts", "reject_reason", F.col("text").alias("raw_text"))
    )


def valid_rows(judged: DataFrame, keep_clock: bool = False) -> DataFrame:
    """The valid rows of a judged frame, as typed event columns.

    With ``keep_clock`` the payload clock columns stay, so enrichment does not
    read the timestamp text again.
    """
    extra = (CLOCK_LOCAL, CLOCK_EVENT_TIME) if keep_clock else ()
    return judged.where(F.col("reject_reason").isNull()).select(*VALID_COLUMNS, *extra)


def valid_events(messages: DataFrame, keep_clock: bool = False) -> DataFrame:
    """Messages passing every rule: ``message_id``, ``publish_ts`` and the eleven fields."""
    return unique_messages(valid_rows(judged_messages(messages), keep_clock))
