"""Rejected messages whose values are beyond doubt.

Two encoding faults can be undone without guessing: a byte-order mark in front of
the payload, and a metric sent as a string that holds one JSON number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.payload import JSON_OPTIONS, METRIC_FIELDS
from cellpulse.functions.timestamps import CLOCK_EVENT_TIME, CLOCK_LOCAL
from cellpulse.operators.enrich import SILVER_COLUMNS, enrich
from cellpulse.operators.validation import VALID_COLUMNS, judge, parse

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_JSON_NUMBER = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_AS_TEXT = ", ".join(f"{name} string" for name in METRIC_FIELDS)


def recovered_messages(rejects: DataFrame) -> DataFrame:
    """Silver rows of the rejects that pass every rule once repaired, and why each was rejected.

    ``rejects`` has ``message_id``, ``publish_ts``, ``reject_reason`` and ``raw_text``.
    One leading byte-order mark goes, and ``"12.5"`` counts as 12.5; ``"12,5"``,
    ``" 12.5"`` and ``"NaN"`` stay as they are.  Of a repeated key the last value counts.
    """
    mended = rejects.where("raw_text is not null").select(
        "message_id", "publish_ts", F.col("reject_reason").alias("rejected_for"),
        F.regexp_replace("raw_text", _BYTE_ORDER_MARK, "").alias("text"),
    )
    parsed = parse(mended)
    parsed = parsed.select("*", F.explode(F.array(F.from_json("text", _AS_TEXT, JSON_OPTIONS))).alias("_sent"))
    parsed = parsed.withColumns({
        name: F.coalesce(name, F.when(F.col(f"_sent.{name}").rlike(_JSON_NUMBER), F.col(f"_sent.{name}").try_cast("double")))
        for name in METRIC_FIELDS
    })
    valid = judge(parsed).where("reject_reason is null").select("rejected_for", *VALID_COLUMNS, CLOCK_LOCAL, CLOCK_EVENT_TIME)
    return enrich(valid, keep=("rejected_for",)).select(F.col("rejected_for").alias("reject_reason"), *SILVER_COLUMNS)
