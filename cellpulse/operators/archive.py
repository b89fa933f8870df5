"""The Bronze text archive: auditing its files and replaying them into Silver.

Archive files hold one payload per line and name the 60-second publish
window of all their lines (``raw_data-<start>-<end>-<shard>-of-<n>.json``).
A pretty-printed payload is split over several lines, which are fragments
and fail validation as malformed; so do blank lines.  A line identical to
the line before it in the same file is a repeated write.

Repeats are found by joining each line to its predecessor on
``(file_name, line_no - 1)``: an equi-join on both keys spreads even a huge
file over many tasks, where a window over the file would not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.measures import kpi_aggregates
from cellpulse.functions.timestamps import CLOCK_EVENT_TIME, CLOCK_LOCAL, utc_text_to_timestamp
from cellpulse.operators.enrich import enrich
from cellpulse.operators.validation import VALID_COLUMNS, judge, parse

_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?Z"
FILE_WINDOW_PATTERN = rf"raw_data-({_ISO})-({_ISO})-"


def file_window(file_name: str = "file_name"):
    """``(window_start, window_end)`` columns read from an archive file name."""
    name = F.col(file_name)
    return (
        utc_text_to_timestamp(F.regexp_extract(name, FILE_WINDOW_PATTERN, 1)).alias("window_start"),
        utc_text_to_timestamp(F.regexp_extract(name, FILE_WINDOW_PATTERN, 2)).alias("window_end"),
    )


def _digest(line: str = "line"):
    return F.unhex(F.sha2(F.col(line), 256))


def repeated_lines(archive: DataFrame) -> DataFrame:
    """``(file_name, line_no)`` of lines equal to the previous line of their file.

    Lines are compared by their SHA-256 digest, so the self-join shuffles a
    32-byte digest per line instead of the line itself, and parses nothing.
    """
    lines = archive.select("file_name", "line_no", _digest().alias("digest"))
    previous = lines.withColumn("line_no", F.col("line_no") + 1)
    return lines.join(previous, ["file_name", "line_no", "digest"], "left_semi").drop("digest")


def judge_lines(archive: DataFrame) -> DataFrame:
    """Each archive line parsed and judged as a message text."""
    return judge(parse(archive, text="line"), text="line")


def archive_file_audit(archive: DataFrame) -> DataFrame:
    """Per archive file: its window, lines, blanks, valid, rejected and repeated lines."""
    blank = F.col("line").rlike(r"^\s*\z")
    per_file = judge_lines(archive).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid_lines"),
        F.count_if(~blank & F.col("reject_reason").isNotNull()).alias("rejected_lines"),
    )
    repeats = repeated_lines(archive).groupBy("file_name").agg(F.count(F.lit(1)).alias("_repeats"))
    return per_file.join(repeats, "file_name", "left").select(
        "file_name",
        *file_window(),
        "lines",
        "blank_lines",
        "valid_lines",
        "rejected_lines",
        F.coalesce("_repeats", F.lit(0)).cast("bigint").alias("repeated_lines"),
    )


PLACE_COLUMNS = ("file_name", "line_no", "window_start", "window_end")


def judge_archive(archive: DataFrame) -> DataFrame:
    """Archive lines judged, repeats left out, with the window of their file.

    Store the result before ``split_replay``, so that each line is parsed once.
    """
    judged = judge_lines(archive).join(repeated_lines(archive), ["file_name", "line_no"], "left_anti")
    return judged.select(
        "file_name", "line_no", *file_window(), *[c for c in VALID_COLUMNS if c not in ("message_id", "publish_ts")],
        CLOCK_LOCAL, CLOCK_EVENT_TIME, "reject_reason",
        F.when(F.col("reject_reason").isNotNull(), F.col("line")).alias("raw_text"),
    )


def split_replay(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(silver, rejects)`` rebuilt from judged archive lines.

    Silver rows carry the window of their file (``window_start``,
    ``window_end``) and their place (``file_name``, ``line_no``); an archive
    line has no broker ``message_id`` or ``publish_ts``, so those are NULL.
    """
    valid = judged.where(F.col("reject_reason").isNull()).select(
        "*",
        F.lit(None).cast("bigint").alias("message_id"),
        F.lit(None).cast("timestamp").alias("publish_ts"),
    )
    silver = enrich(valid.drop("reject_reason", "raw_text"), keep=PLACE_COLUMNS)
    rejects = judged.where(F.col("reject_reason").isNotNull()).select(
        *PLACE_COLUMNS, "reject_reason", "raw_text"
    )
    return silver, rejects


def replayed_tower_kpi(replayed_silver: DataFrame) -> DataFrame:
    """Tower KPI rows per archive window, shards of one window combined."""
    return replayed_silver.groupBy("window_start", "window_end", "tower_id").agg(
        *kpi_aggregates()
    )

