"""The seven KPI measures, with means that do not depend on row order.

A floating-point sum depends on the order rows are added, so two runs (or
two engines) can disagree in the last bit and round a mean that sits on a
half-hundredth differently.  Metrics are therefore summed as decimals with
twelve places, exactly and mergeably, so partial aggregation still happens
map-side.  Only values of 1e15 and more, which no decimal sum could hold, and
non-finite ones are added as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellpulse.functions.rounding import round_half_even

# Metrics averaged by every KPI table, with their output names.
KPI_METRICS = (
    ("download_mb", "avg_download_mb"),
    ("upload_mb", "avg_upload_mb"),
    ("latency_ms", "avg_latency_ms"),
    ("packet_loss", "avg_packet_loss"),
    ("signal_strength_dbm", "avg_signal_strength_dbm"),
    ("total_throughput", "avg_total_throughput"),
)
KPI_COLUMNS = ("event_count",) + tuple(out for _, out in KPI_METRICS)

_LARGEST = 1e15


def usual_decimal(c: Column) -> Column:
    """A double as an exactly summable decimal; NULL for values too large to be one."""
    return F.when(F.abs(c) < _LARGEST, c.cast("decimal(38,12)"))


def exact_sum(col: str | Column) -> Column:
    """Order-independent sum of a double column (aggregate expression)."""
    c = F.col(col) if isinstance(col, str) else col
    usual = F.abs(c) < _LARGEST
    exact = F.sum(usual_decimal(c)).cast("double")
    beyond = F.sum(F.when(~usual, c))
    return F.when(beyond.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + beyond)


def exact_mean(col: str | Column) -> Column:
    """Order-independent mean of a double column (aggregate expression)."""
    c = F.col(col) if isinstance(col, str) else col
    return exact_sum(c) / F.count(c)


def kpi_aggregates() -> list[Column]:
    """``event_count`` and the six means rounded to 2 places, half to even."""
    return [F.count(F.lit(1)).alias("event_count")] + [
        round_half_even(exact_mean(metric), 2).alias(out) for metric, out in KPI_METRICS
    ]


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double (NULL when ``whole`` is 0)."""
    return F.try_divide(part.cast("double"), whole.cast("double"))
