"""Subscriber reach and latency distribution per tower and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.timestamps import utc_date

# HLL sketch size (log2 of the number of buckets).  2^12 buckets give about
# 1.6% relative standard error; below a few hundred distinct values the
# sketch keeps exact hash coupons, so small counts come out exact.
HLL_LG_K = 12
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
LATENCY_QUANTILES = (0.5, 0.95, 0.99)


def _tower_day(silver: DataFrame):
    return silver.groupBy("tower_id", utc_date(F.col("publish_ts")).alias("publish_date"))


def distinct_subscribers_exact(silver: DataFrame) -> DataFrame:
    """Exact distinct subscribers (exact strings) per tower and UTC publish date."""
    return _tower_day(silver).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("subscriber_id").alias("distinct_subscribers"),
    )


def approx_distinct_subscribers(silver: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct subscribers per tower and day from mergeable HLL sketches.

    Sketches are built per task and merged, so memory per group is bounded by
    the sketch size however many events a tower carries.
    """
    return _tower_day(silver).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("subscriber_id", lg_k))
        .cast("double")
        .alias("approx_subscribers"),
    )


def latency_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p95 and p99 latency per tower and day.

    ``percentile_approx`` keeps a bounded, mergeable quantile summary per
    group and returns values that occur in the data.
    """
    q = F.percentile_approx("latency_ms", list(LATENCY_QUANTILES), accuracy)
    out = _tower_day(silver).agg(F.count(F.lit(1)).alias("event_count"), q.alias("_q"))
    return out.select(
        "tower_id",
        "publish_date",
        "event_count",
        F.col("_q")[0].alias("p50_latency_ms"),
        F.col("_q")[1].alias("p95_latency_ms"),
        F.col("_q")[2].alias("p99_latency_ms"),
    )
