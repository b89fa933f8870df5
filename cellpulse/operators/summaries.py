"""Tower KPIs for any period from small stored summaries.

A summary holds what the KPIs of a tower's events need, in a form that adds up:
the event count, exact sums, and sketches of the subscribers and of latency.
Summaries of a minute make those of an hour, a day or a month, so no period
needs the events again.  A minute may have several summaries, such as one more
for late events: they are merged when read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellpulse.functions.measures import KPI_METRICS, usual_decimal
from cellpulse.functions.rounding import round_half_even
from cellpulse.functions.timestamps import floor_to_grain, utc_date
from cellpulse.operators.audience import HLL_LG_K

LATENCY_SKETCH = 1000  # items kept per level: a rank is off by about 0.3%, and exact up to as many events
PERIODS = ("hour", "day", "month")


def sums() -> list[Column]:
    """Per group of events: their count and, per metric, a decimal sum and the sum of values beyond it."""
    out = [F.count(F.lit(1)).alias("event_count")]
    for metric, _ in KPI_METRICS:
        usual = usual_decimal(F.col(metric))
        out.append(F.sum(usual).alias(f"{metric}_sum"))
        out.append(F.sum(F.when(usual.isNull(), F.col(metric))).alias(f"{metric}_beyond"))
    return out


def merged_sums() -> list[Column]:
    """The sums of several groups together."""
    names = [f"{metric}_{part}" for metric, _ in KPI_METRICS for part in ("sum", "beyond")]
    return [F.sum("event_count").alias("event_count")] + [F.sum(n).alias(n) for n in names]


def means() -> list[Column]:
    """The KPI columns of rows that hold sums, rounded as those made from events."""
    out = [F.col("event_count")]
    for metric, name in KPI_METRICS:
        exact, beyond = F.col(f"{metric}_sum").cast("double"), F.col(f"{metric}_beyond")
        total = F.when(beyond.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + beyond)
        out.append(round_half_even(total / F.col("event_count"), 2).alias(name))
    return out


def minute_summaries(silver: DataFrame) -> DataFrame:
    """One summary per publish minute and tower, with the UTC date it is stored under."""
    minute = floor_to_grain(F.col("publish_ts"), "minute").alias("minute_start")
    grouped = silver.groupBy(minute, "tower_id").agg(
        *sums(),
        F.hll_sketch_agg("subscriber_id", HLL_LG_K).alias("subscribers"),
        F.kll_sketch_agg_double("latency_ms", LATENCY_SKETCH).alias("latency"),
    )
    return grouped.withColumn("publish_date", utc_date(F.col("minute_start")))


def _summary_schema(spark: SparkSession) -> T.StructType:
    columns = ["publish_ts timestamp", "tower_id string", "subscriber_id string", *[f"{m} double" for m, _ in KPI_METRICS]]
    return minute_summaries(spark.createDataFrame([], ", ".join(columns))).schema


def add_summaries(silver: DataFrame, path: str) -> None:
    """Append the summaries of new events to those stored under ``path``; older ones stay as they are."""
    minute_summaries(silver).write.mode("append").partitionBy("publish_date").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_summary_schema(spark)).parquet(path)


def _period_start(grain: str) -> Column:
    if grain != "month":
        return floor_to_grain(F.col("minute_start"), grain)
    return F.timestamp_seconds(F.unix_date(F.trunc("publish_date", "month")).cast("long") * 86400)


def tower_period_kpi(summaries: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """Per UTC ``hour``, ``day`` or ``month`` and tower: exact means, distinct subscribers, latency quantiles."""
    starts = F.array(*[F.struct(F.lit(p).alias("grain"), _period_start(p).alias("period_start")) for p in periods])
    merged = summaries.select("*", F.inline(starts)).groupBy("grain", "period_start", "tower_id").agg(
        *merged_sums(),
        F.hll_sketch_estimate(F.hll_union_agg("subscribers")).cast("double").alias("approx_subscribers"),
        F.kll_merge_agg_double("latency", LATENCY_SKETCH).alias("_latency"),
    )
    return merged.select(
        "grain", "period_start", "tower_id", *means(), "approx_subscribers",
        *[F.kll_sketch_get_quantile_double("_latency", F.lit(q).cast("double")).alias(f"p{round(100 * q)}_latency_ms")
          for q in (0.5, 0.95)],
    )
