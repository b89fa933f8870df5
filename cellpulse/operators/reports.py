"""Network-health reports over Silver (and over the tower KPI table).

Means come from the events themselves, never from re-averaging rounded KPI
rows.  Each report is a single aggregation with map-side partial steps, so
a tower or subscriber carrying a large share of traffic is reduced in every
task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.measures import exact_mean, exact_sum, kpi_aggregates, share, usual_decimal
from cellpulse.functions.rounding import round_half_even
from cellpulse.functions.text import technology_key
from cellpulse.functions.timestamps import (
    floor_to_grain,
    hour_at_offset,
    seconds_between,
    utc_date,
)
from cellpulse.operators.enrich import PEAK_HOURS, QUALITY_CLASSES as QUALITY_LIMITS
from cellpulse.operators.windows import WINDOW, window_of

QUALITY_CLASSES = ("Excellent", "Good", "Poor")
SIGNAL_LEVELS = ("Excellent", "Good", "Poor")


def tower_scorecard(silver: DataFrame) -> DataFrame:
    """The seven measures per tower over all of its valid events."""
    return silver.groupBy("tower_id").agg(
        *kpi_aggregates(),
        F.min("publish_ts").alias("first_publish_ts"),
        F.max("publish_ts").alias("last_publish_ts"),
    )


def tower_daily_summary(silver: DataFrame) -> DataFrame:
    """Per UTC publish date and tower: the measures and network-quality shares."""
    grouped = silver.groupBy(
        utc_date(F.col("publish_ts")).alias("publish_date"), "tower_id"
    ).agg(
        *kpi_aggregates(),
        *[F.count_if(F.col("network_quality") == q).alias(f"_{q}") for q in QUALITY_CLASSES],
    )
    return grouped.select(
        "*",
        *[share(F.col(f"_{q}"), F.col("event_count")).alias(f"{q.lower()}_share")
          for q in QUALITY_CLASSES],
    ).drop(*[f"_{q}" for q in QUALITY_CLASSES])


def quality_mix(silver: DataFrame, by: str = "tower_id") -> DataFrame:
    """Count and share of each network-quality class per value of ``by``.

    One aggregation counts all classes at once; the classes are then turned
    into rows, keeping only those that occur.
    """
    counted = silver.groupBy(by).agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col("network_quality") == q).alias(f"_{q}") for q in QUALITY_CLASSES],
    )
    stacked = counted.select(
        by,
        "_total",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(q).alias("network_quality"), F.col(f"_{q}").alias("event_count"))
                    for q in QUALITY_CLASSES
                ]
            )
        ),
    )
    return stacked.where(F.col("event_count") > 0).select(
        by,
        "network_quality",
        "event_count",
        share(F.col("event_count"), F.col("_total")).alias("share"),
    )


def signal_level_mix(silver: DataFrame) -> DataFrame:
    """Per tower, how many valid events fall in each signal level."""
    return silver.groupBy("tower_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        *[F.count_if(F.col("signal_level") == s).alias(s.lower()) for s in SIGNAL_LEVELS],
    )


def performance_trend(silver: DataFrame, grain: str = "hour") -> DataFrame:
    """The seven measures per payload-time bucket (``minute``, ``hour`` or ``day``)."""
    return silver.groupBy(
        floor_to_grain(F.col("event_time"), grain).alias("bucket_start")
    ).agg(*kpi_aggregates())


def peak_vs_offpeak(silver: DataFrame) -> DataFrame:
    """Peak hours (payload clock) against the rest, with the Poor share."""
    return silver.groupBy("is_peak_hour").agg(
        *kpi_aggregates(),
        share(F.count_if(F.col("network_quality") == "Poor"), F.count(F.lit(1))).alias("poor_share"),
    )


def local_peak_vs_offpeak(silver: DataFrame, offset: str = "+07:00") -> DataFrame:
    """Peak against off-peak with peak hours read on a fixed-offset clock."""
    local_hour = hour_at_offset(F.col("event_time"), offset)
    return silver.groupBy(local_hour.between(*PEAK_HOURS).alias("is_local_peak")).agg(
        *kpi_aggregates(),
        share(F.count_if(F.col("network_quality") == "Poor"), F.count(F.lit(1))).alias("poor_share"),
    )


def poor_quality_alerts(
    silver: DataFrame, min_events: int = 10, threshold: float = 0.5
) -> DataFrame:
    """Tower windows with at least ``min_events`` events, mostly of Poor quality."""
    counted = silver.groupBy(window_of().alias("window"), "tower_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("network_quality") == "Poor").alias("poor_events"),
    )
    return alerts_from_counts(counted, min_events, threshold)


def alerts_from_counts(counted: DataFrame, min_events: int, threshold: float) -> DataFrame:
    """Keep window-tower counts that qualify as poor-quality alerts."""
    return (
        counted.select(
            F.col("window.start").alias("window_start"),
            "tower_id",
            "event_count",
            "poor_events",
            share(F.col("poor_events"), F.col("event_count")).alias("poor_share"),
        )
        .where((F.col("event_count") >= min_events) & (F.col("poor_share") >= threshold))
    )


def worst_towers_daily(silver: DataFrame, k: int = 10, min_events: int = 30) -> DataFrame:
    """Each UTC publish day, the ``k`` qualifying towers with the highest mean latency.

    Ranking uses the exact mean (decimal sum over count), so
    equal means tie exactly and fall back to ``tower_id``.  The rank window
    is per day over one row per tower, so it stays small.
    """
    latency = usual_decimal(F.col("latency_ms"))
    daily = silver.groupBy(
        utc_date(F.col("publish_ts")).alias("publish_date"), "tower_id"
    ).agg(
        F.count(F.lit(1)).alias("event_count"),
        exact_mean("latency_ms").alias("_mean"),
        F.sum(latency).alias("_sum"),
        F.count(latency).alias("_usual"),
    ).where(F.col("event_count") >= min_events)
    exact_key = F.when(
        F.col("_usual") == F.col("event_count"),
        F.col("_sum") / F.col("event_count").cast("decimal(20,0)"),
    )
    ranked = daily.select(
        "*",
        F.row_number()
        .over(
            Window.partitionBy("publish_date").orderBy(
                # A NULL key means a value beyond exact decimals: a huge mean.
                exact_key.desc_nulls_first(),
                F.col("_mean").desc(),
                F.col("tower_id").asc(),
            )
        )
        .alias("rank"),
    )
    return ranked.where(F.col("rank") <= k).select(
        "publish_date",
        "rank",
        "tower_id",
        "event_count",
        round_half_even(F.col("_mean"), 2).alias("avg_latency_ms"),
    )


def subscriber_usage(silver: DataFrame) -> DataFrame:
    """Per subscriber: event count, traffic totals, towers used, activity span."""
    return silver.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        exact_sum("download_mb").alias("total_download_mb"),
        exact_sum("upload_mb").alias("total_upload_mb"),
        F.count_distinct("tower_id").alias("distinct_towers"),
        F.min("publish_ts").alias("first_publish_ts"),
        F.max("publish_ts").alias("last_publish_ts"),
    )


def heavy_subscribers(silver: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` subscribers with the largest total throughput, ranked 1..k.

    A global top-k: each task keeps its own best ``k`` and only those meet
    in the final merge, so no task sees more than ``k`` rows per input task.
    """
    totals = silver.groupBy("subscriber_id").agg(
        exact_sum("total_throughput").alias("total_throughput"),
        F.count(F.lit(1)).alias("event_count"),
    )
    order = [F.col("total_throughput").desc(), F.col("subscriber_id").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "subscriber_id",
        "total_throughput",
        "event_count",
    )


def clock_skew(silver: DataFrame) -> DataFrame:
    """Per tower, how far payload time lags publish time, in seconds."""
    skew = seconds_between(F.col("publish_ts"), F.col("event_time"))
    with_skew = silver.select("tower_id", skew.alias("skew"))
    return with_skew.groupBy("tower_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("skew").alias("min_skew_s"),
        F.max("skew").alias("max_skew_s"),
        exact_mean("skew").alias("avg_skew_s"),
        F.count_if(F.col("skew") > 600).alias("buffered_events"),
        F.count_if(F.col("skew") < 0).alias("ahead_events"),
    )


def tower_silence_gaps(silver: DataFrame, min_gap_minutes: int = 10) -> DataFrame:
    """Gaps longer than ``min_gap_minutes`` between consecutive valid events of a tower.

    Two events closer than ``min_gap`` can never form a gap, so events are
    first reduced to the first and last publish time per tower and
    ``min_gap``-wide time bucket (a partial aggregate, even for a tower with
    a large share of traffic).  Gaps can then only open between consecutive
    non-empty buckets, which a window over the few bucket rows per tower
    finds.
    """
    gap_micros = min_gap_minutes * 60 * 1_000_000
    micros = F.unix_micros(F.col("publish_ts"))
    buckets = silver.groupBy(
        "tower_id", F.floor(micros / gap_micros).alias("_bucket")
    ).agg(F.min("publish_ts").alias("_first"), F.max("publish_ts").alias("_last"))
    by_time = Window.partitionBy("tower_id").orderBy("_bucket")
    paired = buckets.select(
        "tower_id",
        F.col("_last").alias("gap_start"),
        F.lead("_first").over(by_time).alias("gap_end"),
    )
    gaps = paired.select(
        "tower_id",
        "gap_start",
        "gap_end",
        seconds_between(F.col("gap_end"), F.col("gap_start")).alias("gap_seconds"),
    )
    return gaps.where(F.col("gap_seconds") > min_gap_minutes * 60.0)


def abnormal_towers(
    tower_kpi: DataFrame, lookback: int = 10, z: float = 3.0, min_history: int = 5
) -> DataFrame:
    """Tower windows whose latency or loss mean jumps above the tower's recent rows.

    The baseline of a row is the previous ``lookback`` KPI rows of its tower
    (rows, not minutes).  A tower has one KPI row per active window, so each
    tower partition holds windows, not events.
    """
    history = Window.partitionBy("tower_id").orderBy("window_start").rowsBetween(-lookback, -1)
    metrics = (("latency", "avg_latency_ms"), ("packet_loss", "avg_packet_loss"))
    baselines = tower_kpi.select(
        "window_start",
        "tower_id",
        *[
            expr.over(history).alias(f"_{name}_{stat}")
            for name, col in metrics
            for stat, expr in (
                ("n", F.count(col)),
                ("mean", F.avg(col)),
                ("sd", F.stddev_samp(col)),
            )
        ],
        *[F.col(col).alias(f"_{name}_value") for name, col in metrics],
    )
    rows = baselines.select(
        "window_start",
        "tower_id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("metric"),
                        F.col(f"_{name}_value").alias("value"),
                        F.col(f"_{name}_n").alias("n"),
                        F.col(f"_{name}_mean").alias("baseline_mean"),
                        F.col(f"_{name}_sd").alias("baseline_stddev"),
                    )
                    for name, _ in metrics
                ]
            )
        ),
    )
    flagged = rows.where(
        (F.col("n") >= min_history)
        & (F.col("baseline_stddev") > 0)
        & (F.col("value") > F.col("baseline_mean") + z * F.col("baseline_stddev"))
    )
    return flagged.select(
        "window_start",
        "tower_id",
        "metric",
        "value",
        "baseline_mean",
        "baseline_stddev",
        ((F.col("value") - F.col("baseline_mean")) / F.col("baseline_stddev")).alias("z_score"),
    )


def poor_quality_causes(silver: DataFrame) -> DataFrame:
    """Per UTC publish date and tower, which limits of Good quality its Poor events miss.

    The ``only_`` columns count events that miss this limit alone, and so would be
    Good or better if it were mended.
    """
    _, min_download, max_latency, max_loss = QUALITY_LIMITS[-1]
    misses = {
        "low_download": F.col("download_mb") < min_download,
        "high_latency": F.col("latency_ms") > max_latency,
        "high_loss": F.col("packet_loss") > max_loss,
    }
    judged = silver.select(
        utc_date(F.col("publish_ts")).alias("publish_date"),
        "tower_id",
        *[missed.alias(name) for name, missed in misses.items()],
    )
    missed = sum(F.col(name).cast("int") for name in misses)
    return judged.where(missed > 0).groupBy("publish_date", "tower_id").agg(
        F.count(F.lit(1)).alias("poor_events"),
        *[F.count_if(F.col(name)).alias(name) for name in misses],
        *[F.count_if(F.col(name) & (missed == 1)).alias(f"only_{name}") for name in misses],
    )


def tower_peer_benchmark(silver: DataFrame) -> DataFrame:
    """Each tower's means against those of all events with the same technology and signal.

    Events are first summed per tower, technology and signal level, so the
    comparison only sees a few rows per tower.
    """
    metrics = ("latency_ms", "packet_loss", "total_throughput")
    summed = silver.groupBy(
        "tower_id", technology_key(F.col("technology")).alias("technology_key"), "signal_level"
    ).agg(F.count(F.lit(1)).alias("_events"), *[exact_sum(m).alias(m) for m in metrics])
    peers = Window.partitionBy("technology_key", "signal_level")
    expected = summed.select(
        "*",
        *[
            (F.col("_events") * (F.sum(m).over(peers) / F.sum("_events").over(peers))).alias(f"_{m}")
            for m in metrics
        ],
    )
    events = F.sum("_events")
    return expected.groupBy("tower_id").agg(
        events.alias("event_count"),
        *[
            (F.sum(source) / events).alias(f"{name}_{m}")
            for m in metrics
            for name, source in (("avg", m), ("expected", f"_{m}"))
        ],
    )


def tower_incidents(abnormal: DataFrame, alerts: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """Flagged tower windows joined to incidents, with how often each kind was flagged.

    ``abnormal`` and ``alerts`` are the results of ``abnormal_towers`` and
    ``poor_quality_alerts``.  A flagged window belongs to the incident before it
    when it starts at most ``max_gap_minutes`` after that one's last window.
    """
    kinds = ("latency", "packet_loss", "poor_quality")
    flags = abnormal.select("tower_id", "window_start", "metric").unionByName(
        alerts.select("tower_id", "window_start", F.lit("poor_quality").alias("metric"))
    )
    flagged = flags.groupBy("tower_id", "window_start").agg(
        *[F.count_if(F.col("metric") == k).alias(f"{k}_flags") for k in kinds]
    )
    by_time = Window.partitionBy("tower_id").orderBy("window_start")
    pause = seconds_between(F.col("window_start"), F.lag("window_start").over(by_time))
    numbered = flagged.withColumn(
        "_opens", F.coalesce(pause > max_gap_minutes * 60, F.lit(True)).cast("int")
    ).withColumn("_incident", F.sum("_opens").over(by_time))
    return numbered.groupBy("tower_id", "_incident").agg(
        F.min("window_start").alias("incident_start"),
        (F.max("window_start") + F.expr(f"INTERVAL {WINDOW}")).alias("incident_end"),
        F.count(F.lit(1)).alias("flagged_windows"),
        *[F.sum(f"{k}_flags").alias(f"{k}_flags") for k in kinds],
    ).drop("_incident")
