"""Towers judged by their own past: lasting changes of level, and hours unlike the same hour of other days."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.measures import exact_mean
from cellpulse.functions.timestamps import floor_to_hour

CHANGE_METRICS = ("latency_ms", "packet_loss", "total_throughput")
PATTERN_METRICS = ("latency_ms", "packet_loss")
SHORTEST_STRETCH = 3  # hours
_EQUAL = 1e-9  # relative difference of totals that count as equal
_DEVIATIONS = 1.4826  # times the median deviation: the standard deviation of normal values
_CHANGES = "tower_id string, metric string, changed_at timestamp, level_before double, level_after double"


def level_changes(values: np.ndarray) -> list[int]:
    """Where to cut a series so that its stretches are as even as the cuts are worth.

    The total to keep smallest is the squared distance of all values from the mean
    of their stretch, plus a price per cut that grows with the noise between
    neighbours.  Of equal totals the one with fewer cuts is taken.  The best cuts of
    each beginning of the series follow from those of shorter ones; a beginning that
    costs more than the price of a cut too much is not tried again.
    """
    n = len(values)
    if n < 2 * SHORTEST_STRETCH:
        return []
    values = values - np.median(values)
    price = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    sums, squares = np.zeros(n + 1), np.zeros(n + 1)
    np.cumsum(values, out=sums[1:])
    np.cumsum(values**2, out=squares[1:])
    best, cuts, previous = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = -price  # the first stretch needs no cut
    tried_until = np.full(n + 1, n)
    starts = np.zeros(0, int)
    for end in range(SHORTEST_STRETCH, n + 1):
        newest = end - SHORTEST_STRETCH
        if np.isfinite(best[newest]):
            starts = np.append(starts, newest)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = best[starts] + np.maximum(spread, 0)
        least = total.min()
        near = starts[total <= least + _EQUAL * abs(least + price)]
        chosen = near[np.argmin(cuts[near] + (near > 0))]
        best[end], previous[end] = total[starts == chosen][0] + price, chosen
        cuts[end] = cuts[chosen] + (chosen > 0)
        # A stretch from `end` on is possible only some hours later; until then its rivals stay.
        beaten = starts[total > best[end] * (1 + _EQUAL)]
        tried_until[beaten] = np.minimum(tried_until[beaten], end + SHORTEST_STRETCH)
        starts = starts[tried_until[starts] > end]
    found, at = [], previous[n]
    while at > 0:
        found.append(int(at))
        at = previous[at]
    return found[::-1]


def _changes_of_tower(hours: pd.DataFrame) -> pd.DataFrame:
    hours = hours.sort_values("hour_start")
    rows = []
    for metric in CHANGE_METRICS:
        values = hours[metric].to_numpy(float)
        cuts = level_changes(values)
        levels = [part.mean() for part in np.split(values, cuts)]
        rows += [(hours["tower_id"].iloc[0], metric, hours["hour_start"].iloc[at], *levels[i:i + 2]) for i, at in enumerate(cuts)]
    return pd.DataFrame(rows, columns=["tower_id", "metric", "changed_at", "level_before", "level_after"])


def tower_change_points(silver: DataFrame) -> DataFrame:
    """Hours from which on a tower's latency, loss or throughput stayed at a new level.

    Spark reduces events to one median per tower, hour and metric; each tower's
    short series is then cut on its own.  Hours without events are skipped.
    """
    hourly = silver.groupBy("tower_id", floor_to_hour(F.col("publish_ts")).alias("hour_start")).agg(
        *[F.percentile(m, F.lit(0.5)).alias(m) for m in CHANGE_METRICS]
    )
    return hourly.groupBy("tower_id").applyInPandas(_changes_of_tower, _CHANGES)


def tower_daily_pattern_anomalies(silver: DataFrame, season_hours: int = 24, z: float = 3.0, min_rise: float = 0.1) -> DataFrame:
    """Each tower hour against the median of the same hour of earlier days.

    With ``season_hours`` 168 it is the same hour of earlier weeks.  An hour is
    abnormal when latency or loss is above its baseline by more than ``z`` usual
    deviations of the tower and by the part ``min_rise``.
    """
    hourly = silver.groupBy("tower_id", floor_to_hour(F.col("publish_ts")).alias("hour_start")).agg(
        *[exact_mean(m).alias(m) for m in PATTERN_METRICS]
    )
    place = F.pmod(F.floor(F.unix_seconds("hour_start") / 3600), F.lit(season_hours))
    earlier = Window.partitionBy("tower_id", "_place").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    judged = hourly.withColumn("_place", place).select(
        "*", *[F.percentile(m, F.lit(0.5)).over(earlier).alias(f"_{m}") for m in PATTERN_METRICS]
    ).select(
        "tower_id", "hour_start",
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(f"_{m}").alias("baseline")) for m in PATTERN_METRICS
        ])),
    )
    usual = F.percentile(F.abs(F.col("value") - F.col("baseline")), F.lit(0.5)).over(Window.partitionBy("tower_id", "metric"))
    above = (F.col("value") > F.col("baseline") + z * _DEVIATIONS * F.col("deviation")) & (
        F.col("value") > F.col("baseline") * (1 + min_rise))
    return judged.withColumn("deviation", usual).withColumn("is_abnormal", F.coalesce(above, F.lit(False)))
