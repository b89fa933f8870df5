"""Traffic forecasts for capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIOR_EVENTS = 10.0  # weight of the network's daily pattern against a tower's own, in events


def hourly_traffic(silver: DataFrame) -> DataFrame:
    """Valid events per tower and publish hour (hours since the epoch)."""
    hour = F.floor(F.unix_seconds("publish_ts") / 3600).alias("epoch_hour")
    return silver.groupBy("tower_id", hour).agg(F.count(F.lit(1)).alias("events"))


def tower_traffic_forecast(hourly: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Expected events per tower for each of the ``horizon_hours`` after the last hour.

    A tower is expected to follow the whole network's daily pattern at its own
    level.  Its own counts at an hour of day correct that, the more so the more
    events they hold.  ``hourly`` comes from ``hourly_traffic`` and is read
    several times: store it first.  At most 24 rows of it reach the driver.
    """
    of_day = F.col("epoch_hour") % 24
    network = {
        r["hour"]: r
        for r in hourly.groupBy(of_day.alias("hour")).agg(
            F.sum("events").alias("events"), F.min("epoch_hour").alias("first"), F.max("epoch_hour").alias("last")
        ).collect()
    }
    first = min((r["first"] for r in network.values()), default=0)
    last = max((r["last"] for r in network.values()), default=0)
    days = [(last - h) // 24 - (first - 1 - h) // 24 for h in range(24)]  # how often the input covers each hour
    events = [network[h]["events"] if h in network else 0 for h in range(24)]
    usual = sum(events) / sum(days)
    pattern = [n / d if d else usual for n, d in zip(events, days)]
    covered = sum(p * d for p, d in zip(pattern, days)) or 1.0

    own = [F.sum(F.when(of_day == h, F.col("events")).otherwise(0)) for h in range(24)]
    towers = hourly.groupBy("tower_id").agg(F.sum("events").alias("total"), F.array(*own).alias("own"))
    ahead = [
        F.struct(
            F.timestamp_seconds(F.lit(hour * 3600)).alias("forecast_hour"),
            F.lit(hour % 24).alias("hour"),
            F.lit(pattern[hour % 24] / covered).alias("part"),
            F.lit(days[hour % 24]).alias("days"),
        )
        for hour in range(last + 1, last + 1 + horizon_hours)
    ]
    level = F.col("total") * F.col("part")
    corrected = (F.get("own", F.col("hour")) + PRIOR_EVENTS) / (F.col("days") + PRIOR_EVENTS / level)
    return towers.select("tower_id", "total", "own", F.inline(F.array(*ahead))).select(
        "tower_id", "forecast_hour", F.when(level > 0, corrected).otherwise(0.0).alias("expected_events")
    )
