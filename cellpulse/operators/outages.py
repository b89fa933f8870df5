"""Incidents of several towers at once, a sign of a shared cause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.text import province_key
from cellpulse.operators.registry import label_with_registry


def _hours(start: str, end: str) -> Column:
    """The hours since the epoch that ``[start, end)`` touches."""
    last = F.floor((F.unix_micros(end) - 1) / 3_600_000_000)
    return F.explode(F.sequence(F.floor(F.unix_micros(start) / 3_600_000_000), last))


def province_incidents(incidents: DataFrame, registry: DataFrame, min_towers: int = 2) -> DataFrame:
    """Per province, the unbroken periods during which ``min_towers`` towers or more had incidents.

    ``incidents`` comes from ``tower_incidents`` and is read twice: store it first.
    Each incident adds a tower at its start and takes it away at its end, so a
    running sum over these moments gives the towers at any time.  The towers of a
    period are found by joining both by the hours that they touch.
    """
    located = label_with_registry(incidents, registry, "incident_start").select(
        province_key(F.col("registry_province")).alias("province_key"), "tower_id", "incident_start", "incident_end"
    ).where("province_key is not null")
    moments = located.select(
        "province_key",
        F.inline(F.array(
            F.struct(F.col("incident_start").alias("moment"), F.lit(1).alias("change")),
            F.struct(F.col("incident_end").alias("moment"), F.lit(-1).alias("change")),
        )),
    ).groupBy("province_key", "moment").agg(F.sum("change").alias("change"))
    by_time = Window.partitionBy("province_key").orderBy("moment")
    levels = moments.select(
        "province_key", "moment", F.lead("moment").over(by_time).alias("next"), F.sum("change").over(by_time).alias("towers")
    ).withColumn("shared", F.col("towers") >= min_towers)
    opens = F.col("shared") & ~F.coalesce(F.lag("shared").over(by_time), F.lit(False))
    periods = levels.withColumn("opens", opens.cast("int")).withColumn("period", F.sum("opens").over(by_time)).where(
        "shared"
    ).groupBy("province_key", "period").agg(
        F.min("moment").alias("period_start"), F.max("next").alias("period_end"), F.max("towers").alias("peak_towers")
    )
    active = located.select("*", _hours("incident_start", "incident_end").alias("hour"))
    during = periods.select("*", _hours("period_start", "period_end").alias("hour")).join(active, ["province_key", "hour"]).where(
        (F.col("incident_start") < F.col("period_end")) & (F.col("incident_end") > F.col("period_start"))
    )
    return during.groupBy("province_key", "period_start", "period_end", "peak_towers").agg(
        F.array_sort(F.collect_set("tower_id")).alias("towers")
    )
