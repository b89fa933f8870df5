"""Tower registry: versions in force, and labelling events and KPIs with them.

A tower has a few versions; the version in force at time t is the one with
the latest ``valid_from`` at or before t.  Versions are turned into validity
intervals ``[valid_from, valid_to)`` once, on the (small) registry, so that
labelling becomes a join on ``tower_id`` plus an interval test in which every
row matches at most one version: no row is paired with all of its tower's
versions.  Spark picks a broadcast join when the planner's size estimate of
the registry is below ``spark.sql.autoBroadcastJoinThreshold``, and a
sort-merge join otherwise; AQE splits a skewed tower's partition in the
latter case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.measures import exact_mean, kpi_aggregates
from cellpulse.functions.rounding import round_half_even
from cellpulse.functions.text import province_key, technology_key
from cellpulse.functions.timestamps import utc_date


def _agreed(col: str) -> tuple[Column, Column]:
    """(value, agreed) of ``col`` over the rows of one version."""
    n_values = F.count(col)
    agreed = (n_values == 0) | (
        (n_values == F.count(F.lit(1))) & (F.min(col) == F.max(col))
    )
    return F.when(agreed, F.min(col)), agreed


def registry_versions(registry: DataFrame) -> DataFrame:
    """One row per ``(tower_id, valid_from)``; a value its rows disagree on is NULL.

    Exact duplicate rows count once.  ``conflicting`` is true when the rows
    disagree on province or technology (NULL against a value is a
    disagreement).
    """
    province, province_ok = _agreed("province")
    technology, technology_ok = _agreed("technology")
    return registry.distinct().groupBy("tower_id", "valid_from").agg(
        province.alias("province"),
        technology.alias("technology"),
        (~(province_ok & technology_ok)).alias("conflicting"),
    )


def tower_registry_current(registry: DataFrame, as_of=None) -> DataFrame:
    """The version of each tower in force at ``as_of`` (default: the latest of all).

    ``versions`` counts the tower's distinct ``valid_from`` values up to
    ``as_of``.  With no ``as_of`` every row qualifies, because no version
    starts after the largest ``valid_from``.
    """
    versions = registry_versions(registry)
    if as_of is not None:
        versions = versions.where(F.col("valid_from") <= F.lit(as_of).cast("timestamp"))
    latest = versions.groupBy("tower_id").agg(
        F.max_by(
            F.struct("valid_from", "province", "technology", "conflicting"), "valid_from"
        ).alias("v"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select(
        "tower_id",
        "v.valid_from",
        "v.province",
        "v.technology",
        "versions",
        "v.conflicting",
    )


def registry_intervals(registry: DataFrame) -> DataFrame:
    """Versions as validity intervals ``[valid_from, valid_to)``; open-ended last."""
    by_start = Window.partitionBy("tower_id").orderBy("valid_from")
    return registry_versions(registry).select(
        F.col("tower_id").alias("_reg_tower_id"),
        F.col("valid_from").alias("_valid_from"),
        F.lead("valid_from").over(by_start).alias("_valid_to"),
        F.col("province").alias("registry_province"),
        F.col("technology").alias("registry_technology"),
    )


def tower_registry_history(registry: DataFrame) -> DataFrame:
    """Every version of every tower with its validity interval, for registry audits.

    ``valid_to`` is the next version's ``valid_from`` (NULL for the version
    in force now); values the version's rows disagree on are NULL and
    ``conflicting`` is true.
    """
    by_start = Window.partitionBy("tower_id").orderBy("valid_from")
    return registry_versions(registry).select(
        "tower_id",
        "valid_from",
        F.lead("valid_from").over(by_start).alias("valid_to"),
        "province",
        "technology",
        "conflicting",
    )


def label_with_registry(df: DataFrame, registry: DataFrame, at: str) -> DataFrame:
    """Add ``registry_province`` and ``registry_technology`` in force at column ``at``.

    Rows whose tower has no version in force (unregistered, or earlier than
    its first version) get NULLs; no row is added or lost.
    """
    intervals = registry_intervals(registry)
    t = F.col(at)
    joined = df.join(
        intervals,
        (F.col("tower_id") == F.col("_reg_tower_id"))
        & (t >= F.col("_valid_from"))
        & (F.col("_valid_to").isNull() | (t < F.col("_valid_to"))),
        "left",
    )
    return joined.drop("_reg_tower_id", "_valid_from", "_valid_to")


def tower_kpi_with_attributes(tower_kpi: DataFrame, registry: DataFrame) -> DataFrame:
    """Tower KPI rows with the registry province and technology at window start."""
    labelled = label_with_registry(tower_kpi, registry, "window_start")
    return labelled.select(
        "window_start",
        "tower_id",
        "registry_province",
        "registry_technology",
        *[c for c in tower_kpi.columns if c.startswith("avg_") or c == "event_count"],
    )


def tower_attribute_mismatch(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Valid events whose province or technology disagrees with the registry."""
    labelled = label_with_registry(
        silver.select("message_id", "tower_id", "publish_ts", "province", "technology"),
        registry,
        "publish_ts",
    )
    unified = labelled.select(
        "message_id",
        "tower_id",
        "publish_ts",
        province_key(F.col("province")).alias("payload_province"),
        province_key(F.col("registry_province")).alias("registry_province"),
        technology_key(F.col("technology")).alias("payload_technology"),
        technology_key(F.col("registry_technology")).alias("registry_technology"),
    )

    def differs(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) != F.col(b), F.lit(False))

    out = unified.select(
        "*",
        differs("payload_province", "registry_province").alias("province_differs"),
        differs("payload_technology", "registry_technology").alias("technology_differs"),
    )
    return out.where(F.col("province_differs") | F.col("technology_differs"))


def registry_province_kpi(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Daily KPIs per province as the registry assigns towers at publish time."""
    labelled = label_with_registry(silver, registry, "publish_ts")
    return labelled.groupBy(
        utc_date(F.col("publish_ts")).alias("publish_date"),
        province_key(F.col("registry_province")).alias("province_key"),
    ).agg(*kpi_aggregates())


def unregistered_towers(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Towers sending valid events that match no registry ``tower_id`` exactly.

    Events are reduced to one row per tower first, so the anti-join only
    sees towers.
    """
    towers = silver.groupBy("tower_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("publish_ts").alias("first_publish_ts"),
        F.max("publish_ts").alias("last_publish_ts"),
    )
    known = registry.select("tower_id").distinct()
    return towers.join(known, "tower_id", "left_anti")


def registry_change_impact(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Each tower's performance under a registry version against the version before it.

    Events are summed per tower and version in force; every change then compares
    two neighbouring rows.  Changes without events on either side are left out.
    """
    metrics = ("latency_ms", "packet_loss", "total_throughput")
    versions = registry_intervals(registry)
    in_force = (
        (F.col("tower_id") == F.col("_reg_tower_id"))
        & (F.col("publish_ts") >= F.col("_valid_from"))
        & (F.col("_valid_to").isNull() | (F.col("publish_ts") < F.col("_valid_to")))
    )
    measured = silver.join(versions.select("_reg_tower_id", "_valid_from", "_valid_to"), in_force).groupBy(
        "tower_id", F.col("_valid_from").alias("valid_from")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        *[round_half_even(exact_mean(m), 2).alias(f"avg_{m}") for m in metrics],
    )
    rows = registry_versions(registry).join(measured, ["tower_id", "valid_from"], "left").fillna(0, ["events"])
    by_start = Window.partitionBy("tower_id").orderBy("valid_from")

    def earlier(col: str) -> Column:
        return F.lag(col).over(by_start)

    changes = rows.select(
        "tower_id",
        "valid_from",
        earlier("province").alias("old_province"),
        F.col("province").alias("new_province"),
        earlier("technology").alias("old_technology"),
        F.col("technology").alias("new_technology"),
        earlier("events").alias("events_before"),
        F.col("events").alias("events_after"),
        *[
            column.alias(f"avg_{m}_{side}")
            for m in metrics
            for side, column in (("before", earlier(f"avg_{m}")), ("after", F.col(f"avg_{m}")))
        ],
    )
    return changes.where(F.col("events_before") + F.col("events_after") > 0)
