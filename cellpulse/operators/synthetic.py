"""A seeded, distributed generator of realistic tower traffic for load tests.

Every draw is a hash of ``(seed, row id, draw number)``, so a row's values
depend only on the seed and its id: the same ids give the same events on
any cluster size or partitioning (``rand(seed)`` would change with the
partitioning).  Dimension tables are made by rule from their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.functions.payload import PAYLOAD_FIELDS
from cellpulse.functions.timestamps import utc_iso_seconds

# Provinces and technologies that generated towers are drawn from.
PROVINCES = ("Ha Noi", "Ho Chi Minh", "Da Nang", "Hai Phong", "Can Tho")
TECHNOLOGIES = ("4G", "5G")
SIGNAL_DRAW = (-110, -60)  # integer dBm, inclusive
# Metric ranges (download, upload, latency, loss) by technology and signal
# band: strictly above -75 dBm, strictly above -90 dBm, else.
PROFILES = {
    "5G": (
        ((300, 900), (50, 150), (8, 15), (0, 0.5)),
        ((150, 400), (30, 80), (15, 30), (0.5, 1)),
        ((20, 150), (5, 30), (30, 80), (1, 3)),
    ),
    "4G": (
        ((80, 200), (20, 60), (20, 35), (0.3, 1)),
        ((30, 120), (10, 30), (35, 60), (1, 2)),
        ((5, 40), (1, 10), (60, 120), (2, 5)),
    ),
}
SIGNAL_BANDS = (-75, -90)  # strict lower bounds of the first two bands
FAULT_KINDS = ("missing_field", "negative_value", "out_of_range")
NEGATIVE_FAULT_METRICS = ("download_mb", "upload_mb", "latency_ms", "packet_loss")

_UNIT = float(2**53)


def draw(seed: int, row_id: Column, k: int) -> Column:
    """Uniform double in [0, 1) from ``(seed, row_id, k)``."""
    h = F.xxhash64(F.lit(seed), row_id, F.lit(k))
    return F.pmod(h, F.lit(2**53)).cast("double") / _UNIT


def draw_int(seed: int, row_id: Column, k: int, lo: int, hi: int) -> Column:
    """Uniform integer in ``[lo, hi]``."""
    return (F.lit(lo) + F.floor(draw(seed, row_id, k) * (hi - lo + 1))).cast("bigint")


def tower_dimension(spark: SparkSession, n: int = 50, seed: int = 0) -> DataFrame:
    """Towers ``BTS001``.. with a drawn province and technology, indexed 0..n-1."""
    ids = spark.range(n).withColumnRenamed("id", "tower_index")
    idx = F.col("tower_index")
    provinces = F.array(*[F.lit(p) for p in PROVINCES])
    techs = F.array(*[F.lit(t) for t in TECHNOLOGIES])
    return ids.select(
        "tower_index",
        F.format_string("BTS%03d", idx + 1).alias("tower_id"),
        F.element_at(provinces, (draw_int(seed, idx, 11, 0, len(PROVINCES) - 1) + 1).cast("int")).alias("province"),
        F.element_at(techs, (draw_int(seed, idx, 12, 0, len(TECHNOLOGIES) - 1) + 1).cast("int")).alias("technology"),
    )


def subscriber_dimension(spark: SparkSession, n: int = 1000) -> DataFrame:
    """Subscribers ``SUB000001``.., indexed 0..n-1."""
    return spark.range(n).select(
        F.col("id").alias("subscriber_index"),
        F.format_string("SUB%06d", F.col("id") + 1).alias("subscriber_id"),
    )


def _uniform_hundredths(seed: int, row_id: Column, k: int, lo: float, hi: float) -> Column:
    lo_c, hi_c = round(lo * 100), round(hi * 100)
    return (draw_int(seed, row_id, k, lo_c, hi_c).cast("double") / 100.0)


def _event_id(seed: int, row_id: Column) -> Column:
    """A uuid-shaped id whose last 64 bits are the row id, hence unique."""
    h = F.xxhash64(F.lit(seed), row_id, F.lit(99))
    return F.format_string(
        "%08x-%04x-%04x-%04x-%012x",
        F.shiftrightunsigned(h, 32),
        F.shiftrightunsigned(h, 16).bitwiseAND(0xFFFF),
        h.bitwiseAND(0xFFFF),
        F.shiftrightunsigned(row_id, 48).bitwiseAND(0xFFFF),
        row_id.bitwiseAND(0xFFFFFFFFFFFF),
    )


def synthetic_events(
    ids: DataFrame,
    seed: int = 0,
    towers: DataFrame | None = None,
    subscribers: DataFrame | None = None,
    n_towers: int = 50,
    n_subscribers: int = 1000,
) -> DataFrame:
    """One clean event per ``(message_id, publish_ts)`` row of ``ids``.

    Tower and subscriber are uniform over the given dimensions, indexed from 0,
    or over ``n_towers`` and ``n_subscribers`` rows made by rule; the dimensions are joined by index, a broadcast whenever the planner sees
    they are small.
    """
    spark = ids.sparkSession
    if towers is None:
        towers = tower_dimension(spark, n_towers, seed)
    else:
        n_towers = towers.count()
    if subscribers is None:
        subscribers = subscriber_dimension(spark, n_subscribers)
    else:
        n_subscribers = subscribers.count()
    mid = F.col("message_id")
    base = ids.select(
        "message_id",
        "publish_ts",
        draw_int(seed, mid, 1, 0, n_towers - 1).alias("tower_index"),
        draw_int(seed, mid, 2, 0, n_subscribers - 1).alias("subscriber_index"),
        draw_int(seed, mid, 3, *SIGNAL_DRAW).cast("double").alias("signal_strength_dbm"),
    )
    joined = base.join(towers, "tower_index").join(subscribers, "subscriber_index")
    signal = F.col("signal_strength_dbm")
    band = F.when(signal > SIGNAL_BANDS[0], 0).when(signal > SIGNAL_BANDS[1], 1).otherwise(2)
    metrics = {}
    for m, name in enumerate(("download_mb", "upload_mb", "latency_ms", "packet_loss")):
        out = None
        for tech, bands in PROFILES.items():
            for b, ranges in enumerate(bands):
                lo, hi = ranges[m]
                test = (F.col("technology") == tech) & (band == b)
                value = _uniform_hundredths(seed, mid, 4 + m, lo, hi)
                out = F.when(test, value) if out is None else out.when(test, value)
        metrics[name] = out
    return joined.select(
        "message_id",
        "publish_ts",
        _event_id(seed, mid).alias("event_id"),
        "subscriber_id",
        "tower_id",
        "province",
        "technology",
        *[metrics[n].alias(n) for n in ("download_mb", "upload_mb", "latency_ms", "packet_loss")],
        "signal_strength_dbm",
        utc_iso_seconds(F.col("publish_ts")).alias("timestamp"),
    )


def inject_faults(events: DataFrame, rate: float = 0.1, seed: int = 0) -> DataFrame:
    """Give a seeded fraction ``rate`` of events one producer fault each.

    Kinds are equally likely: ``missing_field`` nulls one of the eleven
    fields; ``negative_value`` sets one of four metrics to -100;
    ``out_of_range`` sets loss to 120 or signal to -250.
    """
    mid = F.col("message_id")
    faulted = draw(seed, mid, 101) < rate
    kind_index = draw_int(seed, mid, 102, 0, len(FAULT_KINDS) - 1)
    pick = draw(seed, mid, 103)
    kind = F.when(faulted, F.element_at(F.array(*[F.lit(k) for k in FAULT_KINDS]), (kind_index + 1).cast("int")))
    missing_field = F.element_at(
        F.array(*[F.lit(f) for f in PAYLOAD_FIELDS]),
        (F.floor(pick * len(PAYLOAD_FIELDS)) + 1).cast("int"),
    )
    negative_field = F.element_at(
        F.array(*[F.lit(f) for f in NEGATIVE_FAULT_METRICS]),
        (F.floor(pick * len(NEGATIVE_FAULT_METRICS)) + 1).cast("int"),
    )
    range_field = F.when(pick < 0.5, F.lit("packet_loss")).otherwise(F.lit("signal_strength_dbm"))
    field = (
        F.when(kind == "missing_field", missing_field)
        .when(kind == "negative_value", negative_field)
        .when(kind == "out_of_range", range_field)
    )
    marked = events.select("*", kind.alias("fault_kind"), field.alias("fault_field"))
    k, f = F.col("fault_kind"), F.col("fault_field")
    cols = []
    for name in PAYLOAD_FIELDS:
        c = F.col(name)
        hit = f == name
        value = F.when((k == "missing_field") & hit, F.lit(None).cast(events.schema[name].dataType))
        if name in NEGATIVE_FAULT_METRICS:
            value = value.when((k == "negative_value") & hit, F.lit(-100.0))
        if name == "packet_loss":
            value = value.when((k == "out_of_range") & hit, F.lit(120.0))
        if name == "signal_strength_dbm":
            value = value.when((k == "out_of_range") & hit, F.lit(-250.0))
        cols.append(value.otherwise(c).alias(name))
    return marked.select("message_id", "publish_ts", *cols, "fault_kind", "fault_field")


def encode_messages(events: DataFrame) -> DataFrame:
    """Broker messages: one UTF-8 JSON object of the eleven fields per event.

    Nulls are written out; a whole signal strength is written as an integer
    (``-73``, not ``-73.0``), as producers send it.
    """
    others = [c for c in PAYLOAD_FIELDS if c != "signal_strength_dbm"]
    body = F.to_json(F.struct(*others), {"ignoreNullFields": "false"})
    signal = F.col("signal_strength_dbm")
    whole = (signal == F.floor(signal)) & (F.abs(signal) < 1e15)
    signal_text = (
        F.when(signal.isNull(), F.lit("null"))
        .when(whole, signal.cast("bigint").cast("string"))
        .otherwise(signal.cast("string"))
    )
    text = F.concat(
        F.expr("substring(_body, 1, length(_body) - 1)"),
        F.lit(',"signal_strength_dbm":'),
        signal_text,
        F.lit("}"),
    )
    return events.select("message_id", "publish_ts", body.alias("_body"), "signal_strength_dbm").select(
        "message_id", "publish_ts", F.encode(text, "UTF-8").alias("data")
    )

