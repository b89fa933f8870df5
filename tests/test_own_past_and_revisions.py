"""Period KPIs from summaries, level changes, daily patterns, shared outages, revised and broker-fed streams."""

import datetime as dt
import itertools
from collections import defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellpulse.operators import outages, patterns, summaries
from cellpulse.operators.enrich import silver_events
from cellpulse.operators.windows import tower_kpi
from cellpulse.plans import jobs
from cellpulse.sources.tables import BROKER_SCHEMA, broker_messages, broker_position, stream_broker_rows
from cellpulse.storage import new_run_folder
from cellpulse.streaming import medallion as M
from cellpulse.streaming import revisions
from tests.helpers import event_text, messages_df

START = dt.datetime(2024, 1, 1)
HOUR = dt.timedelta(hours=1)


def test_periods_from_summaries_equal_those_from_events(spark, sf001):
    silver = jobs.silver_events(spark, sf001).cache()
    path = new_run_folder(spark, "summaries")
    for half in (0, 1):  # minutes get further summaries later
        summaries.add_summaries(silver.where(F.col("message_id") % 2 == half), path)
    got = {(r.grain, r.period_start, r.tower_id): r for r in
           summaries.tower_period_kpi(summaries.read_summaries(spark, path)).collect()}
    hours = jobs.tower_hourly_kpi(spark, sf001).collect()
    assert len(hours) == sum(k[0] == "hour" for k in got)
    for r in hours:
        row = got["hour", r.publish_hour, r.tower_id]
        assert row[3:10] == r[2:9]
    events = defaultdict(list)
    for r in silver.select("tower_id", "latency_ms", "subscriber_id", F.date_trunc("month", "publish_ts")).collect():
        events[r[3], r[0]].append(r[1:3])
    for (month, tower), rows in events.items():
        row = got["month", month, tower]
        latency, people = sorted(r[0] for r in rows), len({r[1] for r in rows})
        assert row.event_count == len(rows) == sum(r.event_count for k, r in got.items() if k[0] == "day" and k[2] == tower)
        assert row.approx_subscribers == pytest.approx(people, rel=0 if people < 100 else 0.1)
        for q, value in ((0.5, row.p50_latency_ms), (0.95, row.p95_latency_ms)):
            rank, slack = int(np.ceil(q * len(rows))), 0 if len(rows) < 100 else 0.01 * len(rows)
            low, high = np.searchsorted(latency, value, "left") + 1, np.searchsorted(latency, value, "right")
            assert low - slack <= rank <= high + slack
    silver.unpersist()


def _total(values, cuts):
    noise = np.mean(np.diff(values) ** 2) / 2
    parts = np.split(values, cuts)
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * np.log(len(values)) * noise * len(cuts)


def test_level_changes_are_the_best_of_all_cuts():
    draw = np.random.default_rng(3)
    for _ in range(60):
        n = int(draw.integers(3, 15))
        values = draw.normal(0, 1, n) + np.repeat(draw.choice([0, 4, 9], 5), 3)[:n]
        every = [c for k in range(4) for c in itertools.combinations(range(3, n - 2), k)
                 if all(b - a >= 3 for a, b in zip((0, *c), (*c, n)))] or [()]
        assert _total(values, patterns.level_changes(values)) == pytest.approx(min(_total(values, list(c)) for c in every))
    assert patterns.level_changes(np.full(50, 0.3)) == []
    assert patterns.level_changes(np.array([1.0] * 10 + [50.0] + [1.0] * 10)) == []
    assert patterns.level_changes(np.r_[draw.normal(0, 1, 700), draw.normal(9, 1, 700)]) == [700]


def _hourly(spark, values):
    """Made-up events: one per tower and hour, with its latency; loss stays at 1."""
    rows = [(t, START + h * HOUR, float(v), 1.0, 5.0) for t, series in values.items() for h, v in series]
    return spark.createDataFrame(rows, "tower_id string, publish_ts timestamp, latency_ms double, packet_loss double, total_throughput double")


def test_a_lasting_change_is_found(spark):
    noise = np.random.default_rng(1).normal(0, 1, 60)
    silver = _hourly(spark, {"moved": [(h, 20 + 15 * (h >= 40) + noise[h]) for h in range(60)], "steady": [(h, 20 + noise[h]) for h in range(60)]})
    (row,) = patterns.tower_change_points(silver).collect()
    assert row[:3] == ("moved", "latency_ms", START + 40 * HOUR)
    assert row.level_before == pytest.approx(20, abs=1) and row.level_after == pytest.approx(35, abs=1)
    assert patterns.tower_change_points(silver.where("false")).count() == 0


def test_hours_against_the_same_hour_of_earlier_days(spark):
    draw = np.random.default_rng(2)
    series = {"daily": [(h, 10 + 30 * (h % 24 == 19)) for h in range(96)],
              "jump": [(h, 10 + 30 * (h % 24 == 19) + draw.random() + 40 * (h == 80)) for h in range(96) if h % 7]}
    got = patterns.tower_daily_pattern_anomalies(_hourly(spark, series)).where("metric = 'latency_ms'").collect()
    assert len(got) == sum(map(len, series.values()))
    for tower, values in series.items():
        past = {h: [v for g, v in values if g < h and (h - g) % 24 == 0] for h, _ in values}
        apart = median(abs(v - median(past[h])) for h, v in values if past[h])
        for r in (r for r in got if r.tower_id == tower):
            h = (r.hour_start - START) // HOUR
            assert r.baseline == (pytest.approx(median(past[h])) if past[h] else None)
            assert r.deviation == pytest.approx(apart)
    assert [(r.tower_id, (r.hour_start - START) // HOUR) for r in got if r.is_abnormal] == [("jump", 80)]


def test_shared_outages_equal_a_scan_of_all_minutes(spark):
    draw = np.random.default_rng(5)
    minute = dt.timedelta(minutes=1)
    incidents, province = [], {f"T{i}": ("Hà Nam", "ha nam ", "Lao", None)[i % 4] for i in range(16)}
    for tower in province:
        at = 0
        for _ in range(12):
            at += int(draw.integers(1, 60))
            end = at + int(draw.integers(1, 90))
            incidents.append((tower, at, end))
            at = end + 10
    rows = spark.createDataFrame([(t, START + a * minute, START + b * minute) for t, a, b in incidents],
                                 "tower_id string, incident_start timestamp, incident_end timestamp")
    registry = spark.createDataFrame([(t, p, "5G", START - HOUR) for t, p in province.items()],
                                     "tower_id string, province string, technology string, valid_from timestamp")
    want = set()
    for key, names in (("ha nam", ("Hà Nam", "ha nam ")), ("lao", ("Lao",))):
        active = defaultdict(set)
        for t, a, b in incidents:
            if province[t] in names:
                for m in range(a, b):
                    active[m].add(t)
        opened = None
        for m in range(max(active) + 2):
            shared = len(active[m]) >= 3
            if shared and opened is None:
                opened = m
            elif not shared and opened is not None:
                during = [active[x] for x in range(opened, m)]
                want.add((key, START + opened * minute, START + m * minute, max(map(len, during)), tuple(sorted(set().union(*during)))))
                opened = None
    got = outages.province_incidents(rows, registry, min_towers=3).collect()
    assert len(want) > 5 and {(*r[:4], tuple(r.towers)) for r in got} == want and len(got) == len(want)


def test_late_messages_revise_streamed_kpis(spark):
    root = new_run_folder(spark, "revised")
    layout = M.Layout(root)
    seconds = [[0, 10, 130], [20, 70, 300], [5, 5, 15], [310, 400, 90]]  # publish times per file; windows close in between
    messages = None
    numbers = itertools.count(1)
    for part in seconds:
        rows = [messages_df(spark, [event_text(event_id=f"e{n}", latency_ms=n)], M_START + dt.timedelta(seconds=s)).withColumn(
            "message_id", F.lit(n).cast("long")) for s, n in zip(part, numbers)]
        part_df = rows[0].unionByName(rows[1]).unionByName(rows[2])
        part_df.coalesce(1).write.mode("append").parquet(f"{root}/source")
        M.start_bronze(spark, f"{root}/source", layout).awaitTermination()
        for query in M.start_refine(spark, layout):
            query.awaitTermination()
        revisions.start_tower_kpi_revisions(spark, layout).awaitTermination()
        messages = part_df if messages is None else messages.unionByName(part_df)
    closed = tower_kpi(silver_events(messages)).where(F.col("window_end") <= F.lit(M_START + dt.timedelta(seconds=340)))
    got = revisions.tower_kpi_revisions(spark, layout)
    assert sorted(got.drop("revision").collect()) == sorted(closed.collect()) and closed.count() == 3
    every = revisions.tower_kpi_revisions(spark, layout, every=True).orderBy("window_start", "revision").collect()
    first = [(r.revision, r.event_count) for r in every if r.window_start == every[0].window_start]
    assert first == [(1, 2), (2, 3), (3, 6)]
    revisions.start_tower_kpi_revisions(spark, layout).awaitTermination()
    assert revisions.tower_kpi_revisions(spark, layout, every=True).count() == len(every)


M_START = dt.datetime(2024, 1, 1, 23, 58, tzinfo=dt.timezone.utc)  # windows on both sides of midnight


def test_broker_rows_fill_bronze_once(spark):
    root = new_run_folder(spark, "broker")
    layout = M.Layout(root)
    at = START
    rows = [(None, b"a", "t", 0, 0, at), (None, b"a", "t", 0, 7, at), (None, b"\xff", "t", 2, 0, at), (None, None, "t", 1, 2**50 + 1, at),
            (b"k", b"b", "other", 0, 0, at)]
    for batch in (rows[:3], rows[1:]):  # the second delivery repeats two rows
        spark.createDataFrame(batch, BROKER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/rows")
        M.start_bronze_from(broker_messages(stream_broker_rows(spark, f"{root}/rows"), "t", 3), layout).awaitTermination()
    bronze = M.read_layer(spark, layout, "bronze").select(*broker_position("message_id", 3), "data")
    assert sorted((p, o, bytes(d)) for p, o, d in bronze.collect()) == [(0, 0, b"a"), (0, 7, b"a"), (1, 2**50 + 1, b""), (2, 0, b"\xff")]
    with pytest.raises(Exception, match="more than 2 partitions"):
        broker_messages(spark.createDataFrame(rows, BROKER_SCHEMA), "t", 2).collect()
