"""Causes, peers, incidents, forecasts, handovers, registry changes and late corrections against plain scans."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cellpulse.functions.text import technology_key
from cellpulse.operators import forecast, reports
from cellpulse.plans import jobs

UTC = dt.timezone.utc
MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module")
def silver(spark, sf0001):
    return [r.asDict() for r in jobs.silver_events(spark, sf0001).collect()]


def _mean(rows, column):
    return sum(r[column] for r in rows) / len(rows)


def _grouped(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


def test_causes_of_poor_quality(spark, sf0001, silver):
    want = defaultdict(Counter)
    for r in silver:
        missed = [n for n, m in (("low_download", r["download_mb"] < 100), ("high_latency", r["latency_ms"] > 40),
                                 ("high_loss", r["packet_loss"] > 1)) if m]
        assert bool(missed) == (r["network_quality"] == "Poor")
        if missed:
            want[r["publish_ts"].date(), r["tower_id"]].update(
                ["poor_events", *missed, *([f"only_{missed[0]}"] if len(missed) == 1 else [])])
    got = {(r.publish_date, r.tower_id): {k: v for k, v in r.asDict().items() if k not in ("publish_date", "tower_id") and v}
           for r in jobs.poor_quality_causes(spark, sf0001).collect()}
    assert got == want


def test_towers_against_their_peers(spark, sf0001, silver):
    keys = jobs.silver_events(spark, sf0001).select("message_id", technology_key(F.col("technology")), "signal_level")
    level = {r[0]: r[1:] for r in keys.collect()}
    got = jobs.tower_peer_benchmark(spark, sf0001).collect()
    towers = _grouped(silver, lambda r: r["tower_id"])
    assert {r.tower_id: r.event_count for r in got} == {t: len(rows) for t, rows in towers.items()}
    peers = {k: _mean(rows, "latency_ms") for k, rows in _grouped(silver, lambda r: level[r["message_id"]]).items()}
    for r in got:
        rows = towers[r.tower_id]
        assert r.expected_latency_ms == pytest.approx(sum(peers[level[x["message_id"]]] for x in rows) / len(rows))
    for m in ("latency_ms", "packet_loss", "total_throughput"):
        assert all(r[f"avg_{m}"] == pytest.approx(_mean(towers[r.tower_id], m)) for r in got)
        total = sum(r[f"expected_{m}"] * r.event_count for r in got)
        assert total == pytest.approx(sum(x[m] for x in silver))


def test_flagged_minutes_become_incidents(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    abnormal = [("A", 0, "latency"), ("A", 0, "packet_loss"), ("A", 10, "latency"), ("A", 21, "latency"), ("B", 3, "latency")]
    alerts = [("A", 5), ("A", 0), ("C", 1)]
    flags = spark.createDataFrame([(t, start + m * MINUTE, k) for t, m, k in abnormal], "tower_id string, window_start timestamp, metric string")
    poor = spark.createDataFrame([(t, start + m * MINUTE) for t, m in alerts], "tower_id string, window_start timestamp")
    local = start.astimezone().replace(tzinfo=None)
    got = sorted((r[0], (r[1] - local) / MINUTE, (r[2] - local) / MINUTE, *r[3:]) for r in reports.tower_incidents(flags, poor).collect())
    assert got == [("A", 0, 11, 3, 2, 1, 2), ("A", 21, 22, 1, 1, 0, 0), ("B", 3, 4, 1, 1, 0, 0), ("C", 1, 2, 1, 0, 0, 1)]


def test_incidents_hold_every_flag(spark, sf001):
    incidents = jobs.tower_incidents(spark, sf001)
    counted = incidents.agg(F.sum(F.col("latency_flags") + F.col("packet_loss_flags")), F.sum("poor_quality_flags")).first()
    assert (counted[0] or 0) == jobs.abnormal_towers(spark, sf001).count()
    assert (counted[1] or 0) == jobs.poor_quality_alerts(spark, sf001).count()


def test_forecast_follows_the_daily_pattern(spark, sf0001, silver):
    def traffic(tower, hour):  # made-up traffic: busy evenings, and one tower busy in the morning
        busy = 6 <= hour % 24 < 10 if tower == 3 else 18 <= hour % 24 < 23
        return (tower + 1) * (9 if busy else 2) + (hour * 7 + tower) % 3

    start = 24 * 20000 + 5
    rows = [(f"T{t}", h, traffic(t, h)) for t in range(6) for h in range(start, start + 60)]
    got = forecast.tower_traffic_forecast(spark.createDataFrame(rows, "tower_id string, epoch_hour long, events long")).withColumn(
        "hour", F.unix_seconds("forecast_hour") / 3600).collect()
    assert sorted({r.hour for r in got}) == list(range(start + 60, start + 84)) and len(got) == 6 * 24
    mean = {f"T{t}": sum(n for name, _, n in rows if name == f"T{t}") / 60 for t in range(6)}
    error = sum((r.expected_events - traffic(int(r.tower_id[1]), r.hour)) ** 2 for r in got)
    flat = sum((mean[r.tower_id] - traffic(int(r.tower_id[1]), r.hour)) ** 2 for r in got)
    assert error < flat / 4
    stored = jobs.tower_traffic_forecast(spark, sf0001).collect()
    assert len(stored) == 24 * len({r["tower_id"] for r in silver}) and all(0 <= r.expected_events < 1e9 for r in stored)
    nothing = spark.createDataFrame([], "tower_id string, epoch_hour long, events long")
    assert forecast.tower_traffic_forecast(nothing).count() == 0


def test_handovers(spark, sf001):
    silver = jobs.silver_events(spark, sf001).select("subscriber_id", "event_id", "event_time", "publish_ts", "message_id", "tower_id")
    first = {}
    for r in sorted(silver.collect(), key=lambda r: r[2:]):
        first.setdefault((r.subscriber_id, r.event_id), r)
    days = _grouped(first.values(), lambda r: (r.subscriber_id, r.event_time.date()))
    want = {k: (list(dict.fromkeys(r.tower_id for r in rows)), sum(a.tower_id != b.tower_id for a, b in zip(rows, rows[1:])))
            for k, rows in days.items()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.subscriber_tower_handover(spark, sf001).collect()}
    assert got == want


def test_registry_changes(spark, sf0001, silver):
    versions = _grouped(jobs.tower_registry_history(spark, sf0001).collect(), lambda r: r.tower_id)
    events, want = _grouped(silver, lambda r: r["tower_id"]), {}
    for tower, rows in versions.items():
        rows.sort(key=lambda r: r.valid_from)
        held = [[e for e in events[tower] if r.valid_from <= e["publish_ts"] and (r.valid_to is None or e["publish_ts"] < r.valid_to)]
                for r in rows]
        for i in range(1, len(rows)):
            if held[i - 1] or held[i]:
                means = [_mean(side, m) if side else None for m in ("latency_ms", "packet_loss", "total_throughput") for side in held[i - 1 : i + 1]]
                want[tower, rows[i].valid_from] = ([rows[i - 1].province, rows[i].province, rows[i - 1].technology, rows[i].technology,
                                                    len(held[i - 1]), len(held[i])], means)
    got = {(r[0], r[1]): r[2:] for r in jobs.registry_change_impact(spark, sf0001).collect()}
    assert want and got.keys() == want.keys()
    for key, (exact, means) in want.items():
        assert list(got[key][:6]) == exact
        assert list(got[key][6:]) == [None if m is None else pytest.approx(m, abs=0.0051) for m in means]


def test_late_corrections(spark, sf001):
    silver = {r.message_id: r for r in jobs.silver_events(spark, sf001).collect()}
    late = _grouped([r for r in jobs.late_messages(spark, sf001).collect() if r.is_valid],
                    lambda r: (r.window_start, silver[r.message_id].tower_id))
    kpi = {(r.window_start, r.tower_id): r for r in jobs.tower_kpi(spark, sf001).collect()}
    got = jobs.tower_kpi_late_corrections(spark, sf001).collect()
    assert late and {(r.window_start, r.tower_id): r.late_event_count for r in got} == {k: len(v) for k, v in late.items()}
    for r in got:
        rows = late[r.window_start, r.tower_id]
        assert r.late_latency_ms == pytest.approx(sum(silver[x.message_id].latency_ms for x in rows))
        assert all(r[c] == v for c, v in kpi[r.window_start, r.tower_id].asDict().items())
