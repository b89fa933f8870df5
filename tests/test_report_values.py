"""Every row of the grouped reports against plain scans of the Silver rows."""

import datetime as dt
import unicodedata
from collections import defaultdict
from fractions import Fraction

import pytest

from cellpulse.operators import reports
from cellpulse.plans import jobs
from cellpulse.sources.tables import read_messages, read_registry
from tests.brute_force import METRICS, rounding_accepts

MEASURES = METRICS + ("total_throughput",)


@pytest.fixture(scope="module")
def silver(spark, sf0001):
    return [r.asDict() for r in jobs.silver_events(spark, sf0001).collect()]


def _grouped(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


def _minute(r):
    return r["publish_ts"].replace(second=0, microsecond=0)


def _plain(province):
    letters = unicodedata.normalize("NFD", province.replace("đ", "d").replace("Đ", "D"))
    return "".join(c for c in letters if not unicodedata.category(c).startswith("M")).lower().strip()


def _local_hour(r):
    return (r["event_time"].astimezone(dt.timezone.utc) + dt.timedelta(hours=7)).hour


KPI_REPORTS = {
    "province_kpi": (("window_start", "province_key"), lambda r: (_minute(r), _plain(r["province"]))),
    "technology_kpi": (("window_start", "technology_key"), lambda r: (_minute(r), r["technology"].strip().upper())),
    "performance_trend": (("bucket_start",), lambda r: (r["event_time"].replace(minute=0, second=0, microsecond=0),)),
    "peak_vs_offpeak": (("is_peak_hour",), lambda r: (18 <= r["hour"] <= 22,)),
    "local_peak_vs_offpeak": (("is_local_peak",), lambda r: (18 <= _local_hour(r) <= 22,)),
    "tower_daily_summary": (("publish_date", "tower_id"), lambda r: (r["publish_ts"].date(), r["tower_id"])),
}


@pytest.mark.parametrize("name", KPI_REPORTS)
def test_measures_per_group(spark, sf0001, silver, name):
    columns, key = KPI_REPORTS[name]
    want = _grouped(silver, key)
    got = {tuple(r[c] for c in columns): r.asDict() for r in getattr(jobs, name)(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    for group, rows in want.items():
        assert got[group]["event_count"] == len(rows)
        for m in MEASURES:
            assert rounding_accepts(got[group][f"avg_{m}"], sum(Fraction(r[m]) for r in rows) / len(rows)), (group, m)
        for quality in ("Excellent", "Good", "Poor"):
            part = sum(r["network_quality"] == quality for r in rows) / len(rows)
            assert got[group].get(f"{quality.lower()}_share", part) == pytest.approx(part)


def test_signal_levels(spark, sf0001, silver):
    got = {r.tower_id: tuple(r)[1:] for r in jobs.signal_level_mix(spark, sf0001).collect()}
    assert got == {t: (len(rows), *(sum(r["signal_level"] == s for r in rows) for s in ("Excellent", "Good", "Poor")))
                   for t, rows in _grouped(silver, lambda r: r["tower_id"]).items()}


def test_subscriber_usage(spark, sf0001, silver):
    want = _grouped(silver, lambda r: r["subscriber_id"])
    got = {r.subscriber_id: r for r in jobs.subscriber_usage(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    for subscriber, rows in want.items():
        times = [r["publish_ts"] for r in rows]
        assert tuple(got[subscriber])[1:] == (
            len(rows), pytest.approx(sum(r["download_mb"] for r in rows)), pytest.approx(sum(r["upload_mb"] for r in rows)),
            len({r["tower_id"] for r in rows}), min(times), max(times))


def test_clock_skew(spark, sf0001, silver):
    want = _grouped(silver, lambda r: r["tower_id"])
    got = {r.tower_id: tuple(r)[1:] for r in jobs.clock_skew(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    for tower, rows in want.items():
        skew = [(r["publish_ts"] - r["event_time"]).total_seconds() for r in rows]
        assert got[tower] == (len(rows), pytest.approx(min(skew)), pytest.approx(max(skew)), pytest.approx(sum(skew) / len(skew)),
                              sum(s > 600 for s in skew), sum(s < 0 for s in skew))


def test_unregistered_towers(spark, sf0001, silver):
    known = {r.tower_id for r in read_registry(spark, sf0001).collect()}
    want = {t: (len(rows), min(r["publish_ts"] for r in rows), max(r["publish_ts"] for r in rows))
            for t, rows in _grouped(silver, lambda r: r["tower_id"]).items() if t not in known}
    assert {r.tower_id: tuple(r)[1:] for r in jobs.unregistered_towers(spark, sf0001).collect()} == want


def test_worst_towers_rank_by_exact_means(spark):
    day = dt.datetime(2024, 1, 1, 12)
    # Made-up latencies: B and A tie at 0.1, D beats C in the eighth decimal, E has too few events.
    latency = {"B": [0.1] * 3, "A": [0.05, 0.1, 0.1, 0.15], "C": [7.0] * 3, "D": [7.0, 7.0, 7.00000003], "E": [900.0]}
    rows = [(day, t, x) for t, values in latency.items() for x in values]
    frame = spark.createDataFrame(rows, "publish_ts timestamp, tower_id string, latency_ms double")
    got = reports.worst_towers_daily(frame, k=3, min_events=3).orderBy("rank").collect()
    assert [tuple(r)[1:] for r in got] == [(1, "D", 3, 7.0), (2, "C", 3, 7.0), (3, "A", 4, 0.1)]


def test_registry_provinces_hold_every_labelled_event(spark, sf0001, silver):
    history = _grouped(jobs.tower_registry_history(spark, sf0001).collect(), lambda r: r.tower_id)
    want = defaultdict(list)
    for r in silver:
        for v in history[r["tower_id"]]:
            if v.valid_from <= r["publish_ts"] and (v.valid_to is None or r["publish_ts"] < v.valid_to):
                want[r["publish_ts"].date(), v.province and _plain(v.province)].append(r)
    got = {(r.publish_date, r.province_key): r for r in jobs.registry_province_kpi(spark, sf0001).collect() if r.province_key is not None}
    assert got.keys() == {k for k in want if k[1] is not None}
    for group, r in got.items():
        assert r.event_count == len(want[group])
        assert rounding_accepts(r.avg_latency_ms, sum(Fraction(x["latency_ms"]) for x in want[group]) / len(want[group]))


def test_streamed_layers_hold_the_batch_rows(spark, sf0001, silver):
    messages = {r.message_id: (r.publish_ts, bytes(r.data)) for r in read_messages(spark, sf0001).collect()}
    bronze = jobs.bronze_ingest(spark, sf0001).collect()
    assert len(bronze) == len(messages) and {r.message_id: (r.publish_ts, bytes(r.data)) for r in bronze} == messages
    refined = jobs.silver_refine(spark, sf0001).collect()
    assert len(refined) == len(silver) and {r.message_id: r.asDict() for r in refined} == {r["message_id"]: r for r in silver}
    events = jobs.gold_events_load(spark, sf0001).collect()
    columns = [c for c in events[0].asDict() if c != "timestamp"]
    want = sorted(repr([r[c] for c in columns] + [r["event_time"]]) for r in silver)
    assert sorted(repr([r[c] for c in columns] + [r["timestamp"]]) for r in events) == want
