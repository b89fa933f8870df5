"""Spark jobs against the plain-Python model, message by message, on stored tables."""

import math

import pyarrow.parquet as pq
import pytest

from cellpulse.plans import jobs
from tests import brute_force as bf


def _model(tables_dir):
    rows = pq.read_table(f"{tables_dir}/tower_messages.parquet").to_pylist()
    return {r["message_id"]: r for r in bf.messages(rows)}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_parse_events_match_model(spark, tables):
    model = _model(tables)
    got = {r["message_id"]: r for r in jobs.parse_events(spark, tables).collect()}
    assert set(got) == set(model)
    bad = []
    for mid, r in got.items():
        m = model[mid]
        for f in ("is_object",) + bf.FIELDS:
            if not _same(r[f], m[f]):
                bad.append((mid, f, r[f], m[f]))
    assert not bad, bad[:10]


def test_validation_flags_match_model(spark, tables):
    model = _model(tables)
    got = jobs.validation_flags(spark, tables).collect()
    assert len(got) == len(model)
    bad = [(r["message_id"], n, r[n]) for r in got for n in bf.ORDER
           if r[n] != model[r["message_id"]][n]]
    assert not bad, bad[:10]


def test_reject_reasons_match_model(spark, tables):
    model = _model(tables)
    got = {r["message_id"]: r for r in jobs.reject_reasons(spark, tables).collect()}
    expected = {k: v for k, v in model.items() if v["reject_reason"] is not None}
    assert set(got) == set(expected)
    assert all(got[k]["reject_reason"] == expected[k]["reject_reason"] for k in got)
    assert all(got[k]["raw_text"] == expected[k]["text"] for k in got)


def test_silver_events_match_model(spark, tables):
    model = _model(tables)
    got = {r["message_id"]: r for r in jobs.silver_events(spark, tables).collect()}
    expected = {k: v for k, v in model.items() if v["reject_reason"] is None}
    assert set(got) == set(expected)
    cols = ("signal_level", "latency_category", "packet_loss_category", "network_quality",
            "throughput_ratio", "total_throughput", "upload_ratio", "hour", "day_of_week",
            "is_peak_hour")
    bad = []
    for mid, r in got.items():
        m = expected[mid]
        for c in cols:
            if not _same(r[c], m[c]):
                bad.append((mid, c, r[c], m[c]))
        if r["event_time"].replace(tzinfo=None) != m["event_time"].replace(tzinfo=None):
            bad.append((mid, "event_time", r["event_time"], m["event_time"]))
    assert not bad, bad[:10]


def test_tower_kpi_matches_model(spark, tables):
    model = bf.tower_kpi(_model(tables).values())
    got = jobs.tower_kpi(spark, tables).collect()
    assert len(got) == len(model)
    names = dict(zip(bf.METRICS + ("total_throughput",),
                     ("avg_download_mb", "avg_upload_mb", "avg_latency_ms", "avg_packet_loss",
                      "avg_signal_strength_dbm", "avg_total_throughput")))
    bad = []
    for r in got:
        key = (r["window_start"].replace(tzinfo=None), r["tower_id"])
        count, means = model[key]
        if r["event_count"] != count:
            bad.append((key, "event_count"))
        for metric, col in names.items():
            if not bf.rounding_accepts(r[col], means[metric]):
                bad.append((key, col, r[col], float(means[metric])))
    assert not bad, bad[:10]
