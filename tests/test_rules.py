"""Validation and enrichment boundaries on hand-built messages."""

import math

import pytest

from cellpulse.operators import validation as V
from cellpulse.operators.enrich import silver_events
from tests.helpers import event_text, messages_df

VALIDATION_CASES = [
    ({}, None),
    ({"tower_id": ""}, None),
    ({"tower_id": 7}, None),
    ({"extra": 1}, None),
    ({"download_mb": 0, "upload_mb": 0, "latency_ms": 0, "packet_loss": 0}, None),
    ({"packet_loss": 100, "signal_strength_dbm": -150}, None),
    ({"signal_strength_dbm": -30}, None),
    ({"province": None}, "missing_field"),
    ({"download_mb": "12.5"}, "missing_field"),
    ({"download_mb": True}, "missing_field"),
    ({"latency_ms": -0.01}, "negative_value"),
    ({"packet_loss": -100}, "negative_value"),
    ({"packet_loss": 100.01}, "out_of_range"),
    ({"packet_loss": math.nan}, "out_of_range"),
    ({"signal_strength_dbm": -150.01}, "out_of_range"),
    ({"signal_strength_dbm": -29.99}, "out_of_range"),
    ({"download_mb": math.nan}, "non_finite"),
    ({"download_mb": "NaN"}, "non_finite"),
    ({"latency_ms": math.inf}, "non_finite"),
    ({"latency_ms": -math.inf}, "negative_value"),
    ({"timestamp": "yesterday"}, "bad_timestamp"),
    ({"timestamp": "2024"}, "bad_timestamp"),
    ({"timestamp": "2024-02-30T00:00:00Z"}, "bad_timestamp"),
    ({"timestamp": 1704133800}, "bad_timestamp"),
    ({"timestamp": "2024-01-01T18:30:00Z\n"}, "bad_timestamp"),
    ({"timestamp": "2024-01-01T18:30:00+24:00"}, "bad_timestamp"),
    ({"timestamp": "0000-01-01"}, "bad_timestamp"),
    ({"timestamp": "2024-01-01T18:30:00+23:59"}, None),
]

BASE = event_text()
MALFORMED = [
    "", "null", "42", "[]", BASE[:-1], BASE.replace('"', "'"), "[" + BASE + "]",
    BASE + " junk", BASE + BASE, "﻿" + BASE, '{"download_mb": +Infinity}',
    '{"a": 1}] [{"b": 2}',
]


@pytest.fixture(scope="module")
def judged(spark):
    payloads = [event_text(c) for c, _ in VALIDATION_CASES] + MALFORMED + ["{}"]
    payloads.append(b'{"event_id": "\xff"}')
    df = V.judged_messages(messages_df(spark, payloads))
    return {r["message_id"]: r for r in df.collect()}


def test_rule_cases(judged):
    for i, (change, reason) in enumerate(VALIDATION_CASES):
        assert judged[i + 1]["reject_reason"] == reason, change


def test_whole_messages_that_are_not_one_object(judged):
    n = len(VALIDATION_CASES)
    for j, text in enumerate(MALFORMED):
        row = judged[n + j + 1]
        assert row["reject_reason"] == "malformed", text
        assert all(row[f] is None for f in ("event_id", "timestamp", "download_mb"))
    assert judged[n + len(MALFORMED) + 1]["reject_reason"] == "missing_field"  # {}
    invalid_utf8 = judged[n + len(MALFORMED) + 2]
    assert invalid_utf8["text"] is None and invalid_utf8["reject_reason"] == "malformed"


def test_malformed_sets_no_other_flag(judged):
    for r in judged.values():
        if r["malformed"]:
            assert not any(r[f] for f in V.REJECT_REASONS[1:])


def test_string_fields_keep_json_text(spark):
    df = V.parse_events(V.decode(messages_df(spark, [
        event_text({"tower_id": 17, "province": {"a": [1, 2]}, "technology": True}),
        '{"download_mb": 1, "download_mb": 2, "upload_mb": "+INF", "latency_ms": "Infinity"}',
    ])))
    a, b = sorted(df.collect(), key=lambda r: r["message_id"])
    assert (a["tower_id"], a["province"], a["technology"]) == ("17", '{"a":[1,2]}', "true")
    assert b["download_mb"] == 2.0 and b["upload_mb"] is None and b["latency_ms"] == math.inf


ENRICH_CASES = [
    ({}, {"signal_level": "Excellent", "latency_category": "Low", "packet_loss_category": "Low",
          "network_quality": "Excellent", "throughput_ratio": 4.0, "upload_ratio": 0.25,
          "total_throughput": 500.0, "hour": 18, "day_of_week": "Monday", "is_peak_hour": True}),
    ({"signal_strength_dbm": -75}, {"signal_level": "Excellent"}),
    ({"signal_strength_dbm": -75.01}, {"signal_level": "Good"}),
    ({"signal_strength_dbm": -90}, {"signal_level": "Good"}),
    ({"signal_strength_dbm": -90.01}, {"signal_level": "Poor"}),
    ({"latency_ms": 19.99}, {"latency_category": "Low", "network_quality": "Good"}),
    ({"latency_ms": 20}, {"latency_category": "Medium"}),
    ({"latency_ms": 49.99}, {"latency_category": "Medium", "network_quality": "Poor"}),
    ({"latency_ms": 50}, {"latency_category": "High"}),
    ({"packet_loss": 0.49}, {"packet_loss_category": "Low"}),
    ({"packet_loss": 1.99}, {"packet_loss_category": "Medium", "network_quality": "Poor"}),
    ({"packet_loss": 2}, {"packet_loss_category": "High"}),
    ({"download_mb": 300, "latency_ms": 15, "packet_loss": 0.5},
     {"network_quality": "Excellent", "packet_loss_category": "Medium"}),
    ({"download_mb": 299.99}, {"network_quality": "Good"}),
    ({"download_mb": 100, "latency_ms": 40, "packet_loss": 1}, {"network_quality": "Good"}),
    ({"download_mb": 99.99}, {"network_quality": "Poor"}),
    ({"upload_mb": 0}, {"throughput_ratio": None, "upload_ratio": 0.0}),
    ({"download_mb": 0}, {"throughput_ratio": 0.0, "upload_ratio": None}),
    ({"download_mb": 1, "upload_mb": 8}, {"throughput_ratio": 0.12}),
    ({"download_mb": 107, "upload_mb": 40}, {"throughput_ratio": 2.67}),
    ({"download_mb": 32, "upload_mb": 1}, {"upload_ratio": 0.0312}),
    ({"download_mb": 20000, "upload_mb": 1}, {"upload_ratio": 0.0001, "throughput_ratio": 20000.0}),
    ({"download_mb": 0.1, "upload_mb": 0.2}, {"total_throughput": 0.30000000000000004}),
    ({"timestamp": "2024-01-01T17:59:59Z"}, {"hour": 17, "is_peak_hour": False}),
    ({"timestamp": "2024-01-01T22:59:59Z"}, {"hour": 22, "is_peak_hour": True}),
    ({"timestamp": "2024-01-01T23:00:00Z"}, {"hour": 23, "is_peak_hour": False}),
    ({"timestamp": "2024-01-01T01:30:00+07:00"},
     {"hour": 1, "day_of_week": "Monday", "is_peak_hour": False}),
    ({"timestamp": "2024-01-07"}, {"hour": 0, "day_of_week": "Sunday"}),
]


def test_enrichment_cases(spark):
    df = silver_events(messages_df(spark, [event_text(c) for c, _ in ENRICH_CASES]))
    rows = {r["message_id"]: r for r in df.collect()}
    for i, (change, expected) in enumerate(ENRICH_CASES):
        row = rows[i + 1]
        for k, v in expected.items():
            assert row[k] == v, (change, k, row[k], v)


def test_event_time_reads_the_offset(spark):
    df = silver_events(messages_df(spark, [
        event_text({"timestamp": "2024-01-01T01:30:00+07:00"}),
        event_text({"timestamp": "2024-01-01 01:30:00.1234567"}),
    ]))
    a, b = sorted(df.collect(), key=lambda r: r["message_id"])
    assert str(a["event_time"]) == "2023-12-31 18:30:00"
    assert str(b["event_time"]) == "2024-01-01 01:30:00.123456"


def test_flags_are_judged_each_on_its_own(spark):
    df = V.validation_flags(V.parse(V.decode(messages_df(spark, [
        event_text({"packet_loss": -5, "signal_strength_dbm": -250, "latency_ms": math.inf,
                    "timestamp": "yesterday"}),
    ]))))
    row = df.first()
    assert not row["malformed"] and not row["missing_field"]
    assert row["negative_value"] and row["out_of_range"] and row["non_finite"] and row["bad_timestamp"]
    reasons = V.reject_reasons(messages_df(spark, [event_text({"packet_loss": -5, "signal_strength_dbm": -250})]))
    assert reasons.first()["reject_reason"] == "negative_value"
