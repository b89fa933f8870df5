"""Generator laws, sink round trips and data-quality invariants."""

import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cellpulse.functions.text import province_key, technology_key
from cellpulse.operators import synthetic as G
from cellpulse.operators import validation as V
from cellpulse.plans import jobs
from tests import brute_force as bf
from tests.helpers import messages_df


def test_synthetic_events_are_clean_and_repeatable(spark, sf0001):
    a = jobs.synthetic_events(spark, sf0001)
    rows = a.collect()
    assert len(rows) == a.select("message_id").distinct().count()
    assert len({r["event_id"] for r in rows}) == len(rows)
    for r in rows:
        assert -110 <= r["signal_strength_dbm"] <= -60 and r["signal_strength_dbm"] == int(r["signal_strength_dbm"])
        assert r["technology"] in ("4G", "5G") and r["province"] in G.PROVINCES
        for m in ("download_mb", "upload_mb", "latency_ms", "packet_loss"):
            assert round(r[m], 2) == r[m]
    again = {r["message_id"]: r for r in jobs.synthetic_events(spark, sf0001).repartition(5).collect()}
    assert all(again[r["message_id"]] == r for r in rows)


def test_profiles_follow_technology_and_signal(spark, sf0001):
    for r in jobs.synthetic_events(spark, sf0001).collect():
        band = 0 if r["signal_strength_dbm"] > -75 else 1 if r["signal_strength_dbm"] > -90 else 2
        ranges = G.PROFILES[r["technology"]][band]
        for (lo, hi), m in zip(ranges, ("download_mb", "upload_mb", "latency_ms", "packet_loss")):
            assert lo <= r[m] <= hi


def test_faults_are_exactly_the_rejects(spark, sf001):
    faulted = jobs.inject_faults(spark, sf001)
    rate = faulted.where(F.col("fault_kind").isNotNull()).count() / faulted.count()
    assert 0.08 < rate < 0.12
    kinds = {r["message_id"]: r["fault_kind"] for r in faulted.collect()}
    encoded = G.encode_messages(faulted)
    reasons = {r["message_id"]: r["reject_reason"] for r in V.outcomes(encoded).collect()}
    assert reasons == kinds
    assert Counter(kinds.values()).keys() == {None, "missing_field", "negative_value", "out_of_range"}


def test_encoding_round_trips(spark, sf0001):
    faulted = jobs.inject_faults(spark, sf0001)
    encoded = G.encode_messages(faulted)
    texts = [r["data"].decode() for r in encoded.collect()]
    assert all(set(json.loads(t)) == set(bf.FIELDS) for t in texts)
    parsed = {r["message_id"]: r for r in V.parse_events(V.decode(encoded)).collect()}
    for r in faulted.collect():
        p = parsed[r["message_id"]]
        assert p["is_object"]
        assert all(p[f] == r[f] for f in bf.FIELDS), r["message_id"]
    assert any('"signal_strength_dbm":-' in t and '.0}' not in t for t in texts)


def test_json_export_round_trips(spark, sf0001):
    lines = {r["message_id"]: json.loads(r["json_line"]) for r in jobs.silver_json_export(spark, sf0001).collect()}
    silver = {r["message_id"]: r for r in jobs.silver_events(spark, sf0001).collect()}
    assert set(lines) == set(silver)
    for mid, obj in lines.items():
        row = silver[mid]
        assert set(obj) == set(row.asDict())
        assert obj["throughput_ratio"] == row["throughput_ratio"]
        assert obj["event_time"].endswith("Z")
        assert obj["download_mb"] == row["download_mb"]


def test_text_archive_restores_texts(spark, sf0001):
    lines = jobs.bronze_text_archive(spark, sf0001).collect()
    decoded = jobs.decode_messages(spark, sf0001).where(F.col("text").isNotNull()).collect()
    expected = Counter(line for r in decoded for line in r["text"].split("\n"))
    assert Counter(r["line"] for r in lines) == expected
    for r in lines:
        assert (r["window_end"] - r["window_start"]).total_seconds() == 60


def test_reconciliation_and_summary_laws(spark, sf001):
    rec = jobs.layer_reconciliation(spark, sf001).collect()
    total = jobs.decode_messages(spark, sf001).count()
    assert sum(r["bronze"] for r in rec) == total
    for r in rec:
        assert r["bronze"] == r["silver"] + r["rejected"]
        assert r["rejected"] == sum(r[x] for x in V.REJECT_REASONS)
    summary = jobs.reject_summary(spark, sf001).collect()
    assert sum(r["rejected"] for r in summary) == jobs.reject_reasons(spark, sf001).count()
    assert all(0 < r["share"] <= 1 for r in summary)
    kpi_events = jobs.tower_kpi(spark, sf001).agg(F.sum("event_count")).first()[0]
    assert kpi_events == jobs.valid_events(spark, sf001).count()


def test_duplicates_and_redeliveries(spark, sf001):
    rows = pq.read_table(f"{sf001}/tower_messages.parquet").to_pylist()
    per_id = Counter(r["message_id"] for r in rows)
    red = {r["message_id"]: r["deliveries"] for r in jobs.redelivered_messages(spark, sf001).collect()}
    assert red == {k: v for k, v in per_id.items() if v > 1}
    model = [r for r in bf.messages(rows) if r["reject_reason"] is None]
    by_event = defaultdict(list)
    first = {}
    for r in rows:
        first.setdefault(r["message_id"], r["data"])
    for r in model:
        by_event[r["event_id"]].append(r)
    got = {r["event_id"]: r for r in jobs.duplicate_event_ids(spark, sf001).collect()}
    expected = {e: rs for e, rs in by_event.items() if len(rs) > 1}
    assert set(got) == set(expected)
    for e, rs in expected.items():
        assert got[e]["copies"] == len(rs)
        assert got[e]["same_payload"] == (len({first[r["message_id"]] for r in rs}) == 1)


def test_oversized_and_unknown_keys(spark, sf001):
    rows = pq.read_table(f"{sf001}/tower_messages.parquet").to_pylist()
    big = {r["message_id"] for r in rows if len(r["data"]) > 4096}
    assert {r["message_id"] for r in jobs.oversized_messages(spark, sf001).collect()} == big
    counts = Counter()
    for r in bf.messages(rows):
        if r["is_object"]:
            counts.update(set(json.loads(r["text"])) - set(bf.FIELDS))
    got = {r["key_name"]: r["messages"] for r in jobs.unknown_payload_keys(spark, sf001).collect()}
    assert got == dict(counts)


def test_timestamp_forms_cover_objects(spark, sf001):
    rows = pq.read_table(f"{sf001}/tower_messages.parquet").to_pylist()
    model = [r for r in bf.messages(rows) if r["is_object"] and r["timestamp"] is not None]
    got = {r["form"]: r["messages"] for r in jobs.timestamp_forms(spark, sf001).collect()}
    assert sum(got.values()) == len(model)
    assert got["invalid"] == sum(1 for r in model if r["bad_timestamp"])


def test_province_and_technology_keys(spark):
    names = ["Tân Hòa", " tan hoa ", "TAN HOA", "Tân Hòa", "Đà Nẵng", "\tda nang ", "", None]
    df = spark.createDataFrame([(n,) for n in names], "p string")
    keys = [r[0] for r in df.select(province_key(F.col("p"))).collect()]
    assert keys[:4] == ["tan hoa"] * 4
    assert keys[4:6] == ["da nang", "da nang"]
    assert keys[6:] == ["", None]
    techs = spark.createDataFrame([(" 4G",), ("4g",), ("LTE",), ("5G ",)], "t string")
    assert [r[0] for r in techs.select(technology_key(F.col("t"))).collect()] == ["4G", "4G", "LTE", "5G"]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from cellpulse.operators.enrich import silver_events
    from cellpulse.operators.windows import tower_kpi
    from cellpulse.sources.tables import read_messages

    m = read_messages(spark, sf001)
    a = {tuple(r) for r in tower_kpi(silver_events(m)).collect()}
    b = {tuple(r) for r in tower_kpi(silver_events(m.repartition(7, "publish_ts"))).collect()}
    assert a == b


def test_rounding_matches_python(spark):
    from cellpulse.functions.rounding import round_half_even

    values = [2.675, 0.125, 0.375, 1.005, 0.005, 5e-05, 0.00015, 107 / 40, 2 / 3, -2.675,
              123456.785, 1e-9, math.inf, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(round_half_even(F.col("x"), 2).alias("a"), round_half_even(F.col("x"), 4).alias("b")).collect()
    for v, r in zip(values, got):
        if v is None:
            assert r["a"] is None
        else:
            assert r["a"] == round(v, 2) and r["b"] == round(v, 4), v


def test_messages_with_same_id_are_copies(spark):
    payload = '{"event_id": "x"}'
    df = messages_df(spark, [payload, payload])
    assert V.decode_messages(df).count() == 2


def test_dimension_ids_do_not_truncate(spark):
    towers = G.tower_dimension(spark, n=1200, seed=3).orderBy("tower_index").collect()
    assert towers[0]["tower_id"] == "BTS001" and towers[-1]["tower_id"] == "BTS1200"
    assert len({t["tower_id"] for t in towers}) == 1200
    subs = G.subscriber_dimension(spark, n=1_000_001).orderBy(F.desc("subscriber_index")).first()
    assert subs["subscriber_id"] == "SUB1000001"
