"""Laws linking the jobs: totals, stream against batch, forms, mismatches."""

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellpulse.functions.text import province_key, technology_key
from cellpulse.operators import reports
from cellpulse.plans import jobs
from tests import brute_force as bf


def test_hourly_and_profile_totals_match_window_kpis(spark, sf001):
    hourly = {(r["publish_hour"], r["tower_id"]): r["event_count"]
              for r in jobs.tower_hourly_kpi(spark, sf001).collect()}
    sums = Counter()
    for r in jobs.tower_kpi(spark, sf001).collect():
        sums[(r["window_start"].replace(minute=0), r["tower_id"])] += r["event_count"]
    assert hourly == dict(sums)
    profile = {(r["day_of_week"], r["hour"], r["is_peak_hour"]): r["event_count"]
               for r in jobs.day_hour_profile(spark, sf001).collect()}
    per_key = Counter()
    for r in jobs.time_kpi(spark, sf001).collect():
        per_key[(r["day_of_week"], r["hour"], r["is_peak_hour"])] += r["event_count"]
    assert profile == dict(per_key)


def test_stream_feeds_equal_batch_on_closed_windows(spark, sf0001):
    messages_last = jobs.decode_messages(spark, sf0001).agg(F.max("publish_ts")).first()[0]
    rejects = jobs.reject_reasons(spark, sf0001).select(
        F.window("publish_ts", "60 seconds")["start"].alias("window_start"), "reject_reason"
    ).groupBy("window_start", "reject_reason").count()
    stream = {(r["window_start"], r["reject_reason"]): r["rejected"]
              for r in jobs.stream_reject_counts(spark, sf0001).collect()}
    closed = max(k[0] for k in stream)
    batch = {(r["window_start"], r["reject_reason"]): r["count"]
             for r in rejects.where(F.col("window_start") <= closed).collect()}
    assert stream == batch
    assert closed < messages_last

    layers = {r["window_start"]: (r["bronze"], r["silver"], r["rejected"])
              for r in jobs.stream_layer_counts(spark, sf0001).collect()}
    full = {r["window_start"]: (r["bronze"], r["silver"], r["rejected"])
            for r in jobs.layer_reconciliation(spark, sf0001).collect()}
    assert all(full[w] == v for w, v in layers.items())


def test_stream_abnormal_towers_equal_batch_rule_on_stream_rows(spark, sf001):
    kpi = jobs.tower_kpi_stream(spark, sf001)
    batch = {(r["window_start"], r["tower_id"], r["metric"]): r
             for r in reports.abnormal_towers(kpi).collect()}
    stream = {(r["window_start"], r["tower_id"], r["metric"]): r
              for r in jobs.stream_abnormal_towers(spark, sf001).collect()}
    assert set(stream) == set(batch)
    for k, r in stream.items():
        assert math.isclose(r["z_score"], batch[k]["z_score"], rel_tol=1e-9)


def test_poor_quality_alerts_stream_equals_batch(spark, sf0001):
    stream = {(r["window_start"], r["tower_id"]) for r in jobs.stream_poor_quality_alerts(spark, sf0001).collect()}
    batch = {(r["window_start"], r["tower_id"]) for r in jobs.poor_quality_alerts(spark, sf0001).collect()}
    assert stream <= batch


FORMS = [
    ("utc_seconds", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z"),
    ("utc_fraction", r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\.\d+Z"),
    ("offset", r".*[+-]\d{2}:\d{2}"),
    ("space_separated", r"\d{4}-\d{2}-\d{2} .*"),
    ("date_only", r"\d{4}-\d{2}-\d{2}"),
]


def test_timestamp_forms_match_model(spark, sf001):
    rows = pq.read_table(f"{sf001}/tower_messages.parquet").to_pylist()
    expected = Counter()
    for r in bf.messages(rows):
        ts = r["timestamp"]
        if not r["is_object"] or ts is None:
            continue
        if bf.read_timestamp(ts) is None:
            expected["invalid"] += 1
            continue
        expected[next((name for name, pat in FORMS if re.fullmatch(pat, ts)), "no_zone")] += 1
    got = {r["form"]: r["messages"] for r in jobs.timestamp_forms(spark, sf001).collect()}
    assert got == dict(expected)


def test_attribute_mismatch_matches_as_of_scan(spark, sf001):
    reg = pq.read_table(f"{sf001}/tower_registry.parquet").to_pylist()
    versions = defaultdict(set)
    for r in reg:
        versions[(r["tower_id"], r["valid_from"].replace(tzinfo=None))].add((r["province"], r["technology"]))
    starts = defaultdict(list)
    for t, v in versions:
        starts[t].append(v)
    df = spark.createDataFrame(
        [(p,) for p in {r["province"] for r in reg} | {None}], "p string"
    )
    pkey = {r["p"]: r["k"] for r in df.select("p", province_key(F.col("p")).alias("k")).collect()}
    silver = jobs.silver_events(spark, sf001).select(
        "message_id", "tower_id", "publish_ts",
        province_key(F.col("province")).alias("pp"), technology_key(F.col("technology")).alias("pt"),
    ).collect()
    expected = set()
    for r in silver:
        ts = r["publish_ts"]
        vs = [v for v in starts.get(r["tower_id"], []) if v <= ts]
        if not vs:
            continue
        rows = versions[(r["tower_id"], max(vs))]
        provs, techs = {p for p, _ in rows}, {t for _, t in rows}
        rp = pkey[next(iter(provs))] if len(provs) == 1 else None
        rt = next(iter(techs)) if len(techs) == 1 else None
        rt = rt.strip().upper() if rt is not None else None
        pd_ = rp is not None and r["pp"] is not None and rp != r["pp"]
        td = rt is not None and r["pt"] is not None and rt != r["pt"]
        if pd_ or td:
            expected.add(r["message_id"])
    got = {r["message_id"] for r in jobs.tower_attribute_mismatch(spark, sf001).collect()}
    assert got == expected
