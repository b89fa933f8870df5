"""Reports against brute-force Python over the model's Silver rows (sf0.01)."""

import datetime as dt
import math
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from cellpulse.plans import jobs
from tests import brute_force as bf


def naive(ts):
    return ts.replace(tzinfo=None) if ts is not None else None


@pytest.fixture(scope="module")
def tables(sf001):
    return sf001


@pytest.fixture(scope="module")
def model(tables):
    rows = pq.read_table(f"{tables}/tower_messages.parquet").to_pylist()
    return bf.messages(rows)


@pytest.fixture(scope="module")
def silver(model):
    return [r for r in model if r["reject_reason"] is None]


def test_scorecard_counts_and_means(spark, tables, silver):
    by_tower = defaultdict(list)
    for r in silver:
        by_tower[r["tower_id"]].append(r)
    got = {r["tower_id"]: r for r in jobs.tower_scorecard(spark, tables).collect()}
    assert set(got) == set(by_tower)
    for t, rs in by_tower.items():
        g = got[t]
        assert g["event_count"] == len(rs)
        exact = sum(Fraction(r["latency_ms"]) for r in rs) / len(rs)
        assert bf.rounding_accepts(g["avg_latency_ms"], exact)
        assert naive(g["first_publish_ts"]) == min(naive(r["publish_ts"]) for r in rs)


def test_quality_mix_shares_sum_to_one(spark, tables, silver):
    got = jobs.quality_mix(spark, tables).collect()
    per = defaultdict(float)
    expected = Counter((r["tower_id"], r["network_quality"]) for r in silver)
    for r in got:
        assert r["event_count"] == expected[(r["tower_id"], r["network_quality"])]
        per[r["tower_id"]] += r["share"]
    assert len(got) == len(expected)
    assert all(abs(v - 1) < 1e-12 for v in per.values())


def test_silence_gaps_match_sorted_scan(spark, tables, silver):
    by_tower = defaultdict(list)
    for r in silver:
        by_tower[r["tower_id"]].append(naive(r["publish_ts"]))
    expected = set()
    for t, times in by_tower.items():
        times.sort()
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() > 600:
                expected.add((t, a, b))
    got = {(r["tower_id"], naive(r["gap_start"]), naive(r["gap_end"]))
           for r in jobs.tower_silence_gaps(spark, tables).collect()}
    assert got == expected


def test_late_messages_match_arrival_scan(spark, tables, model):
    rows = pq.read_table(f"{tables}/tower_messages.parquet").to_pylist()
    valid = {r["message_id"] for r in model if r["reject_reason"] is None}
    seen, best, expected = set(), None, {}
    for r in rows:
        ts = naive(r["publish_ts"])
        if r["message_id"] in seen:
            continue
        seen.add(r["message_id"])
        if best is not None:
            watermark = best - dt.timedelta(seconds=60)
            window_end = ts.replace(second=0, microsecond=0) + dt.timedelta(seconds=60)
            if window_end <= watermark:
                expected[r["message_id"]] = (watermark, r["message_id"] in valid)
        best = ts if best is None else max(best, ts)
    got = {r["message_id"]: (naive(r["watermark"]), r["is_valid"])
           for r in jobs.late_messages(spark, tables).collect()}
    assert got == expected


def test_abnormal_towers_match_history_scan(spark, tables):
    kpi = jobs.tower_kpi(spark, tables).collect()
    by_tower = defaultdict(list)
    for r in kpi:
        by_tower[r["tower_id"]].append(r)
    expected = {}
    for t, rs in by_tower.items():
        rs.sort(key=lambda r: r["window_start"])
        for i, r in enumerate(rs):
            past = rs[max(0, i - 10):i]
            if len(past) < 5:
                continue
            for name, col in (("latency", "avg_latency_ms"), ("packet_loss", "avg_packet_loss")):
                vals = [p[col] for p in past]
                mean, sd = statistics.fmean(vals), statistics.stdev(vals)
                if sd > 0 and r[col] > mean + 3 * sd:
                    expected[(r["window_start"], t, name)] = (mean, sd)
    got = {(r["window_start"], r["tower_id"], r["metric"]): (r["baseline_mean"], r["baseline_stddev"])
           for r in jobs.abnormal_towers(spark, tables).collect()}
    assert set(got) == set(expected)
    for k in got:
        assert math.isclose(got[k][0], expected[k][0], rel_tol=1e-9)
        assert math.isclose(got[k][1], expected[k][1], rel_tol=1e-9)


def test_registry_labels_match_as_of_scan(spark, tables):
    reg = pq.read_table(f"{tables}/tower_registry.parquet").to_pylist()
    versions = defaultdict(set)
    for r in reg:
        versions[(r["tower_id"], naive(r["valid_from"]))].add((r["province"], r["technology"]))

    def at(tower, ts):
        starts = [v for (t, v) in versions if t == tower and v <= ts]
        if not starts:
            return None, None
        rows = versions[(tower, max(starts))]
        provinces = {p for p, _ in rows}
        techs = {t for _, t in rows}
        return (next(iter(provinces)) if len(provinces) == 1 else None,
                next(iter(techs)) if len(techs) == 1 else None)

    got = jobs.tower_kpi_with_attributes(spark, tables).collect()
    assert len(got) == jobs.tower_kpi(spark, tables).count()
    for r in got:
        assert (r["registry_province"], r["registry_technology"]) == at(r["tower_id"], naive(r["window_start"]))


def test_latency_quantiles_within_rank_bounds(spark, tables, silver):
    groups = defaultdict(list)
    for r in silver:
        groups[(r["tower_id"], naive(r["publish_ts"]).date())].append(r["latency_ms"])
    for r in jobs.latency_quantiles(spark, tables).collect():
        vals = sorted(groups[(r["tower_id"], r["publish_date"])])
        n = len(vals)
        assert r["event_count"] == n
        for q, col in ((0.5, "p50_latency_ms"), (0.95, "p95_latency_ms"), (0.99, "p99_latency_ms")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks, (r, col)
            if n < 100:
                assert vals[target - 1] == r[col]
            else:
                assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_approx_distinct_within_error(spark, tables):
    exact = {(r["tower_id"], r["publish_date"]): r["distinct_subscribers"]
             for r in jobs.distinct_subscribers_exact(spark, tables).collect()}
    approx = jobs.approx_distinct_subscribers(spark, tables).collect()
    assert len(approx) == len(exact)
    within = 0
    for r in approx:
        e = exact[(r["tower_id"], r["publish_date"])]
        err = abs(r["approx_subscribers"] - e) / e
        assert err <= 0.15
        if e < 100:
            assert r["approx_subscribers"] == e
        within += err <= 0.05
    assert within >= 0.95 * len(approx)


def test_heavy_subscribers_top_k(spark, tables, silver):
    totals = defaultdict(Fraction)
    for r in silver:
        totals[r["subscriber_id"]] += Fraction(r["total_throughput"])
    order = sorted(totals, key=lambda s: (-totals[s], s))[:100]
    got = sorted(jobs.heavy_subscribers(spark, tables).collect(), key=lambda r: r["rank"])
    assert [r["subscriber_id"] for r in got] == order
    assert [r["rank"] for r in got] == list(range(1, len(order) + 1))


def test_archive_audit_counts(spark, tables):
    rows = pq.read_table(f"{tables}/bronze_archive.parquet").to_pylist()
    files = defaultdict(list)
    for r in rows:
        files[r["file_name"]].append(r)
    got = {r["file_name"]: r for r in jobs.archive_file_audit(spark, tables).collect()}
    assert set(got) == set(files)
    for name, rs in files.items():
        rs.sort(key=lambda r: r["line_no"])
        g = got[name]
        reasons = []
        for r in rs:
            is_obj, f = bf.parse(r["line"])
            reasons.append(bf.reason(bf.flags(r["line"], is_obj, f)))
        blank = sum(1 for r in rs if r["line"].strip(" \t\n\r\x0b\x0c") == "")
        assert g["lines"] == len(rs)
        assert g["blank_lines"] == blank
        assert g["valid_lines"] == sum(1 for x in reasons if x is None)
        assert g["rejected_lines"] == len(rs) - blank - g["valid_lines"]
        by_no = {r["line_no"]: r["line"] for r in rs}
        assert g["repeated_lines"] == sum(1 for r in rs if by_no.get(r["line_no"] - 1) == r["line"])


def test_archive_replay_matches_line_scan(spark, tables):
    import re

    rows = pq.read_table(f"{tables}/bronze_archive.parquet").to_pylist()
    by_no = {(r["file_name"], r["line_no"]): r["line"] for r in rows}
    groups = defaultdict(list)
    for r in rows:
        if by_no.get((r["file_name"], r["line_no"] - 1)) == r["line"]:
            continue
        is_obj, f = bf.parse(r["line"])
        if bf.reason(bf.flags(r["line"], is_obj, f)) is not None:
            continue
        start = re.search(r"raw_data-(\S+?Z)-", r["file_name"]).group(1)
        groups[(start[:19].replace("T", " "), f["tower_id"])].append(f)
    got = jobs.archive_replay(spark, tables).collect()
    assert len(got) == len(groups)
    for r in got:
        fs = groups[(str(naive(r["window_start"])), r["tower_id"])]
        assert r["event_count"] == len(fs)
        exact = sum(Fraction(x["download_mb"]) for x in fs) / len(fs)
        assert bf.rounding_accepts(r["avg_download_mb"], exact)


def test_registry_history_matches_scan(spark, tables):
    reg = pq.read_table(f"{tables}/tower_registry.parquet").to_pylist()
    versions = defaultdict(set)
    for r in reg:
        versions[(r["tower_id"], naive(r["valid_from"]))].add((r["province"], r["technology"]))
    got = {(r["tower_id"], naive(r["valid_from"])): r for r in jobs.tower_registry_history(spark, tables).collect()}
    assert set(got) == set(versions)
    for (tower, start), rows in versions.items():
        later = [v for (t, v) in versions if t == tower and v > start]
        g = got[(tower, start)]
        assert naive(g["valid_to"]) == (min(later) if later else None)
        provs, techs = {p for p, _ in rows}, {t for _, t in rows}
        assert g["conflicting"] == (len(provs) > 1 or len(techs) > 1)
        assert g["province"] == (next(iter(provs)) if len(provs) == 1 else None)
