"""The streaming flow: window closing, late rows, restarts, and batch agreement."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from cellpulse.sources.tables import MESSAGE_SCHEMA
from cellpulse.storage import new_run_folder
from cellpulse.streaming import medallion as M
from tests.helpers import event_text

START = dt.datetime(2024, 1, 1, 18, 0, tzinfo=dt.timezone.utc)


def _write_batch(spark, folder, arrivals, first_id):
    """One new input file of messages published at the given (minute, second)s."""
    rows = []
    for i, (minute, second) in enumerate(arrivals):
        ts = START + dt.timedelta(minutes=minute, seconds=second)
        text = event_text(event_id=f"e{first_id + i}", timestamp=ts.strftime("%Y-%m-%dT%H:%M:%SZ"))
        rows.append((first_id + i, ts, text.encode()))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/part-{uuid.uuid4().hex}"
    )


def _run(spark, source, layout):
    M.start_bronze(spark, source + "/*", layout).awaitTermination()
    for q in M.start_refine(spark, layout):
        q.awaitTermination()
    M.start_tower_kpi(spark, layout, delay="0 seconds").awaitTermination()
    M.start_layer_counts(spark, layout, delay="0 seconds").awaitTermination()


def test_windows_close_once_and_late_rows_drop(spark):
    root = new_run_folder(spark, "stream-test")
    source, layout = f"{root}/source", M.Layout(f"{root}/flow")
    _write_batch(spark, source, [(0, 0), (0, 59), (1, 0)], 1)
    _run(spark, source, layout)
    kpi = M.read_layer(spark, layout, "gold_tower_kpi").collect()
    assert [(r["window_start"].minute, r["event_count"]) for r in kpi] == [(0, 2)]

    _write_batch(spark, source, [(0, 30), (1, 30), (2, 5)], 4)
    _run(spark, source, layout)
    kpi = sorted(M.read_layer(spark, layout, "gold_tower_kpi").collect(),
                 key=lambda r: r["window_start"])
    assert [(r["window_start"].minute, r["event_count"]) for r in kpi] == [(0, 2), (1, 2)]
    # the late 00:30 message still reaches Bronze and Silver
    assert M.read_layer(spark, layout, "bronze").count() == 6
    assert M.read_layer(spark, layout, "silver").count() == 6
    counts = M.read_layer(spark, layout, "layer_counts").collect()
    assert all(r["bronze"] == r["silver"] + r["rejected"] for r in counts)

    # a restart with no new input adds nothing
    _run(spark, source, layout)
    assert M.read_layer(spark, layout, "gold_tower_kpi").count() == 2
    assert M.read_layer(spark, layout, "bronze").count() == 6


def test_redelivery_is_stored_once_and_repeated_event_ids_count_twice(spark):
    root = new_run_folder(spark, "stream-test")
    source, layout = f"{root}/source", M.Layout(f"{root}/flow")
    ts = START
    text = event_text(event_id="same", timestamp="2024-01-01T18:00:00Z").encode()
    later = event_text(event_id="later", timestamp="2024-01-01T18:05:00Z").encode()
    rows = [(1, ts, text), (1, ts, text), (2, ts + dt.timedelta(seconds=2), text),
            (3, ts + dt.timedelta(minutes=5), later), (4, ts + dt.timedelta(minutes=5), b"not json")]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{source}/a")
    _run(spark, source, layout)
    assert M.read_layer(spark, layout, "bronze").count() == 4
    kpi = M.read_layer(spark, layout, "gold_tower_kpi").collect()
    assert [r["event_count"] for r in kpi] == [2]
    assert M.read_layer(spark, layout, "rejects").count() == 1


def test_stream_equals_batch_on_closed_windows(spark, sf0001):
    from cellpulse.plans import jobs

    stream = jobs.tower_kpi_stream(spark, sf0001)
    batch = jobs.tower_kpi(spark, sf0001)
    closed = stream.agg(F.max("window_start")).first()[0]
    s = {(r["window_start"], r["tower_id"]): r.asDict() for r in stream.collect()}
    b = {(r["window_start"], r["tower_id"]): r.asDict() for r in
         batch.where(F.col("window_start") <= closed).collect()}
    # one micro-batch: nothing is late, so closed windows agree exactly
    assert set(s) <= set(b)
    assert all(s[k] == b[k] for k in s)
    last_batch_window = batch.agg(F.max("window_start")).first()[0]
    assert closed < last_batch_window


def test_medallion_counts_reconcile(spark, sf0001):
    from cellpulse.plans import jobs

    counts = {r["table_name"]: r["rows"] for r in jobs.medallion_stream(spark, sf0001).collect()}
    assert counts["bronze"] == counts["silver"] + counts["rejects"]
    assert counts["silver"] == counts["gold_events"]
    backfill = {r["table_name"]: r["rows"] for r in jobs.messages_backfill(spark, sf0001).collect()}
    for t in ("bronze", "rejects", "silver", "gold_events"):
        assert backfill[t] == counts[t]
    assert backfill["gold_tower_kpi"] == jobs.tower_kpi(spark, sf0001).count()
    assert backfill["gold_time_kpi"] == jobs.time_kpi(spark, sf0001).count()


def test_backfill_rerun_leaves_same_tables(spark, sf0001):
    from cellpulse.plans.backfill import backfill
    from cellpulse.sources.tables import read_messages

    layout = M.Layout(new_run_folder(spark, "backfill-test"))
    first = {r["table_name"]: r["rows"] for r in backfill(spark, read_messages(spark, sf0001), layout).collect()}
    second = {r["table_name"]: r["rows"] for r in backfill(spark, read_messages(spark, sf0001), layout).collect()}
    assert first == second


def test_abnormal_tower_state_survives_restart(spark):
    from cellpulse.operators.reports import abnormal_towers

    root = new_run_folder(spark, "abnormal-test")
    layout = M.Layout(root)
    latencies = [10, 11, 10, 12, 11, 10, 11, 10, 12, 11, 40, 11, 10, 60]
    rows = [
        (START + dt.timedelta(minutes=i), "BTS001", float(v), 0.5 + (i % 3) * 0.01)
        for i, v in enumerate(latencies)
    ]
    schema = "window_start timestamp, tower_id string, avg_latency_ms double, avg_packet_loss double"
    table = layout.table("gold_tower_kpi")
    spark.createDataFrame(rows[:9], schema).coalesce(1).write.mode("append").parquet(table)
    M.start_abnormal_towers(spark, layout).awaitTermination()
    spark.createDataFrame(rows[9:], schema).coalesce(1).write.mode("append").parquet(table)
    M.start_abnormal_towers(spark, layout).awaitTermination()
    M.start_abnormal_towers(spark, layout).awaitTermination()  # no new rows: nothing added

    got = [(r["window_start"], r["metric"]) for r in M.read_layer(spark, layout, "abnormal_towers").collect()]
    expected = [(r["window_start"], r["metric"])
                for r in abnormal_towers(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(got) == sorted(expected)
    assert len(got) == len(set(got)) and len(got) >= 2
