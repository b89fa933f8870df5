"""Tables that stream, backfills and analysts share: each row once, a whole load or none."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from cellpulse.operators.enrich import silver_events
from cellpulse.operators.reports import abnormal_towers
from cellpulse.operators.windows import tower_kpi
from cellpulse.plans import backfill as B
from cellpulse.plans import named_tables as N
from cellpulse.sources.tables import ARCHIVE_SCHEMA, MESSAGE_SCHEMA
from cellpulse.storage import new_run_folder
from cellpulse.streaming import archives
from cellpulse.streaming import medallion as M
from tests.helpers import T0, event_text


def _messages(spark, *minutes, text=None):
    """Made-up messages; the id is the minute times ten, an odd minute is no JSON object."""
    rows = [(round(m * 10), T0 + dt.timedelta(minutes=m),
             (text or (event_text(event_id=str(m), latency_ms=10 + m) if int(m) % 2 == 0 else "no object")).encode()) for m in minutes]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _arrive(messages, source):
    messages.coalesce(1).write.parquet(f"{source}/part-{uuid.uuid4().hex}")


def _contents(spark, layout):
    return {t: sorted(str(tuple(r)) for r in M.read_layer(spark, layout, t).collect()) for t in M.MEDALLION_TABLES}


def test_stream_and_backfills_fill_the_same_tables(spark, monkeypatch):
    root = new_run_folder(spark, "shared-test")
    source, layout = f"{root}/source", M.Layout(f"{root}/flow")
    _arrive(_messages(spark, 0, 0.5, 1, 6), source)
    M.run_medallion(spark, f"{source}/*", layout)
    _arrive(_messages(spark, 0.2, 8), source)  # the first is late
    M.run_medallion(spark, f"{source}/*", layout)
    streamed = _contents(spark, layout)

    seen = _messages(spark, 0, 0.5, 1, 6, 0.2, 8, 2.1)  # all of them, and one the stream never saw

    def breaks(*_):
        raise RuntimeError("stopped before its end")

    with monkeypatch.context() as patch:
        patch.setattr(B, "commit_backfill", breaks)
        with pytest.raises(RuntimeError):
            B.backfill(spark, seen, layout)
    assert _contents(spark, layout) == streamed  # nothing of it shows

    B.backfill(spark, seen, layout)
    ids = [r[0] for r in M.read_layer(spark, layout, "bronze").select("message_id").collect()]
    assert sorted(ids) == [0, 2, 5, 10, 21, 60, 80]
    expected = tower_kpi(silver_events(seen))
    kpi = M.read_layer(spark, layout, "gold_tower_kpi")
    assert sorted(map(str, kpi.collect())) == sorted(map(str, expected.select(kpi.columns).collect()))  # late and last windows too
    filled = _contents(spark, layout)
    B.backfill(spark, seen, layout)
    assert _contents(spark, layout) == filled

    # The stream goes on; it also reads the message that only the backfill had brought.
    _arrive(_messages(spark, 2.1, 12, 20), source)
    M.run_medallion(spark, f"{source}/*", layout)
    ids = [r[0] for t in ("silver", "rejects") for r in M.read_layer(spark, layout, t).select("message_id").collect()]
    assert sorted(ids) == [0, 2, 5, 10, 21, 60, 80, 120, 200]
    assert M.read_layer(spark, layout, "gold_events").count() == 8


def test_archive_fills_only_windows_without_messages(spark):
    def name(minute):
        start, end = (T0 + dt.timedelta(minutes=m) for m in (minute, minute + 1))
        return f"bronze/raw_data-{start:%Y-%m-%dT%H:%M:%SZ}-{end:%Y-%m-%dT%H:%M:%SZ}-00000-of-00100.json"

    lines = [(name(m), i, text) for m in (-2, 0, 1) for i, text in enumerate([event_text(), event_text(), event_text(event_id="b"), "cut"], 1)]
    archive = spark.createDataFrame(lines, ARCHIVE_SCHEMA)
    layout = M.Layout(new_run_folder(spark, "archive-test"))
    B.backfill(spark, _messages(spark, 0, 1), layout)  # minute 1 holds a rejected message alone
    for _ in range(2):
        B.backfill_archive(spark, archive, layout)
        rows = M.kpi_history(spark, layout, "gold_tower_kpi").collect()
        found = sorted((round((r.window_start.replace(tzinfo=dt.timezone.utc) - T0).total_seconds() / 60), r.source, r.event_count) for r in rows)
        assert found == [(-2, "archive", 2), (0, "messages", 1)]  # a line written twice counts once
        assert M.read_layer(spark, layout, "silver").count() == 1 + 6
        assert M.read_layer(spark, layout, "rejects").count() == 1 + 3


def test_names_show_the_latest_load_of_each_date(spark, monkeypatch):
    database = f"gold_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{new_run_folder(spark, 'named-test')}'")
    day = 24 * 60
    silver = silver_events(_messages(spark, 0, 0.5, 4, day, day + 2)).cache()
    N.publish_gold(silver.where("message_id != 5"), database)
    N.publish_gold(silver.where(f"message_id < {day * 5}"), database)  # the first date anew, now with message 5
    rows = {(r.table_name, r.publish_date.day): tuple(r)[2:] for r in N.gold_summary(spark, database).collect()}
    assert rows == {
        ("gold_events", 1): (2, 3, 3), ("gold_events", 2): (1, 2, 2), ("gold_tower_kpi", 1): (2, 2, 3),
        ("gold_tower_kpi", 2): (1, 2, 2), ("gold_time_kpi", 1): (2, 2, 3), ("gold_time_kpi", 2): (1, 2, 2),
    }
    assert spark.table(f"{database}.gold_events").columns == [*M.GOLD_EVENT_COLUMNS, "publish_date"]
    # Rows of a load that broke off before its entry stay unseen.
    spark.table(f"{database}.gold_events_loads").where("publish_date = '2024-01-02'").withColumn("load_id", F.lit("broken")).write.mode(
        "append").format("parquet").partitionBy("publish_date", "load_id").saveAsTable(f"{database}.gold_events_loads")
    assert spark.table(f"{database}.gold_events").count() == 5


def test_streamed_archives_hold_every_line_once(spark):
    root = new_run_folder(spark, "archives-test")
    source, layout = f"{root}/source", M.Layout(f"{root}/flow")

    def run():
        M.start_bronze(spark, f"{source}/*", layout).awaitTermination()
        for q in M.start_refine(spark, layout) + archives.start_archives(spark, layout):
            q.awaitTermination()

    _arrive(_messages(spark, 0, 0.5), source)
    _arrive(_messages(spark, 1, text="two\nlines\r"), source)
    run()
    _arrive(_messages(spark, 0.2), source)
    _arrive(_messages(spark, 3, text=""), source)
    run()
    run()  # nothing new: no line is added
    got = sorted((r.archive, (r.window_start.minute - T0.minute) % 60, r.message_count, r.line_count) for r in archives.archive_counts(spark, layout).collect())
    assert got == [("bronze", 0, 3, 3), ("bronze", 1, 1, 2), ("bronze", 3, 1, 1), ("silver", 0, 3, 3)]


def test_a_constant_history_raises_no_flag(spark):
    values = [0.3] * 10 + [0.31, 0.9]
    rows = [(T0 + dt.timedelta(minutes=i), "BTS001", 5.0, v) for i, v in enumerate(values)]
    kpi = spark.createDataFrame(rows, "window_start timestamp, tower_id string, avg_latency_ms double, avg_packet_loss double")
    layout = M.Layout(new_run_folder(spark, "constant-test"))
    kpi.coalesce(1).write.parquet(layout.table("gold_tower_kpi"))
    M.start_abnormal_towers(spark, layout).awaitTermination()
    got, want = ([(r.window_start, r.metric) for r in t.collect()]
                 for t in (M.read_layer(spark, layout, "abnormal_towers"), abnormal_towers(kpi)))
    assert sorted(got) == sorted(want) and len(want) == 1
