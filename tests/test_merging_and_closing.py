"""Repeated deliveries, partial backfills, closing windows and empty tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellpulse.functions.measures import exact_mean
from cellpulse.functions.rounding import round_half_even
from cellpulse.operators.quality import late_messages, unknown_payload_keys
from cellpulse.operators.synthetic import synthetic_events, tower_dimension
from cellpulse.operators.validation import decode, parse_events
from cellpulse.plans.backfill import backfill
from cellpulse.sources.tables import MESSAGE_SCHEMA
from cellpulse.storage import new_run_folder
from cellpulse.streaming import medallion as M
from tests import brute_force
from tests.helpers import T0, event_text, messages_df

TABLES = M.MEDALLION_TABLES


def _rows(spark, layout):
    return {t: sorted(map(str, M.read_layer(spark, layout, t).collect())) for t in TABLES}


def test_backfill_by_parts_equals_one_run(spark):
    texts = [event_text(event_id=f"e{i}") if i % 4 else "cut sho" for i in range(12)]
    whole = messages_df(spark, texts, step_seconds=20)
    parts, full = (M.Layout(new_run_folder(spark, "backfill-test")) for _ in range(2))
    backfill(spark, whole.where("message_id <= 5"), parts)
    files = {f for t in TABLES for f in M.read_layer(spark, parts, t).inputFiles()}
    backfill(spark, whole.where("message_id >= 5"), parts)  # message 5 comes again
    backfill(spark, whole, full)
    assert _rows(spark, parts) == _rows(spark, full)
    assert len(_rows(spark, full)["bronze"]) == 12
    assert files <= {f for t in TABLES for f in M.read_layer(spark, parts, t).inputFiles()}  # nothing was removed


@pytest.mark.parametrize("texts", [[event_text()], ["no object"], []])
def test_flows_survive_empty_tables(spark, texts):
    messages = messages_df(spark, texts)
    root = new_run_folder(spark, "empty-test")
    messages.write.parquet(f"{root}/source")
    batch, stream = M.Layout(f"{root}/batch"), M.Layout(f"{root}/stream")
    counts = {r["table_name"]: r["rows"] for r in backfill(spark, messages, batch).collect()}
    valid = sum(t.startswith("{") for t in texts)
    assert (counts["bronze"], counts["silver"], counts["rejects"]) == (len(texts), valid, len(texts) - valid)
    M.run_medallion(spark, f"{root}/source", stream)
    M.start_abnormal_towers(spark, stream).awaitTermination()
    for table in (*TABLES, "abnormal_towers"):
        got = M.read_layer(spark, stream, table)
        assert got.count() == (counts[table] if table in ("bronze", "silver", "rejects", "gold_events") else 0)


def test_rejected_messages_close_windows(spark):
    root = new_run_folder(spark, "closing-test")
    rows = [(1, T0, event_text().encode()), (2, T0 + dt.timedelta(minutes=5), b"no object")]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{root}/source")
    layout = M.Layout(f"{root}/flow")
    M.run_medallion(spark, f"{root}/source", layout)
    M.start_reject_counts(spark, layout).awaitTermination()
    M.start_layer_counts(spark, layout).awaitTermination()
    M.start_poor_quality_alerts(spark, layout, min_events=1, threshold=0.0).awaitTermination()
    assert [r["event_count"] for r in M.read_layer(spark, layout, "gold_tower_kpi").collect()] == [1]
    assert [r["event_count"] for r in M.read_layer(spark, layout, "gold_time_kpi").collect()] == [1]
    assert [r["event_count"] for r in M.read_layer(spark, layout, "poor_quality_alerts").collect()] == [1]
    assert [tuple(r)[1:] for r in M.read_layer(spark, layout, "layer_counts").collect()] == [(1, 1, 0)]
    assert M.read_layer(spark, layout, "reject_counts").count() == 0


def test_odd_tokens_and_repeated_keys(spark):
    # Made-up payloads around number tokens and keys that occur twice.
    event = event_text()
    last = event[:-1]
    texts = [
        event_text(diag="log: INF, link up"), event_text(diag='a "b": +Infinity, NaN'),
        last + ', "x": INF}', last + ', "x": [NaN, NaN]}',
        last + ', "download_mb": "abc"}', last + ', "download_mb": true}', last + ', "latency_ms": {"a": 1}}',
        last + ', "download_mb": "NaN"}', last + ', "download_mb": 7.5}', last + ', "upload_mb": null}',
    ]
    got = {r["message_id"]: r for r in parse_events(decode(messages_df(spark, texts))).collect()}
    for i, text in enumerate(texts, 1):
        is_object, fields = brute_force.parse(text)
        if '"x": INF' in text:
            is_object = False
        assert got[i]["is_object"] == is_object, text
        if is_object:
            assert {k: str(got[i][k]) for k in fields} == {k: str(float(v) if k in brute_force.METRICS and v is not None else v) for k, v in fields.items()}, text


def test_means_keep_all_decimals(spark):
    values = spark.createDataFrame([(0.0150004,)], "x double")
    assert values.agg(round_half_even(exact_mean("x"), 2)).first()[0] == 0.02


def test_generator_keeps_rows_with_given_towers(spark):
    ids = spark.range(200).select(F.col("id").alias("message_id"), F.lit(T0).alias("publish_ts"))
    events = synthetic_events(ids, 3, towers=tower_dimension(spark, 20, 3))
    assert events.count() == 200 and events.select("tower_id").distinct().count() <= 20


def test_unknown_keys_with_repeated_tokens(spark):
    text = event_text()[:-1] + ', "x": [NaN,NaN], "fw": 1}'
    assert {r["key_name"] for r in unknown_payload_keys(messages_df(spark, [text])).collect()} == {"x", "fw"}


def test_late_messages_over_two_files(spark):
    def at(i, minute, file, row):
        return (i, T0 + dt.timedelta(minutes=minute), event_text().encode(), file, row)

    rows = [at(1, 10, "a", 0), at(2, 0, "a", 1), at(1, 10, "b", 0), at(3, 0, "b", 1), at(4, 5, "b", 2), at(5, 1, "b", 3)]
    schema = "message_id long, publish_ts timestamp, data binary, file_path string, row_index long"
    got = late_messages(spark.createDataFrame(rows, schema), chunk_rows=2).collect()
    # Message 1 counts in file a only, so it makes message 2 late but not 3.
    assert {r["message_id"]: r["is_valid"] for r in got} == {2: True, 5: True}
