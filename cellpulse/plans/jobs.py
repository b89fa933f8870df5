"""One job per report or flow: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the raw tables stored under ``tables_dir``
(``tower_messages``, ``bronze_archive``, ``tower_registry``), runs the
operators and returns the result.  Jobs that write tables or run streams do
so in a fresh folder under the session's ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.functions.timestamps import utc_date
from cellpulse.operators import archive as A
from cellpulse.operators import (
    audience, forecast, mobility, outages, patterns, quality, registry, reports, summaries, synthetic, windows,
)
from cellpulse.operators import validation as V
from cellpulse.operators.enrich import SILVER_COLUMNS, silver_events as silver_of
from cellpulse.plans.backfill import backfill, backfill_archive
from cellpulse.plans.named_tables import gold_summary, publish_gold
from cellpulse.plans.recovery import recover_rejects
from cellpulse.sources import sinks
from cellpulse.sources.tables import (
    MESSAGES,
    read_archive,
    read_messages,
    read_messages_in_arrival_order,
    read_registry,
    table_path,
)
from cellpulse.storage import new_run_folder
from cellpulse.streaming import archives, revisions
from cellpulse.streaming import medallion as M


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, tables_dir)


def _silver(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Silver rows holding ``message_id`` and ``columns`` (all when none are named)."""
    return silver_of(_messages(spark, tables_dir), columns or None)


# Silver columns the seven KPI measures are computed from.
KPI_INPUT = ("publish_ts", "download_mb", "upload_mb", "latency_ms", "packet_loss",
             "signal_strength_dbm", "total_throughput")
TIME_KEYS = ("hour", "day_of_week", "is_peak_hour")


# -- Bronze to Silver -----------------------------------------------------

def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's payload as strict UTF-8 text (NULL when invalid)."""
    return V.decode_messages(read_messages(spark, tables_dir))


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message parsed into the eleven typed payload fields."""
    return V.unique_messages(V.parse_events(V.decode(_messages(spark, tables_dir))))


def validation_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quality rule judged separately on every message."""
    return V.unique_messages(V.validation_flags(V.parse(V.decode(_messages(spark, tables_dir)))))


def reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reject table: failing messages with their first failing rule."""
    return V.reject_reasons(_messages(spark, tables_dir))


def valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages passing every rule, as typed events."""
    return V.valid_events(_messages(spark, tables_dir))


def silver_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events enriched with quality classes and time features."""
    return _silver(spark, tables_dir)


def tumbling_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid event's 60-second publish window."""
    return windows.tumbling_windows(V.valid_events(_messages(spark, tables_dir)))


# -- KPI tables -----------------------------------------------------------

def tower_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 60-second window and tower, the seven measures."""
    return windows.tower_kpi(_silver(spark, tables_dir, *KPI_INPUT, "tower_id"))


def time_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 60-second window and payload time-of-day key, the seven measures."""
    return windows.time_kpi(_silver(spark, tables_dir, *KPI_INPUT, *TIME_KEYS))


def province_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 60-second window and unified province, the seven measures."""
    return windows.province_kpi(_silver(spark, tables_dir, *KPI_INPUT, "province"))


def technology_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 60-second window and unified technology, the seven measures."""
    return windows.technology_kpi(_silver(spark, tables_dir, *KPI_INPUT, "technology"))


def tower_hourly_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tower and publish hour, the seven measures."""
    return windows.tower_hourly_kpi(_silver(spark, tables_dir, *KPI_INPUT, "tower_id"))


def day_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven measures per payload weekday and hour."""
    return windows.day_hour_profile(_silver(spark, tables_dir, *KPI_INPUT, *TIME_KEYS))


# -- registry -------------------------------------------------------------

def tower_registry_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry version of each tower now in force."""
    return registry.tower_registry_current(read_registry(spark, tables_dir))


def tower_registry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry version with its validity interval and conflicts."""
    return registry.tower_registry_history(read_registry(spark, tables_dir))


def tower_kpi_with_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tower KPI rows labelled with the registry version at window start."""
    kpi = windows.tower_kpi(_silver(spark, tables_dir, *KPI_INPUT, "tower_id"))
    return registry.tower_kpi_with_attributes(kpi, read_registry(spark, tables_dir))


def tower_attribute_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events whose province or technology disagrees with the registry."""
    return registry.tower_attribute_mismatch(
        _silver(spark, tables_dir, "tower_id", "publish_ts", "province", "technology"),
        read_registry(spark, tables_dir),
    )


def registry_province_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs per registry province."""
    return registry.registry_province_kpi(
        _silver(spark, tables_dir, *KPI_INPUT, "tower_id"), read_registry(spark, tables_dir)
    )


def unregistered_towers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Towers sending valid events but missing from the registry."""
    return registry.unregistered_towers(
        _silver(spark, tables_dir, "tower_id", "publish_ts"), read_registry(spark, tables_dir)
    )


def registry_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tower's performance before and after a registry change."""
    return registry.registry_change_impact(
        _silver(spark, tables_dir, "publish_ts", "tower_id", "latency_ms", "packet_loss", "total_throughput"),
        read_registry(spark, tables_dir),
    )



# -- reports --------------------------------------------------------------

def tower_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven measures per tower over the whole input."""
    return reports.tower_scorecard(_silver(spark, tables_dir, *KPI_INPUT, "tower_id"))


def tower_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tower and day: the measures and quality-class shares."""
    return reports.tower_daily_summary(
        _silver(spark, tables_dir, *KPI_INPUT, "tower_id", "network_quality")
    )


def quality_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each network-quality class per tower."""
    return reports.quality_mix(_silver(spark, tables_dir, "tower_id", "network_quality"))


def signal_level_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events per tower and signal level."""
    return reports.signal_level_mix(_silver(spark, tables_dir, "tower_id", "signal_level"))


def performance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven measures per payload-time hour."""
    return reports.performance_trend(_silver(spark, tables_dir, *KPI_INPUT, "event_time"))


def peak_vs_offpeak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak hours against the rest, by the payload's clock."""
    return reports.peak_vs_offpeak(
        _silver(spark, tables_dir, *KPI_INPUT, "is_peak_hour", "network_quality")
    )


def local_peak_vs_offpeak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak hours against the rest, on a +07:00 clock."""
    return reports.local_peak_vs_offpeak(
        _silver(spark, tables_dir, *KPI_INPUT, "event_time", "network_quality")
    )


def poor_quality_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tower windows where most events have Poor quality."""
    return reports.poor_quality_alerts(
        _silver(spark, tables_dir, "publish_ts", "tower_id", "network_quality")
    )


def worst_towers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day, the ten busy towers with the highest mean latency."""
    return reports.worst_towers_daily(_silver(spark, tables_dir, "publish_ts", "tower_id", "latency_ms"))


def subscriber_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber: traffic, activity span and towers used."""
    return reports.subscriber_usage(
        _silver(spark, tables_dir, "subscriber_id", "download_mb", "upload_mb", "tower_id", "publish_ts")
    )


def heavy_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred subscribers with the most total throughput."""
    return reports.heavy_subscribers(_silver(spark, tables_dir, "subscriber_id", "total_throughput"))


def clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tower, how far payload time lags publish time."""
    return reports.clock_skew(_silver(spark, tables_dir, "tower_id", "publish_ts", "event_time"))


def tower_silence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods over ten minutes without valid events from a tower."""
    return reports.tower_silence_gaps(_silver(spark, tables_dir, "tower_id", "publish_ts"))


def abnormal_towers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tower windows whose latency or loss jumps above recent windows."""
    return reports.abnormal_towers(windows.tower_kpi(_silver(spark, tables_dir, *KPI_INPUT, "tower_id")))


def approx_distinct_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct subscribers per tower and day."""
    return audience.approx_distinct_subscribers(
        _silver(spark, tables_dir, "tower_id", "publish_ts", "subscriber_id")
    )


def distinct_subscribers_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct subscribers per tower and day."""
    return audience.distinct_subscribers_exact(
        _silver(spark, tables_dir, "tower_id", "publish_ts", "subscriber_id")
    )


def latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate latency p50, p95 and p99 per tower and day."""
    return audience.latency_quantiles(_silver(spark, tables_dir, "tower_id", "publish_ts", "latency_ms"))


def poor_quality_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and tower, which metrics keep its events from Good quality."""
    return reports.poor_quality_causes(
        _silver(spark, tables_dir, "publish_ts", "tower_id", "download_mb", "latency_ms", "packet_loss")
    )


def tower_peer_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tower against all events of the same technology and signal level."""
    return reports.tower_peer_benchmark(_silver(
        spark, tables_dir, "tower_id", "technology", "signal_level", "latency_ms", "packet_loss", "total_throughput"
    ))


def tower_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents of towers, joined from abnormal and poor-quality minutes."""
    silver = _stored(
        _silver(spark, tables_dir, *KPI_INPUT, "tower_id", "network_quality"), new_run_folder(spark, "tower_incidents")
    )
    return reports.tower_incidents(
        reports.abnormal_towers(windows.tower_kpi(silver)), reports.poor_quality_alerts(silver)
    )


def tower_traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected events per tower for each hour of the next day."""
    hourly = forecast.hourly_traffic(_silver(spark, tables_dir, "publish_ts", "tower_id"))
    return forecast.tower_traffic_forecast(_stored(hourly, new_run_folder(spark, "tower_traffic_forecast")))


def tower_period_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tower KPIs of every hour, day and month, from stored minute summaries alone."""
    path = new_run_folder(spark, "tower_summaries")
    summaries.add_summaries(_silver(spark, tables_dir, *KPI_INPUT, "tower_id", "subscriber_id"), path)
    return summaries.tower_period_kpi(summaries.read_summaries(spark, path))


def province_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods when two or more towers of a province had incidents at once."""
    incidents = _stored(tower_incidents(spark, tables_dir), new_run_folder(spark, "province_incidents"))
    return outages.province_incidents(incidents, read_registry(spark, tables_dir))


def tower_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from which on a tower's performance stayed at a new level."""
    return patterns.tower_change_points(_silver(spark, tables_dir, "publish_ts", "tower_id", *patterns.CHANGE_METRICS))


def tower_daily_pattern_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tower hour judged by the same hour of earlier days."""
    return patterns.tower_daily_pattern_anomalies(
        _silver(spark, tables_dir, "publish_ts", "tower_id", *patterns.PATTERN_METRICS)
    )


def subscriber_tower_handover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber and day, the towers seen in order and the tower changes."""
    return mobility.subscriber_tower_handover(
        _silver(spark, tables_dir, "subscriber_id", "event_id", "event_time", "publish_ts", "tower_id")
    )



# -- data quality ---------------------------------------------------------

def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects per publish hour and reason."""
    return quality.reject_summary(_messages(spark, tables_dir))


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publish window, Bronze against Silver and rejects."""
    return quality.layer_reconciliation(_messages(spark, tables_dir))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker messages delivered more than once."""
    return quality.redelivered_messages(read_messages(spark, tables_dir))


def duplicate_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids reaching Silver more than once."""
    return quality.duplicate_event_ids(_messages(spark, tables_dir))


def oversized_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages over 4096 bytes with their validation outcome."""
    return quality.oversized_messages(_messages(spark, tables_dir))


def timestamp_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the payload timestamp forms producers send."""
    return quality.timestamp_forms(_messages(spark, tables_dir))


def unknown_payload_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload keys outside the eleven known fields."""
    return quality.unknown_payload_keys(_messages(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages arriving after their window closed under a 60-second watermark."""
    return quality.late_messages(read_messages_in_arrival_order(spark, tables_dir))


def tower_kpi_late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per closed window and tower, what late messages add to the KPIs."""
    return quality.tower_kpi_late_corrections(
        _silver(spark, tables_dir, *KPI_INPUT, "tower_id"), late_messages(spark, tables_dir)
    )



def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back under its own schema."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# -- archive --------------------------------------------------------------

def archive_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Bronze archive file: lines, fragments, valid lines and repeats."""
    return A.archive_file_audit(read_archive(spark, tables_dir))


def archive_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver and tower KPIs rebuilt from the text archive; returns the KPI rows."""
    root = new_run_folder(spark, "archive_replay")
    judged = _stored(A.judge_archive(read_archive(spark, tables_dir)), f"{root}/judged")
    silver, rejects = A.split_replay(judged)
    _stored(rejects, f"{root}/rejects")
    return _stored(A.replayed_tower_kpi(_stored(silver, f"{root}/silver")), f"{root}/tower_kpi")


# -- generator ------------------------------------------------------------

SEED = 7


def _message_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, tables_dir).select("message_id", "publish_ts").distinct()


def synthetic_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean synthetic event per stored message id."""
    return synthetic.synthetic_events(_message_ids(spark, tables_dir), SEED)


def inject_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic events with a seeded 10% given producer faults."""
    events = synthetic.synthetic_events(_message_ids(spark, tables_dir), SEED)
    return synthetic.inject_faults(events, 0.1, SEED)


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faulted synthetic events encoded as broker messages."""
    events = synthetic.synthetic_events(_message_ids(spark, tables_dir), SEED)
    return synthetic.encode_messages(synthetic.inject_faults(events, 0.1, SEED))


# -- sinks ----------------------------------------------------------------

def bronze_text_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze written as text, one file set per publish window; lines read back."""
    root = new_run_folder(spark, "bronze_text_archive")
    decoded = V.decode_messages(read_messages(spark, tables_dir)).where(F.col("text").isNotNull())
    w = windows.window_of()
    labelled = decoded.select("text", sinks.window_label(w["start"], w["end"]).alias("window"))
    sinks.append_text_by_window(labelled, "text", root)
    return sinks.read_text_by_window(spark, root)


def silver_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written as JSON lines per publish window; lines read back with ids."""
    root = new_run_folder(spark, "silver_json_export")
    silver = _silver(spark, tables_dir)
    w = windows.window_of()
    lines = silver.select(
        sinks.to_json_line(silver, list(SILVER_COLUMNS)).alias("json_line"),
        sinks.window_label(w["start"], w["end"]).alias("window"),
    )
    sinks.append_text_by_window(lines, "json_line", root)
    back = sinks.read_text_by_window(spark, root)
    return back.select(
        F.get_json_object("line", "$.message_id").cast("bigint").alias("message_id"),
        F.col("line").alias("json_line"),
    )


# -- flows ----------------------------------------------------------------

def messages_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch run of the whole flow; returns rows per written table."""
    layout = M.Layout(new_run_folder(spark, "messages_backfill"))
    return backfill(spark, read_messages(spark, tables_dir), layout)


def _streamed(spark: SparkSession, tables_dir: str, name: str) -> M.Layout:
    layout = M.Layout(new_run_folder(spark, name))
    M.run_medallion(spark, table_path(tables_dir, MESSAGES), layout)
    return layout


def medallion_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole streaming flow run over the stored messages; rows per table."""
    layout = _streamed(spark, tables_dir, "medallion_stream")
    return M.table_counts(spark, layout)


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Bronze table written by the message stream, read back."""
    layout = M.Layout(new_run_folder(spark, "bronze_ingest"))
    M.start_bronze(spark, table_path(tables_dir, MESSAGES), layout).awaitTermination()
    return M.read_layer(spark, layout, "bronze").select(
        "message_id", "publish_ts", "data", "publish_date"
    )


def silver_refine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Silver table refined from streamed Bronze, read back."""
    layout = M.Layout(new_run_folder(spark, "silver_refine"))
    M.start_bronze(spark, table_path(tables_dir, MESSAGES), layout).awaitTermination()
    for q in M.start_refine(spark, layout):
        q.awaitTermination()
    return M.read_layer(spark, layout, "silver").select(*SILVER_COLUMNS)


def gold_events_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Gold event table appended from streamed Silver, read back."""
    layout = _streamed(spark, tables_dir, "gold_events_load")
    return M.read_layer(spark, layout, "gold_events").select(*M.GOLD_EVENT_COLUMNS)


def tower_kpi_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Gold tower KPI table appended by the stream, read back."""
    layout = _streamed(spark, tables_dir, "tower_kpi_stream")
    return M.read_layer(spark, layout, "gold_tower_kpi")


def time_kpi_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Gold time KPI table appended by the stream, read back."""
    layout = _streamed(spark, tables_dir, "time_kpi_stream")
    return M.read_layer(spark, layout, "gold_time_kpi")


def tower_kpi_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed tower KPIs with late messages counted: the latest revision of each closed window."""
    layout = M.Layout(new_run_folder(spark, "tower_kpi_revisions"))
    M.start_bronze(spark, table_path(tables_dir, MESSAGES), layout).awaitTermination()
    for query in M.start_refine(spark, layout):
        query.awaitTermination()
    revisions.start_tower_kpi_revisions(spark, layout).awaitTermination()
    return revisions.tower_kpi_revisions(spark, layout)


def stream_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per closed window and reason, from the stream."""
    layout = M.Layout(new_run_folder(spark, "stream_reject_counts"))
    M.start_bronze(spark, table_path(tables_dir, MESSAGES), layout).awaitTermination()
    for q in M.start_refine(spark, layout):
        q.awaitTermination()
    M.start_reject_counts(spark, layout).awaitTermination()
    return M.read_layer(spark, layout, "reject_counts")


def stream_layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per closed window, messages in, Silver rows and rejects, from the stream."""
    layout = M.Layout(new_run_folder(spark, "stream_layer_counts"))
    M.start_bronze(spark, table_path(tables_dir, MESSAGES), layout).awaitTermination()
    for q in M.start_refine(spark, layout):
        q.awaitTermination()
    M.start_layer_counts(spark, layout).awaitTermination()
    return M.read_layer(spark, layout, "layer_counts")


def stream_poor_quality_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poor-quality alerts raised as windows close, from the stream."""
    layout = M.Layout(new_run_folder(spark, "stream_poor_quality_alerts"))
    M.start_bronze(spark, table_path(tables_dir, MESSAGES), layout).awaitTermination()
    for q in M.start_refine(spark, layout):
        q.awaitTermination()
    M.start_poor_quality_alerts(spark, layout).awaitTermination()
    return M.read_layer(spark, layout, "poor_quality_alerts")


def stream_abnormal_towers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abnormal tower flags emitted as windows close, from the stream."""
    layout = _streamed(spark, tables_dir, "stream_abnormal_towers")
    M.start_abnormal_towers(spark, layout).awaitTermination()
    return M.read_layer(spark, layout, "abnormal_towers")


def kpi_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tower KPIs of stream, message backfill and older text archive as one history."""
    layout = _streamed(spark, tables_dir, "kpi_history")
    backfill(spark, read_messages(spark, tables_dir), layout)
    backfill_archive(spark, read_archive(spark, tables_dir), layout)
    keys = ("window_start", "window_end", "tower_id", "source")
    history = M.kpi_history(spark, layout, "gold_tower_kpi")
    return history.select(*keys, *[c for c in history.columns if c not in keys])


def reject_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages with undoubted values, moved to stored Silver and Gold events."""
    layout = M.Layout(new_run_folder(spark, "reject_recovery"))
    backfill(spark, read_messages(spark, tables_dir), layout)
    return recover_rejects(spark, layout)


def gold_named_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold published under table names: first without late messages, then their dates anew."""
    root = new_run_folder(spark, "gold_named_tables")
    silver = _stored(_silver(spark, tables_dir), f"{root}/silver")
    late = _stored(late_messages(spark, tables_dir).where("is_valid").select("message_id", "publish_ts"), f"{root}/late")
    database = f"gold_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root}/{database}'")
    publish_gold(silver.join(late, "message_id", "left_anti").select(silver.columns), database)
    dates = [r[0] for r in late.select(utc_date(F.col("publish_ts"))).distinct().collect()]  # one row a day
    publish_gold(silver.where(utc_date(F.col("publish_ts")).isin(dates)), database)
    return gold_summary(spark, database)


def stream_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream archived as text by publish window; messages and lines per window."""
    layout = M.Layout(new_run_folder(spark, "stream_archives"))
    M.start_bronze(spark, table_path(tables_dir, MESSAGES), layout).awaitTermination()
    for query in M.start_refine(spark, layout):
        query.awaitTermination()
    for query in archives.start_archives(spark, layout):
        query.awaitTermination()
    return archives.archive_counts(spark, layout)
