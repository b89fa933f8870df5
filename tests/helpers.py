"""Small message tables built inside tests."""

from __future__ import annotations

import datetime as dt
import json

from cellpulse.sources.tables import MESSAGE_SCHEMA

# A made-up event used as the starting point of rule cases.
BASE_EVENT = {
    "event_id": "e1",
    "subscriber_id": "SUB000001",
    "tower_id": "BTS001",
    "province": "Ha Noi",
    "technology": "5G",
    "download_mb": 400,
    "upload_mb": 100,
    "latency_ms": 10,
    "packet_loss": 0.1,
    "signal_strength_dbm": -70,
    "timestamp": "2024-01-01T18:30:00Z",
}
T0 = dt.datetime(2024, 1, 1, 18, 30, tzinfo=dt.timezone.utc)


def event_text(change: dict | None = None, **extra) -> str:
    e = dict(BASE_EVENT)
    e.update(change or {})
    e.update(extra)
    return json.dumps(e)


def messages_df(spark, payloads, start=T0, step_seconds=1):
    """Messages with ids 1.. and publish times ``step_seconds`` apart."""
    rows = []
    for i, p in enumerate(payloads):
        data = p if isinstance(p, bytes) else p.encode("utf-8")
        rows.append((i + 1, start + dt.timedelta(seconds=i * step_seconds), data))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
