"""A plain-Python model of message validation, enrichment and tower KPIs.

Written independently of the Spark code, straight from the rules, using the
standard library's JSON reader and ISO-8601 parser.  Tests compare the Spark
jobs with it message by message.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from fractions import Fraction

STRINGS = ("event_id", "subscriber_id", "tower_id", "province", "technology")
METRICS = ("download_mb", "upload_mb", "latency_ms", "packet_loss", "signal_strength_dbm")
FIELDS = STRINGS + METRICS + ("timestamp",)
TS_RE = re.compile(r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?", re.ASCII)
SPECIAL = {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}


def decode(data: bytes):
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return None


def parse(text):
    """(is_object, fields dict) of message text."""
    empty = {f: None for f in FIELDS}
    if text is None:
        return False, empty
    try:
        obj = json.loads(text)
    except (ValueError, RecursionError):
        return False, empty
    if not isinstance(obj, dict):
        return False, empty
    out = {}
    for f in STRINGS + ("timestamp",):
        v = obj.get(f)
        if v is None or isinstance(v, str):
            out[f] = v
        else:
            out[f] = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    for f in METRICS:
        v = obj.get(f)
        if isinstance(v, bool) or v is None:
            out[f] = None
        elif isinstance(v, (int, float)):
            try:
                out[f] = float(v)
            except OverflowError:
                out[f] = math.inf if v > 0 else -math.inf
        elif isinstance(v, str) and v in SPECIAL:
            out[f] = SPECIAL[v]
        else:
            out[f] = None
    return True, out


def read_timestamp(ts: str):
    """The parsed datetime, or None when the text is not an accepted timestamp."""
    if not TS_RE.fullmatch(ts):
        return None
    try:
        return dt.datetime.fromisoformat(ts[:-1] + "+00:00" if ts.endswith("Z") else ts)
    except ValueError:
        return None


def flags(text, is_object, f):
    malformed = text is None or not is_object
    if malformed:
        return dict(malformed=True, missing_field=False, negative_value=False,
                    out_of_range=False, non_finite=False, bad_timestamp=False)

    def some(vals):
        return any(v is not None and v for v in vals)

    loss, sig = f["packet_loss"], f["signal_strength_dbm"]
    return dict(
        malformed=False,
        missing_field=any(f[k] is None for k in FIELDS),
        negative_value=some([f[k] < 0 if f[k] is not None else None
                             for k in ("download_mb", "upload_mb", "latency_ms", "packet_loss")]),
        out_of_range=(loss is not None and not (0 <= loss <= 100))
        or (sig is not None and not (-150 <= sig <= -30)),
        non_finite=some([(math.isnan(f[k]) or math.isinf(f[k])) if f[k] is not None else None
                         for k in METRICS]),
        bad_timestamp=f["timestamp"] is not None and read_timestamp(f["timestamp"]) is None,
    )


ORDER = ("malformed", "missing_field", "negative_value", "out_of_range", "non_finite", "bad_timestamp")


def reason(fl):
    for name in ORDER:
        if fl[name]:
            return name
    return None


def enrich(f):
    d, u, lat, loss, sig = (f[k] for k in METRICS)
    when = read_timestamp(f["timestamp"])
    utc = when.astimezone(dt.timezone.utc) if when.tzinfo else when.replace(tzinfo=dt.timezone.utc)
    return dict(
        signal_level="Excellent" if sig >= -75 else "Good" if sig >= -90 else "Poor",
        latency_category="Low" if lat < 20 else "Medium" if lat < 50 else "High",
        packet_loss_category="Low" if loss < 0.5 else "Medium" if loss < 2 else "High",
        network_quality="Excellent" if d >= 300 and lat <= 15 and loss <= 0.5
        else "Good" if d >= 100 and lat <= 40 and loss <= 1 else "Poor",
        throughput_ratio=round(d / u, 2) if u > 0 else None,
        total_throughput=d + u,
        upload_ratio=round(u / d, 4) if d > 0 else None,
        hour=when.hour,
        day_of_week=when.strftime("%A"),
        is_peak_hour=18 <= when.hour <= 22,
        event_time=utc,
    )


def messages(rows):
    """One record per message_id of (message_id, publish_ts, data) rows."""
    seen = {}
    for r in rows:
        seen.setdefault(r["message_id"], r)
    out = []
    for mid, r in seen.items():
        text = decode(r["data"])
        is_obj, f = parse(text)
        fl = flags(text, is_obj, f)
        rec = dict(message_id=mid, publish_ts=r["publish_ts"], text=text, is_object=is_obj,
                   **f, **fl, reject_reason=reason(fl))
        if rec["reject_reason"] is None:
            rec.update(enrich(f))
        out.append(rec)
    return out


def window_start(ts: dt.datetime) -> dt.datetime:
    return ts.replace(second=0, microsecond=0, tzinfo=None)


def tower_kpi(records):
    """{(window_start, tower_id): (count, {metric: exact Fraction mean})}."""
    groups = defaultdict(list)
    for r in records:
        if r["reject_reason"] is None:
            groups[(window_start(r["publish_ts"]), r["tower_id"])].append(r)
    out = {}
    for key, rs in groups.items():
        means = {}
        for m in METRICS + ("total_throughput",):
            means[m] = sum(Fraction(x[m]) for x in rs) / len(rs)
        out[key] = (len(rs), means)
    return out


def rounding_accepts(value: float, exact: Fraction, places: int = 2) -> bool:
    """Whether ``value`` is the half-even rounding of ``exact`` (either neighbour near a tie)."""
    scale = 10 ** places
    lo = Fraction(math.floor(exact * scale), scale)
    hi = lo + Fraction(1, scale)
    mid = (lo + hi) / 2
    if exact == mid or abs(exact - mid) <= abs(exact) * Fraction(1, 10**9):
        return value in (float(lo), float(hi))
    return value == float(lo if exact < mid else hi)
