"""Keys that repeat or stand in nested objects, against the standard library's JSON reader."""

import json
import math
import random

from cellpulse.operators.validation import decode, parse_events, valid_events
from tests import brute_force
from tests.helpers import event_text, messages_df


def _value(draw, depth=0):
    kind = draw.randrange(9 if depth < 3 else 7)
    if kind == 7:
        return [_value(draw, depth + 1) for _ in range(draw.randrange(3))]
    if kind == 8:
        return _object(draw, depth + 1)
    return draw.choice([draw.randint(-5, 9), 1.25, "n/a", "NaN", 'a "}] {b', True, None, "latency_ms", math.inf, "+INF", ""])


def _object(draw, depth=0):
    class Pairs(dict):  # an object whose keys may repeat
        def items(self):
            return self.pairs

    out = Pairs(x=1)  # not empty, or the encoder writes {}
    out.pairs = [(draw.choice(["latency_ms", "packet_loss", "extra", "tower_id"]), _value(draw, depth))
                 for _ in range(draw.randint(1, 6))]
    return out


def test_random_objects_are_read_as_by_the_standard_library(spark):
    draw = random.Random(4)
    texts = [json.dumps(_object(draw), indent=draw.choice([None, 1])) for _ in range(600)]
    got = {r["message_id"]: r for r in parse_events(decode(messages_df(spark, texts))).collect()}
    for i, text in enumerate(texts, 1):
        is_object, fields = brute_force.parse(text)
        assert got[i]["is_object"] == is_object
        for name in brute_force.METRICS:
            assert repr(got[i][name]) == repr(None if fields[name] is None else float(fields[name])), (name, text)


def test_nested_keys_leave_a_message_valid(spark):
    inner = event_text(extra={"latency_ms": "n/a", "packet_loss": [{"packet_loss": True}]}, diag='"latency_ms": {')
    (row,) = valid_events(messages_df(spark, [inner])).collect()
    assert row["latency_ms"] == 10.0 and row["packet_loss"] == 0.1


def test_repeated_metric_beside_all_others(spark):
    others = '"download_mb": 1, "upload_mb": 2, "packet_loss": 3, '
    texts = [
        "{" + others + '"signal_strength_dbm": -70, "latency_ms": 4, "latency_ms": true}',
        "{" + others.replace("upload_mb", r"upload\u005fmb") + '"signal_strength_dbm": -70, "latency_ms": 4, "latency_ms": true}',
        "{" + others + '"signal_strength_dbm": -70, "latency_ms": 4}',
    ]
    got = {r["message_id"]: r for r in parse_events(decode(messages_df(spark, texts))).collect()}
    assert [got[i]["latency_ms"] for i in (1, 2, 3)] == [None, None, 4.0]
    assert [got[i]["signal_strength_dbm"] for i in (1, 2, 3)] == [-70.0] * 3
