"""The tower event payload: its eleven fields and a strict JSON parse.

A payload is one UTF-8 JSON object.  ``parse_payload`` turns message text
into a struct of ``is_object`` plus the eleven typed fields, with one
``from_json`` call per row:

* The text is wrapped as ``[text]`` and parsed as an array of payload structs.
  Exactly one non-null element means the text was exactly one JSON object;
  trailing text, a second value, ``null``, numbers, arrays, single quotes,
  a byte-order mark or empty text all fail that test.
* String fields take a JSON string as it is, and any other value as its
  compact JSON text (``17`` gives ``"17"``).
* Bare ``+Infinity``, ``INF`` and their signed forms, which Spark's reader
  also accepts, make the text not an object; so does text after the object
  that starts with ``]`` (caught by a second, rarely needed parse).
* Numeric fields take JSON numbers and the bare tokens ``NaN``,
  ``Infinity`` and ``-Infinity``, and also the strings ``"NaN"``,
  ``"Infinity"`` and ``"-Infinity"``; any other string, a boolean, an object
  or an array gives NULL.  Spark also reads the strings ``"+INF"``,
  ``"+Infinity"`` and ``"-INF"`` as infinities; those are turned back into
  NULL here.
* A repeated key keeps its last value; unknown keys, and keys inside nested
  objects, are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRING_FIELDS = ("event_id", "subscriber_id", "tower_id", "province", "technology")
METRIC_FIELDS = (
    "download_mb",
    "upload_mb",
    "latency_ms",
    "packet_loss",
    "signal_strength_dbm",
)
# The eleven payload fields, in the order producers write them.
PAYLOAD_FIELDS = STRING_FIELDS + METRIC_FIELDS + ("timestamp",)

PAYLOAD_STRUCT = T.StructType(
    [T.StructField(name, T.StringType()) for name in STRING_FIELDS]
    + [T.StructField(name, T.DoubleType()) for name in METRIC_FIELDS]
    + [T.StructField("timestamp", T.StringType())]
)

# Strict JSON, as a standard JSON reader takes it, plus NaN and Infinity.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "true",
}

# String spellings of infinity that Spark accepts for a double field but a
# strict reader does not.
_EXTRA_INFINITY_STRINGS = r'"(\+INF|\+Infinity|-INF)"'
# Bare number tokens Spark's reader accepts but strict JSON (extended only by
# NaN, Infinity and -Infinity) does not; a text using one is not an object.
# String literals, whose content is no token.
_STRINGS = r'"(?:[^"\\]++|\\.)*+"'
_EXTRA_BARE_TOKENS = r"[:\[,]\s*(\+Infinity|[+-]NaN|[+-]?INF)\s*[,}\]]"


def payload_array(text: Column) -> Column:
    """``text`` parsed as ``[text]``: an array of payload structs, or NULL."""
    return F.from_json(
        F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(PAYLOAD_STRUCT), JSON_OPTIONS
    )


_OBJECT_VALUE = T.StructType([T.StructField("v", T.StructType([]))])


def _ends_with_the_object(text: Column) -> Column:
    """False when text after the object starts with ``]``.

    Spark's reader stops at the end of the outer value and ignores what
    follows, so ``[text]`` lets ``{..}] junk`` through.  Parsed as the value
    of ``{"v": text}`` such text fails, while every text that wrapping lets
    through (trailing ``}``, or ``,`` and more fields) already fails the
    ``[text]`` test.  Only texts holding a ``]`` need this second parse.
    """
    wrapped = F.from_json(
        F.concat(F.lit('{"v":'), text, F.lit("}")), _OBJECT_VALUE, JSON_OPTIONS
    )
    return F.when(F.instr(text, "]") > 0, wrapped["v"].isNotNull()).otherwise(F.lit(True))


# A metric key that occurs twice, anywhere in the text.
_REPEATED_METRIC = rf'(?s)"({"|".join(METRIC_FIELDS)})"\s*:.*"\1"\s*:'
_METRIC_NAME = rf'"(?:{"|".join(METRIC_FIELDS)})"'
# Any string literal; of its content, only metric names and spelled-out numbers are kept.
_TOLD_APART = "|".join(METRIC_FIELDS) + r"|NaN|[+-]?Infinity|[+-]INF"
_LITERAL = rf'"(?:({_TOLD_APART})(?=")|(?:[^"\\]++|\\.)*+)"'
_DEEPEST = 1000  # levels that the JSON reader accepts


def _top_level(text: Column) -> Column:
    """An object's own keys and values; each object or array among the values becomes ``~``.

    Brackets that hold no others are replaced again and again, from the inside out.
    """
    flat = F.regexp_replace(F.regexp_replace(text, _LITERAL, '"$1"'), r"^\s*\{|\}\s*\z", "")
    opened = F.length(flat) - F.length(F.translate(flat, "{[", ""))
    return F.aggregate(
        F.sequence(F.lit(0), F.least(opened, F.lit(_DEEPEST))), flat,
        lambda rest, _: F.regexp_replace(rest, r"[\[{][^\[\]{}]*[\]}]", "~"),
    )


def _repeats_a_metric(one: Column, text: Column) -> Column:
    """Whether a metric key occurs twice in ``text``, whose parsed struct is ``one``.

    The search for a second key reads the rest of the text from every key, so it is
    left out where all five metrics have values and only five metric names are
    written: then none is there twice.  With a backslash, a name may be written otherwise.
    """
    each_once = (F.regexp_count(text, F.lit(_METRIC_NAME)) == len(METRIC_FIELDS)) & (F.instr(text, "\\") == 0)
    for name in METRIC_FIELDS:
        each_once = each_once & one[name].isNotNull()
    return F.when(each_once, F.lit(False)).otherwise(text.rlike(_REPEATED_METRIC))


def _last_is_no_number(flat: Column, name: str) -> Column:
    """Whether the last value of key ``name`` is a boolean, object, array or plain string.

    Spark's reader keeps an earlier value of a repeated key when the last one
    does not convert; by the rule above the field is then NULL.
    """
    key = rf'"{name}"\s*:'
    return flat.rlike(rf'(?s){key}(?!.*{key})\s*(?:[tf~]|"(?!(?:NaN|-?Infinity)"))')


def payload_fields(parsed: Column, text: Column) -> list[Column]:
    """``is_object`` and the eleven fields, from ``payload_array(text)``."""
    one = F.get(parsed, 0)
    maybe_odd = (F.instr(text, "INF") > 0) | (F.instr(text, "+Infinity") > 0) | (
        F.instr(text, "NaN") > 0
    )
    odd_token = F.when(maybe_odd, F.regexp_replace(text, _STRINGS, '""').rlike(_EXTRA_BARE_TOKENS)).otherwise(F.lit(False))
    is_object = (
        text.isNotNull()
        & parsed.isNotNull()
        & (F.size(parsed) == 1)
        & one.isNotNull()
        & ~odd_token
        & _ends_with_the_object(text)
    )
    repeated = _repeats_a_metric(one, text)
    fields = [is_object.alias("is_object")]
    for name in PAYLOAD_FIELDS:
        value = F.when(is_object, one[name])
        if name in METRIC_FIELDS:
            spelled_oddly = _top_level(text).rlike(rf'"{name}"\s*:\s*{_EXTRA_INFINITY_STRINGS}')
            value = F.when(
                F.abs(value) == float("inf"),
                F.when(~spelled_oddly, value),
            ).otherwise(value)
            value = F.when(~F.when(repeated, _last_is_no_number(_top_level(text), name)).otherwise(F.lit(False)), value)
        fields.append(value.alias(name))
    return fields


def parse_payload(text: Column) -> Column:
    """Struct of ``is_object`` and the eleven payload fields parsed from ``text``.

    Suited to a projection, where Spark evaluates the shared ``from_json``
    once; frames use ``cellpulse.operators.validation.parse``.
    """
    return F.struct(*payload_fields(payload_array(text), text))
