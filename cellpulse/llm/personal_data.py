"""Personal data in texts: checked formats, and look-alikes judged by boosted trees.

Four formats (email, ip, card, phone) are found by pattern and confirmed by
their own checks.  Generous generators also propose overlapping number spans,
such as phone numbers without a country code.  Boosted trees learn how personal
numbers look and what stands around them: from confirmed spans, and from spans
known to be something else, namely ip addresses, dates and long numbers whose
checksum fails.  The trees then judge the proposals of which neither is known, and
a threshold calibrated on known spans kept aside selects further redactions.  All
of it is Spark expressions; no text leaves the JVM.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.tables import keep

# A match can only begin where its first run of characters begins, or where
# the match before it ended.  With possessive repeats this finds the same
# spans as the plain patterns, in linear time and without deep recursion.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
# Proposals: numbers as people group them, and long plain digit strings.
PROPOSALS = {
    "card": r"(?<![0-9A-Za-z.+-])[0-9]{4}(?:[\x20.-]?[0-9]{4}){2,3}[0-9]{0,3}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z.+-])(?:\(?[0-9]{2,4}\)?[\x20./-]){1,3}[0-9]{3,5}(?:[\x20.-][0-9]{2,4})?(?![0-9A-Za-z])",
}
PRECISION = 0.95  # wanted among selected proposals kept aside
_OCTET = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
_DATE = r"^(19|20)[0-9]{2}[./\x20-][01]?[0-9]\b|^[0-3]?[0-9][./\x20-][0-3]?[0-9][./\x20-](19|20)[0-9]{2}$"
_NEAR = 64  # code points; spans meet by the stretches of this length that they touch
_SPAN = "struct<start:bigint,end:bigint,value:string,before:string>"
FEATURES = ("is_card", "digits", "spaces", "dashes", "dots", "brackets", "checksum", "named", "after_letter", "year")


def _bound(value: Column, then) -> Column:
    """``then`` of a value that is computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their positions in code points.

    A position is the sum of all lengths before it.  Adding to an array copies it,
    so matches are handled in stretches, as many as each is long: a text with a
    hundred thousand numbers takes seconds.
    """
    matches = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
        F.split(text, pattern, -1).alias("gap"),
    )

    def add(done: Column, match: Column) -> Column:
        start = done["at"] + F.length(match["gap"])
        end = start + F.length(match["value"])
        span = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"),
                        F.right(match["gap"], F.lit(16)).alias("before"))
        more = F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))
        return F.when(match["value"].isNull(), done).otherwise(more)

    def add_stretch(done: Column, stretch: Column) -> Column:
        first = F.struct(done["at"].alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
        return _bound(F.aggregate(stretch, first, add), lambda new: F.struct(
            new["at"].alias("at"), F.concat(done["spans"], F.array(new["spans"])).alias("spans")))

    def stretches(found: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(found))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(found), size), lambda i: F.slice(found, i, size))

    none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("spans"))
    return F.flatten(F.aggregate(_bound(matches, stretches), none, add_stretch, lambda done: done["spans"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes(kind: str, span: Column) -> Column:
    """Whether a match passes the check of its kind."""
    value = span["value"]
    size = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike(_OCTET))
    if kind == "card":
        return size.between(13, 19) & F.call_function("luhn_check", _digits(value))
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def scan(documents: DataFrame) -> DataFrame:
    """``doc_id``, the confirmed spans per kind, and the proposed number spans."""
    text = F.coalesce("text", F.lit(""))
    columns = ["doc_id"]
    for kind, pattern in PATTERNS.items():
        needed = text.contains("@") if kind == "email" else text.contains("+") if kind == "phone" else text.rlike("[0-9]")
        spans = F.filter(find_spans(text, pattern), partial(_passes, kind))
        columns.append(F.when(needed, spans).otherwise(F.array().cast(f"array<{_SPAN}>")).alias(kind))
    for kind, pattern in PROPOSALS.items():
        columns.append(F.when(text.rlike("[0-9]"), find_spans(text, pattern)).alias(f"maybe_{kind}"))
    return documents.select(*columns)


def _features(proposals: DataFrame) -> DataFrame:
    value = F.col("span.value")
    # Confirmed phones follow a country code, which proposals lack: it must not tell them apart.
    before = F.regexp_replace(F.lower("span.before"), r"\+[0-9]{1,3}[^0-9a-z]*$", "")

    def count(characters: str) -> Column:
        return F.length(value) - F.length(F.translate(value, characters, ""))

    made = {
        "is_card": F.col("kind") == "card",
        "digits": F.length(_digits(value)),
        "spaces": count(" "),
        "dashes": count("-"),
        "dots": count("./"),
        "brackets": count("()"),
        "checksum": F.call_function("luhn_check", _digits(value)),
        "named": before.rlike(r"(tel|phone|fon|call|mobile|fax|card|visa)[^a-z]*$"),
        "after_letter": before.rlike(r"[\p{L}]$"),
        "year": value.rlike(_DATE),
    }
    return proposals.select("*", *[c.cast("double").alias(n) for n, c in made.items()])


def _touched(start: str, end: str) -> Column:
    return F.explode(F.sequence(F.floor(F.col(start) / _NEAR), F.floor((F.col(end) - 1) / _NEAR))).alias("near")


def judged_proposals(scanned: DataFrame) -> DataFrame:
    """Each proposal with its features and ``label``: 1 personal, 0 something else, NULL not known."""
    proposals = None
    for kind in PROPOSALS:
        rows = scanned.select("doc_id", F.lit(kind).alias("kind"), F.explode(f"maybe_{kind}").alias("span"))
        proposals = rows if proposals is None else proposals.unionByName(rows)
    proposals = _features(proposals).select("doc_id", "kind", "span.start", "span.end", *FEATURES)

    def confirmed(kind: str, personal: int) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("from"), s["end"].alias("to"), F.lit(personal).alias("personal")))

    known = scanned.select("doc_id", F.inline(F.concat(confirmed("card", 1), confirmed("phone", 1), confirmed("ip", 0))))
    met = proposals.select("*", _touched("start", "end")).alias("p").join(
        known.select("*", _touched("from", "to")).alias("k"),
        (F.col("p.doc_id") == F.col("k.doc_id")) & (F.col("p.near") == F.col("k.near"))
        & (F.col("from") < F.col("end")) & (F.col("to") > F.col("start")), "left",
    ).groupBy("p.doc_id", "kind", "start", "end", *FEATURES).agg(F.max("personal").alias("personal"))
    other = (F.col("year") == 1) | ((F.col("kind") == "card") & (F.col("checksum") == 0))
    return met.withColumn("label", F.coalesce("personal", F.when(other, 0)).cast("double")).drop("personal")


def known_looks(judged: DataFrame) -> DataFrame:
    """All known proposals, counted by how they look: ``label``, the features, ``aside`` and ``weight``.

    The features take few values, so this stays small however many proposals there are.
    A quarter of them, told by hash, is set ``aside`` for the threshold.
    """
    aside = F.pmod(F.xxhash64("doc_id", "start", "kind"), F.lit(4)) == 0
    columns = ("label", "aside", *FEATURES)
    known = judged.where("label is not null").select("label", aside.alias("aside"), *FEATURES)
    return known.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("weight")).orderBy(*columns)


def select_proposals(scanned: DataFrame) -> DataFrame | None:
    """``(doc_id, kind, start, end)`` of the proposals not known otherwise that the trees select.

    The trees and their threshold come from every known proposal.  None if there are no
    known personal spans, or none of other things, to learn from.
    """
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    judged = keep(judged_proposals(scanned), "proposed-spans")
    table, known = assembler.transform(judged), assembler.transform(keep(known_looks(judged), "known-looks"))
    seen = {r.label for r in known.where("not aside").select("label").distinct().collect()}
    if len(seen) < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=4, maxBins=16, seed=7, weightCol="weight").fit(known.where("not aside"))
    chance = vector_to_array("probability")[1]
    # The lowest score above which enough of the spans kept aside are positive.
    by_score = model.transform(known.where("aside")).groupBy(F.round(chance, 3).alias("p")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("hits"), F.sum("weight").alias("n"))
    hits = n = 0
    threshold = None
    for row in by_score.orderBy(F.desc("p")).collect():
        hits, n = hits + row["hits"], n + row["n"]
        threshold = row["p"] if hits >= PRECISION * n else threshold
    if threshold is None:
        return None
    return model.transform(table.where("label is null")).where(F.round(chance, 3) >= threshold).select("doc_id", "kind", "start", "end")


def _listed(spans: dict[str, Column]) -> Column:
    """``kind:start:end`` of all spans, kind by kind, joined by commas."""

    def written(kind: str) -> Column:
        return F.transform(spans[kind], lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    return F.concat_ws(",", F.concat(*map(written, KINDS)))


def personal_spans(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, counts of confirmed spans, their digest, all spans.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count confirmed spans;
    ``base_sha256`` is the SHA-256 of their list; ``spans`` lists them together
    with the selected proposals, as ``kind:start:end`` in code points, end
    exclusive, by kind and start.  A NULL or empty text has none.  doc_id is
    taken to be unique for proposals: rows that repeat one share them.  Other
    columns are ignored; an empty table gives no rows.
    """
    scanned = keep(scan(documents), "scanned-texts")
    base = {k: F.col(k) for k in KINDS}
    result = scanned.select(
        "doc_id", *KINDS,
        *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
    )
    more = select_proposals(scanned)
    if more is None:
        return result.withColumn("spans", _listed(base)).drop(*KINDS)
    more = more.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    result = result.join(more, "doc_id", "left")

    def of(kind: str) -> Column:
        own = F.transform(F.col(kind), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
        new = F.filter(F.coalesce("more", F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")), lambda s: s["kind"] == kind)
        return F.array_sort(F.concat(own, F.transform(new, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))))

    return result.withColumn("spans", _listed({k: of(k) for k in KINDS})).drop("more", *KINDS)
