"""Benchmark tiles and personal data against plain scans of many random texts."""

import hashlib
import random
import re

import pytest

from cellpulse.llm import decontamination, personal_data

LETTERS = re.compile(r"[a-z]+")


def _covered(doc, item, match):
    """Words of ``item`` in tiles: the longest free common run is marked again and again."""
    doc_free, item_free = [True] * len(doc), [True] * len(item)
    while True:
        best = (0, 0, 0)
        for d in range(len(doc)):
            for i in range(len(item)):
                n = 0
                while (d + n < len(doc) and i + n < len(item) and doc[d + n] == item[i + n]
                       and doc_free[d + n] and item_free[i + n]):
                    n += 1
                best = max(best, (n, -d, -i))
        n, d, i = best[0], -best[1], -best[2]
        if n < match:
            return item_free.count(False)
        doc_free[d : d + n] = item_free[i : i + n] = [False] * n


def test_tiles_match_a_plain_search(spark):
    draw = random.Random(11)
    words = ["ab", "cd", "ef"]  # so few that runs overlap in many ways

    def text(n):
        return ", ".join(draw.choices(words, k=n))

    items = {i: text(draw.randint(4, 18)) for i in range(12)}
    docs = {i: text(draw.randint(0, 70)).upper() for i in range(40)}
    expected = {}
    for d, doc in docs.items():
        for i, item in items.items():
            own = LETTERS.findall(item)
            share = _covered(LETTERS.findall(doc.lower()), own, 5) / len(own)
            if share >= 0.5:
                expected[d, i] = pytest.approx(share)
    rows = [(d, t, "clash", 0.5) for d, t in docs.items()]
    long = [(100, " ".join(["gh"] * 200_000 + LETTERS.findall(items[0])), None, None)]
    table = spark.createDataFrame(rows + rows[:5] + long, "doc_id long, text string, item_id string, coverage double")
    found = decontamination.leaked_items(table, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.coverage for r in found if r.doc_id < 100} == expected and len(expected) > 50
    assert sum(r.doc_id < 100 for r in found) == len(expected) + sum(d < 5 for d, _ in expected)  # repeated rows repeat theirs
    assert (0 in {r.item_id for r in found if r.doc_id == 100}) == (len(LETTERS.findall(items[0])) >= 5)


def _luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 13 <= len(d) <= 19 and _luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15),
}


def test_base_spans_match_a_plain_scan(spark):
    draw = random.Random(12)
    # Made-up addresses and numbers, and pieces that join or break them.
    pieces = ["ann.b", "@", "x-y.co", "c.d", ".", "..", "1", "22", "255", "300", "007", "+", "+1", " ", "  ", "-", "(", ")", "\n", "é", "😀",
              "4539148803436467", "4539 1488 0343 6467", "1.2.3.4", "10.0.0.", "+1 555 010 9999", "+44 (0) 20-7946.0958"]
    texts = {i: "".join(draw.choices(pieces, k=draw.randint(0, 40))) for i in range(600)}
    rows = [(i, t, "clash", 1) for i, t in texts.items()]
    table = spark.createDataFrame(rows + rows[:9], "doc_id long, text string, kind string, n_email long")
    got = personal_data.personal_spans(table).collect()
    assert len(got) == len(rows) + 9
    seen = dict.fromkeys(KINDS, 0)
    for row in got:
        text, spans = texts[row.doc_id], []
        for kind, (pattern, holds) in KINDS.items():
            found = [m.span() for m in re.finditer(pattern, text) if holds(m.group(), re.sub("[^0-9]", "", m.group()))]
            assert row[f"n_{kind}"] == len(found), (kind, text)
            spans += [f"{kind}:{a}:{b}" for a, b in found]
            seen[kind] += len(found)
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), text
        assert set(spans) <= set(row.spans.split(",")) | {""}
    assert min(seen.values()) > 30
