"""Phrase collocations, license notices and fill-in-the-middle samples against brute force."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellpulse.llm import collocations, infill, license_scan

SCHEMA = "doc_id long, text string, lang string, label string, word string, units long, phrase string, words string"


def _frame(spark, texts, langs=("en",)):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, langs[i % len(langs)], "clash", "clash", 7, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


# -- phrases -------------------------------------------------------------------

def _phrases(documents, least, top, longest=5):
    """Every phrase counted one by one, in Python integers."""
    count, n = defaultdict(Counter), Counter()
    for lang, text in documents:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, longest + 1):
                    if i + k <= len(words):
                        count[lang][tuple(words[i : i + k])] += 1
    rows = []
    for lang, counts in count.items():
        kept = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in kept.items():
            if any(b >= a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in kept.items() if len(q) > len(p)):
                continue
            cuts = [(1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize("head", [1 << 20, 3])  # with 3, most words and phrases go on under hashes
def test_phrases_match_counting_one_by_one(spark, head):
    draw = random.Random(3)
    words = ["a", "b", "É", "Ab", "x\x1cy", "漢", "c-d"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", ".\n", " a b c "]) for _ in range(60)) for _ in range(40)]
    texts += [None, "", " ,. ", "a b " * 3000, texts[0], texts[0]]
    langs = ["en", None, "und", "fr"]
    got = collocations.collocations(_frame(spark, texts, langs).repartition(3), least_count=4, top=30, head=head)
    expected = _phrases([(langs[i % 4], t) for i, t in enumerate(texts)], 4, 30)
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_no_documents_give_no_phrases(spark):
    assert collocations.collocations(_frame(spark, [])).count() == 0


def test_dense_and_sorted_tiles_count_alike():
    draw = np.random.default_rng(1)
    left, right = (draw.integers(0, 50, 200_000) for _ in range(2))
    left[:1000] += 5000
    right[:10] += 1 << 40
    want = Counter(zip(left.tolist(), right.tolist()))
    for part in (slice(None), slice(10, None), slice(0, 0)):
        want = Counter(zip(left[part].tolist(), right[part].tolist()))
        rows = list(zip(*(x.tolist() for x in collocations.count_pairs(left[part], right[part]))))
        assert {(a, b): n for a, b, n in rows} == want and len(rows) == len(want)


# -- licenses ------------------------------------------------------------------

def _license_texts():
    draw = random.Random(11)
    filler = ["gnu", "mit", "license", "the", "public", "word", "Été", "cc", "by", "and", "general", "apache"]
    texts = [" ".join(draw.choices(filler, k=n)) for n in (5, 60, 64, 65, 400)]
    notice = license_scan.NOTICES[0][1]
    half = notice.split()
    draw.shuffle(half)
    texts += [
        "x " * 62 + "GNU General,\nPublic License " + "y " * 70 + "MIT License", "the general gnu public license",
        "x " * 50 + notice + " y" * 9, " ".join(half), " ".join(notice.split()[:6]), "Kelvin cc-by cc by-cc by",
        None, "", "--", "mit license " * 3000, "released under the MIT License.",
    ]
    return texts


def _license_matches(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = set()
    for label, phrase in license_scan.PHRASES:
        p = phrase.split()
        found |= {(i, label, True, 1.0) for i in range(len(words)) if words[i : i + len(p)] == p}
    notices = [(label, re.findall("[a-z0-9]+", t.lower())) for label, t in license_scan.NOTICES]
    span = license_scan.STEP + max(len(t) for _, t in notices) - 1
    for at in range(0, len(words), license_scan.STEP):
        block = set(words[at : at + span])
        for label, t in notices:
            shared = len(block & set(t))
            if shared >= math.ceil(license_scan.SHARE * len(set(t)) - 1e-9):
                found.add((at, label, False, shared / len(set(t))))
    return len(words), sorted(found)


def test_license_matches_equal_a_comparison_of_all_blocks(spark):
    texts = _license_texts()
    documents = _frame(spark, texts)
    got = {r.doc_id: (r.n_words, [tuple(m) for m in r.matches]) for r in license_scan.scan_licenses(documents).collect()}
    assert got == {i: _license_matches(t) for i, t in enumerate(texts)}
    assert any(not m[2] for m in got[7][1]) and got[8][1]  # a whole notice, and one in another order
    assert license_scan.scan_licenses(documents.where("false")).count() == 0
    twice = license_scan.scan_licenses(documents.unionByName(documents)).groupBy("doc_id", "matches").count()
    assert {r["count"] for r in twice.collect()} == {2}


# -- fill in the middle --------------------------------------------------------

def _sample(doc_id, text, unit, rate, spm):
    text = text or ""
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return n, "plain", None, None, text
    a, b = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < spm:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit,rate,spm", [("line", 100, 50), ("character", 100, 50), ("character", 60, 0)])
def test_samples_match_plain_slicing_and_restore(spark, unit, rate, spm):
    draw = random.Random(2)
    texts = ["".join(draw.choices("ab\né漢😀 <PS>", k=draw.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "\n", "\n\n\n", "no end", "end\n", "é", "a<P>b\nc", "\n".join("漢字" * 9 for _ in range(70000)), "x" * 100001]
    made = infill.fill_in_middle(_frame(spark, texts), unit, rate, spm)
    rows = made.withColumn("restored", infill.restore(F.col("output"), F.col("form"))).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: _sample(i, t, unit, rate, spm) for i, t in enumerate(texts)}
    assert all(r.restored == (texts[r.doc_id] or "") for r in rows)
    assert infill.fill_in_middle(_frame(spark, [])).count() == 0
