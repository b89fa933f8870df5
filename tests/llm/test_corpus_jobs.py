"""Corpus operators against brute-force versions, on small and odd tables."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellpulse.llm import (
    components, decontamination, jaccard_join, mixing, nearest_vectors, passage_dedup, personal_data, phrase_dedup,
    repeats, sharding, suffix_order, token_files, toxicity,
)
from cellpulse.llm.tables import keep
from cellpulse.storage import new_run_folder

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, shard int, found string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _texts():
    """Made-up texts: copies, reordered and overlapping passages, empty, NULL and very long ones."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéß漢", k=draw.randint(1, 6))) for _ in range(300)]
    body = [" ".join(draw.choices(words, k=n)) for n in (80, 80, 60, 200, 40)]
    texts = [None, "", " \t\n", "one", "one two", "One TWO", body[0], body[0], body[0] + " end", body[1] + "\n" + body[0],
             body[2] + "  " + body[2], "x" * 400, "x" * 120, "ab " * 300, "ab " * 50, body[3], body[3].replace("a", "o", 1),
             "\n\n\n" + body[4] + " \n  tail\x1c end", " ".join(draw.choices(words, k=20000))]
    return [(i, t, None if i % 5 == 0 else "en", f"s{i % 3}", None, 7, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] for r in _texts()}


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_texts(), DOCUMENTS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def _by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_shards_are_even_and_numbered_without_gaps(spark, documents, nothing, texts):
    places, slot_map = sharding.shard_documents(documents, 3)
    rows = places.collect()
    assert {(r.doc_id, r["size"], r.text_crc32) for r in rows} == {
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert {r.version for r in slot_map.select("version").distinct().collect()} == {1, 2}
    assert sharding.shard_documents(nothing, 3)[0].count() == 0
    many = sharding.rebalance([s % 4 for s in range(400)], [s % 7 for s in range(400)], 5)
    loads = [sum(s % 7 for s in range(400) if many[s] == k) for k in range(5)]
    assert max(loads) - min(loads) <= 1


def test_a_stored_map_is_edited(spark, documents, nothing):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('x', cast(id % 90 as int))").alias("text"))
    places, slot_map = sharding.shard_documents(docs, 3)
    before = {r.doc_id: r.shard for r in places.collect()}

    same, again = sharding.shard_documents(docs, 3, slot_map)
    assert {r.doc_id: r.shard for r in same.collect()} == before and again.count() == slot_map.count()

    for shards, moved in ((4, 1 / 4), (2, 1 / 3)):
        places, grown = sharding.shard_documents(docs, shards, slot_map)
        rows = places.collect()
        sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(shards)]
        assert max(sizes) - min(sizes) < 100 and sum(sizes) == sum(i % 90 + 1 for i in range(3000))
        assert abs(sum(before[r.doc_id] != r.shard for r in rows) / 3000 - moved) < 0.1  # no more than needed
        assert {r.version for r in grown.select("version").distinct().collect()} == {1, 2, 3}
        assert grown.where("version < 3").exceptAll(slot_map).isEmpty()
    assert sharding.shard_documents(nothing, 3, slot_map)[0].count() == 0


def test_suffix_order_matches_sorting():
    draw = np.random.default_rng(3)
    for n, letters in ((0, 2), (1, 2), (2, 1), (40, 1), (300, 2), (500, 5)):
        text = draw.integers(0, letters, n).astype(np.uint16)
        got = suffix_order.suffix_order(text, suffix_order.sort_words(text)).tolist()
        if letters > 1:
            assert got == sorted(range(n), key=lambda i: text[i:].tolist())
        assert sorted(got) == list(range(n))


def test_later_copies_of_passages_go(documents, nothing, texts):
    got, seen = _by_id(passage_dedup.passage_digests(documents)), set()
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone, own = np.zeros(len(raw), bool), set()
        for j in range(len(raw) - 49):
            own.add(raw[j : j + 50])
            gone[j : j + 50] |= raw[j : j + 50] in seen
        seen |= own
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.append(False, gone).astype(int)) == 1).sum())
        assert got[i] == (len(raw), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()), i
    assert passage_dedup.passage_digests(nothing).count() == 0


def test_repeated_phrases_go_everywhere(documents, nothing, texts):
    got = _by_id(phrase_dedup.phrase_digests(documents))
    words = {i: WORD.findall((t or "").encode()) for i, t in texts.items()}
    count = Counter(tuple(w[j : j + 35]) for w in words.values() for j in range(len(w) - 34))
    for i, w in words.items():
        gone = np.zeros(len(w), bool)
        for j in range(len(w) - 34):
            gone[j : j + 35] |= count[tuple(w[j : j + 35])] > 1
        kept = b" ".join(x for x, g in zip(w, gone) if not g)
        assert got[i] == (len(w), int(gone.sum()), hashlib.sha256(kept).hexdigest()), i
    assert phrase_dedup.phrase_digests(nothing).count() == 0


def test_many_shards_and_buckets_change_nothing(documents, monkeypatch):
    jobs = passage_dedup.passage_digests, phrase_dedup.phrase_digests
    few = [_by_id(job(documents)) for job in jobs]
    for module, size in ((passage_dedup, "ANCHOR_SHARD_BYTES"), (passage_dedup, "STRING_SHARD_BYTES"), (phrase_dedup, "SHARD_BYTES")):
        monkeypatch.setattr(module, size, 20_000)
        monkeypatch.setattr(module, "BUCKET_BYTES", 10_000)
    assert [_by_id(job(documents)) for job in jobs] == few


def test_buckets_are_the_same_in_tasks_and_plans(spark):
    ids = [0, 1, 7, -1, -(1 << 63), (1 << 63) - 1, 123456789012345, *range(0, 5000, 100)]
    rows = spark.createDataFrame([(i,) for i in ids], "doc_id long").select("doc_id", repeats.bucket_of(F.col("doc_id"), 37).alias("b")).collect()
    assert [r.b for r in rows] == repeats.bucket_of(np.array([r.doc_id for r in rows]), 37).tolist()
    assert len({r.b for r in rows}) > 20


def _sets(texts, k=3):
    out = {}
    for i, t in texts.items():
        w = [x.lower() for x in WORD.findall((t or "").encode())]
        out[i] = {tuple(w[j : j + k]) for j in range(len(w) - k + 1)} or ({tuple(w)} if w else set())
    return out


def _groups(sets, percent):
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in sets):
            break
    return root


def test_similar_documents_match_all_pairs(documents, nothing, texts):
    sets = _sets(texts)
    root = _groups(sets, 90)
    assert _by_id(jaccard_join.similar_documents(documents)) == {i: (len(sets[i]), root[i]) for i in texts}
    assert jaccard_join.similar_documents(nothing).count() == 0


def test_families_split_over_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 6)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 1)
    words = [f"w{i}" for i in range(200)]
    draw = random.Random(2)
    texts = {}
    for i in range(40):  # made-up near copies, some too far from the others to be linked
        w = list(words)
        for at in draw.sample(range(200), 1 + 3 * (i % 4 == 0)):
            w[at] = f"x{i}-{at}"
        texts[i] = " ".join(w)
    got = _by_id(jaccard_join.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    root = _groups(_sets(texts), 90)
    assert {i: r for i, (_, r) in got.items()} == root


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (5, 5), (None, 3)]
    got = {r.node: r.root for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100}


def test_components_within_a_task_need_one_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "keep", lambda df, name: written.append(name) or keep(df, name))
    edges = [(i * 7919 % 1009, (i + 1) * 7919 % 1009) for i in range(500)]  # a chain whose numbers jump
    got = components.components(spark.createDataFrame(edges, "a long, b long").coalesce(1)).collect()
    assert len(got) == 501 and {r.root for r in got} == {min(map(min, edges))}
    assert len(written) == 2


def test_components_of_edges_in_many_pieces(spark, monkeypatch):
    draw = random.Random(12)
    edges = [(draw.randint(0, 900), draw.randint(0, 900)) for _ in range(500)]
    root = {i: i for edge in edges for i in edge if edge[0] != edge[1]}
    for _ in root:
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    pieces = [pa.RecordBatch.from_pydict({"u": [max(e) for e in edges[i:i + 9]], "v": [min(e) for e in edges[i:i + 9]]}) for i in range(0, 500, 9)]
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 30)
    stars = pa.Table.from_batches(components._as_stars(iter(pieces))).to_pylist()
    got = components.components(spark.createDataFrame([(r["u"], r["v"]) for r in stars], "a long, b long"))
    assert {r.node: r.root for r in got.collect()} == root


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
def test_token_files_round_trip(spark, documents, nothing, texts):
    from tokenizers import Tokenizer

    path = new_run_folder(spark, "tokens-test")
    token_files.write_tokens(documents, TOKENIZER, path)
    got, tokenizer, start = _by_id(token_files.token_digests(spark, path)), Tokenizer.from_file(TOKENIZER), 0
    for i, text in sorted(texts.items()):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes())), i
        start += len(ids)
    token_files.write_tokens(nothing, TOKENIZER, path + "-empty")
    assert token_files.token_digests(spark, path + "-empty").count() == 0
    ids = np.array([0, 1, 2**32 - 1, 70000], np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids), 4) == ids).all()


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
@pytest.mark.parametrize("known_pieces", [600_000, 20])
def test_new_words_are_encoded_together_and_exactly(monkeypatch, known_pieces):
    monkeypatch.setattr(token_files, "_KNOWN_PIECES", known_pieces)
    encoder, encode, at_once = token_files.Encoder(TOKENIZER), token_files.Encoder._encode, []
    monkeypatch.setattr(token_files.Encoder, "_encode", lambda self, texts: at_once.append(len(texts)) or encode(self, texts))
    draw = random.Random(3)  # made-up texts of odd pieces
    pieces = [" ", "\n", "a", "Bc", "é", "ß", "×", "ª", "½", "“", "–", "\x00", "_", "'re", "'S", "<|endoftext|>", "<|", "7", "漢", "\u0301", "\xa0", "\t", "Ġ", "ĉ"]
    for _ in range(3000):
        text = "".join(draw.choice(pieces[:draw.choice([5, 12, 20, 24])]) for _ in range(draw.randrange(12)))
        assert encoder.ids(text) == encode(encoder, [text])[0], text
    for word in ("word{}x", "wörd{}“", "漢{}"):
        at_once.clear()
        text = "the " + " ".join(word.format(i) for i in range(300))
        assert encoder.ids(text) == encode(encoder, [text])[0]
        assert max(at_once, default=0) <= 1


def test_reordered_benchmark_passages_are_caught(spark, nothing):
    # Made-up benchmark items.
    item = "alpha bravo charlie delta echo foxtrot golf hotel india juliett kilo lima"
    swapped = "golf hotel india juliett kilo lima, then Alpha bravo charlie delta echo foxtrot"
    docs = spark.createDataFrame([(1, f"so {item} it"), (2, swapped), (3, "alpha bravo charlie delta"), (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (8, None), (7, "too short")], "item_id long, text string")
    got = _by_id(decontamination.judge_documents(docs, items))
    assert got == {1: (True, 1.0, [9]), 2: (True, 1.0, [9]), **dict.fromkeys((3, 4, 5), (False, 0.0, []))}
    assert decontamination.judge_documents(nothing, items).count() == 0
    assert decontamination.tiled_words([(6, 0, 0), (6, 3, 3)], 5) == 6


def test_mix_meets_target_shares(spark, documents, nothing):
    rows = [(i, "w " * 10, "en" if i % 3 else "de", "a" if i % 2 else "b") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mix = mixing.mix_documents(docs, {"lang": {"en": 0.5, "de": 0.5}, "source": {"a": 0.4, "b": 0.6}})
    expected = {r[0]: r[1] for r in mix.groupBy("lang").agg(F.sum(F.col("weight") * F.col("n_tokens"))).collect()}
    assert expected["en"] == pytest.approx(expected["de"])
    drawn = mix.agg(F.sum(F.when(F.col("source") == "a", F.col("copies"))) / F.sum("copies")).first()[0]
    assert abs(drawn - 0.4) < 0.05
    assert mixing.mix_documents(documents).count() == documents.count()
    assert mixing.mix_documents(nothing).count() == 0


def test_a_rare_document_takes_nothing_from_the_others(spark):
    rows = [(i, "w " * 10, "en", "a") for i in range(3000)]
    rare = [(3000, "w " * 10, "de", "b")]
    docs = spark.createDataFrame(rows + rare, "doc_id long, text string, lang string, source string")
    mix = mixing.mix_documents(docs)
    common = mix.where("lang = 'en'").agg(F.min("weight"), F.sum(F.least("copies", F.lit(1)))).first()
    assert common[0] > 0.99 and common[1] > 2950
    assert mix.where("lang = 'de'").first().copies >= 1
    mix = mixing.mix_documents(docs, {"lang": {"en": 0.5, "de": 0.5}})  # no weights meet this and the sources' targets
    assert abs(mix.where("lang = 'de'").first().copies - 1500) <= 1
    half = mixing.mix_documents(docs, tokens=15000).agg(F.sum(F.col("weight") * F.col("n_tokens"))).first()[0]
    assert half == pytest.approx(15000)


def test_every_small_source_has_its_own_target(spark, monkeypatch):
    # Made-up sources: 1500 small ones of two sizes and a large one.
    rows = [(i, "w " * (10 if i % 2 else 40), "de" if i % 3 else "en", f"s{i // 2 % 1500}") for i in range(6000)]
    rows += [(i, "w " * 20, "en" if i % 4 else "de", "large") for i in range(6000, 9000)] + [(9000, "", "fr", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    wanted = {"source": {f"s{i}": 1 + i % 3 for i in range(1500)} | {"large": 1500}}
    total = sum(wanted["source"].values())
    mix = mixing.mix_documents(docs, wanted).persist()
    tokens = mix.agg(F.sum("n_tokens")).first()[0]
    got = dict(mix.groupBy("source").agg(F.sum(F.col("weight") * F.col("n_tokens"))).collect())
    assert got == {k: pytest.approx(v / total * tokens, rel=1e-6) for k, v in wanted["source"].items()}
    few = [{r.doc_id: r.weight for r in mixing.mix_documents(docs, t).collect()} for t in (wanted, {"lang": {"de": 1}})]
    monkeypatch.setattr(mixing, "LOCAL_CELLS", 10)
    many = [{r.doc_id: r.weight for r in mixing.mix_documents(docs, t).collect()} for t in (wanted, {"lang": {"de": 1}})]
    assert many == [pytest.approx(f, rel=1e-6) for f in few] and len(few[0]) == len(rows)


def test_wanted_documents_come_several_times(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    copies = {r.doc_id: r.copies for r in mixing.mix_documents(docs).collect() if r.copies}
    mixed = corpus_pipeline.mixed(spark, docs, sf0001)
    assert mixed.columns == docs.columns and max(copies.values()) > 1
    assert Counter(r.doc_id for r in mixed.select("doc_id").collect()) == copies


def test_confirmed_spans_match_the_plain_patterns(spark, nothing):
    # Made-up addresses and numbers.
    texts = [None, "", "é a.b@c.de_x@y.org, 10.0.0.256 and 1.2.3.4.5.6.7.8", "4539 1488 0343 6467 or 4539148803436468",
             "+1 (555) 010-9999 x +12 3", "9" * 5000 + " " + "a" * 5000 + "@b.c"]
    got = _by_id(personal_data.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i][:4] for i in range(6)] == [(0, 0, 0, 0), (0, 0, 0, 0), (2, 2, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (1, 0, 0, 0)]
    assert got[2][5] == "email:2:10,email:10:18,ip:35:42,ip:43:50"
    assert got[2][4] == hashlib.sha256(got[2][5].encode()).hexdigest()
    assert personal_data.personal_spans(nothing).count() == 0


def test_numbers_without_country_code_are_selected(spark):
    draw = random.Random(2)
    rows, planted = [], {}
    for i in range(400):  # made-up numbers
        number = f"({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"
        other = f"{draw.randint(10, 250)}.{draw.randint(10, 250)}.{draw.randint(10, 250)}.{draw.randint(10, 250)} on 2024-05-{draw.randint(10, 28)}"
        if i % 4 == 0:
            planted[i] = f"phone:5:{5 + len(number)}"
            rows.append((i, f"call {number} from {other}"))
        else:
            rows.append((i, f"call +1 {number} from {other}"))
    got = _by_id(personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all((got[i][3] == 0 and span in got[i][5].split(",")) for i, span in planted.items())
    assert all(got[i][5].count("phone") == 1 and got[i][5].count(":") == 4 for i in got)


def test_spans_of_a_very_long_text(spark):
    parts = [f"{i % 200}.1.2.{i % 300} é {i}" for i in range(30000)]  # made-up log lines; some are no addresses
    text = "\n".join(parts)
    spans = [f"ip:{m.start()}:{m.end()}" for m in re.finditer(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text)
             if all(int(p) <= 255 for p in m.group().split("."))]
    start = time.monotonic()
    (row,) = personal_data.personal_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row.n_ip == len(spans) and row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert time.monotonic() - start < 60


def test_nearest_vectors_are_found(spark):
    draw = np.random.default_rng(1)
    x = draw.standard_normal((600, 32)).astype(np.float32)
    x[100:140] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1100, [0.0] * 32), (1200, [None] + [1.0] * 31), (1300, [float("nan")] * 32), (1400, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<float>")
    got = nearest_vectors.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 600, 100):
        distance = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(600), distance)) if i != q][:10]
        mine = {r["rank"]: r for r in got if r.query_id == q}
        assert sorted(mine) == list(range(1, 11))
        assert all(mine[k].score == pytest.approx(distance[mine[k].vec_id]) for k in mine)
        hits += len({r.vec_id for r in mine.values()} & set(best))
    assert hits >= 54 and {r.query_id for r in got} == set(range(0, 600, 100))
    assert nearest_vectors.nearest_neighbours(vectors.where("vec_id >= 1000 and vec_id != 1400"), F.lit(True)).count() == 0


def test_toxicity_is_learnt_from_words(spark, documents, nothing):
    draw = random.Random(4)
    rows = []  # made-up texts; "grobian" stands for an insult
    for i in range(600):
        words = [f"w{draw.randint(0, 400)}" for _ in range(30)]
        rows.append((i, " ".join(words + ["Grobian!"] * (i % 4 == 0)), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    got = _by_id(toxicity.score_documents(table, table.where("doc_id < 400").select("doc_id", "label")))
    assert np.mean([(got[i][0] >= 0.5) == bool(y) for i, _, y in rows[400:]]) > 0.98
    labels = table.select("doc_id", "label").where("doc_id < 0")
    assert all(0 <= score < 0.5 for score, _ in _by_id(toxicity.score_documents(documents, labels)).values())
    assert toxicity.score_documents(nothing, labels).count() == 0


def test_few_labels_and_rare_words_are_enough(spark):
    draw = random.Random(8)
    rows = []  # made-up texts; each insult stands in few of the labelled texts
    for i in range(120):
        words = [f"w{draw.randint(0, 900)}" for _ in range(40)]
        rows.append((i, " ".join(words + draw.sample(["grobian", "flegel", "lump"], 2) * (i % 5 == 0)), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    twice = table.unionByName(table.where("doc_id < 9"))  # repeated rows score alike
    got = toxicity.score_documents(twice, table.where("doc_id < 80").select("doc_id", "label")).collect()
    assert len(got) == 129 and len({(r.doc_id, r.score) for r in got}) == 120
    score = {r.doc_id: r.score for r in got}
    toxic, clean = ([score[i] for i, _, y in rows[80:] if y == label] for label in (1, 0))
    assert min(toxic) > max(clean) and min(toxic) >= 0.5 > max(clean)


def test_the_toxicity_index_is_not_built_in_the_drivers_process(spark, monkeypatch):
    def refuse(*_):
        raise AssertionError("built in the driver's process")

    monkeypatch.setattr(toxicity.BlockMaxIndex, "__init__", refuse)
    rows = [(i, f"w{i % 7} w{i % 5}" + " grobian" * (i % 3 == 0), int(i % 3 == 0)) for i in range(90)]  # made-up texts
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(table, table.select("doc_id", "label"))
    assert len(model.index.total) and len(model.terms)


def test_scoring_tasks_unpack_a_small_toxicity_model(spark, monkeypatch):
    draw = random.Random(5)
    rows = []  # made-up texts; "grobian" stands for an insult
    for i in range(900):
        words = ["".join(draw.choices("abcdefg", k=3)) for _ in range(60)]
        rows.append((i, " ".join(words + ["grobian"] * (i % 4 == 0)), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(table, table.select("doc_id", "label"))
    packed = model.packed()
    again = toxicity.ToxicityModel.unpacked(packed)
    assert len(packed) < 4 * len(model.index.entry)
    for name in ("entry", "weight", "term_start", "total", "toxic", "example"):
        assert np.array_equal(getattr(again.index, name), getattr(model.index, name)), name

    def refuse(*_):
        raise AssertionError("unpacked in the driver's process")

    monkeypatch.setattr(toxicity.ToxicityModel, "unpacked", refuse)
    toxicity.drop_toxic(table, table.select("doc_id", "label"))


def test_block_max_index_finds_the_exact_neighbours():
    draw = np.random.default_rng(6)
    vectors = []
    for _ in range(500):
        term = np.sort(draw.choice(40, draw.integers(1, 8), replace=False))
        weight = draw.random(len(term)) + 0.1
        vectors.append((term, weight / np.linalg.norm(weight)))
    index = toxicity.BlockMaxIndex(vectors, np.zeros(500, int), np.arange(500), 40)
    whole = np.zeros((500, 40))
    for row, (term, weight) in zip(whole, vectors):
        row[term] = weight
    whole = np.unique(whole, axis=0)  # the index holds equal vectors once
    for term, weight in vectors[:50]:
        _, cosine = index.nearest(term, weight, 10)
        assert np.allclose(cosine, np.sort(whole[:, term] @ weight)[::-1][:10])


def test_many_texts_at_once_find_the_exact_neighbours_of_each():
    draw = np.random.default_rng(9)
    vectors = []
    for _ in range(900):  # terms below 30 are frequent, the others rare
        term = np.append(draw.choice(30, draw.integers(0, 9), replace=False), 30 + draw.choice(2000, 6, replace=False))
        weight = draw.random(len(term)) + 0.1
        vectors.append((np.sort(term), weight / np.linalg.norm(weight)))
    vectors.append((np.zeros(0, int), np.zeros(0)))
    index = toxicity.BlockMaxIndex(vectors[:600], np.zeros(600, int), np.arange(600), 2030)
    whole = np.zeros((600, 2030))
    for row, (term, weight) in zip(whole, vectors[:600]):
        row[term] = weight
    found = list(index.nearest_of_each(vectors, 10))
    assert len(found) == 901 and not len(found[-1][0])
    for (term, weight), (entry, cosine) in zip(vectors, found):
        exact = np.sort(whole[:, term] @ weight)[::-1][:10]
        assert np.allclose(cosine, exact[exact > 0], rtol=1e-12)
        alone = index.nearest(term, weight, 10)
        assert np.array_equal(alone[0], entry) and np.array_equal(alone[1], cosine)


def test_pipeline_keeps_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns, name
    assert 0.6 * rows < docs.count() < rows


def test_whole_pipeline_on_odd_documents(spark, monkeypatch):
    draw = random.Random(3)

    def text(words=40):
        return " ".join(f"w{draw.randint(0, 900)}" for _ in range(words))

    # Made-up documents; "grobian" stands for an insult.
    texts = {i: text() + " Grobian! grobian" * (i % 5 == 0) for i in range(100)}
    item = "alpha bravo charlie delta echo foxtrot golf hotel india juliett kilo lima"
    texts |= {200: texts[1], 201: f"{text()} {item}", 202: None, 203: "", 204: text(50000), 205: text()}
    rows = [(i, t, None if i % 7 == 0 else "en", None if i == 204 else f"s{i % 2}", i, i, i, i) for i, t in texts.items()]
    docs = spark.createDataFrame(
        rows + rows[-1:], "doc_id long, text string, lang string, source string, _copies long, copies long, label long, component_id long")
    folder = new_run_folder(spark, "pipeline-test")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(80)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    given = []

    def noting(stage):
        def run(spark, docs, folder):
            given.append((docs.columns, Counter(r.doc_id for r in docs.select("doc_id").collect())))
            return stage(spark, docs, folder)
        return run

    stages = corpus_pipeline.STAGES if os.path.exists(TOKENIZER) else corpus_pipeline.STAGES[:-1]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, noting(stage)) for name, stage in stages])
    result = Counter(r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect())
    assert all(columns == docs.columns for columns, _ in given)
    left = Counter([*texts, 205])
    for (_, ids), gone in zip(given, ([], range(0, 100, 5), [200], [201])):
        for i in gone:
            del left[i]
        assert ids == left
    assert result and set(result) <= set(left) and (len(stages) < 5 or result == given[4][1])

    for _, stage in stages:
        assert stage(spark, docs.where("false"), folder).count() == 0


def test_trees_learn_from_every_known_proposal(spark):
    # Numbers made up for the test: half are phones, half dates.
    looks = {name: F.lit(0.0) for name in personal_data.FEATURES} | {"year": (F.col("id") % 2).cast("double")}
    judged = spark.range(50_000).select(
        F.col("id").alias("doc_id"), F.lit("phone").alias("kind"), F.lit(0).cast("long").alias("start"),
        F.when(F.col("id") % 10 > 0, (F.col("id") + 1) % 2).cast("double").alias("label"), *[c.alias(n) for n, c in looks.items()],
    )
    known = personal_data.known_looks(judged).collect()
    assert len(known) == 4  # two looks, each learnt from and set aside
    assert {label: sum(r.weight for r in known if r.label == label) for label in (0, 1)} == {0: 25_000, 1: 20_000}
