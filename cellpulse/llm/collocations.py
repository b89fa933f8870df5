"""Phrases whose words stand together far more often than chance, per language.

Words get numbers by frequency, the most frequent first.  Neighbouring numbers are
counted in tiles of the table (left word, right word): tiles near its corner, where
most pairs fall, as dense arrays addressed by number, all others as sorted
coordinates.  Frequent pairs are numbered by frequency in their turn, and two that
overlap make a phrase one word longer, so the same step counts phrases of any length.

Every task knows the numbers of the most frequent entries of each step only
(``head``, a fixed bound).  Where that is all frequent entries, others are dropped at
once; else they go on under a 62-bit hash and Spark's shuffle decides, so the result
is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.llm.tables import keep
from cellpulse.llm.words import byte_hashes, mix, slices, split_words, text_buffers

HEAD = 1 << 20  # entries of a step whose numbers every task holds
SIDE = 1024  # numbers along the side of a tile
CORNER = 4 * SIDE  # tiles below this number may be dense
PAIRS_AT_ONCE = 1 << 21
SLICE = 1 << 22  # bytes of text handled at once

_STOPS = np.zeros(256, bool)  # . , ; : ! ? and line ends part a text into pieces
_STOPS[[*b".,;:!?", *range(10, 14)]] = True
_BETWEEN = _STOPS.copy()
_BETWEEN[[32, 9]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Row and lower-case word of every word of a batch, and whether the next one is in the same piece."""
    offsets, data = text_buffers(batch.column("text"))
    words = split_words(offsets, data, lower=True, between=_BETWEEN)
    ends = np.append(0, np.cumsum(words.end - words.start))
    letters = _LOWER[data[~_BETWEEN[data]]]  # without separators, words follow one another
    stops = np.append(0, np.cumsum(_STOPS[data]))
    joined = np.zeros(len(words.text), bool)
    joined[:-1] = (words.text[1:] == words.text[:-1]) & (stops[words.start[1:]] == stops[words.end[:-1]])
    array = pa.Array.from_buffers(pa.large_binary(), len(words.text), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return words.text, array, joined


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=SLICE):
        row, word, _ = _words(batch)
        word, lang = word.dictionary_encode(), batch.column("lang").dictionary_encode()
        at = lang.indices.to_numpy()[row] * len(word.dictionary) + word.indices.to_numpy()
        at, count = np.unique(at, return_counts=True)
        size = max(1, len(word.dictionary))
        yield pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(at // size)), word.dictionary.take(pa.array(at % size)).cast(pa.large_string()).cast(pa.string()),
             pa.array(count)], ["lang", "word", "count"])


class WordNumbers:
    """Numbers of the most frequent words of all languages; others get a hash, or -1 if all are known."""

    def __init__(self, ranked: pa.Table, head: int):
        self.head, self.complete = head, len(ranked) < head
        lang = ranked.column("lang").cast(pa.string()).combine_chunks().dictionary_encode()
        word = ranked.column("word").cast(pa.large_string()).cast(pa.large_binary()).combine_chunks().dictionary_encode()
        self.langs, self.words = lang.dictionary, word.dictionary
        key = lang.indices.to_numpy().astype(np.int64) * len(self.words) + word.indices.to_numpy()
        self.number = np.argsort(key)
        self.key = key[self.number]

    def of(self, lang: pa.Array, row: np.ndarray, word: pa.Array) -> np.ndarray:
        """The number of each ``word`` in the language ``lang[row]``."""
        lang = lang.dictionary_encode()
        known, place = (pc.fill_null(pc.index_in(x, among), -1).to_numpy(zero_copy_only=False).astype(np.int64)
                        for x, among in ((lang.dictionary, self.langs), (word, self.words)))
        known = known[lang.indices.to_numpy()][row]
        key = np.where((known < 0) | (place < 0), -1, known * len(self.words) + place)
        found = np.full(len(key), -1)
        if len(self.key):
            at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            found = np.where(self.key[at] == key, self.number[at], -1)
        if self.complete:
            return found
        names = text_buffers(lang.dictionary.cast(pa.string()))
        offsets = np.frombuffer(word.buffers()[1], np.int64)[word.offset : word.offset + len(word) + 1]
        data = np.frombuffer(word.buffers()[2] or b"", np.uint8)
        lang_hash = byte_hashes(names[1]).of(names[0][:-1], names[0][1:])[lang.indices.to_numpy()][row]
        return np.where(found < 0, _hashed(lang_hash, byte_hashes(data).of(offsets[:-1], offsets[1:]), self.head), found)


class PairNumbers:
    """Numbers of the most frequent pairs of a step; others get a hash, or -1 if all are known."""

    def __init__(self, ranked: pa.Table, head: int):
        self.head, self.complete = head, len(ranked) < head
        left, right = (ranked.column(c).to_numpy() for c in ("left", "right"))
        name = _hashed(left, right, 0)
        self.number = np.argsort(name, kind="stable")
        self.name, self.left, self.right = name[self.number], left[self.number], right[self.number]

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        name = _hashed(left, right, 0)
        found = np.full(len(left), -1)
        if len(self.name):
            at = np.minimum(np.searchsorted(self.name, name), len(self.name) - 1)
            found = np.where((self.left[at] == left) & (self.right[at] == right), self.number[at], -1)
        return found if self.complete else np.where(found < 0, self.head + name, found)


def _hashed(left: np.ndarray, right: np.ndarray, above: int) -> np.ndarray:
    """A 62-bit hash of each pair, moved above all numbers."""
    both = mix(mix(left.astype(np.uint64)) * np.uint64(3) + right.astype(np.uint64))
    return (both >> np.uint64(2)).astype(np.int64) + above


def _numbered(numbers: WordNumbers):
    """Texts as word numbers; one -1 stands for pieces' ends and words that can't be in a phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            row, word, joined = _words(batch)
            number = numbers.of(batch.column("lang"), row, word)
            out = np.full((len(number), 2), -1)
            out[:, 0] = number
            keep_gap = np.column_stack([number >= 0, ~joined | (number < 0)])
            out = out[keep_gap]
            again = np.zeros(len(out), bool)
            again[1:] = (out[1:] < 0) & (out[:-1] < 0)
            out = out[~again]
            small = not len(out) or out.max() < 1 << 31
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(out)]), pa.array([out.astype(np.int32 if small else np.int64).tobytes()])], ["size", "numbers"])

    return run


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair of numbers with its count."""
    found = []
    corner = (left < CORNER) & (right < CORNER)
    side = CORNER // SIDE
    tile = np.where(corner, left // SIDE * side + right // SIDE, side * side)
    full = np.flatnonzero(np.bincount(tile, minlength=side * side + 1)[:-1] > SIDE * SIDE // 16)
    for t in full.tolist():
        inside = tile == t
        cells = np.bincount(left[inside] % SIDE * SIDE + right[inside] % SIDE, minlength=SIDE * SIDE)
        at = np.flatnonzero(cells)
        found.append((t // side * SIDE + at // SIDE, t % side * SIDE + at % SIDE, cells[at]))
    rest = ~np.isin(tile, full)
    left, right = left[rest], right[rest]
    if len(left) and max(left.max(), right.max()) < 1 << 31:
        pair, count = np.unique(left << 32 | right, return_counts=True)
        found.append((pair >> 32, pair & 0xFFFFFFFF, count))
    elif len(left):
        order = np.lexsort((right, left))
        left, right = left[order], right[order]
        new = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])))
        found.append((left[new], right[new], np.diff(np.append(new, len(left)))))
    return tuple(np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), (), ())))


def _pair_counts(steps: list[PairNumbers]):
    """Counts of neighbouring entries, after joining neighbours once for each earlier step."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        columns = count_pairs(*np.concatenate(held, axis=1)) if held else [np.zeros(0, np.int64)] * 3
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["left", "right", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for n, numbers in zip(batch.column("size").to_pylist(), batch.column("numbers").to_pylist()):
                entry = np.frombuffer(numbers, np.int32 if len(numbers) == 4 * n else np.int64).astype(np.int64)
                for step in steps:
                    both = (entry[:-1] >= 0) & (entry[1:] >= 0)
                    joined = np.full(len(both), -1)
                    joined[both] = step.of(entry[:-1][both], entry[1:][both])
                    entry = joined
                both = (entry[:-1] >= 0) & (entry[1:] >= 0)
                held.append(np.stack([entry[:-1][both], entry[1:][both]]))
                size += held[-1].shape[1]
                if size >= PAIRS_AT_ONCE:
                    yield counted(held)
                    held, size = [], 0
        yield counted(held)

    return run


def _name_words(numbers: WordNumbers):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = batch.column("word").cast(pa.large_string()).cast(pa.large_binary())
            number = numbers.of(batch.column("lang"), np.arange(batch.num_rows), word)
            yield pa.RecordBatch.from_arrays([pa.array(number), *batch.columns], ["id", *batch.schema.names])

    return run


def _name_pairs(numbers: PairNumbers):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = numbers.of(batch.column("left").to_numpy(), batch.column("right").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(number), *batch.columns], ["id", *batch.schema.names])

    return run


def _longer(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Pairs of overlapping phrases as phrases one word longer.

    ``heads`` and ``tails`` hold how often the phrase's first words and its last
    words occur: entry k belongs to a cut after word k + 1.
    """
    first = shorter.select(F.col("id").alias("left"), "lang", "phrase", "heads", F.col("a").alias("_head"))
    last = shorter.select(F.col("id").alias("right"), "last", "tails", F.col("a").alias("_tail"))
    return pairs.join(first, "left").join(last, "right").select(
        "id", "left", "right", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last",
        F.concat("heads", F.array("_head")).alias("heads"), F.concat(F.array("_tail"), "tails").alias("tails"), "a",
    )


def phrase_counts(documents: DataFrame, most_words: int = 5, least_count: int = 100,
                  head: int = HEAD) -> tuple[DataFrame, list[DataFrame]]:
    """``(lang, n)``, the words of each language, and per phrase length from 1 all frequent phrases."""
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = keep(texts.mapInArrow(_word_counts, "lang string, word string, count long").groupBy("lang", "word")
                 .agg(F.sum("count").alias("a")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = words.where(F.col("a") >= least_count)
    top = frequent.orderBy(F.desc("a"), "lang", "word").limit(head).select("lang", "word").toArrow()
    numbers = WordNumbers(top, head)
    sequences = keep(texts.mapInArrow(_numbered(numbers), "size long, numbers binary"), "word-numbers")
    none = F.array().cast("array<long>")
    lengths = [keep(
        frequent.mapInArrow(_name_words(numbers), "id long, lang string, word string, a long")
        .select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), none.alias("heads"), none.alias("tails"), "a"),
        "words")]
    steps: list[PairNumbers] = []
    for _ in range(1, most_words):
        pairs = keep(
            sequences.mapInArrow(_pair_counts(steps), "left long, right long, count long")
            .groupBy("left", "right").agg(F.sum("count").alias("a")).where(F.col("a") >= least_count), "pairs")
        step = PairNumbers(pairs.orderBy(F.desc("a"), "left", "right").limit(head).select("left", "right").toArrow(), head)
        named = pairs.mapInArrow(_name_pairs(step), "id long, left long, right long, a long")
        lengths.append(keep(_longer(named, lengths[-1]), "phrases"))
        steps.append(step)
    return totals, lengths


def collocations(documents: DataFrame, most_words: int = 5, least_count: int = 100, top: int = 2000,
                 absorbed: int = 100, head: int = HEAD) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are parted by spaces and tabs, ASCII letters in lower case; phrases don't
    cross punctuation or line ends.  A phrase of 2 to ``most_words`` words occurs ``a``
    times, at least ``least_count``.  Cut in two parts that occur ``l`` and ``r``
    times, it scores 1000 * a * n / (l * r), rounded down, n being all words of the
    language; the lowest-scoring cut counts, the first of equals.  A phrase is left
    out if a longer one around it has at least ``absorbed`` percent of its count.

    Whole texts count, however long, and repeated rows each time.  A NULL language is
    "und"; NULL and empty texts have no words; equal scores rank by count, then by the
    phrase's bytes.  Other columns are ignored.  An empty table gives no rows.
    """
    totals, lengths = phrase_counts(documents, most_words, least_count, head)
    found = []
    for i, phrases in enumerate(lengths[1:], 1):
        kept = phrases.select("id", "lang", "phrase", "heads", "tails", "a")
        if i + 1 < len(lengths):
            around = lengths[i + 1]
            around = around.select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("_around"))
            kept = kept.join(around.groupBy("id").agg(F.max("_around").alias("_around")), "id", "left").where(
                F.col("_around").isNull() | (F.col("_around") * 100 < F.col("a") * absorbed))
        found.append(kept.select("lang", "phrase", "heads", "tails", "a"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    wide = "decimal(38,0)"  # products pass 64 bits
    score = F.call_function("div", (F.col("a").cast("decimal(18,0)") * F.col("n").cast("decimal(16,0)") * 1000).cast(wide),
                            (F.col("l").cast("decimal(18,0)") * F.col("r").cast("decimal(18,0)")).cast(wide))
    cut = every.join(totals, "lang").select(
        "lang", "phrase", "a", "n", F.posexplode(F.arrays_zip(F.col("heads").alias("l"), F.col("tails").alias("r"))).alias("k", "cut")
    ).select("lang", "phrase", "a", "n", "k", "cut.l", "cut.r")
    best = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # First within 64 parts of a language, so that no task ranks all of a large one.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
