"""Fill-in-the-middle samples: texts cut in three at unit ends and put in a new order.

A model learns to fill gaps from texts whose middle comes last.  Each text is cut
after two drawn numbers of units (lines or characters).  To find these places,
the UTF-8 bytes of many texts are viewed as 64-bit words: arithmetic on whole
words marks each byte that ends a unit, marks are counted per word, and the n-th
mark is found by searching the running counts and then within one word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.words import slices, text_buffers

SENTINELS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_LOW = ~_HIGH
_ONE = np.uint64(1)


def line_ends(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a line feed."""
    x = words ^ (_ONES * np.uint64(10))
    return ~(((x & _LOW) + _LOW) | x) & _HIGH


def character_ends(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte before one that starts a character."""
    starts = ~(words & ~(words << _ONE)) & _HIGH
    return starts >> np.uint64(8) | np.append(starts[1:], _HIGH) << np.uint64(56)


UNITS = {"line": line_ends, "character": character_ends}


class Marks:
    """Counts and places of marked bytes; ``data`` is padded with zero bytes to whole words."""

    def __init__(self, data: np.ndarray, ends):
        padded = np.zeros((len(data) // 8 + 1) * 8, np.uint8)
        padded[: len(data)] = data
        self.words = ends(padded.view("<u8"))
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def count(self, end: np.ndarray) -> np.ndarray:
        """How many of the first ``end`` bytes are marked."""
        below = (_ONE << (end % 8 * 8).astype(np.uint64)) - _ONE
        return self.before[end // 8] + np.bitwise_count(self.words[end // 8] & below)

    def place(self, nth: np.ndarray) -> np.ndarray:
        """Byte position of the ``nth`` mark, counted from 0."""
        at = np.searchsorted(self.before, nth, "right") - 1
        word, left = self.words[at], nth - self.before[at]
        for _ in range(7):  # clear the marks that come first
            word = np.where(left > 0, word & (word - _ONE), word)
            left = left - 1
        return at * 8 + np.bitwise_count((word & (~word + _ONE)) - _ONE).astype(np.int64) // 8


def cuts(offsets: np.ndarray, data: np.ndarray, unit: str, draws: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Units per text, and the byte positions after ``draw % (units + 1)`` of them, in order."""
    marks, start, end = Marks(data, UNITS[unit]), offsets[:-1], offsets[1:]
    before = marks.count(start)
    ended = marks.count(end) - before
    open_end = (end > start) & (marks.count(np.maximum(end - 1, start)) - before == ended)
    units = ended + open_end
    taken = np.sort([draw % (units + 1) for draw in draws], axis=0)
    places = []
    for k in taken:
        at = end.copy()
        inner = (k > 0) & (k < units)
        at[inner] = marks.place((before + k - 1)[inner]) + 1
        places.append(np.where(k == 0, start, at))
    return units, *places


def _reorder(unit: str, sentinels: tuple[str, str, str]):
    before, after, middle = (s.encode() for s in sentinels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            offsets, data = text_buffers(batch.column("text"))
            units, first, second = cuts(offsets, data, unit, [batch.column(c).to_numpy() for c in ("draw1", "draw2")])
            characters = Marks(data, character_ends)
            prefix = characters.count(first) - characters.count(offsets[:-1])
            between = characters.count(second) - characters.count(first)
            raw, forms, texts = data.tobytes(), batch.column("form").to_pylist(), []
            for form, start, a, b, end in zip(forms, *(x.tolist() for x in (offsets[:-1], first, second, offsets[1:]))):
                if form == "psm":
                    texts.append(b"".join((before, raw[start:a], after, raw[b:end], middle, raw[a:b])))
                elif form == "spm":
                    texts.append(b"".join((after, raw[b:end], before, raw[start:a], middle, raw[a:b])))
                else:
                    texts.append(raw[start:end])
            plain = np.array([form == "plain" for form in forms], bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(units), batch.column("form"), pa.array(prefix, mask=plain),
                 pa.array(between, mask=plain), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "units", "form", "prefix_chars", "middle_chars", "output"],
            )

    return run


def fill_in_middle(documents: DataFrame, unit: str = "line", rate: int = 100, spm: int = 50, seed: int = 7,
                   sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """``(doc_id, units, form, prefix_chars, middle_chars, output)`` of each document.

    ``rate`` percent of the texts are reordered: ``spm`` percent of these put the
    suffix first (form "spm"), the others the prefix (form "psm").  All draws
    depend on ``seed`` and ``doc_id`` alone, so a rerun gives the same samples.
    A text stays as it is (form "plain", NULL lengths) if it is empty or NULL or
    holds a sentinel.  Whole texts are handled, however long; repeated rows give
    equal rows; a NULL doc_id draws as an empty one; other columns are ignored.
    An empty table gives no rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    held = F.col("text") == ""
    for sentinel in sentinels:
        held = held | F.contains("text", F.lit(sentinel))
    form = F.when(held | (draws[2] % 100 >= rate), "plain").when(draws[3] % 100 < spm, "spm").otherwise("psm")
    drawn = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
        .select("doc_id", "text", draws[0].alias("draw1"), draws[1].alias("draw2"), form.alias("form"))
    )
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, units long, form string, " \
             "prefix_chars long, middle_chars long, output string"
    return drawn.mapInArrow(_reorder(unit, sentinels), schema)


def restore(output: Column, form: Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The text that a sample was made from."""
    parts = F.split(output, "|".join(map(re.escape, sentinels)), -1)
    prefix, suffix = (F.when(form == "psm", parts[i]).otherwise(parts[3 - i]) for i in (1, 2))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))
