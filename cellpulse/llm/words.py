"""Vectorised words and rolling hashes over Arrow batches of texts.

Texts are handled as the UTF-8 bytes of one Arrow buffer, never as Python
strings.  A word is a maximal run of bytes other than space and the control
characters tab to carriage return; words never cross texts.  Hashes are
polynomial prefix sums modulo 2**64, so the hash of any byte range or word
range costs one subtraction and one product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # text handled at once; one longer text is taken alone

_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
NOT_LETTERS = np.ones(256, bool)  # ASCII letters and all non-ASCII characters are letters
NOT_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, SLICE_BYTES + 1024), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors)
    return known[:n]


class RangeHash:
    """Hashes of ranges of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(len(values)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of ``values[start:end]`` for each pair of positions."""
        shift = powers(len(self.sums), _INVERSE)[start]
        return mix((self.sums[end] - self.sums[start]) * shift)


def byte_hashes(data: np.ndarray) -> RangeHash:
    return RangeHash(_BYTE_VALUE[data])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than texts) and bytes of a string column; NULL is empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    if len(column) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, at, raw = column.buffers()
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of at most ``size`` text bytes (one row at least)."""
    for batch in batches:
        offsets, _ = text_buffers(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    start: np.ndarray  # byte positions in the batch's data
    end: np.ndarray
    text: np.ndarray  # which text of the batch a word belongs to
    hash: np.ndarray
    first: np.ndarray  # index of each text's first word; one more entry than texts

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``k`` words within one text."""
        at = np.arange(max(0, len(self.hash) - k + 1))
        at = at[self.text[at] == self.text[at + k - 1]]
        return at, RangeHash(self.hash).of(at, at + k)


def split_words(offsets: np.ndarray, data: np.ndarray, lower: bool = False, between: np.ndarray = _SPACE) -> Words:
    """Find and hash all words; ``lower`` maps A-Z to a-z first.

    ``between`` marks the bytes that separate words.
    """
    data = _LOWER[data] if lower else data
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    first = np.searchsorted(start, offsets)
    return Words(start, end, text, byte_hashes(data).of(start, end), first)
