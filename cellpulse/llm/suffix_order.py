"""Suffix order of a shard's strings by induced sorting with queues on disk.

Suffixes that begin at a local minimum are sorted first, by their leading
symbols.  All others follow by induction: going through the suffixes in order,
each one puts its left neighbour in the queue of that neighbour's first symbol,
and every queue is in order by construction.  Queues beyond ``QUEUE_BYTES`` go on
in anonymous temporary files, which vanish with their task.
"""

from __future__ import annotations

import tempfile

import numpy as np

SYMBOLS = 257  # bytes plus one; 0 separates strings
WORD = 7  # symbols of 9 bits in one sort word
WORDS = 8  # suffixes are told apart by WORD * WORDS symbols
QUEUE_BYTES = 4 << 20


class Queue:
    """Positions in the order they were put in; a long queue continues on disk."""

    def __init__(self):
        self.held: list[np.ndarray] = []
        self.bytes = 0
        self.file = None

    def put(self, at: np.ndarray) -> None:
        self.held.append(at)
        self.bytes += at.nbytes
        if self.bytes > QUEUE_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            for part in self.held:
                part.tofile(self.file)
            self.held, self.bytes = [], 0

    def take(self) -> np.ndarray:
        """Everything put in so far; the queue is then empty."""
        parts = self.held
        if self.file:
            self.file.seek(0)
            parts = [np.fromfile(self.file, np.int32), *parts]
            self.file.close()
        self.held, self.bytes, self.file = [], 0, None
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def sort_words(text: np.ndarray) -> np.ndarray:
    """For each position, its next ``WORD`` symbols as one number."""
    padded = np.append(text, np.zeros(WORD, text.dtype))
    word = np.zeros(len(text), np.uint64)
    for i in range(WORD):
        word <<= np.uint64(9)
        word |= padded[i : i + len(text)]
    return np.append(word, np.zeros(WORD * WORDS, np.uint64))


def sort_sampled(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sort suffixes by their leading symbols; each round only looks at ties."""
    at = at.copy()
    group = np.zeros(len(at), np.int64)
    tied = np.arange(len(at))
    for i in range(WORDS if len(at) else 0):
        key = words[at[tied] + WORD * i]
        order = np.lexsort((key, group[tied])) if i else np.argsort(key, kind="stable")
        at[tied], key = at[tied][order], key[order]
        new = np.append(True, (key[1:] != key[:-1]) | (group[tied][1:] != group[tied][:-1]))
        group[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        tied = tied[~new | ~np.append(new[1:], True)]
        if not len(tied):
            break
    return at


def _put_by_symbol(queues: list[Queue], at: np.ndarray, symbol: np.ndarray) -> None:
    order = np.argsort(symbol, kind="stable")
    at, symbol = at[order], symbol[order]
    edge = np.flatnonzero(np.append(True, symbol[1:] != symbol[:-1])) if len(at) else []
    for a, b in zip(edge, np.append(edge[1:], len(at))):
        queues[symbol[a]].put(at[a:b])


def suffix_order(text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """All positions of ``text`` in the order of their suffixes.

    Suffixes that agree in ``WORD * WORDS`` symbols may stand in any order.
    """
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int32)
    change = np.sign(np.diff(text.astype(np.int16))).astype(np.int8)
    change = np.append(change, np.int8(-1))
    following = np.where(change != 0, np.arange(n, dtype=np.int32), np.int32(n - 1))
    rises = change[np.minimum.accumulate(following[::-1])[::-1]] > 0
    sampled = np.flatnonzero(rises[1:] & ~rises[:-1]).astype(np.int32) + np.int32(1)
    sampled = sort_sampled(words, sampled)
    bound = np.searchsorted(text[sampled], np.arange(SYMBOLS + 1))

    def neighbours(at: np.ndarray, rising: bool) -> tuple[np.ndarray, np.ndarray]:
        left = at[at > 0] - np.int32(1)
        left = left[rises[left] == rising]
        return left, text[left]

    def induce(queues: list[Queue], symbol: int, rising: bool) -> list[np.ndarray]:
        """Empty one symbol's queue; neighbours with the same symbol come right after."""
        done, at = [], queues[symbol].take()
        while len(at):
            done.append(at)
            left, first = neighbours(at, rising)
            same = first == symbol
            _put_by_symbol(queues, left[~same], first[~same])
            at = left[same]
        return done

    queues = [Queue() for _ in range(SYMBOLS)]
    queues[text[-1]].put(np.array([n - 1], np.int32))
    falling = []
    for symbol in range(SYMBOLS):
        falling.append(np.concatenate([np.zeros(0, np.int32), *induce(queues, symbol, rising=False)]))
        _put_by_symbol(queues, *neighbours(sampled[bound[symbol] : bound[symbol + 1]], rising=False))
    backwards = []
    for symbol in reversed(range(SYMBOLS)):
        backwards += induce(queues, symbol, rising=True)
        last = falling[symbol][::-1]
        backwards.append(last)
        _put_by_symbol(queues, *neighbours(last, rising=True))
    return np.concatenate(backwards)[::-1]


def equal_groups(text: np.ndarray, words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Where, in sorted ``at``, a new group of suffixes with ``length`` equal symbols begins."""
    new = np.ones(len(at), bool)
    same = np.arange(1, len(at))
    for first in [*range(0, length - WORD, WORD), length - WORD]:
        same = same[words[at[same] + first] == words[at[same - 1] + first]]
    new[same] = False
    return np.flatnonzero(new)
