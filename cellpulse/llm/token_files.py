"""Token ids in compressed planes, in document order, with a chunk index.

A token table has one row per chunk: whole documents of about ``CHUNK_IDS`` ids.
Each block of ``BLOCK_IDS`` ids is transposed, so that all lowest bytes stand
together, then all second bytes, and so on; equal planes of a chunk's blocks
are compressed together with zstandard.  High planes are nearly constant and
all but vanish.  The rows' ``part``, ``chunk``, ``doc_ids`` and ``lengths`` are the
index: any document is found and decoded without reading other chunks.
"""

from __future__ import annotations

import os
import re
import zlib
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.words import slices

CHUNK_IDS = 1 << 18
BLOCK_IDS = 1 << 12
PART_BYTES = 32 << 20  # text bytes sorted and encoded by one task, about
SCHEMA = "part int, chunk int, n_ids long, planes array<binary>, doc_ids array<long>, lengths array<long>"

# A piece starts where white space follows other text; byte-level tokenizers
# never join characters across such a place, so pieces encode alike anywhere.
_PIECE = re.compile(r"[ \n]+[^ \n]*|[^ \n]+")
_OTHER_SPACE = re.compile(r"[^\S \n]")
# Texts of Latin letters, ASCII and common punctuation, and how byte-level tokenizers cut them into words.
_LETTER = "A-Za-zÀ-ÖØ-öø-ſ"
_LATIN = re.compile(rf"[\x00-\x7F{_LETTER}\u2010-\u2027]*")
_WORD = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTER}]+| ?[0-9]+| ?[^\s0-9{_LETTER}]+|\s")
_BYTE_LEVEL = "ByteLevel(add_prefix_space=False, trim_offsets=True, use_regex=True)"
# Byte-level vocabularies write each byte as one printable character: itself, or the next free one from U+0100.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = "".join(chr(b if b in _PRINTED else 256 + sum(x not in _PRINTED for x in range(b))) for b in range(256))
_KNOWN_PIECES = 600_000  # about 150 MB; further pieces are encoded each time


class Encoder:
    """Whole texts to token ids, remembering the ids of repeated pieces."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        splitter = self.tokenizer.pre_tokenizer
        self.by_piece = self.tokenizer.normalizer is None and repr(splitter) == _BYTE_LEVEL
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = Tokenizer(self.tokenizer.model)  # takes words that are cut and written by byte already
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token[:1] in (_BYTES[32], _BYTES[10])]] = True
        self.known: dict[str, bytes] = {}  # a piece without its first space, if it has one
        self.odd: dict[str, bytes] = {}  # pieces taken as they are
        if self.by_piece:
            self.known |= zip(("", "\n"), self._encode([" ", "\n"]))

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32).tobytes() for e in found]

    def _encode_spaced(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces that each hold one space or line feed, at their start, and more after it.

        They are encoded as one text; a token that opens with white space begins a piece.
        """
        text = "".join(pieces)
        if _LATIN.fullmatch(text) and not any(token in text for token in self.added):
            # No piece holds a tab, so tabs can part the words while their bytes are written as letters.
            written, _ = charmap_decode("\t".join(_WORD.findall(text)).encode(), "strict", _BYTES)
            found = self.words.encode_batch_fast([written.split(_BYTES[9])], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found[0].ids, np.uint32).tobytes()
        else:
            [ids] = self._encode([text])
        first = np.flatnonzero(self.opens[np.frombuffer(ids, np.uint32)])
        if len(first) != len(pieces) or first[0]:
            return self._encode(pieces)
        at = [*(4 * first).tolist(), len(ids)]
        return [ids[a:b] for a, b in zip(at, at[1:])]

    def ids(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        if not self.by_piece or _OTHER_SPACE.search(text):
            return self._encode([text])[0]
        spaced = text.replace("\n", " \n")
        if "  " in spaced or "\n\n" in text:
            return self._join(self.odd, _PIECE.findall(text), self._encode)
        first, *rest = spaced.split(" ")
        rest = self._join(self.known, rest, lambda new: self._encode_spaced([p if p[:1] == "\n" else " " + p for p in new]))
        return (self._join(self.odd, [first], self._encode) if first else b"") + rest

    def _join(self, known: dict[str, bytes], pieces: list[str], encode: Callable[[list[str]], list[bytes]]) -> bytes:
        """The ids of all pieces; ``encode`` finds those of new ones."""
        new = list(set(pieces).difference(known))
        if not new:
            return b"".join(map(known.__getitem__, pieces))
        full = len(known) >= _KNOWN_PIECES
        known.update(zip(new, encode(new)))
        ids = b"".join(map(known.__getitem__, pieces))
        if full:
            for piece in new:
                del known[piece]
        return ids


@cache
def encoder(path: str) -> Encoder:
    """One encoder per worker process, so that tasks share what it knows."""
    return Encoder(path)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of ids, lowest bytes first."""
    padded = np.zeros(-(-len(ids) // BLOCK_IDS) * BLOCK_IDS, "<u4")
    padded[: len(ids)] = ids
    planes = padded.view(np.uint8).reshape(-1, BLOCK_IDS, 4).transpose(2, 0, 1)
    press = zstandard.ZstdCompressor(level=3)
    return [press.compress(np.ascontiguousarray(p).tobytes()) for p in planes]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    open_ = zstandard.ZstdDecompressor()
    raw = [np.frombuffer(open_.decompress(p), np.uint8).reshape(-1, BLOCK_IDS) for p in planes]
    return np.ascontiguousarray(np.stack(raw).transpose(1, 2, 0)).reshape(-1).view("<u4")[:n]


def _chunks(path: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def row(chunk: int, docs: list[int], parts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), "<u4")
        return pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([chunk], pa.int32()), pa.array([len(ids)], pa.int64()),
             pa.array([to_planes(ids)], pa.list_(pa.binary())), pa.array([docs], pa.list_(pa.int64())),
             pa.array([[len(p) // 4 for p in parts]], pa.list_(pa.int64()))],
            ["part", "chunk", "n_ids", "planes", "doc_ids", "lengths"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, chunk, held, docs, parts = encoder(path), 0, 0, [], []
        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                docs.append(doc_id)
                parts.append(encode.ids(text or "") + end)
                held += len(parts[-1]) // 4
                if held >= CHUNK_IDS:
                    yield row(chunk, docs, parts)
                    chunk, held, docs, parts = chunk + 1, 0, [], []
        if docs:
            yield row(chunk, docs, parts)

    return run


def write_tokens(documents: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode every whole text and write the token table to ``path``, in doc_id order.

    ``tokenizer`` is the path of a tokenizers JSON file that every executor can
    read.  Each document ends with ``end_id``; a NULL or empty text is that id
    alone.  Rows with equal doc_id are all written, next to each other.  An
    empty table writes no chunks.  Other columns are ignored.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // PART_BYTES + 1)
    ordered = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_chunks(tokenizer, end_id), SCHEMA).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The token table at ``path`` with ``start``: the ids in all chunks before."""
    table = spark.read.schema(SCHEMA).parquet(path)
    chunks = table.select("part", "chunk", "n_ids")
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.expr("coalesce(sum(n) over (order by part rows between unbounded preceding and 1 preceding), 0)")
    within = F.expr("coalesce(sum(n_ids) over (partition by part order by chunk "
                    "rows between unbounded preceding and 1 preceding), 0)")
    starts = chunks.withColumn("_within", within).join(parts.select("part", before.alias("_before")), "part")
    starts = starts.select("part", "chunk", (F.col("_before") + F.col("_within")).cast("long").alias("start"))
    return table.join(starts, ["part", "chunk"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = from_planes(row["planes"], row["n_ids"])
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                 pa.array(row["lengths"], pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token table: ``(doc_id, start, n_tokens, ids_crc32)`` per document."""
    return read_tokens(spark, path).mapInArrow(_digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
