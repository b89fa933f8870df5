"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

A bounded sample of labelled texts becomes an inverted index of all their words.
Rare terms are added up from their postings.  Terms that stand in many examples are
multiplied as matrices, for many texts at once and block by block: the index knows
their greatest weights in every block, which bound a text's cosine with any example
there, and blocks that cannot beat the neighbours found so far are skipped.  This is
in single precision; whatever may be among the nearest is then computed anew, so the
nearest examples and their cosines are exact.
A term's weight is its TF-IDF times its chi-squared between the labels: texts of
equal subject would else be nearest, whatever their tone.  Neighbours vote with
their cosine as weight, and the votes are calibrated to probabilities on labelled
texts kept out of the index.
"""

from __future__ import annotations

import hashlib
import pickle
import zlib
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.tables import keep
from cellpulse.llm.words import NOT_LETTERS, mix, slices, split_words, text_buffers

FIT_ROWS = 8192  # labelled texts used at most, drawn by a hash of doc_id
NEIGHBOURS = 25
BLOCK = 256  # examples per index block
FREQUENT_TERMS = 1024  # at most so many terms are multiplied as matrices, the others by their postings
TEXTS_AT_ONCE = 128
# Rough cosines are sums of at most FREQUENT_TERMS positive single-precision products, so they err by less than this share.
NEARLY = 1 - 1e-3


def _term_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of each distinct lower-case word per text."""
    words = split_words(*text_buffers(batch.column("text")), lower=True, between=NOT_LETTERS)
    return _counted(words.text, words.hash)


def _counted(row: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
    at = np.flatnonzero(new)
    return row[at], term[at], np.diff(np.append(at, len(row)))


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text: its distinct terms in order, and how often each stands there."""
    for batch in slices(batches):
        row, term, count = _term_counts(batch)
        first = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
        terms = pa.ListArray.from_arrays(first, pa.array(term.view(np.int64)))
        counts = pa.ListArray.from_arrays(first, pa.array(count.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), terms, counts], ["doc_id", "terms", "counts"])


def _texts_with(terms: np.ndarray):
    """Per task, in how many texts each of the terms stands; term -1 counts all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(len(terms), np.int64), 0
        for batch in slices(batches):
            row, at = _known(batch, terms)
            found += np.bincount(_counted(row, at)[1], minlength=len(terms))
            texts += batch.num_rows
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, seen)), pa.array(np.append(texts, found[seen]))], ["term", "texts"])

    return run


def _known(batch: pa.RecordBatch, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and term number of every word that is one of the sorted ``terms``."""
    words = split_words(*text_buffers(batch.column("text")), lower=True, between=NOT_LETTERS)
    if not len(terms):
        return words.text[:0], words.text[:0]
    at = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
    hit = terms[at] == words.hash
    return words.text[hit], at[hit]


def _ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges, and how long each range is."""
    length = end - start
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum()), length


def _kth(values: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th greatest value of each row; 0 if there are fewer."""
    return np.partition(values, -k, axis=1)[:, -k] if values.shape[1] >= k else np.zeros(len(values))


class BlockMaxIndex:
    """Examples as unit vectors; equal vectors are one entry that keeps their votes.

    Postings are sorted by term and entry; ``BLOCK`` entries in a row form a block.
    ``counts``, if given, says how often each vector's terms stand in its text.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, ids: np.ndarray, terms: int,
                 counts: list[np.ndarray] | None = None):
        entries: dict[bytes, int] = {}
        self.total, self.toxic, self.example = [], [], []
        kept = []
        # Examples with the same strongest term share blocks, so that blocks differ in their bounds.
        for (term, weight), label, doc_id, count in sorted(
                zip(vectors, labels, ids, counts or [t[:0] for t, _ in vectors]), key=lambda x: (x[0][0][x[0][1].argmax()], x[2])):
            at = entries.setdefault(hashlib.sha256(term.tobytes() + weight.tobytes()).digest(), len(kept))
            if at == len(kept):
                kept.append((term, weight, count))
                self.total.append(0), self.toxic.append(0), self.example.append(doc_id)
            self.total[at] += 1
            self.toxic[at] += label
        self.total, self.toxic, self.example = map(np.array, (self.total, self.toxic, self.example))
        self.blocks = max(1, -(-len(kept) // BLOCK))
        entry = np.repeat(np.arange(len(kept), dtype=np.int32), [len(t) for t, _, _ in kept])
        term, weight, count = map(np.concatenate, zip(*kept)) if kept else (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        order = np.argsort(term, kind="stable")
        term, self.entry, self.weight = term[order], entry[order], weight[order]
        self.count = count[order] if len(count) == len(order) else None
        self.term_start = np.searchsorted(term, np.arange(terms + 1))

    def packed(self) -> dict:
        """The index in few bytes: without what is derived from it, and without weights, which follow from the counts."""
        kept = {name: value for name, value in self.__dict__.items() if name not in ("_frequent", "_examples", "weight", "term_start")}
        return kept | {"entry": _narrow(self.entry), "count": _narrow(self.count), "postings": _narrow(np.diff(self.term_start))}

    @classmethod
    def unpacked(cls, kept: dict, value: np.ndarray) -> BlockMaxIndex:
        """The packed index again, equal to the last bit; ``value`` weighs the terms."""
        index = cls.__new__(cls)
        postings = kept.pop("postings")
        index.__dict__ = kept | {"entry": kept["entry"].astype(np.int32), "term_start": np.append(0, np.cumsum(postings, dtype=np.int64))}
        index.weight = _unit_weights(index.entry, np.repeat(np.arange(len(postings)), postings), index.count, value, len(index.total))
        return index

    @cached_property
    def _frequent(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of each frequent term (-1 for the others), its weights by block, row and place, and the greatest of each block."""
        texts = np.diff(self.term_start)
        often = np.argsort(-texts, kind="stable")[:FREQUENT_TERMS]
        often = np.sort(often[texts[often] * 24 > len(self.total)])
        row = np.full(len(texts), -1)
        row[often] = np.arange(len(often))
        weights = np.zeros((self.blocks, len(often), BLOCK), np.float32)
        at, length = _ranges(self.term_start[often], self.term_start[often + 1])
        block, place = np.divmod(self.entry[at], BLOCK)
        weights[block, np.repeat(np.arange(len(often)), length), place] = self.weight[at]
        return row, weights, weights.max(axis=2).T

    @cached_property
    def _examples(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Each entry's vector: its terms in order, and their weights."""
        order = np.argsort(self.entry, kind="stable")
        term = np.repeat(np.arange(len(self.term_start) - 1), np.diff(self.term_start))[order].astype(np.int32)
        first = np.searchsorted(self.entry[order], np.arange(1, max(len(self.total), 1)))
        return np.split(term, first), np.split(self.weight[order], first)

    def _cosines(self, entry: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact cosines of some entries with a text, whose weights ``query`` holds by term."""
        if not len(entry):
            return np.zeros(0)
        terms, weights = ([of[e] for e in entry.tolist()] for of in self._examples)
        part = query.take(np.concatenate(terms)) * np.concatenate(weights)
        return np.bincount(np.repeat(np.arange(len(entry)), [len(t) for t in terms]), part)

    def _rare_cosines(self, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        at, length = _ranges(self.term_start[term], self.term_start[term + 1])
        return np.bincount(self.entry[at], np.repeat(weight, length) * self.weight[at], minlength=self.blocks * BLOCK)

    def _rough_cosines(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> np.ndarray:
        """By text and entry; too small only where an entry cannot be among the ``k`` nearest."""
        row, weights, greatest = self._frequent
        often = np.zeros((len(vectors), len(greatest)), np.float32)
        rough = np.empty((len(vectors), self.blocks * BLOCK), np.float32)
        for i, (term, weight) in enumerate(vectors):
            at = row[term]
            known = at >= 0
            often[i, at[known]] = weight[known]
            rough[i] = self._rare_cosines(term[~known], weight[~known])
        by_block = rough.reshape(len(vectors), self.blocks, BLOCK)
        bound = by_block.max(axis=2) + often @ greatest

        def multiply(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(axis=0)):
                texts = np.flatnonzero(wanted[:, block])
                by_block[texts, block] += often[texts] @ weights[block]

        early = np.arange(self.blocks) == bound.argmax(axis=1)[:, None]
        multiply(early)
        multiply(~early & (bound >= _kth(rough, k)[:, None] * NEARLY))
        return rough

    def nearest_of_each(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the ``k`` entries of greatest cosine above 0 and their cosines, nearest first."""
        query = np.zeros(len(self.term_start) - 1)
        for start in range(0, len(vectors), TEXTS_AT_ONCE):
            some = vectors[start:start + TEXTS_AT_ONCE]
            rough = self._rough_cosines(some, k)
            near = (rough > 0) & (rough >= _kth(rough, k)[:, None] * NEARLY)
            for (term, weight), maybe in zip(some, near):
                entry = np.flatnonzero(maybe)
                query[term] = weight
                cosine = self._cosines(entry, query)
                query[term] = 0
                best = np.lexsort((entry, -cosine))[:k]
                yield entry[best], cosine[best]

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` entries of greatest cosine above 0 and their cosines, nearest first."""
        return next(self.nearest_of_each([(term, weight)], k))

    def votes(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, np.ndarray]]:
        """For each text the share of the toxic label among its neighbours, weighted by cosine, and the nearest."""
        return (self._vote(*found) for found in self.nearest_of_each(vectors, NEIGHBOURS))

    def _vote(self, entry: np.ndarray, cosine: np.ndarray) -> tuple[float, np.ndarray]:
        before = np.cumsum(self.total[entry]) - self.total[entry]
        near = before < NEIGHBOURS
        entry, cosine = entry[near], cosine[near]
        # An entry of many equal examples counts as NEIGHBOURS of them at most.
        part = cosine * np.minimum(self.total[entry], NEIGHBOURS)
        return float((part * self.toxic[entry] / self.total[entry]).sum() / max(part.sum(), 1e-300)), self.example[entry[:3]]


def _narrow(numbers: np.ndarray) -> np.ndarray:
    """Numbers from 0 in the smallest type that holds them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def _unit_weights(row: np.ndarray, term: np.ndarray, count: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
    """Weights of the terms of all rows, each row of length 1; a row's terms come in order."""
    weight = (1 + np.log(count, dtype=np.float64)) * value[term]
    norm = np.sqrt(np.bincount(row, weight**2, minlength=rows))
    return np.round(weight / norm[row], 12)


def _vectors(row: np.ndarray, term: np.ndarray, count: np.ndarray, value: np.ndarray, rows: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Unit vectors (term numbers, weights) of all rows; ``value`` weighs the terms."""
    weight = _unit_weights(row, term, count, value, rows)
    first = np.searchsorted(row, np.arange(rows + 1))
    return [(term[a:b], weight[a:b]) for a, b in zip(first[:-1], first[1:])]


def _telling(term: np.ndarray, label: np.ndarray, terms: int, toxic: int, n: int) -> np.ndarray:
    """Chi-squared of (term in text, label) over ``n`` texts, for each term; 0 where it tells nothing."""
    texts = np.bincount(term, minlength=terms).astype(float)
    hits = np.bincount(term, label, minlength=terms)
    spread = texts * toxic * (n - texts) * (n - toxic)
    return np.divide(n * (hits * n - texts * toxic) ** 2, spread, out=np.zeros(terms), where=spread > 0)


class ToxicityModel:
    """Index, term weights and calibration; small enough to travel with every task."""

    def __init__(self, terms: np.ndarray, value: np.ndarray, index: BlockMaxIndex):
        self.terms, self.value, self.index = terms, value, index
        self.slope, self.shift, self.without_terms = 4.0, -2.0, 0.0

    def calibrate(self, vectors, labels: np.ndarray) -> None:
        """Logistic curve from votes to probabilities; texts without terms get their own rate."""
        some = np.array([len(t) > 0 for t, _ in vectors], bool)
        self.without_terms = float((labels[~some].sum() + 0.1) / ((~some).sum() + 1))
        vote = np.array([vote for vote, _ in self.index.votes([v for v, s in zip(vectors, some) if s])])
        y = labels[some].astype(float)
        if len(vote) < 20 or y.min() == y.max():
            return
        x = np.column_stack([vote, np.ones(len(vote))])
        beta = np.array([self.slope, self.shift])
        for _ in range(50):  # Newton steps with a weak pull to the starting curve
            p = 1 / (1 + np.exp(-x @ beta))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
            beta = beta - np.linalg.solve(hessian, x.T @ (p - y) + 0.1 * (beta - [4.0, -2.0]))
        self.slope, self.shift = float(max(beta[0], 0.0)), float(beta[1])

    def packed(self) -> bytes:
        return zlib.compress(pickle.dumps(self.__dict__ | {"index": self.index.packed()}), 1)

    @classmethod
    def unpacked(cls, data: bytes) -> ToxicityModel:
        model = cls.__new__(cls)
        model.__dict__ = pickle.loads(zlib.decompress(data))
        model.index = BlockMaxIndex.unpacked(model.index, model.value)
        return model

    def scores(self, batch: pa.RecordBatch) -> list[tuple[float, list[int]]]:
        """Score and nearest examples of each text of a batch."""
        row, at = _known(batch, self.terms)
        vectors = _vectors(*_counted(row, at), self.value, batch.num_rows)
        if not len(self.index.total):
            return [(self.without_terms, [])] * len(vectors)
        votes = self.index.votes([v for v in vectors if len(v[0])])
        return [self._score(*next(votes)) if len(term) else (self.without_terms, []) for term, _ in vectors]

    def _score(self, vote: float, evidence: np.ndarray) -> tuple[float, list[int]]:
        return float(1 / (1 + np.exp(-(self.slope * vote + self.shift)))), evidence.tolist()

    def clean(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows whose texts are more likely clean than toxic."""
        for batch in slices(batches):
            yield batch.filter(pa.array([score < 0.5 for score, _ in self.scores(batch)], pa.bool_()))

    def scored(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score and nearest examples of every row."""
        for batch in slices(batches):
            found = self.scores(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s for s, _ in found], pa.float64()),
                 pa.array([e for _, e in found], pa.list_(pa.int64()))],
                ["doc_id", "score", "evidence"],
            )


class _Sample:
    """The labelled texts in order of doc_id, and row, term and count of each of their distinct terms."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        filled = [batch for batch in batches if batch.num_rows]
        if filled:
            table = pa.Table.from_batches(filled).sort_by("doc_id")
            self.doc, self.label = table["doc_id"].to_numpy(), table["label"].to_numpy().astype(np.int64)
            length = pc.fill_null(pc.list_value_length(table["terms"]), 0).to_numpy()
            self.term = pc.list_flatten(table["terms"]).to_numpy().view(np.uint64)
            self.count = pc.list_flatten(table["counts"]).to_numpy()
        else:
            self.doc = self.label = length = self.count = np.zeros(0, np.int64)
            self.term = np.zeros(0, np.uint64)
        self.row = np.repeat(np.arange(len(self.doc), dtype=np.int32), length)
        self.aside = mix(self.doc.view(np.uint64)) % np.uint64(4) == 0  # a quarter calibrates the votes


def _telling_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms that tell the labels of indexed texts apart, in order, and how well; others add exactly 0 to every cosine."""
    sample = _Sample(batches)
    indexed = (np.bincount(sample.row, minlength=len(sample.doc)) > 0) & ~sample.aside
    terms, term = np.unique(sample.term, return_inverse=True)
    own = indexed[sample.row]
    value = _telling(term[own], sample.label[sample.row[own]], len(terms), int(sample.label[indexed].sum()), int(indexed.sum()))
    useful = value > 0
    yield pa.RecordBatch.from_arrays([pa.array(terms[useful].view(np.int64)), pa.array(value[useful])], ["term", "value"])


def _fitted(terms: np.ndarray, value: np.ndarray):
    """Build the model from the labelled texts; ``value`` weighs the sorted ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = _Sample(batches)
        useful = np.isin(sample.term, terms)
        row, term, count = sample.row[useful], np.searchsorted(terms, sample.term[useful]).astype(np.int32), sample.count[useful]
        order = np.lexsort((term, row))
        row, term, count = row[order], term[order], count[order]
        vectors = _vectors(row, term, count, value, len(sample.doc))
        counts = np.split(count, np.searchsorted(row, np.arange(1, max(len(vectors), 1))))
        some = np.array([len(t) > 0 for t, _ in vectors], bool)

        def pick(rows: np.ndarray):
            return [v for v, r in zip(vectors, rows) if r], sample.label[rows]

        indexed = ~sample.aside & some
        own = [c for c, i in zip(counts, indexed) if i]
        model = ToxicityModel(terms, value, BlockMaxIndex(*pick(indexed), sample.doc[indexed], len(terms), own))
        model.calibrate(*pick(sample.aside))
        yield pa.RecordBatch.from_arrays([pa.array([model.packed()], pa.binary())], ["model"])

    return run


def fit(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on ``labels(doc_id, label)`` of ``documents``; at most ``fit_rows`` labels are used.

    Document frequencies are counted over all documents.  NULL labels are left out.
    """
    return ToxicityModel.unpacked(_fit_packed(documents, labels, fit_rows))


def _fit_packed(documents: DataFrame, labels: DataFrame, fit_rows: int) -> bytes:
    """The fitted model, packed.

    One task builds it from the bounded sample, and the tasks that score texts
    unpack it, so that the driver only ever passes on its few bytes.
    """
    drawn = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    drawn = keep(drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows), "drawn-labels")
    known = documents.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    known = known.mapInArrow(_example_terms, "doc_id long, terms array<long>, counts array<int>")
    sample = keep(drawn.select(F.col("doc_id").cast("long"), "label").join(known, "doc_id", "left"), "labelled-terms").coalesce(1)

    telling = sample.mapInArrow(_telling_terms, "term long, value double").toArrow()
    terms, value = telling["term"].to_numpy().view(np.uint64), telling["value"].to_numpy()
    seen = documents.select("text").mapInArrow(_texts_with(terms), "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    at, texts = seen["term"].to_numpy(), seen["texts"].to_numpy()
    found = np.zeros(len(terms))
    found[at[at >= 0]] = texts[at >= 0]
    value = value * (np.log((1 + texts[at < 0].sum()) / (1 + found)) + 1)

    build = _fitted(terms, value)
    models = sample.mapInArrow(build, "model binary").toArrow()["model"]
    return (models if len(models) else next(build(iter(())))["model"])[0].as_py()  # no task runs without labels


def _by_model(packed: bytes, method: Callable):
    """Apply a method of the model to the batches of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return method(ToxicityModel.unpacked(packed), batches)

    return run


def score_documents(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``(doc_id, score, evidence)`` of every document: the probability of being toxic.

    ``labels(doc_id, label)`` holds known cases (1 is toxic).  ``evidence`` lists
    the doc_ids of the nearest labelled examples.  Each whole text is scored
    by its words alone.  A NULL or empty text, or one without any telling word,
    gets the rate of toxic labels among such texts.  Repeated rows get equal
    scores; other columns are ignored; without usable labels all scores are 0.1
    or less.  An empty table gives no rows.
    """
    scored = _by_model(_fit_packed(documents, labels, fit_rows), ToxicityModel.scored)
    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double, evidence array<long>")


def drop_toxic(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``documents``, with all columns, without those scored 0.5 or more."""
    clean = _by_model(_fit_packed(documents, labels, fit_rows), ToxicityModel.clean)
    return documents.mapInArrow(clean, documents.schema)
