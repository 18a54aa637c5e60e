"""Toxicity scores from the nearest labelled examples, by exact TF-IDF cosine.

A bounded sample of labelled documents gives the examples and the vocabulary, the
terms that tell the labels apart; how common each of these terms is gets counted over the whole
corpus.  Every document is then compared with the examples through an inverted index
whose postings lie in blocks.  The greatest weight of each term in each block
bounds the similarity of all its examples, so blocks that cannot hold one of the
nearest are never opened and the result is still exact for these terms.  All other
terms are left out of the cosine: compared by every word, texts are near for their
subject more than for their tone.  The price is that a text without any telling term is
not compared at all, not even with an example that is its exact copy.  Near examples vote, closer
ones with more weight, and the votes are calibrated on the examples themselves.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.llm.arrow import MAX_SLICE_ROWS, utf8_texts, with_arrow_columns

TERM = re.compile(r"[^\W_]+")
BLOCK = 64
SCORED = "score double, predicted int, terms array<string>, neighbours array<bigint>"
CACHED_QUERIES = 50_000


@dataclass(frozen=True)
class Settings:
    """What bounds the model: it never grows with the corpus."""

    examples: int = 20_000
    vocabulary: int = 1024
    neighbours: int = 15
    #: How many times likelier a term must be under one label than under the other.
    contrast: float = 4.0
    #: How many standard errors the difference must span.
    certainty: float = 4.5


def held_out(doc_id: Column) -> Column:
    """One document in five, by checksum of its id, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _terms(text: bytes) -> list[str]:
    return TERM.findall(text.decode().lower())


class Nearest:
    """An inverted index of unit vectors with the greatest weight of each term in each block."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int) -> None:
        self.size = len(vectors)
        n_blocks = -(-self.size // BLOCK)
        rows = np.repeat(np.arange(self.size), [len(t) for t, _ in vectors])
        terms = np.concatenate([t for t, _ in vectors]) if vectors else np.zeros(0, np.int64)
        weights = np.concatenate([w for _, w in vectors]) if vectors else np.zeros(0)
        order = np.lexsort((rows, terms))
        self.rows, self.weights = rows[order], weights[order]
        cells = terms[order] * max(1, n_blocks) + self.rows // BLOCK
        self.starts = np.searchsorted(cells, np.arange(n_terms * n_blocks + 1)).reshape(-1)
        self.bounds = np.zeros((n_terms, n_blocks))
        np.maximum.at(self.bounds, (terms, rows // BLOCK), weights)
        self.n_blocks = n_blocks

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar rows and their cosines; of equals, the first rows of the likeliest blocks."""
        bound = weights @ self.bounds[terms]
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(scores) == k and bound[block] <= scores[-1]:
                break
            found = np.zeros(BLOCK)
            for term, weight in zip(terms, weights, strict=True):
                cell = term * self.n_blocks + block
                at = slice(self.starts[cell], self.starts[cell + 1])
                found[self.rows[at] - block * BLOCK] += weight * self.weights[at]
            hit = np.flatnonzero(found)
            rows, scores = np.concatenate([rows, hit + block * BLOCK]), np.concatenate([scores, found[hit]])
            best = np.argsort(-scores, kind="stable")[:k]
            rows, scores = rows[best], scores[best]
        return rows, scores


class Model:
    """Scores a text's vocabulary terms by the labels of its nearest examples."""

    def __init__(self, vocabulary: dict[str, float], examples: list[tuple[int, int, dict[str, int]]], settings: Settings) -> None:
        self.idf, self.names = np.array(list(vocabulary.values())), list(vocabulary)
        self.known = {term: i for i, term in enumerate(vocabulary)}
        self.k = settings.neighbours
        described = sorted((e for e in examples if e[2]), key=lambda e: (sorted(e[2]), e[0]))
        plain = [label for _, label, counts in examples if not counts]
        self.ids = np.array([doc for doc, _, _ in described], np.int64)
        self.labels = np.array([label for _, label, _ in described], float)
        #: Chance of the label in general, and for a text without any of the terms; few examples count as mostly clean.
        self.prior = (sum(label for _, label, _ in examples) + 1) / (len(examples) + 10)
        self.without_terms = (sum(plain) + 1) / (len(plain) + 10)
        vectors = [self._vector(counts) for _, _, counts in described]
        self.index = Nearest(vectors, len(vocabulary))
        self._calibrate(vectors)

    def _vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        terms = np.array(sorted(self.known[t] for t in counts), np.int64)
        weights = np.array([1 + math.log(counts[self.names[t]]) for t in terms]) * self.idf[terms]
        return terms, weights / np.sqrt(weights @ weights)

    def _vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        weights = 1 / (1.05 - np.minimum(cosines, 1))
        return float((weights @ self.labels[rows] + self.prior) / (weights.sum() + 1))

    def _calibrate(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Fits the chance of the label to the vote, each example being judged by the others."""
        votes, step = [], max(1, len(vectors) // 2000)
        for own in range(0, len(vectors), step):
            rows, cosines = self.index.search(*vectors[own], self.k + 1)
            others = rows != own
            votes.append(self._vote(rows[others][: self.k], cosines[others][: self.k]))
        x, y = np.array([_log_odds(v) for v in votes]), self.labels[::step]
        self.slope, self.shift = 1.0, 0.0
        design = np.stack([x, np.ones(len(x))], axis=1)
        at = np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
            pull = at - [1.0, 0.0]
            curve = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2)
            at = at - np.linalg.solve(curve, design.T @ (p - y) + pull)
        self.slope, self.shift = max(float(at[0]), 0.05), float(at[1])

    def score(self, counts: dict[str, int]) -> tuple[float, list[str], list[int]]:
        """The chance of the label, the terms that it rests on, and the nearest examples."""
        if not counts or not self.index.size:
            return self.without_terms, [], []
        rows, cosines = self.index.search(*self._vector(counts), self.k)
        odds = self.slope * _log_odds(self._vote(rows, cosines)) + self.shift
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))), sorted(counts), self.ids[rows].tolist()


def _log_odds(p: float) -> float:
    p = min(max(p, 1e-6), 1 - 1e-6)
    return math.log(p / (1 - p))


def _informative_terms(sample: DataFrame, settings: Settings) -> list[str]:
    """The terms whose share of documents differs most between the labels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, MAX_SLICE_ROWS):
                part = batch.slice(at, MAX_SLICE_ROWS)
                seen: tuple[Counter, Counter] = Counter(), Counter()
                for label, text in zip(part.column(1).to_pylist(), utf8_texts(part.column(2)), strict=True):
                    seen[label].update(set(_terms(text)))
                terms = list(seen[0] | seen[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms, pa.string()), *(pa.array([s[t] for t in terms], pa.int64()) for s in seen)],
                    ["term", "clean", "toxic"],
                )

    totals = sample.groupBy("label").count().collect()
    n = {row["label"]: row["count"] for row in totals}
    if len(n) < 2:
        return []
    toxic, clean = (F.col("toxic") + 0.5) / (n[1] + 1), (F.col("clean") + 0.5) / (n[0] + 1)
    share = (F.col("toxic") + F.col("clean") + 1) / (n[0] + n[1] + 2)
    z = F.abs(toxic - clean) / F.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]))
    counted = sample.mapInArrow(run, "term string, clean bigint, toxic bigint").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    telling = counted.where(F.col("toxic") + F.col("clean") >= 3).select("term", z.alias("z"), F.greatest(toxic / clean, clean / toxic).alias("ratio"))
    best = telling.where((F.col("ratio") >= settings.contrast) & (F.col("z") >= settings.certainty))
    return [row["term"] for row in best.orderBy(F.desc("z"), "term").limit(settings.vocabulary).collect()]


def _weights(docs: DataFrame, text: str, terms: list[str]) -> dict[str, float]:
    """Each term's inverse document frequency over all of ``docs``."""
    places = {term: i for i, term in enumerate(terms)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for body in utf8_texts(batch.column(0)):
                for term in places.keys() & _terms(body):
                    counts[places[term]] += 1
            counts[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["place", "n"])

    rows = docs.select(text).mapInArrow(run, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).collect()
    found = {row["place"]: row["n"] for row in rows}
    total = found.get(len(terms), 0)
    return {term: 1 + math.log((total + 1) / (found.get(i, 0) + 1)) for term, i in places.items()}


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", settings: Settings | None = None) -> Model:
    """A model from ``labels`` (doc_id, toxic) of documents that aren't held out.

    At most ``settings.examples`` labelled rows are used, chosen by a hash of their
    ids.  Rows without a label or an id teach nothing.
    """
    settings = settings or Settings()
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", F.col("toxic").cast("int").alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "label"
    ).limit(settings.examples)
    # Bounded by settings.examples, at 12 bytes a row.
    sample = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    terms = _informative_terms(sample, settings)
    vocabulary = _weights(docs, text, terms) if terms else {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter(t for t in _terms(body) if t in vocabulary) for body in utf8_texts(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([list(c.items()) for c in counts], pa.map_(pa.string(), pa.int32()))],
                ["doc_id", "label", "counts"],
            )

    examples = sample.mapInArrow(run, "doc_id bigint, label int, counts map<string,int>").collect()
    return Model(vocabulary, [(e["doc_id"], e["label"], e["counts"]) for e in examples], settings)


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` and the evidence: the terms and the nearest examples' ids.

    Only the text counts.  Null and empty texts, and texts without any telling
    term, get the share of the label among such examples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)
    answered: dict[tuple, tuple] = {}

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        known = shared.value.known
        results = []
        for body in utf8_texts(batch.column(at)):
            counts = Counter(t for t in _terms(body) if t in known)
            key = tuple(sorted(counts.items()))
            if key not in answered:
                if len(answered) >= CACHED_QUERIES:
                    answered.clear()
                answered[key] = shared.value.score(counts)
            results.append(answered[key])
        scores, terms, neighbours = zip(*results, strict=True)
        return [
            pa.array(scores, pa.float64()),
            pa.array([int(s >= 0.5) for s in scores], pa.int32()),
            pa.array(terms, pa.list_(pa.string())),
            pa.array(neighbours, pa.list_(pa.int64())),
        ]

    return with_arrow_columns(docs, SCORED, compute)
