"""Document quality from the text and from where it was published.

A classifier gives each document a chance of being good from its text alone.  The mean
chance of a site, and of each of its sections, adds what the text can't show.  Sites
with few documents say little, so the means are shrunk: a section's towards its
site's, a site's towards that of all documents, each by as much as the spread between
sites and between sections warrants (hierarchical empirical Bayes).  The document
itself is left out of the means that it is judged by.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.checkpoints import pinned
from muster.llm.arrow import utf8_texts, with_arrow_columns

LABELLED_ROWS = 20_000
FEATURES = 11
_UPPER, _DIGIT, _SPACE = range(65, 91), range(48, 58), (9, 10, 11, 12, 13, 32)
_STOPS = [ord(c) for c in ".,;:?'\"-()"]
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum() and c not in _STOPS]


def describe(text: bytes) -> list[float]:
    """Shares of kinds of characters, and how long and how varied words and lines are."""
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n, chars = max(1, len(words)), max(1, len(text) - count[list(_SPACE)].sum())
    return [
        1.0, min(np.log1p(len(words)), 8) / 8, chars / n / 10 if chars < 30 * n else 3.0,
        count[_UPPER].sum() / chars, count[_DIGIT].sum() / chars, count[_STOPS].sum() / chars,
        min(1.0, 5 * count[_MARKS].sum() / chars), len(set(words)) / n, len(set(zip(words, words[1:], strict=False))) / n,
        len(set(lines)) / max(1, len(lines)), min(1.0, len(lines) / n),
    ]


@dataclass(frozen=True)
class Classifier:
    """Logistic regression on ``describe``."""

    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Classifier:
        """Newton's method with a weak pull of all weights to zero; without rows every chance is one half."""
        at = np.zeros(FEATURES)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(FEATURES)
            step = np.linalg.solve(curve, x.T @ (p - y) + 0.1 * at)
            at -= step / max(1.0, float(np.abs(step).max()) / 5)
        return cls(at)

    def chance(self, x: np.ndarray) -> np.ndarray:
        """Kept off 0 and 1, so that a site can still tip the balance."""
        return np.clip(1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30))), 0.001, 0.999)


def learn(docs: DataFrame, labels: DataFrame, text: str = "text") -> Classifier:
    """A classifier from ``labels`` (doc_id, quality 0 or 1), of which at most ``LABELLED_ROWS`` are used."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(LABELLED_ROWS)
    sample = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [describe(t) for t in utf8_texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), pa.array(rows, pa.list_(pa.float64()))], ["y", "x"])

    rows = sample.mapInArrow(run, "y int, x array<double>").collect()
    return Classifier.fit(np.array([r.x for r in rows]).reshape(-1, FEATURES), np.array([r.y for r in rows], float))


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _prior_rows(groups: DataFrame, mean: Column) -> DataFrame:
    """One row with ``strength``: how many documents the prior counts as, from the spread of the groups' means.

    The spread beyond what documents differ within groups is real; the smaller it
    is, the more a group leans on its prior.
    """
    n = F.col("n")
    within = F.sum(F.col("squares") - F.col("total") * F.col("total") / n) / F.greatest(F.sum(n) - F.count(n), F.lit(1))
    between = F.sum(n * F.pow(F.col("total") / n - mean, 2)) / F.greatest(F.count(n) - 1, F.lit(1))
    size = F.greatest(F.sum(n) / F.greatest(F.count(n), F.lit(1)), F.lit(1))
    spread = F.greatest((between - within) / size, F.lit(1e-6))
    return groups.agg(F.least(F.greatest(within / spread, F.lit(1.0)), F.lit(1e4)).alias("strength"))


def score_quality(
    docs: DataFrame, classifier: Classifier, site: Column, section: Column, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its id, ``text_chance``, ``site_rate``, ``section_rate``, ``score`` and ``kept``.

    All are chances of good quality; ``kept`` means a score of one half or more.
    Null sites and sections count as one each.  Null texts are judged as empty
    ones.  Rows are scored one by one, so ids may repeat or be null.
    """
    narrow = docs.select(
        F.col(id_column).alias("id"), F.coalesce(site.cast("string"), F.lit("")).alias("site"),
        F.coalesce(section.cast("string"), F.lit("")).alias("section"), F.col(text).alias("text"),
    )

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(classifier.chance(np.array([describe(t) for t in utf8_texts(batch.column(3))])))]

    judged = pinned(with_arrow_columns(narrow, "p double", compute).drop("text"))
    sums = [F.count(F.lit(1)).alias("n"), F.sum("p").alias("total"), F.sum(F.col("p") * F.col("p")).alias("squares")]
    sections = judged.groupBy("site", "section").agg(*sums)
    sites = sections.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    overall = sites.agg((F.sum("total") / F.sum("n")).alias("mean"))
    site_prior = _prior_rows(sites.crossJoin(F.broadcast(overall)), F.col("mean")).withColumnRenamed("strength", "site_strength")
    of_site = sites.select("site", F.col("n").alias("site_n"), F.col("total").alias("site_total"))
    listed = sections.join(of_site, "site")
    section_prior = _prior_rows(listed, F.col("site_total") / F.col("site_n")).withColumnRenamed("strength", "section_strength")
    # One row each.
    priors = overall.crossJoin(site_prior).crossJoin(section_prior)

    stats = listed.select("site", "section", "n", "total", "site_n", "site_total").crossJoin(F.broadcast(priors))
    mean, p = F.col("mean"), F.col("p")
    site_rate = (F.col("site_total") - p + F.col("site_strength") * mean) / (F.col("site_n") - 1 + F.col("site_strength"))
    section_rate = (F.col("total") - p + F.col("section_strength") * F.col("site_rate")) / (F.col("n") - 1 + F.col("section_strength"))
    rated = judged.join(stats, ["site", "section"]).withColumn("site_rate", site_rate).withColumn("section_rate", section_rate)
    odds = _log_odds(p) + _log_odds(F.col("section_rate")) - _log_odds(mean)
    return rated.withColumn("score", 1 / (1 + F.exp(-odds))).select(
        F.col("id").alias(id_column), p.alias("text_chance"), "site_rate", "section_rate", "score", (F.col("score") >= 0.5).alias("kept")
    )
