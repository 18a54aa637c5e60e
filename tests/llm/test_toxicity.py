"""Toxicity scores: exact search, and accuracy on labels that were held out."""

import numpy as np
from pyspark.sql import functions as F

from muster.llm import queries, toxicity
from tests.llm.texts import SCHEMA


def test_search_equals_comparing_everything():
    rng = np.random.default_rng(2)
    vectors = []
    for _ in range(700):
        terms = np.sort(rng.choice(40, rng.integers(1, 6), replace=False))
        weights = rng.random(len(terms)) + 0.1
        vectors.append((terms, weights / np.sqrt(weights @ weights)))
    dense = np.zeros((700, 40))
    for row, (terms, weights) in enumerate(vectors):
        dense[row, terms] = weights
    index = toxicity.Nearest(vectors, 40)
    for row in range(0, 700, 7):
        _, cosines = index.search(*vectors[row], 15)
        assert np.allclose(cosines, np.sort(dense @ dense[row])[::-1][:15])


def test_held_out_labels_are_predicted(spark, sf001):
    scored = queries.toxicity_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    rows = scored.where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    assert len(rows) > 50
    assert np.mean([r.toxic == r.predicted for r in rows]) > 0.95


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, None, "s", 0), (None, "", None, None, None), (1, "a b", None, None, 3)], SCHEMA)
    labels = spark.createDataFrame([(1, None), (None, 1), (1, 1), (1, 1)], "doc_id bigint, toxic int")
    for known in (labels, labels.limit(0)):
        scored = toxicity.score_toxicity(docs.withColumn("Score", F.lit("x")), toxicity.learn(docs, known))
        assert all(0 <= r.score < 0.5 and r.predicted == 0 for r in scored.collect())
        assert scored.count() == 3 and "Score" not in scored.columns
    assert toxicity.score_toxicity(docs.limit(0), toxicity.learn(docs.limit(0), labels)).count() == 0
