"""Quality scores: accuracy on held-out labels, and how sites count."""

import numpy as np
from pyspark.sql import functions as F

from muster.llm import queries, site_quality, toxicity
from tests.llm.texts import SCHEMA, corpus


def test_held_out_labels_are_predicted(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where(toxicity.held_out(F.col("doc_id"))).select("doc_id", "quality")
    rows = queries.document_quality(spark, sf001).join(labels, "doc_id").select("quality", "kept").collect()
    assert len(rows) > 50
    assert np.mean([bool(r.quality) == r.kept for r in rows]) > 0.95


def test_sites_tip_the_balance_and_sparse_ones_less(spark):
    classifier = site_quality.Classifier(np.array([-3.0, *[0.0] * 6, 6.0, 0.0, 0.0, 0.0]))
    good, bad, plain = "all words here differ", "same same same same same same same same", "one two two one"
    rows = [(good, "good", "a")] * 60 + [(bad, "bad", "a")] * 60 + [(plain, s, "a") for s in ("good", "bad")]
    rows += [(bad, "small", None), (plain, "small", None), (None, None, None)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, text string, site string, part string")
    scored = {r.doc_id: r for r in site_quality.score_quality(docs, classifier, F.col("site"), F.col("part")).collect()}
    assert len(scored) == len(rows)
    in_good, in_bad, in_small = (scored[i].score for i in (120, 121, 123))
    assert in_bad < in_small < in_good and in_bad < 0.5 < in_good


def test_odd_tables(spark):
    docs = spark.createDataFrame(corpus(n=20) + [(None, None, None, None, None)], SCHEMA)
    no_labels = spark.createDataFrame([(None, 1), (7, None)], "doc_id bigint, quality int")
    classifier = site_quality.learn(docs, no_labels)
    scored = site_quality.score_quality(docs, classifier, F.col("source"), F.col("lang"))
    assert scored.count() == docs.count() and scored.where("score IS NULL OR NOT kept").count() == 0
    assert site_quality.score_quality(docs.limit(0), classifier, F.col("source"), F.col("lang")).count() == 0
