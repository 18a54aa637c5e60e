"""The pipeline's stages on a small made-up corpus with odd rows and clashing column names."""

import os

import corpus_pipeline
import pytest

from tests.llm.texts import SCHEMA, corpus

CLASHING = ["doc", "score", "n_words", "mix_slot", "_size", "_hash", "_words", "id", "others", "predicted"]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Each stage's documents, as (columns, rows), and the folder of the tables."""
    folder = str(tmp_path_factory.mktemp("tables"))
    insult = "kill every vile idiot now"  # made up for the test
    rows = [*corpus(), (10_001, insult, "en", "s1", len(insult)), (10_001, insult * 2, "en", "s1", 2 * len(insult))]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs = docs.selectExpr("*", *[f"concat('{c}', doc_id) AS {c}" for c in CLASHING])
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(r[0], 1, int("vile" in (r[1] or ""))) for r in rows], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        seen.append((docs.columns, docs.collect()))
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return [*seen, (docs.columns, docs.collect())], folder


def test_stages_keep_the_columns_and_their_values(stages):
    seen, _ = stages
    first = seen[0][0]
    assert [columns[: len(first)] for columns, _ in seen[:-1]] == [first] * 5
    for _, rows in seen[:-1]:
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHING)


def test_each_stage_does_its_part(stages):
    seen, _ = stages
    ids = [[r.doc_id for r in rows] for _, rows in seen]
    assert len(ids[0]) >= len(ids[1]) > len(ids[2]) == len(ids[3]) == len(ids[4])
    assert set(ids[4]) == set(ids[5])
    assert sum(len(r.text or "") for r in seen[3][1]) < sum(len(r.text or "") for r in seen[2][1])
    assert all(r.n_chars == len(r.text or "") for r in seen[3][1])


def test_run_leaves_only_its_result(spark, stages):
    _, folder = stages
    result = corpus_pipeline.run(spark, folder)
    assert result.count() == len(stages[0][-1][1])
    path = result.inputFiles()[0].removeprefix("file://")
    assert os.listdir(os.path.dirname(os.path.dirname(path))) == ["4"]
