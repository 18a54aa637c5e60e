"""Near-duplicate vectors against a comparison of all pairs."""

import math

import numpy as np
import pytest

from muster.llm import vectors
from tests.llm.test_simhash import plain_groups

SCHEMA = "vec_id bigint, embedding array<float>"


def near(rng, unit, cosine):
    """A unit vector at exactly this cosine from ``unit``."""
    other = rng.standard_normal(len(unit))
    other -= (other @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def test_nearest_point_is_on_the_lattice_and_nearest():
    x = np.random.default_rng(1).normal(size=(500, 8)) * 2
    points = vectors.nearest_point(x)
    doubled = np.rint(2 * points)
    assert (points == doubled / 2).all() and (doubled % 2 == doubled[:, :1] % 2).all() and (points.sum(axis=1) % 2 == 0).all()
    around = points[:, None] + vectors._shortest_vectors()
    assert (((x - points) ** 2).sum(1) <= ((x[:, None] - around) ** 2).sum(2).min(1) + 1e-9).all()


def test_recall_at_the_threshold(spark):
    """Pairs just above the threshold are the hardest to find."""
    rng = np.random.default_rng(4)
    base = rng.standard_normal((1500, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    twins = np.array([near(rng, v, 0.9501) for v in base])
    met = (vectors.cells(base)[:, :, :1] == vectors.cells(twins)).any(axis=2) | (vectors.cells(twins)[:, :, :1] == vectors.cells(base)).any(axis=2)
    assert met.any(axis=1).mean() > 0.97


@pytest.mark.parametrize("chunk", [1024, 8])
def test_links_and_groups_equal_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(vectors, "CHUNK", chunk)
    rng = np.random.default_rng(5)
    rows = [v / np.linalg.norm(v) for v in rng.standard_normal((60, 64))]
    rows += [near(rng, rows[i % 10], c) for i in range(60) for c in (0.985, 0.94)]
    rows += [rows[0]] * 20 + [rows[30]] * 3
    values = np.array(rows, np.float32)
    table = [(int(i) * 2, v.tolist()) for i, v in zip(rng.permutation(len(values)), values, strict=True)]
    wide = values.astype(float) / np.linalg.norm(values.astype(float), axis=1, keepdims=True)
    cosine = wide @ wide.T
    at = {i: n for n, (i, _) in enumerate(table)}
    found = {r.vec_id: r for r in vectors.similar_vectors(spark.createDataFrame(table, SCHEMA)).collect()}
    groups = plain_groups(at, lambda a, b: cosine[a, b] >= 0.95)
    links = {i: int((cosine[n] >= 0.95).sum()) - 1 for i, n in at.items()}
    assert {i: r.component_id for i, r in found.items()} == groups
    assert {i: r.n_links for i, r in found.items()} == links
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_odd_rows_link_with_nothing(spark):
    one, nan = [1.0] * 4, [float("nan")] + [1.0] * 3
    rows = [(1, one), (2, one), (3, None), (4, []), (5, [0.0] * 4), (6, [None, 1.0, 1.0, 1.0]), (7, nan), (8, nan), (None, one), (9, [float("inf")] * 4), (10, [2.0] * 4), (11, [1.0] * 5)]
    found = {r.vec_id: tuple(r)[1:] for r in vectors.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (2, 1, True), 2: (2, 1, False), 10: (2, 1, False), None: (0, None, True), **{i: (0, i, True) for i in (3, 4, 5, 6, 7, 8, 9, 11)}}
    assert vectors.similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
