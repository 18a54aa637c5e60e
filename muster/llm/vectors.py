"""Near-duplicate embeddings by lattice hashing.

Each table projects a vector at random onto two eight-dimensional spaces and decodes
both parts to the nearest point of the E8 lattice; the two points name a cell.  A
vector lies in its own cell and also probes the nearest neighbouring ones.  Vectors
that meet in a cell are compared by cosine.  Only ids are shuffled to find the cells
where any meet; vectors follow for those alone.

A cell with very many vectors is cut into chunks, and pairs of chunks are compared in
separate tasks.  Comparisons give counts and group labels, never a row for each pair,
and equal vectors are compared once.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.checkpoints import pinned
from muster.llm.arrow import with_arrow_columns
from muster.llm.components import connected_components

TABLES = 12
PROBES = 7
#: At this scale a pair at cosine 0.95 meets in about half of all tables, and unlike vectors hardly ever.
SCALE = 1.75
CHUNK = 1024


@cache
def _shortest_vectors() -> np.ndarray:
    """The 240 vectors from an E8 point to its nearest neighbours."""
    pairs = [
        a * np.eye(8)[i] + b * np.eye(8)[j] for i in range(8) for j in range(i) for a in (-1, 1) for b in (-1, 1)
    ]
    halves = np.array(np.meshgrid(*[[-0.5, 0.5]] * 8)).reshape(8, -1).T
    return np.concatenate([np.array(pairs), halves[halves.sum(axis=1) % 2 == 0]])


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row."""

    def even(y: np.ndarray) -> np.ndarray:
        """The nearest point with integer coordinates and an even sum."""
        point = np.rint(y)
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        off = y[odd] - point[odd]
        worst = np.abs(off).argmax(axis=1)
        point[odd, worst] += np.where(off[np.arange(len(odd)), worst] < 0, -1, 1)
        return point

    whole, half = even(x), even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def _number(points: np.ndarray) -> np.ndarray:
    """A 64-bit number for each lattice point (in the last axis)."""
    h = np.zeros(points.shape[:-1], np.uint64)
    for i in range(points.shape[-1]):
        h = (h ^ np.rint(2 * points[..., i]).astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def cells(unit: np.ndarray) -> np.ndarray:
    """For each vector and table its own cell, then the cells it probes (nearest first)."""
    n, width = unit.shape
    found = np.empty((n, TABLES, 1 + PROBES), np.int64)
    for table in range(TABLES):
        planes = np.random.default_rng([table, width]).standard_normal((width, 16)) / np.sqrt(8)
        x = unit @ planes * SCALE
        numbers, extra = [], []
        for part in (x[:, :8], x[:, 8:]):
            point = nearest_point(part)
            gain = 1 - (part - point) @ _shortest_vectors().T  # half of how much further the neighbour is
            near = np.argsort(gain, axis=1)[:, :PROBES]
            around = np.concatenate([point[:, None], point[:, None] + _shortest_vectors()[near]], axis=1)
            numbers.append(_number(around))
            extra.append(np.concatenate([np.zeros((n, 1)), np.take_along_axis(gain, near, axis=1)], axis=1))
        distance = (extra[0][:, :, None] + extra[1][:, None, :]).reshape(n, -1)
        best = np.argsort(distance, axis=1, kind="stable")[:, : 1 + PROBES]
        joined = (numbers[0][:, :, None] * np.uint64(0xBF58476D1CE4E5B9) + numbers[1][:, None, :]).reshape(n, -1)
        found[:, table] = np.take_along_axis(joined, best, axis=1).view(np.int64)
    return found


def _first_meeting(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first table, and the cell in it, where two vectors (rows of ``cells``) meet."""
    at_a = (b == a[:, :, :1]).any(axis=2)
    at_b = (a == b[:, :, :1]).any(axis=2)
    table = (at_a | at_b).argmax(axis=1)
    rows = np.arange(len(a))
    home_a, home_b = a[rows, table, 0], b[rows, table, 0]
    meets_a, meets_b = at_a[rows, table], at_b[rows, table]
    return table, np.where(meets_a & (~meets_b | (home_a <= home_b)), home_a, home_b)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in (column.chunks if isinstance(column, pa.ChunkedArray) else [column])])
    values = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _compare(threshold: float):
    def compare(group: pa.Table) -> pa.Table:
        """For one cell (or pair of its chunks): links of each vector that are first met here, and local groups."""
        ids, weights, chunk, home = (group[c].to_numpy() for c in ("id", "copies", "chunk", "home"))
        unit = _matrix(group["vector"])
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        linked = np.triu(unit @ unit.T >= threshold, 1) & (home[:, None] | home[None, :])
        if low != high:
            linked &= chunk[:, None] != chunk[None, :]
        a, b = np.nonzero(linked)
        if not len(a):
            return pa.table({"id": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        some = np.unique(np.concatenate([a, b]))
        codes = np.zeros((len(ids), *cells(unit[some[:1]]).shape[1:]), np.int64)
        codes[some] = cells(unit[some])
        n = np.zeros(len(ids), np.int64)
        for at in range(0, len(a), 100_000):
            x, y = a[at : at + 100_000], b[at : at + 100_000]
            table, cell = _first_meeting(codes[x], codes[y])
            new = (table == group["table"][0].as_py()) & (cell == group["cell"][0].as_py())
            np.add.at(n, x[new], weights[y[new]])
            np.add.at(n, y[new], weights[x[new]])
        root = ids.copy()
        while True:
            lowest = np.minimum(root[a], root[b])
            before = root.copy()
            np.minimum.at(root, a, lowest)
            np.minimum.at(root, b, lowest)
            if (root == before).all():
                break
        return pa.table({"id": ids[some], "n": n[some], "root": root[some]})

    return compare


def similar_vectors(
    embeddings: DataFrame, threshold: float = 0.95, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``, whether it is its group's first.

    Two vectors are linked if they meet in a cell and their cosine is at least
    ``threshold``.  Vectors that are null, empty, all zero or hold a null, NaN or
    infinite number link with nothing, and neither do vectors of different length.
    Of rows that repeat an id each counts as a vector; a row without an id links
    with nothing and has a null ``component_id``.
    """
    rows = embeddings.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    # Adding zero turns -0.0 into 0.0.
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    members = pinned(rows.select(
        "id", "usable", F.xxhash64("vector").alias("k1"), F.xxhash64(F.lit(1), "vector").alias("k2")
    ))
    classes = pinned(members.where("usable").groupBy("k1", "k2").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    keyed = rows.where("usable").select("id", "vector", F.xxhash64("vector").alias("k1"), F.xxhash64(F.lit(1), "vector").alias("k2"))
    distinct = keyed.join(classes, ["k1", "k2"]).where("id = first_id").dropDuplicates(["id", "k1", "k2"]).select("id", "vector", "copies")

    def add_cells(batch: pa.RecordBatch) -> list[pa.Array]:
        found: list = [None] * batch.num_rows
        lengths = np.array([len(v) for v in batch.column(1)])
        for width in np.unique(lengths):
            at = np.flatnonzero(lengths == width)
            for row, codes in zip(at, cells(_matrix(batch.column(1).take(pa.array(at)))), strict=True):
                found[row] = codes.ravel()
        return [pa.array(found, pa.list_(pa.int64()))]

    distinct = pinned(with_arrow_columns(distinct, "cells array<bigint>", add_cells))
    places = distinct.select("id", F.size("vector").alias("width"), F.posexplode("cells").alias("place", "cell")).select(
        "id", "width", "cell", F.floor(F.col("place") / (1 + PROBES)).cast("int").alias("table"),
        (F.col("place") % (1 + PROBES) == 0).alias("home"),
    )
    cell = ["table", "cell", "width"]
    met = places.groupBy(*cell).agg(F.count(F.lit(1)).alias("size"), F.max("home").alias("owned")).where("size > 1 AND owned")
    chunks = F.ceil(F.col("size") / CHUNK).cast("int")
    found = places.join(met.select(*cell, chunks.alias("chunks")), cell)
    own = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    dealt = found.withColumn("chunk", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    dealt = dealt.select(
        "id", "table", "cell", "width", "home", "chunk", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")
    )
    compared = dealt.join(distinct.drop("cells"), "id").groupBy("table", "cell", "width", "low", "high").applyInArrow(
        _compare(threshold), "id bigint, n bigint, root bigint"
    )
    compared = pinned(compared)
    counts = compared.groupBy(F.col("id").alias("first_id")).agg(F.sum("n").alias("n"))
    roots = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = classes.join(counts, "first_id", "left").join(roots, F.col("first_id") == F.col("node"), "left").select(
        "k1", "k2", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("root", "first_id").alias("root")
    )
    own_group = F.when(F.col("usable"), F.col("root")).otherwise(F.col("id"))
    return members.join(groups, ["k1", "k2"], "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("usable"), F.col("n_links")).otherwise(F.lit(0)).cast("bigint").alias("n_links"),
        own_group.alias("component_id"),
        F.coalesce(F.col("id") == own_group, F.lit(True)).alias("kept"),
    )
