"""Dataset manifests against trees built one node at a time."""

import hashlib

import pytest
from pyspark.sql import functions as F

from muster.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, root string, path int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(level: list[str], at: int | None = None) -> tuple[str, str]:
    """The root of a list of nodes, and the siblings of node ``at`` on the way."""
    proof = ""
    while len(level) > 1:
        runs = [level[i : i + 16] for i in range(0, len(level), 16)]
        if at is not None:
            proof += "".join(runs[at // 16][: at % 16] + runs[at // 16][at % 16 + 1 :])
            at //= 16
        level = ["".join(run) for run in runs]
        level = [digest(run) for run in level]
    return level[0], proof


def expected(rows: list[tuple]) -> dict:
    """(id, leaf) -> (subroot, root, proof)."""
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], leaf(row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    roots = [climb([h for _, h in sorted(groups[name])])[0] for name in names]
    found = {}
    for g, name in enumerate(names):
        members = sorted(groups[name])
        for i, (key, h) in enumerate(members):
            low, high = climb([x for _, x in members], i)[1], climb(roots, g)
            found[(key, h)] = (roots[g], high[0], low + high[1])
    return found


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16, None: 1}, {"a": 17, "": 2, None: 257}, {"b": 256, "é": 4100, "Z": 273},
    {f"s{i}": 1 + i % 3 for i in range(300)},
])
def test_equals_tree_built_node_by_node(spark, sizes):
    rows, next_id = [], 0
    for name, n in sizes.items():
        for i in range(n):
            next_id += 7
            text = [None, "", "Aé" * (i % 5), f"text {i}"][i % 4]
            rows.append((next_id * 31 % 1_000_003, name, None if i % 9 == 0 else "en", i, text, "x", 1))
    got = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA)).select(
        "doc_id", "leaf", "subroot", "root", manifest.siblings(F.col("path")).alias("proof"),
        manifest.fold(F.col("leaf"), F.col("path")).alias("folded"),
    ).collect()
    assert len(got) == len(rows)
    want = expected(rows)
    assert {(r.doc_id, r.leaf): (r.subroot, r.root, r.proof) for r in got} == want
    assert all(r.folded == r.root for r in got)


def test_changed_rows_are_found_and_repeated_ids_kept(spark):
    rows = [(i // 2, "a", "en", 1, f"Text {i}", None, None) for i in range(40)] + [(3, "a", "en", 1, "Text 6", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") == 5, manifest.record_digest(["doc_id", "source", "lang", "n_chars", F.lower("text")]))
    got = manifest.build_manifest(docs, keep={"received": changed}).select(
        "doc_id", (manifest.fold(F.coalesce("received", "leaf"), F.col("path")) == F.col("root")).alias("same")
    ).collect()
    assert len(got) == 41
    assert {r.doc_id for r in got if not r.same} == {5}


def test_empty_table(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
