"""A Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Rows are the leaves of one tree per group (a source, say), in order of their ids.
Every 16 consecutive nodes become one node of the next level, until one is left: the
group's root.  The roots of all groups form the top tree in the same way.

A level is never an array of nodes but one string of 64 hex digits a node, held for
an aligned block of 256 nodes.  Parents are the digests of its fixed-width pieces of 16 nodes,
and a node's siblings are the pieces left and right of it.  Each round turns a block
into one node of the level after next, so a trillion rows take five rounds and no
task ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.checkpoints import pinned
from muster.operators.ranking import with_position

FANOUT = 16
BLOCK = FANOUT * FANOUT
HEX = 64
PATH = "array<struct<left:string,right:string>>"


def record_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of a row: each value as its byte count, a colon and its text, or ``-`` if null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(F.col(c) if isinstance(c, str) else c) for c in columns]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def siblings(path: Column) -> Column:
    """All sibling digests of a path, level by level and left to right, as one string."""
    return F.array_join(F.flatten(F.transform(path, lambda level: F.array(level["left"], level["right"]))), "")


def _parents(level: Column) -> Column:
    """The next level: one digest for each piece of 16 nodes.  Levels are binary, where cutting takes no scan."""
    width = FANOUT * HEX
    starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(width))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(width)), 256)), "").cast("binary")


def _flanks(level: Column, at: Column) -> Column:
    """What lies left and right of node ``at`` in its piece of the level."""
    place = at % FANOUT
    left = F.substring(level, (at - place) * HEX + 1, place * HEX)
    right = F.substring(level, (at + 1) * HEX + 1, (FANOUT - 1 - place) * HEX)
    return F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))


def _climb(nodes: DataFrame, sizes: DataFrame, largest: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every node with what ``finish`` says of its tree's root, and the path up to there before the path ``finish`` gives.

    ``nodes``: tree, at (from 0), hash, and ``row``, which is carried along; ``sizes``: tree, size.
    """
    if largest <= 1:
        return finish(nodes)
    block = F.floor(F.col("at") / BLOCK)
    # Sizes are joined by block, not by tree, as one tree may hold a third of all nodes.
    known = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("size") - 1) / BLOCK)))
    blocks = (
        nodes.groupBy("tree", block.alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("at", "hash", "row"))).alias("nodes"))
        .join(sizes.select("tree", "size", known.alias("block")), ["tree", "block"])
        .withColumn("low", F.array_join(F.col("nodes.hash"), "").cast("binary"))
        .withColumn("high", F.when(F.col("size") > 1, _parents(F.col("low"))).otherwise(F.col("low")))
    )
    top = F.when(F.col("size") > FANOUT, _parents(F.col("high"))).otherwise(F.col("high")).cast("string")
    above = blocks.select("tree", F.col("block").alias("at"), top.alias("hash"), F.lit(0).alias("row"))
    fewer = sizes.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"))
    proved = _climb(above, fewer, -(-largest // BLOCK), finish).drop("hash", "row").withColumnRenamed("at", "block")
    found = blocks.join(proved, ["tree", "block"]).select("*", F.posexplode("nodes").alias("i", "node"))
    steps = F.filter(
        F.array(
            F.when(F.col("size") > 1, _flanks(F.col("low"), F.col("i"))),
            F.when(F.col("size") > FANOUT, _flanks(F.col("high"), F.floor(F.col("i") / FANOUT).cast("int"))),
        ),
        lambda step: step.isNotNull(),
    )
    return found.select(
        "tree", "node.at", "node.hash", "node.row", "subroot", "root", F.concat(steps, F.col("path")).alias("path")
    )


def _top_tree(roots: DataFrame) -> DataFrame:
    """The groups' roots as leaves of the top tree."""
    placed = pinned(with_position(roots.select("tree", "hash"), ["tree"]))
    count = placed.count()
    leaves = placed.select(
        F.lit("").alias("tree"), (F.col("position") - 1).alias("at"), "hash", F.struct("tree").alias("row")
    )
    size = leaves.sparkSession.range(1).select(F.lit("").alias("tree"), F.lit(count).cast("bigint").alias("size"))
    done = _climb(leaves, size, count, lambda top: top.select(
        "*", F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root"), F.array().cast(PATH).alias("path")
    ))
    found = done.select("row.tree", F.col("hash").alias("subroot"), "root", "path")
    return roots.join(found, "tree")


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    group: str = "source",
    id_column: str = "doc_id",
    keep: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``leaf``, ``subroot`` (of its group), ``root`` and ``path``.

    ``path`` holds the siblings on each level from the leaf to the root;
    ``fold(leaf, path)`` gives the root again if nothing was changed.  ``keep`` adds
    columns computed from ``docs``.  Null groups are one group, before all others, and
    apart from the empty name.  Null values differ from empty ones in the digest.
    Rows with the same id are all kept, in order of their digests.  Other columns of
    ``docs`` play no part, whatever their names.  An empty table has no rows and no root.
    """
    keep = keep or {}
    leaves = pinned(docs.select(
        # Sorts null first, then by the bytes of the name.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(id_column).alias("id"),
        record_digest(fields).alias("hash"),
        F.struct(F.col(id_column).alias("id"), *[column.alias(name) for name, column in keep.items()]).alias("row"),
    ))
    sizes = pinned(leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size")))
    placed = with_position(leaves, ["id", "hash"], ["tree"])
    nodes = placed.select("tree", (F.col("position") - 1).alias("at"), "hash", "row")
    largest = sizes.agg(F.coalesce(F.max("size"), F.lit(0))).first()[0]
    return _climb(nodes, sizes, max(largest, 1), _top_tree).select(
        F.col("row.id").alias(id_column), F.col("hash").alias("leaf"), "subroot", "root", "path",
        *[F.col("row")[name].alias(name) for name in keep],
    )
