"""Connected components of a link table, by alternating star contractions.

Every round hangs each node's larger neighbours, then its smaller ones, on its
smallest neighbour.  The link table never grows, paths shorten by a factor each
round, and at the end every node hangs directly on the smallest id it can reach.
Only links are shuffled.  A node with a large part of all links is no key of a shuffle:
there are few such nodes, so they are sent to all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.checkpoints import pinned


#: A node with more than this part of all links is a hub, so there are twice as many hubs at most.
HUB_PART = 1000


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("root"), F.count(F.lit(1)).alias("n"))


def _with_root(links: DataFrame, roots: DataFrame, total: int) -> DataFrame:
    hub = F.col("n") * HUB_PART > total
    hubs = roots.where(hub).select("a", F.col("root").alias("hub_root"))
    marked = links.join(F.broadcast(hubs), "a", "left")
    others = marked.where("hub_root IS NULL").drop("hub_root").join(roots.where(~hub).drop("n"), "a")
    return others.union(marked.where("hub_root IS NOT NULL").select("a", "b", "hub_root"))


def _hang_larger(links: DataFrame, total: int) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = _smallest_neighbours(both).withColumn("root", F.least("a", "root"))
    return _with_root(both.where("b > a"), roots, total).select(F.col("b").alias("a"), F.col("root").alias("b"))


def _hang_smaller(links: DataFrame, total: int) -> DataFrame:
    roots = _smallest_neighbours(links)
    moved = _with_root(links, roots, total).where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(roots.select("a", F.col("root").alias("b"))).distinct()


def _mark(links: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), total).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b: bigint) that isn't its component's smallest.

    Links may repeat and go either way; links with a null end or from a node to
    itself count for nothing.
    """
    links = pinned(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    mark = _mark(links)
    while mark[0]:
        links = pinned(_hang_smaller(_hang_larger(links, mark[0]), mark[0]))
        before, mark = mark, _mark(links)
        if mark == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
