"""Rows at given positions of an order, without sorting the whole table.

Pages show few of a table's positions, so most of a full sort would be thrown away:

1. a fixed number of rows, the smallest by hash, split the order into about equal ranges;
2. rows are counted per range and group, before any shuffle, which tells exactly at which
   position each range begins;
3. only rows of ranges that hold a wanted position are sorted.

Both lookups, of a row's range and of a position's range, are binary searches in an array of
fewer than ``2 ** SEARCH_STEPS`` entries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.checkpoints import pinned
from muster.operators.ranking import with_position

SEARCH_STEPS = 7


def _rank(values: Column, value: Column) -> Column:
    """How many entries of the ascending array ``values`` are not above ``value``."""
    steps = F.array(*[F.lit(2**i) for i in reversed(range(SEARCH_STEPS))])

    def narrow(found: Column, step: Column) -> Column:
        entry = F.get(values, found + step - 1)  # null past the end
        return F.when(value >= entry, found + step).otherwise(found)

    return F.aggregate(steps, F.lit(0), narrow)


def rows_at(df: DataFrame, order: Sequence[str], group: str, wanted: DataFrame) -> DataFrame:
    """``wanted``, which has ``group`` and ``position``, joined to the rows of ``df`` at those positions.

    ``order`` names columns, ascending with nulls first, that tell all rows of a group apart.
    Groups are few named orders, never null.  Positions start at 1; those past a group's end have no row.
    """
    key = F.struct(group, *order)
    sample = df.select(key.alias("key")).orderBy(F.xxhash64("key"), "key").limit(2**SEARCH_STEPS - 1)
    bounds = pinned(sample.agg(F.sort_array(F.collect_list("key")).alias("_bounds")))
    ranged = df.crossJoin(F.broadcast(bounds)).withColumn("_range", _rank(F.col("_bounds"), key)).drop("_bounds")

    # One row per group: its ranges with the number of rows before and up to the end of each.
    sizes = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("rows"))
    starts = sizes.groupBy(group).agg(F.sort_array(F.collect_list(F.struct("_range", "rows"))).alias("sizes"))
    before = F.transform("sizes", lambda _, i: F.aggregate(F.slice("sizes", 1, i), F.lit(0).cast("bigint"), lambda n, s: n + s["rows"]))
    starts = starts.select(group, F.col("sizes._range").alias("_ranges"), before.alias("_before"))
    found = wanted.join(F.broadcast(starts), group).withColumn("_nth", _rank(F.col("_before"), F.col("position") - 1))
    found = pinned(found.select(
        *wanted.columns, F.get("_ranges", F.col("_nth") - 1).alias("_range"),
        (F.col("position") - F.get("_before", F.col("_nth") - 1)).alias("_at"),
    ))

    touched = found.select(group, "_range").distinct()
    ranked = with_position(ranged.join(F.broadcast(touched), [group, "_range"], "left_semi"), order, [group, "_range"], "_at")
    return found.join(ranked, [group, "_range", "_at"]).drop("_range", "_at")
