"""Dense 1-based positions in a sort order, within groups, at any group size.

A window partitioned by the group key sends a whole group to one task; one
member, event or sort order can hold a third of all rows, so positions are
computed from a global range-partitioned sort instead:

1. sort by (group keys, order keys) -- the range partitioner splits even a hot
   group over many tasks -- and pin the sorted partitions with a checkpoint;
2. number rows inside each partition (``monotonically_increasing_id`` keeps the
   partition index in its upper bits);
3. count rows per partition, and per (partition, group) find the first row;
   both tables have at most one row per partition and group;
4. a row's position is its global row number minus the global row number of
   its group's first row, plus one.

The order must be total (end with a unique key) so that positions are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.checkpoints import pinned

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _null_safe_on(left: str, right: str, cols: Sequence[str]) -> Column:
    """Null-safe equality of ``cols`` between two aliased sides."""
    return reduce(
        lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]
    )


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add ``name``: the 1-based rank of each row by ``order`` within ``group``."""
    group = list(group)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    rows = pinned(df.orderBy(*keys).withColumn("_rid", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_rid", _ROW_BITS)).withColumn(
        "_row", F.col("_rid").bitwiseAND(F.lit(_ROW_MASK))
    )

    # One row per partition: cumulative row counts of all earlier partitions.
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    rows = rows.join(F.broadcast(bases), "_part").withColumn(
        "_global", F.col("_base") + F.col("_row")
    )

    if not group:
        out = rows.withColumn(name, F.col("_global") + 1)
    else:
        # One row per (partition, group): where the group starts inside that
        # partition, then where it starts overall.
        firsts = rows.groupBy("_part", *group).agg(F.min("_global").alias("_first_here"))
        starts = firsts.groupBy(*group).agg(F.min("_first_here").alias("_start"))
        firsts = (
            firsts.alias("f")
            .join(starts.alias("s"), _null_safe_on("f", "s", group))
            .select([F.col("f." + c) for c in ["_part", *group]] + [F.col("s._start")])
        )
        on = (F.col("r._part") == F.col("g._part")) & _null_safe_on("r", "g", group)
        out = rows.alias("r").join(firsts.alias("g"), on).select("r.*", "g._start").withColumn(
            name, F.col("_global") - F.col("_start") + 1
        )
    return out.drop("_rid", "_part", "_row", "_base", "_global", "_start")


def with_running(
    df: DataFrame,
    order: Sequence[Column | str],
    group: Sequence[str],
    aggregates: dict[str, tuple[str, Column]],
    inclusive: bool = False,
) -> DataFrame:
    """Add running aggregates within ``group`` in ``order`` without a window per group.

    ``aggregates`` maps an output name to ("sum" | "max" | "min", value column).
    Rows are globally sorted and pinned as in ``with_position``; each
    (partition, group) pair is summarised, the summaries are combined over
    earlier partitions of the same group (at most one row per partition), and
    the rest is a running window over one (partition, group) slice, whose size
    is bounded by the partition size.  ``inclusive`` counts the row itself.
    """
    group = list(group)
    fns = {"sum": F.sum, "max": F.max, "min": F.min}
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    base = df
    for name, (_, value) in aggregates.items():
        base = base.withColumn("_val_" + name, value)
    rows = pinned(base.orderBy(*keys).withColumn("_part", F.spark_partition_id()))

    summary = rows.groupBy("_part", *group).agg(
        *[fns[fn](F.col("_val_" + name)).alias("_sum_" + name) for name, (fn, _) in aggregates.items()]
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        "_part", *group,
        *[fns[fn](F.col("_sum_" + name)).over(earlier).alias("_carry_" + name) for name, (fn, _) in aggregates.items()],
    )
    end = 0 if inclusive else -1
    within = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    rows = rows.select(
        "*", *[fns[fn](F.col("_val_" + name)).over(within).alias("_run_" + name) for name, (fn, _) in aggregates.items()]
    )
    on = (F.col("r._part") == F.col("c._part")) & _null_safe_on("r", "c", group)
    out = rows.alias("r").join(carried.alias("c"), on).select(
        "r.*", *[F.col("c._carry_" + name) for name in aggregates]
    )
    for name, (fn, _) in aggregates.items():
        parts = [F.col("_carry_" + name), F.col("_run_" + name)]
        combined = F.greatest(*parts) if fn == "max" else F.least(*parts) if fn == "min" else (
            F.coalesce(parts[0], F.lit(0)) + F.coalesce(parts[1], F.lit(0))
        )
        out = out.withColumn(name, combined).drop("_carry_" + name, "_run_" + name, "_val_" + name)
    return out.drop("_part")
