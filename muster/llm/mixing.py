"""Interleaving the sources of a corpus by target weights, by Pfair scheduling.

Each source's documents are dealt into blocks of about equal text.  If every source
flowed at its weight, block k of a source would start when k blocks of it have passed
and end when k + 1 have; when a source runs out, the others share its part by their
weights.  These are the block's release time and deadline, in slots of one block each.
Earliest deadline first then keeps every source within one block of that flow at every
slot, and fills every slot.  All times are worked out in whole numbers, so nothing drifts.

Tasks schedule ``SPAN`` slots each, whatever the corpus's size.  All begin at once, each
as if no block that is due in its span had passed before; those for which that is wrong
begin again with what the span before them has left, until all agree.  Sources with less than 1/``LEAST_PART`` of the weight are scheduled in pools of
sources with like weights, in order of their own deadlines.  The pools keep to one
block; a source in a pool comes close to that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.checkpoints import pinned
from muster.llm.columns import restored, set_aside
from muster.operators.ranking import with_position

BLOCK_CHARS = 65_536
#: Slots scheduled by one task.
SPAN = 1 << 16
#: Sources of at least this part of the whole weight are scheduled by themselves.
LEAST_PART = 256
#: Weights are whole numbers that add up to about this.
WHOLE_WEIGHT = 1 << 31
#: Weight of all sources together that have none, as a part of the others.
UNWEIGHTED_PART = 1024
#: Text in each part that a source is dealt into by ranges of hashes; one task orders a part.
PART_CHARS = 4 << 20
#: Slots worked out by one step of a span's outer loop.
FRAME = 256


def square_root_weights(docs: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """(source, weight): the square root of each source's amount of text, which raises small sources and lowers large ones."""
    size = F.sum(F.greatest(F.length(F.col(text)), F.lit(1)).cast("double"))
    return docs.groupBy(F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source")).agg(F.sqrt(size).alias("weight"))


def _weighted(sizes: DataFrame, weights: DataFrame | None) -> DataFrame:
    """(source, size, weight, name): whole weights, and the name each source is scheduled under."""
    if weights is None:
        listed = sizes.withColumn("given", F.col("size").cast("double"))
    else:
        given = weights.groupBy(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")).agg(
            F.sum(F.col("weight").cast("double")).alias("given")
        )
        listed = sizes.join(given, "source", "left")
    listed = listed.withColumn("given", F.when(F.col("given") > 0, F.col("given")))
    totals = listed.agg(
        F.sum("given").alias("total"), F.count(F.when(F.col("given").isNull(), 1)).alias("others")
    )
    whole = F.coalesce(F.col("total"), F.lit(float(UNWEIGHTED_PART)))
    share = F.coalesce("given", whole / UNWEIGHTED_PART / F.col("others")) / whole
    weight = F.greatest(F.round(share * WHOLE_WEIGHT), F.lit(1)).cast("bigint")
    doubling = F.length(F.bin(F.floor(F.lit(WHOLE_WEIGHT) / F.col("weight"))))
    name = F.when(F.col("weight") * LEAST_PART >= WHOLE_WEIGHT, F.concat(F.lit("source "), "source")).otherwise(
        F.concat(F.lit("pool "), doubling)
    )
    return listed.crossJoin(F.broadcast(totals)).select("source", "size", weight.alias("weight")).withColumn("name", name)


def block_times(names: DataFrame) -> DataFrame:
    """(name, turn, release, deadline) of every block, from (name, weight, blocks)."""
    everyone = names.agg(F.collect_list(F.struct("weight", "blocks")).alias("everyone"))  # LEAST_PART and 32 pools at most

    def slot(turn: Column, up: bool) -> Column:
        """How many blocks have passed in all when ``turn`` blocks of this source have, rounded down or up."""
        done = F.filter("everyone", lambda s: s["blocks"] * F.col("weight") <= turn * s["weight"])
        going = F.filter("everyone", lambda s: s["blocks"] * F.col("weight") > turn * s["weight"])
        passed = F.aggregate(done, F.lit(0).cast("bigint"), lambda n, s: n + s["blocks"])
        shared = F.aggregate(going, F.lit(0).cast("bigint"), lambda n, s: n + s["weight"]) * turn
        if up:
            shared = shared + F.col("weight") - 1
        return (passed + F.call_function("div", shared, F.col("weight"))).cast("int")

    turns = names.crossJoin(F.broadcast(everyone)).withColumn(
        "turn", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    )
    return turns.select("name", "turn", slot(F.col("turn"), False).alias("release"), slot(F.col("turn") + 1, True).alias("deadline"))


def _schedule_spans(spans: DataFrame) -> DataFrame:
    """``spans`` with ``order`` (the number of each slot's name) and ``ahead`` (names whose first block of the next span has passed).

    ``early`` lists the names whose first block has passed before the span.
    """
    def step(state: Column, slot: Column) -> Column:
        waiting = F.zip_with("names", state["turns"], lambda name, turn: F.when(
            F.get(name["release"], turn) <= slot, F.get(name["deadline"], turn)
        ))
        chosen = F.array_position(waiting, F.array_min(waiting)).cast("int")
        return F.struct(
            F.transform(state["turns"], lambda turn, i: turn + F.when(i + 1 == chosen, 1).otherwise(0)).alias("turns"),
            F.concat(state["order"], F.array(chosen)).alias("order"),
        )

    def frame(state: Column, first: Column) -> Column:
        slots = F.sequence(first, F.least(first + FRAME, F.col("end")) - 1)
        start = F.struct(state["turns"].alias("turns"), F.array().cast("array<int>").alias("order"))
        done = F.aggregate(slots, start, step)
        return F.struct(done["turns"].alias("turns"), F.concat(state["frames"], F.array(done["order"])).alias("frames"))

    start = F.struct(
        F.transform("names", lambda name: F.array_contains("early", name["name"]).cast("int")).alias("turns"),
        F.array().cast("array<array<int>>").alias("frames"),
    )
    done = pinned(spans.withColumn("done", F.aggregate(F.sequence("begin", F.col("end") - 1, F.lit(FRAME)), start, frame)))
    last = F.zip_with("names", "done.turns", lambda name, turn: F.when(
        (turn > 0) & (F.get(name["deadline"], turn - 1) > F.col("end")), name["name"]
    ))
    return done.select(*spans.columns, F.flatten("done.frames").alias("order"), F.array_compact(last).alias("ahead"))


def earliest_deadline_first(times: DataFrame) -> DataFrame:
    """(name, turn, slot): in each slot, the block with the earliest deadline of all that are released."""
    count = times.count() // SPAN + 1
    touched = F.sequence(F.floor(F.col("release") / SPAN), F.floor((F.col("deadline") - 1) / SPAN))
    windows = times.select("*", F.explode(touched).alias("span")).groupBy("span", "name").agg(
        F.array_sort(F.collect_list(F.struct("turn", "release", "deadline"))).alias("windows")
    )
    begin = (F.col("span") * SPAN).cast("int")
    spans = windows.repartition(count, "span").groupBy("span").agg(
        F.array_sort(F.collect_list(F.struct(
            "name", F.col("windows.turn")[0].alias("first"),
            F.col("windows.release").alias("release"), F.col("windows.deadline").alias("deadline"),
        ))).alias("names"),
        F.max(F.array_max("windows.deadline")).alias("last"),
    ).select(
        "span", "names", begin.alias("begin"), F.least(begin + SPAN, "last").alias("end"),
        F.array().cast("array<string>").alias("early"),
    )
    done = _schedule_spans(spans)
    while count > 1:
        left = done.select((F.col("span") + 1).alias("span"), F.col("ahead").alias("left"))
        wrong = pinned(done.join(left, "span").where("early <> left").select("span", "names", "begin", "end", F.col("left").alias("early")))
        if wrong.isEmpty():
            break
        again = _schedule_spans(wrong.repartition(count, "span"))
        done = pinned(done.join(wrong.select("span"), "span", "left_anti").unionByName(again))

    order = done.select("span", "begin", "names", "early", F.posexplode("order").alias("at", "chosen"))
    chosen = F.element_at("names", F.col("chosen"))
    order = order.select(
        "span", chosen["name"].alias("name"), (F.col("begin") + F.col("at")).alias("slot"),
        (chosen["first"] + F.array_contains("early", chosen["name"]).cast("int")).alias("first"),
    )
    turn = F.row_number().over(Window.partitionBy("span", "name").orderBy("slot")) - 1
    return order.select("name", (F.col("first") + turn).cast("bigint").alias("turn"), "slot")


def _block_slots(parts: DataFrame, weighted: DataFrame, block_chars: int) -> DataFrame:
    """(source, part, before, slots): the slots of the blocks that each part of a source reaches into, in order."""
    reached = F.sequence(F.floor(F.col("before") / block_chars), F.floor((F.col("before") + F.col("size") - 1) / block_chars))
    blocks = F.ceil(F.col("size") / block_chars)
    names = pinned(weighted.groupBy("name").agg(
        F.sum("weight").alias("weight"),
        F.when(F.col("name").startswith("source "), F.sum(blocks)).otherwise(F.ceil(F.sum("size") / block_chars)).alias("blocks"),
    ))
    schedule = pinned(earliest_deadline_first(block_times(names)))

    # Each source of a pool starts at its own point between two deadlines, so that equal ones don't all come at once.
    start = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    pooled = weighted.where("name LIKE 'pool %'").select(
        "source", "name", "weight", start.alias("start"), F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("block")
    )
    pooled = with_position(
        pooled.select("source", "name", "block", ((F.col("block") + F.col("start")) / F.col("weight")).alias("due")),
        ["due", "source", "block"], ["name"],
    )
    # The small blocks of a pool share its slots evenly.
    count = pooled.groupBy("name").agg(F.count(F.lit(1)).alias("count")).join(names, "name")
    pooled = pooled.join(F.broadcast(count), "name").select(
        "source", "block", "name", F.floor((F.col("position") - 1) * F.col("blocks") / F.col("count")).alias("turn")
    )
    alone = schedule.where("name LIKE 'source %'").select(F.expr("substr(name, 8)").alias("source"), F.col("turn").alias("block"), "slot")
    due = pooled.join(schedule, ["name", "turn"]).select("source", "block", "slot").union(alone)
    places = parts.select("source", "part", "before", F.explode(reached).alias("block"))
    return places.join(due, ["source", "block"]).groupBy("source", "part", "before").agg(
        F.array_sort(F.collect_list(F.struct("block", "slot"))).alias("found")
    ).select("source", "part", "before", F.col("found.slot").alias("slots"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | dict[str, float] | None = None,
    source: str = "source",
    text: str = "text",
    id_column: str = "doc_id",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``docs`` with ``mix_block`` (the block's number in its source) and ``mix_slot`` (when it is due).

    Read in order of ``mix_slot``, the corpus holds every source in proportion to its
    weight until it runs out; then the others share its part.  Without weights, sources
    come in proportion to their text.  ``weights`` has the columns ``source`` and
    ``weight``, or is a dictionary.  Every document comes once.  Sources without a
    weight together weigh 1/1024 of the others.  Blocks have ``block_chars``
    characters.  A document longer than a block takes several blocks' time.  Null and empty source names are
    one source; null and empty texts weigh as one character.  Within a source,
    documents come in an order fixed by their ids; equal ids stay together, and rows
    without an id are ordered by their texts.  Other columns stay as they are; ones
    called as the new columns are replaced.
    """
    used = {"id": id_column, "text": text, "source_name": source}
    kept = [c for c in docs.columns if c.lower() not in ("mix_block", "mix_slot")]
    size = F.greatest(F.length(F.col("text")), F.lit(1)).cast("bigint")
    rows = set_aside(docs.select(*[f"`{c}`" for c in kept]), **used).select(
        "*",
        F.coalesce(F.col("source_name").cast("string"), F.lit("")).alias("source"),
        F.xxhash64(F.lit("deal"), "id", F.when(F.col("id").isNull(), F.col("text"))).alias("order"),
        size.alias("size"),
    )
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # Parts are ranges of the order, so that their number doesn't change it.
    upper = F.shiftright("order", 32) + (1 << 31)
    rows = rows.withColumn("part", F.shiftright(upper * F.lit(total // PART_CHARS + 1), 32))

    if isinstance(weights, dict):
        weights = docs.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
    parts = pinned(rows.groupBy("source", "part").agg(F.sum("size").alias("size")))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("source", "part", "size", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    weighted = pinned(_weighted(parts.groupBy("source").agg(F.sum("size").alias("size")), weights))
    slots = _block_slots(before, weighted, block_chars)

    within = Window.partitionBy("source", "part").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    block = F.floor((F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))) / block_chars)
    placed = rows.join(slots, ["source", "part"]).withColumn("block", block)
    slot = F.get("slots", (F.col("block") - F.floor(F.col("before") / block_chars)).cast("int"))
    return placed.select(*restored(kept, **used), F.col("block").alias("mix_block"), slot.alias("mix_slot"))
