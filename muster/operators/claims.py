"""Serial resolution of unique-value claims, computed in parallel rounds.

Requests in ``seq`` order may each claim values of unique keys (a handle, a
chat id) for a member.  Processed one at a time, a request is accepted unless
some earlier *accepted* request of another member claimed one of its values.
That depends on earlier decisions, so it is resolved in rounds: a request is
decided once every earlier claim of another member on its values is decided:

- rejected if one of those earlier claims was accepted;
- accepted if all of them were rejected (or there are none).

The earliest undecided request is always decided, so the rounds end; in
practice two or three rounds decide everything.  Each round is a few
aggregations per (key, value) -- partial aggregation copes with hot values --
and the state is checkpointed between rounds.

A long chain of requests, each waiting for the one before, would need a round for each.  But a
request with one open rival is accepted exactly if the rival isn't.  From the second
round on, such requests point to their rivals, and the pointers are doubled until they lead to a
request that doesn't wait for just one other: a thousand links take ten steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.checkpoints import pinned
from muster.operators.ranking import with_position


def first_claims_win(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """``resolve_claims`` for requests with at most one claim each: the first claim of a value decides whose it is."""
    owners = claims.join(requests, "seq").groupBy("key", "value").agg(F.min_by("member", "seq").alias("_owner"))
    refused = claims.join(owners, ["key", "value"]).join(requests, "seq").where(F.col("member") != F.col("_owner"))
    return requests.join(refused.select("seq", F.lit(False).alias("_refused")), "seq", "left").select(
        "seq", F.coalesce("_refused", F.lit(True)).alias("accepted")
    )


def _lone_rivals(undecided: DataFrame) -> DataFrame:
    """(seq, to) of requests whose undecided claims (seq, key, value, member) have one open rival in all."""
    placed = pinned(with_position(undecided, ["seq"], ["key", "value"]))
    first = placed.where("position <= 3").groupBy("key", "value").agg(F.collect_list(F.struct("seq", "member")).alias("_first"))
    rivals = F.transform(
        F.filter("_first", lambda c: (c["seq"] < F.col("seq")) & (c["member"] != F.col("member"))), lambda c: c["seq"]
    )
    open_rivals = F.array_distinct(F.flatten(F.collect_list(rivals)))  # two keys and two rivals at most
    return (
        placed.join(first, ["key", "value"]).groupBy("seq").agg(open_rivals.alias("_rivals"), F.max("position").alias("_last"))
        .where("size(_rivals) = 1 AND _last <= 3").select("seq", F.get("_rivals", F.lit(0)).alias("to"))
    )


def _follow(pointers: DataFrame) -> DataFrame:
    """(seq, to, opposite): the end of each chain of pointers, and whether it is decided the other way."""
    hops = pinned(pointers.withColumn("opposite", F.lit(True)))
    while True:
        onward = hops.select(F.col("seq").alias("to"), F.col("to").alias("_end"), F.col("opposite").alias("_turn"))
        joined = pinned(hops.join(onward, "to", "left").select(
            "seq", F.coalesce("_end", "to").alias("to"),
            (F.col("opposite") != F.coalesce("_turn", F.lit(False))).alias("opposite"), F.col("_end").isNotNull().alias("_moved"),
        ))
        hops = joined.drop("_moved")
        if joined.where("_moved").isEmpty():
            return hops


def resolve_claims(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """``requests`` (seq, member), ``claims`` (seq, key, value) -> (seq, accepted)."""
    claims = pinned(claims.join(requests.select("seq", "member"), "seq"))
    claimed = claims.select("seq").distinct().withColumn("_has", F.lit(True))
    state = requests.select("seq").join(claimed, "seq", "left").select(
        "seq", F.when(F.col("_has").isNull(), F.lit(True)).cast("boolean").alias("accepted")
    )
    state = pinned(state)
    undecided = state.where(F.col("accepted").isNull()).count()
    first_round = True
    while undecided:
        cl = claims.join(state, "seq")
        owners = (
            cl.where(F.col("accepted"))
            .groupBy("key", "value")
            .agg(F.min("seq").alias("_owner_seq"), F.min("member").alias("_owner"))
        )
        und = cl.where(F.col("accepted").isNull()).groupBy("key", "value", "member").agg(
            F.min("seq").alias("_und")
        )
        first_und = und.groupBy("key", "value").agg(
            F.min_by(F.struct("_und", "member"), F.col("_und")).alias("_f")
        ).select("key", "value", F.col("_f._und").alias("_und1"), F.col("_f.member").alias("_m1"))
        second_und = (
            und.join(first_und, ["key", "value"])
            .where(F.col("member") != F.col("_m1"))
            .groupBy("key", "value")
            .agg(F.min("_und").alias("_und2"))
        )
        pending = (
            cl.where(F.col("accepted").isNull())
            .join(owners, ["key", "value"], "left")
            .join(first_und, ["key", "value"], "left")
            .join(second_und, ["key", "value"], "left")
        )
        other_und = F.when(F.col("_m1") != F.col("member"), F.col("_und1")).otherwise(F.col("_und2"))
        blocked = (
            F.col("_owner").isNotNull()
            & (F.col("_owner") != F.col("member"))
            & (F.col("_owner_seq") < F.col("seq"))
        )
        cleared = ~blocked & (other_und.isNull() | (other_und > F.col("seq")))
        decided = pending.groupBy("seq").agg(
            F.max(blocked.cast("int")).alias("_blocked"), F.min(cleared.cast("int")).alias("_cleared")
        ).select(
            "seq",
            F.when(F.col("_blocked") == 1, F.lit(False))
            .when(F.col("_cleared") == 1, F.lit(True))
            .alias("_new"),
        )
        if not first_round:
            decided = pinned(decided)
            waiting = decided.where(F.col("_new").isNull()).select("seq")
            open_claims = cl.where(F.col("accepted").isNull()).select("seq", "key", "value", "member")
            ends = _follow(_lone_rivals(open_claims).join(waiting, "seq"))
            found = ends.join(decided.select(F.col("seq").alias("to"), F.col("_new").alias("_end")), "to").select(
                "seq", (F.col("_end") != F.col("opposite")).alias("_chained")
            )
            decided = decided.join(found, "seq", "left").select("seq", F.coalesce("_new", "_chained").alias("_new"))
        first_round = False
        state = pinned(
            state.join(decided, "seq", "left").select(
                "seq", F.coalesce("accepted", "_new").alias("accepted")
            )
        )
        before, undecided = undecided, state.where(F.col("accepted").isNull()).count()
        if undecided == before:
            raise RuntimeError(f"{undecided} claims can't be decided; seq must be unique")
    return state
