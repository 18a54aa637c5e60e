"""First-come seat allocation for event registration requests.

A request is a *candidate* when the event is open, the member exists, the pair
is not registered yet and it is the pair's first request by ``seq``.  An event
with ``vacancies = participants_limit - coalesce(participants_current, 0)``
grants its first ``vacancies`` candidates.  Every request's status depends on
the number of candidates before it (``taken``); ``taken < vacancies`` holds
exactly for requests up to the seq of the event's last granted candidate (the
*cutoff*).  So candidates are ranked per event with the skew-proof ranking, the
cutoff is one row per event, and no window ever holds a whole event: one event
may receive a third of all requests.

Statuses, first that applies: UNAUTHORIZED (no caller), NOT_FOUND (no event),
REGISTRATION_CLOSED, NO_VACANCY, FK_VIOLATION (no member), SUCCESS,
ALREADY_REGISTERED.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.schedule import Clock, is_open
from muster.operators.ranking import with_position
from muster.sources.requests import distinct_requests


def register_requests(requests: DataFrame) -> DataFrame:
    """(seq, user_id, event_id) of every register request: caller registers for target."""
    return distinct_requests(requests, ("register",)).select(
        "seq", F.col("actor_id").alias("user_id"), F.col("target_id").alias("event_id")
    )


def allocate_seats(
    regs: DataFrame,
    events: DataFrame,
    users: DataFrame,
    user_events: DataFrame,
    clock: Clock | None = None,
) -> DataFrame:
    """Status per (seq, user_id, event_id) request, plus ``added`` for granted seats."""
    clock = clock or Clock()
    ev = events.select(
        F.col("id").alias("event_id"),
        is_open(clock, F.col("event_date"), F.col("start_time"), F.col("end_time")).alias("_open"),
        (F.col("participants_limit") - F.coalesce("participants_current", F.lit(0))).alias("_vacancies"),
        F.lit(True).alias("_event"),
    )
    members = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_member"))
    registered = user_events.select("user_id", "event_id", F.lit(True).alias("_registered")).dropDuplicates(
        ["user_id", "event_id"]
    )
    first = regs.where(F.col("user_id").isNotNull()).groupBy("user_id", "event_id").agg(
        F.min("seq").alias("_first_seq")
    )
    r = (
        regs.join(ev, "event_id", "left")
        .join(members, "user_id", "left")
        .join(registered, ["user_id", "event_id"], "left")
        .join(first, ["user_id", "event_id"], "left")
    )
    candidate = (
        F.col("user_id").isNotNull()
        & F.coalesce("_open", F.lit(False))
        & F.coalesce("_member", F.lit(False))
        & F.col("_registered").isNull()
        & (F.col("seq") == F.col("_first_seq"))
    )
    r = r.withColumn("_candidate", candidate)

    # Rank candidates within their event by seq; the last granted one per event
    # is the cutoff.
    ranked = with_position(
        r.where("_candidate").select("event_id", "seq", "_vacancies"), [F.col("seq").asc()], ["event_id"]
    )
    cutoffs = ranked.where(F.col("position") == F.col("_vacancies")).select(
        "event_id", F.col("seq").alias("_cutoff")
    )
    granted = ranked.where(F.col("position") <= F.col("_vacancies")).select(
        "seq", F.lit(True).alias("_granted")
    )
    r = r.join(cutoffs, "event_id", "left").join(granted, "seq", "left")

    # taken < vacancies  <=>  vacancies > 0 and (fewer candidates than vacancies,
    # or this request is not after the last granted candidate).
    room = (F.col("_vacancies") > 0) & (F.col("_cutoff").isNull() | (F.col("seq") <= F.col("_cutoff")))
    status = (
        F.when(F.col("user_id").isNull(), F.lit("UNAUTHORIZED"))
        .when(F.col("_event").isNull(), F.lit("NOT_FOUND"))
        .when(~F.col("_open"), F.lit("REGISTRATION_CLOSED"))
        .when(~F.coalesce(room, F.lit(False)), F.lit("NO_VACANCY"))
        .when(F.col("_member").isNull(), F.lit("FK_VIOLATION"))
        .when(F.col("_candidate") & F.col("_granted").isNotNull(), F.lit("SUCCESS"))
        .otherwise(F.lit("ALREADY_REGISTERED"))
    )
    return r.select(
        "seq", "user_id", "event_id", status.alias("status"), (status == "SUCCESS").alias("added")
    )


def register_for_events(requests, events, users, user_events, clock: Clock | None = None) -> DataFrame:
    return allocate_seats(register_requests(requests), events, users, user_events, clock)


def new_registrations(outcomes: DataFrame) -> DataFrame:
    """user_events rows granted by a batch of outcomes."""
    return outcomes.where(F.col("status") == "SUCCESS").select(
        "user_id", "event_id", F.lit(False).alias("attended")
    )


def participant_counts(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each event's stored counter raised by the seats granted in a batch."""
    granted = outcomes.where(F.col("status") == "SUCCESS").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("granted")
    )
    return _raised(events, granted)


def _raised(events: DataFrame, granted: DataFrame) -> DataFrame:
    """(id, participants_current, granted) after adding (event_id, granted)."""
    out = events.select("id", "participants_current").join(
        granted.withColumnRenamed("event_id", "id"), "id", "left"
    )
    g = F.coalesce("granted", F.lit(0)).cast("bigint")
    current = F.when(
        g > 0, (F.coalesce("participants_current", F.lit(0)) + g).cast("int")
    ).otherwise(F.col("participants_current"))
    return out.select("id", current.alias("participants_current"), g.alias("granted"))


def raise_counters(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The events table with participant counters raised by the seats granted in a batch."""
    granted = outcomes.where(F.col("status") == "SUCCESS").groupBy("event_id").agg(F.count(F.lit(1)).alias("granted"))
    return add_granted(events, granted)


def add_granted(events: DataFrame, granted: DataFrame) -> DataFrame:
    """The events table with participant counters raised by (event_id, granted)."""
    counts = _raised(events, granted).select("id", F.col("participants_current").alias("_pc"))
    cols = [F.col("_pc").alias(c) if c == "participants_current" else F.col(c) for c in events.columns]
    return events.join(counts, "id", "left").select(*cols)


def reconcile_participant_counts(events: DataFrame, user_events: DataFrame) -> DataFrame:
    """Events whose stored counter is NULL, disagrees with registrations or exceeds the limit."""
    actual = user_events.groupBy("event_id").agg(F.count(F.lit(1)).alias("actual"))
    out = events.select(
        F.col("id").alias("event_id"), F.col("participants_current").alias("stored"), "participants_limit"
    ).join(actual, "event_id", "left").withColumn("actual", F.coalesce("actual", F.lit(0)).cast("bigint"))
    reason = (
        F.when(F.col("stored").isNull(), F.lit("NULL_COUNTER"))
        .when(F.col("stored") != F.col("actual"), F.lit("MISMATCH"))
        .when(F.col("participants_limit").isNotNull() & (F.col("stored") > F.col("participants_limit")), F.lit("OVER_LIMIT"))
    )
    return out.select("event_id", "stored", "actual", "participants_limit", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
