"""Counts for the overview pages: what members did, and how notifications fared."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from muster import DEFAULT_TZ
from muster.sources.requests import distinct_requests

STATUSES = ("pending", "queued", "sent", "failed")


def member_activity(
    users: DataFrame, user_events: DataFrame, user_achievements: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Per member, how many registrations, badges and notifications they have; 0 where none.

    Each table is counted before it is joined, so that one count can't multiply another.
    """
    counted = {"registrations": user_events, "badges": user_achievements, "notifications": notifications}
    counts = [t.groupBy("user_id").agg(F.count(F.lit(1)).alias(name)) for name, t in counted.items()]
    members = users.select(F.col("id").alias("user_id"))
    joined = reduce(lambda left, right: left.join(right, "user_id", "left"), counts, members)
    return joined.select("user_id", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counted])


def delivery_report(notifications: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local day and type: notifications by status, failures, and the mean seconds from creation to sending."""
    seconds = (F.unix_micros("sent_at") - F.unix_micros("created_at")) / 1_000_000
    return notifications.groupBy(
        F.to_date(F.from_utc_timestamp("created_at", tz)).alias("created_day"), "notification_type"
    ).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES],
        F.sum(F.col("retry_count").cast("bigint")).alias("failures"),
        F.avg(F.when(F.col("status") == "sent", seconds)).alias("mean_seconds"),
    )


def event_attendance(
    requests: DataFrame, events: DataFrame, user_events: DataFrame, outcomes: DataFrame, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Per event and local day, the registrations so far beside the event's counter and seat limit.

    An event's first row has no day: it is the stored state.  One row follows for each
    day on which ``outcomes`` of the register requests granted seats.
    """
    arrived = distinct_requests(requests, ("register",)).select("seq", "received_at")
    day = F.to_date(F.from_utc_timestamp("received_at", tz))
    days = outcomes.where("status = 'SUCCESS'").join(arrived, "seq").groupBy(
        "event_id", day.alias("registration_day")
    ).agg(F.count(F.lit(1)).alias("registrations"))
    # One row a day by now, so an event's window is short however many registered.
    so_far = Window.partitionBy("event_id").orderBy("registration_day")
    days = days.withColumn("_granted", F.sum("registrations").over(so_far))
    stored = user_events.groupBy("event_id").agg(F.count(F.lit(1)).alias("_n"))
    state = events.select(
        F.col("id").alias("event_id"), "participants_limit", F.coalesce("participants_current", F.lit(0)).alias("_counter")
    ).join(stored, "event_id", "left").withColumn("_stored", F.coalesce("_n", F.lit(0)))
    first = state.select(
        "*", F.lit(None).cast("date").alias("registration_day"), F.col("_stored").alias("registrations"), F.lit(0).alias("_granted")
    )
    return first.unionByName(state.join(days, "event_id")).select(
        "event_id", "registration_day", "registrations", (F.col("_stored") + F.col("_granted")).alias("registered"),
        (F.col("_counter") + F.col("_granted")).cast("bigint").alias("counter"), "participants_limit",
    )
