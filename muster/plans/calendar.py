"""Calendar, registration, badge and article jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muster import DEFAULT_AS_OF, DEFAULT_TZ
from muster.checkpoints import pinned
from muster.functions.schedule import Clock
from muster.operators import catalog as G
from muster.operators import registration as R
from muster.operators import reports
from muster.plans.output import stored
from muster.sources.tables import Tables


def event_phases(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    from pyspark.sql import functions as F

    from muster.functions.schedule import is_ongoing, is_open, is_past, is_upcoming

    clock = Clock(as_of, tz)
    e = Tables(spark, folder).club_events
    args = (F.col("event_date"), F.col("start_time"), F.col("end_time"))
    return e.select(
        "id",
        is_past(clock, *args).alias("past"),
        is_ongoing(clock, *args).alias("ongoing"),
        is_upcoming(clock, *args).alias("upcoming"),
        is_open(clock, *args).alias("open"),
    )


def register_for_events(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    t = Tables(spark, folder)
    return R.register_for_events(t.requests, t.club_events, t.users, t.user_events, Clock(as_of, tz))


def process_registrations(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ, out: str | None = None
) -> DataFrame:
    t = Tables(spark, folder)
    statuses = pinned(register_for_events(spark, folder, as_of, tz).drop("added"))
    return stored(
        statuses, out, user_events=t.user_events.unionByName(R.new_registrations(statuses)),
        club_events=R.raise_counters(t.club_events, statuses),
    )


def participant_counts(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    t = Tables(spark, folder)
    return R.participant_counts(t.club_events, register_for_events(spark, folder, as_of, tz))


def reconcile_participant_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.reconcile_participant_counts(t.club_events, t.user_events)


def event_attendance(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    t = Tables(spark, folder)
    return reports.event_attendance(t.requests, t.club_events, t.user_events, register_for_events(spark, folder, as_of, tz), tz)


def create_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    outcomes, created = G.create_events(t.requests, t.users, t.club_events)
    return stored(outcomes, out, club_events=t.club_events.unionByName(created))


def patch_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    outcomes, club_events = G.patch_events(t.requests, t.club_events)
    return stored(outcomes, out, club_events=club_events)


def delete_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    outcomes, events, notifications = G.delete_events(t.requests, t.club_events, t.user_events, t.notifications)
    return stored(outcomes, out, club_events=events, notifications=notifications)


def create_achievements(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    outcomes, created = G.create_achievements(t.requests, t.achievements)
    return stored(outcomes, out, achievements=t.achievements.unionByName(created))


def delete_achievements(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    outcomes, achievements = G.delete_achievements(t.requests, t.achievements, t.user_achievements)
    return stored(outcomes, out, achievements=achievements)


def award_achievements(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    outcomes, created = G.award_achievements(t.requests, t.users, t.achievements, t.user_achievements)
    return stored(outcomes, out, user_achievements=t.user_achievements.unionByName(created))


def create_news(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    outcomes, created = G.create_news(t.requests, t.users, t.news)
    return stored(outcomes, out, news=t.news.unionByName(created))


def replace_news(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    outcomes, news = G.replace_news(t.requests, t.news)
    return stored(outcomes, out, news=news)


def delete_news(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    outcomes, news = G.delete_news(t.requests, t.news)
    return stored(outcomes, out, news=news)
