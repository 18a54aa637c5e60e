"""Listing jobs over a table folder: each takes (spark, folder) plus the clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muster import DEFAULT_AS_OF, DEFAULT_TZ
from muster.functions.schedule import Clock
from muster.operators import listings as L
from muster.operators import views as V
from muster.sources.tables import Tables


def normalize_list_requests(spark: SparkSession, folder: str) -> DataFrame:
    return L.normalize_list_requests(Tables(spark, folder).requests)


def events_by_phase(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ
) -> DataFrame:
    t = Tables(spark, folder)
    return L.events_by_phase(t.requests, t.club_events, Clock(as_of, tz))


def user_events_page(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ
) -> DataFrame:
    t = Tables(spark, folder)
    return L.user_events_page(t.requests, t.user_events, t.club_events, Clock(as_of, tz))


def user_achievements_page(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.user_achievements_page(t.requests, t.user_achievements, t.achievements)


def list_users(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.list_users(t.requests, t.users)


def list_events(spark: SparkSession, folder: str) -> DataFrame:
    return L.list_events(Tables(spark, folder).club_events)


def events_by_creator(spark: SparkSession, folder: str) -> DataFrame:
    return L.events_by_creator(Tables(spark, folder).club_events)


def list_achievements(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.list_achievements(t.requests, t.achievements)


def list_news(spark: SparkSession, folder: str) -> DataFrame:
    return L.list_news(Tables(spark, folder).news)


def user_view(spark: SparkSession, folder: str) -> DataFrame:
    return V.user_view(Tables(spark, folder).users)


def event_view(spark: SparkSession, folder: str) -> DataFrame:
    return V.event_view(Tables(spark, folder).club_events)


def achievement_view(spark: SparkSession, folder: str) -> DataFrame:
    return V.achievement_view(Tables(spark, folder).achievements)
