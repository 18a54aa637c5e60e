"""Outbox, chat bot and code exchange jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muster.operators import chatbot as B
from muster.operators import outbox as O
from muster.operators import reports
from muster.plans.output import stored
from muster.sources.tables import Tables


def create_notifications(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    outcomes, created = O.create_notifications(t.requests, t.users, t.club_events, t.notifications)
    return stored(outcomes, out, notifications=t.notifications.unionByName(created))


def assign_defaults(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return O.assign_defaults(t.requests, t.users, t.club_events, t.notifications)


def mark_queued(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    outcomes, notifications = O.single_action(t.requests, t.notifications, "mark_queued")
    return stored(outcomes, out, notifications=notifications)


def mark_sent(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    outcomes, notifications = O.single_action(t.requests, t.notifications, "mark_sent")
    return stored(outcomes, out, notifications=notifications)


def retry_failed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    outcomes, notifications = O.single_action(t.requests, t.notifications, "retry_failed")
    return stored(outcomes, out, notifications=notifications)


def mark_failed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    outcomes, notifications = O.mark_failed(t.requests, t.notifications)
    return stored(outcomes, out, notifications=notifications)


def apply_notification_actions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    outcomes, notifications = O.apply_notification_actions(t.requests, t.notifications)
    return stored(outcomes, out, notifications=notifications)


def pending_batch(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return O.pending_batch(Tables(spark, folder).notifications, n)


def fan_out(spark: SparkSession, folder: str, cursor: int | None = None) -> DataFrame:
    t = Tables(spark, folder)
    n = t.notifications
    return O.fan_out(n, t.subscriptions, O.default_cursor(n) if cursor is None else cursor)


def advance_cursor(spark: SparkSession, folder: str, cursor: int | None = None) -> DataFrame:
    n = Tables(spark, folder).notifications
    return O.advance_cursor(n, O.default_cursor(n) if cursor is None else cursor)


def upsert_subscriptions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    merged = B.upsert_subscriptions(t.subscriptions, t.bot_updates)
    return stored(merged, out, subscriptions=merged.drop("changed"))


def redeem_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.redeem_codes(t.login_codes, B.redemptions(t.requests))


def member_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.member_activity(t.users, t.user_events, t.user_achievements, t.notifications)


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivery_report(Tables(spark, folder).notifications)
