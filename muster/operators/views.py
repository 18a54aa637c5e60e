"""Public views of members, events and badges, as the API shows them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.schedule import time_text

USER_VIEW_COLUMNS = [
    "id", "full_name", "gender", "direction_vector", "study_group", "rating",
    "visited_events_count", "phone_number", "telegram", "avatar_url", "join_date", "role",
]
EVENT_VIEW_COLUMNS = [
    "id", "event_date", "start_time", "end_time", "title", "audience", "weight",
    "participants_limit", "participants_current", "created_by",
]
ACHIEVEMENT_VIEW_COLUMNS = [
    "id", "achivements_name", "icon_name", "description", "condition_type", "condition_value",
]


def user_view(users: DataFrame) -> DataFrame:
    """Missing rating and visit count read 0, missing role ''; the chat id is private."""
    return users.select(
        "id", "full_name", "gender", "direction_vector", "study_group",
        F.coalesce("rating", F.lit(0)).alias("rating"),
        F.coalesce("visited_events_count", F.lit(0)).alias("visited_events_count"),
        "phone_number", "telegram", "avatar_url", "join_date",
        F.coalesce("role", F.lit("")).alias("role"),
    )


def event_view(events: DataFrame) -> DataFrame:
    """Date as dd.MM.yyyy, times as HH:mm, missing text '' and missing numbers 0."""
    return events.select(
        "id",
        F.date_format("event_date", "dd.MM.yyyy").alias("event_date"),
        time_text(F.col("start_time")).alias("start_time"),
        time_text(F.col("end_time")).alias("end_time"),
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("audience", F.lit("")).alias("audience"),
        F.coalesce("weight", F.lit(0)).alias("weight"),
        F.coalesce("participants_limit", F.lit(0)).alias("participants_limit"),
        F.coalesce("participants_current", F.lit(0)).alias("participants_current"),
        "created_by",
    )


def achievement_view(achievements: DataFrame) -> DataFrame:
    """Every catalogue field but the creation time; missing conditions stay NULL."""
    return achievements.select(*ACHIEVEMENT_VIEW_COLUMNS)
