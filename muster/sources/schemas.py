"""Declared schemas of the stored tables.

Ids are 64-bit, times of day are microseconds since midnight, ``news.news_date``
has no zone and every other instant is a UTC timestamp.
"""

from __future__ import annotations

SCHEMAS: dict[str, str] = {
    "users": (
        "id BIGINT, full_name STRING, gender STRING, direction_vector STRING, "
        "study_group STRING, rating INT, visited_events_count INT, phone_number STRING, "
        "telegram STRING, avatar_url STRING, join_date TIMESTAMP, role STRING, "
        "telegram_id BIGINT"
    ),
    "club_events": (
        "id BIGINT, event_date DATE, start_time BIGINT, end_time BIGINT, title STRING, "
        "audience STRING, weight INT, participants_limit INT, participants_current INT, "
        "created_by BIGINT"
    ),
    "user_events": "user_id BIGINT, event_id BIGINT, attended BOOLEAN",
    "achievements": (
        "id BIGINT, achivements_name STRING, icon_name STRING, description STRING, "
        "condition_type STRING, condition_value INT, created_at TIMESTAMP"
    ),
    "user_achievements": (
        "user_id BIGINT, achievement_id BIGINT, awarded_at TIMESTAMP, awarded_by BIGINT"
    ),
    "news": (
        "id BIGINT, title STRING, short_description STRING, full_description STRING, "
        "news_date TIMESTAMP_NTZ, created_at TIMESTAMP, created_by BIGINT"
    ),
    "notifications": (
        "id BIGINT, user_id BIGINT, event_id BIGINT, notification_type STRING, "
        "message_text STRING, status STRING, retry_count INT, last_error STRING, "
        "created_at TIMESTAMP, queued_at TIMESTAMP, sent_at TIMESTAMP"
    ),
    "subscriptions": "tg_user_id BIGINT, notify_enabled BOOLEAN",
    "login_codes": "code STRING, user_id BIGINT, issued_at TIMESTAMP",
    "bot_updates": (
        "update_id BIGINT, at TIMESTAMP, tg_user_id BIGINT, username STRING, kind STRING, "
        "phone_number STRING, text STRING"
    ),
    "roster_rows": "path STRING, sheet_row INT, cells ARRAY<STRING>",
    "requests": (
        "seq BIGINT, received_at TIMESTAMP, op STRING, actor_id BIGINT, actor_role STRING, "
        "target_id BIGINT, body STRING"
    ),
}

# Tables with a single-column primary key named ``id``.
ID_TABLES = ("users", "club_events", "achievements", "news", "notifications")
