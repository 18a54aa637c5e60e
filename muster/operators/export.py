"""JSON pages as the API returns them, one document per listing request.

A page holds at most 100 items, so each request's items are gathered with a
bounded ``collect_list`` and sorted by position inside the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.operators import listings as L
from muster.operators.views import ACHIEVEMENT_VIEW_COLUMNS, EVENT_VIEW_COLUMNS, event_view, user_view

RFC3339_UTC = "yyyy-MM-dd'T'HH:mm:ssXXX"
USER_JSON_KEYS = [
    "id", "full_name", "gender", "direction_vector", "study_group", "rating", "visited_events_count",
    "phone_number", "telegram", "avatar_url", "role", "join_date",
]


def rfc3339_utc(ts) -> F.Column:
    """An instant as RFC 3339 in UTC, fraction without trailing zeros (none when zero)."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    base = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.format_string("%06d", F.pmod(F.unix_micros(ts), F.lit(1_000_000)))
    frac = F.regexp_replace(micros, "0+$", "")
    return F.when(ts.isNotNull(), F.concat(base, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")), F.lit("Z")))


def _documents(reqs: DataFrame, page: DataFrame, items: DataFrame, list_key: str, keep_nulls: bool, fields) -> DataFrame:
    """``{"<list_key>": [...], "pagination": {page, limit, offset}}`` per request."""
    rows = page.join(items, "id").select("seq", F.struct("position", F.struct(*fields).alias("item")).alias("_p"))
    grouped = rows.groupBy("seq").agg(F.array_sort(F.collect_list("_p")).alias("_items"))
    docs = reqs.join(grouped, "seq", "left")
    item_list = F.transform(F.coalesce(F.col("_items"), F.array_sort(F.array().cast(grouped.schema["_items"].dataType))), lambda p: p["item"])
    doc = F.struct(
        item_list.alias(list_key),
        F.struct("page", "limit", "offset").alias("pagination"),
    )
    options = {"ignoreNullFields": "false" if keep_nulls else "true", "timestampFormat": RFC3339_UTC, "timeZone": "UTC"}
    return docs.select("seq", F.to_json(doc, options).alias("json"))


def export_pages(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Member listing pages; NULL fields are omitted from each member."""
    reqs = L.normalize_list_requests(requests, ("list_users",))
    page = L.list_users(requests, users).withColumnRenamed("user_id", "id")
    items = user_view(users).withColumn("join_date", rfc3339_utc(F.col("join_date")))
    return _documents(reqs, page, items, "users", False, USER_JSON_KEYS)


def export_event_pages(requests: DataFrame, events: DataFrame, clock=None) -> DataFrame:
    reqs = L.normalize_list_requests(requests, ("list_events",)).where(F.col("error").isNull())
    page = L.events_by_phase(requests, events, clock).withColumnRenamed("event_id", "id")
    return _documents(reqs, page, event_view(events), "events", True, EVENT_VIEW_COLUMNS)


def export_achievement_pages(requests: DataFrame, achievements: DataFrame) -> DataFrame:
    reqs = L.normalize_list_requests(requests, ("list_achievements",))
    page = L.list_achievements(requests, achievements).select("seq", "position", F.col("achievement_id").alias("id"))
    return _documents(reqs, page, achievements.select(*ACHIEVEMENT_VIEW_COLUMNS), "achievements", True,
                      ACHIEVEMENT_VIEW_COLUMNS)
