"""Paged listings, answered for a whole table of listing requests at once.

Every listing is an order over a table (optionally per member or per phase).
Rows get dense positions in that order with ``with_position``; each request
asks for positions offset+1 .. offset+limit (at most 100), so requests are
exploded into the positions they want and equi-joined to the ranked rows.
Only the (member, phase) combinations that some request names are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.checkpoints import pinned
from muster.functions import jsonbody as J
from muster.functions import paging as P
from muster.functions.schedule import Clock, is_ongoing, is_past, is_upcoming
from muster.operators.page_ranges import rows_at
from muster.operators.ranking import with_position
from muster.operators.views import ACHIEVEMENT_VIEW_COLUMNS
from muster.sources.requests import distinct_requests, with_body

LIST_OPS = (
    "list_user_events", "list_events", "list_user_achievements", "list_achievements", "list_users",
)
PER_MEMBER_OPS = ("list_user_events", "list_user_achievements")
FILTER_OPS = ("list_user_events", "list_events")


def normalize_list_requests(requests: DataFrame, ops: tuple[str, ...] = LIST_OPS) -> DataFrame:
    """Valid page, limit, offset, phase filter and sort for every listing request."""
    r = with_body(distinct_requests(requests, ops))
    v = F.col("_v")
    page = P.page_number(J.jtext(v, "page"))
    limit = P.page_limit(J.jtext(v, "limit"))
    flt = P.phase_name(J.jtext(v, "filter"))
    op = F.col("op")
    uses_filter = op.isin(*FILTER_OPS)
    return r.select(
        "seq",
        "op",
        F.when(op.isin(*PER_MEMBER_OPS), F.col("target_id")).alias("user_id"),
        page.alias("page"),
        limit.alias("limit"),
        P.page_offset(page, limit).alias("offset"),
        F.when(uses_filter, flt).alias("filter"),
        F.when(op == "list_users", P.sort_name(J.jtext(v, "sort"))).alias("sort"),
        F.when(uses_filter & ~flt.isin(*P.FILTERS), F.lit("BAD_FILTER")).alias("error"),
    )


def wanted_positions(reqs: DataFrame) -> DataFrame:
    """One row per (request, position) the request's page covers."""
    return reqs.withColumn(
        "position",
        F.explode(F.sequence(F.col("offset") + 1, F.col("offset") + F.col("limit"))),
    )


def phase_rows(events: DataFrame, clock: Clock) -> DataFrame:
    """Each event once under 'all' and once under every phase it is in."""
    date, start, end = F.col("event_date"), F.col("start_time"), F.col("end_time")
    phases = F.array_compact(
        F.array(
            F.lit("all"),
            F.when(is_past(clock, date, start, end), F.lit("past")),
            F.when(is_ongoing(clock, date, start, end), F.lit("ongoing")),
            F.when(is_upcoming(clock, date, start, end), F.lit("upcoming")),
        )
    )
    return events.withColumn("filter", F.explode(phases))


def schedule_order() -> list[Column]:
    """Date, then start time (unset last), then id."""
    return [F.col("event_date").asc(), F.col("start_time").asc_nulls_last(), F.col("event_id").asc()]


def _page_rows(wanted: DataFrame, ranked: DataFrame, keys: list[str]) -> DataFrame:
    return wanted.join(ranked, [*keys, "position"]).withColumn(
        "position", F.col("position").cast("int")
    )


def events_by_phase(requests: DataFrame, events: DataFrame, clock: Clock | None = None) -> DataFrame:
    """Each event listing request's page of events in its phase, by date and start time."""
    clock = clock or Clock()
    reqs = normalize_list_requests(requests, ("list_events",)).where(F.col("error").isNull())
    wanted = wanted_positions(reqs).select("seq", "filter", "position")
    rows = phase_rows(
        events.select(F.col("id").alias("event_id"), "event_date", "start_time", "end_time"), clock
    ).join(reqs.select("filter").distinct(), "filter", "left_semi")
    ranked = with_position(rows, schedule_order(), ["filter"]).select("filter", "position", "event_id")
    return _page_rows(wanted, ranked, ["filter"]).select("seq", "position", "event_id")


def user_events_page(
    requests: DataFrame, user_events: DataFrame, events: DataFrame, clock: Clock | None = None
) -> DataFrame:
    """Each member's registered events in the requested phase, paged."""
    clock = clock or Clock()
    reqs = normalize_list_requests(requests, ("list_user_events",)).where(
        F.col("error").isNull() & F.col("user_id").isNotNull()
    )
    wanted = wanted_positions(reqs).select("seq", "user_id", "filter", "position")
    asked = reqs.select("user_id").distinct()
    regs = user_events.select("user_id", "event_id").join(asked, "user_id", "left_semi").join(
        events.select(F.col("id").alias("event_id"), "event_date", "start_time", "end_time"),
        "event_id",
    )
    rows = phase_rows(regs, clock).join(
        reqs.select("user_id", "filter").distinct(), ["user_id", "filter"], "left_semi"
    )
    ranked = with_position(rows, schedule_order(), ["user_id", "filter"]).select(
        "user_id", "filter", "position", "event_id"
    )
    return _page_rows(wanted, ranked, ["user_id", "filter"]).select("seq", "position", "event_id")


def user_achievements_page(
    requests: DataFrame, user_achievements: DataFrame, achievements: DataFrame
) -> DataFrame:
    """Each member's badges, newest award first, paged, with the catalogue fields."""
    reqs = normalize_list_requests(requests, ("list_user_achievements",)).where(
        F.col("user_id").isNotNull()
    )
    wanted = wanted_positions(reqs).select("seq", "user_id", "position")
    catalogue = achievements.select(F.col("id").alias("achievement_id"))
    rows = (
        user_achievements.select("user_id", "achievement_id", "awarded_at")
        .join(catalogue, "achievement_id")
        .join(reqs.select("user_id").distinct(), "user_id", "left_semi")
    )
    order = [F.col("awarded_at").desc_nulls_first(), F.col("achievement_id").asc()]
    ranked = with_position(rows, order, ["user_id"]).select("user_id", "position", "achievement_id")
    page = _page_rows(wanted, ranked, ["user_id"])
    fields = achievements.select(F.col("id").alias("achievement_id"), *ACHIEVEMENT_VIEW_COLUMNS[1:])
    return page.join(fields, "achievement_id").select(
        "seq", "position", "achievement_id", *ACHIEVEMENT_VIEW_COLUMNS[1:]
    )


def _keyed_orders(df: DataFrame, group: str, keys: dict[str, list[Column]]) -> DataFrame:
    """Stack one copy of ``df`` per named order with generic sort-key columns.

    Each order is (null flag, text key, number key, date key); unused keys are
    NULL so one global sort serves every order.
    """
    parts = []
    for name, (null_flag, text_key, num_key, date_key) in keys.items():
        parts.append(
            df.select(
                "*",
                F.lit(name).alias(group),
                null_flag.cast("int").alias("_k0"),
                text_key.cast("string").alias("_k1"),
                num_key.cast("bigint").alias("_k2"),
                date_key.cast("date").alias("_k3"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


GENERIC_KEYS = ("_k0", "_k1", "_k2", "_k3")


def _generic_order() -> list[Column]:
    return [F.col(c).asc() for c in GENERIC_KEYS]


def _none() -> Column:
    return F.lit(None)


def user_orders(users: DataFrame) -> DataFrame:
    """Every member once under each order: name, role, rating or id."""
    role_null = F.col("role").isNull()
    rating_known = F.col("rating").isNotNull()
    return _keyed_orders(
        users.select(F.col("id").alias("user_id"), "full_name", "role", "rating"),
        "sort",
        {
            "name": [F.lit(0), F.col("full_name"), _none(), _none()],
            # role ascending, unknown roles last
            "role": [role_null, F.col("role"), _none(), _none()],
            # rating descending, unrated members first
            "rating": [rating_known, _none(), -F.col("rating").cast("bigint"), _none()],
            "id": [F.lit(0), _none(), _none(), _none()],
        },
    ).select("sort", *GENERIC_KEYS, "user_id")


def list_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Each member listing request's page of member ids; only members near a wanted page are sorted."""
    reqs = pinned(normalize_list_requests(requests, ("list_users",)).select("seq", "sort", "offset", "limit"))
    wanted = wanted_positions(reqs).select("seq", "sort", "position")
    members = user_orders(users).join(reqs.select("sort").distinct(), "sort", "left_semi")
    page = rows_at(members, [*GENERIC_KEYS, "user_id"], "sort", wanted)
    return page.select("seq", F.col("position").cast("int").alias("position"), "user_id")


def list_events(events: DataFrame) -> DataFrame:
    """Every event numbered in each fixed order: by id, by date, by title."""
    stacked = _keyed_orders(
        events.select(F.col("id").alias("event_id"), "event_date", "title"),
        "order_by",
        {
            "id": [F.lit(0), _none(), _none(), _none()],
            "date": [F.lit(0), _none(), _none(), F.col("event_date")],
            "title": [F.col("title").isNull(), F.col("title"), _none(), _none()],
        },
    )
    return with_position(stacked, [*_generic_order(), F.col("event_id").asc()], ["order_by"]).select(
        "order_by", "position", "event_id"
    )


def events_by_creator(events: DataFrame) -> DataFrame:
    """Each creator's events, latest date first, numbered for paging."""
    rows = events.select("created_by", F.col("id").alias("event_id"), "event_date")
    order = [F.col("event_date").desc(), F.col("event_id").asc()]
    return with_position(rows, order, ["created_by"]).select("created_by", "position", "event_id")


def list_achievements(requests: DataFrame, achievements: DataFrame) -> DataFrame:
    """Each catalogue listing request's page of badges by id."""
    reqs = normalize_list_requests(requests, ("list_achievements",))
    wanted = wanted_positions(reqs).select("seq", "position")
    ranked = with_position(achievements.select(*ACHIEVEMENT_VIEW_COLUMNS), [F.col("id").asc()])
    return (
        _page_rows(wanted, ranked, [])
        .withColumnRenamed("id", "achievement_id")
        .select("seq", "position", "achievement_id", *ACHIEVEMENT_VIEW_COLUMNS[1:])
    )


def list_news(news: DataFrame) -> DataFrame:
    """All articles numbered newest creation first (undated first), then by id."""
    order = [F.col("created_at").desc_nulls_first(), F.col("id").asc()]
    return with_position(news, order).select(
        "position", "id", "title", "short_description", "full_description", "news_date",
        "created_at", "created_by",
    )
