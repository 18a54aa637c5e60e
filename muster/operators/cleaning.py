"""Cleaning jobs: each appends a cleaned value and, where it can fail, a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions import jsonbody as J
from muster.functions.handles import bot_handle, handle_reason, strip_one_at
from muster.functions.phones import lenient_phone, strict_phone, strict_phone_reason
from muster.functions.schedule import parse_date_text, parse_time_text
from muster.functions.text import is_blank
from muster.sources.requests import distinct_requests, with_body


def clean_phones(users: DataFrame) -> DataFrame:
    """Every member phone strictly cleaned to 8XXXXXXXXXX, or the first failing rule."""
    raw = F.col("phone_number")
    return users.select(
        "id", raw.alias("raw"), strict_phone(raw).alias("phone"), strict_phone_reason(raw).alias("reason")
    )


def clean_phones_lenient(bot_updates: DataFrame) -> DataFrame:
    """Phones of contacts shared with the bot, digits only, leading 7 made 8."""
    contacts = bot_updates.where(F.col("kind") == "contact").dropDuplicates(["update_id"])
    return contacts.select(
        "update_id", F.col("phone_number").alias("raw"), lenient_phone(F.col("phone_number")).alias("phone")
    )


def check_handles(users: DataFrame) -> DataFrame:
    """Every stored chat handle checked by the handle rules."""
    handle = strip_one_at(F.col("telegram"))
    reason = handle_reason(handle)
    return users.select("id", handle.alias("handle"), reason.isNull().alias("valid"), reason.alias("reason"))


def clean_handles(bot_updates: DataFrame) -> DataFrame:
    """Handles sent to the bot: leading '@' removed, then surrounding white space."""
    return bot_updates.dropDuplicates(["update_id"]).select(
        "update_id", "username", bot_handle(F.col("username")).alias("handle")
    )


SCHEDULE_FIELDS = ("event_date", "start_time", "end_time")


def schedule_values(v) -> dict:
    """Parsed schedule fields of a request body and whether each one is invalid.

    A missing or JSON-null field is NULL and valid; a present field must be a
    string in the expected form.
    """
    out = {}
    for field in SCHEDULE_FIELDS:
        text = J.jstring(v, field)
        parsed = parse_date_text(text) if field == "event_date" else parse_time_text(text)
        invalid = ~J.jabsent(v, field) & parsed.isNull()
        out[field] = (F.when(~invalid, parsed), invalid)
    return out


def first_invalid_schedule_field(values: dict):
    chain = None
    for field in SCHEDULE_FIELDS:
        _, invalid = values[field]
        chain = F.when(invalid, F.lit(field)) if chain is None else chain.when(invalid, F.lit(field))
    return chain


def parse_schedule(requests: DataFrame) -> DataFrame:
    """Dates and times of event create and patch requests, with the first invalid field."""
    r = with_body(distinct_requests(requests, ("create_event", "patch_event"))).where("_ok")
    values = schedule_values(F.col("_v"))
    return r.select(
        "seq",
        values["event_date"][0].alias("event_date"),
        values["start_time"][0].alias("start_time"),
        values["end_time"][0].alias("end_time"),
        first_invalid_schedule_field(values).alias("error"),
    )


REQUIRED_FIELDS = {
    "create_user": ("full_name", "telegram", "phone_number"),
    "create_achievement": ("achivements_name", "icon_name", "description"),
}


def blank_field(v, fields) -> F.Column:
    """First field that is missing, null, not a string or only white space."""
    chain = None
    for field in fields:
        blank = is_blank(J.jstring(v, field))
        chain = F.when(blank, F.lit(field)) if chain is None else chain.when(blank, F.lit(field))
    return chain


def required_field_errors(requests: DataFrame) -> DataFrame:
    """The first blank required field of each member and badge create request."""
    r = with_body(distinct_requests(requests, tuple(REQUIRED_FIELDS))).where("_ok")
    v = F.col("_v")
    field = F.when(F.col("op") == "create_user", blank_field(v, REQUIRED_FIELDS["create_user"])).otherwise(
        blank_field(v, REQUIRED_FIELDS["create_achievement"])
    )
    return r.select("seq", "op", field.alias("field")).where(F.col("field").isNotNull())


def authorize_patches(requests: DataFrame) -> DataFrame:
    """May the caller change the target member: admins and the member themself."""
    r = distinct_requests(requests, ("patch_user",))
    return r.select("seq", "actor_id", "target_id", patch_decision().alias("decision"))


ADMIN_ROLE = "Админ"


def patch_decision():
    return (
        F.when(F.col("actor_id").isNull(), F.lit("UNAUTHORIZED"))
        .when(
            (F.col("actor_role") == ADMIN_ROLE) | (F.col("actor_id") == F.col("target_id")),
            F.lit("ALLOWED"),
        )
        .otherwise(F.lit("FORBIDDEN"))
    )
