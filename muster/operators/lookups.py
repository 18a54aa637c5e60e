"""Point lookups, re-aimed at tables of probes: by id, phone, handle and chat id.

Phones may repeat across members; the lowest id wins.  Handles and chat ids are
unique keys.  Comparisons are exact (no trimming or case folding) unless a job
says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions import jsonbody as J
from muster.functions.handles import bot_handle
from muster.functions.phones import lenient_phone
from muster.functions.text import is_blank, utrim
from muster.sources.requests import distinct_requests, with_body

LOOKUP_TABLES = {
    "get_user": "full_name",
    "get_event": "title",
    "get_achievement": "achivements_name",
    "get_news": "title",
}


def lookup_by_id(requests: DataFrame, users, events, achievements, news) -> DataFrame:
    """Every fetch-by-id request answered from its table; misses flagged."""
    r = distinct_requests(requests, tuple(LOOKUP_TABLES)).select("seq", "op", "target_id")
    tables = {"get_user": users, "get_event": events, "get_achievement": achievements, "get_news": news}
    keyed = None
    for op, table in tables.items():
        part = table.select(
            F.lit(op).alias("op"), F.col("id").alias("target_id"), F.col(LOOKUP_TABLES[op]).alias("title")
        )
        keyed = part if keyed is None else keyed.unionByName(part)
    out = r.join(keyed.withColumn("_hit", F.lit(True)), ["op", "target_id"], "left")
    return out.select(
        "seq", "op", "target_id", F.coalesce("_hit", F.lit(False)).alias("found"), "title"
    )


def phone_owners(users: DataFrame) -> DataFrame:
    """One row per exact phone string: lowest member id and number of members sharing it."""
    return users.groupBy("phone_number").agg(
        F.min("id").alias("user_id"), F.count(F.lit(1)).alias("sharing")
    )


def lookup_by_phone(requests: DataFrame, users: DataFrame) -> DataFrame:
    """One member per probe phone of sign-in and phone-check requests."""
    r = with_body(distinct_requests(requests, ("auth_telegram", "check_phone"))).where("_ok")
    probes = r.select(J.jtext(F.col("_v"), "phone_number").alias("phone_number")).where(
        F.col("phone_number").isNotNull()
    ).distinct()
    out = probes.join(phone_owners(users), "phone_number", "left")
    return out.select(
        "phone_number",
        "user_id",
        F.col("user_id").isNotNull().alias("found"),
        F.coalesce("sharing", F.lit(0)).cast("bigint").alias("sharing"),
    )


def lookup_by_handle(requests: DataFrame, users: DataFrame) -> DataFrame:
    """The member holding each exact handle named in sign-in claims."""
    r = with_body(distinct_requests(requests, ("auth_telegram",))).where("_ok")
    probes = r.select(J.jtext(F.col("_v"), "username").alias("username")).where(
        F.col("username").isNotNull()
    ).distinct()
    owners = users.select(F.col("telegram").alias("username"), F.col("id").alias("user_id"))
    return probes.join(owners, "username", "left").select("username", "user_id")


def lookup_by_chat_id(bot_updates: DataFrame, users: DataFrame) -> DataFrame:
    """The member holding each chat id seen by the bot, with its number of updates."""
    probes = bot_updates.groupBy("tg_user_id").agg(F.count_distinct("update_id").alias("updates"))
    owners = users.where(F.col("telegram_id").isNotNull()).select(
        F.col("telegram_id").alias("tg_user_id"), F.col("id").alias("user_id")
    )
    return probes.join(owners, "tg_user_id", "left").select("tg_user_id", "user_id", "updates")


def phone_exists(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Answer each phone check: found (with the lowest member id), not_found or BAD_REQUEST."""
    r = with_body(distinct_requests(requests, ("check_phone",)))
    phone = F.when(F.col("_ok"), utrim(J.jtext(F.col("_v"), "phone_number")))
    r = r.select("seq", F.when(~is_blank(phone), phone).alias("phone"))
    owners = phone_owners(users).select(F.col("phone_number").alias("phone"), "user_id")
    out = r.join(owners, "phone", "left")
    status = (
        F.when(F.col("phone").isNull(), F.lit("BAD_REQUEST"))
        .when(F.col("user_id").isNotNull(), F.lit("found"))
        .otherwise(F.lit("not_found"))
    )
    return out.select(
        "seq", "phone", (status == "found").alias("exists"), "user_id", status.alias("status")
    )


def resolve_identity(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Match each chat sign-in claim by phone, else handle, else non-zero chat id.

    Three left equi-joins and a coalesce; an OR join condition would force a
    nested-loop join.
    """
    r = with_body(distinct_requests(requests, ("auth_telegram",)))
    v = F.col("_v")
    claims = r.select(
        "seq",
        "_ok",
        J.jtext(v, "phone_number").alias("phone"),
        J.jtext(v, "username").alias("username"),
        J.jlong(v, "telegram_id").alias("chat_id"),
    )
    by_phone = phone_owners(users).select(F.col("phone_number").alias("phone"), F.col("user_id").alias("_u1"))
    by_handle = users.select(F.col("telegram").alias("username"), F.col("id").alias("_u2"))
    by_chat = users.where(F.col("telegram_id").isNotNull()).select(
        F.col("telegram_id").alias("chat_id"), F.col("id").alias("_u3")
    )
    chat_probe = F.when(F.col("chat_id") != 0, F.col("chat_id"))
    out = (
        claims.join(by_phone, "phone", "left")
        .join(by_handle, "username", "left")
        .withColumn("_chat", chat_probe)
        .join(by_chat.withColumnRenamed("chat_id", "_chat"), "_chat", "left")
    )
    bad = ~F.col("_ok") | is_blank(F.col("phone"))
    matched_by = (
        F.when(bad, F.lit(None))
        .when(F.col("_u1").isNotNull(), F.lit("phone"))
        .when(F.col("_u2").isNotNull(), F.lit("handle"))
        .when(F.col("_u3").isNotNull(), F.lit("chat_id"))
    )
    outcome = (
        F.when(bad, F.lit("BAD_REQUEST"))
        .when(matched_by.isNotNull(), F.lit("MATCHED"))
        .otherwise(F.lit("NOT_FOUND"))
    )
    user_id = F.when(~bad, F.coalesce("_u1", "_u2", "_u3"))
    return out.select("seq", outcome.alias("outcome"), user_id.alias("user_id"), matched_by.alias("matched_by"))


def contact_checks(bot_updates: DataFrame, users: DataFrame) -> DataFrame:
    """Each contact shared with the bot checked against the profile of the sender's handle.

    Also returns ``phone``, the shared phone leniently cleaned, which verified
    contacts hand on to account linking.
    """
    contacts = bot_updates.where(F.col("kind") == "contact").dropDuplicates(["update_id"]).select(
        "update_id", "tg_user_id", bot_handle(F.col("username")).alias("handle"),
        lenient_phone(F.col("phone_number")).alias("_shared"),
    )
    profiles = users.select(
        F.col("telegram").alias("handle"), F.col("id").alias("user_id"),
        lenient_phone(F.col("phone_number")).alias("_site"),
    )
    out = contacts.join(profiles, "handle", "left")
    outcome = (
        F.when(F.col("handle") == "", F.lit("NO_USERNAME"))
        .when(F.col("user_id").isNull(), F.lit("NOT_FOUND"))
        .when(F.col("_site") == "", F.lit("NO_SITE_PHONE"))
        .when(F.col("_site") != F.col("_shared"), F.lit("PHONE_MISMATCH"))
        .otherwise(F.lit("VERIFIED"))
    )
    return out.select(
        "update_id", "tg_user_id", "handle",
        F.when(F.col("handle") != "", F.col("user_id")).alias("user_id"),
        outcome.alias("outcome"), F.col("_shared").alias("phone"),
    )


def verify_contacts(bot_updates: DataFrame, users: DataFrame) -> DataFrame:
    """Outcome of every contact check: NO_USERNAME, NOT_FOUND, NO_SITE_PHONE, PHONE_MISMATCH, VERIFIED."""
    return contact_checks(bot_updates, users).select("update_id", "tg_user_id", "handle", "user_id", "outcome")
