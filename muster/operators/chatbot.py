"""The chat bot's state: opt-in choices and login code exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions import jsonbody as J
from muster.operators.ranking import with_running
from muster.sources.requests import distinct_requests, with_body

CODE_LIFETIME_SECONDS = 5 * 60


def opt_in_choices(bot_updates: DataFrame) -> DataFrame:
    """(update_id, tg_user_id, enabled) of the notify_yes / notify_no button presses."""
    return (
        bot_updates.where(F.col("kind").isin("notify_yes", "notify_no"))
        .dropDuplicates(["update_id"])
        .select("update_id", "tg_user_id", (F.col("kind") == "notify_yes").alias("enabled"))
    )


def upsert_subscriptions(subscriptions: DataFrame, bot_updates: DataFrame) -> DataFrame:
    """Stored opt-in state merged with the presses: the last press (largest update_id) wins."""
    return merge_choices(subscriptions, opt_in_choices(bot_updates))


def merge_choices(subscriptions: DataFrame, choices: DataFrame) -> DataFrame:
    """Stored opt-in state merged with (tg_user_id, enabled, update_id) choices."""
    last = choices.groupBy("tg_user_id").agg(
        F.max_by("enabled", "update_id").alias("_choice")
    )
    stored = subscriptions.select("tg_user_id", F.coalesce("notify_enabled", F.lit(False)).alias("_stored"), F.lit(True).alias("_known"))
    merged = stored.join(last, "tg_user_id", "full_outer")
    enabled = F.coalesce("_choice", "_stored", F.lit(False))
    changed = F.col("_known").isNull() | (enabled != F.col("_stored"))
    return merged.select("tg_user_id", enabled.alias("notify_enabled"), changed.alias("changed"))


def redemptions(requests: DataFrame) -> DataFrame:
    """(seq, code, at) of the code exchange requests; code is NULL for a malformed body."""
    r = with_body(distinct_requests(requests, ("exchange_code",)))
    return r.select("seq", J.jstring(F.col("_v"), "code").alias("code"), F.col("received_at").alias("at"))


def match_issues(login_codes: DataFrame, reds: DataFrame) -> DataFrame:
    """Each redemption (seq, code, at) with its issue and whether it is in time.

    The issue of a redemption is the latest issue of its code at or before it
    (ties: larger user_id): an as-of join, done as a running maximum over the
    union of issues and redemptions sorted by (code, time) -- no pairs are
    formed, so a code issued and redeemed many times costs no more than its rows.
    """
    issues = login_codes.select(
        F.lit(None).cast("bigint").alias("seq"), "code", F.col("issued_at").alias("t"), F.lit(0).alias("_kind"),
        F.struct(F.col("issued_at").alias("issued_at"), F.col("user_id").alias("user_id")).alias("_issue"),
    )
    asks = reds.where(F.col("code").isNotNull()).select(
        "seq", "code", F.col("at").alias("t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<issued_at:timestamp,user_id:bigint>").alias("_issue"),
    )
    ordered = with_running(
        issues.unionByName(asks),
        [F.col("t").asc(), F.col("_kind").asc(), F.col("seq").asc_nulls_first(),
         F.col("_issue.user_id").asc_nulls_first()],
        ["code"], {"issue": ("max", F.col("_issue"))}, inclusive=True,
    ).where(F.col("_kind") == 1)
    in_time = F.col("issue").isNotNull() & (
        F.col("t") < F.col("issue.issued_at") + F.expr(f"INTERVAL {CODE_LIFETIME_SECONDS} SECONDS")
    )
    return ordered.select("seq", "code", F.col("t").alias("at"), "issue", in_time.alias("in_time"))


def first_uses(matched: DataFrame, used: DataFrame | None = None) -> DataFrame:
    """(seq, user_id) of accepted redemptions: the smallest seq in time per issue,
    unless ``used`` (code, issue) says an earlier run already accepted that issue."""
    valid = matched.where("in_time")
    if used is not None:
        valid = valid.join(used, ["code", "issue"], "left_anti")
    return valid.groupBy("code", "issue").agg(F.min("seq").alias("seq")).select(
        "seq", "code", "issue", F.col("issue.user_id").alias("user_id")
    )


def answers(reds: DataFrame, accepted: DataFrame) -> DataFrame:
    out = reds.join(accepted.select("seq", "user_id"), "seq", "left")
    return out.select(
        "seq", "code",
        F.when(F.col("user_id").isNotNull(), F.lit("ACCEPTED")).otherwise(F.lit("REJECTED")).alias("outcome"),
        "user_id",
    )


def redeem_codes(login_codes: DataFrame, reds: DataFrame) -> DataFrame:
    """ACCEPTED for the first redemption (by seq) of an issue within five minutes of it;
    unknown, expired, reused and malformed redemptions are REJECTED."""
    return answers(reds, first_uses(match_issues(login_codes, reds)))
