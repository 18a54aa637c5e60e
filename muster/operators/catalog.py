"""Calendar, badge and article writes: create, patch, replace, award and delete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.checkpoints import pinned
from muster.functions import jsonbody as J
from muster.functions.text import is_blank
from muster.operators.cleaning import schedule_values
from muster.operators.members import _apply_last_values, _chain, max_id, outcome_detail, referenced_ids, serial_deletes
from muster.operators.ranking import with_position
from muster.sources.requests import distinct_requests, with_body


def dense_ids(accepted: DataFrame, base: int, name: str) -> DataFrame:
    """New ids base+1, base+2, ... for accepted requests in seq order (no gaps)."""
    return with_position(accepted.select("seq"), [F.col("seq").asc()]).select(
        "seq", (F.lit(base) + F.col("position")).alias(name)
    )


# ---- events -----------------------------------------------------------------

EVENT_PATCH_TEXT = ["title", "audience"]
#: Tasks that share the notifications of one event.
EVENT_SHARES = 8


def patch_events(requests: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes (seq, event_id, outcome, detail) and the patched events table."""
    r = with_body(distinct_requests(requests, ("patch_event",)))
    v = F.col("_v")
    sched = schedule_values(v)
    invalid = _chain([(sched[f][1], F.lit(f)) for f in ("event_date", "start_time", "end_time")])
    weight_bad = ~J.jabsent(v, "weight") & J.jint(v, "weight").isNull()
    r = r.select(
        "seq", "target_id", "_ok", weight_bad.alias("_weight_bad"), invalid.alias("_invalid"),
        sched["event_date"][0].alias("event_date"),
        sched["start_time"][0].alias("start_time"),
        sched["end_time"][0].alias("end_time"),
        J.jtext(v, "title").alias("title"),
        J.jtext(v, "audience").alias("audience"),
        J.jint(v, "weight").alias("weight"),
    )
    exists = events.select(F.col("id").alias("target_id"), F.lit(True).alias("_found"))
    r = r.join(exists, "target_id", "left")
    res = (
        F.when(~F.col("_ok") | F.col("_weight_bad"), outcome_detail("MALFORMED"))
        .when(F.col("_invalid").isNotNull(), outcome_detail("INVALID_SCHEDULE", F.col("_invalid")))
        .when(F.col("_found").isNull(), outcome_detail("NOT_FOUND"))
        .otherwise(outcome_detail("UPDATED"))
    )
    r = r.withColumn("_res", res)
    outcomes = r.select("seq", F.col("target_id").alias("event_id"), F.col("_res.o").alias("outcome"),
                        F.col("_res.d").alias("detail"))
    updated = r.where(F.col("_res.o") == "UPDATED")
    fields = ["event_date", "start_time", "end_time", "title", "audience", "weight"]
    return outcomes, _apply_last_values(events, updated, fields)


def create_events(requests: DataFrame, users: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes (seq, outcome, detail, event_id) and the events created; the actor becomes the creator.

    An event needs a date.  Its participant counter starts at 0, and so does the
    limit if none is given; other omitted fields stay null.
    """
    r = with_body(distinct_requests(requests, ("create_event",)))
    v = F.col("_v")
    sched = schedule_values(v)
    invalid = _chain([(sched[f][1], F.lit(f)) for f in ("event_date", "start_time", "end_time")])
    bad_text = [~J.jabsent(v, f) & (J.jtype(v, f) != "STRING") for f in ("title", "audience")]
    bad_int = [~J.jabsent(v, f) & J.jint(v, f).isNull() for f in ("weight", "participants_limit")]
    creators = users.select(F.col("id").alias("actor_id"), F.lit(True).alias("_known"))
    res = (
        F.when(F.col("actor_id").isNull(), outcome_detail("UNAUTHORIZED"))
        .when(~F.col("_ok") | bad_text[0] | bad_text[1] | bad_int[0] | bad_int[1], outcome_detail("MALFORMED"))
        .when(invalid.isNotNull(), outcome_detail("INVALID_SCHEDULE", invalid))
        .when(sched["event_date"][0].isNull(), outcome_detail("NOT_NULL", F.lit("event_date")))
        .when(F.char_length(J.jstring(v, "audience")) > 150, outcome_detail("TOO_LONG", F.lit("audience")))
        .when(F.col("_known").isNull(), outcome_detail("FK_VIOLATION", F.lit("created_by")))
    )
    r = r.join(creators, "actor_id", "left").withColumn("_res", res)
    r = r.join(dense_ids(r.where(F.col("_res").isNull()), max_id(events), "event_id"), "seq", "left")
    outcomes = r.select(
        "seq", F.coalesce(F.col("_res.o"), F.lit("CREATED")).alias("outcome"), F.col("_res.d").alias("detail"), "event_id"
    )
    rows = r.where(F.col("event_id").isNotNull()).select(
        F.col("event_id").alias("id"),
        *[sched[f][0].alias(f) for f in ("event_date", "start_time", "end_time")],
        *[J.jstring(v, f).alias(f) for f in ("title", "audience")],
        J.jint(v, "weight").alias("weight"),
        F.coalesce(J.jint(v, "participants_limit"), F.lit(0)).alias("participants_limit"),
        F.lit(0).alias("participants_current"), F.col("actor_id").alias("created_by"),
    )
    return outcomes, rows


def delete_events(requests, events, user_events, notifications) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Outcomes (seq, event_id, outcome, detached), events left, notifications detached."""
    r = distinct_requests(requests, ("delete_event",)).select("seq", "target_id")
    targets = r.select(F.col("target_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    refs = referenced_ids(targets, {"user_events": user_events}, [("user_events", "event_id")])
    out = pinned(serial_deletes(r, events, refs))
    gone = out.where(F.col("outcome") == "DELETED").select(F.col("target_id").alias("event_id"))
    counts = notifications.groupBy(F.col("event_id").alias("target_id")).agg(F.count(F.lit(1)).alias("_n"))
    outcomes = out.join(counts, "target_id", "left").select(
        "seq", F.col("target_id").alias("event_id"), "outcome",
        F.when(F.col("outcome") == "DELETED", F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("detached"),
    )
    kept = events.join(gone.withColumnRenamed("event_id", "id"), "id", "left_anti")
    return outcomes, kept, detach(notifications, gone)


def detach(notifications: DataFrame, gone: DataFrame) -> DataFrame:
    """The outbox without references to the events in ``gone`` (event_id).

    Many notifications name no event, and some events have very many: the former are
    spread by their own id, those of one event over ``EVENT_SHARES`` tasks.
    """
    share = F.when(F.col("event_id").isNull(), F.col("id")).otherwise(F.pmod("id", F.lit(EVENT_SHARES)))
    shares = F.array(*[F.lit(k).cast("bigint") for k in range(EVENT_SHARES)])
    flags = gone.select("event_id", F.explode(shares).alias("_share"), F.lit(True).alias("_gone"))
    return notifications.withColumn("_share", share).join(flags, ["event_id", "_share"], "left").select(
        *[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c == "event_id" else F.col(c) for c in notifications.columns]
    )


# ---- badges -----------------------------------------------------------------

BADGE_REQUIRED = ("achivements_name", "icon_name", "description")
BADGE_LIMITS = (("achivements_name", 255), ("icon_name", 255), ("condition_type", 255))


def create_achievements(requests: DataFrame, achievements: DataFrame) -> tuple[DataFrame, DataFrame]:
    r = with_body(distinct_requests(requests, ("create_achievement",)))
    v = F.col("_v")
    cond_bad = ~J.jabsent(v, "condition_value") & J.jint(v, "condition_value").isNull()
    blank = _chain([(is_blank(J.jstring(v, f)), F.lit(f)) for f in BADGE_REQUIRED])
    too_long = _chain([(F.char_length(J.jstring(v, f)) > n, F.lit(f)) for f, n in BADGE_LIMITS])
    res = (
        F.when(~F.col("_ok") | cond_bad, outcome_detail("MALFORMED"))
        .when(blank.isNotNull(), outcome_detail("BLANK_FIELD", blank))
        .when(too_long.isNotNull(), outcome_detail("TOO_LONG", too_long))
    )
    r = r.withColumn("_res", res)
    ids = dense_ids(r.where(F.col("_res").isNull()), max_id(achievements), "achievement_id")
    r = r.join(ids, "seq", "left")
    outcomes = r.select(
        "seq", F.coalesce(F.col("_res.o"), F.lit("CREATED")).alias("outcome"), F.col("_res.d").alias("detail"),
        "achievement_id",
    )
    rows = r.where(F.col("achievement_id").isNotNull()).select(
        F.col("achievement_id").alias("id"),
        *[J.jstring(v, f).alias(f) for f in ("achivements_name", "icon_name", "description", "condition_type")],
        J.jint(v, "condition_value").alias("condition_value"),
        F.col("received_at").alias("created_at"),
    )
    return outcomes, rows


def delete_achievements(requests, achievements, user_achievements) -> tuple[DataFrame, DataFrame]:
    r = distinct_requests(requests, ("delete_achievement",)).select("seq", "target_id")
    targets = r.select(F.col("target_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    refs = referenced_ids(targets, {"user_achievements": user_achievements}, [("user_achievements", "achievement_id")])
    out = serial_deletes(r, achievements, refs)
    gone = out.where(F.col("outcome") == "DELETED").select(F.col("target_id").alias("id"))
    return out.select("seq", F.col("target_id").alias("achievement_id"), "outcome"), achievements.join(
        gone, "id", "left_anti"
    )


def award_achievements(requests, users, achievements, user_achievements) -> tuple[DataFrame, DataFrame]:
    """Outcomes (seq, user_id, achievement_id, outcome) and the new award rows."""
    r = with_body(distinct_requests(requests, ("award",)))
    v = F.col("_v")
    r = r.select(
        "seq", "received_at", "actor_id", "_ok",
        J.jlong(v, "user_id").alias("user_id"), J.jlong(v, "achievement_id").alias("achievement_id"),
    )
    members = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_member"))
    awarders = users.select(F.col("id").alias("actor_id"), F.lit(True).alias("_awarder"))
    badges = achievements.select(F.col("id").alias("achievement_id"), F.lit(True).alias("_badge"))
    held = user_achievements.select("user_id", "achievement_id", F.lit(True).alias("_held")).dropDuplicates(
        ["user_id", "achievement_id"]
    )
    r = (
        r.join(members, "user_id", "left").join(awarders, "actor_id", "left").join(badges, "achievement_id", "left")
        .join(held, ["user_id", "achievement_id"], "left")
    )
    pre = (
        F.when(F.col("actor_id").isNull(), F.lit("UNAUTHORIZED"))
        .when(~F.col("_ok") | F.col("user_id").isNull() | F.col("achievement_id").isNull(), F.lit("MALFORMED"))
        .when(F.col("_member").isNull() | F.col("_badge").isNull() | F.col("_awarder").isNull(), F.lit("FK_VIOLATION"))
        .when(F.col("_held").isNotNull(), F.lit("ALREADY_AWARDED"))
    )
    r = r.withColumn("_pre", pre)
    firsts = r.where(F.col("_pre").isNull()).groupBy("user_id", "achievement_id").agg(F.min("seq").alias("_first"))
    r = r.join(firsts, ["user_id", "achievement_id"], "left")
    outcome = F.coalesce(
        F.col("_pre"), F.when(F.col("seq") == F.col("_first"), F.lit("AWARDED")).otherwise(F.lit("ALREADY_AWARDED"))
    )
    r = r.withColumn("outcome", outcome)
    outcomes = r.select("seq", "user_id", "achievement_id", "outcome")
    rows = r.where(F.col("outcome") == "AWARDED").select(
        "user_id", "achievement_id", F.col("received_at").alias("awarded_at"), F.col("actor_id").alias("awarded_by")
    )
    return outcomes, rows


# ---- news -------------------------------------------------------------------

NEWS_TEXT = ("title", "short_description", "full_description")
NEWS_LIMITS = (("title", 255), ("short_description", 255))


def _news_fields(r: DataFrame) -> DataFrame:
    v = F.col("_v")
    date_text = J.jtext(v, "news_date")
    date_ok = J.jabsent(v, "news_date") | (
        (J.jtype(v, "news_date") == "STRING")
        & date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z")
        & F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd'T'HH:mm:ss")).isNotNull()
    )
    missing = _chain([(J.jabsent(v, f), F.lit(f)) for f in NEWS_TEXT])
    too_long = _chain([(F.char_length(J.jtext(v, f)) > n, F.lit(f)) for f, n in NEWS_LIMITS])
    return r.select(
        "*",
        (F.col("_ok") & date_ok).alias("_well_formed"),
        missing.alias("_missing"), too_long.alias("_too_long"),
        *[J.jtext(v, f).alias(f) for f in NEWS_TEXT],
        F.when((J.jtype(v, "news_date") == "STRING") & date_ok, F.to_timestamp_ntz(date_text, F.lit("yyyy-MM-dd'T'HH:mm:ss"))).alias("news_date"),
    )


def create_news(requests, users, news, run_time=None) -> tuple[DataFrame, DataFrame]:
    r = _news_fields(with_body(distinct_requests(requests, ("create_news",))))
    authors = users.select(F.col("id").alias("actor_id"), F.lit(True).alias("_author"))
    r = r.join(authors, "actor_id", "left")
    res = (
        F.when(~F.col("_well_formed"), outcome_detail("MALFORMED"))
        .when(F.col("_missing").isNotNull(), outcome_detail("NOT_NULL", F.col("_missing")))
        .when(F.col("_too_long").isNotNull(), outcome_detail("TOO_LONG", F.col("_too_long")))
        .when(F.col("_author").isNull(), outcome_detail("FK_VIOLATION"))
    )
    r = r.withColumn("_res", res)
    ids = dense_ids(r.where(F.col("_res").isNull()), max_id(news), "news_id")
    r = r.join(ids, "seq", "left")
    outcomes = r.select(
        "seq", F.coalesce(F.col("_res.o"), F.lit("CREATED")).alias("outcome"), F.col("_res.d").alias("detail"), "news_id"
    )
    run_time = F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")
    rows = r.where(F.col("news_id").isNotNull()).select(
        F.col("news_id").alias("id"), *NEWS_TEXT, "news_date", run_time.alias("created_at"),
        F.col("actor_id").alias("created_by"),
    )
    return outcomes, rows


def replace_news(requests, news) -> tuple[DataFrame, DataFrame]:
    r = _news_fields(with_body(distinct_requests(requests, ("replace_news",))))
    exists = news.select(F.col("id").alias("target_id"), F.lit(True).alias("_found"))
    r = r.join(exists, "target_id", "left")
    outcome = (
        F.when(~F.col("_well_formed"), F.lit("MALFORMED"))
        .when(F.col("_missing").isNotNull(), F.lit("NOT_NULL"))
        .when(F.col("_too_long").isNotNull(), F.lit("TOO_LONG"))
        .when(F.col("_found").isNull(), F.lit("NOT_FOUND"))
        .otherwise(F.lit("REPLACED"))
    )
    r = r.withColumn("outcome", outcome)
    outcomes = r.select("seq", F.col("target_id").alias("news_id"), "outcome")
    last = r.where(F.col("outcome") == "REPLACED").groupBy(F.col("target_id").alias("id")).agg(
        F.max_by(F.struct(*NEWS_TEXT, "news_date"), F.col("seq")).alias("_new")
    )
    joined = news.join(last, "id", "left")
    replaced = joined.select(
        *[
            F.when(F.col("_new").isNotNull(), F.col("_new." + c)).otherwise(F.col(c)).alias(c)
            if c in (*NEWS_TEXT, "news_date") else F.col(c)
            for c in news.columns
        ]
    )
    return outcomes, replaced


def delete_news(requests, news) -> tuple[DataFrame, DataFrame]:
    r = distinct_requests(requests, ("delete_news",)).select("seq", "target_id")
    out = serial_deletes(r, news, None)
    gone = out.where(F.col("outcome") == "DELETED").select(F.col("target_id").alias("id"))
    return out.select("seq", F.col("target_id").alias("news_id"), "outcome"), news.join(gone, "id", "left_anti")
