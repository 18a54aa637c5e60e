"""The notification outbox: inserts, the delivery life cycle, batches and fan-out.

Life cycle, applied per notification in ``seq`` order:

- mark_queued: pending -> queued, sets queued_at, clears last_error;
- mark_sent: pending or queued -> sent, sets sent_at, clears last_error;
- mark_failed: any state -> failed, retry_count + 1, stores the error;
- retry_failed: failed -> pending, clears last_error.

An action whose guard fails changes nothing and is reported as NO_MATCH.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions import jsonbody as J
from muster.operators.catalog import dense_ids
from muster.operators.members import _chain, max_id, outcome_detail
from muster.operators.ranking import with_position, with_running
from muster.sources.requests import distinct_requests, with_body

ACTION_OPS = ("mark_queued", "mark_sent", "mark_failed", "retry_failed")


def create_notifications(requests, users, events, notifications) -> tuple[DataFrame, DataFrame]:
    """Outcomes (seq, outcome, detail, notification_id) and the new outbox rows."""
    r = with_body(distinct_requests(requests, ("create_notification",)))
    v = F.col("_v")
    ids_bad = (~J.jabsent(v, "user_id") & ~J.jis_int(v, "user_id")) | (
        ~J.jabsent(v, "event_id") & ~J.jis_int(v, "event_id")
    )
    missing = _chain([(J.jabsent(v, f), F.lit(f)) for f in ("user_id", "notification_type", "message_text")])
    r = r.select(
        "seq", "received_at", "_ok", ids_bad.alias("_ids_bad"), missing.alias("_missing"),
        J.jlong(v, "user_id").alias("user_id"), J.jlong(v, "event_id").alias("event_id"),
        J.jtext(v, "notification_type").alias("notification_type"),
        J.jtext(v, "message_text").alias("message_text"),
    )
    members = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_member"))
    known = events.select(F.col("id").alias("event_id"), F.lit(True).alias("_event"))
    r = r.join(members, "user_id", "left").join(known, "event_id", "left")
    res = (
        F.when(~F.col("_ok") | F.col("_ids_bad"), outcome_detail("MALFORMED"))
        .when(F.col("_missing").isNotNull(), outcome_detail("NOT_NULL", F.col("_missing")))
        .when(F.char_length("notification_type") > 50, outcome_detail("TOO_LONG", F.lit("notification_type")))
        .when(F.col("_member").isNull(), outcome_detail("FK_VIOLATION", F.lit("user_id")))
        .when(F.col("event_id").isNotNull() & F.col("_event").isNull(), outcome_detail("FK_VIOLATION", F.lit("event_id")))
    )
    r = r.withColumn("_res", res)
    ids = dense_ids(r.where(F.col("_res").isNull()), max_id(notifications), "notification_id")
    r = r.join(ids, "seq", "left")
    outcomes = r.select(
        "seq", F.coalesce(F.col("_res.o"), F.lit("CREATED")).alias("outcome"), F.col("_res.d").alias("detail"),
        "notification_id",
    )
    rows = r.where(F.col("notification_id").isNotNull()).select(
        F.col("notification_id").alias("id"), "user_id", "event_id", "notification_type", "message_text",
        F.lit("pending").alias("status"), F.lit(0).alias("retry_count"),
        F.lit(None).cast("string").alias("last_error"), F.col("received_at").alias("created_at"),
        F.lit(None).cast("timestamp").alias("queued_at"), F.lit(None).cast("timestamp").alias("sent_at"),
    )
    return outcomes, rows


def assign_defaults(requests, users, events, notifications) -> DataFrame:
    """Ids and column defaults of the accepted outbox inserts."""
    outcomes, _ = create_notifications(requests, users, events, notifications)
    return outcomes.where(F.col("outcome") == "CREATED").select(
        "seq", F.col("notification_id").alias("id"), F.lit("pending").alias("status"),
        F.lit(0).alias("retry_count"), F.lit(None).cast("string").alias("last_error"),
        F.lit(None).cast("timestamp").alias("queued_at"), F.lit(None).cast("timestamp").alias("sent_at"),
    )


def actions(requests: DataFrame, ops=ACTION_OPS) -> DataFrame:
    """(seq, id, action, at, error) of the outbox action requests."""
    r = with_body(distinct_requests(requests, ops))
    return r.select(
        "seq", F.col("target_id").alias("id"), F.col("op").alias("action"), F.col("received_at").alias("at"),
        J.jtext(F.col("_v"), "error").alias("error"),
    )


def apply_actions(notifications: DataFrame, acts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay a mixed action log per notification in seq order.

    Returns per action (seq, notification_id, outcome, status, retry_count) and
    the final notifications table.

    The replay needs no fold per notification.  A failure resets the state, so
    the log splits into *epochs* (the number of failures before an action, a
    running count).  Within an epoch the state only moves forward:
    start -> pending (first retry, if it started failed) -> queued (first queue
    after that) -> sent (first send after pending), and each of those moments is
    a plain per-(notification, epoch) aggregate.
    """
    stored = notifications.select(
        "id", F.col("status").alias("_s0"), F.col("retry_count").alias("_rc0"), F.lit(True).alias("_exists")
    )
    a = acts.join(stored, "id", "left")
    known = a.where(F.col("_exists").isNotNull())
    is_fail = (F.col("action") == "mark_failed").cast("int")
    known = with_running(known, [F.col("seq").asc()], ["id"], {"epoch": ("sum", is_fail)})
    start = F.when(F.col("epoch") > 0, F.lit("failed")).otherwise(F.col("_s0"))
    known = known.withColumn("_start", start)
    big = F.lit(None).cast("bigint")
    key = ["id", "epoch"]

    def first_seq(cond):
        return F.min(F.when(cond, F.col("seq")))

    retry1 = known.groupBy(*key).agg(first_seq(F.col("action") == "retry_failed").alias("_r1"))
    known = known.join(retry1, key)
    pending_at = (
        F.when(F.col("_start") == "pending", F.lit(-1).cast("bigint"))
        .when(F.col("_start") == "failed", F.col("_r1"))
        .otherwise(big)
    )
    known = known.withColumn("_p", pending_at)
    after_p = F.col("_p").isNotNull() & (F.col("seq") > F.col("_p"))
    moments = known.groupBy(*key).agg(
        first_seq(after_p & (F.col("action") == "mark_queued")).alias("_q1"),
        first_seq(after_p & (F.col("action") == "mark_sent")).alias("_s1"),
        first_seq(F.col("action") == "mark_sent").alias("_s_any"),
    )
    known = known.join(moments, key)
    queued_at = F.when(F.col("_start") == "queued", F.lit(-1).cast("bigint")).otherwise(F.col("_q1"))
    sent_at = (
        F.when(F.col("_start") == "sent", F.lit(-1).cast("bigint"))
        .when(F.col("_start") == "queued", F.col("_s_any"))
        .otherwise(F.col("_s1"))
    )
    seq = F.col("seq")
    before = (
        F.when(sent_at.isNotNull() & (sent_at < seq), F.lit("sent"))
        .when(queued_at.isNotNull() & (queued_at < seq), F.lit("queued"))
        .when(F.col("_p").isNotNull() & (F.col("_p") < seq), F.lit("pending"))
        .otherwise(F.col("_start"))
    )
    act = F.col("action")
    applied = (
        (act == "mark_failed")
        | ((act == "mark_queued") & (before == "pending"))
        | ((act == "mark_sent") & before.isin("pending", "queued"))
        | ((act == "retry_failed") & (before == "failed"))
    )
    after = F.when(~applied, before).otherwise(
        F.when(act == "mark_failed", F.lit("failed"))
        .when(act == "mark_queued", F.lit("queued"))
        .when(act == "mark_sent", F.lit("sent"))
        .otherwise(F.lit("pending"))
    )
    known = known.select(
        "*", applied.alias("_applied"), after.alias("status"),
        (F.col("_rc0") + F.col("epoch") + is_fail).cast("int").alias("retry_count"),
    )
    unknown = a.where(F.col("_exists").isNull()).select(
        "seq", "id", F.lit("NO_MATCH").alias("outcome"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("int").alias("retry_count"),
    )
    per_action = known.select(
        "seq", "id", F.when(F.col("_applied"), F.lit("APPLIED")).otherwise(F.lit("NO_MATCH")).alias("outcome"),
        "status", "retry_count",
    ).unionByName(unknown).withColumnRenamed("id", "notification_id")

    final = final_state(notifications, known)
    return per_action, final


def final_state(notifications: DataFrame, known: DataFrame) -> DataFrame:
    """The notifications table after the applied actions (per id aggregates only)."""
    applied = known.where("_applied")
    last = applied.groupBy("id").agg(
        F.max_by(F.struct("status", "retry_count", "action", "error"), F.col("seq")).alias("_last"),
        F.max_by(F.col("at"), F.when(F.col("action") == "mark_queued", F.col("seq"))).alias("_queued_at"),
        F.max_by(F.col("at"), F.when(F.col("action") == "mark_sent", F.col("seq"))).alias("_sent_at"),
        F.max(F.col("action") == "mark_failed").alias("_any_fail"),
    )
    n = notifications.join(last, "id", "left")
    touched = F.col("_last").isNotNull()
    cols = []
    for c in notifications.columns:
        if c == "status":
            cols.append(F.when(touched, F.col("_last.status")).otherwise(F.col(c)).alias(c))
        elif c == "retry_count":
            cols.append(F.when(touched, F.col("_last.retry_count")).otherwise(F.col(c)).alias(c))
        elif c == "last_error":
            cols.append(
                F.when(touched, F.when(F.col("_last.action") == "mark_failed", F.col("_last.error"))).otherwise(F.col(c)).alias(c)
            )
        elif c == "queued_at":
            cols.append(F.coalesce(F.col("_queued_at"), F.col(c)).alias(c))
        elif c == "sent_at":
            cols.append(F.coalesce(F.col("_sent_at"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return n.select(*cols)


def apply_notification_actions(requests, notifications) -> tuple[DataFrame, DataFrame]:
    return apply_actions(notifications, actions(requests))


def single_action(requests, notifications, op: str) -> tuple[DataFrame, DataFrame]:
    """One kind of action alone: (seq, notification_id, outcome) and the new table."""
    per_action, final = apply_actions(notifications, actions(requests, (op,)))
    return per_action.select("seq", "notification_id", "outcome"), final


def mark_failed(requests, notifications) -> tuple[DataFrame, DataFrame]:
    """Per notification with failures: failed, retry count raised, last error kept."""
    acts = actions(requests, ("mark_failed",))
    per = acts.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by(F.col("error"), F.col("seq")).alias("_err")
    )
    joined = notifications.join(per, "id", "left")
    failed = F.col("_n").isNotNull()
    result = joined.where(failed).select(
        F.col("id").alias("notification_id"), F.lit("failed").alias("status"),
        (F.col("retry_count") + F.col("_n")).cast("int").alias("retry_count"), F.col("_err").alias("last_error"),
    )
    new = {"status": F.lit("failed"), "retry_count": (F.col("retry_count") + F.col("_n")).cast("int"), "last_error": F.col("_err")}
    final = joined.select(*[F.when(failed, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in notifications.columns])
    return result, final


def pending_batch(notifications: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` oldest pending notifications (a bounded top-n, then numbered)."""
    top = notifications.where(F.col("status") == "pending").orderBy("created_at", "id").limit(n)
    return with_position(top.select("id", "created_at"), [F.col("created_at").asc(), F.col("id").asc()]).select(
        F.col("position").cast("int").alias("position"), "id", "created_at"
    )


def publish_batches(notifications: DataFrame, batch_size: int = 10) -> DataFrame:
    """Every pending notification with its batch number, oldest first, ``batch_size`` per batch."""
    pending = notifications.where(F.col("status") == "pending").select("id", "created_at")
    ranked = with_position(pending, [F.col("created_at").asc(), F.col("id").asc()])
    return ranked.select("id", F.ceil(F.col("position") / batch_size).cast("bigint").alias("batch_no"))


def mark_published(notifications: DataFrame, published: DataFrame, run_time=None) -> DataFrame:
    """Published notifications become queued at ``run_time`` with no error."""
    when = F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")
    flag = published.select("id", F.lit(True).alias("_pub"))
    n = notifications.join(flag, "id", "left")
    hit = F.col("_pub").isNotNull()
    return n.select(
        *[
            F.when(hit, F.lit("queued")).otherwise(F.col(c)).alias(c) if c == "status"
            else F.when(hit, when).otherwise(F.col(c)).alias(c) if c == "queued_at"
            else F.when(hit, F.lit(None)).otherwise(F.col(c)).alias(c) if c == "last_error"
            else F.col(c)
            for c in notifications.columns
        ]
    )


DEFAULT_CURSOR_BEFORE = "2024-01-30T00:00:00Z"
MESSAGE_PREFIX = "🔔 Уведомление: "


def default_cursor(notifications: DataFrame) -> int:
    """The highest id created before the default cut-over instant (0 if none)."""
    value = notifications.where(F.col("created_at") < F.lit(DEFAULT_CURSOR_BEFORE).cast("timestamp")).agg(
        F.max("id")
    ).first()[0]
    return int(value or 0)


def subscribers(subscriptions: DataFrame) -> DataFrame:
    """Chats that opted in; a NULL flag reads as off."""
    return subscriptions.where(F.col("notify_enabled")).select("tg_user_id")


def chat_message(notification_cols: list[str]) -> F.Column:
    text = F.col("message_text")
    whole = F.to_json(F.struct(*[F.col(c) for c in notification_cols]))
    return F.concat(F.lit(MESSAGE_PREFIX), F.when(F.coalesce(text, F.lit("")) != "", text).otherwise(whole))


def fan_out(notifications: DataFrame, subscriptions: DataFrame, cursor: int) -> DataFrame:
    """Every notification above the cursor paired with every opted-in chat.

    This is a true product of two tables; the notification side is the batch
    above the cursor, which the bot keeps small, and the subscriber side is
    joined by a broadcast only when Spark's size check allows it.
    """
    fresh = notifications.where(F.col("id") > cursor).select(
        F.col("id").alias("notification_id"), chat_message(notifications.columns).alias("message")
    )
    return fresh.crossJoin(subscribers(subscriptions)).select("notification_id", "tg_user_id", "message")


def advance_cursor(notifications: DataFrame, cursor: int) -> DataFrame:
    """The cursor moved to the highest id seen, never backwards."""
    return notifications.agg(F.max("id").alias("_m")).select(
        F.greatest(F.lit(cursor).cast("bigint"), F.coalesce("_m", F.lit(cursor).cast("bigint"))).alias("cursor")
    )
