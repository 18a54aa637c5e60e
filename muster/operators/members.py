"""Member writes: create, patch, link chat accounts, delete; duplicate detection.

Each write takes the current tables and a table of requests and returns one
outcome per distinct ``seq`` plus the new users table.  Requests apply in
``seq`` order; checks that depend on earlier requests of the same batch are
expressed as per-key aggregations or resolved in rounds (``resolve_claims``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions import jsonbody as J
from muster.functions.handles import folded_handle, handle_reason, strip_one_at
from muster.functions.phones import strict_phone, strict_phone_reason
from muster.functions.text import is_blank
from muster.operators.claims import first_claims_win, resolve_claims
from muster.operators.cleaning import patch_decision
from muster.operators.ranking import with_position
from muster.sources.requests import distinct_requests, with_body

MEMBER_ROLE = "боец"
TEXT_LIMITS = [("full_name", 255), ("gender", 50), ("direction_vector", 255), ("study_group", 100)]
USER_COLUMNS = [
    "id", "full_name", "gender", "direction_vector", "study_group", "rating",
    "visited_events_count", "phone_number", "telegram", "avatar_url", "join_date", "role",
    "telegram_id",
]


def max_id(df: DataFrame, column: str = "id") -> int:
    """Largest stored id (0 for an empty table): one scalar, read by one small job."""
    value = df.agg(F.max(column)).first()[0]
    return int(value or 0)


def outcome_detail(outcome: str, detail=None):
    """An (o, d) struct: an early rejection and its detail."""
    d = F.lit(None).cast("string") if detail is None else detail.cast("string")
    return F.struct(F.lit(outcome).alias("o"), d.alias("d"))


def _chain(pairs):
    out = None
    for cond, value in pairs:
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


def create_users(requests: DataFrame, users: DataFrame, run_time=None) -> tuple[DataFrame, DataFrame]:
    """Outcomes (seq, outcome, detail, user_id) and the users rows created."""
    r = with_body(distinct_requests(requests, ("create_user",)))
    v = F.col("_v")
    name, handle_raw, phone_raw = J.jstring(v, "full_name"), J.jstring(v, "telegram"), J.jstring(v, "phone_number")
    handle = strip_one_at(handle_raw)
    blank = _chain([(is_blank(c), F.lit(n)) for n, c in
                    (("full_name", name), ("telegram", handle_raw), ("phone_number", phone_raw))])
    too_long = _chain([(F.char_length(J.jstring(v, c)) > n, F.lit(c)) for c, n in TEXT_LIMITS])
    r = r.select(
        "seq", "_ok", "_v",
        name.alias("full_name"), handle.alias("telegram"),
        strict_phone(phone_raw).alias("phone_number"),
        F.when(F.col("_ok"), blank).alias("_blank"),
        strict_phone_reason(phone_raw).alias("_phone_reason"),
        handle_reason(handle).alias("_handle_reason"),
        too_long.alias("_too_long"),
    )
    pre = (
        F.when(~F.col("_ok"), outcome_detail("MALFORMED"))
        .when(F.col("_blank").isNotNull(), outcome_detail("BLANK_FIELD", F.col("_blank")))
        .when(F.col("_phone_reason").isNotNull(), outcome_detail("INVALID_PHONE", F.col("_phone_reason")))
        .when(F.col("_handle_reason").isNotNull(), outcome_detail("INVALID_HANDLE", F.col("_handle_reason")))
        .when(F.col("_too_long").isNotNull(), outcome_detail("TOO_LONG", F.col("_too_long")))
    )
    r = r.withColumn("_pre", pre)
    valid = r.where(F.col("_pre").isNull())
    taken = users.select("telegram").distinct().withColumn("_taken", F.lit(True))
    valid = valid.join(taken, "telegram", "left")
    firsts = valid.where(F.col("_taken").isNull()).groupBy("telegram").agg(F.min("seq").alias("_first"))
    valid = valid.join(firsts, "telegram", "left")
    created = valid.where(F.col("seq") == F.col("_first"))
    base = max_id(users)
    created = with_position(created.select("seq"), [F.col("seq").asc()]).select(
        "seq", (F.lit(base) + F.col("position")).alias("user_id")
    )
    out = r.join(created, "seq", "left")
    outcome = F.coalesce(
        F.col("_pre.o"), F.when(F.col("user_id").isNotNull(), F.lit("CREATED")).otherwise(F.lit("CONFLICT"))
    )
    outcomes = out.select("seq", outcome.alias("outcome"), F.col("_pre.d").alias("detail"), "user_id")
    run_time = F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")
    new_rows = out.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("id"), "full_name",
        F.when(~is_blank(J.jstring(v, "gender")), J.jstring(v, "gender")).alias("gender"),
        J.jstring(v, "direction_vector").alias("direction_vector"),
        J.jstring(v, "study_group").alias("study_group"),
        J.jint(v, "rating").alias("rating"),
        J.jint(v, "visited_events_count").alias("visited_events_count"),
        "phone_number", "telegram",
        J.jstring(v, "avatar_url").alias("avatar_url"),
        run_time.alias("join_date"), F.lit(MEMBER_ROLE).alias("role"),
        F.lit(None).cast("bigint").alias("telegram_id"),
    )
    return outcomes, new_rows


PATCH_TEXT = ["full_name", "gender", "direction_vector", "study_group", "phone_number", "telegram", "avatar_url", "role"]
PATCH_INT = ["rating", "visited_events_count"]


def _apply_last_values(users: DataFrame, updates: DataFrame, fields: list[str], key: str = "id") -> DataFrame:
    """Each field takes the value of the last update (by seq) that set it, else its old value."""
    aggs = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias("_new_" + f) for f in fields]
    last = updates.groupBy(F.col("target_id").alias(key)).agg(*aggs)
    joined = users.join(last, key, "left")
    return joined.select(
        *[F.coalesce(F.col("_new_" + c), F.col(c)).alias(c) if c in fields else F.col(c) for c in users.columns]
    )


def _type_ok(v, fields_text, fields_int):
    ok = F.lit(True)
    for f in fields_text:
        ok = ok & (J.jabsent(v, f) | (J.jtype(v, f) == "STRING"))
    for f in fields_int:
        ok = ok & (J.jabsent(v, f) | J.jint(v, f).isNotNull())
    return ok


def patch_users(requests: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes (seq, user_id, outcome) and the patched users table."""
    r = with_body(distinct_requests(requests, ("patch_user",)))
    v = F.col("_v")
    decision = patch_decision()
    r = r.select(
        "seq", "target_id", decision.alias("_decision"),
        (F.col("_ok") & _type_ok(v, PATCH_TEXT, []) & _type_ok(v, [], PATCH_INT)).alias("_well_formed"),
        *[J.jstring(v, f).alias(f) for f in PATCH_TEXT],
        *[J.jint(v, f).alias(f) for f in PATCH_INT],
    )
    holders = users.select(F.col("id").alias("_holder"), F.col("telegram"))
    exists = users.select(F.col("id").alias("target_id"), F.lit(True).alias("_found"))
    r = r.join(exists, "target_id", "left").join(holders, "telegram", "left")
    eligible = (
        (F.col("_decision") == "ALLOWED") & F.col("_well_formed") & F.col("_found").isNotNull()
    )
    start_conflict = F.col("_holder").isNotNull() & (F.col("_holder") != F.col("target_id"))
    r = r.withColumn("_eligible", eligible & ~start_conflict)
    contenders = r.where("_eligible").select("seq", F.col("target_id").alias("member"), "telegram")
    state = first_claims_win(
        contenders.select("seq", "member"),
        contenders.where(F.col("telegram").isNotNull()).select(
            "seq", F.lit("telegram").alias("key"), F.col("telegram").alias("value")
        ),
    )
    r = r.join(state, "seq", "left")
    outcome = (
        F.when(F.col("_decision") != "ALLOWED", F.col("_decision"))
        .when(~F.col("_well_formed"), F.lit("MALFORMED"))
        .when(F.col("_found").isNull(), F.lit("NOT_FOUND"))
        .when(F.coalesce("accepted", F.lit(False)), F.lit("UPDATED"))
        .otherwise(F.lit("CONFLICT"))
    )
    r = r.withColumn("outcome", outcome)
    outcomes = r.select("seq", F.col("target_id").alias("user_id"), "outcome")
    updated = r.where(F.col("outcome") == "UPDATED")
    return outcomes, _apply_last_values(users, updated, PATCH_TEXT + PATCH_INT)


def link_accounts(requests: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes (seq, user_id, outcome) of account links, and the users table after them."""
    r = with_body(distinct_requests(requests, ("link_account",)))
    v = F.col("_v")
    r = r.select(
        "seq", "target_id", "_ok",
        J.jtext(v, "telegram").alias("telegram"),
        J.jlong(v, "telegram_id").alias("telegram_id"),
        J.jtext(v, "phone_number").alias("phone_number"),
    )
    return apply_links(r, users)


def apply_links(r: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply (seq, target_id, _ok, telegram, telegram_id, phone_number) links in seq order."""
    exists = users.select(F.col("id").alias("target_id"), F.lit(True).alias("_found"))
    by_handle = users.select(F.col("telegram"), F.col("id").alias("_h1"))
    by_chat = users.where(F.col("telegram_id").isNotNull()).select("telegram_id", F.col("id").alias("_h2"))
    r = r.join(exists, "target_id", "left").join(by_handle, "telegram", "left").join(by_chat, "telegram_id", "left")
    start_conflict = (F.col("_h1").isNotNull() & (F.col("_h1") != F.col("target_id"))) | (
        F.col("_h2").isNotNull() & (F.col("_h2") != F.col("target_id"))
    )
    eligible = F.col("_ok") & F.col("_found").isNotNull() & ~start_conflict
    r = r.withColumn("_eligible", eligible)
    contenders = r.where("_eligible")
    claims = contenders.where(F.col("telegram").isNotNull()).select(
        "seq", F.lit("telegram").alias("key"), F.col("telegram").alias("value")
    ).unionByName(
        contenders.where(F.col("telegram_id").isNotNull()).select(
            "seq", F.lit("telegram_id").alias("key"), F.col("telegram_id").cast("string").alias("value")
        )
    )
    state = resolve_claims(contenders.select("seq", F.col("target_id").alias("member")), claims)
    r = r.join(state, "seq", "left")
    outcome = (
        F.when(~F.col("_ok"), F.lit("MALFORMED"))
        .when(F.col("_found").isNull(), F.lit("NOT_FOUND"))
        .when(F.coalesce("accepted", F.lit(False)), F.lit("UPDATED"))
        .otherwise(F.lit("CONFLICT"))
    )
    r = r.withColumn("outcome", outcome)
    outcomes = r.select("seq", F.col("target_id").alias("user_id"), "outcome")
    updated = r.where(F.col("outcome") == "UPDATED")
    return outcomes, _apply_last_values(users, updated, ["telegram", "telegram_id", "phone_number"])


REFERRERS = [
    ("club_events", "created_by"),
    ("user_events", "user_id"),
    ("user_achievements", "user_id"),
    ("user_achievements", "awarded_by"),
    ("news", "created_by"),
    ("notifications", "user_id"),
]


def referenced_ids(targets: DataFrame, tables: dict[str, DataFrame], referrers) -> DataFrame:
    """Target ids that some child row points at: each child table is semi-joined to the
    (usually small) set of targets before the union, so no child table is shuffled whole."""
    parts = [
        tables[t].select(F.col(c).alias("id")).join(targets, "id", "left_semi") for t, c in referrers
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def serial_deletes(r: DataFrame, table: DataFrame, referenced: DataFrame | None) -> DataFrame:
    """Outcome per delete request (seq, target_id): the first request for an existing,
    unreferenced row deletes it; FK_RESTRICT while referenced; NOT_FOUND otherwise."""
    exists = table.select(F.col("id").alias("target_id"), F.lit(True).alias("_found"))
    firsts = r.groupBy("target_id").agg(F.min("seq").alias("_first"))
    r = r.join(exists, "target_id", "left").join(firsts, "target_id", "left")
    if referenced is not None:
        r = r.join(referenced.select(F.col("id").alias("target_id"), F.lit(True).alias("_ref")), "target_id", "left")
    else:
        r = r.withColumn("_ref", F.lit(None).cast("boolean"))
    return r.select(
        "seq", "target_id",
        F.when(F.col("target_id").isNull() | F.col("_found").isNull(), F.lit("NOT_FOUND"))
        .when(F.col("_ref").isNotNull(), F.lit("FK_RESTRICT"))
        .when(F.col("seq") == F.col("_first"), F.lit("DELETED"))
        .otherwise(F.lit("NOT_FOUND"))
        .alias("outcome"),
    )


def delete_users(requests: DataFrame, tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    r = distinct_requests(requests, ("delete_user",)).select("seq", "target_id")
    targets = r.select(F.col("target_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    out = serial_deletes(r, tables["users"], referenced_ids(targets, tables, REFERRERS))
    gone = out.where(F.col("outcome") == "DELETED").select(F.col("target_id").alias("id"))
    return out.select("seq", F.col("target_id").alias("user_id"), "outcome"), tables["users"].join(
        gone, "id", "left_anti"
    )


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Members linked by an equal valid clean phone or an equal folded handle, grouped
    into connected components over the two link keys.

    Each round a member takes the smallest label found under its keys, then that
    label's own label, so even long chains need few rounds.  Ends when nothing changes.
    """
    from muster.checkpoints import pinned

    keys = users.select(
        "id", strict_phone(F.col("phone_number")).alias("_phone"), folded_handle(F.col("telegram")).alias("_handle")
    )
    links = keys.where(F.col("_phone").isNotNull()).select("id", F.concat(F.lit("p:"), "_phone").alias("k")).unionByName(
        keys.where(F.col("_handle").isNotNull()).select("id", F.concat(F.lit("h:"), "_handle").alias("k"))
    )
    # Only keys shared by two or more members link anything.
    shared = links.groupBy("k").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("k")
    links = pinned(links.join(shared, "k", "left_semi"))
    labels = pinned(links.select("id").distinct().withColumn("label", F.col("id")))
    changed = 1
    while changed:
        key_min = links.join(labels, "id").groupBy("k").agg(F.min("label").alias("_kl"))
        proposed = links.join(key_min, "k").groupBy("id").agg(F.min("_kl").alias("_new"))
        nxt = labels.join(proposed, "id", "left").select(
            "id", F.least("label", F.coalesce("_new", "label")).alias("label"), F.col("label").alias("_old")
        )
        onward = nxt.select(F.col("id").alias("label"), F.col("label").alias("_next"))
        nxt = pinned(nxt.join(onward, "label").select("id", F.col("_next").alias("label"), "_old"))
        changed = nxt.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = nxt.drop("_old")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").where(F.col("size") >= 2).select(
        F.col("id").alias("user_id"), F.col("label").alias("group_id"), "size"
    )
