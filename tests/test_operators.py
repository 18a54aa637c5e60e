"""Operator semantics on small hand-built tables, and laws checked against brute force.

Every name, chat handle, phone number and login code below is made up for the test.
"""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from muster.functions.schedule import Clock, is_ongoing, is_past, is_upcoming
from muster.operators import chatbot, lookups, members, outbox, registration, roster
from muster.operators.ranking import with_position, with_running
from tests.helpers import T0, event, hours, requests, table, user

TODAY = dt.date(2024, 1, 15)


def test_phases_at_noon(spark):
    rows = [
        event(1, TODAY, hours(12), hours(13)), event(2, TODAY, hours(10), hours(12)), event(3, TODAY),
        event(4, TODAY, hours(14), hours(7)), event(5, dt.date(2024, 1, 14)), event(6, dt.date(2024, 1, 16)),
    ]
    ev = table(spark, "club_events", rows)
    c = Clock()
    args = (F.col("event_date"), F.col("start_time"), F.col("end_time"))
    got = {r.id: (r.p, r.o, r.u) for r in ev.select(
        "id", is_past(c, *args).alias("p"), is_ongoing(c, *args).alias("o"), is_upcoming(c, *args).alias("u")
    ).collect()}
    assert got == {
        1: (False, True, False), 2: (False, True, False), 3: (False, True, False),
        4: (True, False, True), 5: (True, False, False), 6: (False, False, True),
    }


def _allocate(spark, reqs, events, users, registered=()):
    regs = spark.createDataFrame(reqs, "seq bigint, user_id bigint, event_id bigint")
    out = registration.allocate_seats(
        regs, table(spark, "club_events", events), table(spark, "users", users),
        spark.createDataFrame(list(registered), "user_id bigint, event_id bigint, attended boolean"),
    )
    return {r.seq: r.status for r in out.collect()}


def test_first_come_seats(spark):
    users = [user(i, f"user_{i:03d}") for i in (1, 2, 3)]
    events = [event(10, dt.date(2024, 2, 1), limit=2, current=0)]
    reqs = [(1, 1, 10), (2, 1, 10), (3, 2, 10), (4, 1, 10), (5, 3, 10)]
    assert _allocate(spark, reqs, events, users) == {
        1: "SUCCESS", 2: "ALREADY_REGISTERED", 3: "SUCCESS", 4: "NO_VACANCY", 5: "NO_VACANCY",
    }


def test_closed_full_and_unknown(spark):
    users = [user(1, "user_001")]
    events = [
        event(10, TODAY, hours(9), hours(12)), event(11, dt.date(2024, 2, 1), limit=None),
        event(12, dt.date(2024, 2, 1), limit=5, current=5),
    ]
    reqs = [(1, 1, 10), (2, 1, 11), (3, 1, 12), (4, 1, 99), (5, None, 11), (6, 7, 12), (7, 7, 11)]
    got = _allocate(spark, reqs, events, users)
    assert got == {1: "REGISTRATION_CLOSED", 2: "NO_VACANCY", 3: "NO_VACANCY", 4: "NOT_FOUND",
                   5: "UNAUTHORIZED", 6: "NO_VACANCY", 7: "NO_VACANCY"}
    got = _allocate(spark, [(1, 7, 13)], [event(13, dt.date(2024, 2, 1), limit=3)], users)
    assert got == {1: "FK_VIOLATION"}


def _serial_model(reqs, events, users, registered):
    """One request at a time, as the single-statement SQL does it."""
    current = {e[0]: (e[8] or 0) for e in events}
    limits = {e[0]: e[7] for e in events}
    regs = set(registered)
    out = {}
    for seq, u, e in sorted(reqs):
        if u is None:
            out[seq] = "UNAUTHORIZED"
        elif e not in limits:
            out[seq] = "NOT_FOUND"
        elif limits[e] is None or current[e] >= limits[e]:
            out[seq] = "NO_VACANCY"
        elif u not in users:
            out[seq] = "FK_VIOLATION"
        elif (u, e) in regs:
            out[seq] = "ALREADY_REGISTERED"
        else:
            regs.add((u, e))
            current[e] += 1
            out[seq] = "SUCCESS"
    return out


def test_allocation_matches_serial_model(spark):
    rnd = random.Random(7)
    user_ids = list(range(1, 30))
    events = [event(100 + i, dt.date(2024, 2, 1), limit=rnd.choice([None, 0, 1, 3, 8]), current=rnd.choice([None, 0, 2]))
              for i in range(6)]
    # One hot event gets most requests.
    reqs = [(s, rnd.choice(user_ids + [None, 999]), 100 if rnd.random() < 0.6 else rnd.choice([101, 102, 103, 104, 105, 7]))
            for s in rnd.sample(range(1, 10_000), 400)]
    registered = [(rnd.choice(user_ids), 100 + rnd.randrange(6)) for _ in range(10)]
    want = _serial_model(reqs, events, set(user_ids), set(registered))
    got = _allocate(spark, reqs, events, [user(i, f"user_{i:03d}") for i in user_ids],
                    [(u, e, False) for u, e in set(registered)])
    assert got == want


def test_positions_match_row_number_with_a_hot_group(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["hot"] * 8 + ["a", "b", None]), rnd.randrange(50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(7)
    got = with_position(df, [F.col("v").asc(), F.col("id").asc()], ["g"])
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    assert sorted(map(tuple, got.select("id", "position").collect())) == sorted(
        map(tuple, want.select("id", "position").collect()))
    running = with_running(df, [F.col("id").asc()], ["g"], {"s": ("sum", F.col("v")), "m": ("max", F.col("v"))})
    w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("id", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("s"), F.max("v").over(w).alias("m"))
    assert sorted(map(tuple, running.select("id", "s", "m").collect())) == sorted(map(tuple, want.collect()))


def test_identity_prefers_phone(spark):
    users = table(spark, "users", [user(1, "user_one", phone="89990000001"), user(2, "user_two", phone="89990000002", telegram_id=55)])
    reqs = requests(spark, [
        (1, "auth_telegram", None, None, None, {"phone_number": "89990000001", "username": "user_two", "telegram_id": 55}),
        (2, "auth_telegram", None, None, None, {"phone_number": "0", "username": "user_two"}),
        (3, "auth_telegram", None, None, None, {"phone_number": "0", "username": "x", "telegram_id": 55}),
        (4, "auth_telegram", None, None, None, {"phone_number": "  ", "username": "user_two"}),
        (5, "auth_telegram", None, None, None, '{"phone_number": "8999'),
        (6, "auth_telegram", None, None, None, {"phone_number": "0", "telegram_id": 0}),
    ])
    got = {r.seq: (r.outcome, r.user_id, r.matched_by) for r in lookups.resolve_identity(reqs, users).collect()}
    assert got == {1: ("MATCHED", 1, "phone"), 2: ("MATCHED", 2, "handle"), 3: ("MATCHED", 2, "chat_id"),
                   4: ("BAD_REQUEST", None, None), 5: ("BAD_REQUEST", None, None), 6: ("NOT_FOUND", None, None)}


def _notifications(spark, rows):
    full = [(i, 1, None, "info", "hello", s, rc, err, T0, None, None) for i, s, rc, err in rows]
    return table(spark, "notifications", full)


def test_outbox_life_cycle(spark):
    n = _notifications(spark, [(1, "pending", 0, None), (2, "sent", 2, None)])
    reqs = requests(spark, [
        (1, "mark_queued", None, None, 1, {}), (2, "mark_sent", None, None, 1, {}),
        (3, "mark_failed", None, None, 1, {"error": "timeout"}), (4, "retry_failed", None, None, 1, {}),
        (5, "mark_queued", None, None, 2, {}), (6, "mark_failed", None, None, 2, {}),
        (7, "retry_failed", None, None, 2, {}), (8, "retry_failed", None, None, 2, {}),
        (9, "mark_sent", None, None, 2, {}), (10, "mark_sent", None, None, 2, {}), (11, "mark_queued", None, None, 77, {}),
    ])
    per, final = outbox.apply_notification_actions(reqs, n)
    got = {r.seq: (r.outcome, r.status, r.retry_count) for r in per.collect()}
    assert got == {
        1: ("APPLIED", "queued", 0), 2: ("APPLIED", "sent", 0), 3: ("APPLIED", "failed", 1), 4: ("APPLIED", "pending", 1),
        5: ("NO_MATCH", "sent", 2), 6: ("APPLIED", "failed", 3), 7: ("APPLIED", "pending", 3),
        8: ("NO_MATCH", "pending", 3), 9: ("APPLIED", "sent", 3), 10: ("NO_MATCH", "sent", 3),
        11: ("NO_MATCH", None, None),
    }
    f = {r.id: r for r in final.collect()}
    assert (f[1].status, f[1].retry_count, f[1].last_error) == ("pending", 1, None)
    assert f[1].queued_at is not None and f[1].sent_at is not None
    assert (f[2].status, f[2].retry_count) == ("sent", 3)


def test_code_exchange(spark):
    m = dt.timedelta(minutes=1)
    codes = table(spark, "login_codes", [("AbCdE12345", 7, T0), ("ZzZzZ99999", 8, T0), ("AbCdE12345", 9, T0 + 20 * m)])
    reqs = requests(spark, [
        (1, "exchange_code", None, None, None, {"code": "AbCdE12345"}, T0 + 4 * m),
        (2, "exchange_code", None, None, None, {"code": "AbCdE12345"}, T0 + 4.5 * m),
        (3, "exchange_code", None, None, None, {"code": "ZzZzZ99999"}, T0 + 6 * m),
        (4, "exchange_code", None, None, None, {"code": "abcde12345"}, T0 + 1 * m),
        (5, "exchange_code", None, None, None, {"code": "AbCdE12345"}, T0 + 21 * m),
        (6, "exchange_code", None, None, None, "null", T0 + 1 * m),
    ])
    got = {r.seq: (r.outcome, r.user_id) for r in chatbot.redeem_codes(codes, chatbot.redemptions(reqs)).collect()}
    assert got == {1: ("ACCEPTED", 7), 2: ("REJECTED", None), 3: ("REJECTED", None), 4: ("REJECTED", None),
                   5: ("ACCEPTED", 9), 6: ("REJECTED", None)}


def test_roster_import(spark):
    rows = [
        ("a.xlsx", 1, [" ФИО ", "тг", "Телефон", "пол"]),
        ("a.xlsx", 2, ["Иван", "a_user", "89990000001", ""]),
        ("a.xlsx", 3, ["", "b_user", ""]),
        ("a.xlsx", 4, ["Пётр", "a_user", "89990000002", "м"]),
        ("a.xlsx", 5, ["Анна", "@a_user", "89990000003"]),
        ("a.xlsx", 6, []),
        ("b.xlsx", 1, ["фио", "телефон"]),
        ("b.xlsx", 2, ["x", "y"]),
    ]
    rr = table(spark, "roster_rows", rows)
    users = table(spark, "users", [user(10, "taken")])
    outcomes, created = roster.import_rosters(rr, users)
    got = {(r.path, r.sheet_row): (r.outcome, r.detail, r.user_id) for r in outcomes.collect()}
    assert got == {
        ("a.xlsx", 2): ("CREATED", None, 11), ("a.xlsx", 3): ("BLANK_FIELD", "fullname,phonenumber", None),
        ("a.xlsx", 4): ("DUPLICATE", None, None), ("a.xlsx", 5): ("CREATED", None, 12),
        ("b.xlsx", 1): ("MISSING_COLUMN", "тг", None),
    }
    summary = {r.path: r for r in roster.import_summary(rr, outcomes).collect()}
    a = summary["a.xlsx"]
    assert (a.total_rows, a.created, a.failed) == (3, 2, 1)
    assert [tuple(e) for e in a.errors] == [(3, "fullname", "BLANK"), (3, "phonenumber", "BLANK"), (4, "telegram", "DUPLICATE")]
    assert [tuple(e) for e in summary["b.xlsx"].errors] == [(1, "тг", "MISSING_COLUMN")]
    assert {r.telegram: r.gender for r in created.collect()} == {"a_user": None, "@a_user": None}


def test_claim_rounds_match_serial_model(spark):
    from muster.operators.claims import resolve_claims

    rnd = random.Random(11)
    reqs = [(s, rnd.randrange(1, 8), rnd.choice(["h1", "h2", "h3", None])) for s in rnd.sample(range(1, 1000), 60)]
    # A value freed by a member stays blocked for others: start holders are
    # rejected before the rounds, so here no handle is held at the start.
    df = spark.createDataFrame(reqs, "seq bigint, member bigint, value string")
    state = resolve_claims(df.select("seq", "member"),
                           df.where(F.col("value").isNotNull()).select("seq", F.lit("telegram").alias("key"), "value"))
    got = {r.seq: r.accepted for r in state.collect()}
    want = {}
    claimed = {}
    for seq, member, handle in sorted(reqs):
        if handle is not None and claimed.get(handle, member) != member:
            want[seq] = False
            continue
        want[seq] = True
        if handle is not None:
            claimed.setdefault(handle, member)
    assert got == want


def test_duplicate_accounts_chain(spark):
    users = table(spark, "users", [
        user(1, "Alpha_1", phone="8 999 000 00 01"), user(2, "@alpha_1", phone="89990000002"),
        user(3, "gamma_3", phone="+7 999 000-00-02"), user(4, "delta_4", phone="abc"), user(5, "eps_5", phone="abc"),
    ])
    got = {r.user_id: (r.group_id, r.size) for r in members.duplicate_accounts(users).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3)}


def test_subscriptions_last_press_wins(spark):
    subs = table(spark, "subscriptions", [(1, True), (2, None), (3, False)])
    ups = table(spark, "bot_updates", [
        (10, T0, 1, None, "notify_no", None, None), (11, T0, 1, None, "notify_yes", None, None),
        (12, T0, 2, None, "notify_no", None, None), (9, T0, 4, None, "notify_yes", None, None),
        (13, T0, 3, None, "text", None, "hi"),
    ])
    got = {r.tg_user_id: (r.notify_enabled, r.changed) for r in chatbot.upsert_subscriptions(subs, ups).collect()}
    assert got == {1: (True, False), 2: (False, False), 3: (False, False), 4: (True, True)}


def test_member_pages_as_json(spark):
    import json

    from muster.operators import export

    users = table(spark, "users", [
        (1, "Б", None, None, None, None, 3, "8999", "b_user", None, dt.datetime(2023, 1, 2, 3, 4, 5, 120000, tzinfo=dt.timezone.utc), None, 9),
        (2, "А", "Ж", None, None, 5, None, "8998", "a_user", None, dt.datetime(2023, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc), "Админ", None),
    ])
    reqs = requests(spark, [(1, "list_users", None, None, None, {"sort": "", "page": "1", "limit": "1"}),
                            (2, "list_users", None, None, None, {"page": "9"})])
    docs = {r.seq: json.loads(r.json) for r in export.export_pages(reqs, users).collect()}
    assert docs[1] == {"users": [{"id": 2, "full_name": "А", "gender": "Ж", "rating": 5, "visited_events_count": 0,
                                  "phone_number": "8998", "telegram": "a_user", "role": "Админ",
                                  "join_date": "2023-01-02T03:04:05Z"}],
                       "pagination": {"page": 1, "limit": 1, "offset": 0}}
    assert docs[2] == {"users": [], "pagination": {"page": 9, "limit": 20, "offset": 160}}
    one = export.rfc3339_utc(F.col("t"))
    t = spark.createDataFrame([(dt.datetime(2023, 1, 2, 3, 4, 5, 120000, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert t.select(one).first()[0] == "2023-01-02T03:04:05.12Z"
