"""Every outcome of the write jobs and the tables they leave, worked out by hand on made-up rows."""

import datetime as dt
import json
from types import SimpleNamespace

import pytest

from muster.plans import calendar, listings, members, outbox
from tests.helpers import T0, event, hours, requests, table, user

LONG = "x" * 256


def news(id, title="old", date=dt.datetime(2024, 1, 1)):
    return (id, title, "short", "full", date, T0, 1)


def article(**fields):
    return {"title": "t", "short_description": "s", "full_description": "f", **fields}


def badge(**fields):
    return {"achivements_name": "n", "icon_name": "i", "description": "d", **fields}


def member(**fields):
    return {"full_name": "Made Up", "telegram": "@made_up", "phone_number": "+7 (999) 000-00-01", **fields}


LOG = {
    "create_user": [
        (1, member()), (2, "{"), (3, member(full_name=" ")), (4, member(phone_number="12")), (5, member(telegram="1abc_d")),
        (6, member(full_name=LONG)), (7, member()), (8, member(telegram="user_one")), (9, member(telegram="other_one", rating=3)),
    ],
    "link_account": [
        (20, 1, {"telegram": "linked_one"}), (21, 2, {"telegram": "user_one"}), (22, 2, {"telegram": "linked_one"}),
        (23, 2, {"telegram_id": 70}), (24, 9, {"phone_number": "1"}), (25, 1, "null"), (26, 2, {"telegram_id": 71, "phone_number": "2"}), (27, 1, {}),
    ],
    "create_achievement": [(30, badge()), (31, badge(condition_value="x")), (32, badge(icon_name=None)), (33, badge(condition_type=LONG)), (34, badge())],
    "patch_event": [
        (40, 7, {"title": "new", "start_time": "9:30", "event_date": None}), (41, 7, {"event_date": "31.02.2024"}), (42, 8, {}),
        (43, 7, "["), (44, 7, {"weight": "2"}), (45, 7, {"weight": 2, "participants_limit": 99, "start_time": ""}),
    ],
    "create_news": [(50, article(news_date="2024-02-03T04:05:06")), (51, article(news_date="soon")), (52, article(full_description=None)), (53, article(title=LONG)), (54, article())],
    "replace_news": [
        (60, 3, article(title="first")), (61, 3, article(title="last")), (62, 9, article()), (63, 3, article(title=None)),
        (64, 3, article(short_description=LONG)), (65, 3, "x"), (66, 4, article(news_date="2024-02-03T04:05:06")),
    ],
    "create_notification": [
        (70, {"user_id": 1, "notification_type": "info", "message_text": "a"}), (71, {"user_id": 99, "notification_type": "info", "message_text": "a"}),
        (72, {"user_id": 2, "event_id": 7, "notification_type": "info", "message_text": "b"}),
    ],
    "list_events": [(80, {"filter": "all"}), (81, {"filter": "nonsense"}), (82, {"page": "2"})],
    "list_achievements": [(85, {}), (86, {"page": "9", "limit": "1"})],
}


@pytest.fixture(scope="module")
def jobs(spark, tmp_path_factory):
    """Runs a job over the tables: its outcomes by seq, and a function that reads what it wrote."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = {
        "users": [user(1, "user_one"), user(2, "user_two", telegram_id=5), user(3, "user_three", telegram_id=70)],
        "club_events": [event(7, dt.date(2024, 2, 1), start=hours(8))], "news": [news(3), news(4)],
        "achievements": [(5, "a", "b", "c", None, None, T0)],
        "notifications": [
            (i, 1, None, "info", text, "pending", 0, None, T0 + dt.timedelta(days=d), None, None)
            for i, text, d in [(10, "hello", 0), (11, "hello", 20), (12, "", 21)]
        ],
        "subscriptions": [(5, True), (6, False), (7, None), (8, True)],
        "user_events": [], "user_achievements": [], "login_codes": [], "bot_updates": [], "roster_rows": [],
    }
    for name, some in rows.items():
        table(spark, name, some).write.parquet(f"{folder}/{name}.parquet")
    log = []
    for op, entries in LOG.items():
        for entry in entries:
            target, body = (entry[1], entry[2]) if len(entry) == 3 else (None, entry[1])
            log.append((entry[0], op, 99 if entry[0] == 54 else 1, "Админ", target, body))
    requests(spark, log).write.parquet(f"{folder}/requests.parquet")

    def run(job, **kw):
        out = str(tmp_path_factory.mktemp("out")) + "/written"
        outcomes = job(spark, folder, out=out, **kw)
        return SimpleNamespace(rows={r.seq: tuple(r)[1:] for r in outcomes.collect()}, table=lambda name: {
            r[0]: r for r in spark.read.parquet(f"{out}/{name}").collect()}, out=out)

    run.folder = folder
    return run


def test_create_users(jobs):
    got = jobs(members.create_users)
    assert got.rows == {
        1: ("CREATED", None, 4), 2: ("MALFORMED", None, None), 3: ("BLANK_FIELD", "full_name", None),
        4: ("INVALID_PHONE", "INVALID_LENGTH", None), 5: ("INVALID_HANDLE", "BAD_FIRST_CHAR", None), 6: ("TOO_LONG", "full_name", None),
        7: ("CONFLICT", None, None), 8: ("CONFLICT", None, None), 9: ("CREATED", None, 5),
    }
    users = got.table("users")
    assert sorted(users) == [1, 2, 3, 4, 5]
    new = users[4]
    assert (new.telegram, new.phone_number, new.role, new.rating, users[5].rating) == ("made_up", "89990000001", "боец", None, 3)


def test_link_accounts(jobs):
    got = jobs(members.link_accounts)
    assert {seq: outcome for seq, (_, outcome) in got.rows.items()} == {
        20: "UPDATED", 21: "CONFLICT", 22: "CONFLICT", 23: "CONFLICT", 24: "NOT_FOUND", 25: "MALFORMED", 26: "UPDATED", 27: "UPDATED"}
    users = got.table("users")
    assert (users[1].telegram, users[2].telegram, users[2].telegram_id, users[2].phone_number) == ("linked_one", "user_two", 71, "2")


def test_create_achievements(jobs):
    got = jobs(calendar.create_achievements)
    assert got.rows == {
        30: ("CREATED", None, 6), 31: ("MALFORMED", None, None), 32: ("BLANK_FIELD", "icon_name", None),
        33: ("TOO_LONG", "condition_type", None), 34: ("CREATED", None, 7)}
    assert sorted(got.table("achievements")) == [5, 6, 7]


def test_patch_events(jobs):
    got = jobs(calendar.patch_events)
    assert got.rows == {
        40: (7, "UPDATED", None), 41: (7, "INVALID_SCHEDULE", "event_date"), 42: (8, "NOT_FOUND", None),
        43: (7, "MALFORMED", None), 44: (7, "MALFORMED", None), 45: (7, "UPDATED", None)}
    after = got.table("club_events")[7]
    assert (after.title, after.start_time, after.event_date, after.weight, after.participants_limit) == ("new", 0, dt.date(2024, 2, 1), 2, 10)


def test_create_and_replace_news(jobs):
    got = jobs(calendar.create_news)
    assert got.rows == {
        50: ("CREATED", None, 5), 51: ("MALFORMED", None, None), 52: ("NOT_NULL", "full_description", None),
        53: ("TOO_LONG", "title", None), 54: ("FK_VIOLATION", None, None)}
    assert got.table("news")[5].news_date == dt.datetime(2024, 2, 3, 4, 5, 6)
    got = jobs(calendar.replace_news)
    assert {seq: outcome for seq, (_, outcome) in got.rows.items()} == {
        60: "REPLACED", 61: "REPLACED", 62: "NOT_FOUND", 63: "NOT_NULL", 64: "TOO_LONG", 65: "MALFORMED", 66: "REPLACED"}
    after = got.table("news")
    assert (after[3].title, after[3].news_date, after[4].news_date) == ("last", None, dt.datetime(2024, 2, 3, 4, 5, 6))


def test_new_notifications(spark, jobs):
    got = jobs(outbox.create_notifications)
    assert {seq: row[0] for seq, row in got.rows.items()} == {70: "CREATED", 71: "FK_VIOLATION", 72: "CREATED"}
    assert {i: (r.status, r.retry_count) for i, r in got.table("notifications").items() if i > 12} == {13: ("pending", 0), 14: ("pending", 0)}
    rows = {r.seq: tuple(r)[1:] for r in outbox.assign_defaults(spark, jobs.folder).collect()}
    assert rows == {70: (13, "pending", 0, None, None, None), 72: (14, "pending", 0, None, None, None)}


def test_fan_out_and_cursor(spark, jobs):
    """Notifications 11 and 12 came after the outage; chats 5 and 8 have opted in."""
    rows = outbox.fan_out(spark, jobs.folder).collect()
    assert {(r.notification_id, r.tg_user_id) for r in rows} == {(11, 5), (11, 8), (12, 5), (12, 8)}
    assert {r.message for r in rows if r.notification_id == 11} == {"🔔 Уведомление: hello"}
    assert all(json.loads(r.message.removeprefix("🔔 Уведомление: "))["id"] == 12 for r in rows if r.notification_id == 12)
    assert len(outbox.fan_out(spark, jobs.folder, cursor=0).collect()) == 6
    assert [outbox.advance_cursor(spark, jobs.folder, cursor=c).first()[0] for c in (None, 3, 50)] == [12, 12, 50]


def test_required_fields_and_badge_view(spark, jobs):
    rows = {r.seq: r.field for r in members.required_field_errors(spark, jobs.folder).collect()}
    assert rows == {3: "full_name", 32: "icon_name"}
    view = listings.achievement_view(spark, jobs.folder)
    assert view.columns == ["id", "achivements_name", "icon_name", "description", "condition_type", "condition_value"]
    assert [tuple(r) for r in view.collect()] == [(5, "a", "b", "c", None, None)]
