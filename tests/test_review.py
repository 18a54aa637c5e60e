"""Event creation, oversized numbers, long account chains and strict bodies; all rows are made up."""

import datetime as dt

from muster.operators import catalog, members
from muster.sources.requests import decode_requests
from tests.helpers import event, requests, table, user


def test_create_events_outcomes_and_rows(spark):
    day = {"event_date": "05.02.2024"}
    bodies = [
        {**day, "title": "t", "start_time": "9:30", "end_time": "", "participants_limit": 5, "weight": 2}, day,
        {"event_date": "31.02.2024"}, {**day, "start_time": "25:00"}, {"event_date": None}, {**day, "weight": 99999999999},
        {**day, "title": 5}, {**day, "audience": "x" * 151}, '{"event_date": "05.02', [],
    ]
    rows = [(i, "create_event", 1, None, None, b if b != [] else "[]") for i, b in enumerate(bodies)]
    rows += [(90, "create_event", None, None, None, day), (91, "create_event", 77, None, None, day)]
    outcomes, created = catalog.create_events(
        requests(spark, rows), table(spark, "users", [user(1, "user_one")]), table(spark, "club_events", [event(40, dt.date(2024, 1, 1))]))
    assert {r.seq: (r.outcome, r.detail, r.event_id) for r in outcomes.collect()} == {
        0: ("CREATED", None, 41), 1: ("CREATED", None, 42), 2: ("INVALID_SCHEDULE", "event_date", None),
        3: ("INVALID_SCHEDULE", "start_time", None), 4: ("NOT_NULL", "event_date", None), 5: ("MALFORMED", None, None),
        6: ("MALFORMED", None, None), 7: ("TOO_LONG", "audience", None), 8: ("MALFORMED", None, None),
        9: ("MALFORMED", None, None), 90: ("UNAUTHORIZED", None, None), 91: ("FK_VIOLATION", "created_by", None),
    }
    date, half_ten = dt.date(2024, 2, 5), (9 * 60 + 30) * 60_000_000
    assert sorted(map(tuple, created.collect())) == [
        (41, date, half_ten, 0, "t", None, 2, 5, 0, 1), (42, date, None, None, None, None, None, 0, 0, 1)]


def test_numbers_beyond_32_bits_do_not_stop_a_batch(spark):
    reqs = requests(spark, [
        (1, "patch_user", 1, None, 1, {"rating": 99999999999}), (2, "patch_user", 1, None, 1, {"rating": 7}),
        (3, "create_achievement", 1, None, None, {"achivements_name": "a", "icon_name": "b", "description": "c", "condition_value": 99999999999}),
        (4, "patch_event", 1, None, 40, {"weight": 99999999999}),
    ])
    outcomes, after = members.patch_users(reqs, table(spark, "users", [user(1, "user_one")]))
    assert {r.seq: r.outcome for r in outcomes.collect()} == {1: "MALFORMED", 2: "UPDATED"}
    assert after.first().rating == 7
    badges, new = catalog.create_achievements(reqs, table(spark, "achievements", []))
    assert [r.outcome for r in badges.collect()] == ["MALFORMED"] and new.count() == 0
    patched, events = catalog.patch_events(reqs, table(spark, "club_events", [event(40, dt.date(2024, 1, 1))]))
    assert [r.outcome for r in patched.collect()] == ["MALFORMED"] and events.first().weight is None


def test_long_chains_of_accounts_are_one_group(spark):
    """Each account shares its phone with the one before and its handle with the one after."""
    rows = [user(i, f"{'@' * (i % 2)}handle_{(i + 1) // 2}", phone=f"8999{i // 2:07d}") for i in range(320)]
    groups = members.duplicate_accounts(table(spark, "users", rows)).collect()
    assert len(groups) == 320 and {(r.group_id, r["size"]) for r in groups} == {(0, 320)}


def test_only_whole_json_objects_count(spark):
    bodies = ['{"a":1}', ' {"a":1} \n', "{'a':1}", '{"a":1} tail', "[1]", "null", '{"a":', None, ""]
    decoded = decode_requests(requests(spark, [(i, "get_user", None, None, None, b) for i, b in enumerate(bodies)]))
    assert {r.seq for r in decoded.collect() if r.ok} == {0, 1}
