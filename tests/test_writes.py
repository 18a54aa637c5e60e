"""Jobs that write their outputs produce readable, consistent tables."""

import datetime as dt
import tempfile

from muster.operators import contacts
from muster.plans import calendar, members, outbox
from tests.helpers import T0, requests, table, user


def test_chat_ids_of_verified_contacts(spark):
    users = table(spark, "users", [
        user(1, "user_one", phone="89990000001"), user(2, "user_two", phone="89990000002"), user(3, "user_three", telegram_id=70)])
    shared = [(1, 50, "one", 1), (2, 50, "two", 2), (3, 70, "two", 2), (4, 51, "one", 1), (5, 50, "two", 2), (6, 52, "two", 1)]
    updates = table(spark, "bot_updates", [(i, T0, chat, f"user_{name}", "contact", f"8999000000{p}", None) for i, chat, name, p in shared])
    outcomes, after = contacts.confirm_contacts(updates, users)
    assert {r.update_id: r.outcome for r in outcomes.collect()} == {1: "UPDATED", 2: "CONFLICT", 3: "CONFLICT", 4: "UPDATED", 5: "CONFLICT"}
    assert {r.id: r.telegram_id for r in after.collect()} == {1: 51, 2: None, 3: 70}


def test_failures_reach_the_written_outbox(spark):
    folder, out = tempfile.mkdtemp(prefix="outbox-"), tempfile.mkdtemp(prefix="acted-")
    table(spark, "notifications", [(i, 1, None, "info", "hello", "sent", 1, None, T0, None, T0) for i in (1, 2)]).write.parquet(f"{folder}/notifications.parquet")
    requests(spark, [(s, "mark_failed", None, None, 1, {"error": f"e{s}"}) for s in (1, 2)]).write.parquet(f"{folder}/requests.parquet")
    outbox.mark_failed(spark, folder, out)
    got = {r.id: (r.status, r.retry_count, r.last_error) for r in spark.read.parquet(f"{out}/notifications").collect()}
    assert got == {1: ("failed", 3, "e2"), 2: ("sent", 1, None)}
