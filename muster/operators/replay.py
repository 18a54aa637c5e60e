"""Every write request of the log applied to one shared state.

Requests are applied kind by kind, and each kind reads the tables as the one before
left them: a member created by the log can be patched, registered and awarded, and
one who got registered is no longer deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.checkpoints import pinned
from muster.functions.schedule import Clock
from muster.operators import catalog as G
from muster.operators import members as M
from muster.operators import outbox as O
from muster.operators import registration as R
from muster.sources.requests import distinct_requests

CHANGED = ("users", "club_events", "user_events", "achievements", "user_achievements", "news", "notifications")


def apply_requests(tables: dict[str, DataFrame], clock: Clock, run_time: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """One (seq, op, outcome) per write request, and the final version of each table in ``CHANGED``.

    ``tables`` holds these and ``requests``.  ``run_time`` is when new members join and
    articles appear.
    """
    requests, t = tables["requests"], {name: tables[name] for name in CHANGED}
    outcomes = []

    def change(result: tuple[DataFrame, ...], *names: str) -> None:
        outcomes.append(pinned(result[0].select("seq", "outcome")))
        t.update({name: pinned(table) for name, table in zip(names, result[1:], strict=True)})

    def add(result: tuple[DataFrame, DataFrame], name: str) -> None:
        outcomes.append(pinned(result[0].select("seq", "outcome")))
        t[name] = t[name].unionByName(pinned(result[1]))

    add(M.create_users(requests, t["users"], run_time), "users")
    change(M.patch_users(requests, t["users"]), "users")
    change(M.link_accounts(requests, t["users"]), "users")
    add(G.create_achievements(requests, t["achievements"]), "achievements")
    add(G.award_achievements(requests, t["users"], t["achievements"], t["user_achievements"]), "user_achievements")
    add(G.create_events(requests, t["users"], t["club_events"]), "club_events")
    change(G.patch_events(requests, t["club_events"]), "club_events")
    seats = pinned(R.register_for_events(requests, t["club_events"], t["users"], t["user_events"], clock))
    add((seats.withColumnRenamed("status", "outcome"), R.new_registrations(seats)), "user_events")
    t["club_events"] = R.raise_counters(t["club_events"], seats)
    add(G.create_news(requests, t["users"], t["news"], run_time), "news")
    change(G.replace_news(requests, t["news"]), "news")
    add(O.create_notifications(requests, t["users"], t["club_events"], t["notifications"]), "notifications")
    change(O.apply_notification_actions(requests, t["notifications"]), "notifications")
    change(G.delete_news(requests, t["news"]), "news")
    change(G.delete_events(requests, t["club_events"], t["user_events"], t["notifications"]), "club_events", "notifications")
    change(G.delete_achievements(requests, t["achievements"], t["user_achievements"]), "achievements")
    change(M.delete_users(requests, t), "users")

    ops = distinct_requests(requests).select("seq", "op")
    return ops.join(reduce(DataFrame.unionByName, outcomes), "seq").select("seq", "op", "outcome"), t
