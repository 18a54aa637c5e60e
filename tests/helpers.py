"""Small in-memory tables for unit tests; their names, handles and phones are made up."""

from __future__ import annotations

import datetime as dt
import json

from muster.sources.schemas import SCHEMAS

T0 = dt.datetime(2024, 1, 15, 9, 0, tzinfo=dt.timezone.utc)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def requests(spark, rows):
    """rows: (seq, op, actor_id, actor_role, target_id, body dict | str | None[, received_at])."""
    out = []
    for r in rows:
        seq, op, actor, role, target, body = r[:6]
        at = r[6] if len(r) > 6 else T0 + dt.timedelta(seconds=seq)
        text = body if (body is None or isinstance(body, str)) else json.dumps(body, ensure_ascii=False)
        out.append((seq, at, op, actor, role, target, text))
    return table(spark, "requests", out)


def user(id, telegram, phone="89991234567", name="Имя Фамилия", role="боец", telegram_id=None, rating=None):
    return (id, name, None, None, None, rating, None, phone, telegram, None, None, role, telegram_id)


def event(id, date, start=None, end=None, limit=10, current=0, created_by=1, title="t"):
    return (id, date, start, end, title, None, None, limit, current, created_by)


def hours(h, m=0):
    return (h * 3600 + m * 60) * 1_000_000
