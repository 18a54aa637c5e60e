"""Jobs spread rows that share a value, or have none, over many tasks; all rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from muster.operators import catalog
from tests.helpers import T0, event, requests, table


@pytest.fixture
def plain_joins(spark):
    """Joins as they are with large tables on both sides: nothing is broadcast or dealt anew."""
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def largest_share(df) -> float:
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_deleted_events_leave_the_outbox_spread(spark, plain_joins):
    day = dt.date(2024, 2, 5)
    names = [None] * 2000 + [1] * 1000 + [2] * 1000
    outbox = table(spark, "notifications", [(i, 1, e, "t", "m", "pending", 0, None, T0, None, None) for i, e in enumerate(names)])
    asked = requests(spark, [(1, "delete_event", 1, None, 1, {}), (2, "delete_event", 1, None, 2, {}), (3, "delete_event", 1, None, 1, {})])
    outcomes, left, after = catalog.delete_events(
        asked, table(spark, "club_events", [event(1, day), event(2, day)]), table(spark, "user_events", [(5, 2, False)]), outbox)
    assert {r.seq: (r.outcome, r.detached) for r in outcomes.collect()} == {
        1: ("DELETED", 1000), 2: ("FK_RESTRICT", 0), 3: ("NOT_FOUND", 0)}
    assert [r.id for r in left.collect()] == [2]
    assert {r.id: r.event_id for r in after.collect()} == {i: None if e == 1 else e for i, e in enumerate(names)}
    assert largest_share(after) < 0.4
