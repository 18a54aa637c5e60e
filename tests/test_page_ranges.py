"""Rows at given positions equal those of a full sort, and most rows are never sorted."""

import random

import pytest

from muster.operators import page_ranges
from muster.operators.ranking import with_position
from tests.compare import spark_rows

ROWS = "sort STRING, a STRING, id BIGINT"


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows in two orders; a third share one value, and some have none."""
    rng = random.Random(3)
    values = [("one" if i % 3 else None if i % 2 else "many", rng.choice(["same", "same", None, "ä", "zz", str(i)]), i)
              for i in range(20_000)]
    return spark.createDataFrame([(s or "one", a, i) for s, a, i in values], ROWS).repartition(5)


def test_equal_to_a_full_sort(spark, rows, monkeypatch):
    sorted_rows = []
    monkeypatch.setattr(page_ranges, "with_position", lambda df, *args: sorted_rows.append(df.count()) or with_position(df, *args))
    asked = [(i, sort, start + i) for start in (1, 800, 3_000, 16_600, 90_000) for i in range(100) for sort in ("one", "many")]
    wanted = spark.createDataFrame([*asked, (100, "none", 1)], "seq INT, sort STRING, position BIGINT")
    got = page_ranges.rows_at(rows, ["a", "id"], "sort", wanted)
    want = wanted.join(with_position(rows, ["a", "id"], ["sort"]), ["sort", "position"]).select(got.columns)
    assert spark_rows(got) == spark_rows(want)
    assert got.count() > 600
    assert sorted_rows[0] < 5_000  # of 20,000


@pytest.mark.parametrize("count", [0, 1, 3])
def test_small_tables(spark, count):
    rows = spark.createDataFrame([("one", None, i) for i in range(count)], ROWS)
    wanted = spark.createDataFrame([("one", p) for p in (1, 2, 5)], "sort STRING, position BIGINT")
    got = page_ranges.rows_at(rows, ["a", "id"], "sort", wanted)
    assert sorted((r.position, r.id) for r in got.collect()) == [(p, p - 1) for p in (1, 2, 5) if p <= count]
