"""Every source stays within one block of its target at every moment."""

import heapq
from collections import Counter
from fractions import Fraction

import pytest

from muster.llm import mixing, queries
from muster.llm.mixing import mix_sources
from tests.llm.texts import SCHEMA, corpus


def flow(names: dict, slots: int) -> list[dict]:
    """How much of each source has passed after each slot if all flow at their weights, in exact fractions."""
    done, seen = dict.fromkeys(names, Fraction(0)), []
    for _ in range(slots):
        left = Fraction(1)
        while left:
            going = {n: w for n, (w, blocks) in names.items() if done[n] < blocks}
            whole = sum(going.values())
            part = min(left, *(Fraction(whole, w) * (names[n][1] - done[n]) for n, w in going.items()))
            for n, w in going.items():
                done[n] += part * w / whole
            left -= part
        seen.append(dict(done))
    return seen


NAMES = [
    {"a": (500, 50), "b": (333, 3), "c": (7, 40), "d": (193, 1), "e": (1, 7)},
    {"a": (1 << 31, 700), "b": (1, 1), "c": (715_827_883, 400)},
    {"a": (1, 30), "b": (1, 30), "c": (1, 30)},
    {"pi": (314_159_265, 3000), "e": (271_828_182, 900), "phi": (161_803_398, 2100), "x": (3, 5)},
]


@pytest.mark.parametrize("names", NAMES)
def test_schedule_is_within_one_block_of_exact_weights(spark, names):
    rows = [(n, w, blocks) for n, (w, blocks) in names.items()]
    times = mixing.block_times(spark.createDataFrame(rows, "name string, weight bigint, blocks bigint"))
    order = sorted(mixing.earliest_deadline_first(times).collect(), key=lambda r: r.slot)
    total = sum(blocks for _, blocks in names.values())
    assert [r.slot for r in order] == list(range(total))
    done = Counter()
    for r, target in zip(order, flow(names, total), strict=True):
        assert r.turn == done[r.name]
        done[r.name] += 1
        assert all(abs(done[n] - target[n]) < 1 for n in names)

    windows = {(t.name, t.turn): t for t in times.collect()}
    waiting, at, want = [], dict.fromkeys(sorted(names), 0), []
    for slot in range(total):  # the same schedule, with a queue
        for n in at:
            if (n, at[n]) in windows and windows[n, at[n]].release <= slot and not any(n == w[1] for w in waiting):
                heapq.heappush(waiting, (windows[n, at[n]].deadline, n))
        chosen = heapq.heappop(waiting)[1]
        at[chosen] += 1
        want.append(chosen)
    assert [r.name for r in order] == want


@pytest.mark.parametrize("names", NAMES)
def test_schedule_is_the_same_in_many_spans(spark, monkeypatch, names):
    rows = [(n, w, blocks) for n, (w, blocks) in names.items()]
    times = mixing.block_times(spark.createDataFrame(rows, "name string, weight bigint, blocks bigint")).persist()
    want = sorted(mixing.earliest_deadline_first(times).collect())
    monkeypatch.setattr(mixing, "SPAN", len(want) // 6 + 1)
    assert sorted(mixing.earliest_deadline_first(times).collect()) == want


def test_blocks_and_order_do_not_depend_on_the_size(spark, monkeypatch):
    rows = [(i, "x" * 100, "en", "big" if i % 4 else "small", 100) for i in range(700)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = sorted(mix_sources(docs, block_chars=1).collect())
    for source, count in (("big", 525), ("small", 175)):
        assert sorted(r.mix_block for r in mixed if r.source == source) == list(range(0, count * 100, 100))
    monkeypatch.setattr(mixing, "PART_CHARS", 5000)
    assert sorted(mix_sources(docs, block_chars=1).collect()) == mixed


def test_sources_follow_their_weights(spark):
    rows = [(i, "x" * 100, "en", "big" if i % 4 else "small", 100) for i in range(8000)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), {"big": 1.0, "small": 1.0}, block_chars=1000).collect()
    assert len(mixed) == 8000 and {r.mix_slot for r in mixed} == set(range(800))
    early = Counter(r.source for r in mixed if r.mix_slot < 300)
    assert abs(early["big"] - early["small"]) <= 20


def test_odd_rows_all_stay(spark):
    rows = corpus() + [(None, None, None, None, None), (0, "again", "en", "", 5)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS Mix_Slot", "1 AS _size", "2 AS source_name", "3 AS part")
    mixed = mix_sources(docs, block_chars=50)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "_size", "source_name", "part", "mix_block", "mix_slot"]
    assert Counter(tuple(r)[:8] for r in mixed.collect()) == Counter((*r, 1, 2, 3) for r in rows)
    assert mixed.where("mix_slot IS NULL").count() == 0
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_many_small_sources_take_only_their_share(spark):
    rows = [(i, "x" * 100, "en", "big" if i % 3 == 0 else f"s{i // 3 % 1000}{i % 3}", 100) for i in range(30_000)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), block_chars=500).select("source", "mix_slot").collect()
    assert len(mixed) == 30_000
    for end in (600, 1500, 3000, 5000):
        early = Counter(r.source == "big" for r in mixed if r.mix_slot < end)
        assert abs(early[True] / early.total() - 1 / 3) < 0.02
    seen = Counter(r.source for r in mixed if r.mix_slot < 3000 and r.source != "big")
    assert len(seen) == 2000 and max(seen.values()) <= 10


def test_small_sources_are_raised_to_their_target(spark, tmp_path):
    rows = [(i, "x" * 65_536, "en", "small" if i % 10 == 0 else "big", 65_536) for i in range(1000)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    mixed = queries.mixed_sources(spark, str(tmp_path)).collect()
    early = Counter(r.source for r in mixed if r.mix_slot < 200)
    assert len(mixed) == 1000 and abs(early["small"] - 50) <= 1 and abs(early["big"] - 150) <= 1
