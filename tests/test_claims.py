"""Claims on unique values against deciding them one at a time; all made up."""

import random

from muster.operators import claims


def serial(requests: list[tuple], wanted: dict) -> dict:
    owners, decided = {}, {}
    for seq, member in sorted(requests):
        values = wanted.get(seq, [])
        decided[seq] = all(owners.get(v, member) == member for v in values)
        if decided[seq]:
            owners |= dict.fromkeys(values, member)
    return decided


def decide(spark, requests: list[tuple], wanted: dict, rule=claims.resolve_claims) -> dict:
    rows = [(seq, key, value) for seq, values in wanted.items() for key, value in values]
    state = rule(
        spark.createDataFrame(requests, "seq BIGINT, member BIGINT"),
        spark.createDataFrame(rows, "seq BIGINT, key STRING, value STRING"),
    )
    return {r.seq: r.accepted for r in state.collect()}


def test_a_thousand_dependent_links_take_few_steps(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(claims, "pinned", lambda df: steps.append(1) or df.checkpoint())
    requests = [(i, i) for i in range(1000)]
    # Request i shares its handle with one neighbour and its chat id with the other.
    wanted = {i: [("telegram", f"h{i // 2}"), ("telegram_id", f"c{(i + 1) // 2}")] for i in range(1000)}
    assert decide(spark, requests, wanted) == serial(requests, wanted)
    assert len(steps) < 30


def test_equals_one_at_a_time(spark):
    for seed in range(3):
        rng = random.Random(seed)
        requests = [(seq, rng.randrange(25)) for seq in range(300)]
        wanted = {
            seq: [(key, f"{rng.randrange(12 * 12 ** (rng.random() < 0.7))}") for key in ("telegram", "telegram_id") if rng.random() < 0.7]
            for seq, _ in requests
        }
        assert decide(spark, requests, wanted) == serial(requests, wanted)
        single = {seq: values[:1] for seq, values in wanted.items()}
        assert decide(spark, requests, single, claims.first_claims_win) == serial(requests, single)
