"""Near-duplicate groups against a comparison of all fingerprints."""

import random

import xxhash

from muster.llm import simhash
from muster.llm.components import connected_components
from tests.llm.texts import SCHEMA, corpus


def plain_fingerprint(text, n):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, close):
    """Smallest reachable id by repeated relaxation over all close pairs."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if root[b] < root[a] and close(prints[a], prints[b]):
                    root[a], changed = root[b], True
    return root


def test_groups_equal_all_pairs(spark):
    rows = corpus()
    found = {r.doc_id: r for r in simhash.similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: plain_fingerprint(text, 3) for i, text, *_ in rows}
    assert {i: r.simhash % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == plain_groups(prints, lambda a, b: (a ^ b).bit_count() <= 2)


def test_crowded_buckets_link_the_same_pairs(spark, monkeypatch):
    rng = random.Random(3)
    prints = {i: sum(1 << b for b in rng.sample(range(12), rng.randint(0, 4))) for i in range(60)}
    distinct = {p: i for i, p in reversed(prints.items())}
    rows = spark.createDataFrame([(i, p) for p, i in distinct.items()], "first_id bigint, simhash bigint")
    for bits in (1, 2, 3):
        links = simhash._midpoint_links(rows, bits)
        roots = {r.node: r.root for r in connected_components(links).collect()}
        expected = plain_groups({i: p for p, i in distinct.items()}, lambda a, b, n=bits: (a ^ b).bit_count() <= n)
        assert {i: roots.get(i, i) for i in expected} == expected


def test_long_chains_and_hubs_form_components(spark):
    chain = [(i, i + 1) for i in range(0, 300)]
    hub = [(1000, i) for i in range(1001, 1200)]
    links = spark.createDataFrame(chain + hub + [(5, 5), (None, 7)], "a bigint, b bigint")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 301)}, **{i: 1000 for i in range(1001, 1200)}}


def test_one_of_each_group_stays(spark):
    rows = [(2, "a b c d", "en", "s", 7), (1, "A b  c d", "en", "s", 8), (3, "other words here now", None, None, None), (None, "a b c d", "en", "s", 7)]
    kept = simhash.keep_first_of_group(spark.createDataFrame(rows, SCHEMA))
    assert sorted(kept.collect(), key=str) == sorted([rows[1], rows[2], rows[3]], key=str)


def test_empty_table_and_repeated_ids(spark):
    assert simhash.similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (4, None), (9, "")], "doc_id bigint, text string")
    assert sorted((r.doc_id, r.component_id) for r in simhash.similar_groups(twice).collect()) == [(1, 1), (1, 1), (4, 4), (9, 4)]


def test_an_id_with_two_texts_loses_neither(spark):
    one, other = "a b c d", "other words here now"
    rows = spark.createDataFrame([(1, one), (3, one), (3, other), (9, other)], "doc_id bigint, text string")
    kept = simhash.keep_first_of_group(rows).collect()
    assert sorted(map(tuple, kept)) == [(1, one), (3, other)]
