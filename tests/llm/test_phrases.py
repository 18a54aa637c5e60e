"""Phrase mining against counting every phrase in a loop."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from muster.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, phrase string, a int"


def mined(rows: list[tuple], max_words: int, least: int) -> list[tuple]:
    counts, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, max_words + 1):
                for at in range(len(words) - size + 1):
                    counts[lang, tuple(words[at : at + size])] += 1
    found = {}
    for (lang, p), a in counts.items():
        if len(p) > 1 and a >= least:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            found[lang, p] = (lang, " ".join(p), a, left, right, total[lang], score)
    for lang, p in list(found):
        longer = [counts[lang, q] for g, q in counts if g == lang and len(q) > len(p) and counts[lang, q] >= least
                  and any(q[i : i + len(p)] == p for i in range(len(q)))]
        if any(100 * n >= 50 * counts[lang, p] for n in longer):
            del found[lang, p]
    ranks, out = Counter(), []
    for row in sorted(found.values(), key=lambda r: (r[0], -r[6], -r[2], r[1].encode())):
        ranks[row[0]] += 1
        out.append((row[0], ranks[row[0]], *row[1:]))
    return out


@pytest.mark.parametrize(("max_words", "least", "shard"), [(3, 10, 1 << 24), (4, 3, 1 << 24), (3, 4, 300), (2, 5, 50)])
def test_equals_counting_in_a_loop(spark, monkeypatch, max_words, least, shard):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard)
    monkeypatch.setattr(phrases, "PART_BYTES", 999)
    rng = random.Random(max_words)
    words = ["a", "B", "New", "york", "é", "É", "\x1c", "c\xa0d", "\x00", "City"]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(rng.choice([0, 1, 9, 30])))
        rows.append((i, text + rng.choice(["", "New York City", " !?"]), rng.choice(["en", "en", None, "und", ""]), "x", 1))
    rows += [(1, None, "en", "x", 1), (2, "", "fr", "x", 1), (3, " \n", "fr", None, None), (4, "one two " * 2000, "de", None, None)]
    got = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA), max_words=max_words, least=least)
    assert sorted(map(tuple, got.collect())) == sorted(mined(rows, max_words, least))
    first = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA), max_words=max_words, least=least, top=2)
    assert sorted(map(tuple, first.collect())) == sorted(r for r in mined(rows, max_words, least) if r[1] <= 2)


def test_many_words_need_no_packed_keys():
    rng = np.random.default_rng(1)
    text = np.concatenate([[0], rng.integers(0, 5, 400) * 10_000_019, [0]])
    for length, at, counts in phrases.phrase_intervals(text, 4):
        pieces = [tuple(text[i : i + length]) for i in range(len(text) - length + 1)]
        want = Counter(p for p in pieces if all(p))
        assert {tuple(text[i : i + length]): n for i, n in zip(at, counts, strict=True)} == want


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_adding_up_copies_no_phrases():
    rng = random.Random(3)
    block = b"".join(b"%0400x\n" % rng.getrandbits(1600) for _ in range(5000))
    ones = np.ones(5000, np.int32).tobytes()
    blocks = pa.table({"phrases": pa.array([block, block], pa.binary()), "counts": pa.array([ones, ones], pa.binary())})
    tracemalloc.start()
    found = phrases._add_up(blocks, least=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["a"].to_pylist() == [2] * 5000
    assert peak < 3 * len(block)
