"""Repeated passages against a search through every window."""

import re

from muster.llm import repeats
from tests.llm.texts import SCHEMA, corpus


def plain_kept(rows, size):
    """Words left of each text when each later copy of a window is removed, window by window."""
    seen, kept = set(), {}
    for doc, text, *_ in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        removed = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                removed.update(range(i, i + size))
            seen.add(window)
        kept[doc] = ([w for i, w in enumerate(words) if i not in removed], len(words), len(removed))
    return kept


def check(spark, rows, **settings):
    cut = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA), **settings).collect()
    size = settings.get("window_words", 20)
    found = {r.doc_id: (re.findall(r"[^\x20\x09-\x0D]+", r.text or ""), r.n_words, r.n_removed) for r in cut}
    assert found == plain_kept(rows, size)
    assert any(r.n_removed for r in cut)
    same = {r[0]: r[1] for r in rows}
    assert all(r.text == same[r.doc_id] for r in cut if not r.n_removed)


def test_cut_words_equal_a_full_search(spark):
    check(spark, corpus())


def test_three_levels_cut_the_same(spark):
    check(spark, corpus(seed=5), first_words=5)
    check(spark, corpus(seed=6), window_words=7, first_words=1)


def test_odd_tables(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(map(str, range(25)))
    rows = [(1, text, "x"), (None, text, "y"), (2, text, None), (3, None, "z")]
    cut = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string, N_Words string"))
    assert cut.columns == ["doc_id", "text", "n_words", "n_removed"]
    assert sorted(map(tuple, cut.collect()), key=str) == sorted(
        [(1, text, 25, 0), (None, text, 25, 0), (2, "", 25, 25), (3, None, 0, 0)], key=str
    )
