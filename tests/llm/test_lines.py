"""Line-first cleaning against plain counting, and its verdicts on made-up texts."""

import re
from collections import Counter

import pytest

from muster.llm.lines import clean_lines
from tests.llm.texts import SCHEMA, corpus

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    found = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if found[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python(spark):
    rows = corpus() + [(9000, "a|b $ c\na|b $ c\n\n x \n😀 é <tag> 100%", None, None, 0), (None, "a b c a b c a b", None, None, 0)]
    found = {r.doc_id: tuple(r[c] for c in COUNTS) for r in clean_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: plain_counts(text) for i, text, *_ in rows}


PROSE = " ".join(f"word{i}" for i in range(60)) + "."


@pytest.mark.parametrize(("text", "clean", "kept"), [
    (PROSE, PROSE, True),
    (PROSE + "\nHome | Shop | About us | Help\nPrivacy policy", PROSE, True),
    (PROSE.replace(" ", "!! "), "", False),
    (PROSE.replace(" ", " | "), "", False),
    (PROSE.replace(" ", "### "), "", False),
    ("too short.", "too short.", False),
    ("again and again " * 40, "again and again " * 40, False),
    (None, "", False),
    (" \n ", "", False),
])
def test_verdicts(spark, text, clean, kept):
    docs = spark.createDataFrame([(text, 1)], "text string, Kept int")
    row = clean_lines(docs).first()
    assert (row.clean_text, row.kept) == (clean, kept)


def test_empty_table(spark):
    assert clean_lines(spark.createDataFrame([], SCHEMA)).count() == 0
