"""Cleaning text line by line, then judging what is left.

Each line with a word is held against three rules: punctuation, navigation and
boilerplate.  Lines that fail are removed, and a document that loses too much of its
text this way is rejected.  Very short and very repetitive documents are rejected
before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.llm.columns import restored, set_aside

WHITE_SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_LEFT_PERCENT = 50

#: Runs of marks that prose doesn't have: two exclamation marks or three of another kind.
BAD_PUNCTUATION = r"!!|\?\?\?|([#*$%&=~_^])\1\1"
#: An item between two separators, as in menus, breadcrumbs and table rows.
NAVIGATION = r"(?:[|»›•·]| > )[^|»›•·>]+(?:[|»›•·]| > )"
#: Phrases of page furniture; a line is boilerplate if it is short and has one.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|click here|"
    r"enable javascript|subscribe to our newsletter|lorem ipsum|share on (?:facebook|twitter))\b"
)
BOILERPLATE_MAX_CHARS = 200


def good_line(line: Column) -> Column:
    """Whether a line passes every rule."""
    boilerplate = (F.length(line) <= BOILERPLATE_MAX_CHARS) & line.rlike(BOILERPLATE)
    return ~(line.rlike(BAD_PUNCTUATION) | line.rlike(NAVIGATION) | boilerplate)


def _same_window(x: str, y: str) -> str:
    """SQL: whether two packed numbers stand for the same three words; the hash is compared first."""
    words = " AND ".join(
        f"_words[cast({x} & _mask AS int) + {i}] = _words[cast({y} & _mask AS int) + {i}]" for i in range(3)
    )
    return f"coalesce(({x} & ~_mask) = ({y} & ~_mask) AND {words}, false)"


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``clean_text`` (the lines that pass), the counts below, ``base_failed`` and ``kept``.

    ``n_words`` and ``word_chars`` count words and their characters, ``n_symbols``
    the characters of ``SYMBOLS``, ``n_dup_lines`` the lines equal to an earlier
    one, ``n_repeat_words`` the words in repeated three-word windows.  Null texts
    have no words, and like empty ones are never kept; their ``clean_text`` is
    empty.  Rows are judged one by one, so ids may repeat or be null.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = ["clean_text", *counts, "base_failed", "kept"]
    kept = [c for c in docs.columns if c.lower() not in results]
    docs, own = set_aside(docs.select(*[f"`{c}`" for c in kept]), text=text), ["text", "others"]
    body = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(body, F.lit(WHITE_SPACE))
    split = docs.select(
        *own,
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES)).alias("_words"),
        F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("_lines"),
    )
    measured = split.select(
        *own, "_words", "_lines",
        F.expr("length(bin(size(_words)))").alias("_bits"),
        F.expr("shiftleft(1L, length(bin(size(_words)))) - 1").alias("_mask"),
        F.array_join("_words", "").alias("_joined"),
        F.filter("_lines", good_line).alias("_good"),
    )
    hashes = F.expr(
        "transform(slice(_words, 1, greatest(size(_words) - 2, 0)),"
        " (w, i) -> shiftleft(xxhash64(w, _words[i + 1], _words[i + 2]), _bits))"
    )
    # Where any hashes are equal, each is joined with its place and sorted, which brings equal windows together.
    packed = F.expr(
        "CASE WHEN size(array_distinct(_hashes)) < size(_hashes)"
        " THEN sort_array(transform(_hashes, (h, i) -> h | i)) ELSE array() END"
    )
    before, after = _same_window("x", "get(_packed, i - 1)"), _same_window("x", "get(_packed, i + 1)")
    again = F.expr(f"filter(_packed, (x, i) -> {before} OR {after})")
    starts = F.expr("sort_array(transform(_again, x -> cast(x & _mask AS int)))")
    found = measured.withColumn("_hashes", hashes).withColumn("_packed", packed).withColumn("_again", again)
    found = found.withColumn("_starts", starts)
    covered = F.expr(
        "aggregate(transform(_starts, (s, i) -> least(3, coalesce(get(_starts, i + 1) - s, 3))), 0L, (n, x) -> n + x)"
    )
    counted = found.select(
        *own, F.array_join("_good", "\n").alias("clean_text"),
        F.size("_words").cast("bigint").alias("n_words"),
        F.length("_joined").cast("bigint").alias("word_chars"),
        (F.length("_joined") - F.length(F.regexp_replace("_joined", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        (F.size("_good") == F.size("_lines")).alias("_whole"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.when(F.col("_whole"), F.col("word_chars")).otherwise(F.length(F.regexp_replace("clean_text", SPACES, "")))
    return counted.withColumn("base_failed", failed).select(
        *restored(kept, text=text), *results[:-1], (~F.col("base_failed") & (100 * left >= MIN_LEFT_PERCENT * F.col("word_chars"))).alias("kept")
    )
