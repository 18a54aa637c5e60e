"""Removing passages that repeat anywhere in a corpus, by levels of doubling length.

A passage counts as repeated if a window of ``window_words`` consecutive words
occurs at two places.  Comparing every window of a corpus would shuffle a row for
each word, so shorter word sequences thin the windows out first.  At each level a
window is represented by one of the sequences inside it, the one with the smallest
hash; equal windows always choose the same one, so a window whose choice occurs
only once in the corpus cannot repeat.  The survivors go on to sequences twice as
long, until these are the windows themselves, and the earliest of each is kept.

Documents are shuffled once, by id, and hold all their own state; what the levels
exchange are hashes.  A sequence found in very many documents is counted and its
first place chosen by partial aggregation, so no task gathers its occurrences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.llm.arrow import MAX_SLICE_ROWS, utf8_texts, with_arrow_columns
from muster.llm.columns import restored, set_aside

WORD = re.compile(rb"[^ \t-\r]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def level_lengths(window_words: int, first_words: int) -> list[int]:
    """The sequence lengths of the levels: halves of the window, down to ``first_words``."""
    lengths = [window_words]
    while lengths[0] // 2 >= first_words:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each ``length`` consecutive words, by place."""
    n = max(0, len(words) - length + 1)
    hashes = np.zeros(n, np.uint64)
    for i in range(length):
        hashes = hashes * _BASE + words[i : i + n]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
    return (hashes ^ (hashes >> np.uint64(29))).view(np.int64)


class Windows:
    """The windows of one document that may still repeat."""

    def __init__(self, text: bytes, window_words: int) -> None:
        self.words = np.array([xxhash.xxh64_intdigest(w) for w in text.split()], np.uint64)
        self.size = window_words
        self.starts = np.arange(max(0, len(self.words) - window_words + 1))

    def choices(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the sequence lies that stands for each remaining window, and the hashes of all places."""
        hashes = sequence_hashes(self.words, length)
        if not len(self.starts):
            return self.starts, hashes
        inside = np.lib.stride_tricks.sliding_window_view(hashes, self.size - length + 1)
        return self.starts + inside[self.starts].argmin(axis=1), hashes

    def drop_lone(self, length: int, lone: np.ndarray) -> None:
        """Forgets the windows whose sequence occurs only once."""
        places, hashes = self.choices(length)
        self.starts = self.starts[~np.isin(hashes[places], lone)]

    def repeated_words(self, first_here: np.ndarray) -> np.ndarray:
        """Which words lie in a window that occurs earlier; ``first_here`` are the hashes that start here."""
        hashes = sequence_hashes(self.words, self.size)[self.starts]
        _, earliest = np.unique(hashes, return_index=True)
        later = np.ones(len(hashes), bool)
        later[earliest] = ~np.isin(hashes[earliest], first_here)
        edges = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(edges, self.starts[later], 1)
        np.add.at(edges, self.starts[later] + self.size, -1)
        return np.cumsum(edges)[:-1] > 0


def without_words(text: bytes, removed: np.ndarray) -> bytes:
    """``text`` without the marked words; what stays together keeps its white space."""
    if not removed.any():
        return text
    spans = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], removed, [True]]).astype(np.int8)))
    return b" ".join(text[spans[a][0] : spans[b - 1][1]] for a, b in edges.reshape(-1, 2))


def _remaining(text: bytes, window_words: int, levels: list[int], lone: list) -> Windows:
    windows = Windows(text, window_words)
    for length, hashes in zip(levels, lone, strict=True):
        windows.drop_lone(length, np.array(hashes if hashes is not None else [], np.int64))
    return windows


def _sequences(docs: DataFrame, id_column: str, text: str, window_words: int, length: int, levels: list[int]) -> DataFrame:
    """(doc, sequence) for every sequence of ``length`` that stands for a remaining window."""
    id_at, text_at = docs.columns.index(id_column), docs.columns.index(text)
    lone_at = [docs.columns.index(f"_lone_{n}") for n in levels]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, MAX_SLICE_ROWS):
                part = batch.slice(at, MAX_SLICE_ROWS)
                ids, found = [], []
                lone = [part.column(i) for i in lone_at]
                for row, (doc, body) in enumerate(zip(part.column(id_at).to_pylist(), utf8_texts(part.column(text_at)), strict=True)):
                    if doc is None:
                        continue
                    windows = _remaining(body, window_words, levels, [column[row].values for column in lone])
                    places, hashes = windows.choices(length)
                    own = hashes[np.unique(places)]
                    found.append(np.unique(own) if length == window_words else own)
                    ids.append(np.full(len(found[-1]), doc, np.int64))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(ids)), pa.array(np.concatenate(found))], ["doc", "sequence"]
                    )

    return docs.mapInArrow(run, "doc bigint, sequence bigint")


def _by_document(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("doc").agg(F.collect_list("sequence").alias(name))


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", window_words: int = 20, first_words: int = 10
) -> DataFrame:
    """``docs`` with every repeated window but its earliest cut from ``text``, and ``n_words``, ``n_removed``.

    Earliest means the smallest id, then the earliest start.  Windows are judged on
    the texts as they come.  Null texts have no words and stay null.  Rows that
    repeat an id count as one document's, and each keeps the windows that start
    there.  A row without an id stays whole and removes nothing elsewhere.
    """
    own = {"id": id_column, "text": text}
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    docs = set_aside(docs.select(*[f"`{c}`" for c in kept]), **own).withColumn("id", F.col("id").cast("bigint"))
    id_column, text = "id", "text"
    *levels, last = level_lengths(window_words, first_words)
    state, done = docs, []
    for length in levels:
        counted = _sequences(state, id_column, text, window_words, length, done).groupBy("sequence").agg(
            F.count(F.lit(1)).alias("n"), F.min("doc").alias("doc")
        )
        lone = _by_document(counted.where("n = 1"), f"_lone_{length}")
        state = state.join(lone, F.col(id_column) == F.col("doc"), "left").drop("doc")
        done.append(length)
    firsts = _sequences(state, id_column, text, window_words, last, done).groupBy("sequence").agg(F.min("doc").alias("doc"))
    state = state.join(_by_document(firsts, "_first"), F.col(id_column) == F.col("doc"), "left").drop("doc")

    id_at, text_at, first_at = (state.columns.index(c) for c in (id_column, text, "_first"))
    lone_at = [state.columns.index(f"_lone_{n}") for n in done]

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, n_words, n_removed = [], [], []
        for row, body in enumerate(utf8_texts(batch.column(text_at))):
            windows = _remaining(body, window_words, done, [batch.column(i)[row].values for i in lone_at])
            if not batch.column(id_at)[row].is_valid:
                windows.starts = windows.starts[:0]
            first = batch.column(first_at)[row].values
            removed = windows.repeated_words(np.array(first if first is not None else [], np.int64))
            texts.append(without_words(body, removed).decode() if batch.column(text_at)[row].is_valid else None)
            n_words.append(len(removed))
            n_removed.append(int(removed.sum()))
        return [pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]

    cut = with_arrow_columns(state, f"`{text}` string, n_words bigint, n_removed bigint", compute)
    return cut.select(*restored(kept, **own), "n_words", "n_removed")
