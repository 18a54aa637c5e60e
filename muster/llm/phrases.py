"""Mining set phrases: word sequences that occur together far more often than their parts suggest.

Each task indexes its text in shards, as an FM-index over word numbers: all positions
sorted by the words that follow, and for each the word before it.  A phrase is an
interval of the sorted positions.  One more word on the right cuts the interval in
place; one more on the left leads every row to the position before it, where the rows
of the longer phrase lie side by side again.  So all phrases of a length grow at once,
in both directions by turns, and the length of an interval is the phrase's count.

Counts are added up over all shards in parts, by the hash of the phrase.  Only phrases
frequent in the whole corpus go on to the joins that score them.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from muster.checkpoints import pinned
from muster.llm.arrow import utf8_texts

#: Text that is indexed at once; longer texts are cut between two pieces.
SHARD_BYTES = 4 << 20
#: Text whose phrases are added up by one task.
PART_BYTES = 4 << 20
BREAK = b"\xff"  # never part of UTF-8
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_NORMAL = bytes.maketrans(
    string.ascii_uppercase.encode() + _PIECE_ENDS + b"\t", string.ascii_lowercase.encode() + BREAK * len(_PIECE_ENDS) + b" "
)


def phrase_intervals(text: np.ndarray, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, where in ``text`` each phrase of that length occurs, how often) for lengths from 1.

    ``text`` holds word numbers, with a 0 before, between and after the pieces that phrases may not leave.
    """
    following = [np.roll(text, -k) for k in range(max_words)]
    bits = int(text.max()).bit_length()
    if bits * max_words < 64:
        key = following[0].astype(np.int64)
        for words in following[1:]:
            key <<= bits
            key |= words
        order = np.argsort(key, kind="stable").astype(np.int32)
        del key
    else:
        order = np.lexsort(following[::-1]).astype(np.int32)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order), dtype=np.int32)
    before = np.roll(rank, 1)[order]  # the row of the position before each row's own
    del rank

    def starts(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[True], values[1:] != values[:-1]])

    first = text[order]
    opens, whole = starts(first), first > 0
    for length in range(1, max_words + 1):
        if length > 1 and length % 2 == 0:
            word = following[length - 1][order]
            opens, whole = opens | starts(word), whole & (word > 0)
        elif length > 1:
            interval, inside = np.empty_like(order), np.empty_like(whole)
            interval[before], inside[before] = np.cumsum(opens), whole
            opens, whole = starts(first) | starts(interval), inside & (first > 0)
        bounds = np.flatnonzero(opens)
        counts = np.diff(bounds, append=len(order))
        kept = whole[bounds]
        yield length, order[bounds[kept]], counts[kept]


def _shards(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        end = text.find(BREAK, start + SHARD_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def _count_shard(text: bytes, max_words: int, parts: int) -> Iterator[tuple[int, bytes, bytes]]:
    """(part, phrases ended by newlines, their counts) of one shard; the empty phrase has the number of words."""
    spaced = pa.array([b" ".join([BREAK, text.replace(BREAK, b" " + BREAK + b" "), BREAK])], pa.large_binary())
    words = pc.split_pattern(spaced, b" ").flatten().dictionary_encode()
    vocabulary, ids = words.dictionary.to_pylist(), words.indices.to_numpy()
    number = np.arange(1, len(vocabulary) + 1, dtype=np.int32)
    number[vocabulary.index(BREAK)] = 0
    if b"" in vocabulary:
        ids = ids[ids != vocabulary.index(b"")]
    ids = number[ids]
    yield 0, b"\n", np.array([np.count_nonzero(ids)], np.int32).tobytes()

    hashes = np.array([0, *map(xxhash.xxh64_intdigest, vocabulary)], np.uint64)
    spelled = pa.array([b"", *vocabulary], pa.large_binary())
    for length, at, counts in phrase_intervals(ids, max_words):
        if not len(at):
            break
        mixed = np.zeros(len(at), np.uint64)
        for k in range(length):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[ids[at + k]]
        part = ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(parts)).astype(np.int64)
        by_part = np.argsort(part, kind="stable")
        part, at, counts = part[by_part], at[by_part], counts[by_part].astype(np.int32)
        columns = [spelled.take(pa.array(ids[at + k])) for k in range(length)]
        ended = pc.binary_join_element_wise(*columns, pa.scalar(b"", pa.large_binary()), pa.scalar(b" ", pa.large_binary()))
        offsets, joined = np.frombuffer(ended.buffers()[1], np.int64)[: len(at) + 1], ended.buffers()[2]
        bounds = np.flatnonzero(np.diff(part, prepend=-1))
        for low, high in zip(bounds, [*bounds[1:], len(at)], strict=True):
            # Every phrase ends with a space so far, and no word holds a newline.
            block = np.frombuffer(joined, np.uint8)[offsets[low] : offsets[high]].copy()
            block[offsets[low + 1 : high + 1] - offsets[low] - 1] = ord("\n")
            yield int(part[low]), block.tobytes(), counts[low:high].tobytes()


def _content(column: pa.ChunkedArray) -> np.ndarray:
    """The bytes of all values of a binary column one after another, where they lie if they are in one chunk."""
    column = column.cast(pa.large_binary())
    values = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    bounds = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(values.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]


def _add_up(blocks: pa.Table, least: int) -> pa.Table:
    """(phrase, count) of the phrases that occur at least ``least`` times in all blocks together."""
    joined = _content(blocks["phrases"])
    ends = np.flatnonzero(joined == ord("\n"))
    # Offsets include each newline, which is cut off from the few phrases that remain.
    offsets = np.concatenate([[0], ends + 1])
    phrases = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(joined)])
    counts = pa.array(_content(blocks["counts"]).view(np.int32))
    total = pa.table({"phrase": phrases, "n": counts}).group_by("phrase").aggregate([("n", "sum")])
    total = total.filter(pc.greater_equal(total["n_sum"], least))
    text = pc.utf8_rtrim(total["phrase"].cast(pa.large_string()), characters="\n").cast(pa.string())
    return pa.table({"phrase": text, "a": total["n_sum"].cast(pa.int64())})


def count_phrases(docs: DataFrame, text: str, group: str, max_words: int, least: int) -> DataFrame:
    """(lang, phrase, a): how often each phrase occurs, if that is at least ``least`` times; the empty phrase counts all words."""
    docs = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // PART_BYTES + 1
    schema = pa.schema([("lang", pa.string()), ("part", pa.int64()), ("phrases", pa.binary()), ("counts", pa.binary())])

    def index(waiting: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, texts in waiting.items():
            for shard in _shards(BREAK.join(texts).translate(_NORMAL)):
                for rows in itertools.batched(_count_shard(shard, max_words, parts), 256):
                    part, phrases, counts = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(part)), pa.array(part), pa.array(phrases, pa.binary()), pa.array(counts, pa.binary())],
                        schema=schema,
                    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, content in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1)), strict=True):
                waiting.setdefault(lang, []).append(content)
                size += len(content) + 1
                if size >= SHARD_BYTES:
                    yield from index(waiting)
                    waiting, size = {}, 0
        yield from index(waiting)

    def add_up(key: tuple, blocks: pa.Table) -> pa.Table:
        found = _add_up(blocks, least)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * len(found), pa.string()))

    blocks = docs.mapInArrow(run, "lang string, part bigint, phrases binary, counts binary")
    return blocks.groupBy("lang", "part").applyInArrow(add_up, "lang string, phrase string, a bigint")


def mine_phrases(
    docs: DataFrame, text: str = "text", group: str = "lang", max_words: int = 3, least: int = 10, top: int | None = None
) -> DataFrame:
    """The phrases of 2 to ``max_words`` words worth knowing as one, per value of ``group``.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends, which
    no phrase crosses.  For a phrase that occurs ``a`` times, ``score`` is a million
    times a * a / (l * r), rounded down, where l and r count its two parts at the cut
    that scores lowest (the first of these).  Phrases seen less than ``least`` times are
    left out, and so are those that occur half the time or more inside one longer phrase.

    Returns lang, rank, phrase, a, l, r, n (all words of the group) and score; ``top``
    keeps that many of each group.  A null group is called ``und``; null and empty texts
    have no words; repeated rows count each time; other columns play no part.  Ties go
    by count, then by the phrase.  Arithmetic is exact up to counts of 10^15.
    """
    counted = pinned(count_phrases(docs, text, group, max_words, least))
    words = F.split("phrase", " ")
    found = counted.where("phrase LIKE '% %'").withColumn("words", F.size(words))

    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("words")), " ").alias("rest"),
    )
    left = counted.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = counted.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    whole = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    score = F.call_function("div", whole["a"] * whole["a"] * F.lit(1_000_000).cast("decimal(7,0)"), whole["l"] * whole["r"])
    scored = (
        cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice(words, at, size), " ")
    )))
    inside = found.where("words > 2").select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 50 * a")

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.select("*", F.row_number().over(best).alias("rank"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    total = counted.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return ranked.join(total, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
