"""Packing tokenised documents into fixed-length training sequences of even cost.

Each task tokenises its documents and packs them as they come, a bounded buffer at
a time, so nothing is shuffled.  The cost of a piece is linear in its tokens plus
the quadratic part that attention within the piece takes.  Pieces go, longest
first, to the cheapest sequence that still has room; a piece that fits nowhere is
cut.  Every sequence is full, except that the last tokens of a buffer go into sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from muster.llm.arrow import MAX_SLICE_ROWS

END_OF_DOCUMENT = 2
BUFFERED_TOKENS = 1 << 20
CACHED_WORDS = 1_000_000
WORDS_AT_ONCE = 1000
#: The width of the model's hidden layer, at which the two parts of the cost are set against each other.
HIDDEN_SIZE = 4096
SEQUENCE_BITS = 33

PIECE = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tokens binary"


def _is_word(text: str) -> bool:
    """Whether the tokenizer sees nothing but letters, which it never splits before encoding."""
    return text.isalpha() and (text.isascii() or unicodedata.normalize("NFC", text).lower().isalpha())


class WordTokenizer:
    """Token ids of whole texts for a lower-casing tokenizer that marks word ends and drops white space.

    Each distinct word is encoded once and remembered, up to a fixed number of words.
    New words are encoded many at a time and told apart by the ids that end a word.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[bytes, bytes] = {}
        self._marks = {mark: self._plain([mark])[0] for mark in ("", ".", ",")}

    def _plain(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _words(self, words: list[str]) -> list[bytes]:
        ids = np.frombuffer(self._plain([" ".join(words)])[0], "<u4")
        ends = 4 * (np.flatnonzero(self._ends_word[ids]) + 1)
        if len(ends) != len(words):
            return self._plain(words)
        joined = ids.tobytes()
        return [joined[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def _learn(self, new: set[bytes]) -> None:
        stems, others = {}, []
        for word in new:
            text = word.decode()
            mark = text[-1] if text.endswith((".", ",")) else ""
            stem = text[:-1] if mark else text
            if _is_word(stem):
                stems[word] = (stem.encode(), mark)
            else:
                others.append(word)
        unknown = list({stem for stem, _ in stems.values()} - self._known.keys())
        for at in range(0, len(unknown), WORDS_AT_ONCE):
            some = unknown[at : at + WORDS_AT_ONCE]
            self._known.update(zip(some, self._words([w.decode() for w in some]), strict=True))
        self._known.update((word, self._known[stem] + self._marks[mark]) for word, (stem, mark) in stems.items())
        self._known.update(zip(others, self._plain([w.decode() for w in others]), strict=True))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null reads as empty."""
        # take() copies: Arrow's ascii_lower misreads an array that is a slice of another.
        texts = pc.fill_null(texts.take(pa.array(np.arange(len(texts)))).cast(pa.large_string()), "")
        # The names of special tokens count only as they are written.
        lowered = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(lowered)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        self._learn({word for word in distinct if word not in self._known})

        encoded = [self._known[word] for word in distinct]
        ids = np.frombuffer(b"".join(encoded), "<u4")
        length = np.array([len(e) // 4 for e in encoded], np.int64)
        start = np.cumsum(length) - length
        word = coded.indices.to_numpy(zero_copy_only=False)
        end = np.concatenate([[0], np.cumsum(length[word])]) if len(word) else np.zeros(1, np.int64)
        shift = np.repeat(start[word] - end[:-1], length[word])
        laid_out = ids[shift + np.arange(len(shift))]
        bounds = end[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return [laid_out[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer, with the words it remembers, for all tasks of a Python worker."""
    # Spark runs a task on every core, so the tokenizer's own threads would only compete.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(definition)


class Packer:
    """Collects pieces (document's row, start, ids) and lays them out in sequences."""

    def __init__(self, sequence_tokens: int) -> None:
        self._size = sequence_tokens
        self._waiting: list[tuple[int, int, int]] = []  # length, row, start
        self._tokens = 0
        self._sequences = 0
        self.placed: list[tuple[int, int, int, int, int]] = []  # row, start, length, sequence, offset

    def add(self, row: int, tokens: int) -> None:
        """Whole sequences of a long document stand alone; the rest waits."""
        whole = tokens - tokens % self._size
        for start in range(0, whole, self._size):
            self.placed.append((row, start, self._size, self._sequences, 0))
            self._sequences += 1
        if tokens > whole:
            self._waiting.append((tokens - whole, row, whole))
            self._tokens += tokens - whole

    def pack(self) -> None:
        """Places all that waits, leaving no sequence partly filled."""
        sizes = [self._size] * (self._tokens // self._size)
        rest = self._tokens % self._size
        sizes += [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
        room, cost, used = np.array(sizes, np.int64), np.zeros(len(sizes)), np.zeros(len(sizes), np.int64)
        for length, row, start in sorted(self._waiting, key=lambda piece: (-piece[0], piece[1], piece[2])):
            while length:
                fits = room >= length
                at = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
                part = min(length, int(room[at]))
                self.placed.append((row, start, part, self._sequences + at, int(used[at])))
                room[at] -= part
                used[at] += part
                cost[at] += part + part * part / (6 * HIDDEN_SIZE)
                start, length = start + part, length - part
        self._sequences += len(sizes)
        self._waiting, self._tokens = [], 0


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text", sequence_tokens: int = 4096,
    order: Sequence[str] = (),
) -> DataFrame:
    """One row per piece of a document: its id and the columns of ``PIECE``.

    ``start`` counts the document's ids before the piece, ``offset`` the sequence's;
    ``tokens`` holds the piece's ids as little-endian unsigned 32-bit numbers.  Each
    document ends with ``END_OF_DOCUMENT``, so null and empty texts give that one
    id.  Rows that repeat an id, or have none, are packed like any others.  The
    tokenizer file is read where this is called and sent along with the tasks.  With
    ``order``, documents are sorted by these columns first and ``sequence_id`` follows
    them from one buffer to the next; within a buffer, pieces lie where they fit.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([END_OF_DOCUMENT], "<u4")
    narrow = (docs.orderBy(*order) if order else docs).select(id_column, text)
    schema = StructType([narrow.schema[0], *StructType.fromDDL(PIECE).fields])
    id_type = pa.int64() if schema[0].dataType.typeName() == "long" else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = word_tokenizer(definition), Packer(sequence_tokens)
        first_sequence = TaskContext.get().partitionId() << SEQUENCE_BITS
        ids: list = []
        encoded: list[np.ndarray] = []

        def packed() -> Iterator[pa.RecordBatch]:
            packer.pack()
            for at in range(0, len(packer.placed), MAX_SLICE_ROWS):
                rows = packer.placed[at : at + MAX_SLICE_ROWS]
                row, start, length, sequence, offset = (list(column) for column in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[r] for r in row], id_type),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array([len(encoded[r]) for r in row], pa.int64()),
                    pa.array([first_sequence + s for s in sequence], pa.int64()),
                    pa.array(offset, pa.int64()),
                    pa.array([encoded[r][s : s + n].tobytes() for r, s, n, *_ in rows], pa.binary()),
                ], schema.names)
            packer.placed.clear()
            ids.clear()
            encoded.clear()

        buffered = 0
        for batch in batches:
            for at in range(0, batch.num_rows, MAX_SLICE_ROWS):
                part = batch.slice(at, MAX_SLICE_ROWS)
                for doc_id, tokens in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1)), strict=True):
                    ids.append(doc_id)
                    encoded.append(np.concatenate([tokens, end]))
                    packer.add(len(ids) - 1, len(encoded[-1]))
                    buffered += len(encoded[-1])
                if buffered >= BUFFERED_TOKENS:
                    yield from packed()
                    buffered = 0
        yield from packed()

    return narrow.mapInArrow(run, schema)
