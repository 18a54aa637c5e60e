"""Packed sequences hold every id once, are full, and cost about the same."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from muster.llm.packing import SEQUENCE_BITS, pack_documents
from muster.llm.queries import tokenizer_file
from tests.llm.texts import SCHEMA, corpus


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_every_id_is_packed_once(spark, tokenizer):
    # Made-up texts; the last ones hold letters and marks that tokenizers treat specially.
    rows = corpus(n=200) + [(5001, "é ΑΣ ΑΣ. it's 12a<|endoftext|>b", None, None, 0), (5002, "　x \u0085y ẞ İ", None, None, 0)]
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer_file()).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for doc, text, *_ in rows:
        parts = sorted(docs[doc], key=lambda p: p.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert b"".join(p.tokens for p in parts) == np.array(ids, "<u4").tobytes(), repr(text)[:80]
        assert [p.start for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        total = sum(p.length for p in parts)
        assert total <= 4096 and total & (total - 1) == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_costs_are_even_and_odd_rows_pass(spark):
    rows = [(i % 50, "word " * (20 + 37 * i % 1500)) for i in range(400)] + [(None, None), (None, "")]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1), tokenizer_file()).collect()
    cost = defaultdict(float)
    for p in pieces:
        cost[p.sequence_id] += p.length**2 if p.doc_tokens < 4096 else 0
    full = sorted(cost.values())[12:]
    assert full[-1] < 3 * full[0]
    assert sum(p.doc_id is None for p in pieces) == 2
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_file()).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_sequences_follow_the_order(spark):
    rows = [(i, "word " * (i % 7 + 1), 400 - i) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, due bigint").repartition(3)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        pieces = pack_documents(docs, tokenizer_file(), order=["due"]).collect()
    finally:
        spark.conf.unset(setting)
    ranges: dict[int, list[int]] = {}
    for piece in pieces:
        ranges.setdefault(piece.sequence_id >> SEQUENCE_BITS, []).append(400 - piece.doc_id)
    spans = [(min(due), max(due)) for _, due in sorted(ranges.items())]
    assert len(spans) > 1 and all(a[1] < b[0] for a, b in zip(spans[:-1], spans[1:], strict=True))
