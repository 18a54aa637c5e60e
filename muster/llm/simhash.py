"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``max_bits`` bits are linked, and linked
documents form groups.  The 64 bits are cut into ``max_bits + 2`` blocks: two
close fingerprints keep at least two blocks in common, so joining on every pair
of blocks finds them all.  Equal fingerprints count once in that join.

A pair of blocks that very many different fingerprints share would give a
quadratic number of pairs.  Those fingerprints are linked through midpoints
instead: each lists every value within half the allowed distance, and two
fingerprints are close exactly if such lists meet.  That costs a fixed number of
rows for each fingerprint and finds the same groups.
"""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.checkpoints import pinned
from muster.llm.arrow import utf8_texts, with_arrow_columns
from muster.llm.columns import restored, set_aside
from muster.llm.components import connected_components

BITS = 64
SEED = 42
SHINGLES_AT_ONCE = 1 << 15
#: Fingerprints in one block bucket up to which all its pairs are compared.
PAIRWISE_BUCKET = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bit i is set if it is set in over half of the hashed shingles; a text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words)), strict=False))
    set_in = np.zeros(BITS, np.int64)
    total = 0
    while some := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, SHINGLES_AT_ONCE)]:
        rows = np.array(some, "<u8").view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(some)
    return int(np.packbits(2 * set_in > total, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with ``simhash``, the 64-bit fingerprint of the whole text as a bigint."""
    at = docs.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([fingerprint(t, shingle_words) for t in utf8_texts(batch.column(at))], pa.int64())]

    return with_arrow_columns(docs, "simhash bigint", compute)


def _block_keys(simhash: Column, max_bits: int) -> Column:
    """An array of structs (pair of blocks, their bits)."""
    blocks = max_bits + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(blocks)]
    signed = [int(np.uint64(masks[i] | masks[j]).astype(np.int64)) for i, j in combinations(range(blocks), 2)]
    return F.array(*[
        F.struct(F.lit(k).alias("blocks"), simhash.bitwiseAND(F.lit(mask)).alias("bits")) for k, mask in enumerate(signed)
    ])


def _pair_links(members: DataFrame, max_bits: int) -> DataFrame:
    left, right = members.alias("l"), members.alias("r")
    same = (F.col("l.blocks") == F.col("r.blocks")) & (F.col("l.bits") == F.col("r.bits"))
    close = F.bit_count(F.col("l.simhash").bitwiseXOR(F.col("r.simhash"))) <= max_bits
    return left.join(right, same & (F.col("l.simhash") < F.col("r.simhash")) & close).select(
        F.col("l.first_id").alias("a"), F.col("r.first_id").alias("b")
    )


def _midpoint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint near a midpoint is linked to the first one in the inner half of that midpoint's reach."""
    inner, outer = max_bits // 2, (max_bits + 1) // 2
    flips = [
        (sum(1 << bit for bit in bits), n <= inner) for n in range(outer + 1) for bits in combinations(range(BITS), n)
    ]
    reach = F.array(*[
        F.struct(F.lit(int(np.uint64(mask).astype(np.int64))).alias("mask"), F.lit(near).alias("near"))
        for mask, near in flips
    ])
    spread = prints.select("first_id", "simhash", F.explode(reach).alias("flip")).select(
        "first_id", F.col("simhash").bitwiseXOR(F.col("flip.mask")).alias("midpoint"), "flip.near"
    )
    # At most len(flips) fingerprints reach a midpoint, so this group is bounded.
    met = spread.groupBy("midpoint").agg(
        F.min(F.when(F.col("near"), F.col("first_id"))).alias("a"), F.collect_list("first_id").alias("ids")
    )
    return met.where(F.size("ids") > 1).select("a", F.explode("ids").alias("b")).where("a <> b").distinct()


def _with_first(docs: DataFrame, id_column: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """(id, text_hash, simhash, first): ``first`` is the smallest (id, simhash) of the row's group."""
    narrow = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text"))
    prints = pinned(with_fingerprint(narrow, "text", shingle_words).select("id", F.xxhash64("text").alias("text_hash"), "simhash"))
    # An id may come with several texts, so only together with the fingerprint does it name one node.
    distinct = pinned(prints.where("id IS NOT NULL").groupBy("simhash").agg(F.min("id").alias("id")).select(
        "simhash", F.struct("id", "simhash").alias("first_id")
    ))

    keyed = distinct.select("first_id", "simhash", F.explode(_block_keys(F.col("simhash"), max_bits)).alias("key")).select(
        "first_id", "simhash", "key.blocks", "key.bits"
    )
    shared = keyed.groupBy("blocks", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = pinned(keyed.join(shared, ["blocks", "bits"]))
    crowded = members.where(F.col("n") > PAIRWISE_BUCKET).select("first_id", "simhash").distinct()
    links = _pair_links(members.where(F.col("n") <= PAIRWISE_BUCKET), max_bits).union(_midpoint_links(crowded, max_bits))
    roots = connected_components(links)

    groups = distinct.join(roots, F.col("first_id") == F.col("node"), "left").select(
        "simhash", F.coalesce("root", "first_id").alias("first")
    )
    return prints.join(groups, "simhash", "left").select("id", "text_hash", "simhash", "first")


def similar_groups(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: its id, ``simhash`` and ``component_id``, the smallest id of its group.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    Null and empty texts have fingerprint 0 and are linked like any other.  Of rows
    that repeat an id, each is in the group of its own text; a row without an id
    joins no group and has a null ``component_id``.
    """
    return _with_first(docs, id_column, text, shingle_words, max_bits).select(
        F.col("id").alias(id_column), "simhash", F.when(F.col("id").isNotNull(), F.col("first.id")).alias("component_id")
    )


def keep_first_of_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Rows without an id all stay; rows that repeat an id and a fingerprint stay or go
    together, and those that repeat an id with another text are judged by their own.
    """
    rows = _with_first(docs, "doc_id", "text", shingle_words, max_bits)
    later = rows.where("id <> first.id OR simhash <> first.simhash").select("id", "text_hash")
    own = {"id": "doc_id", "text": "text"}
    judged = set_aside(docs, **own).withColumn("text_hash", F.xxhash64("text"))
    return judged.join(later, ["id", "text_hash"], "left_anti").select(restored(docs.columns, **own))
