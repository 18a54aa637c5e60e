"""The corpus operators applied to whole tables, each with its production settings.

Every function takes (spark, folder of the Parquet tables) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.llm import licences, lines, mixing, packing, phrases, repeats, simhash, site_quality, toxicity, vectors, wrappers

WHITE_SPACE = " \t\n\x0b\f\r"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash.similar_groups(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages that occur earlier in the corpus are cut."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """When each document is due if sources are read in proportion to the square root of their size."""
    docs = _table(spark, folder, "documents")
    mixed = mixing.mix_sources(docs, mixing.square_root_weights(docs))
    return mixed.select("doc_id", "source", "mix_block", "mix_slot")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity and what it rests on."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, _table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    held_out = toxicity.held_out(F.col("doc_id")).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "terms", "neighbours")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's number of near-duplicates and its group."""
    return vectors.similar_vectors(_table(spark, folder, "embeddings"), threshold=0.95)


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth keeping after line-by-line cleaning."""
    cleaned = lines.clean_lines(_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def licence_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is or names."""
    return licences.scan_licences(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality by its text, its source and the source's part in its language."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    labels = _table(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id")))
    return site_quality.score_quality(docs, site_quality.learn(docs, labels), site=F.col("source"), section=F.col("lang"))


def set_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most telling phrases of two or three words in each language."""
    return phrases.mine_phrases(_table(spark, folder, "documents"), max_words=3, least=10, top=2000)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    texts = wrappers.main_texts(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
