"""A corpus from raw documents to training sequences, in stages.

Each stage takes (spark, docs, folder of the Parquet tables) and returns a DataFrame,
which is written and read again as the next stage's documents.  All but the last
return the columns of the documents table, whatever others it has; mixing adds one
behind them, the order that packing follows.

In every stage null and empty texts are documents without words, rows that repeat an id
are judged by their own text, and an empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.checkpoints import ensure_checkpoint_dir
from muster.llm import mixing, packing, queries, repeats, simhash, toxicity
from muster.llm.columns import restored, set_aside


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is under one half; those without words stay if most labelled ones like them are clean."""
    own = {"doc_id": "doc_id", "text": "text"}
    model = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = toxicity.score_toxicity(set_aside(docs, **own), model)
    return scored.where("predicted = 0").select(restored(docs.columns, **own))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates; all documents without words are one group, rows without an id stay."""
    return simhash.keep_first_of_group(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one has; ``n_chars`` follows a text that was cut."""
    own = {"doc_id": "doc_id", "text": "text", "n_chars": "n_chars"}
    cut = repeats.remove_repeats(set_aside(docs, **own))
    length = F.when(F.col("n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length).select(restored(docs.columns, **own))


def interleave_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents and, as the last column, an order that holds every source in proportion to the square root of its size."""
    own = {"doc_id": "doc_id", "text": "text", "source": "source"}
    mixed = mixing.mix_sources(set_aside(docs, **own), mixing.square_root_weights(docs))
    order = "mix_slot"
    while order in map(str.lower, docs.columns):
        order += "_"
    return mixed.select(*restored(docs.columns, **own), F.col("mix_slot").alias(order))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the training sequences, with their token ids, in the order of the mix."""
    return packing.pack_documents(docs, queries.tokenizer_file(), order=[docs.columns[-1], "doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", interleave_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table.

    Each stage's output lies in the shared checkpoint folder until the next is written.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
        if number:
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/{number - 1}")
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return docs
