"""Prepare a document collection for language-model training.

The stages run in order; each works on all documents that the one before kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.llm import bpe, exact, mixing, near, toxicity
from numtable.llm.common import read_table, store


#: Documents that a Python worker gets at once, where whole texts pass through it.
AT_ONCE = "1000"
#: Spark's limit on the bytes of such a batch, which both the executor and its Python worker hold in memory.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not read like the toxic examples in ``labels``."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", AT_ONCE)
    spark.conf.set(BATCH_BYTES, "4m")
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_table(spark, sf_dir, "labels")))


def drop_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact.drop_equal_texts(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group that shares 80 percent of its 5-word shingles."""
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set(BATCH_BYTES, "4m")
    return near.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as their source's share asks for."""
    return mixing.in_training_order(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", AT_ONCE)
    spark.conf.set(BATCH_BYTES, "1m")
    vocabulary = bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = bpe.encode_and_decode(docs.select("doc_id", "lang", "source", "text"), vocabulary)
    return coded.select("row.doc_id", "row.lang", "row.source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                        F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_equal),
    ("near dedup", drop_similar),
    ("source mix", mix_sources),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next one reads it.

    Zstandard keeps the texts, of which there is a copy for every stage, a third smaller than Spark's default.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"), compression="zstd")
    return docs
