"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, data_dir) and returns the documents it keeps, with
the columns it was given; the last returns the place of each piece of text in the
training sequences. ``run`` writes each result to the shared folder and reads it
back, so a stage that fails can start again from what the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import exact_dedup, mixing, packing, simhash, toxicity
from tillwatch.sources.sinks import checkpoint_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.7 for toxicity."""
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    return toxicity.without_toxic(docs, labels, F.crc32(F.col("doc_id").cast("string")) % 3 != 1, 0.7)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most two bits."""
    return simhash.one_per_component(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
