"""Entry points of the corpus jobs: each takes (spark, data_dir) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import (
    archives,
    exact_dedup,
    joined_packing,
    language,
    mixing,
    neighbours,
    packing,
    repeats,
    simhash,
    token_counts,
    toxicity,
    whitening,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096 tokens.

    ``tokenizer_dir`` holds the vocabulary files; it defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack_documents(_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of each document, and whether it is the one that stays."""
    return exact_dedup.duplicate_groups(_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of each document."""
    return simhash.near_duplicate_components(_table(spark, data_dir, "documents")).drop("text_hash")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes or more that occur earlier."""
    return repeats.without_repeats(_table(spark, data_dir, "documents")).drop("kept")


def mixed_words_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix of all sources takes from each document, with its source's size and target."""
    return mixing.words_taken(_table(spark, data_dir, "documents"))


def _remainder(divisor: int) -> F.Column:
    """A stable split of documents: the CRC-32 of doc_id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, from a third of the documents held out and the labels of the rest."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scores = toxicity.score_toxicity(docs, toxicity.learn_spans(docs, labels, _remainder(3) != 1))
    predicted = (F.col("score") >= 0.7).cast("int")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "spans")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the labelled documents outside a held-out quarter."""
    found = language.identify_languages(_table(spark, data_dir, "documents"), _remainder(4) != 2, max_distance=1.0)
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def section_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each line of each document, from one encoding of its whole text.

    ``tokenizer_dir`` holds the vocabulary files; it defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts.section_token_counts(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What packaged web archives hold of each page after writing and reading them back."""
    return archives.archive_round_trip(_table(spark, data_dir, "pages"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    return neighbours.nearest_by_inner_product(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 32 components with the most variance, scaled to a variance of one."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings"), components=32)
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))


def joined_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document's tokens in training sequences of 1024 tokens without padding.

    ``tokenizer_dir`` holds the vocabulary files; it defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return joined_packing.pack_joined(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
