"""The text jobs over a folder of tables; each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.llm import (chats, collocations, embeddings, importance, language_model, mixing, packing, quality_rules,
                          repair, sharding, simhash, warc)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokens_with_end(text: Column) -> Column:
    """Room that a document takes in a training sequence: its token ids and the end id."""
    return repair.token_count(text, tokenizer_file()) + 1


def adaptive_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document under limits that follow its language and source."""
    rated = quality_rules.rate(table(spark, folder, "documents"), ["doc_id"])
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return rated.select("doc.doc_id", *first, *(c for c in rated.columns if c not in ("doc", *first)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the training mix takes every document."""
    return mixing.mix(table(spark, folder, "documents"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that no longer one repeats from its start, rendered for training."""
    return chats.format_conversations(table(spark, folder, "conversations"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all pages, written to WARC archives and read back."""
    return warc.archive_and_read(table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def clean_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels without those of toxic documents, which are no example of good text whatever their quality."""
    return table(spark, folder, "labels").where("NOT toxic <=> 1")


def likely_good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document and whether resampling keeps it."""
    return importance.resample(table(spark, folder, "documents"), clean_labels(spark, folder), ["doc_id"]).select(
        "doc.doc_id", "log_weight", "key", "kept")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding among those with its label."""
    return embeddings.near_duplicates(table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in the training sequences."""
    return packing.pack_documents(table(spark, folder, "documents"), tokens_with_end(F.col("text")))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from compressed shards."""
    return repair.encode_and_read(table(spark, folder, "documents"), tokenizer_file())


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a hidden Markov model and under word frequencies alone."""
    return language_model.score_documents(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words most belong together."""
    return collocations.collocations(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in 16 shards of near equal size."""
    return sharding.shard_documents(table(spark, folder, "documents"))
