"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.llm import (decontamination, embeddings, languages, lines, near_duplicates, packing, phrases, pieces,
                          secrets, sharding, token_files, toxicity)
from shopflow.llm.tokens import default_tokenizer
from shopflow.session import job_dir
from shopflow.sources.tables import read_table

SHARDS = 40


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ``doc_id`` and ``text`` without passages that occurred before."""
    return lines.without_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to 40 shuffled shards, and list what the files hold."""
    path = job_dir(spark, "llm-shards")
    sharding.write_shards(read_table(spark, tables_dir, "documents"), path, SHARDS)
    return sharding.shard_contents(spark, path)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    return secrets.secret_counts(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document are passages of benchmark items."""
    return decontamination.contamination(read_table(spark, tables_dir, "documents"),
                                         read_table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labelled ones."""
    return toxicity.score_documents(read_table(spark, tables_dir, "documents"),
                                    read_table(spark, tables_dir, "labels"))


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 2048 tokens."""
    return packing.packed_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())


def token_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files, and list what these hold."""
    path = job_dir(spark, "llm-token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, default_tokenizer())
    return token_files.stored_documents(spark, path)


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from those with a known one."""
    return languages.predict_languages(read_table(spark, tables_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embedding vectors."""
    return embeddings.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def piece_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to piece ids and decode them again: counts and checksums of both."""
    return pieces.round_trips(read_table(spark, tables_dir, "documents"), pieces.default_model())


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of each language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
