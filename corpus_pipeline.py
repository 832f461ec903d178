"""Prepare the documents of a folder of tables for language-model training.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. All but the last return the columns of
``documents``; the last returns a row for each piece of a document, with its place in a training sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import decontamination, lines, near_duplicates, packing, toxicity
from shopflow.llm.storage import stored
from shopflow.llm.text import SLICE_BYTES
from shopflow.llm.tokens import default_tokenizer
from shopflow.sources.tables import read_table


def _where(docs: DataFrame, value, condition) -> DataFrame:
    """Rows for whose ``value`` the condition holds, without a name that could clash."""
    row = F.struct(*docs.columns).alias("row")
    return docs.select(row, value.alias("value")).where(condition(F.col("value"))).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more."""
    machine = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    return _where(docs, toxicity.toxicity(docs, machine)("text"), lambda score: score < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages out of texts that an earlier document has. Documents of which nothing is left go."""
    out = lines.without_repeated_lines(docs, keep_emptied=False)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest doc_id.

    Texts that share a doc_id are documents of their own. Rows equal in both stay or go together.
    """
    key = F.struct("doc_id", F.hash("text").alias("text_hash"))
    dropped = near_duplicates.near_duplicates(docs.select(key.alias("doc_id"), "text")).where("not kept") \
        .select(F.col("doc_id.doc_id").alias("dropped_id"), F.col("doc_id.text_hash").alias("dropped_hash"))
    # As a table its size is known before the join, so texts are only shuffled where it is large.
    dropped = stored(dropped, "near-duplicate-ids")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return rows.join(dropped, F.col("row.doc_id").eqNullSafe(F.col("dropped_id"))
                     & (F.hash("row.text") == F.col("dropped_hash")), "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that have a passage of a benchmark item."""
    found = decontamination.find_passages(docs.select("text", F.struct(*docs.columns).alias("row")),
                                          read_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("benchmark_match.passages") == 0).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut documents into pieces and give each its place in a sequence of 2048 tokens."""
    # Executors still hold memory from the stages before.
    return packing.packed_documents(docs, default_tokenizer(), slice_bytes=SLICE_BYTES)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each stage's result is a table that the next one reads."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
