"""Shuffle a corpus into shards in two passes, with no task holding more than one bucket.

The first pass scatters rows over buckets of the shards by seeded hashes. A bucket fits in memory, so
the second pass can put its rows into a random order with a Fisher-Yates shuffle, and write them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 8 << 20
ROW_BYTES = 16
"""Counted for each row besides its text."""


def shard_of(key: str, shards: int, seed: int) -> Column:
    """The shard of a key: the one that draws the highest hash for it.

    With one more shard, a key either stays or moves to the new one.
    """
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), F.col(key)).alias("draw"), F.lit(s).alias("shard"))
             for s in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0,
                 bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write all rows of ``docs`` as Parquet to the new folder ``path``, in random order.

    ``doc_id`` and the number of shards decide the ``shard`` of a row, also for null. ``slot`` counts the
    rows of a shard from 0 without gaps, and ``grown_shard`` is the shard it would have with one shard more.
    All columns of ``docs`` are in struct ``row``, so their names can't clash with these. Rows are kept
    as they are, repeated ones too; a shard's many rows with one doc_id are spread over its buckets.
    """
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    bucket = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "text"), F.lit(buckets)).cast("int")
    placed = docs.select(shard_of("doc_id", shards, seed).alias("shard"), bucket.alias("bucket"),
                         F.struct(*docs.columns).alias("row"))
    order = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n")) \
        .select("shard", "bucket", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("base"))
    # Sorted first, so that a bucket computed again comes out in the same order.
    key = F.xxhash64("row.doc_id", "row.text").alias("key")
    shuffled = F.shuffle(F.sort_array(F.collect_list(F.struct(key, "row"))), F.lit(seed))
    rows = placed.repartition("shard", "bucket").groupBy("shard", "bucket").agg(shuffled.alias("rows")) \
        .join(bases, ["shard", "bucket"]) \
        .select("shard", "base", F.posexplode("rows").alias("place", "kept"))
    grown = F.col("kept.row.doc_id")
    rows.withColumn("doc_id", grown) \
        .select("shard", (F.col("base") + F.col("place")).alias("slot"),
                shard_of("doc_id", shards + 1, seed).alias("grown_shard"), F.col("kept.row").alias("row")) \
        .write.parquet(path)


def shard_contents(spark: SparkSession, path: str) -> DataFrame:
    """What written shards hold, read back: one row per document, with its size and checksum.

    ``size`` counts the bytes of the text and 16 for the row; ``text_crc32`` of a null text is that of
    an empty one.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return spark.read.parquet(path).select(
        F.col("row.doc_id").alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot", "grown_shard")
