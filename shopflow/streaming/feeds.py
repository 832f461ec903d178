"""Stream sources over recorded feeds, and a replay helper for tests and backfills."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.files import is_directory
from shopflow.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the folder read as a file stream with its declared schema.

    A table stored as one file is picked out of the folder by name; a table stored as
    a folder of part files is streamed file by file.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(tables_dir)


def feed_slices(df: DataFrame, order_col: str, count: int) -> list[DataFrame]:
    """Cut a recorded feed into ``count`` consecutive slices of ``order_col``.

    Slice bounds are approximate quantiles of the order column (a few numbers reach
    the driver); each slice is a lazy filter of the feed.
    """
    keyed = df.withColumn("_key", F.unix_micros(F.col(order_col).cast("timestamp")).cast("double"))
    cuts = keyed.approxQuantile("_key", [i / count for i in range(1, count)], 0.001)
    edges = [None, *sorted(set(cuts)), None]
    slices = []
    for lo, hi in zip(edges, edges[1:]):
        part = keyed
        if lo is not None:
            part = part.where(F.col("_key") >= lo)
        if hi is not None:
            part = part.where(F.col("_key") < hi)
        slices.append(part.drop("_key"))
    return slices


def append_slice(part: DataFrame, folder: str) -> None:
    """Append one slice to a feed folder as a new file, for a file stream to pick up."""
    part.coalesce(1).write.mode("append").parquet(folder)


def replay_files(df: DataFrame, order_col: str, folder: str, files: int) -> str:
    """Lay a recorded feed out as ``files`` Parquet files in ``order_col`` order.

    Each slice is written by its own job, in order, so a file stream (which takes the
    oldest files first) replays the feed in order with ``maxFilesPerTrigger=1``.
    Meant for replaying recorded feeds in tests and backfills. Returns ``folder``.
    """
    for part in feed_slices(df, order_col, files):
        append_slice(part, folder)
    return folder


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a socket feed, stamped with their arrival time.

    Spark's socket source keeps no offsets, so it cannot replay after a failure: use
    it for demonstrations, and a replayable source (files, Kafka) in production.
    """
    lines = spark.readStream.format("socket").option("host", host).option("port", int(port)) \
        .load()
    return lines.select(F.current_timestamp().cast("timestamp_ntz").alias("arrival_time"), "value")


def kafka_values(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Message values of one Kafka topic as text, with the broker timestamp as arrival time.

    Needs Spark's Kafka connector on the classpath (``spark-sql-kafka``).
    """
    raw = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("subscribe", topic).option("startingOffsets", starting_offsets).load()
    return raw.select(F.col("timestamp").cast("timestamp_ntz").alias("arrival_time"),
                      F.col("value").cast("string").alias("value"))


def console_preview(df: DataFrame, rows: int = 20, output_mode: str = "append",
                    checkpoint: str | None = None):
    """Print the first ``rows`` rows of every micro-batch (a console sink); returns the
    running query. For inspection only: the console sink keeps no results."""
    writer = df.writeStream.format("console").option("numRows", int(rows)) \
        .option("truncate", False).outputMode(output_mode)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
