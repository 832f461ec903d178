"""Access-log stream filtered by a static name blacklist."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.joins import broadcast_if_small
from shopflow.sources.tables import read_table
from shopflow.streaming.feeds import stream_table


def visitor_name(value: str = "value") -> Column:
    """Text between the first and second comma (or to the end); NULL without a comma.

    Taken as written, without trimming; a malformed line never fails.
    """
    v = F.col(value)
    return F.when(F.instr(v, ",") > 0, F.get(F.split(v, ",", 3), 1))


def drop_blacklisted(lines: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Lines whose name is not blocked (case-sensitive); lines without a name pass.

    A stream-static anti join: the blocked names are a static table, joined to each
    micro-batch; a NULL name matches nothing and is kept.
    """
    blocked = broadcast_if_small(
        blacklist.where(F.col("blocked")).select(F.col("name").alias("_name")).distinct())
    named = lines.withColumn("_name", visitor_name())
    return named.join(blocked, "_name", "left_anti").drop("_name")


def blacklist_filter_stream(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    """Stream the access log, drop blacklisted names, append kept lines to a table."""
    lines = stream_table(spark, tables_dir, "access_log")
    kept = drop_blacklisted(lines, read_table(spark, tables_dir, "name_blacklist"))
    out = os.path.join(work, "kept")
    q = kept.writeStream.format("parquet").option("path", out) \
        .option("checkpointLocation", os.path.join(work, "checkpoint")) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.schema(lines.schema).parquet(out)
