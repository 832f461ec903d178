"""Sessions followed live: summaries that grow with the action log, and sessions reported as they close.

Actions are de-duplicated by ``action_id`` and added up for each session in stream state, without a
watermark, so a late action is counted however late it comes. After each batch there are two tables:

* ``recent/slot=N`` - sessions that were open before the batch or changed in it. Batches take turns
  between two slots, so one that is done again finds what the batch before it left.
* ``closed/batch_id=N`` - sessions that closed in the batch, and closed ones that late actions corrected.

A batch reads and writes open and changed sessions only. The session with the latest action is always
open, so the latest ``end_time`` of ``recent`` is the latest time of the whole log.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.columns import parse_local_time
from shopflow.operators.sessions import SESSION_KEY
from shopflow.sources.files import is_directory, write_table
from shopflow.streaming.feeds import stream_table

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def session_totals(actions: DataFrame) -> DataFrame:
    """Start, end and number of actions of each session, from a stream that may repeat actions."""
    return actions.select("action_id", *SESSION_KEY, parse_local_time("action_time").alias("time")) \
        .where("time is not null").dropDuplicates(["action_id"]).groupBy(*SESSION_KEY) \
        .agg(F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count(F.lit(1)).alias("step_length"))


def latest_totals(versions: DataFrame) -> DataFrame:
    """The last of several versions of each session. Sessions only grow, so order does not matter."""
    return versions.groupBy(*SESSION_KEY).agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
                                              F.max("step_length").alias("step_length"))


def _is_closed(sessions: DataFrame, pause: int) -> Column:
    latest = sessions.agg(F.max("end_time").cast("string")).first()[0]
    return F.col("end_time") + F.make_dt_interval(mins=F.lit(pause)) < F.lit(latest).cast("timestamp_ntz")


def _recent(work: str, batch_id: int) -> str:
    return os.path.join(work, "recent", f"slot={batch_id % 2}")


def follow_sessions(spark: SparkSession, tables_dir: str, work: str, pause: int = 30,
                    max_files_per_trigger: int | None = None) -> None:
    """Read the action log until it is drained. The same ``work`` folder goes on where the last run stopped."""
    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch
        if batch_id:
            before = spark.read.parquet(_recent(work, batch_id - 1))
            changed = latest_totals(batch.unionByName(before.where(~_is_closed(before, pause))))
        write_table(changed, _recent(work, batch_id))
        recent = spark.read.parquet(_recent(work, batch_id))
        write_table(recent.where(_is_closed(recent, pause)), os.path.join(work, "closed", f"batch_id={batch_id}"))

    # The ids of all actions are state, which RocksDB keeps on disk. A query keeps the setting it started with.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = session_totals(stream_table(spark, tables_dir, "user_visit_action", max_files_per_trigger)) \
            .writeStream.outputMode("update").foreachBatch(write) \
            .option("checkpointLocation", os.path.join(work, "checkpoint")).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()


def followed_sessions(spark: SparkSession, work: str, pause: int = 30) -> DataFrame:
    """All sessions so far, with ``closed`` for those whose user has paused for more than ``pause`` minutes."""
    tables = [spark.read.parquet(_recent(work, slot)) for slot in (0, 1) if is_directory(spark, _recent(work, slot))]
    versions = spark.read.parquet(os.path.join(work, "closed")).drop("batch_id")
    for table in tables:
        versions = versions.unionByName(table)
    return latest_totals(versions).select(
        *SESSION_KEY, "start_time", "end_time", F.timestamp_diff("SECOND", "start_time", "end_time").alias("visit_length"),
        "step_length", F.coalesce(_is_closed(versions, pause), F.lit(False)).alias("closed"))
