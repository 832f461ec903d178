"""Duration quantiles over any range of days, from one small stored summary per day.

A summary is a KLL sketch: a sample of a day's session durations that is kept such that ranks stay within
a small share of the count. Sketches of several days merge into one with the same bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 1000
"""Ranks are off by about 0.3% of the count, whatever the number of days."""

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summaries(sessions: DataFrame) -> DataFrame:
    """``day``, ``session_count`` and ``sketch`` of the durations of the sessions that start on it."""
    return sessions.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count("visit_length").alias("session_count"),
        F.kll_sketch_agg_bigint("visit_length", F.lit(SKETCH_SIZE)).alias("sketch"))


def merged_quantiles(summaries: DataFrame, *groups: str) -> DataFrame:
    """Session count and duration quantiles over all given days, or for each group of them."""
    merged = summaries.groupBy(*groups).agg(F.sum("session_count").alias("session_count"),
                                            F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select(*groups, "session_count", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def sliding_quantiles(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For each day with sessions, the quantiles over the ``days`` days that end with it."""
    ends = summaries.select(F.col("day").alias("end"))
    reached = F.explode(F.expr(f"transform(sequence(0, {int(days) - 1}), i -> date_add(day, i))"))
    covered = summaries.select("*", reached.alias("end")).join(ends, "end", "left_semi")
    return merged_quantiles(covered.drop("day").withColumnRenamed("end", "day"), "day")
