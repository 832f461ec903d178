"""Ordered operations inside groups that may be very large.

``with_previous`` attaches to every row the values of the row before it in its group
(for example the previous action of a session). A plain window over the group would
send a whole group to one task, and one crawler session can hold a large share of
all rows. Here the group is cut into chunks of time and the window runs per chunk. Only
the first and last row of each chunk are shuffled again, to a window over the group that
gives each first row the last row of the chunk before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def minute_chunk(ts: str, minutes: int = 1) -> Column:
    """Chunk id for a timestamp_ntz column: whole spans of ``minutes`` since the epoch."""
    return F.floor(F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
                                    F.col(ts)) / (60 * minutes)).cast("bigint")


def with_previous(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                  carry_cols: Sequence[str], chunk: Column, prefix: str = "prev_", distinct: bool = False) -> DataFrame:
    """Add ``prefix + c`` for each carried column: its value on the previous row.

    Rows are ordered by ``order_cols`` within ``group_cols``; ``chunk`` must be a
    non-decreasing function of that order (such as the minute of the order time). The
    first row of a group gets NULLs. With ``distinct``, copies of a row are dropped first,
    by the same sort.
    """
    carried = F.struct(*carry_cols)
    # Both parts below sort the chunk anew, so rows that tie are put in order by their other columns.
    order = list(dict.fromkeys([*order_cols, *[c for c in df.columns if c not in group_cols]]))
    in_chunk = Window.partitionBy(*group_cols, "_chunk").orderBy(*order)
    local = df.withColumn("_chunk", chunk)
    if distinct:
        # Sorted by all columns, copies follow each other: no table of all rows is needed to find them.
        row = F.struct(*order)
        local = local.withColumn("_is_copy", row.eqNullSafe(F.lag(row).over(in_chunk))).where(~F.col("_is_copy"))
    local = local.withColumn("_prev", F.lag(carried).over(in_chunk)) \
        .withColumn("_is_last", F.lead(F.lit(1)).over(in_chunk).isNull())
    is_first = F.col("_prev").isNull()

    across = Window.partitionBy(*group_cols).orderBy("_chunk", F.desc(is_first))
    firsts = local.where(is_first | F.col("_is_last")) \
        .withColumn("_before", F.lag(carried).over(across)).where(is_first)

    def linked(rows: DataFrame, prev: str) -> DataFrame:
        return rows.select(*df.columns, *[F.col(prev).getField(c).alias(prefix + c) for c in carry_cols])

    return linked(local.where(~is_first), "_prev").unionAll(linked(firsts, "_before"))


def steps_reached(actions: DataFrame, session: list[str], order: list[str], page: str, flow: list[int],
                  chunk: Column) -> DataFrame:
    """How many pages of ``flow`` each session visits in turn, with any others in between: ``reached``.

    A session's actions are cut into chunks of time. Each chunk becomes a small table that tells, for every
    number of pages reached before it, how many are reached after it. The tables of neighbouring chunks are
    applied one after the other, so a very long session is spread over tasks.
    """
    start = F.array(*[F.lit(i) for i in range(len(flow) + 1)])
    wanted = F.array(*[F.lit(p).cast("bigint") for p in flow])

    def visit(reached, at):
        return F.transform(reached, lambda k: F.when(F.get(wanted, k) == at, k + 1).otherwise(k))

    tables = actions.where(F.col(page).isin(flow)).groupBy(*session, chunk.alias("chunk")) \
        .agg(F.sort_array(F.collect_list(F.struct(*order, F.col(page).alias("page")))).alias("visits")) \
        .select(*session, "chunk", F.aggregate("visits.page", start, visit).alias("after"))
    return tables.groupBy(*session).agg(F.sort_array(F.collect_list(F.struct("chunk", "after"))).alias("chunks")) \
        .select(*session, F.aggregate("chunks.after", F.lit(0), lambda k, after: F.get(after, k)).alias("reached"))
