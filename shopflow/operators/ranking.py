"""Top-k and arg-max operators that stay safe when groups are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank (a global top-k).

    ``orderBy().limit()`` plans as a take-ordered: each task keeps its own k best and
    only those reach the final sort. ``order`` must break every tie.
    """
    top = df.orderBy(*order).limit(int(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], k: int,
                    order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group with a 1-based rank.

    The literal bound on ``row_number`` lets Spark insert a group limit before the
    shuffle, so each task sends at most k rows per group however large the group is.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= int(k))


def rows_at_group_max(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Rows whose ``value_col`` equals the maximum of their group (ties all kept).

    The maxima come from a partially aggregated group-by and are joined back on the
    group key, so a group with many rows (a year of sales) is never sorted in one task.
    """
    best = df.groupBy(*group_cols).agg(F.max(value_col).alias("_best"))
    return df.join(best, list(group_cols)).where(F.col(value_col) == F.col("_best")) \
        .drop("_best")
