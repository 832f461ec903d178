"""Functions callable from Spark SQL.

``register(spark)`` adds:

* ``visit_seconds(start, end)`` - whole seconds from one ``yyyy-MM-dd H:mm:ss`` time to
  another, a SQL function (no Python), usable in ``GROUP BY`` and ``WHERE``;
* ``mean_skip_nulls(x)`` - the mean of the non-null values, NULL for none, as a
  grouped-aggregate pandas UDF for SQL callers. Built-in ``avg`` is the same mean with
  map-side partial aggregation and should be preferred in jobs; a pandas aggregate
  has no partial step, so each group is sent whole to one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

VISIT_SECONDS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION visit_seconds(start_text STRING, end_text STRING)
RETURNS BIGINT
RETURN timestampdiff(SECOND,
                     try_to_timestamp(start_text, 'yyyy-MM-dd H:mm:ss'),
                     try_to_timestamp(end_text, 'yyyy-MM-dd H:mm:ss'))
"""


def mean_skip_nulls():
    """The grouped-aggregate pandas UDF (built on call: a UDF needs a running session;
    defined inside so it travels to the Python workers by value)."""
    def mean(values: pd.Series) -> float:
        kept = values.dropna()
        return float(kept.mean()) if len(kept) else None

    return F.pandas_udf(mean, "double")


def register(spark: SparkSession) -> None:
    spark.sql(VISIT_SECONDS_SQL)
    spark.udf.register("mean_skip_nulls", mean_skip_nulls())


def mean_parts(c: str) -> list[Column]:
    """The mergeable buffer of a mean: (sum, count) of the non-null values."""
    return [F.sum(c).alias(f"{c}_sum"), F.count(c).alias(f"{c}_count")]


def finish_mean(c: str) -> Column:
    """Mean from its buffer columns; NULL when no value was counted."""
    return F.try_divide(F.col(f"{c}_sum").cast("double"), F.nullif(F.col(f"{c}_count"), F.lit(0)))
