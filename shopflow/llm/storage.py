"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopflow.session import job_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Cuts the lineage: the rows are computed once, later steps see fixed rows, and a lost
    executor costs only its running tasks.
    """
    path = job_dir(df.sparkSession, f"llm-{job}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
