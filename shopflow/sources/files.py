"""File sources and sinks on any Hadoop-supported file system (local, HDFS, S3, ...)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.functions.columns import whole_json


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the path's own Hadoop file system."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``)."""
    return spark.read.text(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None):
    """JSON Lines; with no schema Spark infers one (avoid inference on large inputs)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_lenient(spark: SparkSession, path: str) -> DataFrame:
    """Each line parsed without a schema: a variant, NULL where the line is not JSON."""
    return spark.read.text(path).select("value", F.try_parse_json(whole_json("value")).alias("json"))


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str,
                   sep: str = ",") -> DataFrame:
    """Headerless delimited text with a declared schema; a row that does not fit fails."""
    return spark.read.schema(schema).option("mode", "FAILFAST").option("sep", sep) \
        .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True) \
        .csv(path)


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      fmt: str = "parquet") -> None:
    """Write a table partitioned by ``partition_cols``; a rerun replaces only the
    partitions it writes (dynamic partition overwrite), never the others. Rows are brought
    together by partition first, in files of about the advised size: a large partition
    is split over tasks, and a small one is one file."""
    df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_cols).format(fmt).save(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write (replace) a whole table folder."""
    df.write.mode("overwrite").format(fmt).save(path)


def write_text_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Plain text files, one line per row of a string column; replaces the folder."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def save_catalog_table(df: DataFrame, name: str, partition_cols: Sequence[str] = ()) -> None:
    """Replace a catalog table (Parquet), partitioned when columns are given."""
    writer = (df.hint("rebalance", *partition_cols) if partition_cols else df).write.mode("overwrite").format("parquet")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.saveAsTable(name)
