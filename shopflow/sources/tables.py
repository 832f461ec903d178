"""Declared schemas of the raw input tables and a reader for a folder of them.

Every table is read with its declared schema, so a file whose columns do not fit
fails at read time instead of producing silently retyped columns. Tables are kept
in one folder as ``<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B, TNTZ = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType(), TimestampNTZType()

USER_VISIT_ACTION = _schema(
    ("date", S), ("user_id", L), ("session_id", S), ("page_id", L), ("action_time", S),
    ("search_keyword", S), ("click_category_id", L), ("click_product_id", L),
    ("order_category_ids", S), ("order_product_ids", S), ("pay_category_ids", S),
    ("pay_product_ids", S), ("city_id", L), ("action_id", L))
USER_INFO = _schema(("user_id", L), ("username", S), ("name", S), ("age", I),
                    ("professional", S), ("city", S), ("sex", S))
PRODUCT_INFO = _schema(("product_id", L), ("product_name", S), ("extend_info", S))
CITY_INFO = _schema(("city_id", L), ("city_name", S), ("province", S), ("area", S))
AD_CLICK_LOG = _schema(("timestamp", L), ("province", S), ("city", S), ("user_id", L),
                       ("adid", L), ("arrival_time", TNTZ))
TBSTOCK = _schema(("ordernumber", S), ("locationid", S), ("dateid", S))
TBSTOCKDETAIL = _schema(("ordernumber", S), ("rownum", I), ("itemid", S), ("number", I),
                        ("price", D), ("amount", D))
TBDATE = _schema(("dateid", S), ("years", I), ("theyear", I), ("month", I), ("day", I),
                 ("weekday", I), ("week", I), ("quarter", I), ("period", I), ("halfmonth", I))
SOCKET_LINES = _schema(("line_id", L), ("arrival_time", TNTZ), ("value", S))
ACCESS_LOG = _schema(("log_id", L), ("arrival_time", TNTZ), ("value", S))
NAME_BLACKLIST = _schema(("name", S), ("blocked", B))
LANDING_LOG = _schema(("landing_id", L), ("session_id", S), ("landing_time", TNTZ), ("referrer", S))
REFERRER_CHANNEL = _schema(("host", S), ("channel", S))

SCHEMAS: dict[str, StructType] = {
    "user_visit_action": USER_VISIT_ACTION,
    "user_info": USER_INFO,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "ad_click_log": AD_CLICK_LOG,
    "tbstock": TBSTOCK,
    "tbstockdetail": TBSTOCKDETAIL,
    "tbdate": TBDATE,
    "socket_lines": SOCKET_LINES,
    "access_log": ACCESS_LOG,
    "name_blacklist": NAME_BLACKLIST,
    "landing_log": LANDING_LOG,
    "referrer_channel": REFERRER_CHANNEL,
}


# A ``tables_dir`` of the form ``catalog:<database>`` reads catalog tables instead of files.
CATALOG_PREFIX = "catalog:"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    ``tables_dir`` is a folder of ``<name>.parquet`` files or folders, or
    ``catalog:<database>`` for catalog tables of those names (for example the action log
    saved partitioned by ``date``, whose date filters then prune partitions).
    """
    if tables_dir.startswith(CATALOG_PREFIX):
        database = tables_dir[len(CATALOG_PREFIX):]
        table = spark.table(f"{database}.{name}" if database else name)
        if name in SCHEMAS:
            table = table.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
        return table
    path = table_path(tables_dir, name)
    if name not in SCHEMAS:
        return spark.read.parquet(path)
    missing = set(SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
    if missing:  # Spark would read a declared column that the files lack as NULL
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def register_views(spark: SparkSession, tables_dir: str, names=None, global_views: bool = False):
    """Register the folder's tables as temporary views, for queries in Spark SQL.

    ``spark.sql("SELECT ... WHERE age > :min_age", args={"min_age": 19})`` then runs on
    them with named parameters. ``global_views`` registers them in ``global_temp``,
    visible to every session of the application.
    """
    registered = []
    for name in names or SCHEMAS:
        local = "://" not in tables_dir and not tables_dir.startswith(CATALOG_PREFIX)
        if local and not os.path.exists(table_path(tables_dir, name)):
            continue
        df = read_table(spark, tables_dir, name)
        if global_views:
            df.createOrReplaceGlobalTempView(name)
        else:
            df.createOrReplaceTempView(name)
        registered.append(name)
    return registered
