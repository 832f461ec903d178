"""Run a job and write its result where its consumers read it.

Every writer here can be re-run: partitioned tables replace only the partitions they
write, whole tables are replaced, and database rows are merged on their key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.columns import parse_local_time
from shopflow.operators.actions import counted_actions
from shopflow.plans import actions, behaviour, sales, sessions
from shopflow.session import job_dir
from shopflow.sources import files, jdbc
from shopflow.sources.tables import read_table


def publish_action_log(spark: SparkSession, tables_dir: str, table_path: str,
                       quarantine_path: str) -> None:
    """Write the typed action table partitioned by filed date (a rerun replaces the dates
    it writes) and the rejected rows to a quarantine table."""
    files.write_partitioned(actions.action_log_conform(spark, tables_dir), table_path, ["date"])
    files.write_table(actions.action_quarantine(spark, tables_dir), quarantine_path)


def read_action_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The written action table in its column order (``date`` is a partition column)."""
    cols = ["action_id", "date", "user_id", "session_id", "page_id", "action_time", "day", "hour",
            "search_keyword", "click_category_id", "click_product_id", "order_category_ids",
            "order_product_ids", "pay_category_ids", "pay_product_ids", "city_id"]
    return spark.read.parquet(table_path).select(*cols)


def publish_daily_session_ratio(spark: SparkSession, tables_dir: str, table_path: str) -> None:
    """One partition per date; a rerun replaces the dates it covers."""
    files.write_partitioned(sessions.daily_session_ratio(spark, tables_dir), table_path, ["date"])


def publish_session_report(spark: SparkSession, tables_dir: str, url: str,
                           table: str = "session_aggr_stat", properties: dict | None = None,
                           **params) -> DataFrame:
    """Add the task report row to a database table keyed by task id.

    The row is merged on ``taskid``, so re-running a task replaces its row.
    """
    report = sessions.session_ratio_report(spark, tables_dir, **params)
    jdbc.upsert(report, url, table, ["taskid"], properties)
    return report


def publish_bucket_ratios(spark: SparkSession, tables_dir: str, url: str, task_id: str,
                          properties: dict | None = None, start_date=None,
                          end_date=None) -> None:
    """Add the long-form duration and depth reports to two database tables, keyed by
    (taskid, tag)."""
    for job, table in [(sessions.visit_length_ratio, "session_visit_length_ratio"),
                       (sessions.step_length_ratio, "session_step_length_ratio")]:
        rows = job(spark, tables_dir, start_date, end_date) \
            .select(F.lit(task_id).alias("taskid"), "*")
        jdbc.upsert(rows, url, table, ["taskid", "tag"], properties)


def publish_stratified_sample(spark: SparkSession, tables_dir: str, table_path: str,
                              **params) -> None:
    files.write_table(sessions.session_stratified_sample(spark, tables_dir, **params), table_path)


def publish_area_top_products(spark: SparkSession, tables_dir: str, table_path: str,
                              **params) -> None:
    files.write_table(behaviour.area_top_products(spark, tables_dir, **params), table_path)


def publish_sales_lines(spark: SparkSession, tables_dir: str, lines_path: str,
                        orphans_path: str) -> None:
    """Write the typed order lines, and set lines without an order header aside."""
    lines = sales.sales_lines_conform(spark, tables_dir)
    files.write_table(lines, lines_path)
    files.write_table(spark.read.parquet(lines_path).where(~F.col("has_header")), orphans_path)


def publish_bucketed_actions(spark: SparkSession, tables_dir: str, table: str,
                             buckets: int = 64) -> None:
    """Save the conformed action table as a catalog table partitioned by filed date and
    bucketed by session_id (sorted by session, user and time within buckets).

    Session jobs that read it (``sessions_from_table``) skip the de-duplication, and
    their per-session aggregates need no shuffle: the bucketing already clusters each
    session's rows. Rerunning replaces the table.
    """
    actions.action_log_conform(spark, tables_dir).write.mode("overwrite").format("parquet") \
        .partitionBy("date").bucketBy(int(buckets), "session_id") \
        .sortBy("session_id", "user_id", "action_time").saveAsTable(table)


def sessions_from_table(spark: SparkSession, table: str, start_date=None,
                        end_date=None) -> DataFrame:
    """Session roll-up over a table saved by :func:`publish_bucketed_actions`.

    The conformed table already holds NULL for empty keywords and for the -1 click
    sentinel, which the roll-up ignores like the raw values.
    """
    from shopflow.operators import sessions as ses
    rows = spark.table(table)
    if start_date:
        rows = rows.where(F.col("date") >= F.lit(start_date).cast("date"))
    if end_date:
        rows = rows.where(F.col("date") <= F.lit(end_date).cast("date"))
    return ses.rollup_sessions(rows.select("session_id", "user_id", "action_time",
                                           "search_keyword", "click_category_id"))


def action_load_audit(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Load the raw action log and report, per filed date, what became of its rows.

    Writes the typed actions, the rejected rows and the report under ``folder``, as ``actions``,
    ``quarantine`` and ``report``. Loading the same log again replaces all three by the same content.
    The report takes one pass: copies of an action become one row with their number first.
    """
    folder = folder or job_dir(spark, "action_load")
    raw = read_table(spark, tables_dir, "user_visit_action")
    files.write_partitioned(actions.action_log_conform(spark, tables_dir), os.path.join(folder, "actions"), ["date"])
    files.write_table(actions.action_quarantine(spark, tables_dir), os.path.join(folder, "quarantine"))

    loaded = counted_actions(raw.select("date", "action_id", "user_id", "city_id", "click_product_id",
                                        parse_local_time("action_time").isNotNull().alias("written")))
    for name, key, column in [("user", "user_id", "user_id"), ("city", "city_id", "city_id"),
                              ("product", "product_id", "click_product_id")]:
        known = read_table(spark, tables_dir, f"{name}_info").select(F.col(key).alias(f"known_{name}")).distinct()
        loaded = loaded.join(known, F.col(column) == F.col(f"known_{name}"), "left")

    def unknown(name: str):
        return F.count_if(F.col("written") & F.col(f"known_{name}").isNull())

    report = loaded.groupBy("date").agg(
        F.sum("copies").alias("read_count"), F.sum(F.col("copies") - 1).alias("repeat_count"),
        F.count_if(~F.col("written")).alias("rejected_count"), F.count_if("written").alias("written_count"),
        unknown("user").alias("unknown_user_count"), unknown("city").alias("unknown_city_count"),
        F.count_if(F.col("written") & F.col("known_product").isNull() & (F.col("click_product_id") != -1))
        .alias("unknown_product_count"))
    files.write_table(report, os.path.join(folder, "report"))
    return spark.read.parquet(os.path.join(folder, "report"))


ACTION_LOAD_AUDIT_SQL = f"""
WITH rows AS (
  SELECT date, action_id, count(*) AS copies, any_value(user_id) AS user_id, any_value(city_id) AS city_id,
         any_value(click_product_id) AS product_id
  FROM user_visit_action GROUP BY date, action_id),
readable AS (SELECT DISTINCT action_id FROM ({actions.READABLE_ACTIONS_SQL})),
marked AS (
  SELECT r.*, w.action_id IS NOT NULL AS written FROM rows r LEFT JOIN readable w USING (action_id))
SELECT date, CAST(sum(copies) AS BIGINT) AS read_count, CAST(sum(copies - 1) AS BIGINT) AS repeat_count,
       count(*) FILTER (NOT written) AS rejected_count, count(*) FILTER (written) AS written_count,
       count(*) FILTER (written AND user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user_count,
       count(*) FILTER (written AND city_id NOT IN (SELECT city_id FROM city_info)) AS unknown_city_count,
       count(*) FILTER (written AND product_id <> -1 AND product_id NOT IN (SELECT product_id FROM product_info))
         AS unknown_product_count
FROM marked GROUP BY date
"""
