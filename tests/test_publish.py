"""Writers: round trips, reruns that replace instead of adding, and file formats."""

import os
import uuid

from pyspark.sql import functions as F

from shopflow.plans import publish, sessions
from shopflow.sources import files
from shopflow.sources.tables import read_table


def test_daily_ratio_partitions(spark, sf001, scratch):
    path = os.path.join(scratch, "daily")
    publish.publish_daily_session_ratio(spark, sf001, path)
    publish.publish_daily_session_ratio(spark, sf001, path)
    back = spark.read.parquet(path)
    assert back.count() == sessions.daily_session_ratio(spark, sf001).count()
    assert len([p for p in os.listdir(path) if p.startswith("date=")]) == back.count()


def test_sales_lines_set_aside(spark, sf001, scratch):
    lines, orphans = os.path.join(scratch, "lines"), os.path.join(scratch, "orphans")
    publish.publish_sales_lines(spark, sf001, lines, orphans)
    back = spark.read.parquet(lines)
    assert spark.read.parquet(orphans).count() == back.where(~F.col("has_header")).count() > 0


def test_text_json_and_csv_sources(spark, scratch):
    # small files written by the test
    text = os.path.join(scratch, "lines.txt")
    with open(text, "w") as fh:
        fh.write("hello spark\nhello scala\nhello hadoop\n")
    assert files.read_text_lines(spark, text).count() == 3
    js = os.path.join(scratch, "people.json")
    with open(js, "w") as fh:
        fh.write('{"name": "a", "age": 12}\n{"name": "b", "age": 20}\nnot json\n')
    lenient = files.read_json_lenient(spark, js).collect()
    assert [r.json is None for r in lenient] == [False, False, True]
    typed = files.read_json_lines(spark, js, "name string, age long").where("age > 19").collect()
    assert [r.name for r in typed] == ["b"]
    csv = os.path.join(scratch, "orders.txt")
    with open(csv, "w") as fh:
        fh.write("o1, 2, 3.5\no2,4 ,1.25\n")
    rows = files.read_csv_typed(spark, csv, "ordernumber string, number int, price double").collect()
    assert [tuple(r) for r in rows] == [("o1", 2, 3.5), ("o2", 4, 1.25)]


def test_catalog_table_round_trip(spark, sf001):
    name = f"cities_{uuid.uuid4().hex[:6]}"
    files.save_catalog_table(read_table(spark, sf001, "city_info"), name, ["area"])
    files.save_catalog_table(read_table(spark, sf001, "city_info"), name, ["area"])
    assert spark.table(name).count() == read_table(spark, sf001, "city_info").count()


def test_views_and_parameterised_sql(spark, sf001):
    from shopflow.sources.tables import register_views
    assert "user_info" in register_views(spark, sf001)
    n = spark.sql("SELECT count(*) AS n FROM user_info WHERE age > :min_age",
                  args={"min_age": 19}).first().n
    assert n == spark.read.parquet(os.path.join(sf001, "user_info.parquet")).where("age > 19").count()


def test_jobs_read_catalog_tables_with_partition_pruning(spark, sf001):
    db = f"shop_{uuid.uuid4().hex[:6]}"
    spark.sql(f"CREATE DATABASE {db}")
    files.save_catalog_table(read_table(spark, sf001, "user_visit_action"),
                             f"{db}.user_visit_action", ["date"])
    files.save_catalog_table(read_table(spark, sf001, "user_info"), f"{db}.user_info")
    params = dict(task_id="t", start_date="2026-03-02", end_date="2026-03-04")
    from_catalog = sessions.session_ratio_report(spark, f"catalog:{db}", **params)
    from_files = sessions.session_ratio_report(spark, sf001, **params)
    assert from_catalog.collect() == from_files.collect()
    plan = from_catalog._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_bucketed_action_table_needs_no_shuffle_for_sessions(spark, sf001):
    table = f"actions_{uuid.uuid4().hex[:6]}"
    publish.publish_bucketed_actions(spark, sf001, table, buckets=8)
    from_table = publish.sessions_from_table(spark, table)
    from_raw = sessions.session_rollup(spark, sf001)
    cols = from_raw.columns
    assert sorted(map(tuple, from_table.select(*cols).collect())) == \
        sorted(map(tuple, from_raw.collect()))
    plan = from_table._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("Initial Plan")[0]


def test_report_from_bucketed_table_equals_report_from_files(spark, sf001):
    table = f"actions_{uuid.uuid4().hex[:6]}"
    publish.publish_bucketed_actions(spark, sf001, table, buckets=8)
    params = dict(task_id="t", start_date="2026-03-03", end_date="2026-03-20", start_age=25,
                  end_age=45)
    a = sessions.session_ratio_report(spark, sf001, actions_table=table, **params).collect()
    b = sessions.session_ratio_report(spark, sf001, **params).collect()
    assert a == b
