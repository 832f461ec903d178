"""Column expressions on small rows built here, including odd values."""

import datetime as dt

import pytest

from shopflow.functions import columns as C
from shopflow.functions import sql as sqlf


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_local_time_accepts_one_or_two_digit_hours(spark):
    values = ["2026-03-01 7:05:09", "2026-03-01 07:05:09", "N/A", None, "", "2026-02-30 1:00:00",
              " 2026-03-01 7:05:09", "2026-03-01 7:05:09.5", "2026-03-01 23:59:59"]
    got = [r[0] for r in one_col(spark, values).select(C.parse_local_time("v")).collect()]
    assert got == [dt.datetime(2026, 3, 1, 7, 5, 9), dt.datetime(2026, 3, 1, 7, 5, 9), None, None,
                   None, None, None, None, dt.datetime(2026, 3, 1, 23, 59, 59)]


def test_parse_local_time_keeps_wall_clock_in_daylight_saving_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one_col(spark, ["2026-03-08 2:30:00"]).select(C.parse_local_time("v")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2026, 3, 8, 2, 30)


def test_id_list_trims_drops_and_keeps_repeats(spark):
    values = ["1, 2,,x, 3 ,", "", None, "7,7", ", ", "12.5,4"]
    got = [r[0] for r in one_col(spark, values).select(C.id_list("v")).collect()]
    assert got == [[1, 2, 3], [], None, [7, 7], [], [4]]


@pytest.mark.parametrize("n,d,expected", [(29, 200, 0.15), (1, 8, 0.13), (0, 0, 0.0),
                                          (1, 3, 0.33), (2, 3, 0.67), (5, 5, 1.0)])
def test_share_rounds_half_up_exactly(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n bigint, d bigint")
    assert df.select(C.share("n", "d")).first()[0] == expected


VISIT_EDGES = [0, 1, 3, 4, 6, 7, 9, 10, 29, 30, 31, 59, 60, 61, 179, 180, 181, 599, 600, 601,
               1799, 1800, 1801]


def labels(spark, values, buckets, zero=None):
    df = one_col(spark, values, "bigint")
    return [r[0] for r in df.select(C.bucket_label("v", buckets, zero)).collect()]


def test_visit_buckets_upper_edges(spark):
    assert labels(spark, VISIT_EDGES, C.VISIT_BUCKETS["upper"], "0s") == [
        "0s", "1s_3s", "1s_3s", "4s_6s", "4s_6s", "7s_9s", "7s_9s", "10s_30s", "10s_30s",
        "10s_30s", "30s_60s", "30s_60s", "30s_60s", "1m_3m", "1m_3m", "1m_3m", "3m_10m",
        "3m_10m", "3m_10m", "10m_30m", "10m_30m", "10m_30m", "30m"]


def test_visit_buckets_lower_edges(spark):
    assert labels(spark, VISIT_EDGES, C.VISIT_BUCKETS["lower"], "0s") == [
        "0s", "1s_3s", "1s_3s", "4s_6s", "4s_6s", "7s_9s", "7s_9s", "10s_30s", "10s_30s",
        "30s_60s", "30s_60s", "30s_60s", "1m_3m", "1m_3m", "1m_3m", "3m_10m", "3m_10m",
        "3m_10m", "10m_30m", "10m_30m", "10m_30m", "30m", "30m"]


def test_step_buckets_both_edges(spark):
    steps = [1, 3, 4, 6, 7, 9, 10, 29, 30, 31, 59, 60, 61]
    assert labels(spark, steps, C.STEP_BUCKETS["upper"]) == [
        "1_3", "1_3", "4_6", "4_6", "7_9", "7_9", "10_30", "10_30", "10_30", "30_60", "30_60",
        "30_60", "60"]
    assert labels(spark, steps, C.STEP_BUCKETS["lower"]) == [
        "1_3", "1_3", "4_6", "4_6", "7_9", "7_9", "10_30", "10_30", "30_60", "30_60", "30_60",
        "60", "60"]


def test_product_status_decoding(spark):
    values = ['{"product_status": 1}', '{"product_status": "0"}', '{"product_status": 2}',
              '{"product_status": 1, "x": ', '{}', None, '', '[1]', '{"product_status": true}',
              '{"product_status": 0, "warehouse": 3}']
    got = [r[0] for r in one_col(spark, values).select(C.product_status("v")).collect()]
    assert got == [1, 0, None, None, None, None, None, None, None, 0]


def test_epoch_millis_helpers(spark):
    df = spark.createDataFrame([(1772323296034,)], "t bigint")
    row = df.select(C.epoch_millis_to_utc_ntz("t"), C.utc_date_of_millis("t")).first()
    assert row[0] == dt.datetime(2026, 3, 1, 0, 1, 36, 34000)
    assert row[1] == dt.date(2026, 3, 1)


def test_sql_functions(spark):
    sqlf.register(spark)
    row = spark.sql("SELECT visit_seconds('2026-03-01 9:59:59', '2026-03-01 10:00:01') AS s").first()
    assert row.s == 2
    df = spark.createDataFrame([("a", 12), ("a", 13), ("b", None), ("a", None)], "k string, age int")
    df.createOrReplaceTempView("people")
    got = dict(spark.sql("SELECT k, mean_skip_nulls(age) FROM people GROUP BY k").collect())
    assert got == {"a": 12.5, "b": None}
    parts = df.groupBy("k").agg(*sqlf.mean_parts("age")).select("k", sqlf.finish_mean("age"))
    assert dict(parts.collect()) == {"a": 12.5, "b": None}


def test_add_time_keys(spark):
    from shopflow.operators.actions import add_time_keys
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 7, 5, 9),)], "action_time timestamp_ntz")
    row = add_time_keys(df).first()
    assert (row.day_text, row.day_key, row.minute_key, row.date_hour, row.hour_of_day) == \
        ("2026-03-01", "20260301", "202603010705", "2026-03-01_07", 7)


def test_parse_local_time_with_default_session_zone(spark):
    spark.conf.unset("spark.sql.session.timeZone")
    try:
        got = one_col(spark, ["2026-03-01 7:05:09"]).select(C.parse_local_time("v")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2026, 3, 1, 7, 5, 9)
