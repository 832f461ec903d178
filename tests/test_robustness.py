"""Values and files that once stopped a job or were dropped without notice."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shopflow.functions.columns import id_list, product_status
from shopflow.operators import sessions as ses
from shopflow.operators.actions import add_time_keys
from shopflow.plans import sessions
from shopflow.sources.tables import read_table


def one(spark, value, expression):
    return spark.createDataFrame([(value,)], "v string").select(expression).first()[0]


def test_ids_beyond_64_bits_are_dropped(spark):
    assert one(spark, "7,9999999999999999999,-3", id_list("v")) == [7, -3]


@pytest.mark.parametrize("text, status", [
    ('{"product_status":1} junk', None), ('{"a":1,"a":2,"product_status":0}', 0), ('{"product_status":"1"}', 1),
    ('{"product_status":1},{"b":2}', None), ("{'product_status':1}", None), ('{"product_status":[1]}', None),
    ('{"product_status":1', None), ("", None), (None, None), ("[1]", None)])
def test_product_status_needs_valid_json(spark, text, status):
    assert one(spark, text, product_status("v")) == status


def test_keyword_that_looks_like_a_field(spark):
    record = "sessionid=s|searchKeywords=x|visitLength=abc|clickCategoryIds=1,b|visitLength=5|stepLength=2|startTime=?"
    got = ses.unpack_records(spark.createDataFrame([(record,)], "record string")).first()
    assert (got.visit_length, got.click_category_ids, got.step_length, got.start_time) == (None, [1, None], 2, None)


def test_local_times_stay_in_any_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        frame = spark.sql("select timestamp_ntz'2026-03-29 02:30:05' as action_time")
        assert add_time_keys(frame).first()[1:] == ("2026-03-29", "20260329", "202603290230", "2026-03-29_02", 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_missing_column_is_an_error(spark, scratch):
    spark.range(1).write.parquet(os.path.join(scratch, "city_info.parquet"))
    with pytest.raises(ValueError, match="area"):
        read_table(spark, scratch, "city_info")


def test_date_filter_keeps_sessions_of_unknown_users(spark, sf001):
    def total(**filters):
        return sessions.session_date_hour_counts(spark, sf001, **filters).agg(F.sum("session_count")).first()[0]
    assert total(start_date="2000-01-01") == total()
