"""Live sessions and heavy clickers, over feeds that come in several files, out of order and with repeats.
All rows are made up for the tests."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from shopflow.plans.sessions import session_rollup
from shopflow.plans.streams import ad_heavy_clickers, live_sessions
from shopflow.sources.tables import AD_CLICK_LOG, USER_VISIT_ACTION, read_table
from shopflow.streaming import sessions
from shopflow.streaming.feeds import append_slice


def add_actions(spark, folder, rows):
    """Append a file of (action_id, session_id, minute) actions."""
    full = [{"action_id": a, "session_id": s, "user_id": 1, "date": "2026-03-01",
             "action_time": None if m is None else str(dt.datetime(2026, 3, 1) + dt.timedelta(minutes=m))}
            for a, s, m in rows]
    names = USER_VISIT_ACTION.names
    append_slice(spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], USER_VISIT_ACTION),
                 os.path.join(folder, "user_visit_action.parquet"))


def state(df):
    return {r.session_id: (r.visit_length // 60, r.step_length, r.closed) for r in df.collect()}


def test_sessions_close_and_are_corrected(spark, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    closed = os.path.join(work, "closed")
    add_actions(spark, src, [(1, "a", 0), (2, "a", 10), (2, "a", 10), (3, "b", 30), (4, "a", None)])
    assert state(live_sessions(spark, src, work=work)) == {"a": (10, 2, False), "b": (0, 1, False)}
    add_actions(spark, src, [(5, "c", 45), (1, "a", 0)])
    assert state(live_sessions(spark, src, work=work)) == {
        "a": (10, 2, True), "b": (0, 1, False), "c": (0, 1, False)}
    assert [r.session_id for r in spark.read.parquet(closed).collect()] == ["a"]
    # A late action corrects a closed session, and a later one opens it again.
    add_actions(spark, src, [(6, "a", 5)])
    assert state(live_sessions(spark, src, work=work))["a"] == (10, 3, True)
    add_actions(spark, src, [(7, "a", 40)])
    assert state(live_sessions(spark, src, work=work))["a"] == (40, 4, False)
    add_actions(spark, src, [(8, "d", 500)])
    assert state(live_sessions(spark, src, work=work)) == {
        "a": (40, 4, True), "b": (0, 1, True), "c": (0, 1, True), "d": (0, 1, False)}


def test_live_sessions_equal_the_roll_up_in_any_order(spark, sf001, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    log = read_table(spark, sf001, "user_visit_action")
    for part in range(4):
        append_slice(log.where(F.pmod(F.xxhash64("action_id", "session_id"), F.lit(4)) == part),
                     os.path.join(src, "user_visit_action.parquet"))
    sessions.follow_sessions(spark, src, work, max_files_per_trigger=1)
    got = sessions.followed_sessions(spark, work)
    columns = got.columns[:-1]
    assert Counter(got.select(columns).collect()) == Counter(session_rollup(spark, sf001).select(columns).collect())
    latest = got.agg(F.max("end_time")).first()[0]
    assert all(r.closed == (latest - r.end_time > dt.timedelta(minutes=30)) for r in got.collect())


def test_no_actions_no_sessions(spark, scratch):
    add_actions(spark, scratch, [])
    assert live_sessions(spark, scratch).count() == 0


def check_bounds(found, exact, share):
    total = Counter()
    for (ad, _), n in exact.items():
        total[ad] += n
    listed = {(r.adid, r.user_id): r for r in found}
    assert len(listed) == len(found)
    for key, n in exact.items():
        assert key in listed or n < share * total[key[0]]
    for key, r in listed.items():
        allowed = share * total[key[0]] / 10
        assert r.ad_click_count == total[key[0]]
        assert abs(r.click_count - exact[key]) <= allowed and exact[key] >= share * total[key[0]] - allowed


def test_heavy_clickers_of_a_growing_feed(spark, sf001, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    log = read_table(spark, sf001, "ad_click_log")
    for part in range(3):  # the second and third file repeat some clicks of the one before
        append_slice(log.where(F.pmod(F.xxhash64("timestamp", "user_id"), F.lit(6)).between(2 * part - 1, 2 * part + 1)),
                     os.path.join(src, "ad_click_log.parquet"))
        found = ad_heavy_clickers(spark, src, work=work)
    exact = Counter((r.adid, r.user_id) for r in log.distinct().select("adid", "user_id").collect())
    check_bounds(found.collect(), exact, 0.01)


def test_no_clicks_no_heavy_clickers(spark, scratch):
    append_slice(spark.createDataFrame([], AD_CLICK_LOG), os.path.join(scratch, "ad_click_log.parquet"))
    assert ad_heavy_clickers(spark, scratch).count() == 0
