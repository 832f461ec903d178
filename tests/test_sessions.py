"""Session operators on small action logs built here (made up for the tests)."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopflow.operators import actions as act
from shopflow.operators import sequence as seq
from shopflow.operators import sessions as ses
from shopflow.plans import sessions as session_jobs
from shopflow.sources.tables import USER_INFO, USER_VISIT_ACTION

BASE = dict(date="2026-03-01", page_id=1, search_keyword=None, click_category_id=-1,
            click_product_id=-1, order_category_ids=None, order_product_ids=None,
            pay_category_ids=None, pay_product_ids=None, city_id=1)


def actions_df(spark, rows):
    full = [{**BASE, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in USER_VISIT_ACTION.fields) for r in full],
                                 USER_VISIT_ACTION)


def log(spark):
    rows = [
        # session a: keyword inside another, repeated category, a duplicate delivery
        dict(user_id=1, session_id="a", action_time="2026-03-01 9:59:59", action_id=1,
             search_keyword="phone"),
        dict(user_id=1, session_id="a", action_time="2026-03-01 10:00:01", action_id=2,
             search_keyword="phone case"),
        dict(user_id=1, session_id="a", action_time="2026-03-01 10:00:01", action_id=2,
             search_keyword="phone case"),
        dict(user_id=1, session_id="a", action_time="2026-03-01 10:00:05", action_id=3,
             click_category_id=48, click_product_id=7),
        dict(user_id=1, session_id="a", action_time="2026-03-01 10:00:07", action_id=4,
             click_category_id=48, click_product_id=8, search_keyword=""),
        # session b: crosses midnight, only -1 clicks, unknown user
        dict(user_id=9, session_id="b", action_time="2026-03-01 23:59:50", action_id=5),
        dict(user_id=9, session_id="b", date="2026-03-02", action_time="2026-03-02 0:00:20",
             action_id=6),
        # session c: unreadable time is ignored
        dict(user_id=2, session_id="c", action_time="N/A", action_id=7),
        dict(user_id=2, session_id="c", action_time="2026-03-01 8:00:00", action_id=8),
    ]
    return actions_df(spark, rows)


def users_df(spark):
    rows = [(1, "u1", "One", 30, "engineer", "Ardel", "male"),
            (2, "u2", "Two", None, "doctor", "Brisk", "female")]
    return spark.createDataFrame(rows, USER_INFO)


def rollup(spark):
    return ses.rollup_sessions(act.readable_actions(log(spark)))


def test_rollup_values(spark):
    got = {r.session_id: r for r in rollup(spark).collect()}
    a = got["a"]
    assert (a.visit_length, a.step_length) == (8, 4)
    assert a.search_keywords == ["phone", "phone case"]
    assert a.click_category_ids == [48]
    b = got["b"]
    assert (b.visit_length, b.step_length, b.click_category_ids) == (30, 2, [])
    assert got["c"].step_length == 1


def test_enrich_inner_and_left(spark):
    inner = ses.enrich_sessions(rollup(spark), users_df(spark), "inner")
    left = ses.enrich_sessions(rollup(spark), users_df(spark), "left")
    assert sorted(r.session_id for r in inner.collect()) == ["a", "c"]
    assert sorted(r.session_id for r in left.collect()) == ["a", "b", "c"]
    assert [r.age for r in left.collect() if r.session_id == "b"] == [None]


def test_filter_rules(spark):
    enriched = ses.enrich_sessions(rollup(spark), users_df(spark), "left")

    def ids(**p):
        return sorted(r.session_id for r in ses.filter_sessions(enriched, **p).collect())

    assert ids(start_age=20, end_age=50) == ["a"]           # NULL age fails
    assert ids(start_age=20, end_age=None) == ["a", "b", "c"]  # one bound alone: no test
    assert ids(start_age=None, end_age=None, professionals=[]) == ["a", "b", "c"]
    assert ids(start_age=None, end_age=None, keywords=["phone case"]) == ["a"]
    assert ids(start_age=None, end_age=None, keywords="phone") == ["a"]
    assert ids(start_age=None, end_age=None, keywords=["Phone"]) == []
    assert ids(start_age=None, end_age=None, category_ids=[48, 3]) == ["a"]
    assert ids(start_age=None, end_age=None, sex="female") == ["c"]


def test_report_with_no_sessions(spark):
    empty = rollup(spark).where(F.lit(False))
    row = ses.ratio_report(empty, "t1").first()
    assert row.taskid == "t1" and row.session_count == 0
    assert all(v == 0.0 for k, v in row.asDict().items() if k.endswith("_ratio"))


def test_report_counts_zero_second_sessions_in_no_bucket(spark):
    row = ses.ratio_report(rollup(spark), "t").first()
    assert row.session_count == 3
    visit = sum(v for k, v in row.asDict().items() if k.startswith("visit_length_"))
    # sessions a (8 s, 7s_9s) and b (30 s, 10s_30s) have a bucket; c (0 s) has none
    assert visit == pytest.approx(0.66)
    assert row.visit_length_7s_9s_ratio == 0.33 and row.visit_length_10s_30s_ratio == 0.33
    assert sum(v for k, v in row.asDict().items() if k.startswith("step_length_")) == 1.0


def test_sample_quota_laws(spark):
    strata = spark.createDataFrame(
        [(dt.date(2026, 3, 1), h, n) for h, n in [(0, 5), (1, 3), (2, 1), (3, 1)]] +
        [(dt.date(2026, 3, 2), h, n) for h, n in [(5, 2), (6, 2)]] +
        [(dt.date(2026, 3, 3), 7, 1)],
        "day date, hour int, session_count bigint")
    q = ses.sample_quota(strata, total=10).toPandas()
    per_day = 10 // 3
    for day, g in q.groupby("day"):
        t = min(per_day, int(g.session_count.sum()))
        assert g.quota.sum() == t
        assert (g.quota <= g.session_count).all()
    # ties in remainders go to the earlier hour
    day2 = q[q.day == dt.date(2026, 3, 2)].sort_values("hour")
    assert list(day2.quota) == [2, 1]
    # more days than samples: nothing to draw
    none = ses.sample_quota(strata, total=2).toPandas()
    assert none.quota.sum() == 0


def test_stratified_sample_laws(spark, sf001):
    kwargs = dict(total=100, seed=11)
    sample = session_jobs.session_stratified_sample(spark, sf001, **kwargs).toPandas()
    quotas = session_jobs.session_sample_quota(spark, sf001, total=100).toPandas()
    counts = sample.groupby(["day", "hour"]).size()
    for r in quotas.itertuples():
        assert counts.get((r.day, r.hour), 0) == r.quota
    assert not sample.duplicated(["session_id", "user_id"]).any()
    again = session_jobs.session_stratified_sample(spark, sf001, **kwargs).toPandas()
    assert set(map(tuple, again[["session_id", "user_id"]].values)) == \
        set(map(tuple, sample[["session_id", "user_id"]].values))
    kept = session_jobs.session_filter(spark, sf001).select("session_id", "user_id").toPandas()
    assert set(map(tuple, sample[["session_id", "user_id"]].values)) <= \
        set(map(tuple, kept.values))


def test_pack_unpack_round_trip(spark):
    sessions = rollup(spark)
    back = ses.unpack_records(ses.pack_records(sessions))
    got = {r.session_id: r for r in back.collect()}
    for s in sessions.collect():
        r = got[s.session_id]
        assert (r.visit_length, r.step_length, r.start_time) == \
            (s.visit_length, s.step_length, s.start_time)
        assert r.search_keywords == (s.search_keywords or None)
        assert r.click_category_ids == (s.click_category_ids or None)


def test_with_previous_matches_a_plain_window(spark):
    # one long session over many minutes plus short ones: chunk boundaries everywhere
    rows = [dict(user_id=1, session_id="long", action_id=i, page_id=i % 5,
                 action_time=f"2026-03-01 10:{(i * 7) // 60 % 60:02d}:{(i * 7) % 60:02d}")
            for i in range(400)]
    rows += [dict(user_id=2, session_id="s", action_id=1000 + i, page_id=i,
                  action_time="2026-03-01 11:00:00") for i in range(3)]
    actions = act.readable_actions(actions_df(spark, rows))
    linked = seq.with_previous(actions, ["session_id", "user_id"], ["action_time", "action_id"],
                               ["page_id", "action_id"], seq.minute_chunk("action_time"))
    got = {r.action_id: (r.prev_page_id, r.prev_action_id) for r in linked.collect()}
    frame = actions.toPandas().sort_values(["session_id", "user_id", "action_time", "action_id"])
    expected = {}
    for _, g in frame.groupby(["session_id", "user_id"]):
        prev = (None, None)
        for r in g.itertuples():
            expected[r.action_id] = prev
            prev = (r.page_id, r.action_id)
    assert got == expected


def test_with_previous_drops_copies_and_keeps_ties_and_missing_keys(spark):
    rows = [(None, 5, "a"), (None, 5, "b"), (None, 5, "b"), (None, 17, "c"), (None, 17, "c"), (None, 41, "d"),
            ("x", 3, "e"), ("x", 4, "f"), ("x", 30, None), ("x", 31, "g")]
    df = spark.createDataFrame(rows, "grp string, at int, name string").repartition(5)
    linked = seq.with_previous(df, ["grp"], ["at"], ["name"], F.floor(F.col("at") / 10), distinct=True)
    assert sorted(map(str, map(tuple, linked.collect()))) == sorted(map(str, [
        (None, 5, "a", None), (None, 5, "b", "a"), (None, 17, "c", "b"), (None, 41, "d", "c"),
        ("x", 3, "e", None), ("x", 4, "f", "e"), ("x", 30, None, "f"), ("x", 31, "g", None)]))
