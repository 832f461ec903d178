"""Properties: results do not depend on partitioning, and the session roll-up equals a
plain pandas recomputation on generated logs (rows made up by the generator)."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopflow.operators import actions as act
from shopflow.operators import sessions as ses
from shopflow.plans import  sessions
from shopflow.sources.tables import USER_VISIT_ACTION

KEYWORDS = [None, "", "phone", "Phone", "phone ", "手机", "a,b"]
TIMES = ["2026-03-01 {h}:{m:02d}:{s:02d}", "2026-03-01 {h:02d}:{m:02d}:{s:02d}", "N/A"]

action = st.fixed_dictionaries({
    "session_id": st.sampled_from(["s1", "s2", "s3"]),
    "user_id": st.sampled_from([1, 2]),
    "h": st.integers(0, 23), "m": st.integers(0, 59), "s": st.integers(0, 59),
    "fmt": st.sampled_from(TIMES),
    "search_keyword": st.sampled_from(KEYWORDS),
    "click_category_id": st.sampled_from([-1, -1, 3, 48, 7]),
    "copies": st.integers(1, 2),
})


def to_rows(drawn):
    rows = []
    for i, a in enumerate(drawn):
        text = a["fmt"].format(h=a["h"], m=a["m"], s=a["s"])
        row = ("2026-03-01", a["user_id"], a["session_id"], 1, text, a["search_keyword"],
               a["click_category_id"], -1, None, None, None, None, 1, i)
        rows.extend([row] * a["copies"])
    return rows


def brute_force(rows):
    frame = pd.DataFrame(rows, columns=[f.name for f in USER_VISIT_ACTION.fields])
    frame = frame.drop_duplicates("action_id")
    frame = frame[frame.action_time != "N/A"]
    frame = frame.assign(t=pd.to_datetime(frame.action_time, format="%Y-%m-%d %H:%M:%S"))
    out = {}
    for (sid, uid), g in frame.groupby(["session_id", "user_id"]):
        kws = sorted({k for k in g.search_keyword if k is not None and k != ""})
        cats = sorted({c for c in g.click_category_id if c != -1})
        out[(sid, uid)] = (int((g.t.max() - g.t.min()).total_seconds()), len(g), kws, cats)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(action, min_size=1, max_size=25))
def test_rollup_equals_brute_force(spark, drawn):
    rows = to_rows(drawn)
    df = spark.createDataFrame(rows, USER_VISIT_ACTION).repartition(3)
    got = {(r.session_id, r.user_id): (r.visit_length, r.step_length, r.search_keywords,
                                       r.click_category_ids)
           for r in ses.rollup_sessions(act.readable_actions(df)).collect()}
    assert got == brute_force(rows)


def test_bucket_counts_sum_to_sessions(spark, sf001):
    from pyspark.sql import functions as F
    for job in (sessions.visit_length_ratio, sessions.step_length_ratio):
        rows = job(spark, sf001)
        total = rows.agg(F.sum("session_count")).first()[0]
        assert total == sessions.session_rollup(spark, sf001).count()


def test_day_boundaries_in_generated_times(spark):
    start = dt.datetime(2026, 3, 1, 23, 59, 58)
    rows = [("2026-03-01", 1, "x", 1, (start + dt.timedelta(seconds=i)).strftime("%Y-%m-%d %-H:%M:%S"),
             None, -1, -1, None, None, None, None, 1, i) for i in range(4)]
    df = spark.createDataFrame(rows, USER_VISIT_ACTION)
    r = ses.rollup_sessions(act.readable_actions(df)).first()
    assert (r.visit_length, r.step_length) == (3, 4)
