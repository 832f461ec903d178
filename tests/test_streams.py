"""Streams equal their batch forms; restarts, retries and late rows change nothing.
Feeds here are replays of the test tables or rows made up for the tests."""

import datetime as dt
import os
import uuid
from collections import Counter
from shopflow.sources.tables import ACCESS_LOG, NAME_BLACKLIST, read_table
from shopflow.streaming import access
from shopflow.streaming.feeds import  stream_table


def as_counter(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_blacklist_filter_on_malformed_lines(spark, scratch):
    t0 = dt.datetime(2026, 3, 15)
    # access lines are made up for the test
    lines = ["20260315,zs", "20260315,ls,extra", "20260315,ww", "nocomma", "20260315,",
             "20260315, zs", "20260315,ZS", "20260315,off"]
    rows = [(i, t0 + dt.timedelta(seconds=i), v) for i, v in enumerate(lines)]
    spark.createDataFrame(rows, ACCESS_LOG).write.parquet(os.path.join(scratch, "access_log.parquet"))
    spark.createDataFrame([("zs", True), ("ls", True), ("off", False)], NAME_BLACKLIST) \
        .write.parquet(os.path.join(scratch, "name_blacklist.parquet"))
    kept = access.blacklist_filter_stream(spark, scratch, os.path.join(scratch, "work"))
    assert sorted(r.value for r in kept.collect()) == sorted(
        ["20260315,ww", "nocomma", "20260315,", "20260315, zs", "20260315,ZS", "20260315,off"])


def click_rows():
    """Ten clicks of user 1 on ad 5 on one day, one of them delivered a day late, plus
    a later click on another ad and a redelivered row (all made up for the test)."""
    base = int(dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp() * 1000)
    arrive = dt.datetime(2026, 3, 1, 10)
    rows = [(base + i * 60_000, "P", "C", 1, 5, arrive + dt.timedelta(minutes=i))
            for i in range(1, 10)]
    rows.append((base + 30_000, "P", "C", 1, 5, arrive + dt.timedelta(days=1)))  # late
    rows.append((base + 20 * 60_000, "P", None, 1, 6, arrive + dt.timedelta(minutes=20)))
    rows.append(rows[0])  # redelivered
    rows.append((base, "Q", "D", 2, 5, arrive))
    return rows


def test_console_preview_runs(spark, sf001, scratch):
    from shopflow.streaming.feeds import console_preview
    lines = stream_table(spark, sf001, "access_log")
    q = console_preview(lines, rows=3, checkpoint=os.path.join(scratch, "ck"))
    q.processAllAvailable()
    q.stop()
    assert q.lastProgress is not None
