"""Lapsing blocks, page flows, duration trends, load audits and recommendations against plain Python.
Clicks, page visits and actions here are made up for the tests or come from the test tables."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopflow.operators import durations, recommend, sequence
from shopflow.plans import behaviour, publish, sessions
from shopflow.sources.tables import read_table
from tests.compare import assert_same

DAY = 86_400_000
START = 20_500 * DAY


def looped_blacklist(rows, threshold, days):
    """Every click of every user, one after the other."""
    users = defaultdict(list)
    for row in set(rows):
        users[row[3]].append((row[0], row[4], row[5]))
    out = {}
    for user, clicks in users.items():
        counts, block, blocks, rejected = Counter(), None, 0, 0
        for key in sorted(clicks):
            if block and key > block and key[0] < block[0] + days * DAY:
                rejected += 1
                continue
            counts[key[1], key[0] // DAY] += 1
            if counts[key[1], key[0] // DAY] == threshold and not (block and key == block):
                block, blocks = key, blocks + 1
        if blocks:
            out[user] = (blocks, block[1], block[0], block[0] + days * DAY, rejected)
    return out


def made_up_clicks(seed):
    rng = random.Random(seed)
    arrive = dt.datetime(2026, 3, 1)
    rows = [(START + rng.randrange(12 * DAY), rng.choice("PQ"), rng.choice(["C", None]), rng.choice([1, 1, 1, 2, 3, 4]),
             rng.choice([5, 5, 6]), arrive + dt.timedelta(seconds=i)) for i in range(1500)]
    return rows + rows[:50]


def steps_of(pages, flow):
    reached = 0
    for page in pages:
        reached += reached < len(flow) and page == flow[reached]
    return reached


@pytest.mark.parametrize("flow", [[1, 2, 3], [1, 1, 2], [4]])
def test_steps_reached_match_a_loop_over_visits(spark, flow):
    rng = random.Random(len(flow))
    rows = [(rng.choice("abcdefgh"), rng.randrange(5000), i, rng.randrange(1, 6)) for i in range(300)]
    visits = spark.createDataFrame(rows, "s string, t int, i int, page long").repartition(4)
    got = sequence.steps_reached(visits, ["s"], ["t", "i"], "page", flow, F.floor(F.col("t") / 60))
    pages = defaultdict(list)
    for s, _, _, page in sorted(rows, key=lambda r: r[1:3]):
        pages[s].append(page)
    want = {s: steps_of(p, flow) for s, p in pages.items() if set(p) & set(flow)}
    assert {r.s: r.reached for r in got.collect()} == want


def test_page_flow_funnel_reports_every_step(spark, sf001):
    rows = behaviour.page_flow_funnel(spark, sf001, "1,2,99,3").orderBy("step").collect()
    assert [(r.step, r.page_id) for r in rows] == [(1, 1), (2, 2), (3, 99), (4, 3)]
    counts = [r.session_count for r in rows]
    assert counts[0] > counts[1] > counts[2] == counts[3] == 0
    assert rows[0].step_rate is None and rows[3].step_rate is None and rows[2].total_rate == 0
    assert rows[1].step_rate == counts[1] / counts[0]


def test_duration_quantiles_stay_within_their_error(spark, sf001, scratch):
    lengths = defaultdict(list)
    for r in sessions.session_rollup(spark, sf001).select("start_time", "visit_length").collect():
        lengths[r.start_time.date()].append(r.visit_length)
    path = os.path.join(scratch, "summaries")

    def check(row, covered):
        assert row.session_count == len(covered)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            first, last = covered.index(value) + 1, len(covered) - covered[::-1].index(value)
            assert first - max(1, len(covered) / 100) <= q * len(covered) <= last + max(1, len(covered) / 100)

    rows = sessions.visit_length_trend(spark, sf001, 7, path).collect()
    assert {r.day for r in rows} == set(lengths)
    for r in rows:
        check(r, sorted(n for day, found in lengths.items() if 0 <= (r.day - day).days < 7 for n in found))
    month = durations.merged_quantiles(spark.read.parquet(path)).first()
    check(month, sorted(n for found in lengths.values() for n in found))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_audit_matches_reference_and_can_run_again(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    for _ in range(2):
        report = publish.action_load_audit(spark, tables, scratch)
        assert_same(report, tables, publish.ACTION_LOAD_AUDIT_SQL)
    written = spark.read.parquet(os.path.join(scratch, "actions")).count()
    rejected = spark.read.parquet(os.path.join(scratch, "quarantine")).count()
    totals = report.agg(F.sum("written_count"), F.sum("rejected_count")).first()
    assert tuple(totals) == (written, rejected)


def test_recommendations_hit_and_differ_between_users(spark, sf001):
    log = read_table(spark, sf001, "user_visit_action").where("click_product_id <> -1")
    got = behaviour.product_recommendations(spark, sf001).cache()
    before = {(r[0], r[1]) for r in log.where("date < '2026-03-24'").select("user_id", "click_product_id").collect()}
    later = {(r[0], r[1]) for r in log.where("date >= '2026-03-24'").select("user_id", "click_product_id").collect()}
    popular = [p for p, _ in Counter(p for _, p in before).most_common(10)]
    users = {u for u, _ in before}
    lists = defaultdict(list)
    for r in got.orderBy("user_id", "rank").collect():
        lists[r.user_id].append((r.rank, r.product_id, r.score))
    assert set(lists) == users and len({tuple(p for _, p, _ in found) for found in lists.values()}) > 20
    for found in lists.values():
        assert [rank for rank, _, _ in found] == list(range(1, 11)) and len({p for _, p, _ in found}) == 10
        assert [s for *_, s in found] == sorted((s for *_, s in found), reverse=True)
    hits = sum((u, p) in later for u, found in lists.items() for _, p, _ in found)
    assert hits >= 0.8 * sum((u, p) in later for u in users for p in popular)


def test_all_products_are_ranked_where_there_are_few(spark):
    clicks = spark.createDataFrame([(10**12, 7), (10**12, 7), (2, 8), (2, 10**11)], "user_id long, product_id long")
    got = recommend.recommended_products(clicks, 10).collect()
    assert Counter(r.user_id for r in got) == {10**12: 3, 2: 3}
    assert recommend.recommended_products(clicks.limit(0), 10).collect() == []
