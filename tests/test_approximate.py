"""Approximate jobs stay within their stated error of the exact answers."""

from shopflow.plans import  sessions


def test_visit_length_quantiles_within_one_percent_of_rank(spark, sf001):
    rows = sessions.session_rollup(spark, sf001).select("start_time", "visit_length").collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.start_time.date(), []).append(r.visit_length)
    got = {r.day: r for r in sessions.approx_visit_length_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        assert got[day].session_count == n
        slack = max(1, int(0.01 * n))
        for q, value in [(0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)]:
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= slack + 1
