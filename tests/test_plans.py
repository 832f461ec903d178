"""Plan shape: filters reach the scan, top-k limits run before the shuffle, and the
row work stays in the JVM."""
from shopflow.operators.actions import counted_actions
from shopflow.plans import sessions
from shopflow.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_and_age_filters_reach_the_scans(spark, sf001):
    df = sessions.session_ratio_report(spark, sf001, start_date="2026-03-01",
                                       end_date="2026-03-07")
    plan = plan_of(df)
    assert "GreaterThanOrEqual(date,2026-03-01)" in plan
    assert "LessThanOrEqual(date,2026-03-07)" in plan
    assert "GreaterThanOrEqual(age,20)" in plan


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(),
                                                             "formatted")


def test_scans_read_only_needed_columns(spark, sf001):
    plan = formatted(sessions.session_ratio_report(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,session_id:string,action_time:string,action_id:bigint>" in plan


def test_no_python_in_the_session_report(spark, sf001):
    plan = plan_of(sessions.session_ratio_report(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_previous_row_window_is_cut_into_chunks(spark, sf001):
    plan = plan_of(sessions.session_action_gaps(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [lag" in line]
    assert windows and all("_chunk" in line for line in windows)


def test_deliveries_are_counted_after_the_shuffle(spark, sf001):
    counted = counted_actions(read_table(spark, sf001, "user_visit_action").select("date", "action_id"))
    before_shuffle = plan_of(counted).split("Exchange")[-1]
    assert "FileScan" in before_shuffle and "Aggregate" not in before_shuffle
    assert {r.copies for r in counted.collect()} == {1, 2}


def test_previous_action_takes_one_shuffle_of_the_log_and_one_of_chunk_ends(spark, sf001):
    gaps = sessions.session_action_gaps(spark, sf001)
    gaps.collect()
    shuffles = [line for line in plan_of(gaps).split("Initial Plan")[0].splitlines()
                if "Exchange hashpartitioning" in line and "ReusedExchange" not in line]
    assert len(shuffles) == 2
