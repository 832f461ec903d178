"""Session analytics jobs over ``user_visit_action`` and ``user_info``.

Each job takes ``(spark, tables_dir, **params)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators import actions as act
from shopflow.operators import durations
from shopflow.operators import sequence as seq
from shopflow.operators import sessions as ses
from shopflow.plans.actions import READABLE_ACTIONS_SQL
from shopflow.session import job_dir
from shopflow.sources import files
from shopflow.sources.tables import read_table

ROLLUP_COLUMNS = ["session_id", "user_id", "search_keyword", "click_category_id"]
SHAPE_COLUMNS = ["session_id", "user_id"]


def sessions_of(spark: SparkSession, tables_dir: str, start_date=None, end_date=None,
                columns=ROLLUP_COLUMNS) -> DataFrame:
    """Sessions of the readable, distinct actions in the filed-date range.

    With ``columns=SHAPE_COLUMNS`` only start, end, duration and depth are computed:
    the de-duplication then shuffles four narrow columns instead of six.
    """
    raw = read_table(spark, tables_dir, "user_visit_action")
    actions = act.readable_actions(raw, columns, start_date, end_date)
    return ses.rollup_sessions(actions)


USER_FILTERS = ("start_age", "end_age", "professionals", "cities", "sex")


def kept_sessions(spark: SparkSession, tables_dir: str, start_date=None, end_date=None,
                  how: str = "inner", actions: DataFrame | None = None,
                  with_lists: bool = False, **filters) -> DataFrame:
    """Rolled-up sessions joined to their users and passed through the task filter.

    ``actions`` may pass readable actions already built by the caller (with at least the
    roll-up columns), so a job that also needs the actions themselves de-duplicates the
    log once and both uses read the same shuffle. Keyword and category lists are built
    when ``with_lists`` is set or a keyword or category filter needs them.
    """
    users = read_table(spark, tables_dir, "user_info")
    needs_lists = bool(filters.get("keywords")) or bool(filters.get("category_ids"))
    columns = ROLLUP_COLUMNS if needs_lists or with_lists else SHAPE_COLUMNS
    sessions = ses.rollup_sessions(actions) if actions is not None else \
        sessions_of(spark, tables_dir, start_date, end_date, columns)
    enriched = ses.enrich_sessions(sessions, users, how)
    return ses.filter_sessions(enriched, **filters)


def kept_actions(spark: SparkSession, tables_dir: str, columns, start_date=None, end_date=None,
                 keywords=None, category_ids=None, **user_filters) -> DataFrame:
    """The readable, distinct actions of the sessions that pass the task filter.

    All sessions of a user pass or fail the tests on users alike, so the log is joined to the users
    who pass, before any shuffle of actions. Only tests on keywords or categories look at whole
    sessions and need them rolled up.
    """
    users = read_table(spark, tables_dir, "user_info").where(ses.session_predicate(**user_filters))
    raw = read_table(spark, tables_dir, "user_visit_action")
    if not keywords and not category_ids:
        return act.readable_actions(raw.join(users.select("user_id"), "user_id", "left_semi"),
                                    [*SHAPE_COLUMNS, *columns], start_date, end_date)
    actions = act.readable_actions(raw, [*ROLLUP_COLUMNS, *columns], start_date, end_date)
    kept = kept_sessions(spark, tables_dir, actions=actions, keywords=keywords, category_ids=category_ids,
                         **user_filters)
    return actions.join(kept.select(*ses.SESSION_KEY), ses.SESSION_KEY, "left_semi")


def session_rollup(spark: SparkSession, tables_dir: str, start_date=None,
                   end_date=None) -> DataFrame:
    """One row per session: start, end, duration, depth, keywords, categories."""
    return sessions_of(spark, tables_dir, start_date, end_date)


def visit_length_trend(spark: SparkSession, tables_dir: str, days: int = 7, summaries: str | None = None) -> DataFrame:
    """Session duration over sliding windows of days.

    One summary for each day is written to the folder ``summaries``; the report reads these only, and
    ``operators.durations.merged_quantiles`` answers any other range of days from them.
    """
    path = summaries or job_dir(spark, "visit_length_summaries")
    files.write_table(durations.daily_summaries(sessions_of(spark, tables_dir)), path)
    return durations.sliding_quantiles(spark.read.parquet(path), days)


def session_enrich(spark: SparkSession, tables_dir: str, how: str = "inner") -> DataFrame:
    """Sessions with the user's age, profession, sex and city."""
    users = read_table(spark, tables_dir, "user_info")
    return ses.enrich_sessions(sessions_of(spark, tables_dir), users, how) \
        .drop("end_time")


def session_filter(spark: SparkSession, tables_dir: str, start_date=None, end_date=None,
                   start_age=20, end_age=50, professionals=None, cities=None, sex=None,
                   keywords=None, category_ids=None) -> DataFrame:
    """Sessions passing a task's optional conditions (defaults: ages 20-50)."""
    return kept_sessions(spark, tables_dir, start_date, end_date, start_age=start_age,
                         end_age=end_age, professionals=professionals, cities=cities,
                         sex=sex, keywords=keywords, category_ids=category_ids, with_lists=True) \
        .drop("end_time")


def visit_length_bucket(spark: SparkSession, tables_dir: str,
                        edges: str = "upper") -> DataFrame:
    """Each session's duration bucket."""
    return ses.label_visit_length(sessions_of(spark, tables_dir, columns=SHAPE_COLUMNS), edges)


def step_length_bucket(spark: SparkSession, tables_dir: str,
                       edges: str = "upper") -> DataFrame:
    """Each session's depth bucket."""
    return ses.label_step_length(sessions_of(spark, tables_dir, columns=SHAPE_COLUMNS), edges)


def task_id_for(params: dict) -> str:
    """A stable task id derived from the task parameters (no clock, no random UUID)."""
    text = json.dumps(params, sort_keys=True, default=str)
    return "task-" + hashlib.sha1(text.encode()).hexdigest()[:16]


def session_ratio_report(spark: SparkSession, tables_dir: str, task_id: str | None = None,
                         start_date=None, end_date=None, start_age=20, end_age=50,
                         professionals=None, cities=None, sex=None, keywords=None,
                         category_ids=None, actions_table: str | None = None) -> DataFrame:
    """The task report: share of kept sessions in each duration and depth bucket.

    ``actions_table`` names a conformed action table saved bucketed by session
    (``publish.publish_bucketed_actions``); sessions are then rolled up from it without
    de-duplication or shuffle, and only the user table comes from ``tables_dir``.
    """
    filters = dict(start_age=start_age, end_age=end_age, professionals=professionals,
                   cities=cities, sex=sex, keywords=keywords, category_ids=category_ids)
    if task_id is None:
        task_id = task_id_for(dict(start_date=start_date, end_date=end_date, **filters))
    if actions_table:
        from shopflow.plans.publish import sessions_from_table
        users = read_table(spark, tables_dir, "user_info")
        sessions = sessions_from_table(spark, actions_table, start_date, end_date)
        kept = ses.filter_sessions(ses.enrich_sessions(sessions, users), **filters)
    else:
        kept = kept_sessions(spark, tables_dir, start_date, end_date, **filters)
    return ses.ratio_report(kept, task_id, "upper")


def daily_session_ratio(spark: SparkSession, tables_dir: str, start_age=20,
                        end_age=50) -> DataFrame:
    """The task report per filed date; sessions are formed within each date."""
    raw = read_table(spark, tables_dir, "user_visit_action")
    actions = act.readable_actions(raw, ["date", "session_id", "user_id"])
    per_date = actions.groupBy(F.to_date("date").alias("date"), "session_id", "user_id").agg(
        F.timestamp_diff("SECOND", F.min("action_time"), F.max("action_time"))
        .alias("visit_length"),
        F.count(F.lit(1)).alias("step_length"))
    users = read_table(spark, tables_dir, "user_info").select("user_id", "age")
    kept = per_date.join(users, "user_id") \
        .where(ses.session_predicate(start_age=start_age, end_age=end_age))
    return ses.bucket_shares(kept, ["date"], "upper")


def visit_length_ratio(spark: SparkSession, tables_dir: str, start_date=None,
                       end_date=None) -> DataFrame:
    """Long-form duration report (lower edges)."""
    return ses.bucket_ratio_long(sessions_of(spark, tables_dir, start_date, end_date,
                                             SHAPE_COLUMNS), "visit", "lower")


def step_length_ratio(spark: SparkSession, tables_dir: str, start_date=None,
                      end_date=None) -> DataFrame:
    """Long-form depth report (lower edges)."""
    return ses.bucket_ratio_long(sessions_of(spark, tables_dir, start_date, end_date,
                                             SHAPE_COLUMNS), "step", "lower")


def session_hour_share(spark: SparkSession, tables_dir: str, start_date=None,
                       end_date=None) -> DataFrame:
    """Share of sessions starting in each hour of the day."""
    return ses.start_hour_share(sessions_of(spark, tables_dir, start_date, end_date,
                                            SHAPE_COLUMNS))


def session_date_hour_counts(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Sessions starting in each (day, hour); optional task filters, none by default."""
    filters = {"start_age": None, "end_age": None, **filters}
    if any(filters.get(name) for name in USER_FILTERS):
        sessions = kept_sessions(spark, tables_dir, **filters)
    else:  # sessions of unknown users count too
        dates = [filters.pop(name, None) for name in ("start_date", "end_date")]
        lists = filters.get("keywords") or filters.get("category_ids")
        sessions = ses.filter_sessions(sessions_of(
            spark, tables_dir, *dates, ROLLUP_COLUMNS if lists else SHAPE_COLUMNS), **filters)
    return ses.date_hour_counts(sessions)


def session_sample_quota(spark: SparkSession, tables_dir: str, total: int = 100,
                         **filters) -> DataFrame:
    """Per (day, hour) stratum of kept sessions: its count and its sample quota."""
    kept = kept_sessions(spark, tables_dir, **filters)
    return ses.sample_quota(ses.date_hour_counts(kept), total)


def session_stratified_sample(spark: SparkSession, tables_dir: str, total: int = 100,
                              seed: int = 7, **filters) -> DataFrame:
    """Exactly each stratum's quota of kept sessions, drawn by a seeded hash."""
    kept = kept_sessions(spark, tables_dir, **filters)
    quotas = ses.sample_quota(ses.date_hour_counts(kept), total)
    return ses.stratified_sample(kept, quotas, seed, total)


def longest_sessions(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Top n sessions by duration, then depth, then key; a top-k, so the limit is the point."""
    sessions = sessions_of(spark, tables_dir, columns=SHAPE_COLUMNS)
    order = [F.desc("visit_length"), F.desc("step_length"), F.asc("session_id"),
             F.asc("user_id")]
    top = sessions.orderBy(*order).limit(int(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "session_id", "user_id", "start_time", "visit_length", "step_length")


def session_page_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages of each session in time order (then action id), repeats kept.

    The list is built by a partial aggregate of (time, id, page) structs that is sorted
    once per session, so a long session is collected piecewise on the map side rather
    than moved as rows to one window task.
    """
    raw = read_table(spark, tables_dir, "user_visit_action")
    actions = act.readable_actions(raw, ["session_id", "user_id", "page_id"])
    paths = actions.groupBy(*ses.SESSION_KEY).agg(
        F.array_sort(F.collect_list(F.struct("action_time", "action_id", "page_id")))
        .alias("steps"))
    pages = F.transform("steps", lambda x: x["page_id"])
    return paths.select(*ses.SESSION_KEY, pages.alias("pages")) \
        .select(*ses.SESSION_KEY, "pages", F.size("pages").cast("bigint").alias("page_count"),
                F.get("pages", 0).alias("first_page"),
                F.get("pages", F.size("pages") - 1).alias("last_page"))


def session_action_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from each action to the previous action of its session."""
    raw = read_table(spark, tables_dir, "user_visit_action")
    actions = act.readable_deliveries(raw, ["session_id", "user_id"])
    linked = seq.with_previous(actions, ses.SESSION_KEY, ["action_time", "action_id"],
                               ["action_time"], seq.minute_chunk("action_time", 10), distinct=True)
    return linked.select("action_id", "session_id", "user_id", "action_time",
                         F.timestamp_diff("SECOND", "prev_action_time", "action_time")
                         .alias("gap_seconds"))


def pack_session_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session summary as one ``key=value|...`` text record."""
    return ses.pack_records(sessions_of(spark, tables_dir))


def unpack_session_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed session records read back into typed columns."""
    return ses.unpack_records(ses.pack_records(sessions_of(spark, tables_dir)))


def approx_visit_length_quantiles(spark: SparkSession, tables_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Per start day: exact session count and approximate p50, p90, p99 of duration."""
    sessions = sessions_of(spark, tables_dir, columns=SHAPE_COLUMNS)
    q = F.percentile_approx("visit_length", [0.5, 0.9, 0.99], accuracy)
    agg = sessions.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("session_count"), q.alias("q"))
    return agg.select("day", "session_count", *[F.col("q")[i].alias(name) for i, name in
                                                enumerate(["p50", "p90", "p99"])])


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their
# names. Tests compare the jobs above with them.

SESSIONS_SQL = f"""
SELECT session_id, user_id, min(action_time) AS start_time, max(action_time) AS end_time,
       CAST(date_diff('second', min(action_time), max(action_time)) AS BIGINT) AS visit_length,
       CAST(count(*) AS BIGINT) AS step_length,
       coalesce(list_sort(list_distinct(list(search_keyword) FILTER (search_keyword <> ''))),
                []::VARCHAR[]) AS search_keywords,
       coalesce(list_sort(list_distinct(list(click_category_id) FILTER (click_category_id <> -1))),
                []::BIGINT[]) AS click_category_ids
FROM ({READABLE_ACTIONS_SQL}) a
GROUP BY session_id, user_id
"""

SESSION_ROLLUP_SQL = SESSIONS_SQL

SESSION_ENRICH_SQL = f"""
SELECT s.session_id, s.user_id, start_time, visit_length, step_length, search_keywords,
       click_category_ids, u.age, u.professional, u.city, u.sex
FROM ({SESSIONS_SQL}) s JOIN user_info u USING (user_id)
"""

SESSION_FILTER_SQL = SESSION_ENRICH_SQL + " WHERE u.age BETWEEN 20 AND 50"

VISIT_LENGTH_BUCKET_SQL = f"""
SELECT session_id, user_id, visit_length,
  CASE WHEN visit_length = 0 THEN '0s' WHEN visit_length <= 3 THEN '1s_3s'
       WHEN visit_length <= 6 THEN '4s_6s' WHEN visit_length <= 9 THEN '7s_9s'
       WHEN visit_length <= 30 THEN '10s_30s' WHEN visit_length <= 60 THEN '30s_60s'
       WHEN visit_length <= 180 THEN '1m_3m' WHEN visit_length <= 600 THEN '3m_10m'
       WHEN visit_length <= 1800 THEN '10m_30m' ELSE '30m' END AS visit_bucket
FROM ({SESSIONS_SQL}) s
"""

STEP_LENGTH_BUCKET_SQL = f"""
SELECT session_id, user_id, step_length,
  CASE WHEN step_length <= 3 THEN '1_3' WHEN step_length <= 6 THEN '4_6'
       WHEN step_length <= 9 THEN '7_9' WHEN step_length <= 30 THEN '10_30'
       WHEN step_length <= 60 THEN '30_60' ELSE '60' END AS step_bucket
FROM ({SESSIONS_SQL}) s
"""

_LOWER_VISIT_TAG = """CASE WHEN visit_length = 0 THEN '0s' WHEN visit_length <= 3 THEN '1s_3s'
       WHEN visit_length <= 6 THEN '4s_6s' WHEN visit_length <= 9 THEN '7s_9s'
       WHEN visit_length <= 29 THEN '10s_30s' WHEN visit_length <= 59 THEN '30s_60s'
       WHEN visit_length <= 179 THEN '1m_3m' WHEN visit_length <= 599 THEN '3m_10m'
       WHEN visit_length <= 1799 THEN '10m_30m' ELSE '30m' END"""

_LOWER_STEP_TAG = """CASE WHEN step_length <= 3 THEN '1_3' WHEN step_length <= 6 THEN '4_6'
       WHEN step_length <= 9 THEN '7_9' WHEN step_length <= 29 THEN '10_30'
       WHEN step_length <= 59 THEN '30_60' ELSE '60' END"""


def _share_sql(n: str, d: str) -> str:
    return f"CASE WHEN {d} = 0 THEN 0.0 ELSE ((200 * {n} + {d}) // (2 * {d})) / 100.0 END"


def _long_ratio_sql(tag: str) -> str:
    return f"""
SELECT tag, session_count, {_share_sql("session_count", "total")} AS ratio FROM (
  SELECT tag, count(*) AS session_count, sum(count(*)) OVER () AS total
  FROM (SELECT {tag} AS tag FROM ({SESSIONS_SQL}) s) GROUP BY tag)
"""


VISIT_LENGTH_RATIO_SQL = _long_ratio_sql(_LOWER_VISIT_TAG)
STEP_LENGTH_RATIO_SQL = _long_ratio_sql(_LOWER_STEP_TAG)

SESSION_HOUR_SHARE_SQL = f"""
SELECT CAST(hour AS INTEGER) AS hour, session_count, {_share_sql("session_count", "total")} AS share
FROM (SELECT hour(start_time) AS hour, count(*) AS session_count, sum(count(*)) OVER () AS total
      FROM ({SESSIONS_SQL}) s GROUP BY 1)
"""

SESSION_DATE_HOUR_COUNTS_SQL = f"""
SELECT CAST(start_time AS DATE) AS day, CAST(hour(start_time) AS INTEGER) AS hour,
       count(*) AS session_count
FROM ({SESSIONS_SQL}) s GROUP BY 1, 2
"""

SESSION_SAMPLE_QUOTA_SQL = f"""
WITH k AS ({SESSION_FILTER_SQL}),
st AS (SELECT CAST(start_time AS DATE) AS day, CAST(hour(start_time) AS INTEGER) AS hour,
              count(*) AS session_count FROM k GROUP BY 1, 2),
d AS (SELECT *, count(DISTINCT day) OVER () AS days,
             sum(session_count) OVER (PARTITION BY day) AS n_d FROM st),
t AS (SELECT *, least(100 // days, n_d) AS t FROM d),
b AS (SELECT *, (t * session_count) // n_d AS base, (t * session_count) % n_d AS rem FROM t),
r AS (SELECT *, t - sum(base) OVER (PARTITION BY day) AS leftover,
             row_number() OVER (PARTITION BY day ORDER BY rem DESC, hour) AS o FROM b)
SELECT day, hour, session_count,
       CAST(base + CASE WHEN o <= leftover THEN 1 ELSE 0 END AS BIGINT) AS quota FROM r
"""

LONGEST_SESSIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY visit_length DESC, step_length DESC, session_id, user_id)
            AS INTEGER) AS rank, session_id, user_id, start_time, visit_length, step_length
FROM ({SESSIONS_SQL}) s
ORDER BY visit_length DESC, step_length DESC, session_id, user_id LIMIT 20
"""

SESSION_ACTION_GAPS_SQL = f"""
SELECT action_id, session_id, user_id, action_time,
       CAST(date_diff('second', lag(action_time) OVER w, action_time) AS BIGINT) AS gap_seconds
FROM ({READABLE_ACTIONS_SQL}) a
WINDOW w AS (PARTITION BY session_id, user_id ORDER BY action_time, action_id)
"""

SESSION_PAGE_PATH_SQL = f"""
SELECT session_id, user_id, pages, CAST(len(pages) AS BIGINT) AS page_count,
       pages[1] AS first_page, pages[len(pages)] AS last_page
FROM (SELECT session_id, user_id, list(page_id ORDER BY action_time, action_id) AS pages
      FROM ({READABLE_ACTIONS_SQL}) a GROUP BY 1, 2)
"""

DAILY_SESSION_RATIO_SQL_TEMPLATE = f"""
WITH s AS (
  SELECT CAST(date AS DATE) AS date, session_id, user_id,
         date_diff('second', min(action_time), max(action_time)) AS visit_length,
         count(*) AS step_length
  FROM ({READABLE_ACTIONS_SQL}) a GROUP BY 1, 2, 3),
k AS (SELECT s.* FROM s JOIN user_info u USING (user_id) WHERE u.age BETWEEN 20 AND 50)
"""

_RATIO_COLUMNS = [
    ("visit_length BETWEEN 1 AND 3", "visit_length_1s_3s_ratio"),
    ("visit_length BETWEEN 4 AND 6", "visit_length_4s_6s_ratio"),
    ("visit_length BETWEEN 7 AND 9", "visit_length_7s_9s_ratio"),
    ("visit_length BETWEEN 10 AND 30", "visit_length_10s_30s_ratio"),
    ("visit_length BETWEEN 31 AND 60", "visit_length_30s_60s_ratio"),
    ("visit_length BETWEEN 61 AND 180", "visit_length_1m_3m_ratio"),
    ("visit_length BETWEEN 181 AND 600", "visit_length_3m_10m_ratio"),
    ("visit_length BETWEEN 601 AND 1800", "visit_length_10m_30m_ratio"),
    ("visit_length >= 1801", "visit_length_30m_ratio"),
    ("step_length BETWEEN 1 AND 3", "step_length_1_3_ratio"),
    ("step_length BETWEEN 4 AND 6", "step_length_4_6_ratio"),
    ("step_length BETWEEN 7 AND 9", "step_length_7_9_ratio"),
    ("step_length BETWEEN 10 AND 30", "step_length_10_30_ratio"),
    ("step_length BETWEEN 31 AND 60", "step_length_30_60_ratio"),
    ("step_length >= 61", "step_length_60_ratio"),
]


def _report_select(group: str) -> str:
    counts = ", ".join(f"count(*) FILTER ({cond}) AS c{i}" for i, (cond, _) in enumerate(_RATIO_COLUMNS))
    shares = ", ".join(f"{_share_sql(f'c{i}', 'n')} AS {name}"
                       for i, (_, name) in enumerate(_RATIO_COLUMNS))
    keys = f"{group}, " if group else ""
    by = f" GROUP BY {group}" if group else ""
    return (f"SELECT {keys}CAST(n AS BIGINT) AS session_count, {shares} FROM "
            f"(SELECT {keys}count(*) AS n, {counts} FROM k{by})")


SESSION_RATIO_REPORT_SQL = f"""
WITH s AS ({SESSIONS_SQL}),
k AS (SELECT s.* FROM s JOIN user_info u USING (user_id) WHERE u.age BETWEEN 20 AND 50)
SELECT '{task_id_for(dict(start_date=None, end_date=None, start_age=20, end_age=50,
                          professionals=None, cities=None, sex=None, keywords=None,
                          category_ids=None))}' AS taskid, * FROM ({_report_select("")})
"""

DAILY_SESSION_RATIO_SQL = DAILY_SESSION_RATIO_SQL_TEMPLATE + _report_select("date")

PACK_SESSION_RECORDS_SQL = f"""
SELECT session_id, user_id,
       'sessionid=' || session_id || '|searchKeywords=' || array_to_string(search_keywords, ',')
       || '|clickCategoryIds=' || array_to_string(click_category_ids, ',')
       || '|visitLength=' || CAST(visit_length AS VARCHAR)
       || '|stepLength=' || CAST(step_length AS VARCHAR)
       || '|startTime=' || strftime(start_time, '%Y-%m-%d %H:%M:%S') AS record
FROM ({SESSIONS_SQL}) s
"""


def _field_sql(key: str) -> str:
    first = f"list_filter(string_split(record, '|'), lambda f: split_part(f, '=', 1) = '{key}')[1]"
    return f"nullif(regexp_extract({first}, '(?s)^[^=]*=(.*)$', 1), '')"


UNPACK_SESSION_RECORDS_SQL = f"""
SELECT {_field_sql("sessionid")} AS session_id,
       string_split({_field_sql("searchKeywords")}, ',') AS search_keywords,
       list_transform(string_split({_field_sql("clickCategoryIds")}, ','),
                      lambda x: CAST(x AS BIGINT)) AS click_category_ids,
       CAST({_field_sql("visitLength")} AS BIGINT) AS visit_length,
       CAST({_field_sql("stepLength")} AS BIGINT) AS step_length,
       strptime({_field_sql("startTime")}, '%Y-%m-%d %H:%M:%S') AS start_time
FROM ({PACK_SESSION_RECORDS_SQL}) p
"""
