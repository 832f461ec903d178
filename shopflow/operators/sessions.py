"""Session operators: roll-up, profile join, task filter, buckets and reports.

A session is one (session_id, user_id) pair. Every operator here is an aggregate or
a join on that key, so the map-side partial aggregation keeps very long sessions
(one crawler account can hold a large share of all rows) from landing whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import (STEP_BUCKETS, VISIT_BUCKETS, ZERO_VISIT_LABEL,
                                        bucket_label, edges, in_range, share)

SESSION_KEY = ["session_id", "user_id"]
PROFILE_COLUMNS = ["age", "professional", "city", "sex"]


def rollup_sessions(actions: DataFrame) -> DataFrame:
    """One row per session from readable, distinct actions.

    start_time/end_time are the first and last action time, visit_length their
    difference in seconds, step_length the number of actions, search_keywords the
    distinct non-empty keywords and click_category_ids the distinct clicked categories
    (both sorted); the two lists are built only when their source columns are given,
    so a report that needs neither does not read or shuffle them.
    """
    keyword = F.col("search_keyword")
    category = F.col("click_category_id")
    lists = []
    if "search_keyword" in actions.columns:
        lists.append(F.array_sort(F.collect_set(F.when(keyword != "", keyword)))
                     .alias("search_keywords"))
    if "click_category_id" in actions.columns:
        lists.append(F.array_sort(F.collect_set(F.when(category != -1, category)))
                     .alias("click_category_ids"))
    sessions = actions.groupBy(*SESSION_KEY).agg(
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        F.count(F.lit(1)).alias("step_length"),
        *lists,
    )
    return sessions.select(
        *SESSION_KEY, "start_time", "end_time",
        F.timestamp_diff("SECOND", "start_time", "end_time").alias("visit_length"),
        "step_length", *[c for c in ("search_keywords", "click_category_ids")
                         if c in sessions.columns])


def enrich_sessions(sessions: DataFrame, users: DataFrame, how: str = "inner") -> DataFrame:
    """Attach age, professional, city and sex from the user table.

    ``how='inner'`` drops sessions of unknown users, ``'left'`` keeps them with NULL
    profile columns. The user table is not hinted for broadcast: it grows with the
    user base, so the adaptive planner decides from its measured size, and a skewed
    user (a crawler with many sessions) is split by the skew-join optimisation.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    profile = users.select("user_id", *PROFILE_COLUMNS)
    return sessions.join(profile, "user_id", how).select(*SESSION_KEY, *[
        c for c in sessions.columns if c not in SESSION_KEY], *PROFILE_COLUMNS)


def _listed(values: Sequence | str | None) -> list:
    if values is None:
        return []
    if isinstance(values, str):
        return [v for v in values.split(",") if v != ""]
    return [v for v in values if v is not None and v != ""]


def session_predicate(start_age: int | None = 20, end_age: int | None = 50,
                      professionals: Sequence[str] | str | None = None,
                      cities: Sequence[str] | str | None = None, sex: str | None = None,
                      keywords: Sequence[str] | str | None = None,
                      category_ids: Sequence[int] | str | None = None) -> Column:
    """The task filter as one Column; a parameter left empty tests nothing.

    The age range applies only when both bounds are given; a NULL value fails any test
    that applies. Keyword and category tests look at the whole session.
    """
    cond = F.lit(True)
    if start_age is not None and end_age is not None and start_age != "" and end_age != "":
        cond = cond & F.col("age").between(int(start_age), int(end_age))
    profs = _listed(professionals)
    if profs:
        cond = cond & F.col("professional").isin(profs)
    city_list = _listed(cities)
    if city_list:
        cond = cond & F.col("city").isin(city_list)
    if sex:
        cond = cond & (F.col("sex") == sex)
    words = _listed(keywords)
    if words:
        cond = cond & F.arrays_overlap("search_keywords",
                                       F.array(*[F.lit(w) for w in words]))
    cats = [int(c) for c in _listed(category_ids)]
    if cats:
        cond = cond & F.arrays_overlap("click_category_ids",
                                       F.array(*[F.lit(c).cast("bigint") for c in cats]))
    return cond


def filter_sessions(enriched: DataFrame, **params) -> DataFrame:
    """Keep enriched sessions that pass :func:`session_predicate` with ``params``."""
    return enriched.where(session_predicate(**params))


def label_visit_length(sessions: DataFrame, convention: str = "upper") -> DataFrame:
    buckets = VISIT_BUCKETS[edges(convention)]
    return sessions.select(*SESSION_KEY, "visit_length",
                           bucket_label("visit_length", buckets, ZERO_VISIT_LABEL)
                           .alias("visit_bucket"))


def label_step_length(sessions: DataFrame, convention: str = "upper") -> DataFrame:
    buckets = STEP_BUCKETS[edges(convention)]
    return sessions.select(*SESSION_KEY, "step_length",
                           bucket_label("step_length", buckets).alias("step_bucket"))


def ratio_columns(convention: str = "upper") -> list[tuple[str, Column]]:
    """(column name, count condition) for the fifteen bucket shares of the report."""
    cols = [(f"visit_length_{label}_ratio", in_range("visit_length", lo, hi))
            for label, lo, hi in VISIT_BUCKETS[edges(convention)]]
    cols += [(f"step_length_{label}_ratio", in_range("step_length", lo, hi))
             for label, lo, hi in STEP_BUCKETS[edges(convention)]]
    return cols


def bucket_shares(sessions: DataFrame, group_cols: Sequence[str] = (),
                  convention: str = "upper") -> DataFrame:
    """Session count and the fifteen bucket shares, per group (or one global row).

    One aggregate of conditional counts: each bucket is a ``count_if`` column, so the
    whole report is a single pass with map-side partial aggregation.
    """
    cols = ratio_columns(convention)
    counts = [F.count_if(cond).alias(f"n{i}") for i, (_, cond) in enumerate(cols)]
    agg = sessions.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("session_count"), *counts)
    return agg.select(*group_cols, "session_count",
                      *[share(f"n{i}", "session_count").alias(name)
                        for i, (name, _) in enumerate(cols)])


def ratio_report(sessions: DataFrame, task_id: str, convention: str = "upper") -> DataFrame:
    """Exactly one row: taskid, session_count and the fifteen bucket shares.

    A global aggregate always yields one row, so no sessions gives a count of 0 and
    shares of 0.0.
    """
    report = bucket_shares(sessions, (), convention)
    return report.select(F.lit(task_id).alias("taskid"), *report.columns)


def bucket_ratio_long(sessions: DataFrame, kind: str, convention: str = "lower") -> DataFrame:
    """Long form: one (tag, session_count, ratio) row per non-empty bucket.

    The total comes from a window over the bucket rows, which are at most ten, so the
    sessions are scanned once.
    """
    if kind == "visit":
        labelled = label_visit_length(sessions, convention).withColumnRenamed("visit_bucket", "tag")
    elif kind == "step":
        labelled = label_step_length(sessions, convention).withColumnRenamed("step_bucket", "tag")
    else:
        raise ValueError("kind must be 'visit' or 'step'")
    counts = labelled.groupBy("tag").agg(F.count(F.lit(1)).alias("session_count"))
    total = F.sum("session_count").over(Window.partitionBy())
    return counts.withColumn("total", total) \
        .select("tag", "session_count", share("session_count", "total").alias("ratio"))


def start_hour_share(sessions: DataFrame) -> DataFrame:
    """Share of sessions starting in each hour of the day (hours with sessions only)."""
    counts = sessions.groupBy(F.hour("start_time").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("session_count"))
    return counts.withColumn("total", F.sum("session_count").over(Window.partitionBy())) \
        .select("hour", "session_count", share("session_count", "total").alias("share"))


def date_hour_counts(sessions: DataFrame) -> DataFrame:
    """Sessions per (day, hour) of their start time."""
    return sessions.groupBy(F.to_date("start_time").alias("day"),
                            F.hour("start_time").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("session_count"))


def sample_quota(strata: DataFrame, total: int = 100) -> DataFrame:
    """Split ``total`` samples evenly over days, then over hours by their share.

    ``strata`` holds (day, hour, session_count): at most 24 rows per day, so the
    window functions here run over a small table. per_day = total div days; a day
    with n_d sessions takes t = min(per_day, n_d); an hour gets floor(t n_h / n_d) and
    the leftover slots go to the largest remainders, earlier hour first.
    """
    by_day = Window.partitionBy("day")
    q = strata.withColumn("days", F.size(F.collect_set("day").over(Window.partitionBy()))) \
        .withColumn("per_day", (F.lit(int(total)) / F.col("days")).cast("bigint")) \
        .withColumn("n_d", F.sum("session_count").over(by_day)) \
        .withColumn("t", F.least("per_day", "n_d")) \
        .withColumn("base", F.expr("(t * session_count) DIV n_d")) \
        .withColumn("remainder", F.expr("(t * session_count) % n_d")) \
        .withColumn("leftover", F.col("t") - F.sum("base").over(by_day)) \
        .withColumn("order", F.row_number().over(
            by_day.orderBy(F.desc("remainder"), F.asc("hour"))))
    quota = F.col("base") + F.when(F.col("order") <= F.col("leftover"), 1).otherwise(0)
    return q.select("day", "hour", "session_count", quota.cast("bigint").alias("quota"))


def stratified_sample(sessions: DataFrame, quotas: DataFrame, seed: int = 0,
                      total: int = 100) -> DataFrame:
    """Exactly ``quota`` sessions from each (day, hour) stratum, chosen at random.

    Within a stratum sessions are ordered by a seeded 64-bit hash of their key (ties by
    the key itself), so the same seed gives the same sample. The quota table has at
    most 24 rows per day of the range; it is a plain join, which adaptive execution
    turns into a broadcast from the measured size (counting it up front would compute
    the kept sessions twice). The literal bound ``rank <= total`` lets
    Spark cut each stratum to ``total`` rows in every task before the shuffle, so a
    crowded hour does not move whole.
    """
    keyed = sessions.select(*SESSION_KEY, F.to_date("start_time").alias("day"),
                            F.hour("start_time").alias("hour"), "start_time",
                            "visit_length", "step_length")
    order = Window.partitionBy("day", "hour").orderBy(
        F.xxhash64(F.lit(int(seed)), "session_id", "user_id"), "session_id", "user_id")
    ranked = keyed.withColumn("pick", F.row_number().over(order)) \
        .where(F.col("pick") <= int(total))
    chosen = ranked.join(quotas.select("day", "hour", "quota"), ["day", "hour"]) \
        .where(F.col("pick") <= F.col("quota"))
    return chosen.select(*SESSION_KEY, "day", "hour", "start_time", "visit_length",
                         "step_length")


# Keys of a packed session record, in the order consumers read them.
RECORD_KEYS = ["sessionid", "searchKeywords", "clickCategoryIds", "visitLength", "stepLength",
               "startTime"]


def pack_records(sessions: DataFrame) -> DataFrame:
    """``sessionid=S|searchKeywords=K|clickCategoryIds=C|visitLength=V|stepLength=N|startTime=T``."""
    values = [F.col("session_id"), F.array_join("search_keywords", ","),
              F.array_join(F.transform("click_category_ids", lambda x: x.cast("string")), ","),
              F.col("visit_length").cast("string"), F.col("step_length").cast("string"),
              F.substring(F.col("start_time").cast("string"), 1, 19)]
    fields = [F.concat(F.lit(k + "="), F.coalesce(v, F.lit(""))) for k, v in zip(RECORD_KEYS, values)]
    return sessions.select(*SESSION_KEY, F.concat_ws("|", *fields).alias("record"))


def record_field(record: Column | str, key: str) -> Column:
    """Value of the first ``key=`` field of a packed record; NULL if absent or empty."""
    rec = F.col(record) if isinstance(record, str) else record
    fields = F.split(rec, r"\|")
    hits = F.filter(fields, lambda f: F.substring_index(f, "=", 1) == key)
    first = F.get(hits, 0)
    value = F.regexp_extract(first, r"(?s)^[^=]*=(.*)$", 1)
    return F.nullif(value, F.lit(""))


def unpack_records(records: DataFrame, column: str = "record") -> DataFrame:
    """Typed columns from packed records; keywords and categories split on ','.

    A value that does not fit its type is NULL: keywords are written as typed, so one can hold
    what looks like another field.
    """
    def get(key: str) -> Column:
        return record_field(column, key)

    cats = F.transform(F.split(get("clickCategoryIds"), ","), lambda x: x.try_cast("bigint"))
    return records.select(
        get("sessionid").alias("session_id"),
        F.split(get("searchKeywords"), ",").alias("search_keywords"),
        cats.alias("click_category_ids"),
        get("visitLength").try_cast("bigint").alias("visit_length"),
        get("stepLength").try_cast("bigint").alias("step_length"),
        get("startTime").try_cast("timestamp_ntz").alias("start_time"))
