"""How visitors come, come back and buy: channels, entry pages, retention, load and attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import epoch_millis_to_utc_ntz, parse_local_time
from shopflow.operators import actions as act
from shopflow.operators import sessions as ses
from shopflow.operators.joins import broadcast_if_small
from shopflow.plans.actions import READABLE_ACTIONS_SQL, fold_keyword
from shopflow.sources.tables import read_table

PURCHASES = ["order_product_ids", "pay_product_ids"]
DAY_SECONDS = 86_400


def _outcomes(actions: DataFrame, *more) -> DataFrame:
    """One row per session: whether it ``ordered`` and ``paid``, and the aggregates in ``more``."""
    return actions.groupBy(*ses.SESSION_KEY).agg(
        F.bool_or(F.col("order_product_ids").isNotNull()).alias("ordered"),
        F.bool_or(F.col("pay_product_ids").isNotNull()).alias("paid"), *more)


def _conversion(sessions: DataFrame, key: str, suffix: str) -> DataFrame:
    counts = sessions.groupBy(key).agg(F.count(F.lit(1)).alias("session_count"),
                                       F.count_if("ordered").alias("order_sessions"),
                                       F.count_if("paid").alias("pay_sessions"))
    return counts.select("*", (F.col("order_sessions") / F.col("session_count")).alias(f"order_{suffix}"),
                         (F.col("pay_sessions") / F.col("session_count")).alias(f"pay_{suffix}"))


def session_funnel_by_entry_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first page of a session: the sessions, and how many of them order and pay."""
    raw = read_table(spark, tables_dir, "user_visit_action")
    actions = act.readable_actions(raw, [*ses.SESSION_KEY, "page_id", *PURCHASES])
    first = F.min_by("page_id", F.struct("action_time", "action_id")).alias("first_page")
    return _conversion(_outcomes(actions, first), "first_page", "share")


def referrer_host(referrer: str) -> F.Column:
    """Host of an address, in lower case, without port and leading ``www.``; empty without a scheme."""
    host = F.regexp_extract(referrer, r"(?s)^.*?://([^/?#:]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(lower, r"^www\.", "")


def channel_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per traffic channel: the sessions it brings, and how many of them order and pay.

    A session belongs to the channel of its first landing. Sessions without landing or referrer
    are ``direct``, those from a host that has no channel ``other``.
    """
    raw = read_table(spark, tables_dir, "user_visit_action")
    sessions = _outcomes(act.readable_actions(raw, [*ses.SESSION_KEY, *PURCHASES]))
    landings = read_table(spark, tables_dir, "landing_log").groupBy("session_id") \
        .agg(F.min_by(F.struct("referrer"), F.struct("landing_time", "landing_id")).alias("landing")) \
        .select("session_id", F.col("landing.referrer").alias("referrer"))
    channels = read_table(spark, tables_dir, "referrer_channel")
    named = landings.withColumn("host", referrer_host("referrer")) \
        .join(broadcast_if_small(channels), "host", "left") \
        .select("session_id", F.when(F.col("referrer").rlike(r"[^\s\p{Z}]"), F.coalesce("channel", F.lit("other")))
                .alias("channel"))
    located = sessions.join(named, "session_id", "left") \
        .withColumn("channel", F.coalesce("channel", F.lit("direct")))
    return _conversion(located, "channel", "rate")


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of users' first visit and number of days since: how many of them are active again."""
    raw = read_table(spark, tables_dir, "user_visit_action")
    active = raw.select("user_id", F.to_date(parse_local_time("action_time")).alias("day")) \
        .where("day is not null").distinct()
    cohorts = active.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = cohorts.groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset")) \
        .agg(F.count(F.lit(1)).alias("active_users"))
    # All users of a cohort are active on its own day, so that count is the cohort's size.
    size = F.max(F.when(F.col("day_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_size", size) \
        .select("cohort_day", "day_offset", "cohort_size", "active_users",
                (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def peak_concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the largest number of sessions open in one second, and the first such second.

    Sessions are cut at midnight. Opened and closed sessions are added up per second first, so that a
    day has 86,400 rows at most, whatever the traffic.
    """
    raw = read_table(spark, tables_dir, "user_visit_action")
    sessions = ses.rollup_sessions(act.readable_actions(raw, ses.SESSION_KEY))
    days = F.sequence(F.to_date("start_time"), F.to_date("end_time"))
    parts = sessions.select("start_time", "end_time", F.explode(days).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")

    def second(time: str) -> F.Column:
        return F.timestamp_diff("SECOND", midnight, time)

    changes = F.array(
        F.struct(F.greatest(second("start_time"), F.lit(0)).alias("second"), F.lit(1).alias("change")),
        F.struct((second("end_time") + 1).alias("second"), F.lit(-1).alias("change")))
    changed = parts.select("day", F.inline(changes)).where(F.col("second") < DAY_SECONDS) \
        .groupBy("day", "second").agg(F.sum("change").alias("change"))
    running = Window.partitionBy("day").orderBy("second")
    peak = changed.withColumn("open", F.sum("change").over(running)).groupBy("day") \
        .agg(F.max(F.struct("open", -F.col("second"))).alias("peak"))
    time = F.timestamp_add("SECOND", -F.col("peak.col2"), midnight)
    return peak.select("day", F.col("peak.open").alias("peak_sessions"), time.alias("peak_time")) \
        .withColumn("peak_minute", F.substring(F.translate(F.col("peak_time").cast("string"), "-: ", ""), 1, 12))


def category_pair_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of categories, the sessions in which both were clicked.

    Sessions with the same categories are counted together before their pairs are listed, so the
    work follows the different sets of categories and not the sessions.
    """
    raw = read_table(spark, tables_dir, "user_visit_action").where(F.col("click_category_id") != -1)
    clicks = act.readable_actions(raw, [*ses.SESSION_KEY, "click_category_id"])
    sets = clicks.groupBy(*ses.SESSION_KEY).agg(F.array_sort(F.collect_set("click_category_id")).alias("ids")) \
        .where(F.size("ids") > 1).groupBy("ids").agg(F.count(F.lit(1)).alias("n"))
    firsts = sets.select("ids", "n", F.posexplode("ids").alias("place", "category_a"))
    return firsts.select("n", "category_a", F.explode(F.expr("slice(ids, place + 2, size(ids))")).alias("category_b")) \
        .groupBy("category_a", "category_b").agg(F.sum("n").alias("session_count"))


def credited_payments(payments: DataFrame, clicks: DataFrame, days: int) -> DataFrame:
    """Each payment (``user_id``, ``time``) with the ``adid`` of its user's last click before it.

    ``clicks`` has one row per ``user_id`` and ``time``. Clicks and payments meet in one window per
    user and hour; the last click of earlier hours comes from a table with one row per hour, so
    a user with very many clicks is spread over many tasks.
    """
    click = F.struct("time", "adid").alias("click")
    hour = F.date_trunc("hour", "time").alias("hour")
    per_hour = clicks.groupBy("user_id", hour).agg(F.max(F.struct("time", "adid")).alias("last"))
    events = clicks.select("user_id", hour, "time", F.lit(False).alias("paid"), click) \
        .unionByName(payments.select("user_id", hour, "time", F.lit(True).alias("paid")), allowMissingColumns=True)
    within = Window.partitionBy("user_id", "hour").orderBy("time", "paid")
    recent = events.withColumn("recent", F.last("click", ignorenulls=True).over(within)).where("paid")
    hours = per_hour.unionByName(payments.select("user_id", hour).distinct(), allowMissingColumns=True) \
        .groupBy("user_id", "hour").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("carried", F.last("last", ignorenulls=True).over(earlier)).drop("last")
    last = F.coalesce("recent", "carried")
    return recent.join(carried, ["user_id", "hour"]).select("user_id", "time", last.alias("last")) \
        .where(F.timestamp_diff("MICROSECOND", F.col("last.time"), F.col("time")) <= days * DAY_SECONDS * 1_000_000) \
        .select("user_id", "time", F.col("last.adid").alias("adid"))


def ad_payment_attribution(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per ad: its clicks, and the payments whose user clicked it last, at most ``days`` days before."""
    raw = read_table(spark, tables_dir, "ad_click_log").distinct()
    per_user = raw.groupBy("adid", "user_id").agg(F.count(F.lit(1)).alias("n"))
    ads = per_user.groupBy("adid").agg(F.sum("n").alias("click_count"), F.count(F.lit(1)).alias("user_count"))
    clicks = raw.groupBy("user_id", epoch_millis_to_utc_ntz("timestamp").alias("time")).agg(F.min("adid").alias("adid"))
    actions = read_table(spark, tables_dir, "user_visit_action").where("pay_product_ids is not null")
    payments = act.readable_actions(actions, ["user_id"]).select("user_id", F.col("action_time").alias("time"))
    credited = credited_payments(payments, clicks, int(days)).groupBy("adid", "user_id") \
        .agg(F.count(F.lit(1)).alias("n")).groupBy("adid") \
        .agg(F.sum("n").alias("pay_count"), F.count(F.lit(1)).alias("paying_users"))
    return ads.join(credited, "adid", "left").na.fill(0, ["pay_count", "paying_users"]) \
        .select("adid", "click_count", "user_count", "pay_count", "paying_users",
                (F.col("pay_count") / F.col("click_count")).alias("pay_rate"))


def _favourite(choices: DataFrame, value: str, name: str) -> DataFrame:
    """Per user, the ``value`` that most rows have; the smallest of several."""
    counts = choices.groupBy("user_id", value).agg(F.count(F.lit(1)).alias("n"))
    most = counts.groupBy("user_id").agg(F.max("n").alias("n"))
    return counts.join(most, ["user_id", "n"]).groupBy("user_id").agg(F.min(value).alias(name))


def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per registered user: master data, site behaviour, favourites and ad clicks."""
    raw = read_table(spark, tables_dir, "user_visit_action")
    actions = act.readable_actions(raw, ["session_id", "user_id", "search_keyword", "click_category_id",
                                         "click_product_id", *PURCHASES])
    # Counted per session and day first, so that no user's rows are expanded for the distinct counts.
    parts = actions.groupBy("user_id", "session_id", F.to_date("action_time").alias("day")).agg(
        F.max("action_time").alias("last"),
        F.count_if((F.col("click_category_id") != -1) | (F.col("click_product_id") != -1)).alias("clicks"),
        F.count_if(F.col("order_product_ids").isNotNull()).alias("orders"),
        F.count_if(F.col("pay_product_ids").isNotNull()).alias("payments"))
    behaviour = parts.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("session_count"), F.count_distinct("day").alias("active_days"),
        F.max("last").alias("last_action_time"), F.sum("clicks").alias("click_count"),
        F.sum("orders").alias("order_count"), F.sum("payments").alias("pay_count"))
    categories = _favourite(actions.where(F.col("click_category_id") != -1), "click_category_id",
                            "favourite_category_id")
    searches = actions.where("search_keyword is not null") \
        .select("user_id", fold_keyword("search_keyword").alias("keyword")).where("keyword is not null")
    keywords = _favourite(searches, "keyword", "favourite_keyword")
    clicks = read_table(spark, tables_dir, "ad_click_log").distinct() \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("ad_click_count"))
    out = read_table(spark, tables_dir, "user_info").select("user_id", *ses.PROFILE_COLUMNS)
    for part in (behaviour, categories, keywords, clicks):
        out = out.join(part, "user_id", "left")
    return out.na.fill(0, ["session_count", "active_days", "click_count", "order_count", "pay_count",
                           "ad_click_count"])


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their names.

_SESSIONS_SQL = f"""
a AS ({READABLE_ACTIONS_SQL}),
s AS (SELECT session_id, user_id, min(action_time) AS start_time, max(action_time) AS end_time,
             arg_min(page_id, (action_time, action_id)) AS first_page,
             bool_or(order_product_ids IS NOT NULL) AS ordered, bool_or(pay_product_ids IS NOT NULL) AS paid
      FROM a GROUP BY 1, 2)"""

SESSION_FUNNEL_BY_ENTRY_PAGE_SQL = f"""WITH {_SESSIONS_SQL}
SELECT first_page, count(*) AS session_count, count(*) FILTER (ordered) AS order_sessions,
       count(*) FILTER (paid) AS pay_sessions, count(*) FILTER (ordered) / count(*) AS order_share,
       count(*) FILTER (paid) / count(*) AS pay_share
FROM s GROUP BY 1"""

CHANNEL_CONVERSION_SQL = rf"""WITH {_SESSIONS_SQL},
l AS (SELECT session_id, referrer FROM landing_log
      QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY landing_time, landing_id) = 1),
h AS (SELECT *, CASE WHEN strpos(referrer, '://') > 0 THEN regexp_replace(lower(regexp_extract(
             substr(referrer, strpos(referrer, '://') + 3), '^[^/?#:]*')), '^www\.', '') END AS host FROM l),
c AS (SELECT s.*, CASE WHEN h.referrer IS NULL OR regexp_full_match(h.referrer, '[\s\p{{Z}}]*') THEN 'direct'
                       ELSE coalesce(r.channel, 'other') END AS channel
      FROM s LEFT JOIN h USING (session_id) LEFT JOIN referrer_channel r USING (host))
SELECT channel, count(*) AS session_count, count(*) FILTER (ordered) AS order_sessions,
       count(*) FILTER (paid) AS pay_sessions, count(*) FILTER (ordered) / count(*) AS order_rate,
       count(*) FILTER (paid) / count(*) AS pay_rate
FROM c GROUP BY 1"""

USER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST(action_time AS DATE) AS day FROM ({READABLE_ACTIONS_SQL})),
c AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM a),
n AS (SELECT cohort_day, count(DISTINCT user_id) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_offset, cohort_size, count(*) AS active_users,
       count(*) / cohort_size AS retention
FROM c JOIN n USING (cohort_day) GROUP BY 1, 2, 3"""

PEAK_CONCURRENT_SESSIONS_SQL = f"""WITH {_SESSIONS_SQL},
e AS (SELECT start_time AS t, 1 AS c FROM s UNION ALL SELECT end_time + INTERVAL 1 SECOND, -1 FROM s
      UNION ALL SELECT d, 0 FROM (SELECT DISTINCT unnest(generate_series(date_trunc('day', start_time),
                                          end_time, INTERVAL 1 DAY)) AS d FROM s)),
r AS (SELECT t, sum(sum(c)) OVER (ORDER BY t) AS open FROM e GROUP BY t)
SELECT CAST(t AS DATE) AS day, CAST(open AS BIGINT) AS peak_sessions, t AS peak_time,
       strftime(t, '%Y%m%d%H%M') AS peak_minute
FROM r WHERE open > 0 QUALIFY row_number() OVER (PARTITION BY CAST(t AS DATE) ORDER BY open DESC, t) = 1"""

CATEGORY_PAIR_AFFINITY_SQL = f"""
WITH c AS (SELECT DISTINCT session_id, user_id, click_category_id AS id FROM ({READABLE_ACTIONS_SQL})
           WHERE click_category_id <> -1)
SELECT a.id AS category_a, b.id AS category_b, count(*) AS session_count
FROM c a JOIN c b ON a.session_id = b.session_id AND a.user_id = b.user_id AND a.id < b.id GROUP BY 1, 2"""

AD_PAYMENT_ATTRIBUTION_SQL = f"""
WITH k AS (SELECT DISTINCT * FROM ad_click_log),
c AS (SELECT user_id, make_timestamp(timestamp * 1000) AS click_time, min(adid) AS adid FROM k GROUP BY 1, 2),
p AS (SELECT action_id, user_id, action_time FROM ({READABLE_ACTIONS_SQL}) WHERE pay_product_ids IS NOT NULL),
m AS (SELECT p.user_id, c.adid FROM p ASOF JOIN c ON p.user_id = c.user_id AND p.action_time >= c.click_time
      WHERE p.action_time - c.click_time <= INTERVAL 7 DAY),
n AS (SELECT adid, count(*) AS pay_count, count(DISTINCT user_id) AS paying_users FROM m GROUP BY 1),
a AS (SELECT adid, count(*) AS click_count, count(DISTINCT user_id) AS user_count FROM k GROUP BY 1)
SELECT adid, click_count, user_count, coalesce(pay_count, 0) AS pay_count,
       coalesce(paying_users, 0) AS paying_users, coalesce(pay_count, 0) / click_count AS pay_rate
FROM a LEFT JOIN n USING (adid)"""

# All columns of the profile but the favourite keyword, whose folding has no counterpart in this dialect.
USER_PROFILE_SQL = f"""
WITH a AS ({READABLE_ACTIONS_SQL}),
b AS (SELECT user_id, count(DISTINCT session_id) AS session_count,
             count(DISTINCT CAST(action_time AS DATE)) AS active_days, max(action_time) AS last_action_time,
             count(*) FILTER (click_category_id <> -1 OR click_product_id <> -1) AS click_count,
             count(*) FILTER (order_product_ids IS NOT NULL) AS order_count,
             count(*) FILTER (pay_product_ids IS NOT NULL) AS pay_count FROM a GROUP BY 1),
n AS (SELECT user_id, click_category_id, count(*) AS n FROM a WHERE click_category_id <> -1 GROUP BY 1, 2),
f AS (SELECT user_id, click_category_id AS favourite_category_id FROM n
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, click_category_id) = 1),
c AS (SELECT user_id, count(*) AS ad_click_count FROM (SELECT DISTINCT * FROM ad_click_log) GROUP BY 1)
SELECT u.user_id, age, professional, city, sex, coalesce(session_count, 0) AS session_count,
       coalesce(active_days, 0) AS active_days, last_action_time, coalesce(click_count, 0) AS click_count,
       coalesce(order_count, 0) AS order_count, coalesce(pay_count, 0) AS pay_count, favourite_category_id,
       coalesce(ad_click_count, 0) AS ad_click_count
FROM user_info u LEFT JOIN b USING (user_id) LEFT JOIN f USING (user_id) LEFT JOIN c USING (user_id)
"""
