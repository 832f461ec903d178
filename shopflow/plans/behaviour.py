"""Category, product, page and area analytics over filtered sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import product_status as decode_status
from shopflow.functions.columns import status_label, text_items
from shopflow.operators import actions as act
from shopflow.operators import ranking
from shopflow.operators import sequence as seq
from shopflow.operators import sessions as ses
from shopflow.operators.joins import broadcast_if_small
from shopflow.operators.recommend import recommended_products
from shopflow.plans.actions import READABLE_ACTIONS_SQL
from shopflow.plans.sessions import SESSION_FILTER_SQL, kept_actions
from shopflow.sources.tables import read_table

_INT = "S" + "9" * 19


def _distinct_ids(list_col: str) -> F.Column:
    items = F.transform(text_items(list_col), lambda x: F.try_to_number(x, F.lit(_INT)).try_cast("bigint"))
    return F.array_distinct(F.filter(items, lambda x: x.isNotNull()))


def item_events(actions: DataFrame, item: str) -> DataFrame:
    """(session, user, item id, kind) for every click, order and payment of an item.

    ``item`` is ``category`` or ``product``. A click gives one event unless its id is
    -1; an order or payment gives one event per distinct id of its list.
    """
    click = F.col(f"click_{item}_id")
    events = F.concat(
        F.when(click != -1, F.array(F.struct(click.alias("id"), F.lit("click").alias("kind"))))
        .otherwise(F.array().cast(f"array<struct<id:bigint,kind:string>>")),
        F.transform(F.coalesce(_distinct_ids(f"order_{item}_ids"), F.array().cast("array<bigint>")),
                    lambda x: F.struct(x.alias("id"), F.lit("order").alias("kind"))),
        F.transform(F.coalesce(_distinct_ids(f"pay_{item}_ids"), F.array().cast("array<bigint>")),
                    lambda x: F.struct(x.alias("id"), F.lit("pay").alias("kind"))))
    return actions.select(*ses.SESSION_KEY, F.inline(events))


def item_counts_per_session(actions: DataFrame, item: str) -> DataFrame:
    """Click, order and pay counts per (session, item): the pre-aggregate before joins."""
    kind = F.col("kind")
    return item_events(actions, item).groupBy(*ses.SESSION_KEY, "id").agg(
        F.count_if(kind == "click").alias("click_count"),
        F.count_if(kind == "order").alias("order_count"),
        F.count_if(kind == "pay").alias("pay_count"))


def _kept_item_counts(spark, tables_dir, item, start_date=None, end_date=None, **filters):
    columns = [f"click_{item}_id", f"order_{item}_ids", f"pay_{item}_ids"]
    return item_counts_per_session(kept_actions(spark, tables_dir, columns, start_date, end_date, **filters), item)


def _top_items(per_session: DataFrame, item: str, n: int) -> DataFrame:
    totals = per_session.groupBy("id").agg(F.sum("click_count").alias("click_count"),
                                           F.sum("order_count").alias("order_count"),
                                           F.sum("pay_count").alias("pay_count")) \
        .where((F.col("click_count") + F.col("order_count") + F.col("pay_count")) > 0)
    order = [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("id")]
    top = ranking.top_k(totals, n, order)
    return top.select(F.col("rank").cast("int"), F.col("id").alias(f"{item}_id"),
                      "click_count", "order_count", "pay_count")


def top_categories(spark: SparkSession, tables_dir: str, n: int = 10, start_date=None,
                   end_date=None, start_age=20, end_age=50, **filters) -> DataFrame:
    """The ten categories of filtered sessions with most clicks, then orders, then payments."""
    per_session = _kept_item_counts(spark, tables_dir, "category", start_date, end_date,
                                    start_age=start_age, end_age=end_age, **filters)
    return _top_items(per_session, "category", n)


def top_products(spark: SparkSession, tables_dir: str, n: int = 10, start_date=None,
                 end_date=None, start_age=20, end_age=50, **filters) -> DataFrame:
    """The ten products of filtered sessions with most clicks, then orders, then payments."""
    per_session = _kept_item_counts(spark, tables_dir, "product", start_date, end_date,
                                    start_age=start_age, end_age=end_age, **filters)
    return _top_items(per_session, "product", n)


def top_category_sessions(spark: SparkSession, tables_dir: str, n_categories: int = 10,
                          n_sessions: int = 10, start_date=None, end_date=None, start_age=20,
                          end_age=50, **filters) -> DataFrame:
    """For each top category, the sessions that clicked it most."""
    per_session = _kept_item_counts(spark, tables_dir, "category", start_date, end_date,
                                    start_age=start_age, end_age=end_age, **filters)
    top = _top_items(per_session, "category", n_categories).select(F.col("category_id").alias("id"))
    # At most n_categories rows: a bounded broadcast.
    clicks = per_session.join(F.broadcast(top), "id").where(F.col("click_count") > 0)
    ranked = ranking.top_k_per_group(clicks, ["id"], n_sessions,
                                     [F.desc("click_count"), F.asc("session_id"), F.asc("user_id")])
    return ranked.select(F.col("id").alias("category_id"), "session_id", "user_id",
                         "click_count", F.col("rank").cast("int"))


def page_conversion(spark: SparkSession, tables_dir: str,
                    flow: Sequence[int] | str = (1, 2, 3, 4, 5, 6, 7), start_date=None,
                    end_date=None, start_age=20, end_age=50, **filters) -> DataFrame:
    """Single-hop conversion along a page flow: hops a->b over views of a."""
    if isinstance(flow, str):
        flow = [int(p) for p in flow.split(",") if p.strip()]
    flow = [int(p) for p in flow]
    hops = list(dict.fromkeys(zip(flow, flow[1:])))
    actions = kept_actions(spark, tables_dir, ["page_id"], start_date, end_date, start_age=start_age,
                           end_age=end_age, **filters)
    linked = seq.with_previous(actions.select(*ses.SESSION_KEY, "action_time", "action_id", "page_id"), ses.SESSION_KEY,
                               ["action_time", "action_id"], ["page_id"], seq.minute_chunk("action_time", 10))
    # One small count by pair of pages gives both hops and views, so the log is read once.
    sides = F.array(F.struct(F.col("prev_page_id").alias("from_page"), F.col("page_id").alias("next")),
                    F.struct(F.col("page_id").alias("from_page"), F.lit(None).cast("bigint").alias("next")))
    counts = linked.groupBy("prev_page_id", "page_id").agg(F.count(F.lit(1)).alias("n")) \
        .select("n", F.inline(sides)).groupBy("from_page") \
        .agg(F.sum(F.when(F.col("next").isNull(), F.col("n"))).alias("views"),
             F.collect_list(F.when(F.col("next").isNotNull(), F.struct("next", "n"))).alias("followed"))
    spark_hops = spark.createDataFrame(hops, "from_page bigint, to_page bigint")
    out = spark_hops.join(counts, "from_page", "left") \
        .withColumn("hop_count", F.get(F.filter("followed", lambda x: x["next"] == F.col("to_page")), 0)["n"])
    hop_count = F.coalesce("hop_count", F.lit(0)).cast("bigint")
    view_count = F.coalesce("views", F.lit(0)).cast("bigint")
    return out.select("from_page", "to_page", hop_count.alias("hop_count"),
                      view_count.alias("views"),
                      F.try_divide(hop_count.cast("double"), F.nullif(view_count, F.lit(0)))
                      .alias("rate"))


def page_flow_funnel(spark: SparkSession, tables_dir: str, flow: Sequence[int] | str = (1, 2, 3, 4, 5, 6, 7),
                     start_date=None, end_date=None, start_age=20, end_age=50, **filters) -> DataFrame:
    """How many sessions get how far through a page flow, with other pages in between."""
    flow = [int(p) for p in (flow.split(",") if isinstance(flow, str) else flow) if str(p).strip()]
    actions = kept_actions(spark, tables_dir, ["page_id"], start_date, end_date, start_age=start_age,
                           end_age=end_age, **filters)
    reached = seq.steps_reached(actions, ses.SESSION_KEY, ["action_time", "action_id"], "page_id", flow,
                                seq.minute_chunk("action_time"))
    counts = reached.groupBy("reached").agg(F.count(F.lit(1)).alias("n"))
    steps = spark.createDataFrame([(i, p) for i, p in enumerate(flow, 1)], "step int, page_id bigint")
    per_step = steps.join(F.broadcast(counts), F.col("reached") >= F.col("step"), "left") \
        .groupBy("step", "page_id").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("session_count"))
    order = Window.orderBy("step")  # a row for each page of the flow

    def rate(divisor):
        return F.try_divide(F.col("session_count").cast("double"), F.nullif(divisor, F.lit(0)))

    return per_step.select("step", "page_id", "session_count",
                           rate(F.lag("session_count").over(order)).alias("step_rate"),
                           rate(F.first("session_count").over(order)).alias("total_rate"))


def product_recommendations(spark: SparkSession, tables_dir: str, end_date="2026-03-24", n: int = 10) -> DataFrame:
    """The ``n`` products each user will most likely click, learned from clicks filed before ``end_date``."""
    clicks = read_table(spark, tables_dir, "user_visit_action") \
        .where((F.col("date") < act.date_text(end_date)) & (F.col("click_product_id") != -1)) \
        .select("action_id", "user_id", F.col("click_product_id").alias("product_id")).distinct()
    return recommended_products(clicks.drop("action_id"), n)


def product_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's operating status decoded from its JSON extra information."""
    products = read_table(spark, tables_dir, "product_info")
    status = decode_status("extend_info")
    return products.select("product_id", "product_name", status.alias("product_status"),
                           status_label(status).alias("status_label"))


def area_top_products(spark: SparkSession, tables_dir: str, n: int = 3, start_date=None,
                      end_date=None) -> DataFrame:
    """Top clicked products per area, with name, status and the cities of the clicks."""
    raw = read_table(spark, tables_dir, "user_visit_action") \
        .where(F.col("click_product_id") != -1)
    clicks = act.readable_actions(raw, ["city_id", "click_product_id"], start_date, end_date)
    # The city table is a dimension (one row per city): broadcast after a size check.
    cities = broadcast_if_small(read_table(spark, tables_dir, "city_info")
                                .select("city_id", "city_name", "area"))
    located = clicks.join(cities, "city_id")
    counts = located.groupBy("area", F.col("click_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("click_count"),
        F.array_sort(F.collect_set("city_name")).alias("city_names"))
    top = ranking.top_k_per_group(counts, ["area"], n,
                                  [F.desc("click_count"), F.asc("product_id")])
    # At most n rows per area: the product table is joined to this bounded set.
    products = read_table(spark, tables_dir, "product_info")
    named = products.join(F.broadcast(top.select("product_id").distinct()), "product_id") \
        .select("product_id", "product_name",
                decode_status("extend_info").alias("product_status"))
    return top.join(named, "product_id", "left").select(
        "area", F.col("rank").cast("int"), "product_id", "click_count", "product_name",
        "product_status", "city_names")


def category_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: clicks, orders, payments, click-to-order and order-to-pay rates."""
    actions = act.readable_actions(read_table(spark, tables_dir, "user_visit_action"), [
        "session_id", "user_id", "click_category_id", "order_category_ids", "pay_category_ids"])
    kind = F.col("kind")
    counts = item_events(actions, "category").groupBy(F.col("id").alias("category_id")).agg(
        F.count_if(kind == "click").alias("click_count"),
        F.count_if(kind == "order").alias("order_count"),
        F.count_if(kind == "pay").alias("pay_count"))

    def rate(a: str, b: str) -> F.Column:
        return F.try_divide(F.col(a).cast("double"), F.nullif(F.col(b), F.lit(0)))

    return counts.select("category_id", "click_count", "order_count", "pay_count",
                         rate("order_count", "click_count").alias("order_rate"),
                         rate("pay_count", "order_count").alias("pay_rate"))


def area_category_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks for every (area, clicked category) pair, zero where there were none."""
    raw = read_table(spark, tables_dir, "user_visit_action").where(F.col("click_category_id") != -1)
    clicks = act.readable_actions(raw, ["city_id", "click_category_id"])
    city = read_table(spark, tables_dir, "city_info").select("city_id", "area")
    counts = clicks.join(broadcast_if_small(city), "city_id") \
        .groupBy("area", F.col("click_category_id").alias("category_id")) \
        .agg(F.count(F.lit(1)).alias("click_count"))
    categories = clicks.select(F.col("click_category_id").alias("category_id")).distinct()
    # One row holding the list of areas (a fixed dimension), attached to each category
    # and exploded: every pair is produced once, without a pairwise join.
    areas = city.agg(F.array_sort(F.collect_set("area")).alias("areas"))
    grid = categories.crossJoin(F.broadcast(areas)).select(F.explode("areas").alias("area"),
                                                           "category_id")
    return grid.join(counts, ["area", "category_id"], "left").select(
        "area", "category_id", F.coalesce("click_count", F.lit(0)).cast("bigint")
        .alias("click_count"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their
# names. Tests compare the jobs above with them.


def _ids_sql(col: str) -> str:
    trimmed = (f"list_filter(list_transform(string_split({col}, ','), "
               r"lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), lambda x: x <> '')")
    return (f"list_distinct(list_filter(list_transform({trimmed}, "
            f"lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL))")


def _events_sql(item: str, source: str) -> str:
    return f"""
  SELECT session_id, user_id, click_{item}_id AS id, 'click' AS kind FROM {source}
  WHERE click_{item}_id <> -1
  UNION ALL SELECT session_id, user_id, unnest({_ids_sql(f"order_{item}_ids")}) AS id, 'order'
  FROM {source} WHERE order_{item}_ids IS NOT NULL
  UNION ALL SELECT session_id, user_id, unnest({_ids_sql(f"pay_{item}_ids")}) AS id, 'pay'
  FROM {source} WHERE pay_{item}_ids IS NOT NULL"""


def _kept_counts_sql(item: str) -> str:
    return f"""
k AS (SELECT session_id, user_id FROM ({SESSION_FILTER_SQL})),
a AS (SELECT r.* FROM ({READABLE_ACTIONS_SQL}) r SEMI JOIN k USING (session_id, user_id)),
ev AS ({_events_sql(item, "a")}),
per AS (SELECT session_id, user_id, id, count(*) FILTER (kind = 'click') AS click_count,
               count(*) FILTER (kind = 'order') AS order_count,
               count(*) FILTER (kind = 'pay') AS pay_count FROM ev GROUP BY ALL),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, id)
              AS INTEGER) AS rank, id, click_count, order_count, pay_count
  FROM (SELECT id, CAST(sum(click_count) AS BIGINT) AS click_count,
               CAST(sum(order_count) AS BIGINT) AS order_count,
               CAST(sum(pay_count) AS BIGINT) AS pay_count FROM per GROUP BY id)
  WHERE click_count + order_count + pay_count > 0
  QUALIFY rank <= 10)"""


TOP_CATEGORIES_SQL = f"""WITH {_kept_counts_sql("category")}
SELECT rank, id AS category_id, click_count, order_count, pay_count FROM top"""

TOP_PRODUCTS_SQL = f"""WITH {_kept_counts_sql("product")}
SELECT rank, id AS product_id, click_count, order_count, pay_count FROM top"""

TOP_CATEGORY_SESSIONS_SQL = f"""WITH {_kept_counts_sql("category")}
SELECT p.id AS category_id, session_id, user_id, p.click_count,
       CAST(row_number() OVER (PARTITION BY p.id ORDER BY p.click_count DESC, session_id, user_id)
            AS INTEGER) AS rank
FROM per p JOIN top t ON p.id = t.id WHERE p.click_count > 0
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY p.click_count DESC, session_id, user_id) <= 10"""

CATEGORY_FUNNEL_SQL = f"""
WITH a AS ({READABLE_ACTIONS_SQL}), ev AS ({_events_sql("category", "a")}),
c AS (SELECT id AS category_id, count(*) FILTER (kind = 'click') AS click_count,
             count(*) FILTER (kind = 'order') AS order_count,
             count(*) FILTER (kind = 'pay') AS pay_count FROM ev GROUP BY 1)
SELECT category_id, click_count, order_count, pay_count,
       CASE WHEN click_count = 0 THEN NULL ELSE order_count / click_count END AS order_rate,
       CASE WHEN order_count = 0 THEN NULL ELSE pay_count / order_count END AS pay_rate
FROM c
"""

AREA_CATEGORY_GRID_SQL = f"""
WITH a AS ({READABLE_ACTIONS_SQL}),
c AS (SELECT DISTINCT click_category_id AS category_id FROM a WHERE click_category_id <> -1),
ar AS (SELECT DISTINCT area FROM city_info),
n AS (SELECT ci.area, a.click_category_id AS category_id, count(*) AS n
      FROM a JOIN city_info ci USING (city_id) WHERE a.click_category_id <> -1 GROUP BY 1, 2)
SELECT ar.area, c.category_id, CAST(coalesce(n.n, 0) AS BIGINT) AS click_count
FROM ar CROSS JOIN c LEFT JOIN n ON n.area = ar.area AND n.category_id = c.category_id
"""

PRODUCT_STATUS_EXPR_SQL = """(CASE WHEN json_valid(extend_info) AND json_type(extend_info) = 'OBJECT' THEN
  CASE WHEN json_type(extend_info, '$.product_status') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            AND CAST(json_extract(extend_info, '$.product_status') AS DOUBLE) IN (0, 1)
       THEN CAST(CAST(json_extract(extend_info, '$.product_status') AS DOUBLE) AS INTEGER)
       WHEN json_type(extend_info, '$.product_status') = 'VARCHAR'
            AND json_extract_string(extend_info, '$.product_status') IN ('0', '1')
       THEN CAST(json_extract_string(extend_info, '$.product_status') AS INTEGER) END END)"""

PRODUCT_STATUS_SQL = f"""
SELECT product_id, product_name, {PRODUCT_STATUS_EXPR_SQL} AS product_status,
       CASE {PRODUCT_STATUS_EXPR_SQL} WHEN 0 THEN 'self-operated' WHEN 1 THEN 'third-party' END
       AS status_label
FROM product_info
"""

AREA_TOP_PRODUCTS_SQL = f"""
WITH a AS ({READABLE_ACTIONS_SQL}),
l AS (SELECT ci.area, ci.city_name, a.click_product_id AS product_id
      FROM a JOIN city_info ci USING (city_id) WHERE a.click_product_id <> -1),
c AS (SELECT area, product_id, count(*) AS click_count,
             list_sort(list_distinct(list(city_name))) AS city_names FROM l GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id)
                     AS INTEGER) AS rank FROM c QUALIFY rank <= 3)
SELECT area, rank, product_id, click_count, p.product_name,
       {PRODUCT_STATUS_EXPR_SQL.replace("extend_info", "p.extend_info")} AS product_status, city_names
FROM r LEFT JOIN product_info p USING (product_id)
"""

PAGE_CONVERSION_SQL = f"""
WITH k AS (SELECT session_id, user_id FROM ({SESSION_FILTER_SQL})),
a AS (SELECT r.* FROM ({READABLE_ACTIONS_SQL}) r SEMI JOIN k USING (session_id, user_id)),
l AS (SELECT page_id, lag(page_id) OVER (PARTITION BY session_id, user_id
                                          ORDER BY action_time, action_id) AS prev FROM a),
f AS (SELECT * FROM (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)) t(from_page, to_page)),
h AS (SELECT prev AS from_page, page_id AS to_page, count(*) AS n FROM l GROUP BY 1, 2),
v AS (SELECT page_id AS from_page, count(*) AS views FROM a GROUP BY 1)
SELECT CAST(f.from_page AS BIGINT) AS from_page, CAST(f.to_page AS BIGINT) AS to_page,
       CAST(coalesce(h.n, 0) AS BIGINT) AS hop_count, CAST(coalesce(v.views, 0) AS BIGINT) AS views,
       CASE WHEN coalesce(v.views, 0) = 0 THEN NULL ELSE coalesce(h.n, 0) / v.views END AS rate
FROM f LEFT JOIN h ON h.from_page = f.from_page AND h.to_page = f.to_page
LEFT JOIN v ON v.from_page = f.from_page
"""
