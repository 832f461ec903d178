"""Retail sales jobs over order headers (tbstock), lines (tbstockdetail) and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import parse_loose_date, trim_space
from shopflow.operators import ranking
from shopflow.operators.joins import broadcast_if_small
from shopflow.sources.tables import read_table

MONEY = "decimal(18,2)"


def distinct_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order headers; a repeated header is an identical copy, so it counts once."""
    return read_table(spark, tables_dir, "tbstock").distinct()


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines; a repeated (ordernumber, rownum) line is an identical copy."""
    return read_table(spark, tables_dir, "tbstockdetail").distinct()


def money(c: str) -> F.Column:
    """A double amount as exact money: rounded half-up to cents, decimal(18,2)."""
    return F.round(F.col(c).cast("decimal(38,6)"), 2).cast(MONEY)


def sales_lines_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order lines with their header's date and store, flagged when headerless."""
    headers = distinct_headers(spark, tables_dir).select(
        "ordernumber", parse_loose_date("dateid").alias("order_date"),
        F.upper(trim_space("locationid")).alias("locationid"), F.lit(True).alias("has_header"))
    lines = distinct_lines(spark, tables_dir)
    joined = lines.join(headers, "ordernumber", "left")
    return joined.select("ordernumber", "rownum", "itemid", "number",
                         money("price").alias("price"), money("amount").alias("amount"),
                         "order_date", "locationid",
                         F.coalesce("has_header", F.lit(False)).alias("has_header"))


def store_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and month: orders, sales, returns, and growth over the same month a year before."""
    lines = sales_lines_conform(spark, tables_dir).where("has_header and order_date is not null")
    orders = lines.groupBy("locationid", F.trunc("order_date", "month").alias("month"), "ordernumber").agg(
        F.sum("amount").alias("amount"), F.sum(F.when(F.col("amount") < 0, F.col("amount"))).alias("returned"))
    months = orders.groupBy("locationid", "month").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").cast(MONEY).alias("amount"),
        F.coalesce(F.sum("returned"), F.lit(0)).cast(MONEY).alias("return_amount"))
    # A store has one row per month, so the row of a year before lies in a small window.
    year_before = Window.partitionBy("locationid") \
        .orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12)
    last = F.col("last_year_amount")
    return months.withColumn("last_year_amount", F.first("amount").over(year_before)) \
        .withColumn("growth", F.when(last > 0, (F.col("amount") - last).cast("double") / last.cast("double")))


def orphan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose order has no header: set aside for audit."""
    return sales_lines_conform(spark, tables_dir).where(~F.col("has_header"))


def dated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with their header joined and the calendar year of the order date.

    Lines without a header, with an unreadable date or on a day missing from the
    calendar drop out. The calendar has one row per day; it is broadcast after a size
    check.
    """
    headers = distinct_headers(spark, tables_dir).select(
        "ordernumber", parse_loose_date("dateid").alias("order_date")) \
        .where(F.col("order_date").isNotNull())
    calendar = read_table(spark, tables_dir, "tbdate").select(
        parse_loose_date("dateid").alias("order_date"), "theyear")
    lines = distinct_lines(spark, tables_dir)
    return lines.join(headers, "ordernumber").join(broadcast_if_small(calendar), "order_date") \
        .select("ordernumber", "rownum", "itemid", "number", money("amount").alias("amount"),
                "theyear")


def sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: order lines, distinct orders and the summed amount."""
    return dated_lines(spark, tables_dir).groupBy("theyear").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("ordernumber").alias("order_count"),
        F.sum("amount").cast(MONEY).alias("amount"))


def max_order_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the total of the largest order."""
    orders = dated_lines(spark, tables_dir).groupBy("theyear", "ordernumber") \
        .agg(F.sum("amount").alias("total"))
    return orders.groupBy("theyear").agg(F.max("total").cast(MONEY).alias("max_order_amount")) \
        .where(F.col("max_order_amount").isNotNull())


def best_item_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the item(s) with the largest sales amount, ties kept."""
    items = dated_lines(spark, tables_dir).groupBy("theyear", "itemid") \
        .agg(F.sum("amount").cast(MONEY).alias("amount")).where(F.col("amount").isNotNull())
    return ranking.rows_at_group_max(items, ["theyear"], "amount")


def best_item_by_year_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the item(s) with the largest quantity sold, ties kept."""
    items = dated_lines(spark, tables_dir).groupBy("theyear", "itemid") \
        .agg(F.sum("number").cast("bigint").alias("quantity"))
    return ranking.rows_at_group_max(items, ["theyear"], "quantity")


def global_sales_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, orders, quantity and amount over the whole line file."""
    lines = distinct_lines(spark, tables_dir)
    return lines.agg(F.count(F.lit(1)).alias("line_count"),
                     F.count_distinct("ordernumber").alias("order_count"),
                     F.sum("number").cast("bigint").alias("total_number"),
                     F.sum(money("amount")).cast(MONEY).alias("total_amount"))


def orders_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order headers that have no line."""
    lines = read_table(spark, tables_dir, "tbstockdetail").select("ordernumber")
    return distinct_headers(spark, tables_dir).join(lines, "ordernumber", "left_anti") \
        .select("ordernumber", "locationid", parse_loose_date("dateid").alias("order_date"))


def calendar_days(first: str, last: str) -> F.Column:
    return F.explode(F.sequence(F.col(first), F.col(last)))


def calendar_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten-column sales calendar, one row per day from the first to the last order."""
    dates = distinct_headers(spark, tables_dir).select(parse_loose_date("dateid").alias("d"))
    span = dates.agg(F.min("d").alias("first"), F.max("d").alias("last")) \
        .where(F.col("first").isNotNull())
    days = span.select(calendar_days("first", "last").alias("d"))
    d = F.col("d")
    day = F.dayofmonth(d)
    return days.select(
        F.date_format(d, "yyyy-M-d").alias("dateid"),
        (F.year(d) * 100 + F.month(d)).alias("years"),
        F.year(d).alias("theyear"), F.month(d).alias("month"), day.alias("day"),
        (F.weekday(d) + 1).alias("weekday"), F.weekofyear(d).alias("week"),
        F.quarter(d).alias("quarter"),
        F.when(day <= 10, 1).when(day <= 20, 2).otherwise(3).alias("period"),
        F.when(day <= 15, 1).otherwise(2).alias("halfmonth"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their
# names. Tests compare the jobs above with them.

def _date_sql(col: str) -> str:
    return (rf"CASE WHEN regexp_full_match({col}, '\d{{4}}-\d{{1,2}}-\d{{1,2}}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END")


# Leading or trailing white space, Unicode spaces included (RE2 syntax).
_TRIM_PATTERN = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

_DATED_LINES_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM tbstock), l AS (SELECT DISTINCT * FROM tbstockdetail),
d AS (SELECT {_date_sql("dateid")} AS order_date, theyear FROM tbdate),
dl AS (SELECT l.ordernumber, l.itemid, l.number, CAST(l.amount AS DECIMAL(18,2)) AS amount,
              d.theyear
       FROM l JOIN h USING (ordernumber) JOIN d ON d.order_date = {_date_sql("h.dateid")})
"""

SALES_BY_YEAR_SQL = _DATED_LINES_SQL + """
SELECT theyear, count(*) AS line_count, count(DISTINCT ordernumber) AS order_count,
       CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM dl GROUP BY theyear
"""

MAX_ORDER_BY_YEAR_SQL = _DATED_LINES_SQL + """
SELECT theyear, CAST(max(total) AS DECIMAL(18,2)) AS max_order_amount
FROM (SELECT theyear, ordernumber, sum(amount) AS total FROM dl GROUP BY 1, 2)
GROUP BY theyear HAVING max(total) IS NOT NULL
"""

BEST_ITEM_BY_YEAR_SQL = _DATED_LINES_SQL + """
SELECT theyear, itemid, amount FROM (
  SELECT theyear, itemid, CAST(sum(amount) AS DECIMAL(18,2)) AS amount FROM dl GROUP BY 1, 2)
WHERE amount IS NOT NULL
QUALIFY amount = max(amount) OVER (PARTITION BY theyear)
"""

BEST_ITEM_BY_YEAR_QUANTITY_SQL = _DATED_LINES_SQL + """
SELECT theyear, itemid, quantity FROM (
  SELECT theyear, itemid, CAST(sum(number) AS BIGINT) AS quantity FROM dl GROUP BY 1, 2)
QUALIFY quantity = max(quantity) OVER (PARTITION BY theyear)
"""

GLOBAL_SALES_TOTAL_SQL = """
SELECT count(*) AS line_count, count(DISTINCT ordernumber) AS order_count,
       CAST(sum(number) AS BIGINT) AS total_number,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount
FROM (SELECT DISTINCT * FROM tbstockdetail)
"""

ORDERS_WITHOUT_LINES_SQL = f"""
SELECT ordernumber, locationid, {_date_sql("dateid")} AS order_date
FROM (SELECT DISTINCT * FROM tbstock) h
WHERE NOT EXISTS (SELECT 1 FROM tbstockdetail l WHERE l.ordernumber = h.ordernumber)
"""

SALES_LINES_CONFORM_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM tbstock), l AS (SELECT DISTINCT * FROM tbstockdetail)
SELECT l.ordernumber, l.rownum, l.itemid, l.number, CAST(l.price AS DECIMAL(18,2)) AS price,
       CAST(l.amount AS DECIMAL(18,2)) AS amount, {_date_sql("h.dateid")} AS order_date,
       upper(regexp_replace(h.locationid, '{_TRIM_PATTERN}', '', 'g')) AS locationid, h.ordernumber IS NOT NULL AS has_header
FROM l LEFT JOIN h USING (ordernumber)
"""

STORE_MONTHLY_SALES_SQL = f"""
WITH l AS ({SALES_LINES_CONFORM_SQL}),
m AS (SELECT locationid, CAST(date_trunc('month', order_date) AS DATE) AS month,
             count(DISTINCT ordernumber) AS order_count, CAST(sum(amount) AS DECIMAL(18,2)) AS amount,
             CAST(coalesce(sum(amount) FILTER (amount < 0), 0) AS DECIMAL(18,2)) AS return_amount
      FROM l WHERE has_header AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT m.*, y.amount AS last_year_amount,
       CASE WHEN y.amount > 0 THEN CAST(m.amount - y.amount AS DOUBLE) / CAST(y.amount AS DOUBLE) END AS growth
FROM m LEFT JOIN m y ON y.locationid = m.locationid AND y.month = m.month - INTERVAL 12 MONTH
"""

CALENDAR_DIMENSION_SQL = f"""
WITH s AS (SELECT min({_date_sql("dateid")}) AS a, max({_date_sql("dateid")}) AS b FROM tbstock),
d AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS d FROM s)
SELECT strftime(d, '%Y-%-m-%-d') AS dateid, CAST(year(d) * 100 + month(d) AS INTEGER) AS years,
       CAST(year(d) AS INTEGER) AS theyear, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) AS INTEGER) AS weekday,
       CAST(weekofyear(d) AS INTEGER) AS week, CAST(quarter(d) AS INTEGER) AS quarter,
       CASE WHEN day(d) <= 10 THEN 1 WHEN day(d) <= 20 THEN 2 ELSE 3 END AS period,
       CASE WHEN day(d) <= 15 THEN 1 ELSE 2 END AS halfmonth
FROM d
"""
