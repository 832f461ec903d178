"""Operators on the raw action log: de-duplication, time parsing, typing."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import id_list, null_sentinel, parse_local_time, trim_space

DateLike = str | _dt.date | None


def date_text(d: DateLike) -> str | None:
    """A date parameter as ``yyyy-MM-dd`` text, the layout of the filed-date column."""
    if d is None or d == "":
        return None
    if isinstance(d, _dt.date):
        return d.isoformat()
    return _dt.date.fromisoformat(str(d)).isoformat()


def filed_between(actions: DataFrame, start_date: DateLike = None,
                  end_date: DateLike = None) -> DataFrame:
    """Keep actions whose filed ``date`` lies in [start_date, end_date]; open ends pass.

    The filed date is ``yyyy-MM-dd`` text, so the range test is a plain string
    comparison that Parquet can evaluate at the scan (and prune partitions on a table
    partitioned by date).
    """
    start, end = date_text(start_date), date_text(end_date)
    if start:
        actions = actions.where(F.col("date") >= start)
    if end:
        actions = actions.where(F.col("date") <= end)
    return actions


def distinct_actions(raw: DataFrame) -> DataFrame:
    """One row per ``action_id``; repeated deliveries are exact copies of each other,
    so the distinct rows are the distinct actions.

    Few rows are copies, so looking for them while the log is read would save little and
    hold all rows of a file split in memory. The rows are dealt out by hash first.
    """
    return raw.repartition(*raw.columns).distinct()


def counted_actions(raw: DataFrame) -> DataFrame:
    """The distinct actions, each with the number of its deliveries as ``copies``.

    Copies come together by hash first, as in :func:`distinct_actions`.
    """
    return raw.repartition(*raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


def readable_deliveries(raw: DataFrame, columns: Sequence[str] | None = None,
                        start_date: DateLike = None, end_date: DateLike = None) -> DataFrame:
    """The rows of :func:`readable_actions` with their copies."""
    raw = filed_between(raw, start_date, end_date)
    keep = list(dict.fromkeys(["action_id", *(columns or raw.columns)]))
    keep = [c for c in keep if c != "action_time"]
    parsed = raw.select(*keep, parse_local_time("action_time").alias("action_time"))
    return parsed.where(F.col("action_time").isNotNull())


def readable_actions(raw: DataFrame, columns: Sequence[str] | None = None,
                     start_date: DateLike = None, end_date: DateLike = None) -> DataFrame:
    """Distinct actions whose ``action_time`` parses, with ``action_time`` as timestamp_ntz.

    ``columns`` names the raw columns to keep (``action_id`` and ``action_time`` always
    come along); selecting them before the de-duplication keeps the shuffle narrow.
    The date range is applied first, at the scan.
    """
    # Copies of an action are equal in every column, so a distinct over the kept
    # columns is one row per action_id; it plans as a hash aggregate on the columns.
    return distinct_actions(readable_deliveries(raw, columns, start_date, end_date))


def conform_actions(raw: DataFrame) -> DataFrame:
    """The typed action table: readable, de-duplicated actions with typed columns."""
    actions = readable_actions(raw)
    return actions.select(
        "action_id",
        F.to_date("date").alias("date"),
        "user_id", "session_id", "page_id", "action_time",
        F.to_date("action_time").alias("day"),
        F.hour("action_time").alias("hour"),
        F.nullif(F.col("search_keyword"), F.lit("")).alias("search_keyword"),
        null_sentinel("click_category_id").alias("click_category_id"),
        null_sentinel("click_product_id").alias("click_product_id"),
        id_list("order_category_ids").alias("order_category_ids"),
        id_list("order_product_ids").alias("order_product_ids"),
        id_list("pay_category_ids").alias("pay_category_ids"),
        id_list("pay_product_ids").alias("pay_product_ids"),
        "city_id",
    )


def quarantine_actions(raw: DataFrame) -> DataFrame:
    """Distinct actions whose time is missing or unreadable, with the reason."""
    bad = raw.select("action_id", "session_id", "date", "action_time") \
        .where(parse_local_time("action_time").isNull())
    reason = F.when(F.col("action_time").isNull() |
                    (trim_space("action_time") == ""),
                    F.lit("missing")).otherwise(F.lit("unparseable"))
    return distinct_actions(bad).select("action_id", "session_id", "date", "action_time",
                                        reason.alias("reason"))


def add_time_keys(df: DataFrame, ts: str = "action_time") -> DataFrame:
    """Add the time keys reports group by: day text, day key, minute key, date-hour
    text and hour, all derived from one ``timestamp_ntz`` column."""
    t = F.col(ts)
    text = t.cast("string")  # date_format would go through the session's time zone
    digits = F.translate(text, "-: ", "")
    return df.select("*",
                     F.substring(text, 1, 10).alias("day_text"),
                     F.substring(digits, 1, 8).alias("day_key"),
                     F.substring(digits, 1, 12).alias("minute_key"),
                     F.concat_ws("_", F.substring(text, 1, 10), F.substring(text, 12, 2)).alias("date_hour"),
                     F.hour(t).alias("hour_of_day"))
