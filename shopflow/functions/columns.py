"""Column expressions for parsing, cleaning and labelling the raw logs.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation and are evaluated on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str

_INTEGER_ITEM = r"^[+-]?[0-9]+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ntz_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


_FIXED_OFFSET_ZONES = re.compile(r"^(UTC|GMT|UT|Z|Etc/(UTC|GMT|UCT|Zulu|Universal)|"
                                 r"Etc/GMT[+-]\d{1,2}|(UTC|GMT)?[+-]\d{2}:?\d{2})$")

LOCAL_TIME_FORMAT = "yyyy-MM-dd H:mm:ss"


def _session_zone_is_fixed() -> bool:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    return bool(_FIXED_OFFSET_ZONES.match(spark.conf.get("spark.sql.session.timeZone") or ""))


def parse_local_time(c: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd H:mm:ss`` to ``timestamp_ntz``; NULL when missing or unreadable.

    The hour has one or two digits, seconds are whole, there is no zone; impossible
    dates such as February 30 give NULL. In a session whose time zone has a fixed
    offset (UTC, as ``build_session`` sets) the text is parsed as a timestamp and cast
    to ``timestamp_ntz``, an exact round trip. In a zone with daylight-saving changes
    that round trip would move times inside the spring-forward gap, so the text is read
    as an instant at +00:00 and its epoch microseconds are added to the
    ``timestamp_ntz`` epoch instead (about twice the cost).
    """
    if _session_zone_is_fixed():
        return F.try_to_timestamp(_col(c), F.lit(LOCAL_TIME_FORMAT)).cast("timestamp_ntz")
    instant = F.try_to_timestamp(F.concat(_col(c), F.lit(" +00:00")),
                                 F.lit(LOCAL_TIME_FORMAT + " XXX"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _ntz_epoch())


def parse_loose_date(c: ColumnOrName) -> Column:
    """Parse ``yyyy-M-d`` with or without zero padding to a date; NULL when unreadable."""
    return F.try_to_date(_col(c), "yyyy-M-d")


def trim_space(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space, Unicode white space included (such as
    the ideographic space U+3000 and the no-break space), which ``trim`` leaves."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def _trimmed_items(c: Column) -> Column:
    items = F.transform(F.split(c, ","), trim_space)
    return F.filter(items, lambda x: x != "")


def id_list(c: ColumnOrName) -> Column:
    """Comma list text to ``array<bigint>`` in written order.

    Blanks around items are removed; empty and non-integer items are dropped, and so are
    integers beyond 64 bits; repeats stay. NULL stays NULL and an empty string gives an empty array.
    """
    c = _col(c)
    items = F.filter(_trimmed_items(c), lambda x: x.rlike(_INTEGER_ITEM))
    ids = F.transform(items, lambda x: F.try_to_number(x, F.lit("S" + "9" * 19)).try_cast("bigint"))
    return F.when(c.isNotNull(), F.filter(ids, lambda x: x.isNotNull()))


def text_items(c: ColumnOrName) -> Column:
    """Comma list text to ``array<string>``: items trimmed, empty items dropped."""
    c = _col(c)
    return F.when(c.isNotNull(), _trimmed_items(c))


def null_sentinel(c: ColumnOrName, sentinel: int = -1) -> Column:
    """Map the "no value" sentinel of an id column to NULL."""
    return F.nullif(_col(c), F.lit(sentinel))


def share(count_col: str, total_col: str) -> Column:
    """count / total rounded half-up to two decimals, computed exactly in integers.

    0.0 when the total is 0. ``(200 n + d) div (2 d) / 100`` avoids the binary-float
    error that makes ``round(29 / 200, 2)`` come out differently across engines.
    """
    return F.expr(
        f"CASE WHEN {total_col} = 0 THEN 0.0D "
        f"ELSE CAST((200 * {count_col} + {total_col}) DIV (2 * {total_col}) AS DOUBLE) / 100 END")


# Duration buckets (seconds) of the session report, as (label, low, high) inclusive
# bounds; high None means no upper bound. "upper" closes each range at its upper edge,
# "lower" at its lower edge. A zero-second visit has no bucket in either.
VISIT_BUCKETS = {
    "upper": [("1s_3s", 1, 3), ("4s_6s", 4, 6), ("7s_9s", 7, 9), ("10s_30s", 10, 30),
              ("30s_60s", 31, 60), ("1m_3m", 61, 180), ("3m_10m", 181, 600),
              ("10m_30m", 601, 1800), ("30m", 1801, None)],
    "lower": [("1s_3s", 1, 3), ("4s_6s", 4, 6), ("7s_9s", 7, 9), ("10s_30s", 10, 29),
              ("30s_60s", 30, 59), ("1m_3m", 60, 179), ("3m_10m", 180, 599),
              ("10m_30m", 600, 1799), ("30m", 1800, None)],
}

# Depth buckets (number of actions), same conventions.
STEP_BUCKETS = {
    "upper": [("1_3", 1, 3), ("4_6", 4, 6), ("7_9", 7, 9), ("10_30", 10, 30),
              ("30_60", 31, 60), ("60", 61, None)],
    "lower": [("1_3", 1, 3), ("4_6", 4, 6), ("7_9", 7, 9), ("10_30", 10, 29),
              ("30_60", 30, 59), ("60", 60, None)],
}

ZERO_VISIT_LABEL = "0s"


def in_range(c: ColumnOrName, low: int, high: int | None) -> Column:
    c = _col(c)
    return c >= low if high is None else c.between(low, high)


def bucket_label(c: ColumnOrName, buckets: Sequence[tuple[str, int, int | None]],
                 zero_label: str | None = None) -> Column:
    """Label a number with the first bucket whose inclusive range holds it."""
    c = _col(c)
    expr = F.when(c == 0, F.lit(zero_label)) if zero_label is not None else None
    for label, low, high in buckets:
        cond = in_range(c, low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def edges(convention: str) -> str:
    if convention not in ("upper", "lower"):
        raise ValueError(f"edges must be 'upper' or 'lower', not {convention!r}")
    return convention


def whole_json(text: ColumnOrName) -> Column:
    """``text`` where all of it is one valid JSON value, else NULL.

    A JSON parser stops at the end of the first value and would not see what follows it.
    So the text is parsed as the first item of an array that ends with a known second item.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = F.from_json(F.concat(F.lit("["), _col(text), F.lit(',"~end~"]')), "array<string>", strict)
    return F.when((F.size(items) == 2) & (F.get(items, 1) == "~end~"), _col(text))


def product_status(extend_info: ColumnOrName) -> Column:
    """Operating status from a product's JSON extra information.

    0 or 1 when the text is valid JSON whose top-level ``product_status`` holds the
    number or the string 0 or 1; NULL for anything else (broken JSON included).
    """
    raw = F.from_json(whole_json(extend_info), "product_status string")["product_status"]
    return F.when(raw.isin("0", "1"), raw.cast("int"))


# Operating status labels of products: 0 and 1.
STATUS_LABELS = {0: "self-operated", 1: "third-party"}


def status_label(status: ColumnOrName) -> Column:
    s = _col(status)
    return F.when(s == 0, F.lit(STATUS_LABELS[0])).when(s == 1, F.lit(STATUS_LABELS[1]))


def epoch_millis_to_utc(c: ColumnOrName) -> Column:
    """Epoch milliseconds to a UTC ``timestamp`` with millisecond precision."""
    return F.timestamp_millis(_col(c))


def epoch_millis_to_utc_ntz(c: ColumnOrName) -> Column:
    """Epoch milliseconds to the UTC wall-clock time as ``timestamp_ntz``.

    Added to the epoch as a ``timestamp_ntz`` literal, so the session time zone plays
    no part.
    """
    return F.timestamp_add("MILLISECOND", _col(c), _ntz_epoch())


def utc_date_of_millis(c: ColumnOrName) -> Column:
    """UTC calendar date of an epoch-millisecond instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(c) / 86_400_000).cast("int"))


def approx_distinct(c: ColumnOrName, lg_k: int = 14) -> Column:
    """Estimated number of distinct values, from an HLL sketch (Apache DataSketches).

    Sketches merge across tasks, so only one sketch per group and task is shuffled.
    Up to a few hundred values the sketch keeps the hashed values themselves and the
    count is exact but for 26-bit hash collisions; beyond, its relative standard error
    is about ``1.04 / sqrt(2**lg_k)``.
    """
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(_col(c), int(lg_k)))).cast("bigint")
