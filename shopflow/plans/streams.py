"""Stream jobs as (spark, tables_dir) calls: each runs its stream over the recorded
feed until drained and returns the final content of its sink.

Checkpoints and sink tables go to a new folder under the shared folder of the
session (``spark.checkpoint.dir``). Database sinks use the JDBC URL in the session
setting ``spark.shopflow.jdbc.url``; without it, an embedded in-memory Derby database
inside the Spark driver's JVM (no server, no port) is used, visible to this
application only.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.ads import expiring_blacklist, heavy_clickers
from shopflow.plans.sessions import SESSIONS_SQL
from shopflow.plans.words import count_words
from shopflow.session import job_dir
from shopflow.sources import jdbc
from shopflow.sources.files import write_table, write_text_lines
from shopflow.sources.tables import read_table
from shopflow.streaming import access, ads, sessions, words

JDBC_URL_CONF = "spark.shopflow.jdbc.url"


def jdbc_url(spark: SparkSession) -> str:
    url = spark.conf.get(JDBC_URL_CONF, None)
    return url or f"jdbc:derby:memory:shopflow_{uuid.uuid4().hex[:12]};create=true"


def stream_batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per five-second arrival window, computed by a stream."""
    return words.batch_word_count_stream(spark, tables_dir, job_dir(spark, "batch_word_count"))


def stream_sliding_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over nine-second windows every three seconds, computed by a stream."""
    return words.sliding_word_count_stream(spark, tables_dir, job_dir(spark, "sliding_count"))


def stream_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word totals since the start of the feed."""
    return words.running_word_count_stream(spark, tables_dir, job_dir(spark, "running_count"))


def stream_checkpoint_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word totals across stops and restarts from the checkpoint."""
    return words.checkpoint_resume_stream(spark, tables_dir, job_dir(spark, "resume_count"))


def stream_word_count_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-window word counts kept in a database table, idempotent per batch."""
    return words.word_count_sink_stream(spark, tables_dir, job_dir(spark, "word_count_sink"),
                                        jdbc_url(spark))


def stream_word_count_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word in a database table, updated in place as totals grow."""
    return words.word_count_upsert_stream(spark, tables_dir, job_dir(spark, "word_count_upsert"),
                                          jdbc_url(spark))


def stream_blacklist_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access lines without blacklisted names, filtered as a stream."""
    return access.blacklist_filter_stream(spark, tables_dir, job_dir(spark, "blacklist_filter"))


def word_count_text_export(spark: SparkSession, tables_dir: str,
                           folder: str | None = None) -> DataFrame:
    """Word counts written as ``word,count`` text lines, read back."""
    folder = folder or os.path.join(job_dir(spark, "word_count_text"), "text")
    counts = count_words(read_table(spark, tables_dir, "socket_lines"))
    write_text_lines(counts.select(F.concat_ws(",", "word", F.col("count").cast("string"))
                                   .alias("value")), folder)
    return spark.read.text(folder)


def _ad_outputs(spark: SparkSession, tables_dir: str, outputs: tuple[str, ...]) -> str:
    work = job_dir(spark, "ad_pipeline")
    ads.run_pipeline(spark, tables_dir, work, refresh_every=0, outputs=outputs)
    return work


def ad_click_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed clicks appended by the ingest stream."""
    work = _ad_outputs(spark, tables_dir, ())
    return ads.read_output(spark, work, "clicks").select(
        "click_time", "day", "province", "city", "user_id", "adid", "arrival_time")


def ad_stream_blacklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked users, as maintained by the ad stream."""
    return ads.read_output(spark, _ad_outputs(spark, tables_dir, ("blacklist",)), "blacklist")


def _ad_counts(spark: SparkSession, tables_dir: str, table: str, refresh_every: int) -> DataFrame:
    """Run the ad stream from the start with its counts in the database, and read one of the tables."""
    url, suffix = jdbc_url(spark), f"_{uuid.uuid4().hex[:8]}"
    ads.run_pipeline(spark, tables_dir, job_dir(spark, "ad_pipeline"), refresh_every=refresh_every, outputs=(),
                     url=url, table_suffix=suffix)
    return jdbc.read_table(spark, url, table + suffix)


def ad_stream_user_daily_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clicks per (day, user, ad): database counters that every batch adds to."""
    return _ad_counts(spark, tables_dir, ads.DAILY_TABLE, refresh_every=0)


def ad_stream_city_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted clicks per (day, province, city, ad), kept in a database as the feed grows."""
    return _ad_counts(spark, tables_dir, ads.TRAFFIC_TABLE, refresh_every=1)


def ad_blacklist_expiry(spark: SparkSession, tables_dir: str, threshold: int = 10, days: int = 7,
                        work: str | None = None) -> DataFrame:
    """Users who clicked one ad too often, with blocks that lapse, and their rejected clicks.

    The clicks come in as a stream; the blacklist is a table in ``work``. Pass the same folder again to
    go on with later clicks.
    """
    work = work or job_dir(spark, "ad_pipeline")
    ads.run_pipeline(spark, tables_dir, work, refresh_every=0, outputs=())
    path = os.path.join(work, "expiring_blacklist")
    write_table(expiring_blacklist(ads.read_output(spark, work, "clicks"), threshold, days), path)
    return spark.read.parquet(path)


def ad_heavy_clickers(spark: SparkSession, tables_dir: str, share: float = 0.01, work: str | None = None) -> DataFrame:
    """Users who make up a large share of an ad's clicks, a sign of click fraud, from summaries of each batch.

    Pass the same folder ``work`` again to go on with later clicks.
    """
    return heavy_clickers(ads.sketch_clickers(spark, tables_dir, work or job_dir(spark, "ad_clickers"), share), share)


def live_sessions(spark: SparkSession, tables_dir: str, pause: int = 30, work: str | None = None) -> DataFrame:
    """Sessions as the action log comes in, ``closed`` once the user has paused for over ``pause`` minutes.

    Pass the same folder ``work`` again to go on with later actions.
    """
    work = work or job_dir(spark, "live_sessions")
    sessions.follow_sessions(spark, tables_dir, work, pause)
    return sessions.followed_sessions(spark, work, pause)


def ad_stream_province_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three ads per (day, province), as maintained by the ad stream."""
    work = _ad_outputs(spark, tables_dir, ("province_top",))
    return ads.read_output(spark, work, "province_top")


def ad_stream_last_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted clicks per (minute, ad) in the last hour, as maintained by the ad stream."""
    work = _ad_outputs(spark, tables_dir, ("last_hour",))
    return ads.read_output(spark, work, "last_hour")


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their
# names: the final content each stream must reach.

_WORDS_SQL = """(SELECT arrival_time, unnest(string_split(value, ' ')) AS word FROM socket_lines)"""

STREAM_BATCH_WORD_COUNT_SQL = f"""
SELECT make_timestamp((epoch_us(arrival_time) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(arrival_time) // 5000000) * 5000000 + 5000000) AS window_end,
       word, count(*) AS count
FROM {_WORDS_SQL} w WHERE word <> '' GROUP BY 1, 2, 3
"""

STREAM_SLIDING_COUNT_SQL = f"""
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 9000000) AS window_end,
       word, count(*) AS count
FROM (SELECT (epoch_us(arrival_time) // 3000000) * 3000000 - k * 3000000 AS s, word
      FROM {_WORDS_SQL} w, range(0, 3) t(k) WHERE word <> '')
GROUP BY 1, 2, 3
"""

STREAM_RUNNING_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM {_WORDS_SQL} w WHERE word <> '' GROUP BY word
"""

STREAM_CHECKPOINT_RESUME_SQL = STREAM_RUNNING_COUNT_SQL

STREAM_WORD_COUNT_UPSERT_SQL = f"""
SELECT word, count(*) AS word_count FROM {_WORDS_SQL} w WHERE word <> '' GROUP BY word
"""

STREAM_WORD_COUNT_SINK_SQL = f"""
SELECT make_timestamp((epoch_us(arrival_time) // 5000000) * 5000000) AS window_start,
       word, count(*) AS word_count
FROM {_WORDS_SQL} w WHERE word <> '' GROUP BY 1, 2
"""

WORD_COUNT_TEXT_EXPORT_SQL = f"""
SELECT word || ',' || CAST(count(*) AS VARCHAR) AS value
FROM {_WORDS_SQL} w WHERE word <> '' GROUP BY word
"""

STREAM_BLACKLIST_FILTER_SQL = """
SELECT log_id, arrival_time, value FROM access_log a
WHERE NOT EXISTS (
  SELECT 1 FROM name_blacklist b
  WHERE b.blocked AND strpos(a.value, ',') > 0 AND b.name = split_part(a.value, ',', 2))
"""

LIVE_SESSIONS_SQL = f"""
SELECT session_id, user_id, start_time, end_time, visit_length, step_length,
       end_time + INTERVAL 30 MINUTE < max(end_time) OVER () AS closed
FROM ({SESSIONS_SQL}) s
"""
