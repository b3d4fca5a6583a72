"""Timed words: 'YYYY-MM-DD HH:MM:SS,word' lines with a UTC event time.

Event-time windows count every valid row however late it arrived (the batch
form); the streaming form in ``streaming.events`` can bound lateness with a
watermark instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.layouts import TIMED_WORD
from logweave.functions.values import iso_utc_text, utc_datetime_value
from logweave.operators.windows import window_counts
from logweave.plans.sqlparts import windows_sql
from logweave.tables import read_table


def parse_timed_words(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return TIMED_WORD.parse(lines, keep=keep)


def event_word_counts(lines: DataFrame, length: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Valid timed words per sliding event-time window."""
    return window_counts(parse_timed_words(lines), "event_ts", length, slide, ["word"], "word_count")


def event_window_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid timed words per 10 min / 5 min event-time window, however late they arrived."""
    return event_word_counts(read_table(spark, root, "timed_words"))


def normalized_times(lines: DataFrame) -> DataFrame:
    """Lines whose leading time (space or 'T' separator) is a real UTC time, restated in ISO-8601."""
    text = F.substring_index(F.col("line"), ",", 1)
    return (lines.select("line_id", text.alias("_t"), utc_datetime_value(text, allow_t=True).alias("event_ts"))
            .where(F.col("event_ts").isNotNull())
            .select("line_id", "event_ts", iso_utc_text("_t").alias("event_iso")))


def normalize_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Event times accepted with a space or 'T' separator, restated as ISO-8601 UTC text."""
    return normalized_times(read_table(spark, root, "timed_words"))


_TIMED = """(SELECT CAST(try_strptime(p[1], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_ts, p[2] AS word
  FROM (SELECT string_split(line, ',') AS p FROM timed_words)
  WHERE len(p) = 2 AND p[2] <> '' AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(p[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""

EVENT_WINDOW_WORDS_SQL = f"""
SELECT window_start, window_end, word, count(*) AS word_count
FROM {windows_sql(_TIMED, "event_ts", 600, 300, "event_ts, word")}
GROUP BY window_start, window_end, word
"""

NORMALIZED_TIMES_SQL = """
SELECT line_id, CAST(try_strptime(replace(t, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_ts,
       replace(t, ' ', 'T') || '+00:00' AS event_iso
FROM (SELECT line_id, split_part(line, ',', 1) AS t FROM timed_words)
WHERE regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(replace(t, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""
