"""What users did around the events of the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.joins import latest_before
from logweave.tables import read_table


def last_actions(events: DataFrame, event_type: str = "error") -> DataFrame:
    """Every event of one type with its user's latest earlier event of another type.

    Of several actions at that time, the one with the largest id counts, then the first type
    by code point. Repeated rows each give a row. Events without user, time or earlier action
    have NULLs.
    """
    columns = events.select("event_id", "user_id", "ts", "event_type")
    found = latest_before(columns.where(F.col("event_type") == event_type), columns.where(F.col("event_type") != event_type),
                          "user_id", "ts", [F.col("event_id").desc_nulls_last(), F.col("event_type")], "last")
    micros = [F.unix_micros(F.col(name).cast("timestamp")) for name in ("ts", "last.ts")]
    return found.select("event_id", "user_id", F.col("last.event_id").alias("last_event_id"), F.col("last.event_type").alias("last_type"),
                        ((micros[0] - micros[1]) / 1_000_000).alias("seconds_before"))


def error_last_actions(spark: SparkSession, root: str) -> DataFrame:
    """For every error, what its user did last before it."""
    return last_actions(read_table(spark, root, "events"))


ERROR_LAST_ACTIONS_SQL = """
WITH actions AS (
  SELECT user_id, ts, event_id, event_type FROM events WHERE event_type <> 'error' AND user_id IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY event_id DESC NULLS LAST, event_type) = 1)
SELECT e.event_id, e.user_id, a.event_id AS last_event_id, a.event_type AS last_type,
       (epoch_us(e.ts) - epoch_us(a.ts)) / 1000000 AS seconds_before
FROM (SELECT * FROM events WHERE event_type = 'error') e ASOF LEFT JOIN actions a ON e.user_id = a.user_id AND e.ts > a.ts
"""
