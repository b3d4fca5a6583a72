"""Device readings: 'device,device_type,signal,YYYY-MM-DD' lines.

``DEVICE_READING`` declares the record schema; lines that do not fit it are
dropped. The streaming jobs in ``streaming.devices`` reuse these functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.layouts import DEVICE_READING
from logweave.tables import read_table


def typed_readings(lines: DataFrame) -> DataFrame:
    """Valid readings: line_id, device, device_type, signal, device_date."""
    return DEVICE_READING.parse(lines, keep=("line_id",))


def type_counts(readings: DataFrame, min_signal: float | None = None) -> DataFrame:
    """Readings per device type, only those with signal > ``min_signal`` when given."""
    if min_signal is not None:
        readings = readings.where(F.col("signal") > min_signal)
    return readings.groupBy("device_type").agg(F.count(F.lit(1)).alias("reading_count"))


def device_readings_typed_batch(spark: SparkSession, root: str) -> DataFrame:
    return typed_readings(read_table(spark, root, "device_readings"))


READINGS_CTE = """
WITH parts AS (SELECT line_id, string_split(line, ',') AS p FROM device_readings),
readings AS (
  SELECT line_id, p[1] AS device, p[2] AS device_type, CAST(trim(p[3], ' ') AS DOUBLE) AS signal,
         CAST(try_strptime(p[4], '%Y-%m-%d') AS DATE) AS device_date
  FROM parts
  WHERE len(p) = 4 AND regexp_full_match(trim(p[3], ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
    AND isfinite(TRY_CAST(trim(p[3], ' ') AS DOUBLE))
    AND regexp_full_match(p[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(p[4], '%Y-%m-%d') IS NOT NULL)
"""

TYPED_READINGS_SQL = READINGS_CTE + "SELECT line_id, device, device_type, signal, device_date FROM readings"
TYPE_COUNTS_SQL = READINGS_CTE + "SELECT device_type, count(*) AS reading_count FROM readings GROUP BY device_type"
STRONG_SIGNAL_COUNTS_SQL = READINGS_CTE + """
SELECT device_type, count(*) AS reading_count FROM readings WHERE signal > 10 GROUP BY device_type
"""
