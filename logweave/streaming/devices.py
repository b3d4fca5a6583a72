"""Streaming jobs over device readings: a typed SQL view and running counts per type."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logweave.functions.layouts import DEVICE_READING
from logweave.plans.devices import type_counts, typed_readings
from logweave.session import run_folder
from logweave.streaming.sinks import batch_log, ensure_folder, latest_by_key, run_available
from logweave.tables import stream_table

READING_SCHEMA = "line_id bigint, device string, device_type string, signal double, device_date date"
TYPE_COUNTS_SCHEMA = T.StructType([T.StructField("device_type", T.StringType()),
                                   T.StructField("reading_count", T.LongType())])


def readings_view(spark: SparkSession, lines: DataFrame, view: str = "device_readings_typed") -> DataFrame:
    """Parse the reading stream by its declared schema, register it as a SQL view and query it."""
    typed_readings(lines).createOrReplaceTempView(view)
    return spark.sql(f"SELECT line_id, device, device_type, signal, device_date FROM {view}")


def _trigger(writer, available_now: bool, processing_time: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)


def start_readings_table(spark: SparkSession, lines: DataFrame, work: str, available_now: bool = True,
                         processing_time: str = "5 seconds"):
    """Start appending the parsed readings (queried through the SQL view) to a Parquet table under ``work``."""
    writer = (readings_view(spark, lines).writeStream.queryName("device_readings").outputMode("append")
              .format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint"))
    return _trigger(writer, available_now, processing_time).start()


def start_type_counts(lines: DataFrame, work: str, min_signal: float | None = None, available_now: bool = True,
                      processing_time: str = "5 seconds"):
    """Start the running per-type counts, writing changed counts of each batch to a batch log under ``work``."""
    writer = (type_counts(typed_readings(lines), min_signal).writeStream.queryName("device_type_counts")
              .outputMode("update").option("checkpointLocation", f"{work}/checkpoint")
              .foreachBatch(batch_log(f"{work}/out")))
    return _trigger(writer, available_now, processing_time).start()


def device_readings_typed(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Append the parsed readings of each batch to a Parquet table (exactly once) and return it."""
    work = work or run_folder(spark, "device-readings")
    run_available(start_readings_table(spark, stream_table(spark, root, "device_readings"), work))
    ensure_folder(spark, f"{work}/out")
    return spark.read.schema(READING_SCHEMA).parquet(f"{work}/out")


def device_type_counts(spark: SparkSession, root: str, min_signal: float | None = None,
                       work: str | None = None) -> DataFrame:
    """Running readings per device type (signal above ``min_signal`` when given), updated each batch."""
    work = work or run_folder(spark, "device-type-counts")
    run_available(start_type_counts(stream_table(spark, root, "device_readings"), work, min_signal))
    return latest_by_key(spark, f"{work}/out", TYPE_COUNTS_SCHEMA, ["device_type"])


def strong_signal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running readings per device type counting only signals above 10."""
    return device_type_counts(spark, root, min_signal=10.0)


# ------------------------------------------------------------- silences

ACTIVITY_SCHEMA = "device string, starts array<long>, ends array<long>"


def _joined(starts: np.ndarray, ends: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of time put together where at most ``limit`` lies between them."""
    order = np.argsort(starts, kind="stable")
    starts, reached = starts[order], np.maximum.accumulate(ends[order])
    apart = np.flatnonzero(starts[1:] - reached[:-1] > limit)
    return starts[np.append(0, apart + 1)], reached[np.append(apart, len(starts) - 1)]


def active_stretches(lines: DataFrame, limit_hours: float = 12) -> DataFrame:
    """Streaming: per device, the stretches in which it sent readings without a pause above the limit.

    The state of a device is its list of stretches, in microseconds; silences lie between
    them. A batch extends, joins or adds stretches and emits the device's whole list anew.
    Readings that arrive out of order, even batches later, find their place, so the result
    doesn't depend on how the stream is cut into batches.
    """
    limit = int(limit_hours * 3_600_000_000)

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(part, np.int64) for part in (state.get if state.exists else ([], [])))
        for frame in frames:  # a busy device comes in several frames
            times = frame["at"].to_numpy()
            starts, ends = _joined(np.concatenate([starts, times]), np.concatenate([ends, times]), limit)
        state.update((starts.tolist(), ends.tolist()))
        yield pd.DataFrame({"device": [key[0]], "starts": [starts.tolist()], "ends": [ends.tolist()]})

    readings = DEVICE_READING.parse(lines, keep=("arrival_ts",)).where("device != ''")
    return (readings.select("device", F.unix_micros("arrival_ts").alias("at")).groupBy("device")
            .applyInPandasWithState(update, ACTIVITY_SCHEMA, "starts array<long>, ends array<long>", "update", GroupStateTimeout.NoTimeout))


def start_active_stretches(lines: DataFrame, work: str, limit_hours: float = 12, available_now: bool = True, processing_time: str = "5 seconds"):
    writer = (active_stretches(lines, limit_hours).writeStream.queryName("device_activity").outputMode("update")
              .option("checkpointLocation", f"{work}/checkpoint").foreachBatch(batch_log(f"{work}/out")))
    return _trigger(writer, available_now, processing_time).start()


def read_silences(spark: SparkSession, work: str, limit_hours: float = 12) -> DataFrame:
    """Pauses above the limit between a device's readings, and those that still last, with NULL as ``next_seen``.

    A device is still silent if its last reading is further than the limit behind the latest of all devices.
    """
    active = latest_by_key(spark, f"{work}/out", T.StructType.fromDDL(ACTIVITY_SCHEMA), ["device"])
    latest = active.agg(F.max(F.element_at("ends", -1))).first()[0]
    ended = F.get("starts", F.col("at") + 1)
    return (active.select("device", "starts", F.posexplode("ends").alias("at", "last_seen")).withColumn("next_seen", ended)
            .where(F.col("next_seen").isNotNull() | (F.lit(latest) - F.col("last_seen") > int(limit_hours * 3_600_000_000)))
            .select("device", F.timestamp_micros("last_seen").alias("last_seen"), F.timestamp_micros("next_seen").alias("next_seen")))


def device_silences(spark: SparkSession, root: str, work: str | None = None, limit_hours: float = 12) -> DataFrame:
    """Run (or resume, given the same ``work``) the activity stream and return every silence longer than the limit."""
    work = work or run_folder(spark, "device-silences")
    run_available(start_active_stretches(stream_table(spark, root, "device_readings"), work, limit_hours))
    return read_silences(spark, work, limit_hours)


DEVICE_SILENCES_SQL = """
WITH parts AS (SELECT arrival_ts, string_split(line, ',') AS p FROM device_readings),
readings AS (
  SELECT p[1] AS device, arrival_ts AS ts FROM parts
  WHERE len(p) = 4 AND p[1] <> '' AND regexp_full_match(trim(p[3], ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
    AND isfinite(TRY_CAST(trim(p[3], ' ') AS DOUBLE))
    AND regexp_full_match(p[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(p[4], '%Y-%m-%d') IS NOT NULL),
steps AS (SELECT device, ts AS last_seen, lead(ts) OVER (PARTITION BY device ORDER BY ts) AS next_seen FROM readings)
SELECT device, last_seen, next_seen FROM steps
WHERE coalesce(next_seen, (SELECT max(ts) FROM readings)) - last_seen > INTERVAL 12 HOUR
"""
