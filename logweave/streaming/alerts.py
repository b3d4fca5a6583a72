"""Alerts on device readings that lie far outside what the device has usually sent.

Each micro-batch is compared with a stored table of recent readings, which is kept in
versions: a batch reads the version before it and writes its own, so a retried or resumed
batch finds the same history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.layouts import DEVICE_READING, schema_of
from logweave.plans.devices import READINGS_CTE
from logweave.session import run_folder
from logweave.streaming.sinks import batch_log, latest_by_key, read_version, run_available, write_version
from logweave.tables import stream_table

RECENT_SCHEMA = schema_of("line_id bigint, device string, signal double, at bigint, settled boolean")
ALERT_SCHEMA = schema_of("line_id bigint, device string, signal double, usual_signal double, spread double, raised boolean")


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def compared(readings: DataFrame, history: int, factor: float) -> DataFrame:
    """``readings`` with the mean and standard deviation of the device's ``history`` readings before, and whether to alert.

    Both are taken from differences to the reading itself, which are exactly zero for a
    constant signal. Readings with a shorter history raise no alert.
    """
    before = Window.partitionBy("device").orderBy("at", "line_id").rowsBetween(-history, -1)
    differences = F.transform(F.collect_list("signal").over(before), lambda signal: signal - F.col("signal"))
    apart = readings.withColumn("differences", differences).withColumn("apart", _total(F.col("differences")) / history)
    squares = F.transform("differences", lambda difference: (difference - F.col("apart")) * (difference - F.col("apart")))
    spread = apart.withColumn("spread", F.sqrt(_total(squares) / history)).withColumn("usual_signal", F.col("signal") + F.col("apart"))
    return (spread.withColumn("raised", (F.size("differences") == history) & (F.abs("apart") > factor * F.col("spread")))
            .drop("differences", "apart"))


def signal_alerts_writer(work: str, history: int = 20, factor: float = 3.0, late_minutes: int = 60) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that logs alerts and stores the readings that later batches need.

    Batches may overlap in time: a reading up to ``late_minutes`` older than the device's latest
    takes its place in order, and the readings after it are judged again. Older ones are
    compared with the readings still stored. One device's readings of a batch are sorted in one
    task, which spills; limit the files per batch to bound them.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        new = DEVICE_READING.parse(batch, keep=("line_id", "arrival_ts")).where("device != ''").select(
            "line_id", "device", "signal", F.unix_micros("arrival_ts").alias("at"), F.lit(False).alias("settled"), F.lit(True).alias("new"))
        known = read_version(batch.sparkSession, f"{work}/recent", RECENT_SCHEMA, before=batch_id)
        known = known.join(new.select("device").distinct(), "device", "left_semi").withColumn("new", F.lit(False)).unionByName(new)
        in_order = Window.partitionBy("device").orderBy("at", "line_id")
        rows = (compared(known, history, factor).withColumn("touched", F.max("new").over(in_order.rowsBetween(-history, 0)))
                .withColumn("open_from", F.max("at").over(Window.partitionBy("device")) - late_minutes * 60_000_000)
                .withColumn("in_reach", F.coalesce(F.lead("at", history).over(in_order) >= F.col("open_from"), F.lit(True)))).persist()
        try:
            judged = rows.where("new OR (touched AND NOT settled)")  # settled readings may lack part of their history
            batch_log(f"{work}/alerts")(judged.where("raised OR NOT new").select(*ALERT_SCHEMA.names), batch_id)  # readings judged again may lose their alert
            recent = rows.where("in_reach").withColumn("settled", F.col("at") < F.col("open_from")).select(*RECENT_SCHEMA.names)
            others = read_version(batch.sparkSession, f"{work}/recent", RECENT_SCHEMA, before=batch_id).join(
                rows.select("device").distinct(), "device", "left_anti")
            write_version(recent.unionByName(others.select(*RECENT_SCHEMA.names)), f"{work}/recent", batch_id)
        finally:
            rows.unpersist()
    return write


def start_signal_alerts(lines: DataFrame, work: str, history: int = 20, factor: float = 3.0, late_minutes: int = 60, available_now: bool = True,
                        processing_time: str = "5 seconds"):
    writer = (lines.writeStream.queryName("signal_alerts").option("checkpointLocation", f"{work}/checkpoint")
              .foreachBatch(signal_alerts_writer(work, history, factor, late_minutes)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_signal_alerts(spark: SparkSession, work: str) -> DataFrame:
    """Readings with an alert, by the latest judgement of each."""
    return latest_by_key(spark, f"{work}/alerts", ALERT_SCHEMA, ["line_id"]).where("raised").drop("raised")


def device_signal_alerts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run (or resume, given the same ``work``) the alerts on signals over three standard deviations off the last 20; return them."""
    work = work or run_folder(spark, "signal-alerts")
    run_available(start_signal_alerts(stream_table(spark, root, "device_readings"), work))
    return read_signal_alerts(spark, work)


SIGNAL_ALERTS_SQL = READINGS_CTE + """, compared AS (
  SELECT r.line_id, r.device, r.signal, list(r.signal) OVER (PARTITION BY r.device ORDER BY l.arrival_ts, r.line_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS h
  FROM readings r JOIN device_readings l ON l.line_id = r.line_id WHERE r.device <> ''
), apart AS (
  SELECT line_id, device, signal, [x - signal FOR x IN h] AS d, list_sum(d) / 20 AS m FROM compared WHERE len(h) = 20
), spreads AS (
  SELECT line_id, device, signal, m, sqrt(list_sum([(x - m) * (x - m) FOR x IN d]) / 20) AS spread FROM apart
)
SELECT line_id, device, signal, signal + m AS usual_signal, spread FROM spreads WHERE abs(m) > 3 * spread
"""
