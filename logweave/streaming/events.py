"""Streaming jobs over timed lines: watermarked event windows and the hourly prefix counter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.text import prefix
from logweave.plans.events import parse_timed_words
from logweave.session import run_folder
from logweave.streaming.sinks import ensure_folder, read_version, run_available, versioned_upsert
from logweave.tables import stream_table


def watermarked_word_windows(lines: DataFrame, length: str = "10 minutes", slide: str = "5 minutes",
                             late: str = "10 minutes") -> DataFrame:
    """Words per sliding event-time window; rows later than ``late`` behind the newest event are dropped.

    In append mode a window is emitted once, after the watermark passes its
    end, and its state is then released, so state stays bounded.
    """
    words = parse_timed_words(lines).withWatermark("event_ts", late)
    counts = (words.groupBy(F.window("event_ts", length, slide).alias("_w"), "word")
              .agg(F.count(F.lit(1)).alias("word_count")))
    return counts.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                         "word", "word_count")


def start_event_windows(lines: DataFrame, work: str, late: str = "10 minutes", available_now: bool = True,
                        processing_time: str = "5 seconds"):
    """Start writing closed word windows, once each, to a Parquet table under ``work`` (file sink)."""
    writer = (watermarked_word_windows(lines, late=late).writeStream.queryName("event_windows").outputMode("append")
              .format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def event_window_word_counts_watermarked(spark: SparkSession, root: str, work: str | None = None,
                                         late: str = "10 minutes") -> DataFrame:
    """Closed windows of the watermarked word count, written once each to a Parquet table."""
    work = work or run_folder(spark, "event-windows")
    run_available(start_event_windows(stream_table(spark, root, "timed_words"), work, late))
    ensure_folder(spark, f"{work}/out")
    return spark.read.schema("window_start timestamp, window_end timestamp, word string, word_count bigint") \
        .parquet(f"{work}/out")


PREFIX_SCHEMA = T.StructType([T.StructField("prefix", T.StringType()), T.StructField("line_count", T.LongType())])


def prefix_totals(lines: DataFrame, n: int = 13) -> DataFrame:
    """Streaming running line counts per n-code-point prefix; shorter lines are ignored."""
    return (lines.select(prefix("line", n).alias("prefix")).where(F.col("prefix").isNotNull())
            .groupBy("prefix").agg(F.count(F.lit(1)).alias("line_count")))


def start_prefix_counter(lines: DataFrame, work: str, available_now: bool = True, processing_time: str = "5 seconds"):
    writer = (prefix_totals(lines).writeStream.queryName("prefix_counter").outputMode("update")
              .option("checkpointLocation", f"{work}/checkpoint").foreachBatch(versioned_upsert(f"{work}/out", PREFIX_SCHEMA, ["prefix"])))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_prefix_counts(spark: SparkSession, work: str) -> DataFrame:
    return read_version(spark, f"{work}/out", PREFIX_SCHEMA)


def hourly_prefix_counter(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run (or resume, given the same ``work``) the per-prefix line counter; return the totals table."""
    work = work or run_folder(spark, "prefix-counter")
    run_available(start_prefix_counter(stream_table(spark, root, "timed_words"), work))
    return read_prefix_counts(spark, work)


PREFIX_COUNTS_SQL = """
SELECT substr(line, 1, 13) AS prefix, count(*) AS line_count FROM timed_words WHERE length(line) >= 13 GROUP BY 1
"""
