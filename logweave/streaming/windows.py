"""Sliding-window counts over live streams, and rankings of the counted windows.

Counting is a streaming aggregation on ``window(ts, length, slide)`` plus the
keys. Every row counts, however late. A stream without end should set ``late``:
a window's state is then released, and rows for it discarded, once ``ts`` has moved
that far past its end. Changed counts are written each
batch (update mode) to an idempotent batch log; the latest row per
(window, keys) is the window's count. Ranking needs a window's full set of
keys, so it runs on that table, not on update-mode output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.layouts import PRODUCT_HIT
from logweave.operators.windows import window_top_n, windowed
from logweave.plans.clicks import search_keywords
from logweave.plans.words import exploded_words
from logweave.session import run_folder
from logweave.streaming.sinks import batch_log, latest_by_key, read_batch_log, run_available
from logweave.tables import stream_table


def bounded(events: DataFrame, ts: str, late: str | None) -> DataFrame:
    """``events`` with a watermark, or unchanged so that rows count however late they come."""
    return events.withWatermark(ts, late) if late else events


def windowed_counts(events: DataFrame, ts: str, length: str, slide: str, keys: list[str], count_col: str,
                    late: str | None = None) -> DataFrame:
    """Streaming rows per (sliding window of ``ts``, keys)."""
    counts = (bounded(events, ts, late)
              .groupBy(F.window(ts, length, slide).alias("_w"), *keys)
              .agg(F.count(F.lit(1)).alias(count_col)))
    return counts.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                         *keys, count_col)


def run_windowed_counts(spark: SparkSession, events: DataFrame, ts: str, length: str, slide: str,
                        keys: dict[str, T.DataType], count_col: str, work: str, late: str | None = None,
                        available_now: bool = True, processing_time: str = "5 seconds") -> DataFrame:
    """Run ``windowed_counts`` into a batch log under ``work`` and return the counted windows."""
    counts = windowed_counts(events, ts, length, slide, list(keys), count_col, late)
    writer = (counts.writeStream.queryName(f"window_counts_{count_col}").outputMode("update")
              .option("checkpointLocation", f"{work}/checkpoint").foreachBatch(batch_log(f"{work}/out")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        run_available(query)
    schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("window_end", T.TimestampType())]
                          + [T.StructField(k, t) for k, t in keys.items()]
                          + [T.StructField(count_col, T.LongType())])
    return latest_by_key(spark, f"{work}/out", schema, ["window_start", "window_end", *keys])


def search_window_counts_stream(spark: SparkSession, root: str, work: str | None = None,
                                late: str | None = None) -> DataFrame:
    """Search keywords per 6 s / 4 s arrival window, counted by a stream."""
    work = work or run_folder(spark, "search-windows")
    keywords = search_keywords(stream_table(spark, root, "search_lines"))
    return run_windowed_counts(spark, keywords, "arrival_ts", "6 seconds", "4 seconds",
                               {"keyword": T.StringType()}, "search_count", work, late)


def search_window_top3_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The three most searched keywords per 6 s / 4 s arrival window, counted by a stream."""
    counts = search_window_counts_stream(spark, root, work)
    return window_top_n(counts, ["window_start"], "search_count", "keyword", 3) \
        .select("window_start", "window_end", "keyword", "search_count", "rank_no")


def top_products_stream(spark: SparkSession, root: str, work: str | None = None, late: str | None = None) -> DataFrame:
    """Top three products per (1 min / 10 s arrival window, category), counted by a stream."""
    work = work or run_folder(spark, "product-windows")
    hits = PRODUCT_HIT.parse(stream_table(spark, root, "product_hits"), keep=("arrival_ts",))
    counts = run_windowed_counts(spark, hits, "arrival_ts", "60 seconds", "10 seconds",
                                 {"category": T.StringType(), "product": T.StringType()}, "click_count", work, late)
    return window_top_n(counts, ["window_start", "category"], "click_count", "product", 3) \
        .select("window_start", "window_end", "category", "product", "click_count", "rank_no")


def hot_lines_stream(spark: SparkSession, root: str, work: str | None = None, late: str | None = None,
                     ascending: bool = False) -> DataFrame:
    """Top three whole lines per 10 s / 5 s arrival window, counted by a stream."""
    work = work or run_folder(spark, "line-windows")
    terms = stream_table(spark, root, "text_lines").select("arrival_ts", F.col("line").alias("term"))
    counts = run_windowed_counts(spark, terms, "arrival_ts", "10 seconds", "5 seconds",
                                 {"term": T.StringType()}, "term_count", work, late)
    return window_top_n(counts, ["window_start"], "term_count", "term", 3, ascending) \
        .select("window_start", "window_end", "term", "term_count", "rank_no")


def arrival_word_windows_stream(spark: SparkSession, root: str, work: str | None = None,
                                late: str | None = None) -> DataFrame:
    """Words per 10 min / 5 min arrival window, counted by a stream."""
    work = work or run_folder(spark, "word-windows")
    tokens = exploded_words(stream_table(spark, root, "text_lines"), keep=("arrival_ts",))
    return run_windowed_counts(spark, tokens, "arrival_ts", "10 minutes", "5 minutes",
                               {"word": T.StringType()}, "word_count", work, late)


def window_forms(events: DataFrame, ts: str, length: str, slide: str, value: str,
                 late: str | None = None) -> dict[str, DataFrame]:
    """The usual window forms of one stream, each a streaming DataFrame.

    rows: the rows with their windows; count: rows per window; total: the
    sum of ``value`` per window; by_value: rows per (window, value).
    """
    marked = bounded(events, ts, late)
    per_window = marked.groupBy(F.window(ts, length, slide).alias("_w"))
    start_end = [F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")]
    return {
        "rows": windowed(events, ts, length, slide),
        "count": per_window.agg(F.count(F.lit(1)).alias("row_count")).select(*start_end, "row_count"),
        "total": per_window.agg(F.sum(value).alias("total")).select(*start_end, "total"),
        "by_value": windowed_counts(events, ts, length, slide, [value], "value_count", late),
    }


def _variants(lines: DataFrame, length: str, slide: str) -> DataFrame:
    """A batch's lines per window, their number, and their number per keyword, as one table."""
    tagged = windowed(lines, "arrival_ts", length, slide).select("window_start", "window_end", "line_id", "line")
    keywords = windowed(search_keywords(lines), "arrival_ts", length, slide)
    limits = ["window_start", "window_end"]
    return (tagged.withColumn("form", F.lit("rows"))
            .unionByName(tagged.groupBy(*limits).agg(F.count("*").alias("line_count")).withColumn("form", F.lit("count")),
                         allowMissingColumns=True)
            .unionByName(keywords.groupBy(*limits, "keyword").agg(F.count("*").alias("line_count")).withColumn("form", F.lit("keyword")),
                         allowMissingColumns=True))


def search_window_variants(spark: SparkSession, root: str, work: str | None = None, length: str = "6 seconds",
                           slide: str = "4 seconds", max_files_per_trigger: int | None = None) -> DataFrame:
    """Every arrival window of the search stream in three forms: its rows, their number, and their number per keyword.

    Each micro-batch is counted on its own and the counts are added up when read, so the
    stream keeps no state and a late line counts like any other.
    """
    work = work or run_folder(spark, "window-variants")
    names = ["form", "window_start", "window_end", "line_id", "line", "keyword", "line_count"]
    schema = T.StructType.fromDDL("form string, window_start timestamp, window_end timestamp, line_id bigint, line string, "
                                  "keyword string, line_count bigint")
    log = batch_log(f"{work}/out")
    run_available(stream_table(spark, root, "search_lines", max_files_per_trigger).writeStream.queryName("window_variants")
                  .option("checkpointLocation", f"{work}/checkpoint")
                  .foreachBatch(lambda batch, n: log(_variants(batch, length, slide).select(*names), n))
                  .trigger(availableNow=True).start())
    found = read_batch_log(spark, f"{work}/out", schema).select(*names)
    counts = (found.where("form != 'rows'").groupBy("form", "window_start", "window_end", "keyword")
              .agg(F.sum("line_count").alias("line_count")))
    return found.where("form = 'rows'").unionByName(counts, allowMissingColumns=True)


SEARCH_WINDOW_VARIANTS_SQL = """
WITH windows AS (
  SELECT line_id, line, to_timestamp(4 * (epoch_us(arrival_ts) // 4000000 - k)) AS window_start, string_split(line, ',') AS f
  FROM search_lines, range(2) AS steps(k)
  WHERE epoch_us(arrival_ts) < (4 * (epoch_us(arrival_ts) // 4000000 - k) + 6) * 1000000
), forms AS (
  SELECT 'rows' AS form, window_start, line_id, line, NULL AS keyword, NULL AS line_count FROM windows
  UNION ALL SELECT 'count', window_start, NULL, NULL, NULL, count(*) FROM windows GROUP BY window_start
  UNION ALL SELECT 'keyword', window_start, NULL, NULL, f[2], count(*) FROM windows WHERE len(f) >= 2 GROUP BY window_start, f[2]
)
SELECT form, timezone('UTC', window_start) AS window_start, timezone('UTC', window_start) + INTERVAL 6 SECOND AS window_end,
       line_id, line, keyword, line_count FROM forms
"""
