"""Streaming jobs over the news access topic.

The topic is read as a stream of its captured records (a Kafka reader with
the same columns works unchanged: see ``sources.kafka``). Messages are parsed
by the declared layout; invalid ones never reach the typed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.layouts import NEWS_MESSAGE, schema_of
from logweave.functions.values import utc_date
from logweave.plans.deliveries import redeliveries
from logweave.plans.news import BATCH_SECONDS, NEWS_EVENTS_CTE, batch_page_pv, parse_messages, with_batch
from logweave.session import run_folder
from logweave.streaming.sinks import batch_log, ensure_folder, latest_by_key, read_batch_log, run_available
from logweave.streaming.windows import bounded
from logweave.tables import stream_table

EVENT_COLUMNS = ["msg_id", "kpartition", "koffset", "cdate", "ts_ms", "userid", "pageid", "section", "action"]


def _start(df: DataFrame, name: str, checkpoint: str, output_mode: str, sink, available_now: bool = True,
           processing_time: str | None = None):
    writer = (df.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


# ------------------------------------------------------------- ingest

def ingest_writer(events_dir: str, quarantine_dir: str):
    """foreachBatch: typed events by (cdate, ingest_batch), invalid messages by ingest_batch.

    Both writes replace only the partitions of their own batch id, so a
    replayed batch leaves the tables as if it ran once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_rec", NEWS_MESSAGE.record("value")).persist()
        try:
            (tagged.where(F.col("_rec").isNotNull())
             .select("msg_id", "kpartition", "koffset", "_rec.*", F.lit(batch_id).alias("ingest_batch"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("cdate", "ingest_batch").parquet(events_dir))
            (tagged.where(F.col("_rec").isNull())
             .select("msg_id", "value", F.lit(batch_id).alias("ingest_batch"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("ingest_batch").parquet(quarantine_dir))
        finally:
            tagged.unpersist()
    return write


def start_ingest(messages: DataFrame, work: str, available_now: bool = True, processing_time: str = "5 seconds"):
    return _start(messages, "news_ingest", f"{work}/checkpoint", "append",
                  ingest_writer(f"{work}/events", f"{work}/quarantine"), available_now, processing_time)


def read_ingested(spark: SparkSession, work: str) -> DataFrame:
    ensure_folder(spark, f"{work}/events")
    schema = ("msg_id bigint, kpartition int, koffset bigint, ts_ms bigint, userid bigint, pageid bigint, "
              "section string, action string, cdate date, ingest_batch bigint")
    return spark.read.schema(schema).parquet(f"{work}/events").select(*EVENT_COLUMNS)


def compact_ingested(spark: SparkSession, work: str, out: str) -> DataFrame:
    """Rewrite the ingested events as one table partitioned by cdate only.

    A long-running ingest leaves one folder per (cdate, batch); the rewrite is
    rebalanced on cdate, so a busy day is split over several files and quiet
    days are merged. Returns the compacted table.
    """
    read_ingested(spark, work).hint("rebalance", "cdate").write.partitionBy("cdate").parquet(out)
    return spark.read.parquet(out).select(*EVENT_COLUMNS)


def news_stream_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Ingest the topic into a typed, cdate-partitioned table with a quarantine; return the table."""
    work = work or run_folder(spark, "news-ingest")
    run_available(start_ingest(stream_table(spark, root, "news_messages"), work))
    return read_ingested(spark, work)


# -------------------------------------------------- per-batch page views

PAGE_PV_SCHEMA = T.StructType([T.StructField("batch_start", T.TimestampType()), T.StructField("cdate", T.DateType()),
                               T.StructField("pageid", T.LongType()), T.StructField("pv_count", T.LongType())])


def page_pv_per_batch(messages: DataFrame, late: str = "1 minute") -> DataFrame:
    """Streaming views per (five-second arrival batch, cdate, page).

    Grouping on a window of the watermarked arrival time lets Spark drop the
    state of a batch once arrivals have moved ``late`` past it.
    """
    events = parse_messages(messages).withWatermark("arrival_ts", late)
    counts = (events.where(F.col("action") == "view")
              .groupBy(F.window("arrival_ts", f"{BATCH_SECONDS} seconds").alias("_b"), "cdate", "pageid")
              .agg(F.count(F.lit(1)).alias("pv_count")))
    return counts.select(F.col("_b.start").alias("batch_start"), "cdate", "pageid", "pv_count")


def start_page_pv_per_batch(messages: DataFrame, work: str, emit: str = "update", late: str = "1 minute",
                            available_now: bool = True, processing_time: str = "5 seconds"):
    """Start the per-batch page-view stream writing to ``work/out``.

    ``emit='append'`` writes each batch's counts exactly once, after arrivals
    have moved ``late`` past the batch (the form for a live topic);
    ``emit='update'`` writes changed counts every micro-batch, so a bounded
    replay also yields its last batches, which no later arrival would close.
    """
    return _start(page_pv_per_batch(messages, late), "news_page_pv", f"{work}/checkpoint", emit,
                  batch_log(f"{work}/out"), available_now, processing_time)


def page_pv_writer(out: str):
    """foreachBatch: count the views of one micro-batch per arrival batch, date and page, and log them under its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch_log(out)(batch_page_pv(with_batch(parse_messages(batch))), batch_id)
    return write


def news_stream_page_pv(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Views per five-second arrival batch, date and page, however late a message is delivered.

    Micro-batches are counted on their own, without state; their counts are added up on reading.
    """
    work = work or run_folder(spark, "news-page-pv")
    run_available(_start(stream_table(spark, root, "news_messages"), "news_page_pv", f"{work}/checkpoint", "append",
                         page_pv_writer(f"{work}/out")))
    return (read_batch_log(spark, f"{work}/out", PAGE_PV_SCHEMA).groupBy("batch_start", "cdate", "pageid")
            .agg(F.sum("pv_count").alias("pv_count")))


# ---------------------------------------------- views as known day by day

ADDED_VIEWS_SCHEMA = schema_of("cdate date, pageid bigint, known_on date, added_views bigint")


def added_views_writer(out: str):
    """foreachBatch: count the batch's views per log date, page and UTC date of arrival, and log them under its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        views = parse_messages(batch).where(F.col("action") == "view")
        batch_log(out)(views.groupBy("cdate", "pageid", utc_date("arrival_ts").alias("known_on")).agg(F.count(F.lit(1)).alias("added_views")), batch_id)
    return write


def start_added_views(messages: DataFrame, work: str, available_now: bool = True, processing_time: str = "5 seconds"):
    return _start(messages, "news_added_views", f"{work}/checkpoint", "append", added_views_writer(f"{work}/out"), available_now, processing_time)


def read_views_restated(spark: SparkSession, work: str) -> DataFrame:
    """Per log date and page, the views known by the end of each date on which some arrived.

    Views that arrive later add rows for their own date of arrival and leave earlier figures as they were.
    """
    so_far = Window.partitionBy("cdate", "pageid").orderBy("known_on")
    return (read_batch_log(spark, f"{work}/out", ADDED_VIEWS_SCHEMA).groupBy("cdate", "pageid", "known_on")
            .agg(F.sum("added_views").alias("added_views")).withColumn("views_known", F.sum("added_views").over(so_far)))


def news_views_restated(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run (or resume, given the same ``work``) the count of views by date of arrival; return every figure ever known."""
    work = work or run_folder(spark, "news-views-restated")
    run_available(start_added_views(stream_table(spark, root, "news_messages"), work))
    return read_views_restated(spark, work)


VIEWS_RESTATED_SQL = NEWS_EVENTS_CTE + """
SELECT cdate, pageid, CAST(make_timestamp(epoch_us(arrival_ts)) AS DATE) AS known_on, count(*) AS added_views,
       CAST(sum(count(*)) OVER (PARTITION BY cdate, pageid ORDER BY known_on) AS BIGINT) AS views_known
FROM events WHERE action = 'view' GROUP BY 1, 2, 3
"""


# ----------------------------------------------------- running totals

PAGE_TOTALS_SCHEMA = T.StructType([T.StructField("cdate", T.DateType()), T.StructField("pageid", T.LongType()),
                                   T.StructField("pv_total", T.LongType())])


def page_pv_totals(messages: DataFrame) -> DataFrame:
    """Streaming running views per (cdate, page) since the first message."""
    return (parse_messages(messages).where(F.col("action") == "view").groupBy("cdate", "pageid")
            .agg(F.count(F.lit(1)).alias("pv_total")))


def start_page_pv_totals(messages: DataFrame, work: str, available_now: bool = True,
                         processing_time: str = "5 seconds"):
    return _start(page_pv_totals(messages), "news_page_pv_totals", f"{work}/checkpoint", "update",
                  batch_log(f"{work}/out"), available_now, processing_time)


def read_page_pv_totals(spark: SparkSession, work: str) -> DataFrame:
    return latest_by_key(spark, f"{work}/out", PAGE_TOTALS_SCHEMA, ["cdate", "pageid"])


def news_stream_page_pv_resumable(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run (or resume, given the same ``work`` folder) the running page-view totals; return the totals."""
    work = work or run_folder(spark, "news-page-pv-totals")
    run_available(start_page_pv_totals(stream_table(spark, root, "news_messages"), work))
    return read_page_pv_totals(spark, work)


MESSAGE_TOTALS_SCHEMA = T.StructType([T.StructField("value", T.StringType()),
                                      T.StructField("msg_count", T.LongType())])


def message_totals_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running count of identical whole messages, emitted as changed totals per batch."""
    work = work or run_folder(spark, "news-message-totals")
    counts = stream_table(spark, root, "news_messages").groupBy("value").agg(F.count(F.lit(1)).alias("msg_count"))
    run_available(_start(counts, "news_message_totals", f"{work}/checkpoint", "update", batch_log(f"{work}/out")))
    return latest_by_key(spark, f"{work}/out", MESSAGE_TOTALS_SCHEMA, ["value"])


# ------------------------------------------- per-batch metrics, live form

def _batch_window(df: DataFrame) -> DataFrame:
    return df.withColumn("_b", F.window("arrival_ts", f"{BATCH_SECONDS} seconds"))


def batch_metric_stream(messages: DataFrame, metric: str, late: str | None = None) -> DataFrame:
    """One per-batch topic metric as a streaming aggregation on five-second arrival batches.

    ``metric`` is one of page_pv, page_uv, registrations, section_pv or
    messages. Visitors are counted by deduplicating (batch, date, page,
    reader) first and counting the survivors, so no per-group set is kept.
    """
    if metric == "messages":
        counts = _batch_window(bounded(messages, "arrival_ts", late)).groupBy("_b") \
            .agg(F.count(F.lit(1)).alias("msg_count"))
        return counts.select(F.col("_b.start").alias("batch_start"), "msg_count")
    events = _batch_window(bounded(parse_messages(messages), "arrival_ts", late))
    views = events.where(F.col("action") == "view")
    if metric == "page_pv":
        keys, out, src = ["cdate", "pageid"], "pv_count", views
    elif metric == "section_pv":
        keys, out, src = ["cdate", "section"], "se_count", views
    elif metric == "registrations":
        keys, out, src = ["cdate"], "registrations", events.where(F.col("action") == "register")
    elif metric == "page_uv":
        keys, out = ["cdate", "pageid"], "uv_count"
        src = views.dropDuplicates(["_b", "cdate", "pageid", "userid"])
    else:
        raise ValueError(f"unknown metric {metric}")
    counts = src.groupBy("_b", *keys).agg(F.count(F.lit(1)).alias(out))
    return counts.select(F.col("_b.start").alias("batch_start"), *keys, out)


BATCH_METRIC_SCHEMAS = {
    "page_pv": ("cdate date, pageid bigint, pv_count bigint", ["cdate", "pageid"]),
    "page_uv": ("cdate date, pageid bigint, uv_count bigint", ["cdate", "pageid"]),
    "section_pv": ("cdate date, section string, se_count bigint", ["cdate", "section"]),
    "registrations": ("cdate date, registrations bigint", ["cdate"]),
    "messages": ("msg_count bigint", []),
}


def run_batch_metric(spark: SparkSession, messages: DataFrame, metric: str, work: str,
                     available_now: bool = True, processing_time: str = "5 seconds") -> DataFrame:
    """Run one per-batch metric stream into a batch log and return each batch's final values."""
    query = _start(batch_metric_stream(messages, metric), f"news_{metric}_per_batch", f"{work}/checkpoint",
                   "update", batch_log(f"{work}/out"), available_now, processing_time)
    if available_now:
        run_available(query)
    ddl, keys = BATCH_METRIC_SCHEMAS[metric]
    fields = [T.StructField("batch_start", T.TimestampType())] + [
        T.StructField(name, {"date": T.DateType(), "bigint": T.LongType(), "string": T.StringType()}[kind])
        for name, kind in (item.split() for item in ddl.split(", "))]
    return latest_by_key(spark, f"{work}/out", T.StructType(fields), ["batch_start", *keys])


def news_batch_metric_stream(spark: SparkSession, root: str, metric: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, f"news-{metric}-per-batch")
    return run_batch_metric(spark, stream_table(spark, root, "news_messages"), metric, work)


BOUNCES_SCHEMA = T.StructType([T.StructField("batch_start", T.TimestampType()),
                               T.StructField("bounces", T.LongType())])


def bounces_per_batch_stream(messages: DataFrame, late: str = "1 minute") -> DataFrame:
    """Streaming readers per five-second arrival batch with exactly one view of a date in it.

    Two chained aggregations: views per (batch, date, reader), then readers
    with one view per batch. Chained streaming aggregations run in append
    mode: each batch is emitted once, after arrivals have moved ``late`` past it.
    """
    views = _batch_window(parse_messages(messages).withWatermark("arrival_ts", late)) \
        .where(F.col("action") == "view")
    per_reader = views.groupBy("_b", "cdate", "userid").agg(F.count(F.lit(1)).alias("n"))
    per_batch = per_reader.groupBy("_b").agg(F.count_if(F.col("n") == 1).alias("bounces"))
    return per_batch.select(F.col("_b.start").alias("batch_start"), "bounces")


def start_bounces_per_batch(messages: DataFrame, work: str, late: str = "1 minute", available_now: bool = True,
                            processing_time: str = "5 seconds"):
    return _start(bounces_per_batch_stream(messages, late), "news_bounces", f"{work}/checkpoint", "append",
                  batch_log(f"{work}/out"), available_now, processing_time)


LIVE_BOUNCES_SCHEMA = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("cdate", T.DateType()),
                                    T.StructField("userid", T.LongType()), T.StructField("batch_bounces", T.LongType())])


def live_bounces_writer(out: str):
    """foreachBatch: log every view of the micro-batch with the batch's number of bounces.

    A bounce is a reader with a single view of a date in the batch. A retried batch has the
    same messages and number, as both come from the checkpoint, and replaces its own rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        views = NEWS_MESSAGE.parse(batch, "value", keep=("msg_id",)).where(F.col("action") == "view").select("msg_id", "cdate", "userid").persist()
        try:
            readers = views.groupBy("cdate", "userid").agg(F.count("*").alias("n"))
            bounces = readers.agg(F.count_if(F.col("n") == 1)).first()[0]
            batch_log(out)(views.withColumn("batch_bounces", F.lit(bounces).cast("bigint")), batch_id)
        finally:
            views.unpersist()
    return write


def start_live_bounces(messages: DataFrame, work: str, processing_time: str = "5 seconds"):
    """Start counting bounces in the micro-batches that the clock cuts the topic into."""
    return _start(messages, "news_live_bounces", f"{work}/checkpoint", "append", live_bounces_writer(f"{work}/out"),
                  available_now=False, processing_time=processing_time)


def read_live_bounces(spark: SparkSession, work: str) -> DataFrame:
    return (read_batch_log(spark, f"{work}/out", LIVE_BOUNCES_SCHEMA)
            .select("msg_id", "cdate", "userid", F.col("batch_id").alias("batch_no"), "batch_bounces"))


def news_stream_bounces_live(spark: SparkSession, root: str, work: str | None = None, processing_time: str = "5 seconds") -> DataFrame:
    """Read the topic in timed micro-batches until none is waiting; return every view with its batch and that batch's bounces."""
    work = work or run_folder(spark, "news-live-bounces")
    query = start_live_bounces(stream_table(spark, root, "news_messages"), work, processing_time)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_live_bounces(spark, work)


# ------------------------------------------------------- redeliveries

DELIVERY_SCHEMA = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
                                T.StructField("value", T.StringType())])
REDELIVERY_SCHEMA = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
                                  T.StructField("first_msg_id", T.LongType()), T.StructField("first_arrival_ts", T.TimestampType())])


def redeliveries_writer(work: str, limit_minutes: int = 60, task_rows: int = 200_000):
    """foreachBatch: pair the batch's messages with deliveries of the same value, in this batch or before.

    Messages are kept in a log by batch. A batch reads back only the arrivals that its own could
    meet within the limit, and writes only pairs that it takes part in. A message that arrived out
    of order may be an earlier first delivery; the pairs it changes are written again. A task pairs
    about ``task_rows`` messages, however many there are.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_log(f"{work}/messages")(batch.select(*DELIVERY_SCHEMA.names), batch_id)
        log = read_batch_log(spark, f"{work}/messages", DELIVERY_SCHEMA).where(F.col("batch_id") <= batch_id)
        new = log.where(F.col("batch_id") == batch_id)
        oldest, newest = new.agg(F.min("arrival_ts"), F.max("arrival_ts")).first()
        reach = F.expr(f"INTERVAL {limit_minutes} MINUTES")
        near = log.where(F.col("arrival_ts").between(F.lit(oldest) - reach, F.lit(newest) + reach) & F.col("value").isNotNull())
        pairs = redeliveries(near, limit_minutes, F.col("batch_id") == batch_id, 1 + near.count() // task_rows)
        batch_log(f"{work}/out")(pairs, batch_id)
    return write


def start_redeliveries(messages: DataFrame, work: str, limit_minutes: int = 60, available_now: bool = True, processing_time: str = "5 seconds"):
    return _start(messages, "news_redeliveries", f"{work}/checkpoint", "append", redeliveries_writer(work, limit_minutes),
                  available_now, processing_time)


def read_redeliveries(spark: SparkSession, work: str) -> DataFrame:
    """One row per redelivery, with the earliest first delivery that any batch found."""
    first = F.min(F.struct("first_arrival_ts", "first_msg_id"))
    return (read_batch_log(spark, f"{work}/out", REDELIVERY_SCHEMA).groupBy("msg_id", "arrival_ts").agg(first.alias("first"))
            .select("msg_id", "arrival_ts", "first.first_msg_id", "first.first_arrival_ts"))


def news_redeliveries(spark: SparkSession, root: str, work: str | None = None, limit_minutes: int = 60) -> DataFrame:
    """Run (or resume, given the same ``work``) the pairing of redelivered messages with their first delivery within the hour before."""
    work = work or run_folder(spark, "news-redeliveries")
    run_available(start_redeliveries(stream_table(spark, root, "news_messages"), work, limit_minutes))
    return read_redeliveries(spark, work)
