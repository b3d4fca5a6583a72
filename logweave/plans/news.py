"""News-site metrics over the typed daily log and the captured access topic.

Daily reports take a log date ``day`` (``datetime.date`` or 'YYYY-MM-DD'),
yesterday in UTC by default. The date filter is a plain column predicate, so it
reaches the Parquet scan (and prunes partitions when the log is partitioned
by ``cdate``).

Anonymous readers have a NULL ``userid``; every count of readers or visitors
treats all of them together as one reader, so they are grouped rather than
counted with ``count(userid)`` or ``countDistinct`` (which skip NULLs).

Per-batch topic metrics group messages into five-second batches by arrival
time (``batch_start``), which is how the capture defines a batch; the same
functions run on a static capture or on one micro-batch of a live stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.layouts import NEWS_MESSAGE
from logweave.functions.values import floor_time, ratio_half_up
from logweave.session import run_folder
from logweave.sources import jdbc
from logweave.tables import read_table

BATCH_SECONDS = 5


def yesterday_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)


def report_day(day: dt.date | str | None) -> dt.date:
    if day is None:
        return yesterday_utc()
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def _views_on(log: DataFrame, day: dt.date) -> DataFrame:
    return log.where((F.col("action") == "view") & (F.col("cdate") == F.lit(day)))


def _nulls_last(c: str) -> Column:
    return F.col(c).asc_nulls_last()


# ---------------------------------------------------------------- daily reports

def page_pv(log: DataFrame, day: dt.date) -> DataFrame:
    """Views per page on ``day`` (repeats counted), most viewed first."""
    return (_views_on(log, day).groupBy("pageid").agg(F.count(F.lit(1)).alias("pv_count"))
            .select(F.lit(day).alias("cdate"), "pageid", "pv_count")
            .orderBy(F.col("pv_count").desc(), _nulls_last("pageid")))


def page_user_views(log: DataFrame, day: dt.date) -> DataFrame:
    """Views per (page, reader) with the reader dropped: the batch 'UV' report as first written.

    It counts views per reader, not visitors; rows may repeat.
    """
    return (_views_on(log, day).groupBy("pageid", "userid").agg(F.count(F.lit(1)).alias("uv_count"))
            .select(F.lit(day).alias("cdate"), "pageid", "uv_count")
            .orderBy(F.col("uv_count").desc(), _nulls_last("pageid")))


def page_uv(log: DataFrame, day: dt.date) -> DataFrame:
    """Distinct visitors per page on ``day``; anonymous views count as one visitor.

    Two hash aggregations: distinct (page, reader) pairs, then pairs per page,
    each with map-side partial aggregation, so the hot page is combined in
    every task before its shuffle.
    """
    return (_views_on(log, day).select("pageid", "userid").distinct()
            .groupBy("pageid").agg(F.count(F.lit(1)).alias("uv_count"))
            .select(F.lit(day).alias("cdate"), "pageid", "uv_count")
            .orderBy(F.col("uv_count").desc(), _nulls_last("pageid")))


def section_rank(log: DataFrame, day: dt.date) -> DataFrame:
    """Views per section on ``day``, most viewed first."""
    return (_views_on(log, day).groupBy("section").agg(F.count(F.lit(1)).alias("se_count"))
            .select(F.lit(day).alias("cdate"), "section", "se_count")
            .orderBy(F.col("se_count").desc(), _nulls_last("section")))


def register_rate(log: DataFrame, day: dt.date) -> DataFrame:
    """Registrations / anonymous views on ``day``, half up to two places; one row always.

    Both counts come from one scan and one global aggregate.
    """
    on_day = log.where(F.col("cdate") == F.lit(day))
    counts = on_day.agg(
        F.count_if(F.col("action") == "register").alias("registrations"),
        F.count_if((F.col("action") == "view") & F.col("userid").isNull()).alias("anonymous_views"))
    return counts.select(F.lit(day).alias("cdate"), "registrations", "anonymous_views",
                         ratio_half_up("registrations", "anonymous_views", 2).alias("rate"))


def bounces(log: DataFrame, day: dt.date) -> DataFrame:
    """Views on ``day`` and the readers with exactly one view (anonymous views form one reader)."""
    per_reader = _views_on(log, day).groupBy("userid").agg(F.count(F.lit(1)).alias("n"))
    return per_reader.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("views"),
                          F.count_if(F.col("n") == 1).alias("bounces")) \
        .select(F.lit(day).alias("cdate"), "views", "bounces")


def news_daily_page_pv(spark: SparkSession, root: str, day: dt.date | str | None = None) -> DataFrame:
    """Views per page on one log date, most viewed first."""
    return page_pv(read_table(spark, root, "news_log"), report_day(day))


def news_daily_page_user_views(spark: SparkSession, root: str, day: dt.date | str | None = None) -> DataFrame:
    """Views per page and reader on one date with the reader dropped (rows may repeat)."""
    return page_user_views(read_table(spark, root, "news_log"), report_day(day))


def news_daily_page_uv(spark: SparkSession, root: str, day: dt.date | str | None = None) -> DataFrame:
    """Distinct visitors per page on one date, anonymous views counting as one visitor."""
    return page_uv(read_table(spark, root, "news_log"), report_day(day))


def news_daily_section_rank(spark: SparkSession, root: str, day: dt.date | str | None = None) -> DataFrame:
    """Views per section on one date, most viewed first."""
    return section_rank(read_table(spark, root, "news_log"), report_day(day))


def news_daily_register_rate(spark: SparkSession, root: str, day: dt.date | str | None = None) -> DataFrame:
    """Registrations per anonymous view on one date, rounded half up to two places."""
    return register_rate(read_table(spark, root, "news_log"), report_day(day))


def news_daily_bounces(spark: SparkSession, root: str, day: dt.date | str | None = None) -> DataFrame:
    """Views on one date and the number of readers who viewed exactly once."""
    return bounces(read_table(spark, root, "news_log"), report_day(day))


# SQL stating the expected daily reports; '{day}' is the report date as YYYY-MM-DD.
DAILY_PAGE_PV_SQL = """
SELECT DATE '{day}' AS cdate, pageid, count(*) AS pv_count
FROM news_log WHERE action = 'view' AND cdate = DATE '{day}'
GROUP BY pageid ORDER BY pv_count DESC, pageid ASC NULLS LAST
"""

DAILY_PAGE_USER_VIEWS_SQL = """
SELECT DATE '{day}' AS cdate, pageid, count(*) AS uv_count
FROM news_log WHERE action = 'view' AND cdate = DATE '{day}'
GROUP BY pageid, userid ORDER BY uv_count DESC, pageid ASC NULLS LAST
"""

DAILY_PAGE_UV_SQL = """
SELECT DATE '{day}' AS cdate, pageid,
       count(DISTINCT userid) + max(CASE WHEN userid IS NULL THEN 1 ELSE 0 END) AS uv_count
FROM news_log WHERE action = 'view' AND cdate = DATE '{day}'
GROUP BY pageid ORDER BY uv_count DESC, pageid ASC NULLS LAST
"""

DAILY_SECTION_RANK_SQL = """
SELECT DATE '{day}' AS cdate, section, count(*) AS se_count
FROM news_log WHERE action = 'view' AND cdate = DATE '{day}'
GROUP BY section ORDER BY se_count DESC, section ASC NULLS LAST
"""

DAILY_REGISTER_RATE_SQL = """
SELECT DATE '{day}' AS cdate, registrations, anonymous_views,
       CASE WHEN anonymous_views = 0 THEN NULL
            ELSE ((200 * registrations + anonymous_views) // (2 * anonymous_views)) / 100.0 END AS rate
FROM (SELECT count(*) FILTER (WHERE action = 'register') AS registrations,
             count(*) FILTER (WHERE action = 'view' AND userid IS NULL) AS anonymous_views
      FROM news_log WHERE cdate = DATE '{day}')
"""

DAILY_BOUNCES_SQL = """
SELECT DATE '{day}' AS cdate, CAST(coalesce(sum(n), 0) AS BIGINT) AS views, count(*) FILTER (WHERE n = 1) AS bounces
FROM (SELECT userid, count(*) AS n FROM news_log
      WHERE action = 'view' AND cdate = DATE '{day}' GROUP BY userid)
"""


# ----------------------------------------------------------- database export

METRIC_TABLES = ("page_pv", "page_uv", "section_pv", "register_rate")


def export_daily_metrics(spark: SparkSession, log: DataFrame, day: dt.date, conn: jdbc.Connection,
                         table_prefix: str = "") -> DataFrame:
    """Write the four metrics of ``day`` to their own database tables and return them in long form.

    Fails before writing anything when any target table already exists.
    """
    tables = {m: f"{table_prefix}{m}" for m in METRIC_TABLES}
    existing = [t for t in tables.values() if jdbc.table_exists(spark, conn, t)]
    if existing:
        raise FileExistsError(f"target tables already exist: {existing}")
    wide = {
        "page_pv": page_pv(log, day), "page_uv": page_uv(log, day),
        "section_pv": section_rank(log, day), "register_rate": register_rate(log, day),
    }
    for metric, table in tables.items():
        jdbc.write_table(wide[metric], conn, table, mode="error")
    out = None
    for metric, table in tables.items():
        long = _to_long(jdbc.read_table(spark, conn, table), metric, day)
        out = long if out is None else out.unionByName(long)
    return out


def _to_long(df: DataFrame, metric: str, day: dt.date) -> DataFrame:
    dims = {"page_pv": ("pageid", "pv_count"), "page_uv": ("pageid", "uv_count"),
            "section_pv": ("section", "se_count"), "register_rate": (None, "rate")}
    dim, value = dims[metric]
    return df.select(F.lit(metric).alias("metric"), F.lit(day).alias("cdate"),
                     (F.col(dim) if dim else F.lit(None)).cast("string").alias("dim"),
                     F.col(value).cast("double").alias("value"))


def news_daily_metrics_export(spark: SparkSession, root: str, day: dt.date | str | None = None,
                              url: str | None = None) -> DataFrame:
    """Write one date's page views, page visitors, section views and registration rate to four database tables."""
    return export_daily_metrics(spark, read_table(spark, root, "news_log"), report_day(day), jdbc.connection(spark, url))


DAILY_METRICS_EXPORT_SQL = """
SELECT 'page_pv' AS metric, DATE '{day}' AS cdate, CAST(pageid AS VARCHAR) AS dim, CAST(count(*) AS DOUBLE) AS value
FROM news_log WHERE action = 'view' AND cdate = DATE '{day}' GROUP BY pageid
UNION ALL
SELECT 'page_uv', DATE '{day}', CAST(pageid AS VARCHAR),
       CAST(count(DISTINCT userid) + max(CASE WHEN userid IS NULL THEN 1 ELSE 0 END) AS DOUBLE)
FROM news_log WHERE action = 'view' AND cdate = DATE '{day}' GROUP BY pageid
UNION ALL
SELECT 'section_pv', DATE '{day}', section, CAST(count(*) AS DOUBLE)
FROM news_log WHERE action = 'view' AND cdate = DATE '{day}' GROUP BY section
UNION ALL
SELECT 'register_rate', DATE '{day}', NULL,
       CASE WHEN a = 0 THEN NULL ELSE ((200 * r + a) // (2 * a)) / 100.0 END
FROM (SELECT count(*) FILTER (WHERE action = 'register') AS r,
             count(*) FILTER (WHERE action = 'view' AND userid IS NULL) AS a
      FROM news_log WHERE cdate = DATE '{day}')
"""


# ------------------------------------------------------- whole-log jobs

def write_page_pv_days(log: DataFrame, table_dir: str, days: list[dt.date] | None = None) -> None:
    """Write views per (cdate, page) into a table partitioned by cdate.

    Only the partitions of the dates computed are replaced (dynamic partition
    overwrite): running or rerunning a day replaces that day and nothing else.
    ``days=None`` computes every date of the log in one pass.
    """
    views = log.where(F.col("action") == "view")
    if days is not None:
        views = views.where(F.col("cdate").isin(*days))
    counts = views.groupBy("cdate", "pageid").agg(F.count(F.lit(1)).alias("pv_count"))
    if days is not None:  # a day's folder is replaced also if the day has no views left
        for day in days:
            (counts.where(F.col("cdate") == F.lit(day)).drop("cdate").hint("rebalance").write.mode("overwrite")
             .parquet(f"{table_dir}/cdate={day}"))
        return
    (counts.hint("rebalance", "cdate").write.mode("overwrite")  # splits busy days over tasks
     .option("partitionOverwriteMode", "dynamic").partitionBy("cdate").parquet(table_dir))


def news_page_pv_daily_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Maintain the per-day page-view table: a full run, then a rerun that replaces the same days."""
    table_dir = out or run_folder(spark, "page-pv-by-day")
    log = read_table(spark, root, "news_log")
    write_page_pv_days(log, table_dir)
    write_page_pv_days(log, table_dir)
    return spark.read.parquet(table_dir).select("cdate", "pageid", "pv_count")


PAGE_PV_BY_DAY_SQL = """
SELECT cdate, pageid, count(*) AS pv_count FROM news_log WHERE action = 'view' GROUP BY cdate, pageid
"""


def approx_page_uv(log: DataFrame, rsd: float = 0.01, method: str = "sketch") -> DataFrame:
    """Estimated distinct visitors per (cdate, page) over the whole log.

    ``method='sketch'``: HyperLogLog++ sketches (``approx_count_distinct``)
    merge map-side, so the cost per group is a fixed-size sketch whatever the
    group's size; rsd=0.01 keeps the estimate within a few percent. Suits few
    groups with many readers each.
    ``method='exact'``: distinct (cdate, page, reader) triples, then a count
    per group; two hash aggregations, cheaper when groups have few readers.
    Anonymous readers add one visitor either way.
    """
    views = log.where(F.col("action") == "view")
    if method == "exact":
        return (views.select("cdate", "pageid", "userid").distinct().groupBy("cdate", "pageid")
                .agg(F.count(F.lit(1)).alias("uv_estimate")))
    if method != "sketch":
        raise ValueError(f"unknown method {method}")
    return views.groupBy("cdate", "pageid").agg(
        (F.approx_count_distinct("userid", rsd) + F.max(F.col("userid").isNull().cast("int"))).cast("bigint")
        .alias("uv_estimate"))


def approx_daily_page_uv(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitors per (date, page) over the whole log, within a few percent."""
    return approx_page_uv(read_table(spark, root, "news_log"))


def publish_page_pv_view(spark: SparkSession, log: DataFrame, day: dt.date, view: str) -> None:
    """Register ``day``'s page views as an application-wide view ``global_temp.<view>``."""
    page_pv(log, day).createOrReplaceGlobalTempView(view)


def page_pv_shared_view(spark: SparkSession, root: str, day: dt.date | str | None = None,
                        view: str = "daily_page_pv") -> DataFrame:
    """Publish a day's page views as a shared view and read it from a second session."""
    publish_page_pv_view(spark, read_table(spark, root, "news_log"), report_day(day), view)
    other = spark.newSession()
    return other.sql(f"SELECT cdate, pageid, pv_count FROM global_temp.{view}")


def news_log_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """The log without exact repeats (all six columns compared, NULL equal to NULL)."""
    return read_table(spark, root, "news_log").distinct()


NEWS_LOG_DISTINCT_SQL = "SELECT DISTINCT cdate, ts_ms, userid, pageid, section, action FROM news_log"


def news_log_sample_fraction(spark: SparkSession, root: str, fraction: float = 0.3, seed: int = 17) -> DataFrame:
    """Each log row kept independently with probability ``fraction``."""
    return read_table(spark, root, "news_log").sample(withReplacement=False, fraction=fraction, seed=seed)


# ------------------------------------------------------- the captured topic

def parse_messages(messages: DataFrame) -> DataFrame:
    """Valid topic messages as typed events with their capture columns; invalid ones dropped."""
    return NEWS_MESSAGE.parse(messages, "value", keep=("msg_id", "kpartition", "koffset", "arrival_ts"))


def with_batch(df: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    return df.withColumn("batch_start", floor_time("arrival_ts", seconds))


def batch_page_pv(events: DataFrame) -> DataFrame:
    """Views per (batch, cdate, page) of typed events tagged with ``batch_start``."""
    return (events.where(F.col("action") == "view").groupBy("batch_start", "cdate", "pageid")
            .agg(F.count(F.lit(1)).alias("pv_count")))


def batch_page_uv(events: DataFrame) -> DataFrame:
    """Distinct readers per (batch, cdate, page); anonymous views are one reader."""
    return (events.where(F.col("action") == "view").select("batch_start", "cdate", "pageid", "userid").distinct()
            .groupBy("batch_start", "cdate", "pageid").agg(F.count(F.lit(1)).alias("uv_count")))


def batch_registrations(events: DataFrame) -> DataFrame:
    return (events.where(F.col("action") == "register").groupBy("batch_start", "cdate")
            .agg(F.count(F.lit(1)).alias("registrations")))


def batch_section_pv(events: DataFrame) -> DataFrame:
    return (events.where(F.col("action") == "view").groupBy("batch_start", "cdate", "section")
            .agg(F.count(F.lit(1)).alias("se_count")))


def batch_bounces(events: DataFrame) -> DataFrame:
    """Per batch: readers of each date with exactly one view in the batch (a count, not a rate)."""
    per_reader = (events.where(F.col("action") == "view").groupBy("batch_start", "cdate", "userid")
                  .agg(F.count(F.lit(1)).alias("n")))
    return per_reader.groupBy("batch_start").agg(F.count_if(F.col("n") == 1).alias("bounces"))


def _topic_events(spark: SparkSession, root: str) -> DataFrame:
    return with_batch(parse_messages(read_table(spark, root, "news_messages")))


def news_stream_page_uv(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readers per (five-second arrival batch, date, page) of the topic."""
    return batch_page_uv(_topic_events(spark, root))


def news_stream_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Registrations per (five-second arrival batch, date) of the topic."""
    return batch_registrations(_topic_events(spark, root))


def news_stream_section_pv(spark: SparkSession, root: str) -> DataFrame:
    """Views per (five-second arrival batch, date, section) of the topic."""
    return batch_section_pv(_topic_events(spark, root))


def news_stream_bounces(spark: SparkSession, root: str) -> DataFrame:
    """Readers per five-second arrival batch whose only view of a date in the batch is one message."""
    return batch_bounces(_topic_events(spark, root))


def batch_message_count(messages: DataFrame) -> DataFrame:
    """Messages per five-second arrival batch, valid or not."""
    return (with_batch(messages).groupBy("batch_start").agg(F.count(F.lit(1)).alias("msg_count")))


def news_batch_message_count(spark: SparkSession, root: str) -> DataFrame:
    """Messages received per five-second arrival batch of the topic."""
    return batch_message_count(read_table(spark, root, "news_messages"))


def message_totals(messages: DataFrame) -> DataFrame:
    """Messages per distinct value, compared exactly."""
    return messages.groupBy("value").agg(F.count(F.lit(1)).alias("msg_count"))


def news_message_totals(spark: SparkSession, root: str) -> DataFrame:
    """Messages per distinct value on the captured topic, valid or not."""
    return message_totals(read_table(spark, root, "news_messages"))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """For each distinct value, the message that arrived first (smallest msg_id on ties).

    ``min`` over a struct ordered (arrival_ts, msg_id, ...) is combinable, so a
    value delivered many times is reduced in every task before the shuffle;
    no group is sorted as a whole.
    """
    first = F.min(F.struct("arrival_ts", "msg_id", "kpartition", "koffset")).alias("m")
    return (messages.groupBy("value").agg(first)
            .select("m.msg_id", "m.kpartition", "m.koffset", "m.arrival_ts", "value"))


def news_message_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The first delivery of every distinct message value (earliest arrival, then smallest id)."""
    return first_deliveries(read_table(spark, root, "news_messages"))


# SQL stating the expected results over the captured topic.
NEWS_EVENTS_CTE = """
WITH parts AS (
  SELECT msg_id, kpartition, koffset, arrival_ts, string_split(value, ' ') AS p FROM news_messages
), fields AS (
  SELECT msg_id, kpartition, koffset, arrival_ts,
         make_timestamp((epoch_us(arrival_ts) // 5000000) * 5000000) AS batch_start,
         CASE WHEN regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(p[1], '%Y-%m-%d') AS DATE) END AS cdate,
         CASE WHEN regexp_full_match(p[2], '-?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS ts_ms,
         p[3] AS u, p[4] AS g, p[5] AS s, p[6] AS action, len(p) AS n
  FROM parts
), events AS (
  SELECT msg_id, kpartition, koffset, arrival_ts, batch_start, cdate, ts_ms,
         CASE WHEN u = 'null' THEN NULL ELSE TRY_CAST(u AS BIGINT) END AS userid,
         CASE WHEN g = 'null' THEN NULL ELSE TRY_CAST(g AS BIGINT) END AS pageid,
         CASE WHEN s = 'null' THEN NULL ELSE s END AS section, action
  FROM fields
  WHERE n = 6 AND cdate IS NOT NULL AND ts_ms IS NOT NULL AND action IN ('view', 'register')
    AND (u = 'null' OR (regexp_full_match(u, '-?[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL))
    AND (g = 'null' OR (regexp_full_match(g, '-?[0-9]+') AND TRY_CAST(g AS BIGINT) IS NOT NULL))
)
"""

BATCH_PAGE_PV_SQL = NEWS_EVENTS_CTE + """
SELECT batch_start, cdate, pageid, count(*) AS pv_count FROM events WHERE action = 'view'
GROUP BY batch_start, cdate, pageid
"""

BATCH_PAGE_UV_SQL = NEWS_EVENTS_CTE + """
SELECT batch_start, cdate, pageid,
       count(DISTINCT userid) + max(CASE WHEN userid IS NULL THEN 1 ELSE 0 END) AS uv_count
FROM events WHERE action = 'view' GROUP BY batch_start, cdate, pageid
"""

BATCH_REGISTRATIONS_SQL = NEWS_EVENTS_CTE + """
SELECT batch_start, cdate, count(*) AS registrations FROM events WHERE action = 'register'
GROUP BY batch_start, cdate
"""

BATCH_SECTION_PV_SQL = NEWS_EVENTS_CTE + """
SELECT batch_start, cdate, section, count(*) AS se_count FROM events WHERE action = 'view'
GROUP BY batch_start, cdate, section
"""

BATCH_BOUNCES_SQL = NEWS_EVENTS_CTE + """
SELECT batch_start, count(*) FILTER (WHERE n = 1) AS bounces
FROM (SELECT batch_start, cdate, userid, count(*) AS n FROM events WHERE action = 'view'
      GROUP BY batch_start, cdate, userid)
GROUP BY batch_start
"""

PAGE_PV_TOTALS_SQL = NEWS_EVENTS_CTE + """
SELECT cdate, pageid, count(*) AS pv_total FROM events WHERE action = 'view' GROUP BY cdate, pageid
"""

NEWS_INGEST_SQL = NEWS_EVENTS_CTE + """
SELECT msg_id, kpartition, koffset, cdate, ts_ms, userid, pageid, section, action FROM events
"""

BATCH_MESSAGE_COUNT_SQL = """
SELECT make_timestamp((epoch_us(arrival_ts) // 5000000) * 5000000) AS batch_start, count(*) AS msg_count
FROM news_messages GROUP BY 1
"""

MESSAGE_TOTALS_SQL = "SELECT value, count(*) AS msg_count FROM news_messages GROUP BY value"

FIRST_DELIVERIES_SQL = """
SELECT msg_id, kpartition, koffset, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, value
FROM (SELECT *, row_number() OVER (PARTITION BY value ORDER BY arrival_ts, msg_id) AS rn FROM news_messages)
WHERE rn = 1
"""
