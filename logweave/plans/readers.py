"""Reports on the readers of the news site: how they come back, visit, and move between pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.values import ratio_half_up
from logweave.plans.news import report_day
from logweave.tables import read_table


def retention(log: DataFrame) -> DataFrame:
    """Per day of the first visit and days since: readers who came back, and their share of the cohort.

    Views are first reduced to one row per reader and day, so a busy reader costs no
    more than the days of the log.
    """
    days = (log.where((F.col("action") == "view") & F.col("userid").isNotNull() & F.col("cdate").isNotNull())
            .select("userid", "cdate").distinct()
            .withColumn("first_date", F.min("cdate").over(Window.partitionBy("userid"))))
    readers = (days.groupBy("first_date", F.date_diff("cdate", "first_date").alias("day_no"))
               .agg(F.count("*").alias("readers")))
    cohort = F.max(F.when(F.col("day_no") == 0, F.col("readers"))).over(Window.partitionBy("first_date"))
    return (readers.withColumn("cohort_readers", cohort)
            .withColumn("share", F.col("readers") / F.col("cohort_readers")))


def reader_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many readers come back on each later day, by the day of their first visit."""
    return retention(read_table(spark, root, "news_log"))


def sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: a reader's views with pauses of at most ``gap_minutes`` between them.

    Anonymous views can't be told apart and are left out. Repeated rows are separate
    views. A visit may cross midnight. Pauses are measured on ``ts_ms`` itself, so that
    times no timestamp can hold count too.
    """
    in_order = Window.partitionBy("userid").orderBy("ts_ms")
    pause = F.try_subtract("ts_ms", F.lag("ts_ms").over(in_order))  # NULL before the first view and where it exceeds a long
    opens = F.coalesce(pause > gap_minutes * 60_000, F.lit(True)).cast("long")
    entry = F.min(F.struct("ts_ms", F.col("pageid").isNull(), "pageid"))
    leave = F.max(F.struct("ts_ms", "pageid"))  # NULL is the smallest
    return (log.where((F.col("action") == "view") & F.col("userid").isNotNull()).select("userid", "ts_ms", "pageid", opens.alias("opens"))
            .withColumn("visit", F.sum("opens").over(in_order)).groupBy("userid", "visit")
            .agg(F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.count("*").alias("views"),
                 F.count_distinct("pageid").alias("pages"), entry["pageid"].alias("entry_page"), leave["pageid"].alias("exit_page"))
            .drop("visit"))


def reader_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Readers' visits with length, depth, entry page and exit page; half an hour of silence ends a visit."""
    return sessions(read_table(spark, root, "news_log"), gap_minutes)


def next_steps(log: DataFrame, n: int = 5) -> DataFrame:
    """Per page: the ``n`` pages that readers open next most often on the same day, with their share of all steps."""
    views = log.where((F.col("action") == "view") & F.col("userid").isNotNull() & F.col("pageid").isNotNull())
    onward = F.lead("pageid").over(Window.partitionBy("userid", "cdate").orderBy("ts_ms", "pageid"))
    steps = (views.select("pageid", onward.alias("next_pageid")).where(F.col("pageid") != F.col("next_pageid"))
             .groupBy("pageid", "next_pageid").agg(F.count("*").alias("steps")))
    of_page = Window.partitionBy("pageid")
    return (steps.withColumn("share", F.col("steps") / F.sum("steps").over(of_page))
            .withColumn("rank_no", F.row_number().over(of_page.orderBy(F.col("steps").desc(), "next_pageid"))).where(F.col("rank_no") <= n)
            .select("pageid", "rank_no", "next_pageid", "steps", "share"))


def page_next_steps(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The pages that readers open next most often, as a basis for 'read next' links."""
    return next_steps(read_table(spark, root, "news_log"), n)


def site_report(log: DataFrame, last_day: dt.date) -> DataFrame:
    """One row per log date up to ``last_day``: views, visitors, registrations, bounces and the hottest section.

    Anonymous views of a day count as one visitor. Rows are counted in each task before
    they are shuffled, so a hot section or the anonymous reader costs no more than others.
    """
    def n(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    counts = log.where(F.col("cdate") <= F.lit(last_day)).groupBy("cdate", "action", "userid", "section").agg(F.count("*").alias("n"))
    viewed = F.col("action") == "view"
    readers = counts.groupBy("cdate", "userid").agg(n(viewed).alias("views"), n(F.col("action") == "register").alias("registrations"))
    days = readers.groupBy("cdate").agg(
        F.sum("views").alias("views"), F.count_if(F.col("views") > 0).alias("visitors"), F.sum("registrations").alias("registrations"),
        F.sum(F.when(F.col("userid").isNull(), F.col("views")).otherwise(0)).alias("anonymous"), F.count_if(F.col("views") == 1).alias("bounces"))
    sections = (counts.where(viewed & F.col("section").isNotNull()).groupBy("cdate", "section").agg(F.sum("n").alias("n"))
                .groupBy("cdate").agg(F.min(F.struct((-F.col("n")).alias("n"), "section"))["section"].alias("top_section")))
    return days.join(sections, "cdate", "left").select(
        "cdate", "views", "visitors", "registrations", ratio_half_up("registrations", "anonymous").alias("register_rate"),
        "bounces", F.try_divide("bounces", "visitors").alias("bounce_rate"), "top_section")


def news_site_daily_report(spark: SparkSession, root: str, last_day: dt.date | str | None = None) -> DataFrame:
    """The whole site day by day, up to yesterday (UTC) by default."""
    return site_report(read_table(spark, root, "news_log"), report_day(last_day))


SESSIONS_SQL = """
WITH v AS (SELECT userid, ts_ms, pageid FROM news_log WHERE action = 'view' AND userid IS NOT NULL AND ts_ms IS NOT NULL),
b AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY userid ORDER BY ts_ms) > 1800000, true) AS starts FROM v),
s AS (SELECT *, sum(starts::INT) OVER (PARTITION BY userid ORDER BY ts_ms) AS visit FROM b),
e AS (SELECT *, min(ts_ms) OVER w AS start_ms, max(ts_ms) OVER w AS end_ms FROM s WINDOW w AS (PARTITION BY userid, visit))
SELECT userid, start_ms, end_ms, count(*) AS views, count(DISTINCT pageid) AS pages,
       min(pageid) FILTER (WHERE ts_ms = start_ms) AS entry_page, max(pageid) FILTER (WHERE ts_ms = end_ms) AS exit_page
FROM e GROUP BY userid, start_ms, end_ms
"""

NEXT_STEPS_SQL = """
WITH v AS (SELECT pageid, lead(pageid) OVER (PARTITION BY userid, cdate ORDER BY ts_ms, pageid) AS next_pageid
           FROM news_log WHERE action = 'view' AND userid IS NOT NULL AND pageid IS NOT NULL),
s AS (SELECT pageid, next_pageid, count(*) AS steps FROM v WHERE pageid <> next_pageid GROUP BY 1, 2)
SELECT pageid, CAST(row_number() OVER (PARTITION BY pageid ORDER BY steps DESC, next_pageid) AS INTEGER) AS rank_no, next_pageid, steps,
       steps / sum(steps) OVER (PARTITION BY pageid) AS share
FROM s QUALIFY rank_no <= 5
"""

SITE_REPORT_SQL = """
WITH d AS (SELECT cdate, count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'register') AS registrations,
                  count(*) FILTER (WHERE action = 'view' AND userid IS NULL) AS anonymous
           FROM news_log WHERE cdate < current_date GROUP BY 1),
r AS (SELECT cdate, count(*) AS visitors, count(*) FILTER (WHERE n = 1) AS bounces
      FROM (SELECT cdate, userid, count(*) AS n FROM news_log WHERE action = 'view' GROUP BY 1, 2) GROUP BY 1),
s AS (SELECT cdate, section FROM news_log WHERE action = 'view' AND section IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY cdate ORDER BY count(*) DESC, section) = 1)
SELECT cdate, views, coalesce(visitors, 0) AS visitors, registrations,
       CASE WHEN anonymous > 0 THEN ((200 * registrations + anonymous) // (2 * anonymous)) / 100.0 END AS register_rate,
       coalesce(bounces, 0) AS bounces, bounces / visitors AS bounce_rate, section AS top_section
FROM d LEFT JOIN r USING (cdate) LEFT JOIN s USING (cdate)
"""

RETENTION_SQL = """
WITH days AS (SELECT DISTINCT userid, cdate FROM news_log WHERE action = 'view' AND userid IS NOT NULL AND cdate IS NOT NULL),
firsts AS (SELECT userid, min(cdate) AS first_date FROM days GROUP BY 1),
sizes AS (SELECT first_date, count(*) AS cohort_readers FROM firsts GROUP BY 1)
SELECT first_date, CAST(cdate - first_date AS INTEGER) AS day_no, count(*) AS readers, any_value(cohort_readers) AS cohort_readers,
       count(*) / any_value(cohort_readers) AS share
FROM days JOIN firsts USING (userid) JOIN sizes USING (first_date) GROUP BY 1, 2
"""
