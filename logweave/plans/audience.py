"""How many people the news site reaches: subtotals on every level, and rolling weeks from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.session import run_folder
from logweave.tables import read_table

SKETCH_BITS = 14
LEVELS = {"page": 0, "section": 1, "date": 3, "all": 7}  # grouping ids of a rollup by date, section and page


def views_subtotals(log: DataFrame) -> DataFrame:
    """Views and visitors per page, with subtotals per section and date and a grand total.

    ``level`` names the columns a row is grouped by; the others are NULL, while a NULL
    section or page in the log is a group of its own. All anonymous views count as one
    visitor. Views are counted per page and reader first. Each reader's pages are then put in
    order of date and section, which shows on what levels a page is the first of its group that
    the reader saw. These firsts add up to the visitors of every level, without sets of readers.
    """
    page = ["cdate", "section", "pageid"]
    readers = log.where(F.col("action") == "view").groupBy(*page, "userid").agg(F.count("*").alias("views"))
    known = F.col("userid").isNotNull()
    # anonymous views are one visitor in every group, so they needn't all meet in one task
    in_order = Window.partitionBy("userid", F.when(~known, F.col("pageid"))).orderBy("cdate", "section")
    same_date, same_section = (F.lag(name).over(in_order).eqNullSafe(F.col(name)) for name in ("cdate", "section"))
    first_in = (F.when(F.row_number().over(in_order) == 1, LEVELS["all"]).when(~same_date, LEVELS["date"])
                .when(~same_section, LEVELS["section"]).otherwise(LEVELS["page"]))
    counts = {f"{level}_readers": F.count_if(known & (F.col("first_in") >= left_out)) for level, left_out in LEVELS.items()}
    pages = (readers.withColumn("first_in", first_in).groupBy(*page)
             .agg(F.sum("views").alias("views"), F.max((~known).cast("int")).alias("anonymous"), *[count.alias(name) for name, count in counts.items()]))
    totals = pages.rollup(*page).agg(F.grouping_id().alias("left_out"), F.max("anonymous").alias("anonymous"),
                                     *[F.sum(name).alias(name) for name in ("views", *counts)])
    on_level = {level: F.col("left_out") == left_out for level, left_out in LEVELS.items()}
    level = F.coalesce(*[F.when(here, F.lit(name)) for name, here in on_level.items()])
    known_readers = F.coalesce(*[F.when(here, F.col(f"{name}_readers")) for name, here in on_level.items()])
    return totals.select(level.alias("level"), *page, "views", (known_readers + F.col("anonymous")).alias("visitors"))


def news_views_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Views and visitors by date, section and page in one table, with all subtotals."""
    return views_subtotals(read_table(spark, root, "news_log"))


NEWS_VIEWS_SUBTOTALS_SQL = """
SELECT CASE grouping(cdate, section, pageid) WHEN 0 THEN 'page' WHEN 1 THEN 'section' WHEN 3 THEN 'date' ELSE 'all' END AS level,
       cdate, section, pageid, count(*) AS views, count(DISTINCT coalesce(CAST(userid AS VARCHAR), 'anonymous')) AS visitors
FROM news_log WHERE action = 'view' GROUP BY ROLLUP (cdate, section, pageid)
"""


def visitor_summaries(log: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """One mergeable summary of the readers per date and page: ``cdate, pageid, visitors``.

    A summary's size is bounded however many readers a page has. All anonymous views are one visitor.
    """
    reader = F.coalesce(F.col("userid").cast("string"), F.lit("anonymous"))
    return (log.where(F.col("action") == "view").groupBy("cdate", "pageid")
            .agg(F.hll_sketch_agg(reader, F.lit(sketch_bits)).alias("visitors")))


def rolling_visitors(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Estimated distinct readers per page in the ``days`` dates up to each date of the summaries.

    A page appears for every date whose period holds a view of it. A reader who returns
    counts once. The standard error is below one percent.
    """
    dates = summaries.select(F.col("cdate").alias("end_date")).distinct()
    until = F.explode(F.sequence("cdate", F.date_add("cdate", days - 1)))
    return (summaries.select(until.alias("end_date"), "pageid", "visitors").join(dates, "end_date")
            .groupBy("end_date", "pageid").agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors_estimate")))


def page_visitors_rolling(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Store the daily visitor summaries, then estimate each page's visitors in the week up to each day from them alone."""
    path = run_folder(spark, "visitor-summaries")
    visitor_summaries(read_table(spark, root, "news_log")).write.parquet(path)
    return rolling_visitors(spark.read.parquet(path), days)
