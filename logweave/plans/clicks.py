"""Search keywords and product clicks per sliding arrival window.

Counts are one hash aggregate per (window, key) with partial aggregation;
the top-n per window is a ``row_number`` filter that Spark plans as
WindowGroupLimit, trimming each partition to n rows per window before the
shuffle, so a burst window costs little more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.layouts import PRODUCT_HIT
from logweave.functions.text import fields
from logweave.functions.values import utc_date
from logweave.operators.ranking import top_n_per_group
from logweave.operators.windows import window_counts, window_top_n
from logweave.plans.sqlparts import windows_sql
from logweave.tables import read_table


def search_keywords(lines: DataFrame) -> DataFrame:
    """The second comma field of each search line as written; lines with fewer fields dropped."""
    parts = fields("line", ",")
    return (lines.select("arrival_ts", parts.alias("_p")).where(F.size("_p") >= 2)
            .select("arrival_ts", F.get("_p", 1).alias("keyword")))


def keyword_window_counts(lines: DataFrame, length: str = "6 seconds", slide: str = "4 seconds") -> DataFrame:
    return window_counts(search_keywords(lines), "arrival_ts", length, slide, ["keyword"], "search_count")


def hot_search_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Searches per keyword in every 6 s / 4 s arrival window (no ranking)."""
    return keyword_window_counts(read_table(spark, root, "search_lines"))


def top_keywords(lines: DataFrame, length: str = "6 seconds", slide: str = "4 seconds", n: int = 3) -> DataFrame:
    return window_top_n(keyword_window_counts(lines, length, slide), ["window_start"], "search_count", "keyword", n) \
        .select("window_start", "window_end", "keyword", "search_count", "rank_no")


def hot_search_window_top3(spark: SparkSession, root: str) -> DataFrame:
    """The three most searched keywords per 6 s / 4 s arrival window."""
    return top_keywords(read_table(spark, root, "search_lines"))


def top_products(lines: DataFrame, length: str = "60 seconds", slide: str = "10 seconds", n: int = 3) -> DataFrame:
    """The n most clicked products per (window, category); product names stay whole."""
    hits = PRODUCT_HIT.parse(lines, keep=("arrival_ts",))
    counts = window_counts(hits, "arrival_ts", length, slide, ["category", "product"], "click_count")
    return window_top_n(counts, ["window_start", "category"], "click_count", "product", n) \
        .select("window_start", "window_end", "category", "product", "click_count", "rank_no")


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The three most clicked products per category in every 1 min / 10 s arrival window."""
    return top_products(read_table(spark, root, "product_hits"))


def trending_keywords(lines: DataFrame, n: int = 10, days: int = 7) -> DataFrame:
    """Per date, the n keywords whose searches rose most above their daily mean of the ``days`` before.

    Keywords are compared without surrounding spaces and in lower case. Dates less than
    ``days`` after the first date of any line aren't ranked. Growth is ranked as a whole
    number of searches times ``days``, so rounding breaks no ties.
    """
    searches = (search_keywords(lines).select(utc_date("arrival_ts").alias("search_date"), F.lower(F.trim("keyword")).alias("keyword"))
                .where("keyword != ''").groupBy("search_date", "keyword").agg(F.count(F.lit(1)).alias("searches")))
    before = Window.partitionBy("keyword").orderBy(F.unix_date("search_date")).rangeBetween(-days, -1)
    first = lines.agg(F.min(utc_date("arrival_ts"))).scalar()
    rising = (searches.withColumn("week_before", F.coalesce(F.sum("searches").over(before), F.lit(0)))
              .withColumn("rise", F.col("searches") * days - F.col("week_before"))
              .where((F.col("rise") > 0) & (F.date_diff("search_date", first) >= days)))
    return (top_n_per_group(rising, ["search_date"], [F.desc("rise"), F.desc("searches"), F.asc("keyword")], n)
            .select("search_date", "rank_no", "keyword", "searches", "week_before", (F.col("searches") - F.col("week_before") / days).alias("growth")))


def search_trending_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten keywords that rose most on each day against the week before."""
    return trending_keywords(read_table(spark, root, "search_lines"))


_KEYWORDS = "(SELECT arrival_ts, string_split(line, ',')[2] AS keyword FROM search_lines WHERE len(string_split(line, ',')) >= 2)"

SEARCH_WINDOW_COUNTS_SQL = f"""
SELECT window_start, window_end, keyword, count(*) AS search_count
FROM {windows_sql(_KEYWORDS, "arrival_ts", 6, 4, "arrival_ts, keyword")}
GROUP BY window_start, window_end, keyword
"""

SEARCH_WINDOW_TOP3_SQL = f"""
SELECT * FROM (
  SELECT window_start, window_end, keyword, search_count,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY search_count DESC, keyword) AS INTEGER) AS rank_no
  FROM ({SEARCH_WINDOW_COUNTS_SQL}))
WHERE rank_no <= 3
"""

_HITS = """(SELECT arrival_ts, p[2] AS category, p[3] AS product
  FROM (SELECT arrival_ts, string_split(line, ' ') AS p FROM product_hits)
  WHERE len(p) = 3 AND p[1] <> '' AND p[2] <> '' AND p[3] <> '')"""

TOP_PRODUCTS_SQL = f"""
SELECT * FROM (
  SELECT window_start, window_end, category, product, click_count,
         CAST(row_number() OVER (PARTITION BY window_start, category ORDER BY click_count DESC, product) AS INTEGER)
           AS rank_no
  FROM (SELECT window_start, window_end, category, product, count(*) AS click_count
        FROM {windows_sql(_HITS, "arrival_ts", 60, 10, "arrival_ts, category, product")}
        GROUP BY window_start, window_end, category, product))
WHERE rank_no <= 3
"""

SEARCH_TRENDING_SQL = """
WITH searches AS (
  SELECT CAST(make_timestamp(epoch_us(arrival_ts)) AS DATE) AS search_date, lower(trim(string_split(line, ',')[2], ' ')) AS keyword, count(*) AS searches
  FROM search_lines WHERE len(string_split(line, ',')) >= 2 GROUP BY 1, 2
), weeks AS (
  SELECT *, CAST(coalesce(sum(searches) OVER (PARTITION BY keyword ORDER BY search_date
                 RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS BIGINT) AS week_before
  FROM searches WHERE keyword <> ''
)
SELECT search_date, CAST(row_number() OVER (PARTITION BY search_date ORDER BY 7 * searches - week_before DESC, searches DESC, keyword) AS INTEGER) AS rank_no,
       keyword, searches, week_before, searches - week_before / 7 AS growth
FROM weeks
WHERE 7 * searches > week_before AND search_date >= (SELECT CAST(make_timestamp(epoch_us(min(arrival_ts))) AS DATE) FROM search_lines) + 7
QUALIFY rank_no <= 10
"""
