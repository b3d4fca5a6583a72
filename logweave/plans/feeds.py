"""Jobs over raw delimited feeds: typed loads with a run-time schema, and daily completeness.

Completeness counts each distinct value once per day before it counts values per
field, so a value that fills a third of a feed is combined in every task first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.layouts import LineLayout
from logweave.functions.text import fields, null_or_empty
from logweave.functions.values import utc_date_of_millis
from logweave.session import run_folder
from logweave.tables import read_table

# Feed table: separator and field names
FEED_FIELDS = {
    "traffic_lines": ("\t", ("ts_ms", "device_id", "up", "down")),
    "timed_words": (",", ("event_time", "word")),
    "search_lines": (",", ("searcher", "keyword", "ts_ms")),
    "product_hits": (" ", ("user", "category", "product")),
    "device_readings": (",", ("device", "device_type", "signal", "date")),
    "visit_lines": (" ", ("date", "name")),
}


def delimited_feed_load(spark: SparkSession, root: str, feed: str = "search_lines", sep: str = ",",
                        ddl: str = "searcher string, keyword string, ts_ms bigint", out: str | None = None) -> DataFrame:
    """Load a feed by field names and types given at run time; return the typed rows.

    Lines that don't fit go unchanged to ``<out>/rejected``, valid ones to ``<out>/rows``.
    """
    out = out or run_folder(spark, "feed-load")
    typed = tuple(name for name, kind in (item.split() for item in ddl.split(",")) if kind != "string")
    layout = LineLayout.from_ddl(sep, ddl, trim=typed, plus_sign=True)
    valid, rejected = layout.split_valid(read_table(spark, root, feed).select("line_id", "line"), keep=("line_id",))
    valid.write.parquet(f"{out}/rows")
    rejected.write.parquet(f"{out}/rejected")
    return spark.read.schema(valid.schema).parquet(f"{out}/rows")


def completeness(lines: DataFrame, sep: str, names: tuple[str, ...]) -> DataFrame:
    """Per arrival date and field: lines, lines without a value for it, and distinct values."""
    parts = fields("line", sep)
    cells = F.array(*[F.struct(F.lit(name).alias("field"), F.get("_p", i).alias("value")) for i, name in enumerate(names)])
    values = (lines.select(utc_date_of_millis(F.unix_millis("arrival_ts")).alias("arrival_date"), parts.alias("_p"))
              .select("arrival_date", F.inline(cells)).groupBy("arrival_date", "field", "value").agg(F.count("*").alias("n")))
    missing = null_or_empty("value")
    return values.groupBy("arrival_date", "field").agg(
        F.sum("n").alias("line_count"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("missing_count"),
        F.count_if(~missing).alias("distinct_count"))


def feed_completeness_daily(spark: SparkSession, root: str) -> DataFrame:
    """Missing and distinct values of every raw feed's fields, day by day."""
    return reduce(DataFrame.unionByName, [
        completeness(read_table(spark, root, feed), sep, names).select(F.lit(feed).alias("feed"), "*")
        for feed, (sep, names) in FEED_FIELDS.items()])


FEED_LOAD_SQL = r"""
WITH parts AS (SELECT line_id, string_split(line, ',') AS f FROM search_lines),
typed AS (
  SELECT line_id, f[1] AS searcher, f[2] AS keyword,
         CASE WHEN regexp_full_match(trim(f[3], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[3], ' ') AS BIGINT) END AS ts_ms
  FROM parts WHERE len(f) = 3)
SELECT * FROM typed WHERE ts_ms IS NOT NULL
"""

FEED_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, CAST(arrival_ts AS DATE) AS arrival_date, '{name}' AS field, count(*) AS line_count,
       count(*) FILTER (WHERE coalesce(string_split(line, chr({ord(sep)}))[{i}], '') = '') AS missing_count,
       count(DISTINCT nullif(string_split(line, chr({ord(sep)}))[{i}], '')) AS distinct_count
FROM {feed} GROUP BY 2""" for feed, (sep, names) in FEED_FIELDS.items() for i, name in enumerate(names, 1))
