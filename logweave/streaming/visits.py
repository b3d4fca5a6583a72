"""Blacklist filtering of the visit stream, by a given list and by one that the stream itself extends."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.layouts import VISIT, schema_of
from logweave.operators.ranking import top_n_per_group
from logweave.plans.visits import VISITS_CTE, allowed_visits, parse_visits
from logweave.session import run_folder
from logweave.streaming.sinks import batch_log, ensure_folder, read_batch_log, read_version, run_available, write_version
from logweave.tables import read_table, stream_table


def filter_stream(visit_lines: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Valid visits of the stream whose name is not blocked by the static list."""
    return allowed_visits(parse_visits(visit_lines), blacklist)


def start_filter(visit_lines: DataFrame, blacklist: DataFrame, work: str, available_now: bool = True,
                 processing_time: str = "5 seconds"):
    """Start appending the kept visits of each batch to a Parquet table under ``work`` (file sink, exactly once)."""
    writer = (filter_stream(visit_lines, blacklist).writeStream.queryName("blacklist_filter").outputMode("append")
              .format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def blacklist_filter_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Append kept visits of each batch to a Parquet table (exactly once) and return it."""
    work = work or run_folder(spark, "blacklist-filter")
    run_available(start_filter(stream_table(spark, root, "visit_lines"), read_table(spark, root, "blacklist"), work))
    ensure_folder(spark, f"{work}/out")
    return spark.read.schema("line_id bigint, visit_date date, name string").parquet(f"{work}/out")


# ------------------------------------------------- names that visit too often

KEPT_SCHEMA = schema_of("line_id bigint, arrival_ts timestamp, visit_date date, name string")
TOTALS_SCHEMA = schema_of("name string, visits bigint")
LISTED_SCHEMA = schema_of("name string, listed_at timestamp, listed_by bigint")


def _up_to_listing(visits: DataFrame, listed: DataFrame) -> DataFrame:
    """Visits of names not ``listed``, and those of listed names up to the visit that listed them."""
    in_time = F.struct("arrival_ts", "line_id") <= F.struct("listed_at", "listed_by")
    return visits.join(listed, "name", "left").where(F.col("listed_at").isNull() | in_time).select(*visits.columns)


def flood_writer(blacklist: DataFrame, work: str, daily_limit: int = 5) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that lists names whose visits of one date exceed ``daily_limit``.

    Each batch stores the visits it keeps, the number of visits per name, and a new version of
    the list. Only the first visits of a name and date can list it or be kept, and they are
    kept until then, so the stored visits are all the history that later batches need. As the
    first visits are found by arrival, a batch that comes out of order lists a name as if it
    had come in order. A retried batch replaces what it wrote.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        visits = allowed_visits(VISIT.parse(batch, keep=("line_id", "arrival_ts")), blacklist).select(*KEPT_SCHEMA.names).persist()
        try:
            first_date, last_date = visits.agg(F.min("visit_date"), F.max("visit_date")).first()
            earlier = (read_batch_log(spark, f"{work}/kept", KEPT_SCHEMA)
                       .where((F.col("batch_id") < batch_id) & F.col("visit_date").between(F.lit(first_date), F.lit(last_date)))
                       .join(visits.select("name", "visit_date").distinct(), ["name", "visit_date"], "left_semi"))
            both = earlier.select(*KEPT_SCHEMA.names, F.lit(False).alias("new")).unionByName(visits.withColumn("new", F.lit(True)))
            first = top_n_per_group(both, ["name", "visit_date"], [F.col("arrival_ts"), F.col("line_id")], daily_limit + 1)
            over = first.where(F.col("rank_no") > daily_limit).select("name", F.col("arrival_ts").alias("listed_at"), F.col("line_id").alias("listed_by"))
            known = read_version(spark, f"{work}/listed", LISTED_SCHEMA, before=batch_id)
            earliest = known.unionByName(over).groupBy("name").agg(F.min(F.struct("listed_at", "listed_by")).alias("listing"))
            write_version(earliest.select("name", "listing.*"), f"{work}/listed", batch_id)
            listed = read_version(spark, f"{work}/listed", LISTED_SCHEMA, before=batch_id + 1)
            batch_log(f"{work}/kept")(_up_to_listing(first.where("new").select(*KEPT_SCHEMA.names), listed), batch_id)
            batch_log(f"{work}/totals")(visits.groupBy("name").agg(F.count(F.lit(1)).alias("visits")), batch_id)
        finally:
            visits.unpersist()
    return write


def start_flood_list(visit_lines: DataFrame, blacklist: DataFrame, work: str, daily_limit: int = 5, available_now: bool = True,
                     processing_time: str = "5 seconds"):
    writer = (visit_lines.writeStream.queryName("visit_flood").option("checkpointLocation", f"{work}/checkpoint")
              .foreachBatch(flood_writer(blacklist, work, daily_limit)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_kept_visits(spark: SparkSession, work: str) -> DataFrame:
    """Valid visits without those of blocked names and those after a name was listed."""
    kept = read_batch_log(spark, f"{work}/kept", KEPT_SCHEMA).drop("batch_id")
    return _up_to_listing(kept, read_version(spark, f"{work}/listed", LISTED_SCHEMA))


def read_flood_list(spark: SparkSession, work: str) -> DataFrame:
    """Names listed by the stream, the visit that listed each, and the number of visits dropped since."""
    listed = read_version(spark, f"{work}/listed", LISTED_SCHEMA)
    totals = read_batch_log(spark, f"{work}/totals", TOTALS_SCHEMA).groupBy("name").agg(F.sum("visits").alias("visits"))
    kept = read_kept_visits(spark, work).groupBy("name").agg(F.count(F.lit(1)).alias("kept"))
    return (listed.join(totals, "name").join(kept, "name")
            .select("name", F.col("listed_by").alias("line_id"), "listed_at", (F.col("visits") - F.col("kept")).alias("dropped_visits")))


def visit_flood_blacklist(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run (or resume, given the same ``work``) the stream that lists names with over five visits on a date; return the list."""
    work = work or run_folder(spark, "visit-flood")
    run_available(start_flood_list(stream_table(spark, root, "visit_lines"), read_table(spark, root, "blacklist"), work))
    return read_flood_list(spark, work)


FLOOD_LIST_SQL = VISITS_CTE + """, counted AS (
  SELECT v.name, v.line_id, l.arrival_ts, row_number() OVER (PARTITION BY v.name, v.visit_date ORDER BY l.arrival_ts, v.line_id) AS nth,
         row_number() OVER (PARTITION BY v.name ORDER BY l.arrival_ts, v.line_id) AS place, count(*) OVER (PARTITION BY v.name) AS visits
  FROM visits v JOIN visit_lines l ON l.line_id = v.line_id WHERE v.name NOT IN (SELECT name FROM blacklist WHERE flag)
)
SELECT name, line_id, arrival_ts AS listed_at, visits - place AS dropped_visits
FROM counted WHERE nth > 5 QUALIFY row_number() OVER (PARTITION BY name ORDER BY place) = 1
"""
