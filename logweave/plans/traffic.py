"""Device access-log jobs: heaviest devices, typed ingest with quarantine, exports.

The access log is tab-separated ``ts_ms, device_id, up, down`` (see
``functions.layouts.TRAFFIC``). Per-device totals are one hash aggregate with
map-side partial sums, so a hot device is pre-summed in every task before the
shuffle; the top ten is a TakeOrderedAndProject (no global sort).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.layouts import TRAFFIC
from logweave.functions.values import epoch_millis_ts, utc_date_of_millis
from logweave.operators.ranking import top_k
from logweave.session import run_folder
from logweave.tables import read_table

YEARS_1_TO_9999 = (-62_135_596_800_000, 253_402_300_799_999)  # first and last epoch millisecond
HOUR_MILLIS = 3_600_000


def heaviest_order() -> list:
    """Most bytes up, then down, then the latest first use; device id breaks remaining ties."""
    return [F.col("up").desc(), F.col("down").desc(), F.col("first_ts_ms").desc(), F.col("device_id").asc()]


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Raw access-log text files as ``line_id, line`` (line_id is unique, not sequential)."""
    return spark.read.text(folder).select(F.monotonically_increasing_id().alias("line_id"),
                                          F.col("value").alias("line"))


def device_totals(lines: DataFrame) -> DataFrame:
    """Per device: total bytes up and down and the earliest timestamp; invalid lines dropped.

    Totals are decimals, since byte counts come from raw text and can add up to more
    than 64 bits.
    """
    return (TRAFFIC.parse(lines)
            .groupBy("device_id")
            .agg(F.sum(F.col("up").cast("decimal(28,0)")).alias("up"), F.sum(F.col("down").cast("decimal(28,0)")).alias("down"),
                 F.min("ts_ms").alias("first_ts_ms")))


def _whole_bytes(name: str) -> Column:
    """A total as a 64-bit number; fails if it doesn't fit."""
    total = F.col(name)
    return (F.when(total.try_cast("bigint").isNull(), F.raise_error(F.concat(F.lit(f"total of {name} exceeds 64 bits: "), total.cast("string"))))
            .otherwise(total.try_cast("bigint")).cast("bigint").alias(name))


def heaviest_devices(lines: DataFrame, n: int = 10) -> DataFrame:
    """The n devices with most bytes up, then down, then latest first use; numbered 1..n."""
    return (top_k(device_totals(lines), heaviest_order(), n, "rank_no")
            .select("rank_no", "device_id", _whole_bytes("up"), _whole_bytes("down"), "first_ts_ms"))


def device_traffic_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten heaviest devices of the captured access log."""
    return heaviest_devices(read_table(spark, root, "traffic_lines"), 10)


def device_traffic_top10_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The ten heaviest devices of raw access-log text files in ``folder`` (one line per request)."""
    return heaviest_devices(read_log_folder(spark, folder), 10)


HEAVIEST_DEVICES_SQL = r"""
WITH parts AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM traffic_lines
), typed AS (
  SELECT CASE WHEN regexp_full_match(trim(f[1], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS ts_ms,
         trim(f[2], ' ') AS device_id,
         CASE WHEN regexp_full_match(trim(f[3], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[3], ' ') AS BIGINT) END AS up,
         CASE WHEN regexp_full_match(trim(f[4], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[4], ' ') AS BIGINT) END AS down
  FROM parts WHERE len(f) = 4
), totals AS (
  SELECT device_id, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down, min(ts_ms) AS first_ts_ms
  FROM typed
  WHERE ts_ms IS NOT NULL AND up IS NOT NULL AND down IS NOT NULL AND device_id <> ''
  GROUP BY device_id
)
SELECT CAST(row_number() OVER (ORDER BY up DESC, down DESC, first_ts_ms DESC, device_id) AS INTEGER) AS rank_no,
       device_id, up, down, first_ts_ms
FROM totals
ORDER BY rank_no
LIMIT 10
"""


def ingest_log(lines: DataFrame, out: str) -> tuple[str, str]:
    """Write valid lines as typed rows partitioned by UTC event date, invalid lines to a quarantine.

    Returns (typed folder, quarantine folder). Every input line lands in exactly
    one of them. The typed write is rebalanced on the date so a busy day is split
    across tasks and quiet days are merged, instead of one file per task per day.
    """
    valid, invalid = TRAFFIC.split_valid(lines, keep=("line_id",))
    typed = (valid.withColumn("event_ts", epoch_millis_ts("ts_ms"))
             .withColumn("event_date", utc_date_of_millis("ts_ms")))
    events_dir, quarantine_dir = f"{out}/events", f"{out}/quarantine"
    typed.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(events_dir)
    invalid.write.parquet(quarantine_dir)
    return events_dir, quarantine_dir


def traffic_log_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the access log into a typed, date-partitioned table; return the typed rows."""
    events_dir, _ = ingest_log(read_table(spark, root, "traffic_lines"), out or run_folder(spark, "traffic-ingest"))
    return spark.read.parquet(events_dir).select("line_id", "ts_ms", "device_id", "up", "down", "event_ts")


TRAFFIC_INGEST_SQL = r"""
WITH parts AS (
  SELECT line_id, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM traffic_lines
), typed AS (
  SELECT line_id,
         CASE WHEN regexp_full_match(trim(f[1], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS ts_ms,
         trim(f[2], ' ') AS device_id,
         CASE WHEN regexp_full_match(trim(f[3], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[3], ' ') AS BIGINT) END AS up,
         CASE WHEN regexp_full_match(trim(f[4], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[4], ' ') AS BIGINT) END AS down
  FROM parts WHERE len(f) = 4
)
SELECT line_id, ts_ms, device_id, up, down,
       CASE WHEN abs(ts_ms) <= 9223372036854775 THEN make_timestamp(ts_ms * 1000) END AS event_ts
FROM typed
WHERE ts_ms IS NOT NULL AND up IS NOT NULL AND down IS NOT NULL AND device_id <> ''
"""


def export_heaviest_text(lines: DataFrame, folder: str, n: int = 10) -> None:
    """Write the n heaviest devices as text lines 'device : up : down', in rank order, to a new folder."""
    (heaviest_devices(lines, n)
     .select(F.concat_ws(" : ", "device_id", F.col("up").cast("string"), F.col("down").cast("string")).alias("value"))
     .coalesce(1)
     .write.text(folder))


def traffic_top10_text_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the top ten devices as text and return the lines read back with their rank."""
    folder = out or run_folder(spark, "traffic-top10")
    export_heaviest_text(read_table(spark, root, "traffic_lines"), folder, 10)
    # one small file, read as one partition: file order is rank order
    back = spark.read.text(folder).withColumn("_i", F.monotonically_increasing_id())
    return back.select(F.row_number().over(Window.orderBy("_i")).alias("rank_no"), F.col("value").alias("line"))


HEAVIEST_TEXT_SQL = r"""
WITH top AS (""" + HEAVIEST_DEVICES_SQL + r""")
SELECT rank_no, device_id || ' : ' || CAST(up AS VARCHAR) || ' : ' || CAST(down AS VARCHAR) AS line FROM top
"""


def compact_files(df: DataFrame, folder: str, n: int) -> None:
    """Rewrite rows into at most n evenly sized Parquet files."""
    df.repartition(n).write.parquet(folder)


def traffic_files_compact(spark: SparkSession, root: str, n: int = 8, out: str | None = None) -> DataFrame:
    """Rewrite the traffic line table into at most n files and return the rows read back."""
    folder = out or run_folder(spark, "traffic-compact")
    compact_files(read_table(spark, root, "traffic_lines"), folder, n)
    return spark.read.parquet(folder).select("line_id", "arrival_ts", "line")


TRAFFIC_ROWS_SQL = "SELECT line_id, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, line FROM traffic_lines"


# ------------------------------------------------------------- allowances

def allowance_reached(lines: DataFrame, allowance: int = 5_000_000) -> DataFrame:
    """When each device used up its allowance of a calendar month (UTC): ``device_id, month, reached_ms, used, over``.

    ``reached_ms`` is the first time at which the bytes of the month so far, up and down,
    are at least ``allowance``; ``used`` counts the whole month. Devices that stay below give
    no row. Traffic is added up by hour first. Single requests are only put in order within
    the hour that crosses the allowance, so a device with most of the traffic isn't sorted
    as a whole.
    """
    volume = F.col("up").cast("decimal(28,0)") + F.col("down")
    traffic = (TRAFFIC.parse(lines).where(F.col("ts_ms").between(*YEARS_1_TO_9999))
               .select("device_id", F.trunc(utc_date_of_millis("ts_ms"), "month").alias("month"),
                       F.floor(F.col("ts_ms") / HOUR_MILLIS).alias("hour"), "ts_ms", volume.alias("volume")))
    of_month = Window.partitionBy("device_id", "month")
    earlier = of_month.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (traffic.groupBy("device_id", "month", "hour")
             .agg(F.sum("volume").alias("volume"), F.sum(F.greatest("volume", F.lit(0))).alias("most"))  # counts may be negative
             .select("device_id", "month", "hour", "most", F.sum("volume").over(of_month).alias("used"), F.sum("volume").over(earlier).alias("before")))
    crossing = (hours.where((F.col("before").isNull() | (F.col("before") < allowance)) & (F.coalesce("before", F.lit(0)) + F.col("most") >= allowance))
                .select("device_id", "month", "hour", "used", F.coalesce("before", F.lit(0)).alias("before")))
    moments = (traffic.join(crossing, ["device_id", "month", "hour"]).groupBy("device_id", "month", "hour", "used", "before", "ts_ms")
               .agg(F.sum("volume").alias("volume")))
    so_far = F.col("before") + F.sum("volume").over(Window.partitionBy("device_id", "month", "hour").orderBy("ts_ms"))
    return (moments.withColumn("so_far", so_far).where(F.col("so_far") >= allowance)
            .groupBy("device_id", "month").agg(F.min("ts_ms").alias("reached_ms"), F.first("used").alias("used"))
            .select("device_id", "month", "reached_ms", _whole_bytes("used"))
            .withColumn("over", F.col("used") - allowance))


def device_allowance_reached(spark: SparkSession, root: str) -> DataFrame:
    """The moment at which each device used up its monthly 5 MB, and by how much it went over."""
    return allowance_reached(read_table(spark, root, "traffic_lines"))


ALLOWANCE_REACHED_SQL = r"""
WITH parts AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM traffic_lines
), fields AS (
  SELECT trim(f[2], ' ') AS device_id,
         [CASE WHEN regexp_full_match(trim(x, ' '), '-?[0-9]+') THEN TRY_CAST(trim(x, ' ') AS BIGINT) END FOR x IN [f[1], f[3], f[4]]] AS n
  FROM parts WHERE len(f) = 4
), traffic AS (
  SELECT device_id, n[1] AS ts_ms, CAST(date_trunc('month', make_timestamp(n[1] * 1000)) AS DATE) AS month, CAST(n[2] AS HUGEINT) + n[3] AS volume
  FROM fields WHERE device_id <> '' AND n[1] BETWEEN -62135596800000 AND 253402300799999 AND n[2] IS NOT NULL AND n[3] IS NOT NULL
), running AS (
  SELECT *, sum(volume) OVER (PARTITION BY device_id, month ORDER BY ts_ms) AS so_far FROM traffic
)
SELECT device_id, month, min(ts_ms) FILTER (WHERE so_far >= 5000000) AS reached_ms, CAST(sum(volume) AS BIGINT) AS used,
       CAST(sum(volume) AS BIGINT) - 5000000 AS over
FROM running GROUP BY device_id, month HAVING max(so_far) >= 5000000
"""
