"""How the news topic delivers: repeated messages, gaps and delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.layouts import NEWS_MESSAGE
from logweave.functions.values import utc_date
from logweave.operators.quantiles import exact_percentiles
from logweave.plans.news import NEWS_EVENTS_CTE
from logweave.tables import read_table


def redeliveries(messages: DataFrame, limit_minutes: int = 60, fresh: Column | None = None, partitions: int | None = None) -> DataFrame:
    """Every message whose value was delivered in the ``limit_minutes`` before, with the first such delivery.

    Messages are ordered by arrival, then id. Each message looks up the first delivery of its
    value at or after its own arrival less the limit, which is itself if it is no redelivery.
    Messages and lookups are sorted together per value and stretch of the limit's length, so a
    value with very many deliveries is spread over tasks, and its deliveries are never paired
    with one another. With ``fresh``, a condition on messages, only pairs in which either
    message meets it are returned. ``partitions`` is the number of tasks that sort.
    """
    limit = limit_minutes * 60_000_000
    fresh = F.lit(True) if fresh is None else fresh
    rows = messages.select("value", "msg_id", F.unix_micros("arrival_ts").alias("at"), fresh.alias("fresh"),
                           F.explode(F.array(F.lit(False), F.lit(True))).alias("asks"))
    # a lookup lies one limit, and so one stretch, before its message
    rows = rows.withColumn("stretch", F.floor(F.col("at") / limit) - F.col("asks").cast("int"))
    if partitions:
        rows = rows.repartition(partitions, "value", "stretch")
    delivery = F.struct("at", "msg_id", "fresh")
    backwards = Window.partitionBy("value", "stretch").orderBy(F.desc(F.col("at") - F.col("asks").cast("int") * limit), "asks", F.desc("msg_id"))
    so_far, whole = (backwards.rowsBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, Window.unboundedFollowing))
    inside = F.last(F.when(~F.col("asks"), delivery), ignorenulls=True).over(so_far)
    after = F.min(F.when(F.col("asks"), delivery)).over(whole)  # the first delivery of the next stretch, if this one has none
    return (rows.withColumn("found", F.coalesce(inside, after))
            .where(F.col("asks") & (F.col("found.msg_id") != F.col("msg_id")) & (F.col("fresh") | F.col("found.fresh")))
            .select("msg_id", F.timestamp_micros("at").alias("arrival_ts"),
                    F.col("found.msg_id").alias("first_msg_id"), F.timestamp_micros("found.at").alias("first_arrival_ts")))


REDELIVERIES_SQL = """
SELECT msg_id, arrival_ts, found.m AS first_msg_id, found.a AS first_arrival_ts FROM (
  SELECT msg_id, arrival_ts, min({'a': arrival_ts, 'm': msg_id})
    OVER (PARTITION BY value ORDER BY arrival_ts RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS found
  FROM news_messages)
WHERE found.m <> msg_id
"""


def topic_health(messages: DataFrame) -> DataFrame:
    """Lost, repeated and malformed messages and delays, per topic, partition and UTC arrival date.

    A message counts as redelivered if an earlier one (by arrival, then id) of its topic has the
    same value, wherever that arrived: all but the first message of a value. Offsets that no
    message between the day's smallest and largest carries are missing. Delays are those of valid
    messages, from ``ts_ms`` to arrival; percentiles are values that occur, NULL without valid messages.
    """
    keys = ["topic", "kpartition", "arrival_date"]
    dated = messages.withColumn("arrival_date", utc_date("arrival_ts"))
    sent = dated.withColumn("ts_ms", NEWS_MESSAGE.record("value")["ts_ms"])
    spread = F.max("koffset") - F.min("koffset") + 1
    totals = sent.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("ts_ms").isNull()).alias("invalid"), (spread - F.count_distinct("koffset")).alias("missing_offsets"))
    first = dated.groupBy("topic", "value").agg(F.min(F.struct("arrival_ts", "msg_id", "kpartition", "arrival_date")).alias("first"))
    first = first.groupBy("topic", "first.kpartition", "first.arrival_date").agg(F.count(F.lit(1)).alias("n_first"))
    valid = NEWS_MESSAGE.parse(dated, "value", keep=(*keys, "arrival_ts"))
    delays = valid.withColumn("delay", F.try_subtract(F.unix_millis("arrival_ts"), "ts_ms"))
    delays = exact_percentiles(delays, keys, "delay", {"delay_p50_ms": 50, "delay_p99_ms": 99}, width=60_000)
    return (totals.join(first, keys, "left").join(delays, keys, "left")
            .select(*keys, "messages", "invalid", (F.col("messages") - F.coalesce("n_first", F.lit(0))).alias("redelivered"),
                    "missing_offsets", "delay_p50_ms", "delay_p99_ms"))


def news_topic_health_daily(spark: SparkSession, root: str) -> DataFrame:
    """Day by day, how healthy the news topic is."""
    return topic_health(read_table(spark, root, "news_messages"))


TOPIC_HEALTH_SQL = NEWS_EVENTS_CTE + """, judged AS (
  SELECT m.topic, m.kpartition, m.koffset, CAST(make_timestamp(epoch_us(m.arrival_ts)) AS DATE) AS arrival_date, e.msg_id IS NULL AS broken,
         epoch_us(m.arrival_ts) // 1000 - e.ts_ms AS delay,
         row_number() OVER (PARTITION BY m.topic, m.value ORDER BY m.arrival_ts, m.msg_id) AS nth
  FROM news_messages m LEFT JOIN events e ON e.msg_id = m.msg_id
)
SELECT topic, kpartition, arrival_date, count(*) AS messages, count(*) FILTER (WHERE broken) AS invalid, count(*) FILTER (WHERE nth > 1) AS redelivered,
       max(koffset) - min(koffset) + 1 - count(DISTINCT koffset) AS missing_offsets,
       list_sort(list(delay) FILTER (WHERE NOT broken))[(count(delay) * 50 + 99) // 100] AS delay_p50_ms,
       list_sort(list(delay) FILTER (WHERE NOT broken))[(count(delay) * 99 + 99) // 100] AS delay_p99_ms
FROM judged GROUP BY topic, kpartition, arrival_date
"""
