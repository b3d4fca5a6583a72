"""Replayed micro-batches must not change sink contents."""

import datetime as dt

from pyspark.sql import types as T

from logweave.streaming import news as snews
from logweave.streaming.sinks import batch_log, compact, latest_by_key, read_batch_log

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])


def test_replayed_batch_replaces_its_own_output(spark, scratch):
    out = scratch + "/log"
    write = batch_log(out)
    write(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), 0)
    write(spark.createDataFrame([("a", 2)], SCHEMA), 1)
    write(spark.createDataFrame([("a", 2)], SCHEMA), 1)  # the same batch delivered again
    rows = sorted((r.batch_id, r.k, r.n) for r in read_batch_log(spark, out, SCHEMA).collect())
    assert rows == [(0, "a", 1), (0, "b", 1), (1, "a", 2)]
    latest = sorted(tuple(r) for r in latest_by_key(spark, out, SCHEMA, ["k"]).collect())
    assert latest == [("a", 2), ("b", 1)]
    compact(spark, out, SCHEMA, ["k"], scratch + "/compact")
    assert sorted(tuple(r) for r in spark.read.parquet(scratch + "/compact").collect()) == latest


def test_empty_log_reads_as_empty_table(spark, scratch):
    assert latest_by_key(spark, scratch + "/none", SCHEMA, ["k"]).count() == 0


def test_ingest_batch_replay_writes_each_message_once(spark, scratch):
    t = dt.datetime(2024, 3, 1)
    # made-up topic messages, one malformed
    batch = spark.createDataFrame(
        [(1, "news-access", 0, 1, t, "2024-03-01 1 7 100 sport view"),
         (2, "news-access", 0, 2, t, "2024-03-02 2 null 5 world view"),
         (3, "news-access", 0, 3, t, "2024-03-01 x")],
        "msg_id long, topic string, kpartition int, koffset long, arrival_ts timestamp, value string")
    write = snews.ingest_writer(scratch + "/events", scratch + "/quarantine")
    write(batch, 0)
    write(batch, 0)
    events = spark.read.parquet(scratch + "/events")
    assert sorted(r.msg_id for r in events.collect()) == [1, 2]
    assert [r.msg_id for r in spark.read.parquet(scratch + "/quarantine").collect()] == [3]
