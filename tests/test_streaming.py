import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logweave.plans import devices, news, visits
from logweave.streaming import alerts
from logweave.streaming import devices as sdev
from logweave.streaming import events as sev
from logweave.streaming import news as snews
from logweave.streaming import visits as svis
from logweave.streaming.sinks import read_version, run_available, versioned_upsert
from logweave.tables import stream_table
from tests.helpers import assert_same_rows, data_root, duck, duck_rows, spark_rows


def test_strong_signal_filter_applies_before_grouping(spark):
    root = data_root("odd")
    got = spark_rows(sdev.strong_signal_counts(spark, root))
    want = duck_rows(duck(root), devices.READINGS_CTE +
                     "SELECT device_type, count(*) FROM readings WHERE signal > 10 GROUP BY device_type")
    assert_same_rows(got, want)


def test_ingest_quarantines_every_invalid_message(spark, scratch):
    root = data_root("odd")
    events = snews.news_stream_ingest(spark, root, work=scratch)
    quarantine = spark.read.parquet(scratch + "/quarantine")
    total = spark.read.parquet(root + "/news_messages.parquet").count()
    assert events.count() + quarantine.count() == total
    assert events.select("msg_id").union(quarantine.select("msg_id")).distinct().count() == total


def test_watermarked_windows_emit_closed_windows_only(spark, scratch):
    root = data_root("sf0.001")
    got = sev.event_window_word_counts_watermarked(spark, root, work=scratch)
    full = {(r.window_start, r.word): r.word_count
            for r in __import__("logweave.plans.events", fromlist=["x"]).event_window_word_counts(spark, root).collect()}
    rows = got.collect()
    assert rows
    newest = max(r.window_end for r in rows)
    for r in rows:
        assert full[(r.window_start, r.word)] == r.word_count
    assert len({(r.window_start, r.word) for r in rows}) == len(rows) and newest <= max(k[0] for k in full) + \
        dt.timedelta(minutes=10)


# ---- restarts over small captured feeds, written as several files (made-up rows for the test)

def write_part(folder, name, part, rows, schema):
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/{name}.parquet/part-{part:03d}.parquet")


LINES = pa.schema([("line_id", pa.int64()), ("arrival_ts", pa.timestamp("us", tz="UTC")), ("line", pa.string())])
MESSAGES = pa.schema([("msg_id", pa.int64()), ("topic", pa.string()), ("kpartition", pa.int32()),
                      ("koffset", pa.int64()), ("arrival_ts", pa.timestamp("us", tz="UTC")), ("value", pa.string())])
T0 = dt.datetime(2024, 3, 1, 20, 0, tzinfo=dt.timezone.utc)


def text_rows(start, lines):
    return [{"line_id": start + i, "arrival_ts": T0 + dt.timedelta(seconds=start + i), "line": s}
            for i, s in enumerate(lines)]


def news_rows(start, values):
    return [{"msg_id": start + i, "topic": "news-access", "kpartition": 0, "koffset": start + i,
             "arrival_ts": T0 + dt.timedelta(seconds=2 * (start + i)), "value": v} for i, v in enumerate(values)]


def test_page_totals_and_ingest_resume_without_double_counting(spark, scratch):
    feed = scratch + "/feed"
    # made-up news messages, one malformed
    first = ["2024-03-01 1709251244262 7 100 sport view", "2024-03-01 1709251244263 null 100 sport view",
             "2024-03-01 1709251244264 u12 100 sport view"]
    second = ["2024-03-01 1709251244265 8 200 movie view", "2024-03-01 1709251244266 null null null register",
              "2024-03-01 1709251244262 7 100 sport view"]
    write_part(feed, "news_messages", 1, news_rows(0, first), MESSAGES)
    totals_work, ingest_work = scratch + "/totals", scratch + "/ingest"
    run_available(snews.start_page_pv_totals(stream_table(spark, feed, "news_messages", 1), totals_work))
    run_available(snews.start_ingest(stream_table(spark, feed, "news_messages", 1), ingest_work))
    write_part(feed, "news_messages", 2, news_rows(10, second), MESSAGES)
    for _ in range(2):  # a second restart with nothing new changes nothing
        run_available(snews.start_page_pv_totals(stream_table(spark, feed, "news_messages", 1), totals_work))
        run_available(snews.start_ingest(stream_table(spark, feed, "news_messages", 1), ingest_work))
    totals = {(r.pageid,): r.pv_total for r in snews.read_page_pv_totals(spark, totals_work).collect()}
    assert totals == {(100,): 3, (200,): 1}
    ingested = snews.read_ingested(spark, ingest_work)
    assert sorted(r.msg_id for r in ingested.collect()) == [0, 1, 10, 11, 12]
    compacted = snews.compact_ingested(spark, ingest_work, scratch + "/compacted")
    assert sorted(spark_rows(compacted)) == sorted(spark_rows(ingested))
    assert [r.msg_id for r in spark.read.parquet(ingest_work + "/quarantine").collect()] == [2]


def test_prefix_counter_resumes(spark, scratch):
    feed, work = scratch + "/feed", scratch + "/work"
    write_part(feed, "timed_words", 1, text_rows(0, ["2024-03-01 16:40:00,a", "short", "2024-03-01 16:59:59,b"]),
               LINES)
    run_available(sev.start_prefix_counter(stream_table(spark, feed, "timed_words", 1), work))
    write_part(feed, "timed_words", 2, text_rows(10, ["2024-03-01 16:01:00,c", "2024-03-01 17:00:00,d"]), LINES)
    run_available(sev.start_prefix_counter(stream_table(spark, feed, "timed_words", 1), work))
    got = {r.prefix: r.line_count for r in sev.read_prefix_counts(spark, work).collect()}
    assert got == {"2024-03-01 16": 3, "2024-03-01 17": 1}


WINDOW_CASES = [
    ("search_window_counts_stream", "SEARCH_WINDOW_COUNTS_SQL"),
    ("search_window_top3_stream", "SEARCH_WINDOW_TOP3_SQL"),
    ("top_products_stream", "TOP_PRODUCTS_SQL"),
    ("hot_lines_stream", "HOT_LINES_SQL"),
    ("arrival_word_windows_stream", "ARRIVAL_WINDOW_WORDS_SQL"),
]


def test_window_counts_across_batches_and_restart(spark, scratch):
    from pyspark.sql import types as T
    from logweave.streaming.windows import run_windowed_counts
    feed, work = scratch + "/feed", scratch + "/work"
    base = dt.datetime(2024, 3, 1, 0, 0, tzinfo=dt.timezone.utc)
    rows = lambda start, secs: [{"line_id": start + i, "arrival_ts": base + dt.timedelta(seconds=s), "line": "k"}
                                for i, s in enumerate(secs)]
    write_part(feed, "text_lines", 1, rows(0, [8, 9]), LINES)
    write_part(feed, "text_lines", 2, rows(10, [10, 11]), LINES)

    def run():
        lines = stream_table(spark, feed, "text_lines", 1).select("arrival_ts", "line")
        return run_windowed_counts(spark, lines, "arrival_ts", "6 seconds", "4 seconds",
                                   {"line": T.StringType()}, "n", work, "1 minute")
    run()
    write_part(feed, "text_lines", 3, rows(20, [12]), LINES)
    got = {r.window_start.second: r.n for r in run().collect()}
    assert got == {4: 2, 8: 5, 12: 1}


@pytest.mark.parametrize("metric,sql", [("page_pv", "BATCH_PAGE_PV_SQL"), ("page_uv", "BATCH_PAGE_UV_SQL"),
                                        ("section_pv", "BATCH_SECTION_PV_SQL"),
                                        ("registrations", "BATCH_REGISTRATIONS_SQL"),
                                        ("messages", "BATCH_MESSAGE_COUNT_SQL")])
def test_live_batch_metrics_match_sql(spark, metric, sql):
    root = data_root("odd")
    got = snews.news_batch_metric_stream(spark, root, metric)
    assert_same_rows(spark_rows(got), duck_rows(duck(root), getattr(news, sql)))


def test_uv_per_batch_fixture(spark, scratch):
    feed = scratch + "/feed"
    # made-up messages: users 9582, 9582, 9583, 9584, 9585 on one page in one batch
    values = [f"2024-03-01 1709251244262 {u} 264 local view" for u in (9582, 9582, 9583, 9584, 9585)]
    rows = [{"msg_id": i, "topic": "news-access", "kpartition": 0, "koffset": i,
             "arrival_ts": T0 + dt.timedelta(milliseconds=100 * i), "value": v} for i, v in enumerate(values)]
    write_part(feed, "news_messages", 1, rows, MESSAGES)
    got = snews.news_batch_metric_stream(spark, feed, "page_uv", work=scratch + "/work").collect()
    assert [(r.pageid, r.uv_count) for r in got] == [(264, 4)]


def test_window_forms_agree_with_batch_windows(spark, scratch):
    from pyspark.sql import functions as F
    from logweave.streaming.windows import window_forms
    feed = scratch + "/feed"
    base = dt.datetime(2024, 3, 1, 0, 0, tzinfo=dt.timezone.utc)
    rows = [{"line_id": i, "arrival_ts": base + dt.timedelta(seconds=s), "line": w}
            for i, (s, w) in enumerate([(8, "a"), (9, "b"), (10, "a"), (11, "a")])]
    write_part(feed, "text_lines", 1, rows, LINES)
    events = stream_table(spark, feed, "text_lines").withColumn("n", F.length("line"))
    forms = window_forms(events, "arrival_ts", "6 seconds", "4 seconds", "line", "1 minute")
    forms["total"] = window_forms(events, "arrival_ts", "6 seconds", "4 seconds", "n", "1 minute")["total"]
    results = {}
    for name, df in forms.items():
        mode = "append" if name == "rows" else "complete"
        q = (df.writeStream.outputMode(mode).format("memory").queryName(f"forms_{name}")
             .option("checkpointLocation", f"{scratch}/cp_{name}").trigger(availableNow=True).start())
        run_available(q)
        results[name] = spark.table(f"forms_{name}").collect()
    assert len(results["rows"]) == 6
    assert {r.window_start.second: r.row_count for r in results["count"]} == {4: 2, 8: 4}
    assert {r.window_start.second: r.total for r in results["total"]} == {4: 2, 8: 4}
    assert {(r.window_start.second, r.line): r.value_count for r in results["by_value"]} == \
        {(4, "a"): 1, (4, "b"): 1, (8, "a"): 3, (8, "b"): 1}


def test_kafka_records_decode_to_topic_rows(spark):
    from logweave.sources.streams import decode_kafka
    # made-up Kafka-shaped records
    records = spark.createDataFrame(
        [(None, bytearray("2024-03-01 1 7 100 sport view".encode()), "news-access", 3, 41, T0),
         (None, None, "news-access", 3, 42, T0), (None, bytearray("héllo".encode()), "news-access", 0, 7, T0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    got = [tuple(r) for r in decode_kafka(records).orderBy("koffset").collect()]
    assert [(g[1], g[2], g[4]) for g in got] == [(0, 7, "héllo"), (3, 41, "2024-03-01 1 7 100 sport view"),
                                                 (3, 42, None)]
    decoded = decode_kafka(records)
    parsed = news.parse_messages(decoded.withColumn("msg_id", decoded["koffset"]))
    assert parsed.count() == 1


def test_page_pv_append_mode_emits_closed_batches_once(spark, scratch):
    from logweave.streaming.sinks import read_batch_log
    feed, work = scratch + "/feed", scratch + "/work"
    view = "2024-03-01 1709251244262 7 100 sport view"
    early = [{"msg_id": i, "topic": "news-access", "kpartition": 0, "koffset": i,
              "arrival_ts": T0 + dt.timedelta(seconds=i), "value": view} for i in range(3)]
    late = [{"msg_id": 10, "topic": "news-access", "kpartition": 0, "koffset": 10,
             "arrival_ts": T0 + dt.timedelta(minutes=10), "value": view}]
    write_part(feed, "news_messages", 1, early, MESSAGES)
    write_part(feed, "news_messages", 2, late, MESSAGES)
    run_available(snews.start_page_pv_per_batch(stream_table(spark, feed, "news_messages", 1), work, emit="append"))
    rows = read_batch_log(spark, work + "/out", snews.PAGE_PV_SCHEMA).collect()
    # the first batch [0 s, 5 s) is closed by the later arrival and written once; the last stays open
    assert [(r.batch_start, r.pv_count) for r in rows] == [(T0.replace(tzinfo=None), 3)]


def test_bounces_stream_emits_closed_batches(spark, scratch):
    from logweave.streaming.sinks import read_batch_log
    feed, work = scratch + "/feed", scratch + "/work"
    # made-up messages: reader 7 views twice, reader 8 and the anonymous reader once each, all in one batch
    values = ["2024-03-01 1 7 100 sport view", "2024-03-01 2 7 101 sport view", "2024-03-01 3 8 100 sport view",
              "2024-03-01 4 null 100 sport view", "2024-03-01 5 null null null register"]
    first = [{"msg_id": i, "topic": "news-access", "kpartition": 0, "koffset": i,
              "arrival_ts": T0 + dt.timedelta(milliseconds=500 * i), "value": v} for i, v in enumerate(values)]
    closer = [{"msg_id": 99, "topic": "news-access", "kpartition": 0, "koffset": 99,
               "arrival_ts": T0 + dt.timedelta(minutes=10), "value": values[0]}]
    write_part(feed, "news_messages", 1, first, MESSAGES)
    write_part(feed, "news_messages", 2, closer, MESSAGES)
    run_available(snews.start_bounces_per_batch(stream_table(spark, feed, "news_messages", 1), work))
    rows = read_batch_log(spark, work + "/out", snews.BOUNCES_SCHEMA).collect()
    assert [(r.batch_start, r.bounces) for r in rows] == [(T0.replace(tzinfo=None), 2)]


def test_live_trigger_form_runs_and_stops(spark, scratch):
    from logweave.streaming.visits import start_filter
    root = data_root("odd")
    query = start_filter(stream_table(spark, root, "visit_lines"), spark.read.parquet(root + "/blacklist.parquet"),
                         scratch, available_now=False, processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.schema("line_id bigint, visit_date date, name string").parquet(scratch + "/out")
    assert_same_rows(spark_rows(got), duck_rows(duck(root), visits.ALLOWED_VISITS_SQL))


def test_page_views_count_messages_older_than_the_last_run(spark, scratch):
    feed, work = scratch + "/feed", scratch + "/work"
    view = "2024-03-01 1709251244262 7 100 sport view"

    def message(i, arrival):
        return {"msg_id": i, "topic": "news-access", "kpartition": 0, "koffset": i, "arrival_ts": arrival, "value": view}

    write_part(feed, "news_messages", 1, [message(1, T0 + dt.timedelta(minutes=30))], MESSAGES)
    snews.news_stream_page_pv(spark, feed, work).collect()
    write_part(feed, "news_messages", 2, [message(2, T0), message(3, T0 + dt.timedelta(minutes=30))], MESSAGES)
    counts = {r.batch_start: r.pv_count for r in snews.news_stream_page_pv(spark, feed, work).collect()}
    assert counts == {T0.replace(tzinfo=None): 1, (T0 + dt.timedelta(minutes=30)).replace(tzinfo=None): 2}


def reading_rows(start, readings):
    """Made-up readings, given as device and hours after the first."""
    return [{"line_id": start + i, "arrival_ts": T0 + dt.timedelta(hours=hours), "line": f"{device},gauge,1.5,2024-03-01"}
            for i, (device, hours) in enumerate(readings)]


def test_silences_span_restarts_and_late_readings(spark, scratch):
    feed, work = scratch + "/feed", scratch + "/work"

    def silences():
        run_available(sdev.start_active_stretches(stream_table(spark, feed, "device_readings", 1), work))
        hours = {None: None} | {(T0 + dt.timedelta(hours=h)).replace(tzinfo=None): h for h in range(200)}
        return sorted(((r.device, hours[r.last_seen], hours[r.next_seen]) for r in sdev.read_silences(spark, work).collect()), key=str)

    write_part(feed, "device_readings", 1, reading_rows(0, [("a", 0), ("b", 0), ("a", 12)]), LINES)
    assert silences() == []  # a pause of exactly the limit is none
    write_part(feed, "device_readings", 2, reading_rows(10, [("a", 40), ("b", 1)]), LINES)
    assert silences() == [("a", 12, 40), ("b", 1, None)]
    write_part(feed, "device_readings", 3, reading_rows(20, [("a", 25), ("b", 30)]), LINES)  # the first comes late
    assert silences() == [("a", 12, 25), ("a", 25, 40), ("b", 1, 30)]


def test_live_bounces_belong_to_the_batch_that_read_them(spark, scratch):
    feed, work = scratch + "/feed", scratch + "/work"
    view = "2024-03-01 1709251244262 {} 100 sport view"
    for part, readers in enumerate([(7, 7, 8, "null"), (7, "null", "null")]):  # made-up readers
        write_part(feed, "news_messages", part, news_rows(10 * part, [view.format(reader) for reader in readers] + ["broken"]), MESSAGES)
        for _ in range(2):  # a restart with nothing new changes nothing
            query = snews.start_live_bounces(stream_table(spark, feed, "news_messages"), work, "1 second")
            query.processAllAvailable()
            query.stop()
    found = {r.msg_id: (r.batch_no, r.batch_bounces) for r in snews.read_live_bounces(spark, work).collect()}
    assert found == {0: (0, 2), 1: (0, 2), 2: (0, 2), 3: (0, 2), 10: (1, 1), 11: (1, 1), 12: (1, 1)}
    batch = spark.createDataFrame(news_rows(10, [view.format(7)]), "msg_id long, topic string, kpartition int, koffset long, arrival_ts timestamp, value string")
    snews.live_bounces_writer(f"{work}/out")(batch, 1)  # a retry replaces the batch's rows
    assert {r.msg_id for r in snews.read_live_bounces(spark, work).where("batch_no = 1").collect()} == {10}


def test_redeliveries_are_paired_across_restarts(spark, scratch):
    feed, work = scratch + "/feed", scratch + "/work"

    def deliveries_at(start, minutes):
        return [{**row, "arrival_ts": T0 + dt.timedelta(minutes=minute)} for row, minute in zip(news_rows(start, ["same"] * len(minutes)), minutes)]

    for part, minutes in enumerate([[10], [70, 131], [5, 140]]):  # the third part brings an earlier first delivery
        write_part(feed, "news_messages", part, deliveries_at(10 * part, minutes), MESSAGES)
        run_available(snews.start_redeliveries(stream_table(spark, feed, "news_messages", 1), work))
    found = {r.msg_id: r.first_msg_id for r in snews.read_redeliveries(spark, work).collect()}
    assert found == {0: 20, 10: 0, 21: 11}


def test_pairing_takes_more_tasks_for_more_messages(spark, scratch):
    hourly = [{**row, "arrival_ts": T0 + dt.timedelta(hours=hour)} for hour, row in enumerate(news_rows(0, ["same"] * 100))]
    batch = spark.createDataFrame(hourly, "msg_id long, topic string, kpartition int, koffset long, arrival_ts timestamp, value string")
    snews.redeliveries_writer(scratch, task_rows=5)(batch, 0)
    assert {r.msg_id: r.first_msg_id for r in snews.read_redeliveries(spark, scratch).collect()} == {n: n - 1 for n in range(1, 100)}
    tasks = spark.read.parquet(f"{scratch}/out").groupBy(F.input_file_name()).count().collect()  # each task writes a file
    assert len(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions")) and max(r["count"] for r in tasks) < 30


def test_upserted_totals_keep_one_row_and_survive_a_failed_batch(spark, scratch):
    write = versioned_upsert(scratch, sev.PREFIX_SCHEMA, ["prefix"])

    def totals(rows):
        return spark.createDataFrame(rows, sev.PREFIX_SCHEMA)

    write(totals([("a", 1), ("b", 2)]), 0)
    failing = totals([("a", 9)]).selectExpr("prefix", "CASE WHEN line_count = 9 THEN raise_error('made-up failure') ELSE line_count END AS line_count")
    with pytest.raises(Exception, match="made-up failure"):
        write(failing, 1)
    assert sorted(spark_rows(read_version(spark, scratch, sev.PREFIX_SCHEMA))) == [("a", 1), ("b", 2)]
    for _ in range(2):  # the retry, and one more
        write(totals([("a", 3), ("c", 1)]), 1)
        assert sorted(spark_rows(read_version(spark, scratch, sev.PREFIX_SCHEMA))) == [("a", 3), ("b", 2), ("c", 1)]


def test_late_views_leave_earlier_figures(spark, scratch):
    feed, work = scratch + "/feed", scratch + "/work"
    view = "2024-03-01 1709251244262 7 100 sport view"
    for part, hours in enumerate([[0, 1], [5, 30], [2]]):  # the last one is delivered late
        rows = [{**row, "arrival_ts": T0 + dt.timedelta(hours=hour)} for row, hour in zip(news_rows(10 * part, [view] * len(hours)), hours)]
        write_part(feed, "news_messages", part, rows, MESSAGES)
        found = sorted((r.known_on.day, r.added_views, r.views_known) for r in snews.news_views_restated(spark, feed, work).collect())
        assert found == [[(1, 2, 2)], [(1, 2, 2), (2, 1, 3), (3, 1, 4)], [(1, 3, 3), (2, 1, 4), (3, 1, 5)]][part]


def test_flood_list_is_the_same_in_any_order_of_batches(spark, scratch):
    blocked = spark.createDataFrame([("bo", True), ("ann", False)], "name string, flag boolean")
    # made-up visits in order of arrival: name and day of the visit
    visits = [("ann", 1), ("ann", 2), ("bo", 1), ("ann", 1), ("cy", 1), ("ann", 2), ("bo", 1), ("bo", 1), ("ann", 1), ("ann", 3), ("cy", 2), ("ann", 1), ("cy", 3)]
    rows = [{"line_id": i, "arrival_ts": T0 + dt.timedelta(minutes=i), "line": f"2024-03-0{day} {name}"} for i, (name, day) in enumerate(visits)]
    for case, parts in enumerate([[rows], [rows[:4], rows[4:9], rows[9:]], [rows[9:], rows[4:9], rows[:4]], [rows[::2], rows[1::2]]]):
        feed, work = f"{scratch}/feed{case}", f"{scratch}/work{case}"
        for number, part in enumerate(parts):
            write_part(feed, "visit_lines", number, part, LINES)
            run_available(svis.start_flood_list(stream_table(spark, feed, "visit_lines", 1), blocked, work, daily_limit=2))
        # the third visit of the first day lists ann, who comes twice more
        assert [(r.name, r.line_id, r.dropped_visits) for r in svis.read_flood_list(spark, work).collect()] == [("ann", 8, 2)]
        assert sorted(r.line_id for r in svis.read_kept_visits(spark, work).collect()) == [0, 1, 3, 4, 5, 8, 10, 12]


def test_signal_alerts_survive_restarts_and_late_readings(spark, scratch):
    # made-up signals, one a minute; "flat" never changes
    signals = {"a": [1.0, 1.1, 0.9, 1.0, 7.0, 1.0, 1.2, 1.1, 0.9, 30.0, 1.0, 1.1], "flat": [0.1] * 12}
    rows = [{"line_id": 100 * no + i, "arrival_ts": T0 + dt.timedelta(minutes=i), "line": f"{device},gauge,{signal},2024-03-01"}
            for no, (device, values) in enumerate(signals.items()) for i, signal in enumerate(values)]
    rows.sort(key=lambda row: row["arrival_ts"])

    def alerted(parts, case):
        feed, work = f"{scratch}/feed{case}", f"{scratch}/work{case}"
        for number, part in enumerate(parts):
            write_part(feed, "device_readings", number, part, LINES)
            run_available(alerts.start_signal_alerts(stream_table(spark, feed, "device_readings", 1), work, history=4, late_minutes=5))
        return sorted(spark_rows(alerts.read_signal_alerts(spark, work)))

    whole = alerted([rows], 0)
    assert [row[0] for row in whole] == [4, 9] and whole[0][3] == 1.0
    assert alerted([rows[:9], rows[9:10], rows[10:]], 1) == whole
    late = [row for row in rows if row["line_id"] in (2, 7)]  # come a few minutes after their time
    early, rest = ([row for row in part if row not in late] for part in (rows[:12], rows[12:]))
    assert alerted([early, late[:1], rest, late[1:]], 2) == whole
