import pytest
from pyspark.sql import Row

from logweave.plans import traffic
from tests.helpers import assert_same_rows, data_root, duck, duck_rows, spark_rows


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_heaviest_devices_match_sql(spark, name):
    root = data_root(name)
    got = spark_rows(traffic.device_traffic_top10(spark, root).orderBy("rank_no"))
    want = duck_rows(duck(root), traffic.HEAVIEST_DEVICES_SQL)
    assert_same_rows(got, want, ordered=True)


def test_ties_use_earliest_timestamp_descending(spark):
    lines = spark.createDataFrame(
        [(1, "10\ta\t5\t1"), (2, "30\ta\t5\t1"), (3, "20\tb\t10\t2"), (4, "5\tc\t10\t3"), (5, "1\td\t11\t0")],
        "line_id long, line string")
    got = [r.device_id for r in traffic.heaviest_devices(lines).orderBy("rank_no").collect()]
    assert got == ["d", "c", "b", "a"]


def test_dirty_lines_are_dropped(spark):
    rows = [(1, "7\tx\t1\t2\r"), (2, "7\tx\t1"), (3, "ts_ms\tdevice_id\tup\tdown"), (4, " 8 \t x \t 3 \t 4 "),
            (5, "9\ty\t-\t1"), (6, ""), (7, "9 y 1 1"), (8, "9\t \t1\t1"), (9, "9\tz\t1\t1\r\r")]
    lines = spark.createDataFrame(rows, "line_id long, line string")
    got = traffic.device_totals(lines).collect()
    assert sorted(got) == [Row(device_id="x", up=4, down=6, first_ts_ms=7)]


def test_ingest_splits_every_line_once(spark, scratch):
    root = data_root("odd")
    typed = traffic.traffic_log_ingest(spark, root, out=scratch + "/ingest")
    quarantine = spark.read.parquet(scratch + "/ingest/quarantine")
    all_ids = spark.read.parquet(root + "/traffic_lines.parquet").select("line_id")
    assert typed.count() + quarantine.count() == all_ids.count()
    assert typed.select("line_id").union(quarantine.select("line_id")).distinct().count() == all_ids.count()
    assert_same_rows(spark_rows(typed), duck_rows(duck(root), traffic.TRAFFIC_INGEST_SQL))


def test_text_export_lines(spark, scratch):
    root = data_root("sf0.001")
    got = spark_rows(traffic.traffic_top10_text_export(spark, root, out=scratch + "/top").orderBy("rank_no"))
    assert got == duck_rows(duck(root), traffic.HEAVIEST_TEXT_SQL + " ORDER BY rank_no")


def test_compaction_keeps_rows_and_file_cap(spark, scratch):
    import glob
    root = data_root("sf0.001")
    out = scratch + "/compact"
    got = traffic.traffic_files_compact(spark, root, n=3, out=out)
    assert len(glob.glob(out + "/*.parquet")) <= 3
    assert_same_rows(spark_rows(got), duck_rows(duck(root), traffic.TRAFFIC_ROWS_SQL))


def test_ingest_survives_out_of_range_timestamps(spark, scratch):
    import datetime as dt
    # made-up lines: one ordinary, one with an integer far outside the timestamp range
    rows = [(1, dt.datetime(2024, 3, 1), "1709251244262\tab\t1\t2"),
            (2, dt.datetime(2024, 3, 1), "9223372036854775807\tcd\t1\t2")]
    lines = spark.createDataFrame(rows, "line_id long, arrival_ts timestamp, line string")
    events_dir, quarantine_dir = traffic.ingest_log(lines, scratch + "/ingest")
    got = {r.line_id: r.event_ts for r in spark.read.parquet(events_dir).collect()}
    assert got[1] is not None and got[2] is None


def test_top_devices_from_raw_log_folder(spark, scratch):
    import os
    folder = scratch + "/logs"
    os.makedirs(folder)
    # made-up raw log files, including a header line and a trailing CR
    with open(folder + "/a.log", "w") as fh:
        fh.write("ts_ms\tdevice_id\tup\tdown\n10\ta\t5\t1\n30\ta\t5\t1\r\n20\tb\t10\t2\n")
    with open(folder + "/b.log", "w") as fh:
        fh.write("5\tc\t10\t3\n1\td\t11\t0\n")
    got = [(r.rank_no, r.device_id, r.up) for r in
           traffic.device_traffic_top10_from_folder(spark, folder).orderBy("rank_no").collect()]
    assert got == [(1, "d", 11), (2, "c", 10), (3, "b", 10), (4, "a", 10)]
