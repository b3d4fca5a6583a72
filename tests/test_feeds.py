"""Feed loads, feed completeness, reader retention and window variants."""

import datetime as dt

import pytest

from logweave.plans import feeds, readers, traffic
from logweave.streaming import windows
from tests.helpers import assert_same_rows, data_root, duck, duck_rows, spark_rows


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
@pytest.mark.parametrize("job, sql", [
    (feeds.delimited_feed_load, feeds.FEED_LOAD_SQL),
    (feeds.feed_completeness_daily, feeds.FEED_COMPLETENESS_SQL),
    (readers.reader_retention, readers.RETENTION_SQL),
    (readers.reader_sessions, readers.SESSIONS_SQL),
    (readers.page_next_steps, readers.NEXT_STEPS_SQL),
    (readers.news_site_daily_report, readers.SITE_REPORT_SQL),
    (windows.search_window_variants, windows.SEARCH_WINDOW_VARIANTS_SQL)])
def test_jobs_match_sql(spark, name, job, sql):
    root = data_root(name)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(duck(root), sql))


def test_feed_load_keeps_every_line_once(spark, scratch):
    root = data_root("odd")
    loaded = feeds.delimited_feed_load(spark, root, "device_readings", ddl="device string, kind string, signal double, day date",
                                       out=scratch + "/load")
    rejected = spark.read.parquet(scratch + "/load/rejected")
    assert loaded.columns == ["line_id", "device", "kind", "signal", "day"]
    ids = spark.read.parquet(root + "/device_readings.parquet").select("line_id")
    assert_same_rows(spark_rows(loaded.select("line_id").union(rejected.select("line_id"))), spark_rows(ids))


def test_completeness_counts_absent_and_empty_fields(spark):
    at = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame([(at, "a,b"), (at, "a,"), (at, "a"), (at, ""), (at, None), (at, " ,c,d")], "arrival_ts timestamp, line string")
    found = {row.field: tuple(row)[2:] for row in feeds.completeness(lines, ",", ("x", "y")).collect()}
    assert found == {"x": (6, 2, 2), "y": (6, 4, 2)}


def test_retention_counts_each_reader_once_a_day(spark):
    first, third = dt.date(2024, 3, 1), dt.date(2024, 3, 3)
    log = spark.createDataFrame([(first, 1, "view"), (first, 1, "view"), (third, 1, "view"), (first, 2, "view"), (third, 3, "view"),
                                 (first, 3, "register"), (first, None, "view")], "cdate date, userid long, action string")
    assert_same_rows(spark_rows(readers.retention(log)), [(first, 0, 2, 2, 1.0), (first, 2, 1, 2, 0.5), (third, 0, 1, 1, 1.0)])


def test_a_pause_longer_than_the_gap_starts_a_new_visit(spark):
    half_hour = 30 * 60_000
    log = spark.createDataFrame([(0, 1, None), (0, 1, 8), (half_hour, 1, 7), (2 * half_hour + 1, 1, 7), (5, 2, None), (5, None, 3)],
                                "ts_ms long, userid long, pageid long").selectExpr("*", "'view' action")
    assert_same_rows(spark_rows(readers.sessions(log)), [
        (1, 0, half_hour, 3, 2, 8, 7), (1, 2 * half_hour + 1, 2 * half_hour + 1, 1, 1, 7, 7), (2, 5, 5, 1, 0, None, None)])


def test_site_report_ends_yesterday_by_default(spark, scratch):
    today = dt.datetime.now(dt.timezone.utc).date()
    days = [today - dt.timedelta(days=n) for n in range(3)]
    rows = [(day, None, "b", "view") for day in days] + [(days[1], 4, "a", "view"), (days[2], None, None, "register")]
    log = spark.createDataFrame(rows, "cdate date, userid long, section string, action string")
    log.selectExpr("cdate", "0L ts_ms", "userid", "1L pageid", "section", "action").write.parquet(scratch + "/site/news_log.parquet")
    assert_same_rows(spark_rows(readers.news_site_daily_report(spark, scratch + "/site")), [
        (days[1], 2, 2, 0, 0.0, 2, 1.0, "a"), (days[2], 1, 1, 1, 1.0, 1, 1.0, "b")])


def test_device_totals_above_64_bits_rank_first_and_are_not_cut(spark):
    large = (1 << 63) - 1
    lines = spark.createDataFrame([(1, f"1\ta\t{large}\t0"), (2, f"2\ta\t{large}\t0"), (3, "3\tb\t5\t0")], "line_id long, line string")
    assert traffic.device_totals(lines).where("device_id = 'a'").first().up == 2 * large
    with pytest.raises(Exception, match="exceeds 64 bits"):
        traffic.heaviest_devices(lines).collect()
