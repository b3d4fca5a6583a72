import datetime as dt
import math
import random

import pytest

from logweave.operators.quantiles import exact_percentiles
from logweave.plans import clicks, deliveries, traffic
from tests.helpers import assert_same_rows, data_root, duck, duck_rows, spark_rows


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", [(traffic.device_allowance_reached, traffic.ALLOWANCE_REACHED_SQL),
                                     (clicks.search_trending_daily, clicks.SEARCH_TRENDING_SQL),
                                     (deliveries.news_topic_health_daily, deliveries.TOPIC_HEALTH_SQL)])
def test_jobs_match_sql(spark, name, job, sql):
    root = data_root(name)
    expected = duck_rows(duck(root), sql)
    assert expected
    assert_same_rows(spark_rows(job(spark, root)), expected)


def test_an_allowance_may_be_crossed_by_requests_of_one_moment(spark):
    hour = 3_600_000
    start = int(dt.datetime(2024, 1, 31, 22, tzinfo=dt.timezone.utc).timestamp() * 1000)
    # made-up requests: time, device, bytes up and down; the last hour belongs to the next month
    requests = [(start + 5, "a", 30, 30), (start + 5, "a", 40, 0), (start + 2, "a", 9, 0), (start + hour, "a", 1, 0), (start + 2 * hour, "a", 99, 0),
                (start, "b", 120, 0), (start + 1, "b", -110, 0), (10 ** 18, "b", 500, 0), (start, "c", 2 ** 62, 2 ** 61), (start, "c", -2 ** 62, 0)]
    lines = spark.createDataFrame([("\t".join(map(str, request)),) for request in requests], "line string")
    found = {(r.device_id, r.month): (r.reached_ms - start, r.used, r.over) for r in traffic.allowance_reached(lines, 100).collect()}
    january = dt.date(2024, 1, 1)
    assert found == {("a", january): (5, 110, 10), ("b", january): (0, 10, -90), ("c", january): (0, 2 ** 61, 2 ** 61 - 100)}


def test_percentiles_are_values_that_occur(spark):
    rng = random.Random(3)
    groups = {key: [int(rng.gauss(0, 10 ** rng.randint(0, 5))) for _ in range(size)] for key, size in enumerate([1, 2, 3, 99, 100, 101, 1000])}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]] + [(99, None)]
    df = spark.createDataFrame(rows, "k long, v long")
    found = {r.k: (r.low, r.mid, r.top) for r in exact_percentiles(df, ["k"], "v", {"low": 1, "mid": 50, "top": 100}, width=7).collect()}
    assert found == {key: tuple(sorted(values)[math.ceil(len(values) * percent / 100) - 1] for percent in (1, 50, 100)) for key, values in groups.items()}


def test_offsets_missing_between_days_are_not_counted(spark):
    at = dt.datetime(2024, 3, 1, 23, 59, 59, 999_999)
    value = f"2024-03-01 {int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) - 40} 7 1 sport view"
    made = [(1, 0, 10, at, value), (2, 0, 13, at, "broken"), (3, 0, 20, at + dt.timedelta(hours=1), value), (4, 1, 5, at, value)]
    messages = spark.createDataFrame(made, "msg_id long, kpartition int, koffset long, arrival_ts timestamp, value string").selectExpr("*", "'news' topic")
    found = {(r.kpartition, r.arrival_date.day): tuple(r[3:]) for r in deliveries.topic_health(messages).collect()}
    assert found == {(0, 1): (2, 1, 0, 2, 40, 40), (0, 2): (1, 0, 1, 0, 3_600_040, 3_600_040), (1, 1): (1, 0, 1, 0, 40, 40)}


def test_topic_health_of_messages_without_topic_partition_or_value(spark):
    at = dt.datetime(2024, 3, 1, 12)
    value = f"2024-03-01 {int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) - 40} 7 1 sport view"
    endless = f"2024-03-01 {-2 ** 63} 7 1 sport view"  # valid, but its delay is no 64-bit number
    # made-up messages
    made = [(1, None, 0, 1, at, value), (2, "news", None, 1, at, value), (3, "news", 0, None, at, None), (4, "news", 0, 4, at, None),
            (5, "news", 0, 6, at, endless), (6, "news", 1, 1, at, endless), (7, "news", 2, 1, None, value)]
    messages = spark.createDataFrame(made, "msg_id long, topic string, kpartition int, koffset long, arrival_ts timestamp, value string")
    found = {tuple(r[:2]): tuple(r[3:]) for r in deliveries.topic_health(messages).collect()}
    assert found == {(None, 0): (1, 0, 1, 0, None, None), ("news", None): (1, 0, 1, 0, None, None), ("news", 0): (3, 2, 1, 1, None, None),
                     ("news", 1): (1, 0, 1, 0, None, None), ("news", 2): (1, 0, 1, 0, None, None)}
