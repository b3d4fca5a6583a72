"""Physical plan shapes: the strategies the jobs rely on at scale."""

import pytest

from logweave.plans import audience, clicks, deliveries, news, people, traffic
from tests.helpers import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "ArrowAggregatePython", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


def test_top_devices_is_top_k_after_partial_aggregation(spark, root):
    text = plan(traffic.device_traffic_top10(spark, root))
    assert "TakeOrderedAndProject" in text and "partial_sum" in text and "partial_min" in text


def test_daily_filters_reach_the_scan(spark, root):
    text = plan(news.news_daily_page_pv(spark, root, day="2024-03-08"))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(action,view)" in scan and "EqualTo(cdate,2024-03-08)" in scan
    assert "ReadSchema: struct<cdate:date,pageid:bigint,action:string>" in scan


def test_dimension_join_is_broadcast(spark, root):
    assert "BroadcastHashJoin" in plan(people.employee_department_lookup(spark, root))


def test_global_numbering_moves_only_partition_offsets_to_one_task(spark, root):
    lines = plan(people.employees_secondary_sort(spark, root)).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:  # only the per-partition counts (one row per partition) meet in one task
        assert "HashAggregate(keys=[_pid" in lines[i + 1]


@pytest.mark.parametrize("job", [traffic.device_traffic_top10, news.news_message_dedup, news.news_stream_bounces,
                                 clicks.hot_search_window_top3, people.dept_salary_stats,
                                 people.department_cogroup])
def test_no_python_in_hot_path(spark, root, job):
    text = plan(job(spark, root))
    assert not any(node in text for node in PYTHON_NODES)


def test_topic_health_counts_delays_once_and_filters_no_message_by_parsing_it(spark, root):
    df = deliveries.news_topic_health_daily(spark, root)
    df.collect()
    lines = plan(df).partition("Initial Plan")[0].splitlines()
    assert sum("FileScan parquet" in line for line in lines) == 3 and any("ReusedExchange" in line for line in lines)
    assert not any("Filter" in line and "split(" in line and "FileScan" not in line for line in lines)


def test_views_subtotals_copy_pages_but_no_readers(spark, root):
    copies = [line for line in plan(audience.news_views_subtotals(spark, root)).splitlines() if "Expand" in line]
    assert copies and not any("userid" in line for line in copies)
