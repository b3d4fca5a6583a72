"""The catalog of runnable jobs, by name.

Each entry is a function ``(spark, root, **options) -> DataFrame``; daily
news reports accept ``day``. Batch jobs are plans over the input tables;
stream jobs run their stream until the input available now is consumed,
then return the table they maintain.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logweave.plans import activity, audience, clicks, deliveries, events, feeds, news, people, readers, traffic, visits, words
from logweave.streaming import alerts
from logweave.streaming import devices as stream_devices
from logweave.streaming import events as stream_events
from logweave.streaming import news as stream_news
from logweave.streaming import visits as stream_visits
from logweave.streaming import windows as stream_windows
from logweave.streaming import words as stream_words

Job = Callable[..., DataFrame]

BATCH_JOBS: dict[str, Job] = {
    "device_traffic_top10": traffic.device_traffic_top10,
    "device_traffic_top10_from_folder": traffic.device_traffic_top10_from_folder,
    "traffic_log_ingest": traffic.traffic_log_ingest,
    "traffic_top10_text_export": traffic.traffic_top10_text_export,
    "traffic_files_compact": traffic.traffic_files_compact,
    "delimited_feed_load": feeds.delimited_feed_load,
    "feed_completeness_daily": feeds.feed_completeness_daily,
    "reader_retention": readers.reader_retention,
    "reader_sessions": readers.reader_sessions,
    "page_next_steps": readers.page_next_steps,
    "news_site_daily_report": readers.news_site_daily_report,
    "device_allowance_reached": traffic.device_allowance_reached,
    "search_trending_daily": clicks.search_trending_daily,
    "news_topic_health_daily": deliveries.news_topic_health_daily,
    "error_last_actions": activity.error_last_actions,
    "news_views_subtotals": audience.news_views_subtotals,
    "page_visitors_rolling": audience.page_visitors_rolling,
    "news_daily_page_pv": news.news_daily_page_pv,
    "news_daily_page_user_views": news.news_daily_page_user_views,
    "news_daily_page_uv": news.news_daily_page_uv,
    "news_daily_register_rate": news.news_daily_register_rate,
    "news_daily_section_rank": news.news_daily_section_rank,
    "news_daily_bounces": news.news_daily_bounces,
    "news_daily_metrics_export": news.news_daily_metrics_export,
    "page_pv_shared_view": news.page_pv_shared_view,
    "news_page_pv_daily_merge": news.news_page_pv_daily_merge,
    "approx_daily_page_uv": news.approx_daily_page_uv,
    "news_log_distinct_rows": news.news_log_distinct_rows,
    "news_log_sample_fraction": news.news_log_sample_fraction,
    "news_message_totals": news.news_message_totals,
    "news_batch_message_count": news.news_batch_message_count,
    "news_message_dedup": news.news_message_dedup,
    "news_stream_page_uv": news.news_stream_page_uv,
    "news_stream_registrations": news.news_stream_registrations,
    "news_stream_section_pv": news.news_stream_section_pv,
    "news_stream_bounces": news.news_stream_bounces,
    "employee_department_lookup": people.employee_department_lookup,
    "employee_department_join": people.employee_department_join,
    "employee_department_pairs": people.employee_department_pairs,
    "department_cogroup": people.department_cogroup,
    "dept_salary_stats": people.dept_salary_stats,
    "dept_salary_totals_ranked": people.dept_salary_totals_ranked,
    "dept_top_salaries": people.dept_top_salaries,
    "dept_name_lists": people.dept_name_lists,
    "dept_distinct_names": people.dept_distinct_names,
    "employees_older_than": people.employees_older_than,
    "employees_age_between": people.employees_age_between,
    "employee_age_counts": people.employee_age_counts,
    "employee_age_next_year": people.employee_age_next_year,
    "employee_name_upper_udf": people.employee_name_upper_udf,
    "row_count_udaf": people.row_count_udaf,
    "employees_secondary_sort": people.employees_secondary_sort,
    "top3_salaries": people.top3_salaries,
    "first_employees": people.first_employees,
    "salary_scaled": people.salary_scaled,
    "salary_grand_total": people.salary_grand_total,
    "employee_records_doubled": people.employee_records_doubled,
    "employee_row_maps": people.employee_row_maps,
    "employees_json_export": people.employees_json_export,
    "employees_partitioned_merge_schema": people.employees_partitioned_merge_schema,
    "employees_catalog_append": people.employees_catalog_append,
    "employees_database_roundtrip": people.employees_database_roundtrip,
    "employees_sample_exact": people.employees_sample_exact,
    "employees_random_split": people.employees_random_split,
    "employees_with_random": people.employees_with_random,
    "partition_tagged_rows": people.partition_tagged_rows,
    "partitionwise_user_code": people.partitionwise_user_code,
    "word_count": words.word_count,
    "line_tokens": words.line_tokens,
    "token_lookup": words.token_lookup,
    "lines_containing": words.lines_containing,
    "batch_word_counts": words.batch_word_counts,
    "arrival_window_word_counts": words.arrival_window_word_counts,
    "arrival_window_line_stats": words.arrival_window_line_stats,
    "hot_lines_window_top3": words.hot_lines_window_top3,
    "cold_lines_window_bottom3": words.cold_lines_window_bottom3,
    "names_in_both": visits.names_in_both,
    "listed_names_never_seen": visits.listed_names_never_seen,
    "visit_and_blacklist_names": visits.visit_and_blacklist_names,
    "hot_search_window_counts": clicks.hot_search_window_counts,
    "hot_search_window_top3": clicks.hot_search_window_top3,
    "top_products_per_category": clicks.top_products_per_category,
    "event_window_word_counts": events.event_window_word_counts,
    "normalize_event_times": events.normalize_event_times,
}

STREAM_JOBS: dict[str, Job] = {
    "news_stream_ingest": stream_news.news_stream_ingest,
    "news_stream_page_pv": stream_news.news_stream_page_pv,
    "news_stream_page_pv_resumable": stream_news.news_stream_page_pv_resumable,
    "news_message_totals_stream": stream_news.message_totals_stream,
    "news_stream_bounces_live": stream_news.news_stream_bounces_live,
    "news_redeliveries": stream_news.news_redeliveries,
    "news_views_restated": stream_news.news_views_restated,
    "visit_flood_blacklist": stream_visits.visit_flood_blacklist,
    "device_signal_alerts": alerts.device_signal_alerts,
    "device_silences": stream_devices.device_silences,
    "running_word_totals": stream_words.running_word_totals,
    "word_count_change_log": stream_words.word_count_change_log,
    "word_totals_to_database": stream_words.word_totals_to_database,
    "blacklist_filter_stream": stream_visits.blacklist_filter_stream,
    "event_window_word_counts_watermarked": stream_events.event_window_word_counts_watermarked,
    "hourly_prefix_counter": stream_events.hourly_prefix_counter,
    "device_readings_typed": stream_devices.device_readings_typed,
    "device_type_counts": stream_devices.device_type_counts,
    "device_type_counts_strong_signal": stream_devices.strong_signal_counts,
    "search_window_variants": stream_windows.search_window_variants,
    "hot_search_window_counts_stream": stream_windows.search_window_counts_stream,
    "hot_search_window_top3_stream": stream_windows.search_window_top3_stream,
    "top_products_per_category_stream": stream_windows.top_products_stream,
    "hot_lines_window_top3_stream": stream_windows.hot_lines_stream,
    "arrival_window_word_counts_stream": stream_windows.arrival_word_windows_stream,
}

JOBS: dict[str, Job] = {**BATCH_JOBS, **STREAM_JOBS}


def describe(name: str) -> str:
    """First docstring line of a job, or of the function it delegates to."""
    doc = (JOBS[name].__doc__ or "").strip()
    return doc.splitlines()[0] if doc else ""


def run(spark: SparkSession, name: str, root: str, **options) -> DataFrame:
    return JOBS[name](spark, root, **options)
