import datetime as dt

import pytest
from pyspark.sql import Row

from logweave.plans import news
from tests.helpers import assert_same_rows, data_root, duck, duck_rows, spark_rows

DAILY = [
    (news.news_daily_page_pv, news.DAILY_PAGE_PV_SQL, True),
    (news.news_daily_page_user_views, news.DAILY_PAGE_USER_VIEWS_SQL, False),
    (news.news_daily_page_uv, news.DAILY_PAGE_UV_SQL, True),
    (news.news_daily_section_rank, news.DAILY_SECTION_RANK_SQL, True),
    (news.news_daily_register_rate, news.DAILY_REGISTER_RATE_SQL, True),
    (news.news_daily_bounces, news.DAILY_BOUNCES_SQL, True),
]

WHOLE = [
    (news.news_stream_page_uv, news.BATCH_PAGE_UV_SQL),
    (news.news_stream_registrations, news.BATCH_REGISTRATIONS_SQL),
    (news.news_stream_section_pv, news.BATCH_SECTION_PV_SQL),
    (news.news_stream_bounces, news.BATCH_BOUNCES_SQL),
    (news.news_batch_message_count, news.BATCH_MESSAGE_COUNT_SQL),
    (news.news_message_totals, news.MESSAGE_TOTALS_SQL),
    (news.news_message_dedup, news.FIRST_DELIVERIES_SQL),
    (news.news_log_distinct_rows, news.NEWS_LOG_DISTINCT_SQL),
]


def busiest_day(root):
    return duck(root).execute("SELECT cdate FROM news_log GROUP BY cdate ORDER BY count(*) DESC, cdate LIMIT 1")\
        .fetchone()[0]


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql,ordered", DAILY, ids=[d[0].__name__ for d in DAILY])
def test_daily_reports_match_sql(spark, name, job, sql, ordered):
    root = data_root(name)
    day = busiest_day(root)
    got = spark_rows(job(spark, root, day=day))
    want = duck_rows(duck(root), sql.format(day=day.isoformat()))
    assert_same_rows(got, want, ordered=ordered)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", WHOLE, ids=[w[0].__name__ for w in WHOLE])
def test_whole_log_jobs_match_sql(spark, name, job, sql):
    root = data_root(name)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(duck(root), sql))


def fixture_log(spark):
    rows = [("2024-01-01", 1, 7, 100, "sport", "view"), ("2024-01-01", 2, 7, 100, "sport", "view"),
            ("2024-01-01", 3, 8, 100, "sport", "view"), ("2024-01-01", 4, None, 100, "sport", "view"),
            ("2024-01-01", 5, None, 200, "movie", "view"), ("2024-01-01", 6, None, 200, "movie", "view"),
            ("2024-01-01", 7, None, None, None, "register")]
    return spark.createDataFrame(rows, "cdate string, ts_ms long, userid long, pageid long, section string, "
                                       "action string").withColumn("cdate", __import__("pyspark.sql.functions",
                                                                                        fromlist=["x"]).to_date("cdate"))


def test_small_log_metrics(spark):
    log, day = fixture_log(spark), dt.date(2024, 1, 1)
    assert [(r.pageid, r.pv_count) for r in news.page_pv(log, day).collect()] == [(100, 4), (200, 2)]
    assert sorted((r.pageid, r.uv_count) for r in news.page_user_views(log, day).collect()) == \
        [(100, 1), (100, 1), (100, 2), (200, 2)]
    assert [(r.pageid, r.uv_count) for r in news.page_uv(log, day).collect()] == [(100, 3), (200, 1)]
    assert [(r.section, r.se_count) for r in news.section_rank(log, day).collect()] == [("sport", 4), ("movie", 2)]
    rate = news.register_rate(log, day).first()
    assert (rate.registrations, rate.anonymous_views, rate.rate) == (1, 3, 0.33)
    assert news.bounces(log, day).first().bounces == 1


def test_rate_rounds_half_up_on_exact_quotient(spark):
    from logweave.functions.values import ratio_half_up
    df = spark.createDataFrame([(29, 200), (3, 200), (1, 8), (1, 0), (2, 3)], "r long, v long")
    got = [r[0] for r in df.select(ratio_half_up("r", "v")).collect()]
    assert got == [0.15, 0.02, 0.13, None, 0.67]


def test_day_without_rows_gives_one_rate_row(spark):
    log = fixture_log(spark)
    rows = news.register_rate(log, dt.date(2030, 1, 1)).collect()
    assert rows == [Row(cdate=dt.date(2030, 1, 1), registrations=0, anonymous_views=0, rate=None)]


def test_daily_merge_reruns_replace_only_their_day(spark, scratch):
    root = data_root("odd")
    got = news.news_page_pv_daily_merge(spark, root, out=scratch + "/pv")
    want = duck_rows(duck(root), news.PAGE_PV_BY_DAY_SQL)
    assert_same_rows(spark_rows(got), want)
    log = spark.read.parquet(root + "/news_log.parquet")
    one_day = busiest_day(root)
    news.write_page_pv_days(log, scratch + "/pv", days=[one_day])
    assert_same_rows(spark_rows(spark.read.parquet(scratch + "/pv").select("cdate", "pageid", "pv_count")), want)


def test_approximate_uv_within_bound(spark):
    root = data_root("sf0.001")
    got = {(r.cdate, r.pageid): r.uv_estimate for r in news.approx_daily_page_uv(spark, root).collect()}
    exact = duck(root).execute("""
        SELECT cdate, pageid, count(DISTINCT userid) + max(CASE WHEN userid IS NULL THEN 1 ELSE 0 END)
        FROM news_log WHERE action = 'view' GROUP BY cdate, pageid""").fetchall()
    assert len(got) == len(exact)
    for cdate, pageid, n in exact:
        assert abs(got[(cdate, pageid)] - n) <= max(2, 0.05 * n)


def test_sample_fraction_bounds_and_repeatability(spark):
    root = data_root("sf0.001")
    a = news.news_log_sample_fraction(spark, root, 0.3, seed=5)
    b = news.news_log_sample_fraction(spark, root, 0.3, seed=5)
    n = spark.read.parquet(root + "/news_log.parquet").count()
    k = a.count()
    assert abs(k - 0.3 * n) <= 4 * (n * 0.3 * 0.7) ** 0.5 + 1
    assert sorted(spark_rows(a), key=str) == sorted(spark_rows(b), key=str)


def test_shared_view_visible_from_new_session(spark):
    root = data_root("odd")
    day = busiest_day(root)
    got = news.page_pv_shared_view(spark, root, day=day)
    assert_same_rows(spark_rows(got), duck_rows(duck(root), news.DAILY_PAGE_PV_SQL.format(day=day.isoformat())))


def test_batch_page_views_match_sql(spark):
    root = data_root("odd")
    events = news.with_batch(news.parse_messages(spark.read.parquet(root + "/news_messages.parquet")))
    assert_same_rows(spark_rows(news.batch_page_pv(events)), duck_rows(duck(root), news.BATCH_PAGE_PV_SQL))


def test_exact_visitor_method_matches_sql(spark):
    root = data_root("odd")
    got = news.approx_page_uv(spark.read.parquet(root + "/news_log.parquet"), method="exact")
    want = duck_rows(duck(root), """
        SELECT cdate, pageid, count(DISTINCT userid) + max(CASE WHEN userid IS NULL THEN 1 ELSE 0 END)
        FROM news_log WHERE action = 'view' GROUP BY cdate, pageid""")
    assert_same_rows(spark_rows(got), want)


def test_a_day_without_views_loses_its_old_rows(spark, scratch):
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    log = spark.createDataFrame([(days[0], 5, "view"), (days[1], 6, "view")], "cdate date, pageid long, action string")
    news.write_page_pv_days(log, scratch + "/days")
    news.write_page_pv_days(log.where("pageid = 6"), scratch + "/days", [days[0]])
    assert [tuple(r) for r in spark.read.parquet(scratch + "/days").select("cdate", "pageid", "pv_count").collect()] == [(days[1], 6, 1)]
