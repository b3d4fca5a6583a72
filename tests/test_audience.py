import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from logweave.operators.joins import latest_before
from logweave.plans import activity, audience
from tests.helpers import assert_same_rows, data_root, duck, duck_rows, spark_rows

DAY = dt.date(2024, 3, 1)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", [(activity.error_last_actions, activity.ERROR_LAST_ACTIONS_SQL),
                                     (audience.news_views_subtotals, audience.NEWS_VIEWS_SUBTOTALS_SQL)])
def test_jobs_match_sql(spark, name, job, sql):
    root = data_root(name)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(duck(root), sql))


def test_latest_row_before_reaches_over_stretches(spark):
    times = [5, 17, 17, 90, 250, 251]
    others = spark.createDataFrame([("k", t, i) for i, t in enumerate(times)] + [("k", None, 98), (None, 5, 99)], "k string, s long, id long")
    rows = spark.createDataFrame([("k", t) for t in (5, 6, 17, 18, 240, 250, 900, None)] + [(None, 9), ("j", 9)], "k string, s long")
    as_time = [df.withColumn("ts", F.timestamp_seconds("s")) for df in (rows, others)]
    found = latest_before(*as_time, "k", "ts", [F.desc("id")], "last", bucket_seconds=10).collect()
    assert sorted((str(r.k), r.s or 0, r["last"]["id"] if r["last"] else -1) for r in found) == [
        ("None", 9, -1), ("j", 9, -1), ("k", 0, -1), ("k", 5, -1), ("k", 6, 0), ("k", 17, 0), ("k", 18, 2), ("k", 240, 3), ("k", 250, 3), ("k", 900, 5)]


def test_a_null_section_is_no_subtotal(spark):
    log = spark.createDataFrame([(DAY, None, 1, 7), (DAY, "a", None, None), (DAY, "a", 1, 7)], "cdate date, section string, pageid long, userid long")
    found = {(r.level, r.section, r.pageid): (r.views, r.visitors) for r in audience.views_subtotals(log.withColumn("action", F.lit("view"))).collect()}
    assert found == {("page", None, 1): (1, 1), ("page", "a", None): (1, 1), ("page", "a", 1): (1, 1), ("section", None, None): (1, 1),
                     ("section", "a", None): (2, 2), ("date", None, None): (3, 2), ("all", None, None): (3, 2)}


def test_subtotals_count_each_reader_once_on_every_level(spark):
    rng = random.Random(5)
    pick = {"cdate": [DAY, DAY + dt.timedelta(days=1), None], "section": ["a", "A", "", None], "pageid": [1, 2, 3, None], "userid": [*range(9), None]}
    rows = [tuple(rng.choice(values) for values in pick.values()) for _ in range(150)]  # made-up views, some of them repeated
    log = spark.createDataFrame(rows, "cdate date, section string, pageid long, userid long").withColumn("action", F.lit("view"))
    expected = []
    for level, size in {"page": 3, "section": 2, "date": 1, "all": 0}.items():
        for group in {row[:size] for row in rows}:
            seen = [row[3] for row in rows if row[:size] == group]
            expected.append((level, *group, *[None] * (3 - size), len(seen), len(set(seen))))
    assert_same_rows(spark_rows(audience.views_subtotals(log)), expected)
    assert audience.views_subtotals(log.where("action = 'register'")).collect() == []


def test_rolling_visitors_stay_near_the_exact_number(spark):
    # made-up readers: 30,000 a day on page 1, of whom half come back the next day; one reader on page 2
    log = spark.range(90_000).selectExpr("date_add(DATE'2024-03-01', CAST(id DIV 30000 AS INT)) AS cdate", "1L AS pageid",
                                         "id % 30000 + 15000 * (id DIV 30000) AS userid", "'view' AS action")
    log = log.unionByName(spark.createDataFrame([(DAY, 2, None, "view"), (DAY, 2, None, "view")], log.schema))
    found = {(r.end_date.day, r.pageid): r.visitors_estimate for r in audience.rolling_visitors(audience.visitor_summaries(log), days=2).collect()}
    assert found.keys() == {(1, 1), (2, 1), (3, 1), (1, 2), (2, 2)} and found[1, 2] == found[2, 2] == 1
    for day, exact in ((1, 30_000), (2, 45_000), (3, 45_000)):
        assert abs(found[day, 1] - exact) <= 0.05 * exact
