from logweave import jobs
from logweave.__main__ import main
from tests.helpers import assert_same_rows, data_root, duck, duck_rows, spark_rows
from logweave.plans import news


def test_every_job_is_described():
    assert all(jobs.describe(name) for name in jobs.JOBS)


def test_list_prints_jobs(capsys):
    assert main(["--list"]) == 0
    assert "device_traffic_top10" in capsys.readouterr().out


def test_run_daily_report_to_folder(spark, scratch):
    root = data_root("odd")
    day = duck(root).execute("SELECT max(cdate) FROM news_log WHERE action = 'view'").fetchone()[0]
    assert main(["news_daily_page_pv", "--root", root, "--day", day.isoformat(), "--out", scratch + "/pv"]) == 0
    got = spark_rows(spark.read.parquet(scratch + "/pv"))
    assert_same_rows(got, duck_rows(duck(root), news.DAILY_PAGE_PV_SQL.format(day=day.isoformat())))


def test_job_parameters_pass_through(spark, scratch):
    root = data_root("odd")
    assert main(["first_employees", "--root", root, "--param", "n=3", "--out", scratch + "/first3"]) == 0
    got = [r.emp_id for r in spark.read.parquet(scratch + "/first3").orderBy("emp_id").collect()]
    want = [r[0] for r in duck(root).execute("SELECT emp_id FROM employees ORDER BY emp_id LIMIT 3").fetchall()]
    assert got == want


def test_parameter_values_are_typed():
    from logweave.__main__ import _value
    assert [_value(v) for v in ["true", "False", "5", "0.3", "zorvak"]] == [True, False, 5, 0.3, "zorvak"]
