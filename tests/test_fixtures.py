"""Small worked examples: expected results stated or derived by hand for each operator."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from logweave.operators.grouping import cogroup_lists
from logweave.operators.joins import inner_keep_both
from logweave.plans import events, people
from logweave.sources import files

EMP = pa.schema([("emp_id", pa.int64()), ("name", pa.string()), ("dept_id", pa.string()),
                 ("salary", pa.int64()), ("age", pa.int64())])
LINES = pa.schema([("line_id", pa.int64()), ("arrival_ts", pa.timestamp("us", tz="UTC")), ("line", pa.string())])


def table(root, name, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{root}/{name}.parquet")


def employees(root, rows):
    table(root, "employees", [dict(zip(["emp_id", "name", "dept_id", "salary", "age"], r)) for r in rows], EMP)


def lines(root, name, texts):
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    table(root, name, [{"line_id": i, "arrival_ts": t0, "line": s} for i, s in enumerate(texts)], LINES)


def test_people_filters_and_age_groups(spark, scratch):
    employees(scratch, [(1, "Oda", "d1", 10, None), (2, "Pim", "d1", 20, 41), (3, "Rue", "d2", 30, 17)])
    assert [r.age_next for r in people.employee_age_next_year(spark, scratch).orderBy("emp_id").collect()] == \
        [None, 42, 18]
    assert [r.name for r in people.employees_older_than(spark, scratch).collect()] == ["Pim"]
    assert [r.label for r in people.employees_age_between(spark, scratch).collect()] == ["Name: Rue"]
    assert {r.age: r.employee_count for r in people.employee_age_counts(spark, scratch).collect()} == \
        {17: 1, 41: 1, None: 1}


def test_top_salaries_per_department(spark, scratch):
    employees(scratch, [(1, "Ilse", "north", 3100, 1), (2, "Bram", "north", 2750, 1), (3, "Tove", "north", 2750, 1),
                        (4, "Kai", "south", 1900, 1), (5, "Noor", "south", 4050, 1)])
    got = [(r.dept_id, r.rank_no, r.name) for r in
           people.dept_top_salaries(spark, scratch).orderBy("dept_id", "rank_no").collect()]
    assert got == [("north", 1, "Ilse"), ("north", 2, "Bram"), ("north", 3, "Tove"),
                   ("south", 1, "Noor"), ("south", 2, "Kai")]


def test_top3_and_secondary_sort(spark, scratch):
    rows = [(i, "x", "d", s, 1) for i, s in enumerate([310, 45, 310, 72, 208, 9])]
    employees(scratch, rows)
    assert [r.salary for r in people.top3_salaries(spark, scratch).orderBy("rank_no").collect()] == [310, 310, 208]
    scores = [("blue", 12), ("amber", 31), ("blue", 70), ("coral", 5), ("amber", 31), ("coral", 64)]
    employees(scratch, [(i, "s", c, v, 1) for i, (c, v) in enumerate(scores)])
    got = [r.salary for r in people.employees_secondary_sort(spark, scratch).orderBy("seq").collect()]
    assert got == [64, 5, 70, 12, 31, 31]


def test_shared_factor_and_observed_total(spark, scratch):
    employees(scratch, [(i, "n", "d", s, 1) for i, s in enumerate([6, 11, 20])])
    assert sorted(r.salary_scaled for r in people.salary_scaled(spark, scratch).collect()) == [60, 110, 200]
    row = people.salary_grand_total(spark, scratch).first()
    assert (row.total_salary, row.metric_total, row.employee_count) == (37, 42, 3)


def test_join_multiplies_repeated_keys(spark):
    left = spark.createDataFrame([(k, f"l{i}") for i, k in enumerate([7, 7, 7, 9])], "k int, lv string")
    right = spark.createDataFrame([(k, f"r{i}") for i, k in enumerate([7, 7, 9, 5])], "rk int, rv string")
    got = inner_keep_both(left, right, "k", "rk").collect()
    assert len(got) == 7 and sum(1 for r in got if r.k == 7) == 6


def test_cogroup_one_key_both_lists(spark):
    left = spark.createDataFrame([(5, "fern"), (5, "moss")], "k int, v string")
    right = spark.createDataFrame([(5, "3"), (5, "21"), (5, "17")], "k int, w string")
    got = cogroup_lists(left, right, "k", "v", "w", "names", "scores").collect()
    assert [(r.k, r.names, r.scores) for r in got] == [(5, ["fern", "moss"], ["17", "21", "3"])]


def test_event_windows_of_two_words(spark, scratch):
    lines(scratch, "timed_words", ["2019-03-29 16:40:00,hadoop", "2019-03-29 16:40:10,storm"])
    got = sorted((r.window_start.strftime("%H:%M"), r.window_end.strftime("%H:%M"), r.word, r.word_count)
                 for r in events.event_window_word_counts(spark, scratch).collect())
    assert got == [("16:35", "16:45", "hadoop", 1), ("16:35", "16:45", "storm", 1),
                   ("16:40", "16:50", "hadoop", 1), ("16:40", "16:50", "storm", 1)]


def test_merged_schema_partitions(spark, scratch):
    root = scratch + "/merged"
    squares = spark.createDataFrame([(i, i * i) for i in range(1, 6)], "value int, square int")
    cubes = spark.createDataFrame([(i, i ** 3) for i in range(6, 11)], "value int, cube int")
    files.write_partition(squares, root, "key", "1")
    files.write_partition(cubes, root, "key", "2", mode="append")
    merged = files.read_merged(spark, root)
    assert sorted(merged.columns) == ["cube", "key", "square", "value"] and merged.count() == 10
    assert merged.where("key = 2 AND square IS NULL AND cube IS NOT NULL").count() == 5
