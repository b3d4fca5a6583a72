import pytest
from logweave.plans import people
from tests.helpers import assert_same_rows, data_root, duck, duck_rows, spark_rows

CASES = [
    (people.employee_department_lookup, people.DEPARTMENT_LOOKUP_SQL, False),
    (people.employee_department_join, people.DEPARTMENT_JOIN_SQL, False),
    (people.employee_department_pairs, people.DEPARTMENT_PAIRS_SQL, False),
    (people.department_cogroup, people.DEPARTMENT_COGROUP_SQL, False),
    (people.dept_salary_stats, people.DEPT_SALARY_STATS_SQL, False),
    (people.dept_salary_totals_ranked, people.DEPT_SALARY_TOTALS_SQL, True),
    (people.dept_name_lists, people.DEPT_NAME_LISTS_SQL, False),
    (people.dept_distinct_names, people.DEPT_DISTINCT_NAMES_SQL, False),
    (people.employee_age_counts, people.AGE_COUNTS_SQL, False),
    (people.salary_grand_total, people.SALARY_GRAND_TOTAL_SQL, False),
    (people.row_count_udaf, people.ROW_COUNT_SQL, False),
    (people.dept_top_salaries, people.DEPT_TOP_SALARIES_SQL, False),
    (people.employees_secondary_sort, people.SECONDARY_SORT_SQL, False),
    (people.top3_salaries, people.TOP3_SALARIES_SQL, False),
    (people.first_employees, people.FIRST_EMPLOYEES_SQL, False),
    (people.employees_older_than, people.OLDER_THAN_SQL, False),
    (people.employees_age_between, people.AGE_BETWEEN_SQL, False),
    (people.employee_age_next_year, people.AGE_NEXT_YEAR_SQL, False),
    (people.salary_scaled, people.SALARY_SCALED_SQL, False),
    (people.employee_records_doubled, people.RECORDS_DOUBLED_SQL, False),
    (people.employee_row_maps, people.ROW_MAPS_SQL, False),
    (people.employee_name_upper_udf, people.NAME_UPPER_SQL, False),
    (people.employees_json_export, people.EMPLOYEE_COLUMNS_SQL, False),
    (people.employees_partitioned_merge_schema, people.MERGED_KINDS_SQL, False),
    (people.employees_catalog_append, people.CATALOG_APPEND_SQL, False),
    (people.employees_database_roundtrip, people.DATABASE_ROUNDTRIP_SQL, False),
]


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_people_jobs_match_sql(spark, name, job, sql, ordered):
    root = data_root(name)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(duck(root), sql), ordered=ordered)


def test_cogroup_keeps_nulls_and_empty_sides(spark):
    from logweave.operators.grouping import cogroup_lists
    left = spark.createDataFrame([(1, "x"), (1, None)], "k int, v string")
    right = spark.createDataFrame([(2, "9")], "k int, w string")
    got = {r.k: (r.l, r.r) for r in cogroup_lists(left, right, "k", "v", "w", "l", "r").collect()}
    assert got == {1: ([None, "x"], []), 2: ([], ["9"])}


def test_row_count_counts_nulls(spark):
    from logweave.functions import udfs
    udfs.register(spark)
    spark.createDataFrame([("a",), (None,), (None,)], "v string").createOrReplaceTempView("letters")
    got = {r.v: r.n for r in spark.sql("SELECT v, row_count(v) AS n FROM letters GROUP BY v").collect()}
    assert got == {"a": 1, None: 2}


def test_sampling_laws(spark):
    root = data_root("sf0.001")
    n = spark.read.parquet(root + "/employees.parquet").count()
    s1 = spark_rows(people.employees_sample_exact(spark, root, n=50, seed=3))
    assert len(s1) == min(50, n) and len(set(s1)) == len(s1)
    assert sorted(s1) == sorted(spark_rows(people.employees_sample_exact(spark, root, n=50, seed=3)))
    parts = people.employees_random_split(spark, root, seed=4).groupBy("part_no").count().collect()
    sizes = {r.part_no: r["count"] for r in parts}
    assert sum(sizes.values()) == n
    for part, p in [(0, 2 / 8), (1, 5 / 8), (2, 1 / 8)]:
        assert abs(sizes.get(part, 0) - n * p) <= 4 * (n * p * (1 - p)) ** 0.5 + 1
    r = people.employees_with_random(spark, root, seed=9).collect()
    assert all(0 <= x.r < 1 for x in r) and abs(sum(x.r for x in r) / n - 0.5) <= 2 / n ** 0.5


def test_partition_tools_keep_rows(spark):
    root = data_root("odd")
    n = spark.read.parquet(root + "/employees.parquet").count()
    tagged = people.partition_tagged_rows(spark, root, partitions=3).collect()
    assert len(tagged) == n and {t.part_after for t in tagged} <= {1, 2, 3} and min(t.part_before for t in tagged) >= 1
    mapped = people.partitionwise_user_code(spark, root).collect()
    assert len(mapped) == n and min(m.partition_row for m in mapped) == 1


def test_partition_code_sees_department_names(spark):
    root = data_root("sf0.001")
    named = {(r.emp_id, r.dept_name) for r in people.employee_department_lookup(spark, root).collect()}
    assert {(r.emp_id, r.dept_name) for r in people.partitionwise_user_code(spark, root).collect()} == named
