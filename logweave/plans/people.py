"""Employee and department jobs: lookups, joins, per-department statistics and lists,
ranking, sampling, record reshaping and storage round trips.

Spark broadcasts ``departments`` while it is below the session's size threshold. Department sizes are skewed, so per-department
work is either a combinable aggregate (partial results merged before the
shuffle), a WindowGroupLimit top-n, or split into salted sub-groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweave.functions import udfs
from logweave.operators.grouping import cogroup_lists, sorted_values
from logweave.operators.joins import inner_keep_both, lookup, nested_pairs
from logweave.operators.partitions import tag_partition
from logweave.operators.ranking import top_k, top_n_per_group, with_position
from logweave.operators.sampling import assign_parts, exact_sample, with_uniform
from logweave.session import run_folder
from logweave.sources import files, jdbc
from logweave.tables import read_table

ROWS_PER_BLOCK = 100_000


def _emp(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees")


def _dept(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "departments")


# ----------------------------------------------------------------- joins

def employee_department_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every employee with the name of their department, NULL when the id is unknown."""
    return lookup(_emp(spark, root).select("emp_id", "dept_id"), _dept(spark, root), "dept_id") \
        .select("emp_id", "dept_id", "dept_name")


DEPARTMENT_LOOKUP_SQL = """
SELECT e.emp_id, e.dept_id, d.dept_name FROM employees e LEFT JOIN departments d ON e.dept_id = d.dept_id
"""


def employee_department_join(spark: SparkSession, root: str) -> DataFrame:
    """Inner join on department id keeping both key columns."""
    e = _emp(spark, root).select("emp_id", "name", "salary", F.col("dept_id").alias("emp_dept_id"))
    return inner_keep_both(e, _dept(spark, root), "emp_dept_id", "dept_id") \
        .select("emp_id", "name", "salary", "emp_dept_id", "dept_id", "dept_name")


DEPARTMENT_JOIN_SQL = """
SELECT e.emp_id, e.name, e.salary, e.dept_id AS emp_dept_id, d.dept_id, d.dept_name
FROM employees e JOIN departments d ON e.dept_id = d.dept_id
"""


def employee_department_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Matched (employee, department) pairs, each side kept whole as ``_1`` and ``_2``."""
    return nested_pairs(_emp(spark, root), _dept(spark, root), "dept_id")


DEPARTMENT_PAIRS_SQL = """
SELECT struct_pack(emp_id := e.emp_id, name := e.name, dept_id := e.dept_id, salary := e.salary, age := e.age) AS _1,
       struct_pack(dept_id := d.dept_id, dept_name := d.dept_name) AS _2
FROM employees e JOIN departments d ON e.dept_id = d.dept_id
"""


def department_cogroup(spark: SparkSession, root: str) -> DataFrame:
    """For each department id on either side: employee names and department names, sorted."""
    return cogroup_lists(_emp(spark, root), _dept(spark, root), "dept_id", "name", "dept_name",
                         "emp_names", "dept_names")


DEPARTMENT_COGROUP_SQL = """
WITH k AS (SELECT dept_id FROM employees UNION SELECT dept_id FROM departments)
SELECT k.dept_id,
       coalesce((SELECT list(name ORDER BY name NULLS FIRST) FROM employees e WHERE e.dept_id = k.dept_id),
                []::VARCHAR[]) AS emp_names,
       coalesce((SELECT list(dept_name ORDER BY dept_name NULLS FIRST) FROM departments d
                 WHERE d.dept_id = k.dept_id), []::VARCHAR[]) AS dept_names
FROM k
"""


# ------------------------------------------------------------ aggregates

def dept_salary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Average, total, highest, lowest salary and head count per department with a name.

    Aggregated per dept_id before the join (combinable aggregates, partial
    results merged before the shuffle), so only one row per department meets
    the dimension.
    """
    stats = _emp(spark, root).groupBy("dept_id").agg(
        F.avg("salary").alias("avg_salary"), F.sum("salary").alias("total_salary"),
        F.max("salary").alias("max_salary"), F.min("salary").alias("min_salary"),
        F.count("name").alias("employee_count"))
    return stats.join(_dept(spark, root), "dept_id", "inner") \
        .select("dept_id", "dept_name", "avg_salary", "total_salary", "max_salary", "min_salary", "employee_count")


DEPT_SALARY_STATS_SQL = """
SELECT e.dept_id, d.dept_name, avg(e.salary) AS avg_salary, CAST(sum(e.salary) AS BIGINT) AS total_salary,
       max(e.salary) AS max_salary, min(e.salary) AS min_salary, count(e.name) AS employee_count
FROM employees e JOIN departments d ON e.dept_id = d.dept_id
GROUP BY e.dept_id, d.dept_name
"""


def dept_salary_totals_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Total salary per department name, largest first (NULL totals last)."""
    totals = _emp(spark, root).groupBy("dept_id").agg(F.sum("salary").alias("total_salary"))
    return (totals.join(_dept(spark, root), "dept_id", "inner")
            .select("dept_name", "total_salary")
            .orderBy(F.col("total_salary").desc_nulls_last(), F.col("dept_name").asc()))


DEPT_SALARY_TOTALS_SQL = """
SELECT d.dept_name, CAST(sum(e.salary) AS BIGINT) AS total_salary
FROM employees e JOIN departments d ON e.dept_id = d.dept_id
GROUP BY e.dept_id, d.dept_name ORDER BY total_salary DESC NULLS LAST, d.dept_name
"""


def dept_name_lists(spark: SparkSession, root: str) -> DataFrame:
    """All non-NULL employee names per department, duplicates kept, sorted by code point."""
    return _emp(spark, root).groupBy("dept_id").agg(sorted_values("name", keep_nulls=False).alias("names"))


DEPT_NAME_LISTS_SQL = """
SELECT dept_id, coalesce(list(name ORDER BY name) FILTER (WHERE name IS NOT NULL), []::VARCHAR[]) AS names
FROM employees GROUP BY dept_id
"""


def dept_distinct_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL employee names per department, sorted by code point."""
    return _emp(spark, root).groupBy("dept_id").agg(
        sorted_values("name", keep_nulls=False, distinct=True).alias("names"))


DEPT_DISTINCT_NAMES_SQL = """
SELECT dept_id, coalesce(list(DISTINCT name ORDER BY name) FILTER (WHERE name IS NOT NULL), []::VARCHAR[]) AS names
FROM employees GROUP BY dept_id
"""


def employee_age_counts(spark: SparkSession, root: str) -> DataFrame:
    """Employees per age; unknown age is one group."""
    return _emp(spark, root).groupBy("age").agg(F.count(F.lit(1)).alias("employee_count"))


AGE_COUNTS_SQL = "SELECT age, count(*) AS employee_count FROM employees GROUP BY age"


def salary_grand_total(spark: SparkSession, root: str, start: int = 5) -> DataFrame:
    """Total salary in one pass, also observed as a side metric that starts at ``start``.

    The pass computes the total and the row count; an ``Observation`` attached
    to the same scan reports the salary sum as a metric, to which ``start`` is
    added.
    """
    obs = Observation("salary_metric")
    observed = _emp(spark, root).observe(obs, F.sum("salary").alias("salary_sum"))
    row = observed.agg(F.sum("salary").alias("total_salary"), F.count(F.lit(1)).alias("employee_count")).first()
    metric_sum = obs.get.get("salary_sum")
    metric_total = start + (metric_sum or 0)
    return spark.createDataFrame([(row["total_salary"], metric_total, row["employee_count"])],
                                 "total_salary bigint, metric_total bigint, employee_count bigint")


SALARY_GRAND_TOTAL_SQL = """
SELECT CAST(sum(salary) AS BIGINT) AS total_salary, CAST(5 + coalesce(sum(salary), 0) AS BIGINT) AS metric_total,
       count(*) AS employee_count FROM employees
"""


def row_count_udaf(spark: SparkSession, root: str) -> DataFrame:
    """Salaries per department counted by the registered ``row_count`` aggregate (NULLs included).

    The aggregate runs over blocks of consecutive rows of a department, so no group
    grows with the table; the blocks' counts are summed per department.
    """
    udfs.register(spark)
    rows = _emp(spark, root).withColumn("block", F.expr(f"monotonically_increasing_id() div {ROWS_PER_BLOCK}"))
    rows.createOrReplaceTempView("employees_for_row_count")
    rows = spark.sql("""
        SELECT dept_id, CAST(sum(part_rows) AS BIGINT) AS salary_rows FROM (
          SELECT dept_id, row_count(salary) AS part_rows
          FROM employees_for_row_count
          GROUP BY dept_id, block)
        GROUP BY dept_id""")
    values = spark.sql("SELECT dept_id, count(salary) AS salary_values FROM employees_for_row_count GROUP BY dept_id")
    joined = rows.join(values, rows["dept_id"].eqNullSafe(values["dept_id"]))
    return joined.select(rows["dept_id"], "salary_rows", "salary_values")


ROW_COUNT_SQL = """
SELECT dept_id, count(*) AS salary_rows, count(salary) AS salary_values FROM employees GROUP BY dept_id
"""


# ------------------------------------------------------------- ranking

def dept_top_salaries(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n best-paid employees per department id (NULL salaries last, emp_id breaks ties)."""
    return top_n_per_group(_emp(spark, root), ["dept_id"],
                           [F.col("salary").desc_nulls_last(), F.col("emp_id").asc()], n) \
        .select("dept_id", "rank_no", "emp_id", "name", "salary")


DEPT_TOP_SALARIES_SQL = """
SELECT dept_id, rank_no, emp_id, name, salary FROM (
  SELECT dept_id, CAST(row_number() OVER (PARTITION BY dept_id ORDER BY salary DESC NULLS LAST, emp_id) AS INTEGER)
         AS rank_no, emp_id, name, salary FROM employees)
WHERE rank_no <= 10
"""


def employees_secondary_sort(spark: SparkSession, root: str) -> DataFrame:
    """All employees numbered by department descending, then salary descending (NULL last)."""
    order = [F.col("dept_id").desc(), F.col("salary").desc_nulls_last(), F.col("emp_id").asc()]
    return with_position(_emp(spark, root).select("emp_id", "dept_id", "salary"), order, "seq") \
        .select("seq", "emp_id", "dept_id", "salary")


SECONDARY_SORT_SQL = """
SELECT row_number() OVER (ORDER BY dept_id DESC, salary DESC NULLS LAST, emp_id) AS seq, emp_id, dept_id, salary
FROM employees
"""


def top3_salaries(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k largest non-NULL salaries, repeats kept."""
    salaries = _emp(spark, root).where(F.col("salary").isNotNull()).select("salary")
    return top_k(salaries, [F.col("salary").desc()], k, "rank_no").select("rank_no", "salary")


TOP3_SALARIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY salary DESC) AS INTEGER) AS rank_no, salary
FROM employees WHERE salary IS NOT NULL ORDER BY salary DESC LIMIT 3
"""


def first_employees(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n employees with the smallest ids."""
    return _emp(spark, root).select("emp_id", "name").orderBy("emp_id").limit(n)


FIRST_EMPLOYEES_SQL = "SELECT emp_id, name FROM employees ORDER BY emp_id LIMIT 10"


# ------------------------------------------------------- row functions

def employees_older_than(spark: SparkSession, root: str, min_age: int = 21) -> DataFrame:
    """Employees older than ``min_age`` (unknown ages excluded)."""
    return _emp(spark, root).where(F.col("age") > min_age).select("emp_id", "name", "age")


OLDER_THAN_SQL = "SELECT emp_id, name, age FROM employees WHERE age > 21"


def employees_age_between(spark: SparkSession, root: str, lo: int = 13, hi: int = 19) -> DataFrame:
    """Employees aged ``lo`` to ``hi`` inclusive, labelled 'Name: <name>'."""
    return (_emp(spark, root).where(F.col("age").between(lo, hi))
            .select("emp_id", F.concat(F.lit("Name: "), F.col("name")).alias("label")))


AGE_BETWEEN_SQL = "SELECT emp_id, 'Name: ' || name AS label FROM employees WHERE age BETWEEN 13 AND 19"


def employee_age_next_year(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's age plus one (NULL stays NULL)."""
    return _emp(spark, root).select("emp_id", "name", (F.col("age") + 1).alias("age_next"))


AGE_NEXT_YEAR_SQL = "SELECT emp_id, name, age + 1 AS age_next FROM employees"


def salary_scaled(spark: SparkSession, root: str, factor: int = 10) -> DataFrame:
    """Every salary times one shared factor (a literal folded into the projection); NULL on overflow."""
    return _emp(spark, root).select("emp_id", F.try_multiply("salary", F.lit(factor)).alias("salary_scaled"))


SALARY_SCALED_SQL = "SELECT emp_id, salary * 10 AS salary_scaled FROM employees"


def employee_records_doubled(spark: SparkSession, root: str) -> DataFrame:
    """Two derived records per employee: name + '_1' / '_2', age + 1000."""
    e = _emp(spark, root)
    rec = lambda seq: F.struct(F.lit(seq).alias("seq"), F.concat(F.col("name"), F.lit(f"_{seq}")).alias("name"),
                               (F.col("age") + 1000).alias("age"))
    return e.select("emp_id", F.inline(F.array(rec(1), rec(2)))).select("emp_id", "seq", "name", "age")


RECORDS_DOUBLED_SQL = """
SELECT emp_id, 1 AS seq, name || '_1' AS name, age + 1000 AS age FROM employees
UNION ALL SELECT emp_id, 2, name || '_2', age + 1000 FROM employees
"""


def employee_row_maps(spark: SparkSession, root: str) -> DataFrame:
    """Each employee as a map from column name to the value as text."""
    cols = ["name", "dept_id", "salary", "age"]
    entries = [x for c in cols for x in (F.lit(c), F.col(c).cast("string"))]
    return _emp(spark, root).select("emp_id", F.create_map(*entries).alias("fields"))


ROW_MAPS_SQL = """
SELECT emp_id, MAP {'name': name, 'dept_id': dept_id, 'salary': CAST(salary AS VARCHAR),
                    'age': CAST(age AS VARCHAR)} AS fields FROM employees
"""


def employee_name_upper_udf(spark: SparkSession, root: str) -> DataFrame:
    """Names upper-cased by the registered ``upper_text`` function, called from SQL."""
    udfs.register(spark)
    _emp(spark, root).createOrReplaceTempView("employees_for_upper")
    return spark.sql("SELECT emp_id, upper_text(name) AS name_upper FROM employees_for_upper")


NAME_UPPER_SQL = "SELECT emp_id, upper(name) AS name_upper FROM employees"


# -------------------------------------------------------- sampling

def employees_sample_exact(spark: SparkSession, root: str, n: int = 100, seed: int = 7) -> DataFrame:
    """Exactly ``n`` random employees without replacement, reproducible from ``seed``."""
    return exact_sample(_emp(spark, root).select("emp_id", "name"), n, seed)


def employees_random_split(spark: SparkSession, root: str, seed: int = 11) -> DataFrame:
    """Every employee assigned to part 0, 1 or 2 with weights 2:5:1, reproducible from ``seed``."""
    return assign_parts(_emp(spark, root).select("emp_id"), [2.0, 5.0, 1.0], seed)


def employees_with_random(spark: SparkSession, root: str, seed: int = 13) -> DataFrame:
    """Every employee with an independent uniform number in [0, 1)."""
    return with_uniform(_emp(spark, root).select("emp_id"), seed)


# ---------------------------------------------------- partitions

def partition_tagged_rows(spark: SparkSession, root: str, partitions: int = 4) -> DataFrame:
    """Each employee with its 1-based partition number before and after repartitioning."""
    before = tag_partition(_emp(spark, root).select("emp_id"), "part_before")
    return tag_partition(before.repartition(partitions), "part_after")


def partitionwise_user_code(spark: SparkSession, root: str) -> DataFrame:
    """User code over each partition of the employees with their department names: a counter per partition."""
    def per_partition(batches):
        seen = 0
        for pdf in batches:
            yield pdf.assign(partition_row=range(seen + 1, seen + 1 + len(pdf)))
            seen += len(pdf)

    named = lookup(_emp(spark, root).select("emp_id", "dept_id"), _dept(spark, root), "dept_id")
    return named.select("emp_id", "dept_id", "dept_name").mapInPandas(
        per_partition, "emp_id bigint, dept_id string, dept_name string, partition_row bigint")


# --------------------------------------------------------- storage

def employees_json_export(spark: SparkSession, root: str, out: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """Write emp_id, name, dept_id as UTF-8 JSON lines to a folder and read them back.

    The write fails when the folder exists unless ``overwrite`` is set.
    """
    folder = out or run_folder(spark, "employees-json")
    (_emp(spark, root).select("emp_id", "name", "dept_id").write
     .mode("overwrite" if overwrite else "error").option("encoding", "UTF-8").json(folder))
    return spark.read.schema("emp_id bigint, name string, dept_id string").json(folder)


EMPLOYEE_COLUMNS_SQL = "SELECT emp_id, name, dept_id FROM employees"


def employees_partitioned_merge_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Employees under kind=emp, then departments appended under kind=dept; read with merged schema."""
    folder = out or run_folder(spark, "merged-kinds")
    files.write_partition(_emp(spark, root).select("emp_id", "name", "salary"), folder, "kind", "emp")
    files.write_partition(_dept(spark, root).select("dept_id", "dept_name"), folder, "kind", "dept", mode="append")
    return files.read_merged(spark, folder).select("emp_id", "name", "salary", "dept_id", "dept_name", "kind")


MERGED_KINDS_SQL = """
SELECT emp_id, name, salary, NULL::VARCHAR AS dept_id, NULL::VARCHAR AS dept_name, 'emp' AS kind FROM employees
UNION ALL SELECT NULL::BIGINT, NULL::VARCHAR, NULL::BIGINT, dept_id, dept_name, 'dept' FROM departments
"""


def employees_catalog_append(spark: SparkSession, root: str, table: str | None = None,
                             location: str | None = None) -> DataFrame:
    """Append employees to an empty catalog table and read it back through the catalog with SQL."""
    import uuid
    name = table or f"employees_copy_{uuid.uuid4().hex[:8]}"
    path = location or run_folder(spark, "catalog-" + name)
    spark.sql(f"CREATE TABLE {name} (emp_id BIGINT, name STRING, dept_id STRING, age BIGINT) "
              f"USING parquet LOCATION '{path}'")
    _emp(spark, root).select("emp_id", "name", "dept_id", "age").write.mode("append").insertInto(name)
    return spark.sql(f"SELECT emp_id, name, dept_id, age FROM {name}")


CATALOG_APPEND_SQL = "SELECT emp_id, name, dept_id, age FROM employees"


def employees_database_roundtrip(spark: SparkSession, root: str, url: str | None = None,
                                 table: str = "employees_copy", partitions: int = 8) -> DataFrame:
    """Create a database table of emp_id, name, age, then read it back in parallel id ranges."""
    conn = jdbc.connection(spark, url)
    rows = _emp(spark, root).select("emp_id", "name", "age")
    jdbc.write_table(rows, conn, table, mode="error")
    bounds = rows.agg(F.min("emp_id").alias("lo"), F.max("emp_id").alias("hi")).first()
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds["lo"] is not None else (0, 0)
    back = jdbc.read_table(spark, conn, table, split_column="emp_id", lower=lo, upper=hi + 1, partitions=partitions)
    return back.select(F.col("emp_id"), F.col("name"), F.col("age"))


DATABASE_ROUNDTRIP_SQL = "SELECT emp_id, name, age FROM employees"
