"""Site visits and the blacklist of visitor names.

A visit line is 'YYYY-MM-DD name' (``functions.layouts.VISIT``); names are
compared exactly. The blacklist is a small dimension; set operations against
it run as joins that Spark plans with the list broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.layouts import VISIT
from logweave.operators.joins import drop_flagged
from logweave.tables import read_table


def parse_visits(lines: DataFrame) -> DataFrame:
    """Valid visits: line_id, visit_date, name."""
    return VISIT.parse(lines, keep=("line_id",))


def allowed_visits(visits: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Visits whose name has no blacklist row flagged true (names listed only as false are kept)."""
    return drop_flagged(visits, blacklist, "name", "flag")


def names_in_both(spark: SparkSession, root: str) -> DataFrame:
    """Distinct names that visit and are on the list, whatever their flag."""
    visits = parse_visits(read_table(spark, root, "visit_lines")).select("name")
    return visits.intersect(read_table(spark, root, "blacklist").select("name"))


def listed_names_never_seen(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listed names that no valid visit carries."""
    visits = parse_visits(read_table(spark, root, "visit_lines")).select("name")
    return read_table(spark, root, "blacklist").select("name").subtract(visits.distinct())


def visit_and_blacklist_names(spark: SparkSession, root: str) -> DataFrame:
    """Every valid visit name then every listed name, repeats kept, tagged with their source."""
    visits = parse_visits(read_table(spark, root, "visit_lines")).select("name", F.lit("visit").alias("source"))
    listed = read_table(spark, root, "blacklist").select("name", F.lit("list").alias("source"))
    return visits.unionByName(listed)


VISITS_CTE = """
WITH parts AS (SELECT line_id, string_split(line, ' ') AS p FROM visit_lines),
visits AS (
  SELECT line_id, CAST(try_strptime(p[1], '%Y-%m-%d') AS DATE) AS visit_date, p[2] AS name FROM parts
  WHERE len(p) = 2 AND p[2] <> '' AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(p[1], '%Y-%m-%d') IS NOT NULL)
"""

NAMES_IN_BOTH_SQL = VISITS_CTE + "SELECT name FROM visits INTERSECT SELECT name FROM blacklist"
NEVER_SEEN_SQL = VISITS_CTE + "SELECT name FROM blacklist EXCEPT SELECT name FROM visits"
ALL_NAMES_SQL = VISITS_CTE + """
SELECT name, 'visit' AS source FROM visits UNION ALL SELECT name, 'list' FROM blacklist
"""
ALLOWED_VISITS_SQL = VISITS_CTE + """
SELECT line_id, visit_date, name FROM visits
WHERE name NOT IN (SELECT name FROM blacklist WHERE flag)
"""
