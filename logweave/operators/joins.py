"""Joins and lookups.

Spark's planner chooses the join from the sides' sizes in bytes: it broadcasts a
side below its threshold, and otherwise shuffles both on the key and lets adaptive
execution split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookup(df: DataFrame, dim: DataFrame, key: str | list[str]) -> DataFrame:
    """Attach the dimension's columns to every row; a missing key gives NULLs.

    The dimension must hold one row per key for the row count to be kept.
    """
    return df.join(dim, on=key, how="left")


def inner_keep_both(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner equi-join on differently named keys, keeping both key columns."""
    return left.join(right, left[left_key] == right[right_key], "inner")


def nested_pairs(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join returning each matched side whole as a record: ``_1`` and ``_2``."""
    lhs = left.select(F.col(key).alias("_lk"), F.struct(*left.columns).alias("_1"))
    rhs = right.select(F.col(key).alias("_rk"), F.struct(*right.columns).alias("_2"))
    return lhs.join(rhs, F.col("_lk") == F.col("_rk"), "inner").select("_1", "_2")


def drop_flagged(df: DataFrame, flags: DataFrame, key: str, flag: Column | str) -> DataFrame:
    """Rows of ``df`` whose key has no flagged row in ``flags`` (a left anti join).

    A key is blocked when any of its rows is flagged; keys listed only with a
    false flag are kept. Works with a streaming ``df`` and a static list.
    """
    flag = F.col(flag) if isinstance(flag, str) else flag
    blocked = flags.where(flag).select(key).distinct()
    return df.join(blocked, on=key, how="left_anti")


def latest_before(df: DataFrame, others: DataFrame, key: str, ts: str, ties: list[Column], name: str,
                  bucket_seconds: int = 86_400) -> DataFrame:
    """Every row of ``df`` with the latest earlier row of ``others`` of the same ``key``, as a struct ``name``.

    Earlier means a smaller ``ts``; among rows of ``others`` at one time, the first by the
    order ``ties`` counts. The struct is NULL if there is no such row or if key or time is
    NULL. Both tables are sorted together per key and stretch of ``bucket_seconds``. The last
    row of each stretch is handed on to the next ones, so a key with very many rows is
    spread over as many tasks as it has stretches.
    """
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    size = bucket_seconds * 1_000_000
    bucket = F.floor(F.col("_at") / size)
    match = F.struct(*others.columns)
    one_per_time = Window.partitionBy(key, ts).orderBy(*ties)
    found = (others.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn("_n", F.row_number().over(one_per_time)).where("_n = 1")
             .select(F.col(key).alias("_key"), micros.alias("_at"), match.alias("_match")).withColumn("_bucket", bucket))
    rows = df.select(F.col(key).alias("_key"), micros.alias("_at"), F.struct(*df.columns).alias("_row")).withColumn("_bucket", bucket)
    # per key and stretch: the last match of any stretch before, placed just ahead of the stretch
    stretches = (found.select("_key", "_bucket", "_at", "_match").unionByName(rows.select("_key", "_bucket").distinct(), allowMissingColumns=True)
                 .groupBy("_key", "_bucket").agg(F.max_by("_match", "_at").alias("_match")))
    before = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (stretches.withColumn("_match", F.last("_match", ignorenulls=True).over(before)).where("_match IS NOT NULL")
                 .select("_key", "_bucket", (F.col("_bucket") * size - 1).alias("_at"), "_match"))
    earlier = Window.partitionBy("_key", "_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    return (rows.unionByName(found.unionByName(handed_on), allowMissingColumns=True)
            .withColumn("_match", F.last("_match", ignorenulls=True).over(earlier))
            .where("_row IS NOT NULL").select("_row.*", F.col("_match").alias(name)))
