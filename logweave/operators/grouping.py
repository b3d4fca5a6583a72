"""Grouped lists and co-grouping.

Spark's ``collect_list`` skips NULLs; wrapping each value in a one-field
struct keeps them, and ``sort_array`` on the structs orders values by code
point with NULL first. Lists are the result itself, so each group's list is
built in one task; inputs are pre-aggregated per partition by Spark's
object-hash aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_values(value: Column | str, keep_nulls: bool = True, distinct: bool = False) -> Column:
    """Aggregate: the group's values sorted ascending (NULL first when kept)."""
    value = F.col(value) if isinstance(value, str) else value
    if not keep_nulls:
        collected = F.collect_set(value) if distinct else F.collect_list(value)
        return F.sort_array(collected)
    wrapped = F.struct(value.alias("v"))
    collected = F.collect_set(wrapped) if distinct else F.collect_list(wrapped)
    return F.transform(F.sort_array(collected), lambda s: s["v"])


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
                  left_name: str, right_name: str) -> DataFrame:
    """For every key on either side, the sorted value lists of both sides.

    Both sides are tagged, unioned and grouped once (one shuffle); an absent
    side gives an empty list, NULL values are kept.
    """
    tagged = (left.select(F.col(key).alias("_k"), F.lit(0).alias("_side"), F.col(left_value).cast("string").alias("_v"))
              .unionByName(right.select(F.col(key).alias("_k"), F.lit(1).alias("_side"),
                                        F.col(right_value).cast("string").alias("_v"))))
    left_list = F.collect_list(F.when(F.col("_side") == 0, F.struct(F.col("_v").alias("v"))))
    right_list = F.collect_list(F.when(F.col("_side") == 1, F.struct(F.col("_v").alias("v"))))
    return (tagged.groupBy("_k")
            .agg(F.transform(F.sort_array(left_list), lambda s: s["v"]).alias(left_name),
                 F.transform(F.sort_array(right_list), lambda s: s["v"]).alias(right_name))
            .withColumnRenamed("_k", key))
