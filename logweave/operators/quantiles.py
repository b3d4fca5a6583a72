"""Exact percentiles of large groups.

Spark's own exact percentile holds all distinct values of a group in one task. Here
values are counted, the counts are added up by stretches of values, and only the
stretch that a percentile falls into is put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int], width: int) -> DataFrame:
    """Per group, the smallest ``value`` that at least so many percent of the group's values don't exceed.

    ``percents`` maps names of result columns to whole percents from 1 to 100. ``width`` is the
    length of a stretch; it changes the cost, not the result. NULL values don't count. Keys must
    not be NULL; groups without values give no row.
    """
    # NULL values are left out by their stretch, as the join below does it: so both its sides read the same counts, made once
    counts = (df.groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_stretch", F.floor(F.col("_value") / width)).where(F.col("_stretch").isNotNull()))
    group = Window.partitionBy(*keys)
    stretches = (counts.groupBy(*keys, "_stretch").agg(F.sum("_n").alias("_n"))
                 .withColumn("_up_to", F.sum("_n").over(group.orderBy("_stretch"))).withColumn("_all", F.sum("_n").over(group)))
    ranks = F.array(*[F.struct(F.lit(name).alias("name"), F.ceil(F.col("_all") * percent / 100).alias("rank")) for name, percent in percents.items()])
    wanted = (stretches.select(*keys, "_stretch", "_up_to", (F.col("_up_to") - F.col("_n")).alias("_before"), F.explode(ranks).alias("_want"))
              .where((F.col("_before") < F.col("_want.rank")) & (F.col("_want.rank") <= F.col("_up_to"))))
    inside = Window.partitionBy(*keys, "_stretch", "_want.name").orderBy("_value")
    reached = (counts.join(wanted, [*keys, "_stretch"]).withColumn("_so_far", F.col("_before") + F.sum("_n").over(inside))
               .where(F.col("_so_far") >= F.col("_want.rank")))
    return reached.groupBy(*keys).agg(*[F.min(F.when(F.col("_want.name") == name, F.col("_value"))).alias(name) for name in percents])
