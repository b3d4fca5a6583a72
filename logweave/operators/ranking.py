"""Ordering, top-k and numbering.

* ``top_k``: ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each
  partition keeps k rows, no global sort.
* ``top_n_per_group``: ``row_number() <= n`` plans as WindowGroupLimit, which
  trims every partition to n rows per group before the shuffle, so a hot
  group costs no more than a cold one.
* ``with_position``: a global 1-based position without a single-partition
  window: a range-partitioned sort, per-partition counts turned into offsets
  (one small row per partition), then a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import shared_folder


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first k rows in ``order``; with ``rank_col``, numbered 1..k."""
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    # at most k rows reach this window
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank_no") -> DataFrame:
    """The first n rows of each group in ``order``, numbered 1..n."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def with_position(df: DataFrame, order: list[Column], pos_col: str = "seq") -> DataFrame:
    """All rows with their 1-based position in ``order`` (ties broken by ``order`` only).

    The sorted, tagged rows are checkpointed once so the partition layout the
    offsets describe is the one the positions are computed on.
    """
    shared_folder(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    offsets = (tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
               .withColumn("_before", F.coalesce(
                   F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))))
    return (tagged.join(F.broadcast(offsets.select("_pid", "_first", "_before")), "_pid")
            .withColumn(pos_col, F.col("_before") + F.col("_mid") - F.col("_first") + 1)
            .drop("_pid", "_mid", "_first", "_before"))
