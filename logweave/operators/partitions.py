"""Partition-level tools: tagging rows with the partition that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_partition(df: DataFrame, col: str) -> DataFrame:
    """Add the 1-based number of the partition holding each row."""
    return df.withColumn(col, F.spark_partition_id() + 1)
