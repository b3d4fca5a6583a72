"""File layouts: partitioned folders whose parts carry different columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partition(df: DataFrame, root: str, column: str, value: str, mode: str = "error") -> None:
    """Write ``df`` as the ``column=value`` partition of the Parquet folder ``root``.

    ``mode='append'`` adds a partition to an existing folder; the parts may
    carry different columns.
    """
    df.withColumn(column, F.lit(value)).write.mode(mode).partitionBy(column).parquet(root)


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """Read a partitioned folder with the union of its parts' columns (missing columns are NULL)."""
    return spark.read.option("mergeSchema", "true").parquet(root)
