"""Functions registered for SQL use.

* ``upper_text``: a SQL function upper-casing text with Spark's own ``upper``, which
  the optimizer inlines; NULL stays NULL.
* ``row_count``: an aggregate counting the values given to it, NULLs
  included. It is a pandas aggregate, which sees a whole group at once, so
  callers aggregate it in two levels (salted groups, then a sum) to bound the
  rows any one task holds.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.LongType())
def row_count(values: pd.Series) -> int:
    return len(values)


def register(spark: SparkSession, upper_name: str = "upper_text", count_name: str = "row_count") -> None:
    """Register both functions in the session's function catalog."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {upper_name}(value STRING) RETURNS STRING RETURN upper(value)")
    spark.udf.register(count_name, row_count)
