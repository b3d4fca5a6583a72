"""Steps shared by the corpus operators.

A word is a run of characters other than space and the control characters from
tab to carriage return. The corpus is a table ``documents`` with the columns
``doc_id, text, lang, source, n_chars``; any of them may be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import run_folder
from logweave.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def staged(df: DataFrame, purpose: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Later steps then read a stored table: a lost executor costs no recomputation
    of earlier steps, and Spark knows the table's size when it plans a join.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unit_interval(hashed: Column) -> Column:
    """A 64-bit hash as a number in [0, 1)."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))
