"""Idempotent stream sinks and their readers.

``batch_log`` stores each micro-batch's output under ``batch_id=<n>``,
overwriting that folder on a retry, so at-least-once delivery of
``foreachBatch`` still leaves every batch written exactly once. For update-mode
aggregations the batch rows are the new absolute values of changed keys;
``latest_by_key`` reads the table back as one row per key (the row of the
highest batch id), i.e. an upsert applied on read. ``compact`` rewrites that
view as a plain table when the log grows long.

``versioned_upsert`` keeps one stored row per key instead. Every batch writes the
whole table as a new version, which readers take up once it is complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def batch_log(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=<n>`` (replace on retry)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_batch_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a batch log with their ``batch_id``; empty when no batch was written."""
    ensure_folder(spark, path)
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path)


def latest_by_key(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """One row per key: the values written by the highest batch id."""
    log = read_batch_log(spark, path, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], out: str) -> None:
    """Write the latest-per-key view of a batch log as a plain table at ``out``."""
    latest_by_key(spark, path, schema, keys).write.parquet(out)


def complete_versions(spark: SparkSession, path: str, before: int | None = None) -> list[int]:
    """Numbers of the versions under ``path`` that were written to their end, ascending; optionally only those ``before`` one."""
    ensure_folder(spark, path)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    found = [int(name.removeprefix("version=")) for name in names if name.startswith("version=")]
    return sorted(no for no in found if (before is None or no < before)
                  and fs.exists(hadoop.Path(f"{path}/version={no}/_SUCCESS")))  # Spark adds this file last


def read_version(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The latest complete version of a table kept by ``versioned_upsert``; empty when there is none."""
    versions = complete_versions(spark, path, before)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/version={versions[-1]}")


def write_version(df: DataFrame, path: str, number: int) -> None:
    """Store ``df`` as one version of the table under ``path``, in place of an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/version={number}")


def versioned_upsert(path: str, schema: T.StructType, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that replaces the rows of the batch's keys in the table under ``path``.

    The table of batch n is the latest complete one before n, with the batch's rows in place
    of older ones of the same keys. It has one row per key, and a retried batch gives the same
    table. A batch that fails leaves the earlier version in use. Every batch rewrites the
    table, so this suits tables that are small beside the stream. Keys must not be NULL.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            old = read_version(batch.sparkSession, path, schema, before=batch_id)
            kept = old.join(batch.select(*keys), keys, "left_anti").select(*schema.names)
            write_version(kept.unionByName(batch.select(*schema.names)), path, batch_id)
        finally:
            batch.unpersist()
    return write


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")
