"""Access to the shop's input tables by name.

A table lives at ``<root>/<name>.parquet``: either one Parquet file or a folder
of part files. Schemas are declared here so stream readers never infer them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_CAPTURE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "news_messages": T.StructType([
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kpartition", T.IntegerType()),
        T.StructField("koffset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
    "news_log": T.StructType([
        T.StructField("cdate", T.DateType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("userid", T.LongType()),
        T.StructField("pageid", T.LongType()),
        T.StructField("section", T.StringType()),
        T.StructField("action", T.StringType()),
    ]),
    "traffic_lines": LINE_CAPTURE,
    "text_lines": LINE_CAPTURE,
    "timed_words": LINE_CAPTURE,
    "search_lines": LINE_CAPTURE,
    "product_hits": LINE_CAPTURE,
    "device_readings": LINE_CAPTURE,
    "visit_lines": LINE_CAPTURE,
    "blacklist": T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("flag", T.BooleanType()),
    ]),
    "employees": T.StructType([
        T.StructField("emp_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("dept_id", T.StringType()),
        T.StructField("salary", T.LongType()),
        T.StructField("age", T.LongType()),
    ]),
    "departments": T.StructType([
        T.StructField("dept_id", T.StringType()),
        T.StructField("dept_name", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream of its files, with the declared schema.

    A folder table streams its part files; a single-file table streams its
    parent folder restricted to that file name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        parent, _, base = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
