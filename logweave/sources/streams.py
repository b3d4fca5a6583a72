"""Live stream readers: Kafka topics and watched folders.

Kafka records are decoded to the same columns as the captured topic table
(``msg_id`` aside), so every news job runs unchanged on a live topic. The
Kafka connector ships separately from Spark; ``kafka_messages`` needs the
``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_messages(spark: SparkSession, servers: str, topics: str | None = None, pattern: str | None = None,
                   assign: str | None = None, starting_offsets: str = "earliest",
                   options: dict[str, str] | None = None) -> DataFrame:
    """A topic stream as (topic, kpartition, koffset, arrival_ts, value); exactly one subscription kind.

    On restart the query resumes from the offsets stored in its checkpoint;
    ``starting_offsets`` only applies to the first run.
    """
    kinds = {"subscribe": topics, "subscribePattern": pattern, "assign": assign}
    chosen = {k: v for k, v in kinds.items() if v}
    if len(chosen) != 1:
        raise ValueError("give exactly one of topics, pattern or assign")
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("startingOffsets", starting_offsets))
    for key, value in {**chosen, **(options or {})}.items():
        reader = reader.option(key, value)
    return decode_kafka(reader.load())


def decode_kafka(records: DataFrame) -> DataFrame:
    """Kafka source records (binary value, partition, offset, broker timestamp) as topic message rows.

    The value is decoded as UTF-8 text; a record without a value gives NULL.
    """
    return records.select(
        "topic", F.col("partition").alias("kpartition"), F.col("offset").alias("koffset"),
        F.col("timestamp").alias("arrival_ts"), F.col("value").cast("string").alias("value"))


def folder_lines(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Text files appearing in ``folder`` as lines; files already present are read first."""
    reader = spark.readStream.schema("value string").option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder).withColumnRenamed("value", "line")
