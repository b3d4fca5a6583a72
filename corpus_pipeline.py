"""From raw documents to sampled training tokens, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a table, which is written as
Parquet before the next stage reads it. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import documents, staged
from logweave.llm.line_dedup import without_recurring_lines
from logweave.llm.mixing import mixed_documents
from logweave.llm.quality import good_documents
from logweave.llm.segmentation import segmentations
from logweave.llm.simhash import distinct_documents


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The same documents without lines that recur across the corpus; ``n_chars`` follows the text."""
    return without_recurring_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return distinct_documents(docs)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def encoding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sampled segmentations of each document into vocabulary pieces."""
    return segmentations(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("source mix", source_mix),
    ("encoding", encoding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = documents(spark, root)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, root)
