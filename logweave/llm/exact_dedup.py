"""Exact deduplication by grace hashing with complete comparison of contents.

Texts are dealt into partitions by a hash, and each partition builds an
open-addressing table (a Python ``dict``, which compares whole keys) of its
distinct texts. A table takes no new text once it holds its limit of bytes. Texts
that found no place are written out and dealt again by another hash, now into as many
partitions as their bytes need, so one more round is nearly always the last. Copies are first folded inside each input partition, so a
text that fills a third of the corpus still arrives as a few rows.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import documents, staged

TABLE_BYTES = 96 << 20
ENTRY_BYTES = 200  # of a table, besides the text
FOLDED = "text string, keep_id long, group_size long"
RESOLVED = "text_sha256 string, " + FOLDED
ROWS_OUT = 1000


def _joined(held: tuple, keep_id: int | None, size: int) -> tuple:
    ids = [i for i in (held[0], keep_id) if i is not None]
    return max(ids, default=None), held[1] + size


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for text, keep_id, size in zip(*(column for column in batch.columns)):
            yield text.as_py(), keep_id.as_py(), size.as_py()


def _batches(rows: list[tuple] | Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    kinds = {"keep_id": pa.int64(), "group_size": pa.int64()}
    part: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in part], kinds.get(name, pa.string())) for i, name in enumerate(names)], names=names)

    for row in rows:
        part.append(row)
        if len(part) == ROWS_OUT:
            yield batch()
            part = []
    if part:
        yield batch()


def _fold(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Join equal texts of a partition; a full table is passed on and a new one begun."""
    def folded() -> Iterator[tuple]:
        table: dict[str, tuple] = {}
        held = 0
        for text, keep_id, size in _rows(batches):
            if text in table:
                table[text] = _joined(table[text], keep_id, size)
                continue
            if held > limit:
                yield from ((text, *group) for text, group in table.items())
                table, held = {}, 0
            table[text] = (keep_id, size)
            held += sys.getsizeof(text) + ENTRY_BYTES
        yield from ((text, *group) for text, group in table.items())

    return _batches(folded(), ["text", "keep_id", "group_size"])


def _resolve(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """One row per text that fits the table, with its digest; the other rows pass through with their text."""
    def resolved() -> Iterator[tuple]:
        table: dict[str, tuple] = {}
        held = 0
        for text, keep_id, size in _rows(batches):
            if text in table:
                table[text] = _joined(table[text], keep_id, size)
            elif held <= limit:
                table[text] = (keep_id, size)
                held += sys.getsizeof(text) + ENTRY_BYTES
            else:
                yield None, text, keep_id, size
        yield from ((hashlib.sha256(text.encode()).hexdigest(), None, *group) for text, group in table.items())

    return _batches(resolved(), ["text_sha256", "text", "keep_id", "group_size"])


def equal_texts(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per distinct text of ``docs``: ``text_sha256, keep_id, group_size``."""
    pending = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("long").alias("keep_id"),
                          F.lit(1).cast("long").alias("group_size")).mapInArrow(partial(_fold, limit=table_bytes), FOLDED)
    done: DataFrame | None = None
    level = 0
    while done is None or not pending.isEmpty():
        key = F.xxhash64(F.lit(level), "text")
        if level:
            rows, size = pending.agg(F.count("*"), F.sum(F.octet_length("text") + ENTRY_BYTES)).first()
            dealt = pending.repartition(1 + min(rows, 4 * size // table_bytes), key)  # a table may take up to four bytes a character
        else:
            dealt = pending.repartition(key)
        written = staged(dealt.mapInArrow(partial(_resolve, limit=table_bytes), RESOLVED), "equal-texts")
        fitted = written.where("text_sha256 is not null").drop("text")
        done = fitted if done is None else done.unionByName(fitted)
        pending = written.where("text_sha256 is null").drop("text_sha256")
        level += 1
    return done


def exact_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Equal texts form a group, of which the largest ``doc_id`` stays. A null text
    counts as empty. In a group without any ``doc_id``, ``keep_id`` is null and every
    row is kept; rows that repeat the kept ``doc_id`` are kept with it.
    """
    rows = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return (rows.join(equal_texts(docs, table_bytes), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def corpus_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one that stays of all documents with its text."""
    return exact_groups(documents(spark, root))
