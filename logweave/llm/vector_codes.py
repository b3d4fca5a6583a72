"""Compression of vectors to a few bytes, each naming a codebook entry for one part.

A vector is cut into equal parts. Each part position has a codebook, trained by
rounds of assigning parts to their nearest entries and moving entries to the mean of
their parts. All of it is integer arithmetic, so a rerun gives the same codes whatever
the partitions.

The nearest entry is searched in Walsh-Hadamard coordinates, which are sums and
differences of entries and keep squared distances up to a constant factor. They are
added up from the slowest-changing coordinate to the fastest. An entry drops out as
soon as its sum exceeds the whole distance of another one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import staged
from logweave.llm.vectors import block, exact, on_grid
from logweave.tables import read_table

STEPS = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
COORDINATES_AT_ONCE = 8
ROWS_AT_ONCE = 1024


def transformed(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coordinates of each row, padded with zeros to a power of two, by rising number of sign changes."""
    size = 1 << (parts.shape[1] - 1).bit_length()

    def butterflies(values: np.ndarray) -> np.ndarray:
        step = 1
        while step < size:
            pairs = values.reshape(len(values), -1, 2, step)
            values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(values), size)
            step *= 2
        return values

    sign_changes = (np.diff(butterflies(np.eye(size, dtype=np.int64)), axis=1) != 0).sum(1)
    return butterflies(np.pad(parts, ((0, 0), (0, size - parts.shape[1]))))[:, np.argsort(sign_changes)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the first of equally near ones, and their squared distance."""
    size = 1 << (parts.shape[1] - 1).bit_length()
    both = exact(transformed(np.concatenate([parts, entries])), 4 * size)
    parts, entries = both[:len(parts)], both[len(parts):]
    begun = sum((parts[:, None, at] - entries[None, :, at]) ** 2 for at in range(min(size, COORDINATES_AT_ONCE)))
    bound = ((parts - entries[begun.argmin(1)]) ** 2).sum(1)  # the whole distance of a likely entry
    row, entry = np.nonzero(begun <= bound[:, None])
    distance = begun[row, entry]
    for at in range(COORDINATES_AT_ONCE, size, COORDINATES_AT_ONCE):
        some = slice(at, at + COORDINATES_AT_ONCE)
        distance = distance + ((parts[row, some] - entries[entry, some]) ** 2).sum(1)
        left = distance <= bound[row]
        row, entry, distance = row[left], entry[left], distance[left]
    least = np.minimum.reduceat(distance, np.searchsorted(row, np.arange(len(parts))))
    hit = distance == least[row]
    return entry[hit][np.unique(row[hit], return_index=True)[1]], least // size


def _parts(points: np.ndarray, parts: int) -> Iterator[np.ndarray]:
    """Consecutive parts of equal width; the last one ends in zeros if the vectors don't divide evenly."""
    width = -(-points.shape[1] // parts)
    padded = np.pad(points, ((0, 0), (0, width * parts - points.shape[1])))
    return (padded[:, at:at + width] for at in range(0, width * parts, width))


def _moved(vectors: DataFrame, size: int, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(codebooks.shape, object)
        count = np.zeros((parts, entries), np.int64)
        for batch in batches:
            points = block(batch["point"], size)
            for at in range(0, len(points), ROWS_AT_ONCE):
                for no, part in enumerate(_parts(points[at:at + ROWS_AT_ONCE], parts)):
                    entry, _ = nearest(part, codebooks[no])
                    own = np.zeros((entries, width), np.int64)  # entries below 2**50 and few rows: no overflow
                    np.add.at(own, entry, part)
                    total[no] += own
                    count[no] += np.bincount(entry, minlength=entries)
        part, entry = np.nonzero(count)
        cells = [[Decimal(int(value)) for value in total[part, entry, at]] for at in range(width)]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]),
                                          *(pa.array(cell, pa.decimal128(38, 0)) for cell in cells)],
                                         names=["part", "entry", "n", *(f"s{at}" for at in range(width))])

    places = [f"s{at}" for at in range(width)]
    found = vectors.select("point").mapInArrow(sums, ", ".join(["part long, entry long, n long", *(f"{s} decimal(38,0)" for s in places)]))
    new = codebooks.copy()
    for row in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *(F.sum(s).alias(s) for s in places)).collect():
        new[row["part"], row["entry"]] = [int(row[s]) // row["n"] for s in places]
    return new


def trained_codebooks(vectors: DataFrame, size: int, key: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks, by part, entry and place, for ``vectors`` with columns ``key`` and ``point``.

    Training starts from the ``entries`` vectors with the smallest keys and takes all vectors
    in every round. Entries that no part is nearest to stay where they are.
    """
    first = vectors.select(key, "point").orderBy(F.col(key).asc_nulls_last(), "point").limit(entries).collect()
    codebooks = np.stack(list(_parts(np.array([row["point"] for row in first], np.int64).reshape(-1, size), parts)))
    for _ in range(rounds if first else 0):
        codebooks = _moved(vectors, size, codebooks)
    return codebooks


def with_codes(vectors: DataFrame, size: int, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` without ``point``, but with ``code``, an entry number per part, and the squared ``error`` of all parts.

    An error that doesn't fit a long is null.
    """
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = block(batch["point"], size)
            for at in range(0, len(points), ROWS_AT_ONCE):
                found = [nearest(part, codebooks[no]) for no, part in enumerate(_parts(points[at:at + ROWS_AT_ONCE], len(codebooks)))]
                codes = np.stack([entry for entry, _ in found], 1)
                errors = [int(error) if error < 1 << 63 else None for error in sum(error for _, error in found)]
                rows = batch.slice(at, len(codes)).drop_columns(["point"])
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(codes.tolist(), pa.list_(pa.int32())), pa.array(errors, pa.int64())],
                                                 names=[*rows.schema.names, "code", "error"])

    kept = vectors.drop("point")
    return vectors.mapInArrow(coded, kept.withColumns({"code": F.array(F.lit(0)), "error": F.lit(0).cast("long")}).schema)


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries as decimal numbers joined by commas: equal for equal codebooks only."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compressed(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = ("label",),
               parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, steps: int = STEPS) -> tuple[DataFrame, np.ndarray]:
    """``key``, the columns of ``keep``, ``code`` and ``error`` for every usable vector, and the codebooks.

    Entries count in whole steps of ``1 / steps``. Rows that ``on_grid`` leaves out have no
    code. Repeated rows are coded alike and each count in training. An empty table gives no rows.
    """
    vectors, size = on_grid(rows, vector, steps, [key, *keep])
    vectors = staged(vectors, "integer-vectors")
    codebooks = trained_codebooks(vectors, size, key, parts, entries, rounds) if size else np.zeros((parts, 0, 0), np.int64)
    return with_codes(vectors, size, codebooks), codebooks


def corpus_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings, their errors and the errors summed over each label."""
    found, codebooks = compressed(read_table(spark, root, "embeddings"))
    found = staged(found, "vector-codes")
    label_error = F.expr("try_cast(sum(cast(error AS decimal(38,0))) AS long)").alias("label_error")
    by_label = staged(found.groupBy(F.col("label").alias("of")).agg(label_error), "label-errors")  # so that the join may split a busy label
    two_digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    return (found.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left")
            .select("vec_id", F.array_join(two_digits, "").alias("code"), "error", "label_error",
                    F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")))
