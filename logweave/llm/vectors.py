"""Embedding vectors as blocks of integers for exact arithmetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = float(1 << 40)


def on_grid(rows: DataFrame, vector: str, steps: int, keep: list[str]) -> tuple[DataFrame, int]:
    """``keep`` and ``point``, the vector's entries in whole steps (rounded down), with the vectors' length.

    Left out are null vectors and those with an entry that is null, not finite or
    of magnitude ``LARGEST`` or more, which no integer column could carry through
    the sums that follow. All vectors should have one length: those of another
    length than most (of equally frequent ones, the longest) are left out too.
    """
    fits = F.forall(vector, lambda entry: entry.isNotNull() & (F.abs(entry) < LARGEST))
    whole = rows.where(fits & (F.size(vector) > 0))
    usual = whole.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 0
    point = F.transform(vector, lambda entry: F.floor(entry.cast("double") * steps).cast("long"))
    return whole.where(F.size(vector) == size).select(*keep, point.alias("point")), size


def block(column: pa.Array, width: int) -> np.ndarray:
    """A list column of equal lengths as one row of integers per vector."""
    return np.asarray(column.flatten()).reshape(-1, width)


def exact(values: np.ndarray, terms: int) -> np.ndarray:
    """The same integers, as Python's unbounded ones if ``terms`` products of two could leave 64 bits."""
    peak = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    return values if peak * peak * terms < 1 << 62 else values.astype(object)
