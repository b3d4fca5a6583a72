"""Whitening of embeddings with exactly computed principal components.

Vectors are counted in whole steps, so their scatter matrix is a matrix of exact
integers, whatever the partitions and the number of vectors. Its characteristic
polynomial is computed modulo many primes, each by reduction to Hessenberg form, and
put together by Chinese remaindering. All its roots are real, hence the number of
roots above a point is the number of sign changes in the polynomial shifted to that
point. Halving intervals by this count gives every eigenvalue with its multiplicity,
also where rounding would blur close or zero eigenvalues. Inverse iteration near each
eigenvalue gives its component.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import staged
from logweave.llm.vectors import block, exact, on_grid
from logweave.tables import read_table

STEPS = 64
COMPONENTS = 32
ROOT_BITS = 64
PRIMES_PER_TASK = 16
ITERATIONS = 4


def _summed(df: DataFrame, cells: Iterator, kind: str) -> dict[int, int | float]:
    """``cells`` maps a task's batches to one array of values; their sums over all tasks by position."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = cells(batches)
        if values is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(list(values), pa.float64() if kind == "double" else pa.decimal128(38, 0))],
                                             names=["cell", "value"])

    found = df.mapInArrow(emit, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return {row["cell"]: row["value"] for row in found.collect()}  # as many rows as a matrix has cells


def scatter_matrix(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The number n of vectors, their sums, and n times the scatter around the mean, all exact.

    The matrix equals n * n times the covariance.
    """
    upper = np.triu_indices(size)

    def cells(batches: Iterator[pa.RecordBatch]) -> list[Decimal] | None:
        n, sums, products = 0, np.zeros(size, object), np.zeros((size, size), object)
        for batch in batches:
            points = exact(block(batch["point"], size), 2 * len(batch))
            n += len(points)
            sums = sums + points.sum(0)
            products = products + points.T @ points
        return [Decimal(int(value)) for value in (n, *sums, *products[upper])] if n else None

    found = _summed(vectors.select("point"), cells, "decimal(38,0)")
    values = [int(found[cell]) for cell in range(len(found))]
    n, sums = values[0], np.array(values[1:size + 1], object)
    products = np.zeros((size, size), object)
    products[upper] = values[size + 1:]
    products = products + np.triu(products, 1).T
    return n, sums, n * products - np.outer(sums, sums)


def _primes(count: int) -> list[int]:
    """The largest primes below 2**31, whose products fit 64 bits."""
    top, width = 1 << 31, 64 * count + 1024
    small = np.ones(46_341, bool)  # the square root of 2**31
    small[:2] = False
    for prime in range(2, 216):
        small[prime * prime::prime] = False
    prime = np.ones(width, bool)
    for divisor in np.flatnonzero(small).tolist():
        prime[-(top - width) % divisor::divisor] = False
    return (top - width + np.flatnonzero(prime))[-count:].tolist()


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo ``prime``, constant first."""
    h, size = (matrix % prime).astype(np.int64), len(matrix)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        at = k + below[0]
        h[[k, at]] = h[[at, k]]
        h[:, [k, at]] = h[:, [at, k]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % prime).sum(1)) % prime
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(size):  # the polynomial of the first k + 1 rows and columns
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - h[k, k] * found[k]) % prime
        path = 1
        for i in range(k - 1, -1, -1):
            path = path * int(h[i + 1, i]) % prime
            found[k + 1] = (found[k + 1] - path * int(h[i, k]) % prime * found[i]) % prime
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, for a symmetric integer matrix without negative eigenvalues."""
    size = len(matrix)
    # by the inequality of means, no coefficient exceeds (1 + mean eigenvalue) ** size
    bits = size * (2 + int(np.trace(matrix)) // size).bit_length()
    primes = _primes(bits // 30 + 1)

    def residues(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"no": frame["id"], "residues": [polynomial_modulo(matrix, primes[no]) for no in frame["id"]]})

    tasks = -(-len(primes) // PRIMES_PER_TASK)
    found = spark.range(0, len(primes), 1, tasks).mapInPandas(residues, "no long, residues array<long>").collect()
    total, modulus = [0] * (size + 1), 1
    for row in found:
        prime = primes[row["no"]]
        inverse = pow(modulus, -1, prime)
        # signs alternate, as no eigenvalue is negative; without them every coefficient lies in [0, modulus)
        total = [value + modulus * (((-1) ** (size - k) * residue - value) * inverse % prime) for k, (value, residue) in enumerate(zip(total, row["residues"]))]
        modulus *= prime
    return [(-1) ** (size - k) * value for k, value in enumerate(total)]


def largest_roots(coefficients: list[int], count: int, bits: int = ROOT_BITS) -> list[tuple[int, int]]:
    """The ``count`` largest positive roots of a polynomial with real roots only, falling, repeated by multiplicity.

    A root is given as ``(m, e)`` and lies in ``[m, m + 1) * 2**e``, where m has ``bits`` bits.
    """
    @functools.cache
    def not_below(m: int, e: int) -> int:
        """How many roots are at least m * 2**e: those above it by sign changes, those at it by zero coefficients."""
        degree = len(coefficients) - 1
        shifted = [c << (e * k if e >= 0 else -e * (degree - k)) for k, c in enumerate(coefficients)]
        for i in range(degree):
            for k in range(degree - 1, i - 1, -1):
                shifted[k] += m * shifted[k + 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:])) + next(k for k, c in enumerate(shifted) if c)

    positive = len(coefficients) - 1 - next(k for k, c in enumerate(coefficients) if c)
    found = []
    top = abs(coefficients[-2]).bit_length()  # no root exceeds the sum of all
    for nth in range(1, min(count, positive) + 1):
        while not_below(1, top) < nth:
            top -= 1
        m = 1
        for e in range(top - 1, top - bits, -1):
            m = 2 * m + (not_below(2 * m + 1, e) >= nth)
        found.append((m, top - bits + 1))
    return found


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Inverse by elimination in extended precision; a vanishing pivot counts as a tiny one."""
    size = len(matrix)
    both = np.concatenate([matrix, np.eye(size, dtype=np.longdouble)], 1)
    tiny = np.finfo(np.longdouble).eps * np.abs(matrix).max()
    for k in range(size):
        at = k + int(np.abs(both[k:, k]).argmax())
        both[[k, at]] = both[[at, k]]
        if abs(both[k, k]) < tiny:
            both[k, k] = tiny
        both[k] /= both[k, k]
        factor = both[:, k].copy()
        factor[k] = 0
        both -= factor[:, None] * both[k]
    return both[:, size:]


def components(matrix: np.ndarray, roots: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors, one per row, and eigenvalues of ``matrix`` for its given ``roots``."""
    scale = np.longdouble(int(np.trace(matrix)))
    scaled = np.array([[np.longdouble(value) for value in row] for row in matrix.tolist()]) / scale
    values = [np.ldexp(np.longdouble(m) + np.longdouble(0.5), e) for m, e in roots]
    vectors = np.zeros((0, len(matrix)), np.longdouble)
    for nth, value in enumerate(values):
        inverse = _inverse(scaled - np.eye(len(matrix), dtype=np.longdouble) * (value / scale))
        vector = np.cos(np.arange(len(matrix), dtype=np.longdouble) * (nth + 1) + 1)  # any start that isn't orthogonal to the component
        for _ in range(ITERATIONS):
            vector = inverse @ vector
            for _ in range(2):  # once more, against what rounding left of the earlier components
                vector = vector - vectors.T @ (vectors @ vector)
                vector = vector / np.sqrt((vector * vector).sum())
        vectors = np.concatenate([vectors, vector[None]])
    return vectors, np.array(values)


def whitened(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = COMPONENTS,
             steps: int = STEPS) -> tuple[DataFrame, list[float], float]:
    """Whitened vectors, each component's share of the variance, and the largest error of their covariance.

    The table has ``key, n, deviation`` and ``whitened`` for every usable vector: n is the
    number of vectors, ``deviation`` the exact squared length of n times the centred vector
    in steps, and ``whitened`` has one entry per component, by falling variance. There are
    ``count`` components, or fewer if the vectors vary in fewer directions; rows that
    ``on_grid`` leaves out are missing. Repeated rows each count. Without two different
    vectors there are no components and no rows.
    """
    spark = rows.sparkSession
    vectors, size = on_grid(rows, vector, steps, [key])
    schema = vectors.select(key, F.lit(0).cast("long").alias("n"), F.lit(0).cast("decimal(38,0)").alias("deviation"), F.array(F.lit(0.0)).alias("whitened")).schema
    n, sums, matrix = scatter_matrix(vectors, size) if size else (0, None, np.zeros((0, 0), object))
    variance = int(np.trace(matrix))
    if not variance:
        return spark.createDataFrame([], schema), [], 0.0
    found, values = components(matrix, largest_roots(characteristic_polynomial(spark, matrix), count))
    to_white = (found / np.sqrt(values)[:, None]).T.astype(float)
    if max(abs(value) for value in sums) < 1 << 62:
        sums = sums.astype(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = block(batch["point"], size)
            largest = max(int(np.abs(points).max(initial=0)), 1) * n
            centred = (points if largest < 1 << 61 else points.astype(object)) * n - sums
            white = centred.astype(float) @ to_white
            squares = (exact(centred, size) ** 2).sum(1) if centred.dtype != object else (centred ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([
                batch[key], pa.array(np.full(len(points), n)), pa.array([Decimal(int(value)) for value in squares], pa.decimal128(38, 0)),
                pa.array(list(white), pa.list_(pa.float64()))], names=[key, "n", "deviation", "whitened"])

    white = staged(vectors.mapInArrow(project, schema), "whitened-vectors")
    width = len(values)

    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for batch in batches:
            part = np.asarray(batch["whitened"].flatten()).reshape(-1, width)
            cells = np.concatenate([part.sum(0), (part.T @ part).ravel()])
            total = cells if total is None else total + cells
        return total

    summed = _summed(white.select("whitened"), moments, "double")
    mean = np.array([summed[at] for at in range(width)]) / n
    covariance = np.array([summed[width + at] for at in range(width * width)]).reshape(width, width) / n - np.outer(mean, mean)
    return white, [float(value / np.longdouble(variance)) for value in values], float(np.abs(covariance - np.eye(width)).max())


def corpus_whitening(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on the 32 components with most variance, a row per vector and component."""
    white, explained, error = whitened(read_table(spark, root, "embeddings"))
    share = F.array(*map(F.lit, explained)) if explained else F.array().cast("array<double>")
    return (white.select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "n", F.expr("try_cast(deviation AS long)").alias("deviation"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
                    F.get(share, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
