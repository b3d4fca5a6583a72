"""Vector operators against direct computation, on made-up vectors with odd rows."""

import hashlib
from fractions import Fraction

import numpy as np
import pytest

from logweave.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string, n string, whitened string"


def made(count, size, seed=3):
    """Made-up vectors, some of them repeated, and rows that hold no usable vector."""
    rng = np.random.default_rng(seed)
    values = (rng.normal(size=(count, size)) * np.linspace(0.5, 0.1, size)).astype(np.float32)
    values[5:8] = values[4]
    rows = [(i, value.tolist(), None if i % 3 == 0 else i % 3, "x", "x", "x", "x") for i, value in enumerate(values)]
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [0.5]]
    return values, rows + [(1000 + i, value, 1, None, None, None, None) for i, value in enumerate(odd)]


def test_nearest_entry_is_the_first_of_the_nearest():
    rng = np.random.default_rng(1)
    for width in (1, 3, 16):
        parts, entries = rng.integers(-300, 300, (500, width)), rng.integers(-300, 300, (40, width))
        entries[9] = entries[4]
        for scale in (1, 1 << 35):  # the larger squares don't fit 64 bits
            entry, distance = vector_codes.nearest(parts * scale, entries * scale)
            whole = ((parts[:, None] - entries[None]) ** 2).sum(2)
            assert (entry == whole.argmin(1)).all() and (distance == whole.min(1).astype(object) * scale ** 2).all()


@pytest.mark.parametrize("size", [8, 10])
def test_codes_match_plain_clustering(spark, size):
    values, rows = made(60, size)
    width = -(-size // 4)
    points = np.zeros((60, 4 * width), np.int64)
    points[:, :size] = np.floor(values.astype(float) * 1024)
    parts = points.reshape(60, 4, width)
    books = parts[:16].transpose(1, 0, 2).copy()

    def distances():
        return ((parts[:, :, None] - books[None]) ** 2).sum(3)

    for _ in range(4):
        entry = distances().argmin(2)
        for no in range(4):
            for e in set(entry[:, no].tolist()):
                books[no, e] = parts[entry[:, no] == e, no].sum(0) // (entry[:, no] == e).sum()
    found, codebooks = vector_codes.compressed(spark.createDataFrame(rows, SCHEMA).repartition(3), entries=16)
    assert (codebooks == books).all()
    assert vector_codes.codebook_digest(codebooks) == hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == {
        i: (distances().argmin(2)[i].tolist(), distances().min(2).sum(1)[i]) for i in range(60)}


def test_polynomial_and_roots_are_exact(spark):
    turn = np.array([[1, 2, 2], [2, 1, -2], [2, -2, 1]], object)  # three times a rotation
    matrix = turn @ np.diag([7, 7, 0]).astype(object) @ turn.T
    coefficients = whitening.characteristic_polynomial(spark, matrix)
    assert coefficients == [0, 63 ** 2, -126, 1]
    roots = whitening.largest_roots(coefficients, 5)
    assert [Fraction(m) * Fraction(2) ** e for m, e in roots] == [63, 63]
    vectors, _ = whitening.components(matrix, roots)
    assert np.allclose(vectors.astype(float) @ vectors.T.astype(float), np.eye(2), atol=1e-15)
    assert np.allclose(matrix.astype(float) @ vectors.T.astype(float), 63 * vectors.T.astype(float), atol=1e-13)


def test_whitening_matches_eigenvectors(spark):
    values, rows = made(200, 10)
    values[:, 9] = 0.25  # one direction without variance
    rows = [(i, values[i].tolist(), *row[2:]) if i < 200 else row for i, row in enumerate(rows)]
    points = np.floor(values.astype(float) * 64).astype(np.int64)
    centred = points - points.mean(0)
    value, vector = np.linalg.eigh(centred.T @ centred / 200)
    white, explained, error = whitening.whitened(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = {r.vec_id: r for r in white.collect()}
    assert sorted(found) == list(range(200)) and len(explained) == 9 and error < 1e-12
    assert np.allclose(explained, value[:0:-1] / value.sum(), rtol=1e-12)
    got = np.array([found[i].whitened for i in range(200)])
    expected = centred @ vector[:, :0:-1] / np.sqrt(value[:0:-1])
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-10)
    assert [int(found[i].deviation) for i in range(200)] == ((200 * points - points.sum(0)) ** 2).sum(1).tolist()


def test_tables_without_variety_give_no_components(spark):
    for rows in ([], [(1, None, 1, *"xxxx")], [(i, [0.5, 0.5], 1, *"xxxx") for i in range(3)]):
        table = spark.createDataFrame(rows, SCHEMA)
        white, explained, _ = whitening.whitened(table)
        assert white.count() == 0 and explained == []
        assert vector_codes.compressed(table)[0].count() == (len(rows) if len(rows) == 3 else 0)
