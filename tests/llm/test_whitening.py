"""Whitening against numpy's eigenvalues, on small vectors made up here, odd ones included."""

import numpy as np
import pytest

from panelkit.llm import whitening

SCHEMA = "id long, v array<double>, at string"


def symmetric(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0]
    matrix = (q * values) @ q.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    [9, 7, 4, 2, 1, 0.5], [5, 5, 5, 2, 2, 1], [3, 0, 0, 0], [1e9, 1, 1e-3, 0], [2, 2 - 1e-9, 2 - 2e-9, 1], [4], [0, 0, 0], [-1, -2, 3],
])
def test_leading_eigenpairs(values):
    matrix = symmetric(np.array(values, dtype=float))
    found, vectors = whitening.leading_eigenpairs(matrix, 32)
    expected = np.sort(np.linalg.eigvalsh(matrix))[::-1]
    size = max(1, np.abs(matrix).max())
    assert np.allclose(found, expected, atol=1e-13 * size, rtol=0)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12 * size)


def test_counts_match_eigenvalues():
    matrix = symmetric(np.array([8.0, 5, 5, 1, -2]))
    parts = whitening.tridiagonal(matrix)
    assert whitening.count_above(*parts, np.array([9, 6, 4, 0, -3.0])).tolist() == [0, 1, 3, 4, 5]


def odd_rows(rng, n=300):
    rows = [(i, (1e6 + rng.normal(size=6) * [9, 5, 5, 2, 1, 1]).tolist(), "x") for i in range(n)]
    same = [(1000 + i, rows[0][1], None) for i in range(150)]  # a third of all rows are one vector
    bad = [(2000, None, None), (2001, [], None), (2002, [1.0, None, 3.0, 4.0, 5.0, 6.0], None), (2003, [float("nan")] * 6, None),
           (2004, [float("inf")] + [0.0] * 5, None), (2005, [1.0, 2.0], None)]
    return rows + same, bad


def test_whitened_vectors(spark):
    rows, bad = odd_rows(np.random.default_rng(3))
    table = spark.createDataFrame(rows + bad, SCHEMA).repartition(7)
    model = whitening.fit(table, "v", components=4)
    x = np.array([r[1] for r in rows])
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.count == len(rows)
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-9)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    assert np.allclose(np.abs(np.diag(model.axes @ axes[:, ::-1])), 1, atol=1e-9)
    good = table.where(whitening.usable(table.v) & (table.id != 2005))
    white = np.array([r.w for r in good.select(model.components(good.v).alias("w")).collect()])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-9)
    assert whitening.identity_error(model, table, "v") < 1e-9


def test_nothing_to_fit(spark):
    _, bad = odd_rows(np.random.default_rng(3))
    assert whitening.fit(spark.createDataFrame(bad[:5], SCHEMA), "v") is None
    assert whitening.fit(spark.createDataFrame([], SCHEMA), "v") is None


def test_equal_vectors_have_no_component(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0], None) for i in range(5)], SCHEMA)
    model = whitening.fit(table, "v")
    assert len(model.variances) == 0 and whitening.identity_error(model, table, "v") == 0
    assert [r.w for r in table.select(model.components(table.v).alias("w")).collect()] == [[]] * 5
