"""Whitening against a dense decomposition, with odd vectors and close eigenvalues."""

from __future__ import annotations

import numpy as np
import pytest

from fleetcast.llm import whitening as w


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0.5], [7, 7, 7, 2, 2, 0], [1, 1 - 1e-13, 1e-9, 0, 0, 0], [3] * 6, [1], [2, 1]])
def test_eigenvectors_of_any_spectrum(values):
    r = np.random.default_rng(1)
    basis = np.linalg.qr(r.normal(size=(len(values), len(values))))[0]
    for matrix in (basis @ np.diag(values) @ basis.T, np.diag(values).astype(float)):
        diagonal, side, q = w.tridiagonal(matrix)
        found = w.leading_eigenvalues(diagonal, side, len(values))
        assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * values[0])
        vectors = w.eigenvectors(diagonal, side, found) @ q.T
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-10)
        assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-11 * values[0])


def test_whitened_vectors_equal_a_dense_solution(spark):
    r = np.random.default_rng(2)
    data = r.normal(size=(500, 12)) @ r.normal(size=(12, 12)) + 1e6
    rows = [(i, v.tolist(), 9) for i, v in enumerate(data)]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("-inf")] * 12, [1.0] * 3]
    frame = spark.createDataFrame(rows + [(None if i else 900, v, 9) for i, v in enumerate(odd)], "vec_id long, embedding array<double>, width long")
    vectors = w.usable(frame)
    assert vectors.count() == 500 and vectors.columns == frame.columns
    model = w.fit_whitening(vectors, components=5)
    values, axes = np.linalg.eigh(np.cov(data.T, bias=True))
    expected = ((data - data.mean(0)) @ axes / np.sqrt(values))[:, ::-1][:, :5]
    out = w.whitened(vectors, model)
    got = np.array([x["whitened"] for x in sorted(out.collect())])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-6)
    assert np.allclose(model.explained, values[::-1][:5] / values.sum(), rtol=1e-9)
    assert w.identity_error(out) < 1e-8


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    same = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], schema)
    for vectors in (same, same.limit(0)):
        vectors = w.usable(vectors)
        out = w.whitened(vectors, w.fit_whitening(vectors))
        assert all(r["whitened"] == [] for r in out.collect()) and w.identity_error(out) == 0
