"""Whitening against numpy's own eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest

from legajo.llm.embedding_whitening import component_rows, leading_components, whiten_vectors


@pytest.mark.parametrize("size", [1, 2, 3, 8, 40])
def test_leading_components_solve_the_eigenvalue_problem(size):
    a = np.random.default_rng(size).normal(size=(size, size + 4))
    for matrix in (a @ a.T, np.eye(size) * 3, np.diag([5.0] * (size // 2) + [1.0] * (size - size // 2)), np.ones((size, size))):
        values, vectors = leading_components(matrix, 8)
        want = np.sort(np.linalg.eigvalsh(matrix))[::-1][:8]
        assert np.allclose(values, want, atol=1e-12 * max(1, want[0]))
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * max(1, want[0]))
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-11)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(700, 12)) @ np.diag(np.arange(1, 13)) * 50).astype(int) + 100_000
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(-1, None), (-2, [1, None] * 6), (-3, []), (-4, [1, 2])]
    fit = whiten_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<bigint>").repartition(5))
    found = {(r["vec_id"], r["component"]): r for r in component_rows(fit).collect()}
    assert len(found) == 700 * 8
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 700)
    sums = x.sum(0)
    for k in range(8):
        want = centred @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        got = np.array([found[i, k + 1]["whitened"] for i in range(700)])
        assert np.allclose(got, want * np.sign(want @ got), atol=1e-8)
        assert found[0, k + 1]["explained"] == pytest.approx(values[-1 - k] / values.sum(), rel=1e-9)
    for i in range(0, 700, 50):
        assert found[i, 1]["deviation"] == sum((700 * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
    assert found[0, 1]["n"] == 700 and found[0, 1]["identity_error"] < 1e-9


def test_equal_single_and_missing_vectors(spark):
    schema = "vec_id long, embedding array<bigint>"
    for rows in ([(1, [4, 5])], [(1, [4, 5]), (1, [4, 5]), (None, [4, 5])]):
        found = component_rows(whiten_vectors(spark.createDataFrame(rows, schema))).collect()
        assert len(found) == 2 * len(rows)
        assert {(r["whitened"], r["deviation"], r["explained"]) for r in found} == {(None, 0, 0.0)}
    line = component_rows(whiten_vectors(spark.createDataFrame([(1, [0, 0]), (2, [2, 2])], schema))).collect()
    assert sorted((r["component"], r["whitened"] is None) for r in line) == [(1, False), (1, False), (2, True), (2, True)]
    assert whiten_vectors(spark.createDataFrame([(1, None)], schema)) is None


def test_large_deviations_stay_exact(spark):
    rows = [(1, [3_000_000_000, 7]), (2, [-3_000_000_000, 8])]
    fit = whiten_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<bigint>"))
    assert {int(r["deviation"]) for r in fit.rows.collect()} == {6_000_000_000 ** 2 + 1}
