"""Whitening against numpy's eigenvectors; vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from streamland.llm import whitening

COLUMNS = "vec_id long, embedding array<float>, label int, x string, whitened string"


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 12)) * np.linspace(0.2, 2, 12) + 0.7
    rows = [[float(entry) for entry in row] for row in vectors]
    rows += [rows[0]] * 200 + [None, [], [1.0], [None] * 12, [float("nan")] * 12, [float("inf")] + rows[1][1:]]
    return [(i, row, 1, "x", "y") for i, row in enumerate(rows)]


def test_whitening_equals_numpy(spark):
    rows = made_up_vectors()
    whole = {row[0]: np.floor(256 * np.array(row[1], np.float32).astype(float)).astype(int) for row in rows[:500]}
    fit = np.unique(np.stack(list(whole.values())), axis=0)
    total, n = fit.sum(axis=0), len(fit)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = whitening.whiten(spark.createDataFrame(rows, COLUMNS).repartition(3), "vec_id", "embedding").collect()
    assert len(got) == 4 * len(whole)
    signs = {}
    for row in got:
        x, at = whole[row.vec_id], -row.component
        assert (row.n, row.deviation) == (n, sum(int(entry) ** 2 for entry in n * x - total))
        want = (x - total / n) @ vectors[:, at] / np.sqrt(values[at])
        sign = signs.setdefault(at, np.sign(want * row.whitened))
        assert row.whitened == pytest.approx(sign * want, abs=1e-9)
        assert row.explained == pytest.approx(values[at] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9


def test_few_or_equal_vectors(spark):
    def components(vectors):
        rows = [(i, vector, None, None, None) for i, vector in enumerate(vectors)]
        return [r.component for r in whitening.whiten(spark.createDataFrame(rows, COLUMNS), "vec_id", "embedding").collect()]

    assert components([]) == components([None]) == components([[1.0, 2.0]] * 3) == []
    assert components([[1.0, 2.0], [2.0, 1.0]]) == [1, 1]
    assert components([[1.0], [2.0]]) == [1, 1]


def test_components_of_matrices_with_close_and_equal_eigenvalues():
    rng = np.random.default_rng(9)
    for spectrum in ([5, 5, 5, 5, 5, 1], [4, 3, 2, 2, 2, 0, 0], [1 + 1e-9, 1, 0.5], list(rng.random(80) + 1), [7] * 9):
        turn, _ = np.linalg.qr(rng.standard_normal((len(spectrum),) * 2))
        matrix = turn @ np.diag(spectrum) @ turn.T
        matrix = (matrix + matrix.T) / 2
        values, vectors = whitening.main_components(matrix, min(4, len(spectrum)))
        assert np.allclose(values, sorted(spectrum, reverse=True)[:4], atol=1e-11)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-10)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
        for shift in (0.3, 1.7, 4.5):
            assert whitening.eigenvalues_below(matrix, shift) == sum(value < shift for value in spectrum)
