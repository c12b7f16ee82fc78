"""Whitening against numpy on small tables, and the eigenvalue steps on matrices with known spectra."""

import math

import numpy as np
import pytest

from tallyspark.llm import whitening

COLUMNS = "vec_id long, embedding array<double>, n int, component int"


def whole(vector):
    return tuple(math.floor(256 * x) for x in vector)


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64])
def test_leading_components_solve_the_matrix(size):
    rng = np.random.default_rng(size)
    a = rng.standard_normal((size, size))
    matrix = a @ a.T
    values, vectors = whitening.leading_components(matrix, min(4, size))
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][: len(values)], rel=1e-10)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-9 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-9


def test_equal_eigenvalues_get_orthogonal_vectors():
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((9, 9)))[0]
    matrix = basis @ np.diag([5, 5, 5, 2, 1, 1, 0, 0, 0]) @ basis.T
    for m in (matrix, np.diag([3.0, 3.0, 3.0, 3.0, 1.0])):
        values, vectors = whitening.leading_components(m, 4)
        assert np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-9
        assert np.abs(m @ vectors - vectors * values).max() < 1e-9


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(3)
    mixed = rng.standard_normal((150, 7)) @ rng.standard_normal((7, 7)) / 9 + 40
    rows = [(i, [float(x) for x in v], 1, 1) for i, v in enumerate(mixed)]
    rows += [(500, rows[0][1], 1, 1), (0, rows[0][1], 1, 1), *[(600 + i, rows[5][1], 1, 1) for i in range(60)]]  # copies add no weight
    odd = [(700, None, 1, 1), (701, [], 1, 1), (702, [1.0, None, 0.0, 0.0, 0.0, 0.0, 0.0], 1, 1), (703, [math.nan] * 7, 1, 1), (704, [1.0], 1, 1)]
    odd += [(None, rows[3][1], None, None)]
    found = whitening.whiten(spark.createDataFrame([*rows, *odd], COLUMNS).repartition(5)).collect()

    x = np.array(sorted({whole(r[1]) for r in rows}), dtype=np.int64)
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == 4 * (len(rows) + 1)
    signs = {}
    by_id = {r[0]: r[1] for r in rows} | {None: rows[3][1]}
    for r in found:
        v = np.array(whole(by_id[r.vec_id]))
        expected = float((v - sums / n) @ vectors[:, r.component - 1] / math.sqrt(values[r.component - 1]))
        sign = signs.setdefault(r.component, 1 if expected * r.whitened > 0 else -1)
        assert r.whitened == pytest.approx(sign * expected, abs=1e-7)
        assert r.n == n and r.deviation == int(((n * v - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None, 1, 1)], [(1, [0.5, 0.5], 1, 1)] * 3):
        assert whitening.whiten(spark.createDataFrame(rows, COLUMNS)).count() == 0
    line = spark.createDataFrame([(i, [i / 256, 0.0], 1, 1) for i in range(5)], COLUMNS)
    assert {r.component for r in whitening.whiten(line).collect()} == {1}


def test_large_entries_keep_exact_deviations():
    values = np.array([[1 << 40, -(1 << 40)], [3, 4]], dtype=np.int64)
    sums = [int(s) for s in values.sum(axis=0)]
    exact = [sum((2 * int(x) - s) ** 2 for x, s in zip(row, sums)) for row in values]
    assert whitening.Centre(2, sums).deviations(values) == [v if v < 1 << 63 else None for v in exact]
    values = np.array([[2_000_000_000], [-1_000_000_000]], dtype=np.int64)
    sums = [int(values.sum())]
    assert whitening.Centre(2, sums).deviations(values) == [(2 * int(v) - sums[0]) ** 2 if (2 * int(v) - sums[0]) ** 2 < 1 << 63 else None for v in values[:, 0]]
